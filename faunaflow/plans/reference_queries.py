"""Vocabulary, key-integrity and maintenance jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.operators import lookups, quality
from faunaflow.operators import vocabulary as voc
from faunaflow.sources.schemas import VOCABULARY_COLUMNS, VOCABULARY_TYPES
from faunaflow.sources.tables import Tables

# Primary keys of the input tables (the first column, or the grid cell of the terrain).
PRIMARY_KEYS = {
    "sighting_staging": ["fid"],
    "survey_staging": ["fid"],
    "terms": ["id_nomenclature"],
    "persons": ["id_role"],
    "taxa": ["cd_nom"],
    "habitats": ["cd_hab"],
    "datasets": ["id_dataset"],
    "modules": ["id_module"],
    "areas": ["id_area"],
    "dataset_areas": ["id_cor_dataset_site"],
    "terrain": ["cell_x", "cell_y"],
}

# Stand-in deletions used by the maintenance jobs.
DELETED_TAXON_RANK = "VAR"
DELETED_HABITAT_TYPOLOGY = 7

# Vocabulary columns that field sheets fill by label.
SHEET_TERMS = {
    "id_nomenclature_grp_typ": "grouping_label",
    "id_nomenclature_tech_collect_campanule": "technique_label",
}


def taxon_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vocabulary term, the kingdoms and taxon groups it applies to."""
    return voc.vocabulary_taxon_scope(Tables(spark, tables_dir).term_scope)


def active_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active vocabulary with type and scope, sorted for field forms."""
    t = Tables(spark, tables_dir)
    return voc.active_vocabulary(t.terms, t.term_scope)


def transect_term_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the terms the transect load fixes by type and code."""
    return voc.resolve_vocabulary_codes(spark, Tables(spark, tables_dir).terms)


def dataset_area_link_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset-to-site links whose site or dataset does not exist."""
    t = Tables(spark, tables_dir)
    return quality.check_link_keys(t.dataset_areas, t.areas, t.datasets)


def primary_key_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated primary-key values in every input table."""
    t = Tables(spark, tables_dir)
    parts = [quality.check_unique(getattr(t, name), name, keys) for name, keys in PRIMARY_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def renumbered_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging vocabulary columns after every term id is renumbered (+1,000,000) with cascade."""
    t = Tables(spark, tables_dir)
    stg = t.sighting_staging.select("fid", *VOCABULARY_COLUMNS)
    return voc.cascade_key_update(stg, voc.renumber_terms(t.terms))


def cascaded_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed with deleted varieties (staging) and deleted inactive datasets (links)."""
    t = Tables(spark, tables_dir)
    gone_taxa = t.taxa.filter(F.col("rank") == DELETED_TAXON_RANK)
    gone_sets = t.datasets.filter(F.col("active").eqNullSafe(False))
    rows = quality.delete_cascade(t.sighting_staging.select("fid", "cd_nom"), "cd_nom", gone_taxa, "cd_nom")
    links = quality.delete_cascade(
        t.dataset_areas.select("id_cor_dataset_site", "id_dataset"), "id_dataset", gone_sets, "id_dataset"
    )
    return rows.select(F.lit("sighting_staging").alias("table_name"), F.col("fid").alias("row_id")).unionByName(
        links.select(F.lit("dataset_areas").alias("table_name"), F.col("id_cor_dataset_site").alias("row_id"))
    )


def cleared_habitats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging habitats after deleting one habitat typology; load state is left alone."""
    t = Tables(spark, tables_dir)
    gone = t.habitats.filter(F.col("cd_typo") == DELETED_HABITAT_TYPOLOGY)
    return quality.delete_set_null(t.sighting_staging.select("fid", "cd_hab"), "cd_hab", gone, "cd_hab")


def defaulted_deleted_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging vocabulary columns after deleting inactive terms, replaced by their type's default."""
    t = Tables(spark, tables_dir)
    gone = t.terms.filter(F.col("active").eqNullSafe(False))
    stg = t.sighting_staging.select("fid", *VOCABULARY_COLUMNS)
    return voc.delete_set_default(stg, t.terms, gone)


def blocked_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inactive datasets and persons that staged rows still refer to, with the number of rows."""
    t = Tables(spark, tables_dir)
    stg = t.sighting_staging.select("id_dataset", "id_digitiser")
    sets = quality.delete_restrict(stg, "id_dataset", t.datasets.filter(F.col("active").eqNullSafe(False)), "id_dataset")
    people = quality.delete_restrict(stg, "id_digitiser", t.persons.filter(F.col("active").eqNullSafe(False)), "id_role")
    return sets.select(F.lit("dataset").alias("entity"), "id", "n_rows").unionByName(
        people.select(F.lit("person").alias("entity"), "id", "n_rows")
    )


def taxa_by_cited_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxon ids found from the cited name of rows that lack one, with a match status."""
    t = Tables(spark, tables_dir)
    return lookups.resolve_taxon_by_name(t.sighting_staging.select("fid", "cd_nom", "nom_cite"), t.taxa)


def regional_taxa_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regional species list mapped to accepted national taxon ids, with names to complete flagged."""
    t = Tables(spark, tables_dir)
    return lookups.crosswalk_taxa(t.regional_taxa, t.taxa, "regional_name", "cd_nom")


def sheet_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of field sheets with their dataset, observer and term ids filled from the labels."""
    t = Tables(spark, tables_dir)
    return lookups.lookup_sheet_fields(t.field_sheets, t.datasets, t.persons, t.terms, SHEET_TERMS)


def survey_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the transect staging column rules."""
    return quality.survey_violations(Tables(spark, tables_dir).survey_staging)


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements over the same tables, used by the tests.

TAXON_SCOPE_SQL = """
SELECT id_nomenclature,
       string_agg(DISTINCT regne, ', ' ORDER BY regne) AS regnes,
       string_agg(DISTINCT group2_inpn, ', ' ORDER BY group2_inpn) AS groups2,
       string_agg(DISTINCT group3_inpn, ', ' ORDER BY group3_inpn) AS groups3
FROM term_scope GROUP BY id_nomenclature
"""

ACTIVE_TERMS_SQL = f"""
WITH s AS ({TAXON_SCOPE_SQL})
SELECT t.id_nomenclature, t.type_mnemonique, t.type_label, t.type_source, t.cd_nomenclature, t.mnemonique,
       t.label_default, t.definition_default, s.regnes, s.groups2, s.groups3
FROM terms t LEFT JOIN s USING (id_nomenclature)
WHERE t.active IS TRUE
ORDER BY t.type_mnemonique NULLS LAST, t.mnemonique NULLS LAST, t.id_nomenclature NULLS LAST
"""

TRANSECT_TERM_IDS_SQL = """
SELECT w.type_mnemonique, w.cd_nomenclature, min(t.id_nomenclature) AS id_nomenclature
FROM (VALUES ('TECHNIQUE_OBS', '59'), ('TYP_GRP', 'PASS'), ('METH_OBS', '0'), ('METH_DETERMIN', '0'),
             ('TYP_DENBR', 'Co'), ('OBJ_DENBR', 'IND'), ('TYPE_SITE', 'STERF')) w(type_mnemonique, cd_nomenclature)
LEFT JOIN terms t ON t.type_mnemonique = w.type_mnemonique AND t.cd_nomenclature = w.cd_nomenclature
GROUP BY w.type_mnemonique, w.cd_nomenclature
"""

LINK_ERRORS_SQL = """
SELECT id_cor_dataset_site, 'id_area' AS column_name, id_area AS value FROM dataset_areas
WHERE id_area IS NOT NULL AND id_area NOT IN (SELECT id_area FROM areas WHERE id_area IS NOT NULL)
UNION ALL
SELECT id_cor_dataset_site, 'id_dataset', id_dataset FROM dataset_areas
WHERE id_dataset IS NOT NULL AND id_dataset NOT IN (SELECT id_dataset FROM datasets WHERE id_dataset IS NOT NULL)
"""


def _pk_sql(table: str, keys: list[str]) -> str:
    text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, {text} AS key_value, count(*) AS n_rows FROM {table} "
        f"WHERE NOT ({null}) GROUP BY ALL HAVING count(*) > 1 "
        f"UNION ALL SELECT '{table}', NULL, count(*) FROM {table} WHERE {null} HAVING count(*) > 0"
    )


PRIMARY_KEY_ERRORS_SQL = "\nUNION ALL\n".join(_pk_sql(t, k) for t, k in PRIMARY_KEYS.items())

RENUMBERED_TERMS_SQL = "SELECT fid, " + ", ".join(
    f"CASE WHEN {c} IN (SELECT id_nomenclature FROM terms) THEN {c} + 1000000 ELSE {c} END AS {c}"
    for c in VOCABULARY_COLUMNS
) + " FROM sighting_staging"

CASCADED_DELETIONS_SQL = f"""
SELECT 'sighting_staging' AS table_name, fid AS row_id FROM sighting_staging
WHERE cd_nom IN (SELECT cd_nom FROM taxa WHERE rank = '{DELETED_TAXON_RANK}')
UNION ALL
SELECT 'dataset_areas', id_cor_dataset_site FROM dataset_areas
WHERE id_dataset IN (SELECT id_dataset FROM datasets WHERE active = false)
"""

CLEARED_HABITATS_SQL = f"""
SELECT fid, CASE WHEN cd_hab IN (SELECT cd_hab FROM habitats WHERE cd_typo = {DELETED_HABITAT_TYPOLOGY})
                 THEN NULL ELSE cd_hab END AS cd_hab
FROM sighting_staging
"""


def _default_after_delete(t: str) -> str:
    d = f"(SELECT min(id_nomenclature) FROM terms WHERE is_default AND type_mnemonique = '{t}')"
    return f"CASE WHEN {d} IN (SELECT id_nomenclature FROM terms WHERE active = false) THEN NULL ELSE {d} END"


DEFAULTED_DELETED_TERMS_SQL = "SELECT fid, " + ", ".join(
    f"CASE WHEN {c} IN (SELECT id_nomenclature FROM terms WHERE active = false) THEN {_default_after_delete(t)} "
    f"ELSE {c} END AS {c}"
    for c, t in VOCABULARY_TYPES.items()
) + " FROM sighting_staging"

BLOCKED_DELETIONS_SQL = """
SELECT 'dataset' AS entity, s.id_dataset AS id, count(*) AS n_rows FROM sighting_staging s
WHERE s.id_dataset IN (SELECT id_dataset FROM datasets WHERE active = false) GROUP BY s.id_dataset
UNION ALL
SELECT 'person', s.id_digitiser, count(*) FROM sighting_staging s
WHERE s.id_digitiser IN (SELECT id_role FROM persons WHERE active = false) GROUP BY s.id_digitiser
"""

TAXA_BY_CITED_NAME_SQL = """
WITH r AS (SELECT fid, nom_cite FROM sighting_staging WHERE cd_nom IS NULL AND nom_cite IS NOT NULL),
m AS (SELECT lb_nom, count(DISTINCT cd_nom) AS n, min(cd_nom) AS id FROM taxa GROUP BY lb_nom)
SELECT r.fid, CASE WHEN m.n = 1 THEN m.id END AS cd_nom,
       CASE WHEN m.n = 1 THEN 'matched' WHEN m.n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status
FROM r LEFT JOIN m ON m.lb_nom = r.nom_cite
"""

SURVEY_RULE_VIOLATIONS_SQL = """
SELECT fid, 'length' AS rule, 'tp' AS column_name, tp AS value FROM survey_staging WHERE length(tp) > 50
UNION ALL SELECT fid, 'length', 'cn', cn FROM survey_staging WHERE length(cn) > 50
UNION ALL SELECT fid, 'length', 'vt', vt FROM survey_staging WHERE length(vt) > 50
UNION ALL SELECT fid, 'geometry_type', 'geom_local', geom_local.gtype FROM survey_staging
          WHERE geom_local IS NOT NULL AND geom_local.gtype <> 'LineString'
UNION ALL SELECT fid, 'srid', 'geom_local', CAST(geom_local.srid AS VARCHAR) FROM survey_staging
          WHERE geom_local.srid <> 2154
"""
