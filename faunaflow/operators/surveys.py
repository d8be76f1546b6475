"""Operators of the transect (butterfly monitoring) load.

A survey staging row is one taxon seen on one visit of a transect.  The load
builds four levels (site group, site, visit, observation), each deduplicated
on its natural key, numbered, written back to the rows, and given a complement
table of JSON attributes.  Constants of the protocol (term codes, the module
code, the dataset pattern) are arguments with the protocol's values as defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions.text import dlist, person_match_key
from faunaflow.functions.timefmt import seconds_time
from faunaflow.operators.tables import assign_ids, join_on_values
from faunaflow.operators.vocabulary import code_ids_row

# Protocol constants of the transect load.
PROTOCOL_MODULE_CODE = "sterf"
PROTOCOL_DATASET_PATTERN = "sterf"
SITE_CODE_PREFIX = "T"
VISIT_TERMS = {
    "id_nomenclature_tech_collect_campanule": ("TECHNIQUE_OBS", "59"),
    "id_nomenclature_grp_typ": ("TYP_GRP", "PASS"),
}
OBSERVATION_TERMS = {
    "id_nomenclature_obs_technique": ("METH_OBS", "0"),
    "id_nomenclature_determination_method": ("METH_DETERMIN", "0"),
    "id_nomenclature_type_count": ("TYP_DENBR", "Co"),
    "id_nomenclature_obj_count": ("OBJ_DENBR", "IND"),
}
SITE_TYPE_TERM = {"id_type_site": ("TYPE_SITE", "STERF")}
EDGE_YES, EDGE_NO = "Oui", "Non"


def new_rows(stg: DataFrame) -> DataFrame:
    """Rows not loaded yet (no observation id)."""
    return stg.filter(F.col("id_observation").isNull())


def held_ids(stg: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """Natural key -> lowest id that a row with this key holds.

    A key with a NULL part only counts for ids that no complete key holds: otherwise the
    row lost its name, and its id belongs to the named parent.
    """
    held = stg.filter(F.col(id_col).isNotNull()).select(id_col, *keys).distinct()
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    named = held.filter(complete)
    rest = held.filter(~complete).join(named.select(id_col).distinct(), id_col, "left_anti")
    return named.unionByName(rest).groupBy(*keys).agg(F.min(id_col).alias(id_col))


def group_name() -> Column:
    """Site group name: the transect label before its first '_' (all of it without one)."""
    return F.split_part(F.col("transect"), F.lit("_"), F.lit(1))


def site_code(prefix: str = SITE_CODE_PREFIX) -> Column:
    """Site code: ``prefix`` followed by the label between the first and second '_' (may be empty)."""
    return F.concat(F.lit(prefix), F.split_part(F.col("transect"), F.lit("_"), F.lit(2)))


def visit_day() -> Column:
    return F.to_date(F.col("visit_date_min"))


def parse_site_codes(stg: DataFrame, prefix: str = SITE_CODE_PREFIX) -> DataFrame:
    """Add ``sites_group_name`` and ``base_site_code`` derived from the transect label."""
    return stg.withColumns({"sites_group_name": group_name(), "base_site_code": site_code(prefix)})


def transect_context(
    spark: SparkSession,
    datasets: DataFrame,
    modules: DataFrame,
    terms: DataFrame,
    module_code: str = PROTOCOL_MODULE_CODE,
    dataset_pattern: str = PROTOCOL_DATASET_PATTERN,
) -> DataFrame:
    """One row of the constants the load attaches to every level.

    ``id_module`` of the protocol's module, ``id_dataset`` = lowest dataset whose
    lower-cased name contains the pattern, and the fixed term ids; NULL when absent.
    """
    module = modules.filter(F.col("module_code") == module_code).agg(F.min("id_module").alias("id_module"))
    dataset = datasets.filter(F.lower("dataset_name").contains(dataset_pattern.lower())).agg(
        F.min("id_dataset").alias("id_dataset")
    )
    codes = code_ids_row(spark, terms, {**VISIT_TERMS, **OBSERVATION_TERMS, **SITE_TYPE_TERM})
    return module.crossJoin(dataset).crossJoin(codes)


def match_person_by_name(names: DataFrame, persons: DataFrame, name_col: str = "determiner") -> DataFrame:
    """Every person whose lower-cased 'surname first name' equals the lower-cased name.

    Exact match after lower-casing: no trimming or accent folding; a NULL part
    never matches.  Returns (``name_col``, id_role) for matches only.
    """
    people = persons.select("id_role", person_match_key("nom_role", "prenom_role").alias("_ff_key"))
    people = people.filter(F.col("_ff_key").isNotNull())
    keyed = names.withColumn("_ff_key", F.lower(F.col(name_col)))
    return keyed.join(people, "_ff_key").drop("_ff_key")


def determiner_matches(stg: DataFrame, persons: DataFrame) -> DataFrame:
    """Each distinct non-NULL determiner with every matching person, or one NULL row when none match."""
    names = stg.select("determiner").filter(F.col("determiner").isNotNull()).distinct()
    hits = match_person_by_name(names, persons)
    return names.join(hits, "determiner", "left").select("determiner", "id_role")


def _site_summary_aggs() -> list[Column]:
    return [
        dlist("os_1").alias("occ_sol"),
        dlist("os_2").alias("occ_sol_detail"),
        dlist("hab_1").alias("hab_1"),
        dlist("hab_2").alias("hab_2"),
        F.when(F.count("hab_2") > 0, F.lit(EDGE_YES)).otherwise(F.lit(EDGE_NO)).alias("lisiere"),
    ]


def build_site_complements(stg: DataFrame) -> DataFrame:
    """Per transect, the distinct land cover and habitat values seen and the habitat-edge flag."""
    out = stg.groupBy(F.col("transect").alias("base_site_name")).agg(*_site_summary_aggs())
    return out.withColumn("sites_group_name", F.split_part("base_site_name", F.lit("_"), F.lit(1))).select(
        "base_site_name", "sites_group_name", "occ_sol", "occ_sol_detail", "hab_1", "hab_2", "lisiere"
    )


def build_site_groups(stg: DataFrame, context: DataFrame, start: int, loaded: DataFrame | None = None) -> DataFrame:
    """One new group per group name of new rows that no loaded row already holds; rows without a name share one.

    ``loaded`` are the rows whose groups count as held (default: ``stg`` itself).
    """
    held = (stg if loaded is None else loaded).withColumn("sites_group_name", group_name())
    names = new_rows(stg).select(group_name().alias("sites_group_name")).distinct()
    fresh = join_on_values(
        names, held_ids(held, "id_sites_group", ["sites_group_name"]).select("sites_group_name"), ["sites_group_name"], "left_anti"
    )
    numbered = assign_ids(fresh, ["sites_group_name"], "id_sites_group", start)
    return numbered.crossJoin(F.broadcast(context.select("id_module"))).select(
        "id_sites_group", "sites_group_name", F.col("sites_group_name").alias("sites_group_code"), "id_module"
    )


def match_transect_groups(stg: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Attach each group name of new rows to an existing group whose code contains it, ignoring case.

    Preference: an exact case-insensitive match, then the shortest code, then the
    lowest id; so 'G1' picks 'g1' over 'G10'.  ``groups`` holds (id_sites_group,
    code); by default they are the names of rows already linked to a group.
    Each distinct code is expanded into its substrings, which keep their best group;
    names then join on equality, so no name is compared with every code.
    """
    if groups is None:
        groups = stg.filter(F.col("id_sites_group").isNotNull()).select(
            "id_sites_group", group_name().alias("code")
        )
    groups = groups.filter(F.col("code").isNotNull()).distinct().withColumn("lowered", F.lower("code"))
    names = new_rows(stg).select(group_name().alias("sites_group_name")).filter(
        F.col("sites_group_name").isNotNull()
    ).distinct()
    # One start past the end and the length 0 give the empty text, which every code contains.
    starts = groups.withColumn("start", F.explode(F.sequence(F.lit(1), F.length("lowered") + 1)))
    lengths = F.sequence(F.lit(0), F.length("lowered") + 1 - F.col("start"))
    parts = starts.withColumn("length", F.explode(lengths)).withColumn(
        "part", F.col("lowered").substr(F.col("start"), F.col("length"))
    )
    rank = F.struct(
        (F.col("lowered") != F.col("part")).alias("inexact"),
        F.length("code").alias("len"),
        F.col("id_sites_group").alias("id"),
    )
    best = parts.groupBy("part").agg(F.min_by("id_sites_group", rank).alias("id_sites_group"))
    return names.withColumn("part", F.lower("sites_group_name")).join(best, "part", "left").select(
        "sites_group_name", "id_sites_group"
    )


def first_geometry_by_fid() -> Column:
    """Aggregate: the geometry of the lowest-fid row that has one."""
    return F.min_by(F.col("geom_local"), F.when(F.col("geom_local").isNotNull(), F.col("fid")))


def build_sites(stg: DataFrame, context: DataFrame, start: int, loaded: DataFrame | None = None) -> DataFrame:
    """One new site per transect of new rows that no loaded row already holds, with its first geometry.

    Rows without a transect share one site.
    """
    held = held_ids(stg if loaded is None else loaded, "id_base_site", ["transect"]).select("transect")
    sites = new_rows(stg).groupBy("transect").agg(first_geometry_by_fid().alias("geom_local"))
    fresh = join_on_values(sites, held, ["transect"], "left_anti")
    numbered = assign_ids(fresh, ["transect"], "id_base_site", start)
    return numbered.crossJoin(F.broadcast(context.select("id_type_site"))).select(
        "id_base_site",
        F.col("transect").alias("base_site_name"),
        site_code().alias("base_site_code"),
        "id_type_site",
        "geom_local",
    )


def build_visits(stg: DataFrame, persons: DataFrame, context: DataFrame) -> DataFrame:
    """One visit per (transect, calendar day) of new rows.

    Earliest time of the day, the protocol dataset and module, the two fixed
    method terms, merged comments, and as digitiser the lowest person id matching
    one of the visit's determiners.
    """
    rows = new_rows(stg).withColumn("visit_day", visit_day())
    visits = rows.groupBy(F.col("transect").alias("base_site_name"), "visit_day").agg(
        F.min("visit_date_min").alias("visit_date_min"), dlist("visit_comment").alias("comments")
    )
    names = rows.select(F.col("transect").alias("base_site_name"), "visit_day", "determiner").filter(
        F.col("determiner").isNotNull()
    ).distinct()
    digitiser = match_person_by_name(names, persons).groupBy("base_site_name", "visit_day").agg(
        F.min("id_role").alias("id_digitiser")
    )
    ctx = F.broadcast(context.select("id_dataset", "id_module", *VISIT_TERMS))
    out = join_on_values(visits, digitiser, ["base_site_name", "visit_day"], "left").crossJoin(ctx)
    return out.select(
        "base_site_name",
        "visit_day",
        "visit_date_min",
        "id_dataset",
        "id_digitiser",
        *VISIT_TERMS,
        "comments",
        "id_module",
    )


def build_visit_complements(stg: DataFrame) -> DataFrame:
    """Per visit of new rows: lowest passage and year, start time, habitat summary and weather classes."""
    rows = new_rows(stg).withColumn("visit_day", visit_day())
    out = rows.groupBy(F.col("transect").alias("base_site_name"), "visit_day").agg(
        F.min("num_passage").alias("num_passage"),
        F.min("annee").alias("annee"),
        seconds_time(F.min("visit_date_min")).alias("heure_min"),
        *_site_summary_aggs(),
        dlist("tp").alias("id_nomenclature_tp"),
        dlist("cn").alias("id_nomenclature_cn"),
        dlist("vt").alias("id_nomenclature_vt"),
    )
    return out


def build_visit_observers(stg: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct (transect, day, person) for persons matched from the determiner names of new rows."""
    names = new_rows(stg).select(
        F.col("transect").alias("base_site_name"), visit_day().alias("visit_day"), "determiner"
    ).filter(F.col("determiner").isNotNull()).distinct()
    return match_person_by_name(names, persons).select("base_site_name", "visit_day", "id_role").distinct()


def build_observations(stg: DataFrame, start: int) -> DataFrame:
    """One observation per new row, numbered in order of (taxon name, fid) with NULL names last."""
    rows = new_rows(stg).select("fid", "transect", "visit_date_min", "cd_nom", "nom_complet")
    numbered = assign_ids(rows, ["nom_complet", "fid"], "id_observation", start)
    return numbered.select(
        "fid",
        "id_observation",
        F.col("transect").alias("base_site_name"),
        visit_day().alias("visit_day"),
        "cd_nom",
        F.col("nom_complet").alias("comments"),
    )


def build_observation_complements(stg: DataFrame, context: DataFrame) -> DataFrame:
    """Per new row: the head count and the four fixed counting and method terms."""
    ctx = F.broadcast(context.select(*OBSERVATION_TERMS))
    return new_rows(stg).select("fid", "effectif").crossJoin(ctx).select("fid", "effectif", *OBSERVATION_TERMS)


def latest_attributes(stg: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key, the last non-NULL value of each column in order of (visit_date_min, fid).

    A bulk-load alternative to listing every value; NULL start times count as
    latest, as NULLs sort last.  ``max_by`` aggregates partially, so a very
    large transect does not gather its rows in one task.
    """
    def order(c: str) -> Column:
        return F.when(
            F.col(c).isNotNull(),
            F.struct(F.col("visit_date_min").isNull().alias("n"), F.col("visit_date_min").alias("t"), F.col("fid").alias("f")),
        )

    return stg.groupBy(*keys).agg(*[F.max_by(F.col(c), order(c)).alias(c) for c in cols])
