"""Controlled-vocabulary operators: defaults, code lookups, scope and maintenance.

Per-type lookups are turned into one row of columns and joined to the staging
rows by a broadcast.  Changes of single terms are looked up for all vocabulary columns
in one packed table, or joined on the term id where they are too many for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions.packed import packed_table
from faunaflow.functions.text import dlist
from faunaflow.sources.schemas import VOCABULARY_COLUMNS, VOCABULARY_TYPES

# Term lookups fixed by the transect load: (type mnemonic, code within the type).
TRANSECT_TERM_CODES: list[tuple[str, str]] = [
    ("TECHNIQUE_OBS", "59"),
    ("TYP_GRP", "PASS"),
    ("METH_OBS", "0"),
    ("METH_DETERMIN", "0"),
    ("TYP_DENBR", "Co"),
    ("OBJ_DENBR", "IND"),
    ("TYPE_SITE", "STERF"),
]


def default_terms(terms: DataFrame) -> DataFrame:
    """Type and id of the terms marked as default."""
    return terms.filter(F.col("is_default").eqNullSafe(True)).select("type_mnemonique", "id_nomenclature")


def default_ids(terms: DataFrame) -> dict[str, int]:
    """The default term of each vocabulary type that has one; of several the lowest id."""
    known = default_terms(terms).filter(F.col("type_mnemonique").isin(*set(VOCABULARY_TYPES.values())))
    return {r[0]: r[1] for r in known.groupBy("type_mnemonique").agg(F.min("id_nomenclature")).collect()}


def apply_defaults(stg: DataFrame, terms: DataFrame) -> DataFrame:
    """Fill omitted flags with false and omitted vocabulary terms with their type's default.

    Non-NULL values are kept as given, even unknown ids or terms of another type.
    """
    defaults = default_ids(terms)
    sets = {c: F.coalesce(F.col(c), F.lit(defaults[t])) for c, t in VOCABULARY_TYPES.items() if t in defaults}
    sets["import_valid"] = F.coalesce(F.col("import_valid"), F.lit(False))
    sets["presence"] = F.coalesce(F.col("presence"), F.lit(False))
    return stg.withColumns(sets)


def resolve_vocabulary_codes(
    spark: SparkSession, terms: DataFrame, pairs: Sequence[tuple[str, str]] = TRANSECT_TERM_CODES
) -> DataFrame:
    """Term id of each (type mnemonic, code) pair, compared exactly; NULL when absent."""
    wanted = spark.createDataFrame(list(pairs), "type_mnemonique string, cd_nomenclature string")
    found = terms.groupBy("type_mnemonique", "cd_nomenclature").agg(F.min("id_nomenclature").alias("id_nomenclature"))
    out = wanted.join(found, ["type_mnemonique", "cd_nomenclature"], "left")
    return out.select("type_mnemonique", "cd_nomenclature", "id_nomenclature")


def code_ids_row(spark: SparkSession, terms: DataFrame, named: dict[str, tuple[str, str]]) -> DataFrame:
    """One row with a column per name holding the id of its (type, code) term, NULL if absent."""
    codes = resolve_vocabulary_codes(spark, terms, list(dict.fromkeys(named.values())))
    pair = F.concat_ws("\u0000", "type_mnemonique", "cd_nomenclature")
    keyed = codes.select(pair.alias("k"), "id_nomenclature")
    row = keyed.groupBy().pivot("k", ["\u0000".join(p) for p in dict.fromkeys(named.values())]).agg(
        F.min("id_nomenclature")
    )
    return row.select(*[F.col(f"`{chr(0).join(p)}`").alias(name) for name, p in named.items()])


def vocabulary_taxon_scope(term_scope: DataFrame) -> DataFrame:
    """Per term, the distinct kingdoms and the two levels of taxon group it applies to."""
    return term_scope.groupBy("id_nomenclature").agg(
        dlist("regne").alias("regnes"),
        dlist("group2_inpn").alias("groups2"),
        dlist("group3_inpn").alias("groups3"),
    )


def active_vocabulary(terms: DataFrame, term_scope: DataFrame) -> DataFrame:
    """Active terms with their type and taxonomic scope, sorted by type, mnemonic and id."""
    scope = vocabulary_taxon_scope(term_scope)
    out = terms.filter(F.col("active").eqNullSafe(True)).join(scope, "id_nomenclature", "left")
    return out.select(
        "id_nomenclature",
        "type_mnemonique",
        "type_label",
        "type_source",
        "cd_nomenclature",
        "mnemonique",
        "label_default",
        "definition_default",
        "regnes",
        "groups2",
        "groups3",
    ).orderBy(
        F.asc_nulls_last("type_mnemonique"), F.asc_nulls_last("mnemonique"), F.asc_nulls_last("id_nomenclature")
    )


def cascade_key_update(stg: DataFrame, mapping: DataFrame, columns: Sequence[str] = VOCABULARY_COLUMNS) -> DataFrame:
    """``ON UPDATE CASCADE``: renumbered parent ids are carried into the child columns.

    ``mapping`` holds (old_id, new_id); it is applied once, not transitively, and
    values it does not know, and NULLs, stay.
    """
    packed = packed_table(mapping, "old_id", "new_id")
    if packed is not None:
        return stg.withColumns({c: F.when(packed.holds(F.col(c)), packed.value(F.col(c))).otherwise(F.col(c)) for c in columns})
    renumbered = mapping.dropDuplicates(["old_id"])
    out = stg
    for c in columns:
        ids = renumbered.select(F.col("old_id").alias("_ff_old"), F.col("new_id").alias("_ff_new"))
        value = F.when(F.col("_ff_old").isNotNull(), F.col("_ff_new")).otherwise(F.col(c))
        out = out.join(ids, F.col(c) == F.col("_ff_old"), "left").withColumn(c, value).drop("_ff_old", "_ff_new")
    return out.select(*stg.columns)


def renumber_terms(terms: DataFrame, shift: int = 1_000_000) -> DataFrame:
    """Stand-in renumbering of every term: new id = old id + ``shift``."""
    return terms.select(F.col("id_nomenclature").alias("old_id"), (F.col("id_nomenclature") + shift).alias("new_id"))


def delete_set_default(stg: DataFrame, terms: DataFrame, deleted: DataFrame) -> DataFrame:
    """``ON DELETE SET DEFAULT``: a deleted term becomes its column type's default term.

    ``deleted`` holds the deleted ``id_nomenclature`` values.  When the default
    itself is deleted the value becomes NULL.  Other values stay.
    """
    types = list(dict.fromkeys(VOCABULARY_TYPES.values()))
    gone = deleted.select(F.col("id_nomenclature").alias("_ff_gone")).distinct()
    first = default_terms(terms).groupBy("type_mnemonique").agg(F.min("id_nomenclature").alias("id_nomenclature"))
    left = first.join(gone, F.col("id_nomenclature") == F.col("_ff_gone"), "left_anti")
    row = left.groupBy().pivot("type_mnemonique", types).agg(F.min("id_nomenclature"))
    out = stg.crossJoin(F.broadcast(row.select(*[F.col(t).alias(f"_ff_def_{t}") for t in types])))
    packed = packed_table(gone, "_ff_gone", "_ff_gone")
    if packed is not None:
        kept = {c: F.when(packed.holds(F.col(c)), F.col(f"_ff_def_{t}")).otherwise(F.col(c)) for c, t in VOCABULARY_TYPES.items()}
        return out.withColumns(kept).select(*stg.columns)
    for c, t in VOCABULARY_TYPES.items():
        value = F.when(F.col("_ff_gone").isNotNull(), F.col(f"_ff_def_{t}")).otherwise(F.col(c))
        out = out.join(gone, F.col(c) == F.col("_ff_gone"), "left").withColumn(c, value).drop("_ff_gone")
    return out.select(*stg.columns)
