"""Declared rules of the staging tables, checked as Spark jobs.

Instead of rejecting a whole batch at the first violation, every violation is
listed as ``(fid, rule, column_name, value, severity)`` so a batch can be split
into accepted and quarantined rows.  Row rules and key checks are evaluated
row by row in one scan: each key check is a left join on the distinct keys of a
small reference table, broadcast, so checking a batch needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.digest import row_digest
from faunaflow.functions.packed import packed_table, short_list
from faunaflow.operators.tables import checkpoint
from faunaflow.operators.vocabulary import apply_defaults
from faunaflow.sources.schemas import VOCABULARY_COLUMNS, VOCABULARY_TYPES

ERROR, WARNING = "error", "warning"
MAX_TEXT_LENGTH = 50
LAMBERT93_SRID = 2154

# Columns the load cannot do without (errors) and those the forms ask for (warnings).
SIGHTING_REQUIRED = ["id_dataset", "id_digitiser", "date_min", "cd_nom", "count_min", "count_max"]
SIGHTING_RECOMMENDED = ["geom_local", "observers", "non_digital_proof", "source_import"]
# Foreign keys of a sighting row other than the vocabulary columns: column -> (table, key column).
SIGHTING_REFERENCES = {
    "id_dataset": ("datasets", "id_dataset"),
    "id_digitiser": ("persons", "id_role"),
    "cd_nom": ("taxa", "cd_nom"),
    "cd_hab": ("habitats", "cd_hab"),
}
#: Longer lists of ids aren't written into a condition, since every plan would hold them.
MOST_LISTED = 1_000
SURVEY_TEXT_LIMITS = ["tp", "cn", "vt"]

_VIOLATION = "struct<rule:string,column_name:string,value:string,severity:string>"


def _v(cond: Column, rule: str, column: str, value: Column | None, severity: str = ERROR) -> Column:
    """A violation struct when ``cond`` is true (a NULL ``cond`` passes)."""
    val = value.cast("string") if value is not None else F.lit(None).cast("string")
    return F.when(
        F.coalesce(cond, F.lit(False)),
        F.struct(
            F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), val.alias("value"), F.lit(severity).alias("severity")
        ),
    )


def _keys(df: DataFrame, key: str, extra: list[Column] | None = None) -> DataFrame:
    """Distinct non-NULL keys of a referenced table."""
    keys = df.select(F.col(key).alias("_ff_key"), *(extra or [])).filter(F.col("_ff_key").isNotNull())
    return keys.dropDuplicates(["_ff_key"])


def _with_key_lookups(stg: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """``_ff_in_<col>`` of the columns that refer to other tables than the vocabulary."""
    out = stg
    for c, (table, key) in SIGHTING_REFERENCES.items():
        ref = _keys(dims[table], key).select(F.col("_ff_key").alias(f"_ff_k_{c}"), F.lit(True).alias(f"_ff_in_{c}"))
        out = out.join(ref, out[c] == ref[f"_ff_k_{c}"], "left")
    return out


def with_reference_lookups(stg: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Add, per referencing column, whether its value exists (``_ff_in_<col>``) and, for terms, its type.

    Each lookup is a left join on the distinct keys of the referenced table; with
    small tables these are broadcast hash joins, so the staging rows are neither
    shuffled nor multiplied.  The vocabulary, which 16 columns refer to, is packed into
    an array instead while it is short.
    """
    out = _with_key_lookups(stg, dims)
    packed = packed_table(dims["terms"], "id_nomenclature", "type_mnemonique")
    if packed is not None:
        found = {f"_ff_in_{c}": F.when(packed.holds(F.col(c)), F.lit(True)) for c in VOCABULARY_COLUMNS}
        return out.withColumns(found | {f"_ff_type_{c}": packed.value(F.col(c)) for c in VOCABULARY_COLUMNS})
    types = _keys(dims["terms"], "id_nomenclature", [F.col("type_mnemonique").alias("_ff_type")])
    for c in VOCABULARY_COLUMNS:
        ref = types.select(
            F.col("_ff_key").alias(f"_ff_k_{c}"), F.lit(True).alias(f"_ff_in_{c}"), F.col("_ff_type").alias(f"_ff_type_{c}")
        )
        out = out.join(ref, out[c] == ref[f"_ff_k_{c}"], "left")
    return out


def _sighting_rules() -> list[tuple[str, str, str, str | None, str]]:
    """(SQL condition, rule, column, SQL value, severity) of every sighting rule.

    Rows must carry the columns of ``with_reference_lookups``.  The rules are SQL
    text so that the whole check is parsed and analysed once.
    """
    rules: list[tuple[str, str, str, str | None, str]] = []
    for c in SIGHTING_REQUIRED + VOCABULARY_COLUMNS:
        rules.append((f"{c} IS NULL", "required", c, None, ERROR))
    rules.append((f"length(meta_device_entry) > {MAX_TEXT_LENGTH}", "length", "meta_device_entry", "meta_device_entry", ERROR))
    rules.append((f"geom_local.srid <> {LAMBERT93_SRID}", "srid", "geom_local", "geom_local.srid", ERROR))
    rules.append(("altitude_max < altitude_min", "altitude_order", "altitude_max", "altitude_max", ERROR))
    for c in ("count_min", "count_max"):
        rules.append((f"{c} < 0", "count_negative", c, c, ERROR))
    rules.append(("count_max < count_min", "count_order", "count_max", "count_max", ERROR))
    rules.append(("date_max < date_min", "date_order", "date_max", "date_max", ERROR))
    for c in SIGHTING_REFERENCES:
        rules.append((f"{c} IS NOT NULL AND _ff_in_{c} IS NULL", "foreign_key", c, c, ERROR))
    for c, expected in VOCABULARY_TYPES.items():
        rules.append((f"{c} IS NOT NULL AND _ff_in_{c} IS NULL", "foreign_key", c, c, ERROR))
        rules.append((f"_ff_in_{c} AND NOT (_ff_type_{c} <=> '{expected}')", "term_type", c, c, ERROR))
    for c in SIGHTING_RECOMMENDED:
        rules.append((f"{c} IS NULL", "required", c, None, WARNING))
    return rules


def sighting_violations_sql() -> str:
    """SQL of the array of a row's violations."""
    items = []
    for cond, rule, col, value, severity in _sighting_rules():
        val = f"CAST({value} AS STRING)" if value else "CAST(NULL AS STRING)"
        items.append(
            f"CASE WHEN coalesce({cond}, false) THEN named_struct('rule', '{rule}', 'column_name', '{col}', "
            f"'value', {val}, 'severity', '{severity}') END"
        )
    return f"filter(array({', '.join(items)}), v -> v IS NOT NULL)"


def sighting_has_error_sql() -> str:
    """SQL of a plain boolean: true when any error rule fails (compiled with the scan)."""
    return " OR ".join(f"coalesce({cond}, false)" for cond, _r, _c, _v, sev in _sighting_rules() if sev == ERROR)


def _not_among(col: str, ids: Collection[int]) -> str:
    """SQL that is true for values outside ``ids``, and NULL or false for NULL."""
    return f"{col} NOT IN ({', '.join(map(str, sorted(ids)))})" if ids else f"{col} IS NOT NULL"


def short_error_sql(terms: DataFrame) -> str | None:
    """``sighting_has_error_sql`` without looking terms up, or None if the vocabulary is too long to be listed in it.

    Each vocabulary column is compared with the ids that it may hold, which keeps the compiled check short: the
    JVM only interprets very long methods, and that takes several times as long.
    """
    types = short_list(terms, "id_nomenclature", "type_mnemonique")
    if types is None or len(types) > MOST_LISTED:
        return None
    conds = [cond for cond, _r, c, _v, sev in _sighting_rules() if sev == ERROR and c not in VOCABULARY_TYPES]
    for c, expected in VOCABULARY_TYPES.items():
        conds += [f"{c} IS NULL", _not_among(c, [i for i, t in types.items() if t == expected])]
    return f"coalesce({' OR '.join(f'({cond})' for cond in conds)}, false)"


def with_sighting_checks(stg: DataFrame, dims: Mapping[str, DataFrame], report: bool = True) -> DataFrame:
    """Add ``has_error`` and, with ``report``, the ``violations`` array to every row, in one pass."""
    if not report and (errors := short_error_sql(dims["terms"])) is not None:
        return _with_key_lookups(stg, dims).select(*stg.columns, F.expr(errors).alias("has_error"))
    looked = with_reference_lookups(stg, dims)
    exprs = [f"`{c}`" for c in stg.columns]
    if report:
        exprs.append(f"{sighting_violations_sql()} AS violations")
    exprs.append(f"({sighting_has_error_sql()}) AS has_error")
    return looked.selectExpr(*exprs)


def mark_valid(stg: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """``stg`` with drafts that break no error rule marked as valid, so that the next load takes them.

    A draft is a row without date_import whose import_valid is false or NULL.  Vocabulary defaults count for
    the check but are not written; every other value and row stays as given.
    """
    filled = ["import_valid", "presence", *VOCABULARY_COLUMNS]
    given = stg.withColumns({f"_ff_given_{c}": F.col(c) for c in filled})
    checked = with_sighting_checks(apply_defaults(given, dims["terms"]), dims, report=False)
    passed = F.col("date_import").isNull() & ~F.col("has_error")
    valid = F.when(passed, F.lit(True)).otherwise(F.col("_ff_given_import_valid"))
    values = {c: F.col(f"_ff_given_{c}") for c in filled} | {"import_valid": valid}
    return checked.withColumns(values).select(*stg.columns)


def explode_violations(checked: DataFrame, key: str = "fid") -> DataFrame:
    """One row per violation: key, rule, column_name, value, severity."""
    return checked.select(key, F.explode("violations").alias("_ff_v")).select(key, "_ff_v.*")


def survey_errors() -> Column:
    """The violations of a transect staging row: text lengths, geometry type and SRID."""
    g = F.col("geom_local")
    checks = [_v(F.length(c) > MAX_TEXT_LENGTH, "length", c, F.col(c)) for c in SURVEY_TEXT_LIMITS]
    checks.append(_v(g["gtype"] != "LineString", "geometry_type", "geom_local", g["gtype"]))
    checks.append(_v(g["srid"] != LAMBERT93_SRID, "srid", "geom_local", g["srid"]))
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def survey_violations(stg: DataFrame) -> DataFrame:
    """One row per violation of the transect staging rules."""
    return stg.select("fid", F.explode(survey_errors()).alias("_ff_v")).select("fid", "_ff_v.rule", "_ff_v.column_name", "_ff_v.value")


def check_unique(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Repeated key values and rows with a NULL key part: table_name, key_value, n_rows.

    The count is partial on the map side, so a repeated hot key costs one
    record per task before the shuffle.
    """
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    keyed = df.select(F.when(~any_null, key_text).alias("key_value"), any_null.alias("_ff_null"))
    counted = keyed.groupBy("key_value", "_ff_null").agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counted.filter(F.col("_ff_null") | (F.col("n_rows") > 1))
    return bad.select(F.lit(table).alias("table_name"), "key_value", "n_rows")


def check_link_keys(links: DataFrame, areas: DataFrame, datasets: DataFrame) -> DataFrame:
    """Dataset-to-site links whose site or dataset is missing: id_cor_dataset_site, column_name, value."""
    out = None
    for col, parent, key in (("id_area", areas, "id_area"), ("id_dataset", datasets, "id_dataset")):
        known = parent.select(F.col(key).alias(col)).distinct()
        missing = links.filter(F.col(col).isNotNull()).join(known, col, "left_anti")
        part = missing.select("id_cor_dataset_site", F.lit(col).alias("column_name"), F.col(col).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


#: Columns in which two entries of one record may differ.
ENTRY_COLUMNS = ["fid", "id_import", "source_import", "import_valid", "date_import", "date_maj", "id_releve", "id_occurrence"]


def repeated_sightings(stg: DataFrame) -> DataFrame:
    """Rows that repeat another row's record: fid, kept_fid and kept_loaded.

    Rows are one record when all columns but ``ENTRY_COLUMNS`` are equal, NULLs included.  Its lowest loaded
    fid is kept, or its lowest fid if none is loaded; ``kept_loaded`` tells which.  Records are compared by
    their digest, and only those whose hash occurs twice, so no whole row leaves its task.
    """
    record = [c for c in stg.columns if c not in ENTRY_COLUMNS]
    hashed = stg.select("fid", "date_import", F.xxhash64(*record).alias("_ff_h"), row_digest(stg, record).alias("_ff_k"))
    twice = hashed.groupBy("_ff_h").count().filter("count > 1").select("_ff_h")
    # A semi join would be moved below the digest, and then shuffle the whole rows.
    alike = checkpoint(hashed.join(twice, "_ff_h").drop("_ff_h"))
    first = F.min(F.struct(F.col("date_import").isNull().alias("open"), "fid"))
    kept = alike.groupBy("_ff_k").agg(first.alias("kept"))
    return alike.join(kept, "_ff_k").filter("fid <> kept.fid").select(
        "fid", F.col("kept.fid").alias("kept_fid"), (~F.col("kept.open")).alias("kept_loaded")
    )


def delete_cascade(child: DataFrame, fk: str, deleted: DataFrame, deleted_key: str) -> DataFrame:
    """Child rows removed with their deleted parent (``ON DELETE CASCADE``); NULL keys never go."""
    gone = deleted.select(F.col(deleted_key).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
    return child.join(gone, fk, "left_semi")


def delete_set_null(child: DataFrame, fk: str, deleted: DataFrame, deleted_key: str) -> DataFrame:
    """``ON DELETE SET NULL``: the key of rows whose parent is deleted becomes NULL; all else stays."""
    gone = deleted.select(F.col(deleted_key).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
    gone = gone.withColumn("_ff_gone", F.lit(True))
    joined = child.join(gone, fk, "left")
    return joined.withColumn(fk, F.when(F.col("_ff_gone").isNull(), F.col(fk))).select(*child.columns)


def delete_restrict(child: DataFrame, fk: str, candidates: DataFrame, key: str) -> DataFrame:
    """Candidates still referenced by child rows (``NO ACTION``): id, n_rows.

    Child references are counted per key first (partial aggregation), then
    joined to the candidates.
    """
    refs = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
    return candidates.select(F.col(key).alias("id")).distinct().join(refs, "id")
