"""Load jobs over a folder of tables: full, site-inventory, incremental and resumed loads.

Each job writes its runs under the session's shared work folder and returns one
row per staging row with the ids the load gave it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.operators import quality
from faunaflow.operators import sightings as S
from faunaflow.operators.lookups import backfill_ids_from_comment, fill_geometry_from_site
from faunaflow.operators.vocabulary import apply_defaults
from faunaflow.plans.runs import Run, RunStopped
from faunaflow.plans.sightings import (
    SightingDims,
    SightingLoad,
    SightingTargets,
    import_sightings,
    import_verified_sightings,
    merged,
)
from faunaflow.session import new_run_dir
from faunaflow.sources.schemas import VOCABULARY_TYPES
from faunaflow.sources.tables import Tables

FIRST_RUN_DATE = dt.date(2025, 1, 1)
SECOND_RUN_DATE = dt.date(2025, 2, 1)
THIRD_RUN_DATE = dt.date(2025, 3, 1)
FIRST_RUN_EDITED_BEFORE = dt.date(2024, 1, 1)

# Per staging table, the module whose saved records its rows became, and the column of their ids.
RECORDS_OF_STAGING = {
    "sighting_staging": ("sightings", "id_occurrence"),
    "survey_staging": ("sterf", "id_observation"),
}


def row_ids(load: SightingLoad, *carried: str) -> DataFrame:
    """Per staging row after a load: fid, id_releve, id_occurrence, id_counting, date_import and the ``carried`` columns."""
    ids = ["fid", "id_releve", "id_occurrence", "id_counting", "date_import", *carried]
    out = load.staging.select(*[c for c in ids if c != "id_counting"])
    if load.links is None:
        return out.withColumn("id_counting", F.lit(None).cast("long")).select(*ids)
    return out.join(load.links, "fid", "left").select(*ids)


def sighting_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full sighting load on run date 2025-01-01; per staging row, its ids and stamp."""
    t = Tables(spark, tables_dir)
    run = Run(spark, new_run_dir(spark, "sighting-load"))
    load = import_sightings(spark, t.sighting_staging, SightingDims.from_tables(t), run, FIRST_RUN_DATE)
    return row_ids(load)


def verified_sighting_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drafts without errors and pending rows loaded with repaired shapes; per staging row, its state, shape and ids."""
    t = Tables(spark, tables_dir)
    run = Run(spark, new_run_dir(spark, "verified-sighting-load"))
    load = import_verified_sightings(spark, t.sighting_staging, SightingDims.from_tables(t), run, FIRST_RUN_DATE)
    state = load.staging.select("fid", "import_valid", F.col("geom_local.gtype").alias("gtype"))
    return state.join(row_ids(load), "fid")


def site_inventory_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site species lists: pending rows without geometry take their dataset's site, then the full load."""
    t = Tables(spark, tables_dir)
    run = Run(spark, new_run_dir(spark, "site-inventory-load"))
    # The sites stay with their rows through the load, which reads the filled table where it needs it.
    filled = fill_geometry_from_site(t.sighting_staging, t.dataset_areas, t.areas)
    load = import_sightings(spark, filled, SightingDims.from_tables(t), run, FIRST_RUN_DATE)
    return row_ids(load, "id_area").select("fid", "id_area", "id_releve", "id_occurrence", "id_counting", "date_import")


def site_geometries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rows without geometry with the site polygon of their dataset."""
    t = Tables(spark, tables_dir)
    filled = fill_geometry_from_site(
        t.sighting_staging.select("fid", "import_valid", "date_import", "id_dataset", "geom_local"),
        t.dataset_areas,
        t.areas,
    )
    pending = S.pending_rows(t.sighting_staging.select("fid", "import_valid", "date_import", "geom_local")).filter(
        F.col("geom_local").isNull()
    )
    return filled.join(pending.select("fid"), "fid", "left_semi").select("fid", "id_area", "geom_local")


def successive_loads(spark: SparkSession, t: Tables, dims: SightingDims) -> tuple[SightingLoad, SightingLoad]:
    """Run 1 (2025-01-01) over the rows last edited before 2024-01-01, then run 2 (2025-02-01) over the whole table as run 1 left it.

    The staging rows also carry ``unstamped_before``: whether they had no import date before run 1.
    """
    base = t.sighting_staging.withColumn("unstamped_before", F.col("date_import").isNull())
    early = F.coalesce(F.col("date_maj") < F.lit(FIRST_RUN_EDITED_BEFORE), F.lit(False))
    first = import_sightings(spark, base.filter(early), dims, Run(spark, new_run_dir(spark, "incremental-1")),
                             FIRST_RUN_DATE)
    after_first = first.staging.unionByName(base.filter(~early))
    targets = SightingTargets(first.events, first.event_observers, first.occurrences, first.countings)
    second = import_sightings(spark, after_first, dims, Run(spark, new_run_dir(spark, "incremental-2")),
                              SECOND_RUN_DATE, targets)
    return first, second


def incremental_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two successive loads, then an idle third; per staging row, the run that stamped it and its ids.

    The second run continues every id of the first.
    """
    t = Tables(spark, tables_dir)
    dims = SightingDims.from_tables(t)
    first, second = successive_loads(spark, t, dims)
    all_targets = SightingTargets(
        merged(first.events, second.events),
        merged(first.event_observers, second.event_observers),
        merged(first.occurrences, second.occurrences),
        merged(first.countings, second.countings),
        second.quarantine,
    )
    third = import_sightings(spark, second.staging, dims, Run(spark, new_run_dir(spark, "incremental-3")),
                             THIRD_RUN_DATE, all_targets)
    if not third.idle:
        raise RuntimeError("a run after two complete loads found rows to load")
    links = [x.links for x in (first, second) if x.links is not None]
    counts = links[0].unionByName(links[1]) if len(links) == 2 else (links[0] if links else None)
    stamped = second.staging
    run = (
        F.when(F.col("unstamped_before") & (F.col("date_import") == F.lit(FIRST_RUN_DATE)), F.lit(1))
        .when(F.col("unstamped_before") & (F.col("date_import") == F.lit(SECOND_RUN_DATE)), F.lit(2))
        .cast("int")
    )
    out = stamped.select("fid", run.alias("run"), "id_releve", "id_occurrence", "date_import")
    if counts is not None:
        out = out.join(counts, "fid", "left")
    else:
        out = out.withColumn("id_counting", F.lit(None).cast("long"))
    return out.select("fid", "run", "id_releve", "id_occurrence", "id_counting", "date_import")


def resumed_load(spark: SparkSession, tables_dir: str, stop_after: str = "occurrence_ids") -> DataFrame:
    """A sighting load stopped after one step and started again on the same run folder.

    The result equals one uninterrupted load: finished steps are read back, and
    half-loaded staging rows (an event but no occurrence, or no stamp) are
    completed without a second event, occurrence or counting.
    """
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "resumed-load")
    dims = SightingDims.from_tables(t)
    try:
        import_sightings(spark, t.sighting_staging, dims, Run(spark, run_dir, stop_after=stop_after), FIRST_RUN_DATE)
    except RunStopped:
        pass
    load = import_sightings(spark, t.sighting_staging, dims, Run(spark, run_dir), FIRST_RUN_DATE)
    return row_ids(load)


def ids_from_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence and observation ids recovered through the staging ids parked in the comments of saved records.

    One row per row of both staging tables: ``staging_table``, ``fid``, ``id_record``
    (held before or recovered, else NULL) and the cleaned ``comment`` of that record.
    Records that no staging row points to follow with a NULL fid, their comments cleaned as well.
    """
    t = Tables(spark, tables_dir)
    parts = []
    for table, (module, id_col) in RECORDS_OF_STAGING.items():
        records = t.saved_records.filter(F.col("module_code") == module).select(F.col("id_record").alias(id_col), "comment")
        rows, cleaned = backfill_ids_from_comment(getattr(t, table).select("fid", id_col), records, "comment", id_col)
        # Rows without an id match no record; a key of their own keeps them from meeting in one task.
        rows = rows.select("fid", F.col(id_col).alias("held"), F.coalesce(F.col(id_col), -F.col("fid")).alias("key"))
        joined = rows.join(cleaned.withColumn("key", F.col(id_col)), "key", "full")
        parts.append(joined.select(
            F.lit(table).alias("staging_table"), "fid", F.coalesce("held", id_col).alias("id_record"), "comment"
        ))
    return parts[0].unionByName(parts[1])


def observation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per counting made by the 2025-01-01 load, with its occurrence and event.

    Import lineage (fid lists) is left out.  A counting whose occurrence or event came from
    an earlier, stopped run is among them.
    """
    t = Tables(spark, tables_dir)
    dims = SightingDims.from_tables(t)
    run = Run(spark, new_run_dir(spark, "observation-summary"))
    load = import_sightings(spark, t.sighting_staging, dims, run, FIRST_RUN_DATE)
    return flat_countings(spark, load, dims)


def flat_countings(spark: SparkSession, load: SightingLoad, dims: SightingDims) -> DataFrame:
    """The flat rows of the countings that a load made."""
    if load.rows is None:
        return spark.createDataFrame([], FLAT_COLUMNS)
    return flatten_observations(load.rows, dims)


FLAT_COLUMNS = (
    "id_counting bigint, id_occurrence bigint, id_releve bigint, id_dataset bigint, id_digitiser bigint, "
    "observers_txt string, date_min timestamp_ntz, date_max timestamp_ntz, hour_min string, hour_max string, "
    "cd_nom bigint, nom_cite string, count_min int, count_max int, presence_label string"
)


def flatten_observations(rows: DataFrame, dims: SightingDims) -> DataFrame:
    """One flat row per counting, without import lineage, from the loaded rows and their ids.

    All rows of an event share its columns, and an occurrence has those of its row, so the
    tables needn't be joined again.
    """
    out = S.split_date_time(S.observer_labels(S.with_filled_taxon(rows, dims.taxa), dims.persons))
    out = out.withColumns(
        {
            "observers_txt": F.coalesce("observers_txt", "observers_label"),
            "date_max": F.coalesce("date_max", "date_min"),
            "presence_label": S.presence_label(),
        }
    )
    return out.select(*[c.split()[0] for c in FLAT_COLUMNS.split(", ")])


def sighting_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the declared rules by a staging row (after defaults), with its severity."""
    t = Tables(spark, tables_dir)
    dims = SightingDims.from_tables(t)
    checked = quality.with_sighting_checks(apply_defaults(t.sighting_staging, dims.terms), dims.as_map())
    return quality.explode_violations(checked)


def marked_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn drafts that pass the checks into pending rows; per staging row, its import_valid."""
    t = Tables(spark, tables_dir)
    return quality.mark_valid(t.sighting_staging, SightingDims.from_tables(t).as_map()).select("fid", "import_valid")


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statement over the same tables, used by the tests.


def _violations_sql() -> str:
    from faunaflow.plans.sighting_queries import _defaults_sql

    parts = []

    def add(where: str, rule: str, col: str, value: str, severity: str = "error") -> None:
        parts.append(
            f"SELECT fid, '{rule}' AS rule, '{col}' AS column_name, {value} AS value, '{severity}' AS severity "
            f"FROM ad WHERE {where}"
        )

    for c in quality.SIGHTING_REQUIRED + list(VOCABULARY_TYPES):
        add(f"{c} IS NULL", "required", c, "CAST(NULL AS VARCHAR)")
    add("length(meta_device_entry) > 50", "length", "meta_device_entry", "meta_device_entry")
    add("geom_local.srid <> 2154", "srid", "geom_local", "CAST(geom_local.srid AS VARCHAR)")
    add("altitude_max < altitude_min", "altitude_order", "altitude_max", "CAST(altitude_max AS VARCHAR)")
    for c in ("count_min", "count_max"):
        add(f"{c} < 0", "count_negative", c, f"CAST({c} AS VARCHAR)")
    add("count_max < count_min", "count_order", "count_max", "CAST(count_max AS VARCHAR)")
    add("date_max < date_min", "date_order", "date_max", "CAST(date_max AS VARCHAR)")
    for c, (table, key) in quality.SIGHTING_REFERENCES.items():
        add(f"{c} IS NOT NULL AND {c} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)",
            "foreign_key", c, f"CAST({c} AS VARCHAR)")
    for c, t in VOCABULARY_TYPES.items():
        add(f"{c} IS NOT NULL AND {c} NOT IN (SELECT id_nomenclature FROM terms)", "foreign_key", c, f"CAST({c} AS VARCHAR)")
        add(f"{c} IN (SELECT id_nomenclature FROM terms WHERE type_mnemonique IS DISTINCT FROM '{t}')",
            "term_type", c, f"CAST({c} AS VARCHAR)")
    for c in quality.SIGHTING_RECOMMENDED:
        add(f"{c} IS NULL", "required", c, "CAST(NULL AS VARCHAR)", "warning")
    return f"WITH ad AS ({_defaults_sql()})\n" + "\nUNION ALL\n".join(parts)


SIGHTING_VIOLATIONS_SQL = _violations_sql()
MARKED_SIGHTINGS_SQL = f"""
WITH violations AS ({SIGHTING_VIOLATIONS_SQL})
SELECT s.fid,
       CASE WHEN s.date_import IS NULL
             AND NOT EXISTS (SELECT 1 FROM violations v WHERE v.fid = s.fid AND v.severity = 'error')
            THEN true ELSE s.import_valid END AS import_valid
FROM sighting_staging s
"""


def _parked_sql(table: str, module: str, id_col: str) -> str:
    tag = r"\[import:([0-9]*)\]"
    return f"""
SELECT '{table}' AS staging_table, s.fid, coalesce(s.id, r.id_record) AS id_record, r.comment
FROM (SELECT fid, coalesce({id_col}, (
          SELECT min(id_record) FROM saved_records
          WHERE module_code = '{module}' AND try_cast(regexp_extract(comment, '{tag}', 1) AS BIGINT) = fid)) AS id
      FROM {table}) s
FULL JOIN (SELECT id_record, CASE WHEN regexp_matches(comment, '{tag}')
                  THEN nullif(trim(regexp_replace(comment, '\\s*{tag}', '', 'g')), '') ELSE comment END AS comment
           FROM saved_records WHERE module_code = '{module}') r ON r.id_record = s.id
"""


IDS_FROM_COMMENTS_SQL = "UNION ALL".join(_parked_sql(t, *v) for t, v in RECORDS_OF_STAGING.items())
