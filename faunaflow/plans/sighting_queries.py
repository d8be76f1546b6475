"""Sighting jobs that read a folder of tables and return one result DataFrame.

Each function takes ``(spark, tables_dir)``; the folder holds one Parquet file
per table (``sighting_staging.parquet``, ``terms.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.operators import geo, quality
from faunaflow.operators import sightings as S
from faunaflow.operators.tables import checkpoint, max_id
from faunaflow.operators.vocabulary import apply_defaults
from faunaflow.functions.geometry import LAMBERT93
from faunaflow.sources.schemas import COUNTING_TERMS, OCCURRENCE_TERMS, SIGHTING_STAGING, VOCABULARY_COLUMNS, VOCABULARY_TYPES
from faunaflow.sources.tables import Tables


def prepare_sightings(stg: DataFrame, terms: DataFrame, terrain: DataFrame) -> DataFrame:
    """Defaults, then the altitude fills in their required order, then default observers."""
    out = apply_defaults(stg, terms)
    out = S.fill_point_altitude(out)
    out = geo.fill_altitudes(out, terrain)
    return S.default_observers(out)


def pending_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows validated and not yet loaded: fid, id_releve, id_occurrence."""
    stg = Tables(spark, tables_dir).sighting_staging
    return S.pending_rows(stg).select("fid", "id_releve", "id_occurrence")


def unlinked_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no occurrence yet, for review: fid, import_valid, date_import, id_releve."""
    stg = Tables(spark, tables_dir).sighting_staging
    return S.unlinked_rows(stg).select("fid", "import_valid", "date_import", "id_releve")


def apply_sighting_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staging row with omitted flags and vocabulary terms filled by their defaults."""
    t = Tables(spark, tables_dir)
    return apply_defaults(t.sighting_staging, t.terms).select("fid", "import_valid", "presence", *VOCABULARY_COLUMNS)


def point_altitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staging row after copying the minimum altitude of pending points to a missing maximum."""
    stg = Tables(spark, tables_dir).sighting_staging
    return S.fill_point_altitude(stg).select("fid", "altitude_min", "altitude_max")


def terrain_altitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staging row after the point copy and the terrain fill of missing altitude bounds."""
    t = Tables(spark, tables_dir)
    stg = S.fill_point_altitude(t.sighting_staging.select("fid", "import_valid", "date_import", "geom_local",
                                                          "altitude_min", "altitude_max"))
    return geo.fill_altitudes(stg, t.terrain).select("fid", "altitude_min", "altitude_max")


def altitude_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rows whose altitude bounds end in the wrong order after the fills."""
    t = Tables(spark, tables_dir)
    stg = S.fill_point_altitude(t.sighting_staging)
    filled = geo.fill_altitudes(stg, t.terrain)
    return S.pending_rows(filled).filter(geo.altitude_out_of_order()).select("fid", "altitude_min", "altitude_max")


def repeated_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings entered more than once, each with the row that stands for its record."""
    return quality.repeated_sightings(Tables(spark, tables_dir).sighting_staging)


def observers_defaulted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staging row with the digitiser standing in for a missing observer array."""
    stg = Tables(spark, tables_dir).sighting_staging
    return S.default_observers(stg).select("fid", "observers")


def sighting_dates_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staging row's start and end split into calendar dates and wall-clock hours."""
    stg = Tables(spark, tables_dir).sighting_staging
    return S.split_date_time(stg).select("fid", "date_min_day", "date_max_day", "hour_min", "hour_max")


def pending_observer_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending row, its observers as one sorted text of names."""
    t = Tables(spark, tables_dir)
    rows = S.pending_rows(S.default_observers(t.sighting_staging.select(
        "fid", "import_valid", "date_import", "observers", "id_digitiser")))
    return S.observer_labels(rows, t.persons).select("fid", "observers_label")


def survey_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rows without an event grouped into survey events, numbered from 1, with their fids."""
    t = Tables(spark, tables_dir)
    stg = prepare_sightings(t.sighting_staging, t.terms, t.terrain)
    # The prepared rows feed both the grouping and the linking; materialise them once.
    rows = checkpoint(S.pending_rows(stg).filter(F.col("id_releve").isNull()).select("fid", *S.EVENT_INPUT))
    events, members = S.build_events(rows, t.persons, start=1)
    return events.join(S.fid_lists(members, "id_releve"), "id_releve")


def event_observers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (event, person) pairs of pending rows already linked to an event."""
    stg = Tables(spark, tables_dir).sighting_staging.select("fid", "import_valid", "date_import", "id_releve",
                                                            "observers", "id_digitiser")
    rows = S.pending_rows(S.default_observers(stg))
    return S.build_event_observers(rows).select("id_releve", "id_role")


def _linked_pending(t: Tables) -> DataFrame:
    stg = apply_defaults(t.sighting_staging, t.terms)
    return S.pending_rows(stg)


def occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One occurrence per pending row linked to an event and not yet to an occurrence."""
    t = Tables(spark, tables_dir)
    rows = _linked_pending(t).filter(F.col("id_releve").isNotNull() & F.col("id_occurrence").isNull())
    start = max_id(t.sighting_staging, "id_occurrence") + 1
    return S.build_occurrences(rows, t.taxa, start)


def grouped_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences shared by rows of one event with equal taxon attributes, with their fids."""
    t = Tables(spark, tables_dir)
    rows = _linked_pending(t).filter(F.col("id_releve").isNotNull() & F.col("id_occurrence").isNull())
    start = max_id(t.sighting_staging, "id_occurrence") + 1
    occ, members = S.build_grouped_occurrences(rows, t.taxa, start)
    return occ.join(S.fid_lists(members, "id_occurrence"), "id_occurrence")


def countings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One counting per pending row holding an occurrence, numbered from 1."""
    t = Tables(spark, tables_dir)
    rows = _linked_pending(t).filter(F.col("id_occurrence").isNotNull())
    return S.build_countings(rows, 1)


def wgs84_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Lambert-93 sighting vertex as longitude and latitude degrees."""
    stg = Tables(spark, tables_dir).sighting_staging
    return geo.reproject_vertices(stg)


def invalid_geometries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sighting geometries that are not valid simple features, with the reason."""
    stg = Tables(spark, tables_dir).sighting_staging.select("fid", "geom_local")
    return geo.find_invalid_geometries(stg)


def repaired_geometries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invalid sighting geometries after repair, with the reason each was repaired."""
    stg = Tables(spark, tables_dir).sighting_staging.select("fid", "geom_local")
    fixed = geo.repair_geometries(stg)
    return fixed.filter(F.col("repair_reason").isNotNull()).select("fid", "repair_reason", "geom_local")




# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements over the same tables (one view per table), used
# by the tests to check the jobs above.


def _defaults_sql() -> str:
    """``SELECT *`` of the staging table with omitted flags and terms filled, as DuckDB SQL."""
    fills = ", ".join(
        f"coalesce({c}, (SELECT min(id_nomenclature) FROM terms WHERE is_default AND type_mnemonique = '{t}')) AS {c}"
        for c, t in VOCABULARY_TYPES.items()
    )
    return (
        "SELECT * REPLACE (coalesce(import_valid, false) AS import_valid, coalesce(presence, false) AS presence, "
        f"{fills}) FROM sighting_staging"
    )


def _hour_sql(ts: str) -> str:
    frac = f"CASE WHEN microsecond({ts}) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(microsecond({ts}) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END"
    return f"CASE WHEN {ts} = date_trunc('day', {ts}) THEN NULL ELSE strftime({ts}, '%H:%M:%S') || {frac} END"


PENDING = "import_valid IS TRUE AND date_import IS NULL"

PENDING_SIGHTINGS_SQL = f"SELECT fid, id_releve, id_occurrence FROM sighting_staging WHERE {PENDING}"

UNLINKED_SIGHTINGS_SQL = (
    "SELECT fid, import_valid, date_import, id_releve FROM sighting_staging WHERE id_occurrence IS NULL"
)

SIGHTING_DEFAULTS_SQL = f"SELECT fid, import_valid, presence, {', '.join(VOCABULARY_COLUMNS)} FROM ({_defaults_sql()})"

POINT_ALTITUDES_SQL = f"""
SELECT fid, altitude_min,
       CASE WHEN {PENDING} AND geom_local.gtype = 'Point' AND altitude_min IS NOT NULL AND altitude_max IS NULL
            THEN altitude_min ELSE altitude_max END AS altitude_max
FROM sighting_staging
"""

DEFAULTED_OBSERVERS_SQL = f"""
SELECT fid, CASE WHEN {PENDING} AND observers IS NULL THEN [id_digitiser] ELSE observers END AS observers
FROM sighting_staging
"""

DATES_HOURS_SQL = f"""
SELECT fid,
       CAST(date_min AS DATE) AS date_min_day,
       CAST(coalesce(date_max, date_min) AS DATE) AS date_max_day,
       {_hour_sql('date_min')} AS hour_min,
       {_hour_sql('coalesce(date_max, date_min)')} AS hour_max
FROM sighting_staging
"""

OBSERVER_LABELS_SQL = f"""
WITH p AS (
  SELECT fid, CASE WHEN observers IS NULL THEN [id_digitiser] ELSE observers END AS obs
  FROM sighting_staging WHERE {PENDING}),
e AS (SELECT fid, unnest(obs) AS id_role FROM p),
l AS (
  SELECT e.fid, string_agg(DISTINCT r.nom_role || ' ' || r.prenom_role, ', ' ORDER BY r.nom_role || ' ' || r.prenom_role) AS lab
  FROM e JOIN persons r ON r.id_role = e.id_role GROUP BY e.fid)
SELECT p.fid, l.lab AS observers_label FROM p LEFT JOIN l USING (fid)
"""

EVENT_OBSERVERS_SQL = f"""
WITH p AS (
  SELECT id_releve, CASE WHEN observers IS NULL THEN [id_digitiser] ELSE observers END AS obs
  FROM sighting_staging WHERE {PENDING} AND id_releve IS NOT NULL)
SELECT DISTINCT id_releve, id_role FROM (SELECT id_releve, unnest(obs) AS id_role FROM p) WHERE id_role IS NOT NULL
"""

OCCURRENCES_SQL = f"""
WITH ad AS ({_defaults_sql()}),
r AS (SELECT * FROM ad WHERE {PENDING} AND id_releve IS NOT NULL AND id_occurrence IS NULL)
SELECT (SELECT coalesce(max(id_occurrence), 0) FROM sighting_staging) + row_number() OVER (ORDER BY r.id_releve, r.fid) AS id_occurrence,
       r.id_releve, {', '.join('r.' + c for c in OCCURRENCE_TERMS)},
       r.determiner, r.cd_nom, coalesce(r.nom_cite, t.nom_valide) AS nom_cite, coalesce(r.meta_v_taxref, 17) AS meta_v_taxref,
       r.non_digital_proof, r.comment, r.fid AS fid_import
FROM r LEFT JOIN taxa t ON t.cd_nom = r.cd_nom
"""

GROUPED_OCCURRENCES_SQL = f"""
WITH ad AS ({_defaults_sql()}),
r AS (
  SELECT ad.* REPLACE (coalesce(ad.nom_cite, t.nom_valide) AS nom_cite, coalesce(ad.meta_v_taxref, 17) AS meta_v_taxref)
  FROM ad LEFT JOIN taxa t ON t.cd_nom = ad.cd_nom
  WHERE {PENDING} AND id_releve IS NOT NULL AND id_occurrence IS NULL),
g AS (
  SELECT id_releve, {', '.join(OCCURRENCE_TERMS)}, determiner, cd_nom, nom_cite, meta_v_taxref, non_digital_proof, comment,
         min(fid) AS first_fid, list_sort(list(fid)) AS fids_import
  FROM r GROUP BY ALL)
SELECT (SELECT coalesce(max(id_occurrence), 0) FROM sighting_staging)
         + row_number() OVER (ORDER BY id_releve, first_fid) AS id_occurrence,
       id_releve, {', '.join(OCCURRENCE_TERMS)}, determiner, cd_nom, nom_cite, meta_v_taxref, non_digital_proof, comment,
       fids_import
FROM g
"""

COUNTINGS_SQL = f"""
WITH ad AS ({_defaults_sql()})
SELECT row_number() OVER (ORDER BY id_occurrence, fid) AS id_counting, id_occurrence,
       {', '.join(COUNTING_TERMS)}, count_min, count_max,
       CASE WHEN presence THEN 'présence' ELSE 'dénombrement' END AS presence_label, fid AS fid_import
FROM ad WHERE {PENDING} AND id_occurrence IS NOT NULL
"""


def _lonlat_sql() -> str:
    k = LAMBERT93
    steps = []
    prev = "phi0"
    for i in range(1, 16):
        s = f"{k['e']!r} * sin({prev})"
        steps.append(
            f"i{i} AS (SELECT *, pi() / 2 - 2 * atan(t * pow((1 - {s}) / (1 + {s}), {k['e'] / 2!r})) AS phi{i} FROM i{i - 1})"
        )
        prev = f"phi{i}"
    return f"""
WITH g AS (SELECT fid, geom_local.parts AS ps FROM sighting_staging WHERE geom_local.srid = 2154),
p AS (SELECT fid, generate_subscripts(ps, 1) - 1 AS part, unnest(ps) AS pr FROM g),
r AS (SELECT fid, part, generate_subscripts(pr, 1) - 1 AS ring, unnest(pr) AS rg FROM p),
v AS (SELECT fid, part, ring, generate_subscripts(rg, 1) - 1 AS vertex, unnest(rg) AS vt FROM r),
i0 AS (
  SELECT fid, part, ring, vertex, vt.x - 700000.0 AS dx, {k['ys']!r} - vt.y AS dy,
         pow(sqrt((vt.x - 700000.0) ^ 2 + ({k['ys']!r} - vt.y) ^ 2) / {k['c']!r}, 1.0 / {k['n']!r}) AS t,
         pi() / 2 - 2 * atan(pow(sqrt((vt.x - 700000.0) ^ 2 + ({k['ys']!r} - vt.y) ^ 2) / {k['c']!r}, 1.0 / {k['n']!r})) AS phi0
  FROM v),
{', '.join(steps)}
SELECT fid, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring, CAST(vertex AS INTEGER) AS vertex,
       3.0 + degrees(atan2(dx, dy) / {k['n']!r}) AS lon, degrees({prev}) AS lat
FROM i15
"""


WGS84_VERTICES_SQL = _lonlat_sql()

_RECORD = ", ".join(f.name for f in SIGHTING_STAGING if f.name not in quality.ENTRY_COLUMNS)
REPEATED_ENTRIES_SQL = f"""
WITH k AS (SELECT fid, first_value(fid) OVER w AS kept_fid, first_value(date_import IS NOT NULL) OVER w AS kept_loaded
           FROM sighting_staging WINDOW w AS (PARTITION BY {_RECORD} ORDER BY date_import IS NULL, fid))
SELECT * FROM k WHERE fid <> kept_fid
"""
