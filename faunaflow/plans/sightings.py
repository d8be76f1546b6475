"""The sighting load as one restartable job, and the loads built on it.

Order of work (each level's output is written once and read back):

1. defaults, the point-altitude copy, the terrain fill and default observers,
   then every rule, in one pass over the pending rows (``checked``);
2. rows free of errors and with altitudes in order are taken; the others are
   quarantined with their violations;
3. taken rows without an event are grouped into new events;
4. taken rows with an event and no occurrence get one each;
5. every taken row holding an occurrence gets one counting;
6. event-observer pairs not yet in the bridge are appended;
7. the new staging version: ids written back and loaded rows stamped.

Events, occurrences and countings are numbered on ids and digests alone, which then
meet the whole rows once; an event takes its values from its first row.  A run stopped
between steps and started again reads the finished steps back, so it never creates an
event, occurrence or counting twice; the run is complete only once its staging version
is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.operators import geo, quality
from faunaflow.operators import sightings as S
from faunaflow.operators.tables import append_if_absent, assign_ids, max_ids
from faunaflow.operators.vocabulary import apply_defaults
from faunaflow.plans.runs import Run
from faunaflow.sources.schemas import VOCABULARY_COLUMNS
from faunaflow.sources.tables import Tables

EVENT_COLUMNS = [
    "id_releve",
    "id_dataset",
    "id_digitiser",
    "observers_txt",
    "id_nomenclature_tech_collect_campanule",
    "id_nomenclature_grp_typ",
    "id_nomenclature_geo_object_nature",
    "grp_method",
    "date_min",
    "date_max",
    "hour_min",
    "hour_max",
    "cd_hab",
    "altitude_min",
    "altitude_max",
    "place_name",
    "meta_device_entry",
    "id_module",
    "geom_local",
]


@dataclass
class SightingDims:
    """Reference tables the sighting load reads."""

    terms: DataFrame
    persons: DataFrame
    taxa: DataFrame
    habitats: DataFrame
    datasets: DataFrame
    terrain: DataFrame

    @classmethod
    def from_tables(cls, t: Tables) -> "SightingDims":
        return cls(
            terms=t.terms,
            persons=t.persons,
            taxa=t.taxa,
            habitats=t.habitats,
            datasets=t.datasets,
            terrain=t.terrain,
        )

    def as_map(self) -> dict[str, DataFrame]:
        return {
            "terms": self.terms,
            "persons": self.persons,
            "taxa": self.taxa,
            "habitats": self.habitats,
            "datasets": self.datasets,
        }


@dataclass
class SightingTargets:
    """Target tables of the sighting load, and the rows it held back before; ``None`` means empty."""

    events: DataFrame | None = None
    event_observers: DataFrame | None = None
    occurrences: DataFrame | None = None
    countings: DataFrame | None = None
    quarantine: DataFrame | None = None


@dataclass
class SightingLoad:
    """What one run wrote: the new staging version, the targets it appended, and the quarantine."""

    staging: DataFrame
    events: DataFrame | None
    event_observers: DataFrame | None
    occurrences: DataFrame | None
    countings: DataFrame | None
    quarantine: DataFrame | None
    rows: DataFrame | None  # the loaded rows after defaults and fills, with their three ids
    idle: bool = False

    @property
    def links(self) -> DataFrame | None:
        """(fid, id_counting) of the countings made by this run."""
        return None if self.rows is None else self.rows.select("fid", "id_counting")


def prepare_sightings(stg: DataFrame, dims: SightingDims) -> DataFrame:
    """The altitude fills in their required order, then default observers and terms."""
    out = S.fill_point_altitude(stg)
    out = geo.fill_altitudes(out, dims.terrain)
    return apply_defaults(S.default_observers(out), dims.terms)


#: Columns whose NULLs ``prepare_sightings`` fills; a row that is held back keeps them as given.
FILLED_COLUMNS = ["import_valid", "presence", *VOCABULARY_COLUMNS, "altitude_min", "altitude_max", "observers"]


def missing_values() -> Column:
    """Which of ``FILLED_COLUMNS`` are NULL, one bit each: all that is needed to undo the fills."""
    bits = [F.shiftleft(F.col(c).isNull().cast("int"), i) for i, c in enumerate(FILLED_COLUMNS)]
    return reduce(Column.bitwiseOR, bits)


def without_fills(rows: DataFrame, missing: str) -> DataFrame:
    """``rows`` as they were before ``prepare_sightings``, by the ``missing_values`` of that time."""
    was_null = {c: F.col(missing).bitwiseAND(1 << i) != 0 for i, c in enumerate(FILLED_COLUMNS)}
    return rows.withColumns({c: F.when(~null, F.col(c)) for c, null in was_null.items()})


def _top(df: DataFrame | None, col: str) -> int:
    return 0 if df is None else max_ids(df, [col])[col]


def checked_sightings(pending: DataFrame, dims: SightingDims) -> DataFrame:
    """Pending rows after defaults and fills, with ``_ff_taken``: whether the load can take them."""
    out = quality.with_sighting_checks(prepare_sightings(pending, dims), dims.as_map(), report=False)
    return out.withColumn("_ff_taken", ~F.col("has_error") & ~geo.altitude_out_of_order()).drop("has_error")


def quarantined_sightings(checked: DataFrame, dims: SightingDims) -> DataFrame:
    """The rows of ``checked_sightings`` that can't be taken, each with its errors."""
    rows = quality.with_sighting_checks(checked.filter("NOT _ff_taken").drop("_ff_taken"), dims.as_map())
    return rows.select("fid", F.filter("violations", lambda v: v["severity"] == quality.ERROR).alias("violations"))


def import_sightings(
    spark: SparkSession,
    stg: DataFrame,
    dims: SightingDims,
    run: Run,
    run_date: dt.date,
    targets: SightingTargets | None = None,
    floors: dict[str, int] | None = None,
) -> SightingLoad:
    """Load the pending rows of ``stg``; see the module docstring for the steps.

    Event and occurrence ids continue after the largest id in the staging table
    or the existing targets; counting ids after the existing countings (from 1).
    ``floors`` raises those starting points (largest ids used elsewhere, as by
    earlier batches of a stream).

    A run without a row to load or stamp is idle and leaves the staging table as it
    is.  It writes its quarantine, unless ``targets.quarantine`` lists the same
    errors already: then it writes nothing at all.
    """
    floors = floors or {}
    targets = targets or SightingTargets()
    cols = stg.columns
    day = F.lit(run_date).cast("date")
    pending = S.pending_rows(stg)
    to_stamp = F.col("id_occurrence").isNotNull() & F.col("date_import").isNull()
    idle = SightingLoad(stg, None, None, None, None, targets.quarantine, None, idle=True)

    stamps = stg.select("import_valid", "date_import", "id_occurrence").filter(to_stamp).limit(1).count() > 0
    if not stamps and _settled(pending, dims, targets.quarantine):
        return idle

    rows = run.work("checked", lambda: checked_sightings(pending.withColumn("_ff_missing", missing_values()), dims))
    taken = rows.filter("_ff_taken").drop("_ff_missing")
    quarantine = run.step("quarantine", lambda: quarantined_sightings(rows.drop("_ff_missing"), dims))

    def left_as_given() -> DataFrame:
        held_back = without_fills(rows.filter("NOT _ff_taken"), "_ff_missing")
        return stg.filter(~S.is_pending()).unionByName(held_back.select(*cols))

    if taken.limit(1).count() == 0:
        if not stamps:
            return replace(idle, quarantine=quarantine)
        out = run.step("staging", lambda: S.stamp_imported(stg, day))
        return SightingLoad(out, None, None, None, None, quarantine, None)

    top = max_ids(stg, ["id_releve", "id_occurrence"])
    event_start = max(top["id_releve"], _top(targets.events, "id_releve"), floors.get("id_releve", 0)) + 1
    occ_start = max(top["id_occurrence"], _top(targets.occurrences, "id_occurrence"), floors.get("id_occurrence", 0)) + 1
    counting_start = max(_top(targets.countings, "id_counting"), floors.get("id_counting", 0)) + 1

    # Up to "numbered" only ids and digests are moved; there they meet the whole rows once.
    fresh = taken.filter(F.col("id_releve").isNull()).select("fid", *S.EVENT_INPUT)
    short = run.work("event_digests", lambda: S.short_event_keys(S.observer_labels(fresh, dims.persons)))
    keys = run.work("event_keys", lambda: S.number_groups(short, S.SHORT_EVENT_KEY, S.event_order(), "id_releve", event_start))
    members = run.work("members", lambda: S.link_groups(short, S.SHORT_EVENT_KEY, keys, "id_releve").select("fid", "id_releve"))

    def occurrence_ids() -> DataFrame:
        held = taken.filter(F.col("id_releve").isNotNull()).select("fid", "id_releve", "id_occurrence")
        lacking = members.unionByName(held.filter(F.col("id_occurrence").isNull()).drop("id_occurrence"))
        made = assign_ids(lacking, ["id_releve", "fid"], "id_occurrence", occ_start).withColumn("_ff_new", F.lit(True))
        return made.unionByName(held.filter(F.col("id_occurrence").isNotNull()).withColumn("_ff_new", F.lit(False)))

    occurrence_rows = run.work("occurrence_ids", occurrence_ids)
    ids = run.work(
        "counting_ids", lambda: assign_ids(occurrence_rows, ["id_occurrence", "fid"], "id_counting", counting_start)
    )

    def with_ids() -> DataFrame:
        # The first row of each new event brings the event's list of rows.
        lists = S.fid_lists(members, "id_releve").select(F.col("fids_import")[0].alias("fid"), "fids_import")
        return taken.drop("id_releve", "id_occurrence", "_ff_taken").join(ids.join(lists, "fid", "left"), "fid")

    numbered = run.work("numbered", with_ids)
    firsts = S.observer_labels(numbered.filter(F.col("fids_import").isNotNull()), dims.persons)
    new_events = run.step(
        "events",
        lambda: S.event_rows(firsts, "fids_import").select(
            *EVENT_COLUMNS, geo.to_wgs84(F.col("geom_local")).alias("geom_4326"), "fids_import"
        ),
    )

    def bridge() -> DataFrame:
        pairs = S.build_event_observers(numbered)
        if targets.event_observers is None:
            return pairs
        return append_if_absent(targets.event_observers, pairs, ["id_releve", "id_role"])

    new_bridge = run.step("event_observers", bridge)
    new_occ = run.step(
        "occurrences",
        lambda: S.with_filled_taxon(numbered.filter("_ff_new"), dims.taxa).select(
            *S.OCCURRENCE_COLUMNS, F.col("fid").alias("fid_import")
        ),
    )
    new_countings = run.step(
        "countings",
        lambda: numbered.select(
            *S.COUNTING_COLUMNS, S.presence_label().alias("presence_label"), F.col("fid").alias("fid_import")
        ),
    )
    out = run.step(
        "staging", lambda: S.stamp_imported(left_as_given().unionByName(numbered.select(*cols)), day)
    )
    return SightingLoad(out, new_events, new_bridge, new_occ, new_countings, quarantine, numbered)


def _settled(pending: DataFrame, dims: SightingDims, known: DataFrame | None) -> bool:
    """Whether every pending row was quarantined before and still has the same errors; only such rows are checked here."""
    new = pending.select("fid")
    if known is not None:
        new = new.join(known, "fid", "left_anti")
    if new.limit(1).count():
        return False
    if known is None or pending.limit(1).count() == 0:
        return True
    rows = checked_sightings(pending, dims)
    errors = quarantined_sightings(rows, dims)
    unchanged = errors.join(known, ["fid", "violations"], "left_semi")
    return pending.select("fid").join(unchanged, "fid", "left_anti").limit(1).count() == 0


def import_verified_sightings(
    spark: SparkSession, stg: DataFrame, dims: SightingDims, run: Run, run_date: dt.date
) -> SightingLoad:
    """Take drafts to loaded records: mark those without errors as valid, repair shapes, then load.

    Altitudes and events use the repaired shapes, and so does the new staging version.
    """
    marked = run.work("marked", lambda: quality.mark_valid(stg, dims.as_map()))
    repaired = run.work("repaired", lambda: geo.repair_geometries(marked).select(*stg.columns))
    return import_sightings(spark, repaired, dims, run, run_date)


def merged(old: DataFrame | None, new: DataFrame | None) -> DataFrame | None:
    """A target after appending ``new`` to ``old``."""
    if new is None:
        return old
    if old is None:
        return new
    return old.unionByName(new)
