"""Properties of the sighting and survey loads on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from faunaflow.operators.sightings import EVENT_KEY
from faunaflow.plans import load_queries as L
from faunaflow.plans.runs import Run, RunStopped
from faunaflow.plans.sightings import SightingDims, SightingTargets, import_sightings
from faunaflow.session import new_run_dir
from faunaflow.sources.tables import Tables
from tests import builders as B


@pytest.fixture(scope="module")
def full_load(spark, small_dir):
    t = Tables(spark, small_dir)
    run = Run(spark, new_run_dir(spark, "test-load"))
    load = import_sightings(spark, t.sighting_staging, SightingDims.from_tables(t), run, dt.date(2025, 1, 1))
    return t, load


def test_each_taken_row_in_one_event_and_ids_unique(full_load):
    t, load = full_load
    members = load.events.select("id_releve", F.explode("fids_import").alias("fid"))
    assert members.count() == members.select("fid").distinct().count()
    for table, col in ((load.events, "id_releve"), (load.occurrences, "id_occurrence"), (load.countings, "id_counting")):
        assert table.count() == table.select(col).distinct().count()
    ids = [r.id_counting for r in load.countings.orderBy("id_counting").collect()]
    assert ids == list(range(1, len(ids) + 1))
    top = t.sighting_staging.agg(F.max("id_releve")).first()[0] or 0
    assert load.events.agg(F.min("id_releve")).first()[0] == top + 1


def test_rows_of_one_event_share_its_key(full_load):
    _, load = full_load
    staged = load.staging.join(load.events.select("id_releve", F.explode("fids_import").alias("fid")), ["fid", "id_releve"])
    keys = [c for c in EVENT_KEY if c not in ("observers_label", "observers_txt", "altitude_min", "altitude_max")]
    per_event = staged.groupBy("id_releve").agg(*[F.countDistinct(F.to_json(F.struct(c))).alias(c) for c in keys])
    assert per_event.filter(" OR ".join(f"{c} > 1" for c in keys)).count() == 0


def test_no_orphans_and_stamps(full_load):
    _, load = full_load
    assert load.countings.join(load.occurrences, "id_occurrence", "left_anti").join(
        load.staging.filter(F.col("id_occurrence").isNotNull()), "id_occurrence", "left_anti").count() == 0
    linked = load.staging.filter(F.col("id_occurrence").isNotNull())
    assert linked.filter(F.col("date_import").isNull()).count() == 0
    counted = load.links.join(load.staging, "fid")
    assert counted.filter(F.col("date_import") != F.lit(dt.date(2025, 1, 1))).count() == 0


def test_second_run_is_idle(spark, full_load):
    t, load = full_load
    again = import_sightings(spark, load.staging, SightingDims.from_tables(t),
                             Run(spark, new_run_dir(spark, "test-again")), dt.date(2025, 1, 2))
    assert again.idle


def test_idle_run_writes_nothing(spark, full_load):
    """Rows held back before stay held back; a row corrected since then is loaded."""
    t, load = full_load
    dims, held = SightingDims.from_tables(t), SightingTargets(quarantine=load.quarantine)
    assert load.quarantine.count() > 0
    run_dir = new_run_dir(spark, "test-idle")
    assert import_sightings(spark, load.staging, dims, Run(spark, run_dir), dt.date(2025, 1, 2), held).idle
    assert not os.path.exists(run_dir)
    unstamped = load.staging.filter("date_import IS NULL").select("fid")
    wrong = load.quarantine.filter("size(violations) = 1 AND violations[0].column_name = 'cd_nom'").join(unstamped, "fid").first().fid
    taxon = t.taxa.first().cd_nom
    corrected = load.staging.withColumn("cd_nom", F.when(F.col("fid") == wrong, taxon).otherwise(F.col("cd_nom")))
    again = import_sightings(spark, corrected, dims, Run(spark, run_dir), dt.date(2025, 1, 2), held)
    assert [r.fid for r in again.rows.collect()] == [wrong] and again.quarantine.filter(F.col("fid") == wrong).count() == 0


def test_batch_of_bad_rows_is_quarantined(spark, tmp_path):
    """Made-up rows, none of which can be loaded."""
    dims = SightingDims(B.terms(spark), B.persons(spark), B.taxa(spark), B.habitats(spark), B.datasets(spark), B.terrain(spark))
    rows = B.sighting_rows(spark, [{"fid": 1, "count_min": None}, {"fid": 2, "id_dataset": 77}, {"fid": 3, "altitude_max": 1}])
    load = import_sightings(spark, rows, dims, Run(spark, str(tmp_path / "run")), dt.date(2025, 1, 1))
    assert load.idle and load.staging.exceptAll(rows).count() == 0
    found = {r.fid: [(v.rule, v.column_name) for v in r.violations] for r in load.quarantine.collect()}
    assert found == {1: [("required", "count_min")], 2: [("foreign_key", "id_dataset")], 3: [("altitude_order", "altitude_max")]}


@pytest.mark.parametrize("stop_after", ["checked", "events", "members", "numbered", "occurrences", "countings"])
def test_stopped_run_resumes_to_the_same_result(spark, small_dir, full_load, stop_after):
    t, load = full_load
    dims = SightingDims.from_tables(t)
    run_dir = new_run_dir(spark, "test-resume")
    with pytest.raises(RunStopped):
        import_sightings(spark, t.sighting_staging, dims, Run(spark, run_dir, stop_after=stop_after), dt.date(2025, 1, 1))
    resumed = import_sightings(spark, t.sighting_staging, dims, Run(spark, run_dir), dt.date(2025, 1, 1))
    cols = ["fid", "id_releve", "id_occurrence", "date_import"]
    assert sorted(resumed.staging.select(cols).collect()) == sorted(load.staging.select(cols).collect())
    assert resumed.countings.count() == load.countings.count()
    assert sorted(resumed.events.collect()) == sorted(load.events.collect())


def test_incremental_runs(spark, small_dir):
    out = L.incremental_loads(spark, small_dir)
    rows = out.collect()
    assert len(rows) == out.select("fid").distinct().count()
    first = [r for r in rows if r.run == 1]
    second = [r for r in rows if r.run == 2]
    assert first and second
    ev1 = {r.id_releve for r in first}
    new_events_2 = {r.id_releve for r in second} - {r.id_releve for r in rows if r.run != 2}
    assert min(new_events_2) > max(r.id_releve for r in first)
    assert min(r.id_counting for r in second if r.id_counting) > max(r.id_counting for r in first if r.id_counting)
    assert all(r.date_import == dt.date(2025, 1, 1) for r in first)
    assert all(r.date_import == dt.date(2025, 2, 1) for r in second)


def test_sightings_that_are_not_loaded_keep_their_values(spark, small_dir, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from faunaflow.plans.runs import Run
    from faunaflow.plans.sightings import SightingDims, import_sightings
    from faunaflow.sources.tables import Tables

    t, day = Tables(spark, small_dir), dt.date(2031, 5, 6)
    load = import_sightings(spark, t.sighting_staging, SightingDims.from_tables(t), Run(spark, str(tmp_path / "run")), day)
    left = load.staging.filter(~F.col("date_import").eqNullSafe(F.lit(day)))
    assert left.count() > 0 and left.exceptAll(t.sighting_staging).count() == 0
