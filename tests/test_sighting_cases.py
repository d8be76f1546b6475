"""Hand-worked cases of the sighting load and its operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from faunaflow.operators import geo, quality
from faunaflow.operators import sightings as S
from faunaflow.operators.vocabulary import apply_defaults
from faunaflow.plans.runs import Run
from faunaflow.plans.sightings import SightingDims, import_sightings
from faunaflow.session import new_run_dir
from tests import builders as B


def dims(spark, altitude: int = 40) -> SightingDims:
    return SightingDims(
        terms=B.terms(spark),
        persons=B.persons(spark),
        taxa=B.taxa(spark),
        habitats=B.habitats(spark),
        datasets=B.datasets(spark),
        terrain=B.terrain(spark, altitude),
    )


SEVEN = [
    {"fid": 1, "observers": [1, 2]},
    {"fid": 2, "observers": [2, 1, 1]},
    {"fid": 3, "date_min": dt.datetime(2024, 9, 11), "observers": None},
    {"fid": 4, "import_valid": False, "observers": [1, 2]},
    {"fid": 5, "date_import": dt.date(2024, 10, 1), "observers": [1, 2]},
    {"fid": 6, "date_max": dt.datetime(2024, 9, 11, 15, 10), "observers": [1, 2]},
    {"fid": 7, "date_min": dt.datetime(2024, 9, 12, 9), "date_max": dt.datetime(2024, 9, 13), "observers": [3, 99]},
]


def test_seven_row_load(spark):
    stg = B.sighting_rows(spark, SEVEN)
    d = dims(spark)
    run = Run(spark, new_run_dir(spark, "test-seven"))
    load = import_sightings(spark, stg, d, run, dt.date(2025, 1, 1))
    events = {r.id_releve: r for r in load.events.collect()}
    assert sorted(events) == [1, 2, 3, 4]
    assert events[1].fids_import == [1, 2] and events[1].observers_txt == "Durand Sam, Martin Alex"
    assert events[1].hour_min == "15:10:00" and events[1].hour_max == "15:10:00"
    assert events[2].fids_import == [3] and events[2].observers_txt == "Martin Alex"
    assert events[2].hour_min is None and events[2].hour_max is None
    assert events[3].fids_import == [6] and events[3].observers_txt == "Durand Sam, Martin Alex"
    assert events[4].fids_import == [7] and events[4].observers_txt is None
    assert events[4].hour_min == "09:00:00" and events[4].hour_max is None
    assert load.event_observers.count() == 7
    assert load.occurrences.count() == 5
    assert load.countings.count() == 5
    staged = {r.fid: r for r in load.staging.collect()}
    assert staged[4].id_releve is None and staged[4].date_import is None
    assert staged[5].id_releve is None and staged[5].date_import == dt.date(2024, 10, 1)
    assert all(staged[f].date_import == dt.date(2025, 1, 1) for f in (1, 2, 3, 6, 7))
    again = import_sightings(spark, load.staging, d, Run(spark, new_run_dir(spark, "test-seven-2")), dt.date(2025, 1, 2))
    assert again.idle


def test_point_altitudes_and_quarantine(spark):
    rows = [
        {"fid": 1, "altitude_min": 10},
        {"fid": 2},
        {"fid": 3, "altitude_max": 20},
    ]
    stg = B.sighting_rows(spark, rows)
    filled = geo.fill_altitudes(S.fill_point_altitude(stg), B.terrain(spark, 40))
    got = {r.fid: (r.altitude_min, r.altitude_max) for r in filled.collect()}
    assert got == {1: (10, 10), 2: (40, 40), 3: (40, 20)}
    load = import_sightings(spark, stg, dims(spark), Run(spark, new_run_dir(spark, "test-alt")), dt.date(2025, 1, 1))
    assert [r.fid for r in load.quarantine.collect()] == [3]
    assert {r.fid for r in load.links.collect()} == {1, 2}


def test_hours_ignore_session_zone(spark):
    stg = B.sighting_rows(spark, [{"fid": 1, "date_min": dt.datetime(2024, 3, 31, 2, 30)},
                                  {"fid": 2, "date_min": dt.datetime(2024, 3, 31, 2, 30, 0, 500000)}])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = {r.fid: r.hour_min for r in S.split_date_time(stg).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {1: "02:30:00", 2: "02:30:00.5"}


def test_null_and_empty_observers(spark):
    stg = B.sighting_rows(spark, [{"fid": 1, "observers": None, "id_digitiser": None},
                                  {"fid": 2, "observers": []},
                                  {"fid": 3, "observers": [3]}])
    rows = S.default_observers(stg)
    got = {r.fid: r.observers for r in rows.collect()}
    assert got == {1: [None], 2: [], 3: [3]}
    labels = {r.fid: r.observers_label for r in S.observer_labels(rows, B.persons(spark)).collect()}
    assert labels == {1: None, 2: None, 3: None}


def test_errors_found_without_a_report_are_those_of_the_report(spark):
    wrong = [{"cd_nom": 7}, {"cd_nom": None}, {"id_digitiser": 9}, {"cd_hab": 5}, {"id_nomenclature_sex": 100}, {"count_min": -1},
             {"id_nomenclature_sex": 5}, {"date_max": dt.datetime(2020, 1, 1)}, {"altitude_min": 9, "altitude_max": 8}]
    rows = apply_defaults(B.sighting_rows(spark, [{"fid": i} | v for i, v in enumerate([{}, {"cd_hab": 1}, *wrong])]), B.terms(spark))
    short = quality.with_sighting_checks(rows, dims(spark).as_map(), report=False)
    assert "from_json" not in short._jdf.queryExecution().analyzed().toString()  # no term is looked up
    found = {r.fid: r.has_error for r in short.select("fid", "has_error").collect()}
    assert found == {i: i > 1 for i in range(2 + len(wrong))}
    full = quality.with_sighting_checks(rows, dims(spark).as_map())
    assert found == {r.fid: r.has_error for r in full.select("fid", "has_error").collect()}


def test_rows_held_back_keep_their_missing_values(spark):
    held_back = [{"fid": 1, "cd_nom": 7, "observers": None, "presence": None, "altitude_min": 3}, {"fid": 2, "cd_nom": 7, "presence": True}]
    stg = B.sighting_rows(spark, [*held_back, {"fid": 3}])
    load = import_sightings(spark, stg, dims(spark), Run(spark, new_run_dir(spark, "held-back")), dt.date(2025, 1, 1))
    assert load.staging.filter("fid < 3").orderBy("fid").collect() == stg.filter("fid < 3").orderBy("fid").collect()
