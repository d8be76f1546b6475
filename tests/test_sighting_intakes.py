"""Loads that first prepare their rows: drafts to verify, and field sheets to look up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faunaflow.functions.geometry import touched_cells
from faunaflow.operators import quality
from faunaflow.operators.geo import find_invalid_geometries, repair_geometries
from faunaflow.plans import load_queries as L
from faunaflow.plans.field_sheets import field_sheet_load
from faunaflow.plans.runs import Run
from faunaflow.plans.sightings import SightingDims, import_sightings, import_verified_sightings
from faunaflow.session import new_run_dir
from faunaflow.sources.schemas import GEOMETRY
from faunaflow.sources.tables import Tables
from tests.conftest import duck

DAY = dt.date(2025, 1, 1)


def test_drafts_are_verified_repaired_and_loaded(spark, small_dir):
    t = Tables(spark, small_dir)
    dims = SightingDims.from_tables(t)
    load = import_verified_sightings(spark, t.sighting_staging, dims, Run(spark, new_run_dir(spark, "test-verified")), DAY)
    marked = quality.mark_valid(t.sighting_staging, dims.as_map()).checkpoint()
    assert load.staging.select("fid", "import_valid").exceptAll(marked.select("fid", "import_valid")).count() == 0
    assert find_invalid_geometries(t.sighting_staging).count() > 0 == find_invalid_geometries(load.staging).count()
    by_hand = import_sightings(spark, repair_geometries(marked).drop("repair_reason").checkpoint(), dims, Run(spark, new_run_dir(spark, "test-steps")), DAY)
    got = L.verified_sighting_load(spark, small_dir).drop("import_valid", "gtype")
    assert got.exceptAll(L.row_ids(by_hand)).count() == 0 and got.count() == marked.count()
    drafts = t.sighting_staging.filter("NOT coalesce(import_valid, false) AND date_import IS NULL").select("fid")
    assert load.rows.join(drafts, "fid").count() > 0
    again = import_verified_sightings(spark, load.staging, dims, Run(spark, new_run_dir(spark, "test-verified")), dt.date(2025, 2, 1))
    assert again.idle and again.staging.exceptAll(load.staging).count() == 0


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_sheets_become_sightings(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    got = {r.id_line: r for r in field_sheet_load(spark, t.tables_dir).collect()}
    lines = {r.id_line: r for r in t.field_sheets.collect()}
    assert set(got) == set(lines)
    con = duck(t.tables_dir)
    top = con.sql("SELECT coalesce(max(id_releve), 0), coalesce(max(id_occurrence), 0) FROM sighting_staging").fetchall()[0]
    sites = dict(con.sql("SELECT l.id_dataset, min(l.id_area) FROM dataset_areas l JOIN areas USING (id_area) GROUP BY 1").fetchall())
    taxa = {x for (x,) in con.sql("SELECT cd_nom FROM taxa").fetchall()}
    events = {}
    for i, r in got.items():
        line = lines[i]
        good = None not in (r.id_dataset, r.id_digitiser, r.cd_nom, line.obs_date, line.count_min, line.count_max)
        good = good and 0 <= line.count_min <= line.count_max and r.cd_nom in taxa
        assert (r.id_counting is not None) == good == (r.id_releve is not None) == (r.id_occurrence is not None)
        assert r.id_area == sites.get(r.id_dataset)
        if good:
            events.setdefault(r.id_releve, set()).add((r.id_dataset, r.id_digitiser, line.obs_date))
    made = [r for r in got.values() if r.id_counting]
    assert len(made) > len(got) / 2 and all(len(x) == 1 for x in events.values())
    assert sorted(events) == list(range(top[0] + 1, top[0] + 1 + len(events)))
    assert sorted(r.id_occurrence for r in made) == list(range(top[1] + 1, top[1] + 1 + len(made)))


def test_cells_of_several_parts(spark):
    """Made-up squares with and without holes: a shape touches the cells that one of its parts touches."""
    ring = lambda x0, y0, x1, y1: [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    parts = [[ring(100, 100, 6_900, 6_900), ring(2_100, 2_100, 4_900, 4_900)], [ring(20_500, 500, 24_400, 3_300)], [ring(-1_500, 9_100, -1_200, 12_900)]]
    vertices = lambda part: [[{"x": float(x), "y": float(y)} for x, y in r] for r in part]
    shapes = [{"gtype": "MultiPolygon", "srid": 2154, "parts": [vertices(p) for p in parts]}]
    got = spark.createDataFrame([(s,) for s in shapes], "g " + GEOMETRY.simpleString()).select(F.explode(touched_cells(F.col("g")))).select("col.*").collect()

    def touched(cx, cy):
        for (x0, y0), _, (x1, y1), *_ in (p[0] for p in parts):
            if cx * 1000 <= x1 and x0 < cx * 1000 + 1000 and cy * 1000 <= y1 and y0 < cy * 1000 + 1000:
                return not (x0 == 100 and cx == cy == 3)
        return False

    assert {tuple(r) for r in got} == {(x, y) for x in range(-5, 30) for y in range(-5, 20) if touched(x, y)}
