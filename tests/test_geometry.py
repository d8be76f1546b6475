"""Geometry jobs against control points, hand-worked shapes and brute-force versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from faunaflow.operators import geo
from faunaflow.operators import sightings as S
from faunaflow.functions.geometry import lambert93_to_lonlat, touched_cells
from tests import builders as B

BOWTIE = [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]


def test_control_points(spark):
    df = spark.createDataFrame([(700000.0, 6600000.0), (560000.0, 6930000.0), (455000.0, 6903000.0)], "x double, y double")
    lon, lat = lambert93_to_lonlat(F.col("x"), F.col("y"))
    got = [(round(r[0], 9), round(r[1], 9)) for r in df.select(lon, lat).collect()]
    assert got == [(3.0, 46.5), (1.069631158, 49.454011926), (-0.360928958, 49.179810983)]


def test_bowtie_is_invalid_and_repaired(spark):
    stg = B.sighting_rows(spark, [{"fid": 1, "geom_local": B.shape("Polygon", BOWTIE)},
                                  {"fid": 2, "geom_local": B.shape("Polygon", [(0, 0), (1, 0), (1, 1), (0, 0)])},
                                  {"fid": 3, "geom_local": B.shape("Polygon", [(0, 0), (1, 0), (1, 1), (0, 1)])},
                                  {"fid": 4, "geom_local": B.shape("LineString", [(5, 5), (5, 5)])},
                                  {"fid": 5, "geom_local": B.shape("LineString", [(0, 0), (2, 2), (2, 0), (0, 2)])}])
    reasons = {r.fid: r.reason for r in geo.find_invalid_geometries(stg).collect()}
    assert reasons == {1: "self_intersection", 3: "ring_not_closed", 4: "too_few_points"}
    fixed = {r.fid: r.geom_local for r in geo.repair_geometries(stg).collect()}
    bow = fixed[1]
    assert bow.gtype == "MultiPolygon" and len(bow.parts) == 2
    area = 0.0
    for part in bow.parts:
        ring = part[0]
        xs, ys = np.array([v.x for v in ring]), np.array([v.y for v in ring])
        area += abs(0.5 * np.sum(xs[:-1] * ys[1:] - xs[1:] * ys[:-1]))
    assert math.isclose(area, 2.0)
    assert fixed[3].parts[0][0][-1] == fixed[3].parts[0][0][0]
    assert fixed[4].gtype == "Point"
    again = geo.find_invalid_geometries(geo.repair_geometries(stg).select("fid", "geom_local"))
    assert again.count() == 0


def test_every_ring_of_a_repaired_shape_is_simple(spark):
    square, inner = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)], [(2, 2), (4, 4), (4, 2), (2, 4), (2, 2)]
    with_hole = B.shape("Polygon", square)
    with_hole["parts"][0] += B.shape("Polygon", inner)["parts"][0]
    two_parts = B.shape("Polygon", [(x + 20, y) for x, y in BOWTIE])
    two_parts["parts"] += B.shape("Polygon", square)["parts"]
    zigzag = [(-1, 0), *((i, (-1) ** i) for i in range(81)), (81, 0), (-1, 0)]
    shapes = {
        1: (B.shape("Polygon", BOWTIE[:-1]), 2.0, 2),
        2: (with_hole, 98.0, 1),
        3: (two_parts, 102.0, 3),
        4: (B.shape("Polygon", zigzag), 41.0, 81),
        5: (B.shape("Polygon", [(0, 0), (4, 0), (4, 4), (4, 9), (4, 4), (0, 4), (0, 0)]), 16.0, 1),
    }
    flat = {6: B.shape("Polygon", [(0, 0), (2, 0), (1, 0), (0, 0)])}
    stg = B.sighting_rows(spark, [{"fid": f, "geom_local": s[0]} for f, s in shapes.items()] + [{"fid": f, "geom_local": g} for f, g in flat.items()])
    fixed = {r.fid: r.geom_local for r in geo.repair_geometries(stg).collect()}
    assert fixed[6].gtype == "LineString"
    for fid, (_, area, parts) in shapes.items():
        found = 0.0
        assert len(fixed[fid].parts) == parts, fid
        for part in fixed[fid].parts:
            for i, ring in enumerate(part):
                xs, ys = np.array([v.x for v in ring]), np.array([v.y for v in ring])
                assert ring[0] == ring[-1] and not geo.ring_crossings(xs, ys)
                found += (-1 if i else 1) * abs(0.5 * np.sum(xs[:-1] * ys[1:] - xs[1:] * ys[:-1]))
        assert math.isclose(found, area), fid


def _segments_cross(p1, p2, p3, p4) -> bool:
    def orient(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def on(a, b, p):
        return min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])

    d1, d2, d3, d4 = orient(p3, p4, p1), orient(p3, p4, p2), orient(p1, p2, p3), orient(p1, p2, p4)
    if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
        return True
    return (d1 == 0 and on(p3, p4, p1)) or (d2 == 0 and on(p3, p4, p2)) or (d3 == 0 and on(p1, p2, p3)) or (
        d4 == 0 and on(p1, p2, p4)
    )


def _brute_reason(g) -> str | None:
    if g is None or g.gtype == "Point":
        return None
    rings = [r for part in g.parts for r in part]
    if g.gtype == "LineString":
        return "too_few_points" if len({(v.x, v.y) for r in rings for v in r}) < 2 else None
    if any(len(r) < 4 for r in rings):
        return "too_few_points"
    if any((r[0].x, r[0].y) != (r[-1].x, r[-1].y) for r in rings):
        return "ring_not_closed"
    for r in rings:
        pts = [(v.x, v.y) for v in r]
        pts = [p for i, p in enumerate(pts) if i == 0 or p != pts[i - 1]]
        n = len(pts) - 1
        for i in range(n):
            for j in range(i + 1, n):
                if not _segments_cross(pts[i], pts[i + 1], pts[j], pts[j + 1]):
                    continue
                adjacent = j == i + 1 or (i == 0 and j == n - 1)
                if not adjacent:
                    return "self_intersection"
                a, q, c = (pts[i], pts[j], pts[j + 1]) if j == i + 1 else (pts[j], pts[0], pts[1])
                cross = (q[0] - a[0]) * (c[1] - a[1]) - (q[1] - a[1]) * (c[0] - a[0])
                dot = (a[0] - q[0]) * (c[0] - q[0]) + (a[1] - q[1]) * (c[1] - q[1])
                if cross == 0 and dot > 0:
                    return "self_intersection"
    return None


def test_invalid_geometries_match_brute_force(spark, mid_dir):
    stg = spark.read.parquet(os.path.join(mid_dir, "sighting_staging.parquet")).select("fid", "geom_local")
    got = {r.fid: r.reason for r in geo.find_invalid_geometries(stg).collect()}
    want = {}
    for r in stg.collect():
        reason = _brute_reason(r.geom_local)
        if reason:
            want[r.fid] = reason
    assert got == want


def _cell_touched(seg, cx, cy, size=1000.0) -> bool:
    """Exact test: does the closed segment meet the half-open cell [x0, x0+size) x [y0, y0+size)?"""
    (x1, y1), (x2, y2) = seg
    lo, hi = 0.0, 1.0
    lo_open = hi_open = False
    for p, d, a, b in ((x1, x2 - x1, cx * size, cx * size + size), (y1, y2 - y1, cy * size, cy * size + size)):
        if d == 0:
            if not (a <= p < b):
                return False
            continue
        t_a, t_b = (a - p) / d, (b - p) / d
        if d > 0:  # closed at t_a, open at t_b
            if t_a > lo or (t_a == lo and lo_open):
                lo, lo_open = (t_a, False) if t_a > lo else (lo, lo_open)
            if t_b < hi or (t_b == hi):
                hi, hi_open = t_b, True
        else:  # open at t_b, closed at t_a
            if t_b > lo or t_b == lo:
                lo, lo_open = t_b, True
            if t_a < hi:
                hi, hi_open = t_a, False
    if lo < hi:
        return True
    return lo == hi and not lo_open and not hi_open


def _inside(rings, x, y) -> bool:
    inside = False
    for r in rings:
        pts = [(v.x, v.y) for v in r]
        if pts[0] != pts[-1]:
            pts.append(pts[0])
        for (ax, ay), (bx, by) in zip(pts, pts[1:]):
            if (ay > y) != (by > y) and x <= ax + (y - ay) * (bx - ax) / (by - ay):
                inside = not inside
    return inside


def _brute_cells(g, size=1000.0) -> set[tuple[int, int]]:
    cells = set()
    for part in g.parts:
        rings = part
        for r in rings:
            pts = [(v.x, v.y) for v in r]
            if g.gtype == "Polygon" and pts and pts[0] != pts[-1]:
                pts.append(pts[0])
            xs, ys = [p[0] for p in pts], [p[1] for p in pts]
            for p in pts:
                cells.add((math.floor(p[0] / size), math.floor(p[1] / size)))
            for a, b in zip(pts, pts[1:]):
                for cx in range(math.floor(min(a[0], b[0]) / size), math.floor(max(a[0], b[0]) / size) + 1):
                    for cy in range(math.floor(min(a[1], b[1]) / size), math.floor(max(a[1], b[1]) / size) + 1):
                        if _cell_touched((a, b), cx, cy, size):
                            cells.add((cx, cy))
        if g.gtype == "Polygon":
            allx = [v.x for r in rings for v in r]
            ally = [v.y for r in rings for v in r]
            for cx in range(math.floor(min(allx) / size), math.floor(max(allx) / size) + 1):
                for cy in range(math.floor(min(ally) / size), math.floor(max(ally) / size) + 1):
                    if _inside(rings, cx * size + size / 2, cy * size + size / 2):
                        cells.add((cx, cy))
    return cells


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_terrain_fill_matches_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    stg = spark.read.parquet(os.path.join(tables_dir, "sighting_staging.parquet"))
    terrain = spark.read.parquet(os.path.join(tables_dir, "terrain.parquet"))
    base = S.fill_point_altitude(stg)
    got = {r.fid: (r.altitude_min, r.altitude_max) for r in geo.fill_altitudes(base, terrain).collect()}
    grid: dict[tuple[int, int], list[int]] = {}
    for r in terrain.collect():
        grid.setdefault((r.cell_x, r.cell_y), []).append(r.altitude)
    for r in base.collect():
        pending = r.import_valid is True and r.date_import is None
        lo, hi = r.altitude_min, r.altitude_max
        if pending and r.geom_local is not None and (lo is None or hi is None):
            alts = [a for c in _brute_cells(r.geom_local) for a in grid.get(c, [])]
            if alts:
                lo = lo if lo is not None else min(alts)
                hi = hi if hi is not None else max(alts)
        assert got[r.fid] == (lo, hi), r.fid


def test_rings_tested_together_cross_as_they_do_alone():
    """Made-up rings on a small grid, so that touching, folding and repeated vertices are frequent."""
    import numpy as np
    import pandas as pd

    from faunaflow.operators.geo import FEW_SEGMENTS, ring_crossings, rings_cross

    rng = np.random.default_rng(7)
    rings = [rng.integers(0, rng.choice([3, 6, 500]), (n, 2)).astype(float) for n in rng.integers(1, 10, 2000)]
    angles = np.linspace(0, 6, FEW_SEGMENTS + 5)
    rings = [np.vstack([r, r[:1]]) for r in [*rings, np.column_stack([np.cos(angles), np.sin(angles)])]]
    xs, ys = (pd.Series([r[:, i] for r in rings]) for i in (0, 1))
    alone = [len(ring_crossings(x, y)) > 0 for x, y in zip(xs, ys)]
    assert rings_cross(xs, ys).tolist() == alone and 0 < sum(alone) < len(alone)


def test_repair_leaves_whole_rows_in_place(spark, small_dir):
    from faunaflow.operators.geo import repair_geometries
    from faunaflow.sources.tables import Tables
    from tests.builders import shuffled_columns

    repaired = repair_geometries(Tables(spark, small_dir).sighting_staging)
    assert max(shuffled_columns(repaired), default=0) <= 3


def test_steps_of_a_shape_are_computed_once(spark):
    """Neither a scanline's crossings nor a vertex's distance from the pole is computed again at each use."""
    assert str(touched_cells(F.col("g"))).count("sort") == 1
    assert str(lambert93_to_lonlat(F.col("x"), F.col("y"))[1]).lower().count("hypot") == 1


def test_cells_of_a_line_that_leaves_and_reenters_a_cell(spark):
    line = B.shape("LineString", [(100.0, 100.0), (900.0, 900.0), (1100.0, 900.0), (900.0, 1100.0), (900.0, 200.0)])
    row = B.sighting_rows(spark, [{"fid": 1, "geom_local": line}]).select(touched_cells(F.col("geom_local")).alias("c")).first()
    assert {(c.cx, c.cy) for c in row.c} == {(0, 0), (1, 0), (0, 1), (1, 1)}
