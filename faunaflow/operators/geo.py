"""Geometry jobs over whole tables: validity, repair, reprojection and terrain altitudes.

Shapes are the nested struct of ``faunaflow.sources.schemas.GEOMETRY``.  Work is
done once per distinct geometry where many rows share one (site lists), and
the grid-cell join to the terrain is an equi-join, so no spatial index is needed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faunaflow.functions.geometry import close_ring, lambert93_to_lonlat, touched_cells
from faunaflow.operators.sightings import is_pending
from faunaflow.operators.tables import written

# The Arrow UDFs below ship with their code, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAMBERT93_SRID = 2154
WGS84_SRID = 4326
TERRAIN_CELL_SIZE = 1000.0


# --------------------------------------------------------------------------- reprojection


def reproject_vertices(df: DataFrame, geom: str = "geom_local", key: str = "fid") -> DataFrame:
    """One row per vertex of Lambert-93 geometries: key, part, ring, vertex, lon, lat."""
    g = df.select(key, F.col(geom).alias("_ff_g")).filter(F.col("_ff_g.srid") == LAMBERT93_SRID)
    parts = g.select(key, F.posexplode("_ff_g.parts").alias("part", "_ff_p"))
    rings = parts.select(key, "part", F.posexplode("_ff_p").alias("ring", "_ff_r"))
    verts = rings.select(key, "part", "ring", F.posexplode("_ff_r").alias("vertex", "_ff_v"))
    lon, lat = lambert93_to_lonlat(F.col("_ff_v.x"), F.col("_ff_v.y"))
    return verts.select(key, "part", "ring", "vertex", lon.alias("lon"), lat.alias("lat"))


def to_wgs84(geom: Column) -> Column:
    """The geometry with every vertex in longitude/latitude degrees (SRID 4326); other SRIDs give NULL."""

    def vertex(v: Column) -> Column:
        lon, lat = lambert93_to_lonlat(v["x"], v["y"])
        return F.struct(lon.alias("x"), lat.alias("y"))

    parts = F.transform(geom["parts"], lambda p: F.transform(p, lambda r: F.transform(r, vertex)))
    out = F.struct(geom["gtype"].alias("gtype"), F.lit(WGS84_SRID).alias("srid"), parts.alias("parts"))
    return F.when(geom["srid"] == LAMBERT93_SRID, out)


# --------------------------------------------------------------------------- terrain altitudes


def geometry_altitudes(geoms: DataFrame, terrain: DataFrame, geom: str = "geom_local") -> DataFrame:
    """Per distinct geometry, min and max terrain altitude over the cells it touches.

    Cells are generated from the shape, deduplicated, and equi-joined to the
    terrain grid (broadcast when the grid is small, shuffled on the cell otherwise).
    Geometries touching no known cell are absent.
    """
    distinct = geoms.select(F.col(geom).alias("_ff_g")).filter(F.col("_ff_g").isNotNull()).distinct()
    cells = distinct.select("_ff_g", F.explode(touched_cells(F.col("_ff_g"), TERRAIN_CELL_SIZE)).alias("_ff_c"))
    cells = cells.select("_ff_g", F.col("_ff_c.cx").alias("cell_x"), F.col("_ff_c.cy").alias("cell_y"))
    grid = terrain.select("cell_x", "cell_y", "altitude")
    hit = cells.join(grid, ["cell_x", "cell_y"])
    return hit.groupBy("_ff_g").agg(F.min("altitude").alias("_ff_amin"), F.max("altitude").alias("_ff_amax"))


def fill_altitudes(stg: DataFrame, terrain: DataFrame) -> DataFrame:
    """Pending rows with a geometry take each missing altitude bound from the terrain under it.

    Supplied bounds are kept, even when the result has max < min.  A point looks its cell
    up in the terrain; lines and polygons are computed once per distinct shape and joined
    on it.  Rows without a missing bound pass through.
    """
    need = (
        is_pending()
        & F.col("geom_local").isNotNull()
        & (F.col("altitude_min").isNull() | F.col("altitude_max").isNull())
    )
    need = F.coalesce(need, F.lit(False))
    g = F.col("geom_local")
    is_point = F.coalesce((g["gtype"] == F.lit("Point")) & (F.size(F.flatten(F.flatten(g["parts"]))) == 1), F.lit(False))
    v = F.element_at(F.element_at(F.element_at(g["parts"], 1), 1), 1)
    size = F.lit(TERRAIN_CELL_SIZE)
    cells = terrain.groupBy("cell_x", "cell_y").agg(
        F.min("altitude").alias("_ff_amin"), F.max("altitude").alias("_ff_amax")
    ).withColumnsRenamed({"cell_x": "_ff_cx", "cell_y": "_ff_cy"})
    fill = {
        "altitude_min": F.coalesce("altitude_min", "_ff_amin"),
        "altitude_max": F.coalesce("altitude_max", "_ff_amax"),
    }
    # Rows that need no lookup have a key of their own, so that they don't meet in one task.
    rest = stg.filter(~need | is_point).withColumns(
        {
            "_ff_cx": F.when(need, F.floor(v["x"] / size).cast("int")),
            "_ff_cy": F.when(need, F.floor(v["y"] / size).cast("int")).otherwise(F.hash("fid")),
        }
    )
    shapes = stg.filter(need & ~is_point)
    alt = geometry_altitudes(shapes, terrain)
    # The hash comes first in the join's sort, which then seldom compares whole shapes.
    same = (F.xxhash64(shapes["geom_local"]) == F.xxhash64(alt["_ff_g"])) & (shapes["geom_local"] == alt["_ff_g"])
    shaped = shapes.join(alt, same, "left").withColumns(fill)
    looked_up = rest.join(cells, ["_ff_cx", "_ff_cy"], "left").withColumns(fill)
    return looked_up.select(*stg.columns).unionByName(shaped.select(*stg.columns))


def altitude_out_of_order() -> Column:
    """True when both altitude bounds are set and the maximum is below the minimum."""
    return F.coalesce(F.col("altitude_max") < F.col("altitude_min"), F.lit(False))


# --------------------------------------------------------------------------- validity


def _drop_repeats(xs: np.ndarray, ys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keep = np.ones(len(xs), dtype=bool)
    keep[1:] = (xs[1:] != xs[:-1]) | (ys[1:] != ys[:-1])
    return xs[keep], ys[keep]


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(ax, ay, bx, by, px, py):
    return (np.minimum(ax, bx) <= px) & (px <= np.maximum(ax, bx)) & (np.minimum(ay, by) <= py) & (py <= np.maximum(ay, by))


def ring_crossings(xs: np.ndarray, ys: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of segments of a closed ring that share a point other than their common vertex.

    Repeated consecutive vertices are dropped first.  Segments are swept in
    order of their left end, so only pairs whose x-ranges overlap are tested.
    """
    xs, ys = _drop_repeats(np.asarray(xs, dtype=float), np.asarray(ys, dtype=float))
    n = len(xs) - 1
    if n < 2:
        return []
    ax, ay, bx, by = xs[:-1], ys[:-1], xs[1:], ys[1:]
    lo, hi = np.minimum(ax, bx), np.maximum(ax, bx)
    order = np.argsort(lo, kind="stable")
    lo_sorted = lo[order]
    found: list[tuple[int, int]] = []
    for k, i in enumerate(order):
        end = np.searchsorted(lo_sorted, hi[i], side="right")
        js = order[k + 1 : end]
        if len(js) == 0:
            continue
        d1 = _orient(ax[js], ay[js], bx[js], by[js], ax[i], ay[i])
        d2 = _orient(ax[js], ay[js], bx[js], by[js], bx[i], by[i])
        d3 = _orient(ax[i], ay[i], bx[i], by[i], ax[js], ay[js])
        d4 = _orient(ax[i], ay[i], bx[i], by[i], bx[js], by[js])
        proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
        touch = (
            ((d1 == 0) & _on_segment(ax[js], ay[js], bx[js], by[js], ax[i], ay[i]))
            | ((d2 == 0) & _on_segment(ax[js], ay[js], bx[js], by[js], bx[i], by[i]))
            | ((d3 == 0) & _on_segment(ax[i], ay[i], bx[i], by[i], ax[js], ay[js]))
            | ((d4 == 0) & _on_segment(ax[i], ay[i], bx[i], by[i], bx[js], by[js]))
        )
        for j in js[proper | touch]:
            a, b = (int(i), int(j)) if i < j else (int(j), int(i))
            adjacent = b == a + 1 or (a == 0 and b == n - 1)
            if not adjacent:
                found.append((a, b))
                continue
            # Adjacent segments meet at their shared vertex; anything more is a fold-back.
            if b == a + 1:
                p, q, r = a, a + 1, (a + 2) % n
            else:
                p, q, r = n - 1, 0, 1
            px, py, qx, qy, rx, ry = xs[p], ys[p], xs[q], ys[q], xs[r], ys[r]
            collinear = _orient(px, py, qx, qy, rx, ry) == 0
            if collinear and (px - qx) * (rx - qx) + (py - qy) * (ry - qy) > 0:
                found.append((a, b))
    return found


#: Rings of up to so many segments are tested together, all pairs of segments at once.
FEW_SEGMENTS = 48


def _small_rings_cross(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each ring has a pair that ``ring_crossings`` finds; one ring a row, all of one length, no repeated vertices."""
    n = x.shape[1] - 1
    i, j = np.triu_indices(n, 1)
    ax, ay, bx, by = x[:, i], y[:, i], x[:, i + 1], y[:, i + 1]
    cx, cy, dx, dy = x[:, j], y[:, j], x[:, j + 1], y[:, j + 1]
    a, b = _orient(cx, cy, dx, dy, ax, ay), _orient(cx, cy, dx, dy, bx, by)
    c, d = _orient(ax, ay, bx, by, cx, cy), _orient(ax, ay, bx, by, dx, dy)
    meet = (((a > 0) & (b < 0)) | ((a < 0) & (b > 0))) & (((c > 0) & (d < 0)) | ((c < 0) & (d > 0)))
    meet |= (a == 0) & _on_segment(cx, cy, dx, dy, ax, ay)
    meet |= (b == 0) & _on_segment(cx, cy, dx, dy, bx, by)
    meet |= (c == 0) & _on_segment(ax, ay, bx, by, cx, cy)
    meet |= (d == 0) & _on_segment(ax, ay, bx, by, dx, dy)
    meet &= np.maximum(np.minimum(ax, bx), np.minimum(cx, dx)) <= np.minimum(np.maximum(ax, bx), np.maximum(cx, dx))
    apart = (j != i + 1) & ~((i == 0) & (j == n - 1))
    # Neighbours cross only where the ring folds back at their common vertex.
    px, py = np.roll(x[:, :-1], 1, axis=1), np.roll(y[:, :-1], 1, axis=1)
    qx, qy, rx, ry = x[:, :-1], y[:, :-1], x[:, 1:], y[:, 1:]
    folds = (_orient(px, py, qx, qy, rx, ry) == 0) & ((px - qx) * (rx - qx) + (py - qy) * (ry - qy) > 0)
    return (meet & apart).any(axis=1) | folds.any(axis=1)


def rings_cross(xs: pd.Series, ys: pd.Series) -> np.ndarray:
    """Whether each closed ring crosses itself (see ``ring_crossings``); small rings of one length are tested together."""
    out = np.zeros(len(xs), dtype=bool)
    by_length: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
    for k, (x, y) in enumerate(zip(xs, ys)):
        x, y = _drop_repeats(np.asarray(x, dtype=float), np.asarray(y, dtype=float))
        if 3 <= len(x) - 1 <= FEW_SEGMENTS and x[0] == x[-1] and y[0] == y[-1]:
            by_length.setdefault(len(x), []).append((k, x, y))
        else:
            out[k] = len(ring_crossings(x, y)) > 0
    for length, rings in by_length.items():
        at_once = max(1, 1_000_000 // length**2)
        for start in range(0, len(rings), at_once):
            at, x, y = zip(*rings[start : start + at_once])
            out[list(at)] = _small_rings_cross(np.array(x), np.array(y))
    return out


@F.pandas_udf(T.BooleanType())
def ring_self_intersects(xs: pd.Series, ys: pd.Series) -> pd.Series:
    """Arrow-batched test of closed rings for self-crossing."""
    return pd.Series(rings_cross(xs, ys))


def find_invalid_geometries(stg: DataFrame, geom: str = "geom_local", key: str = "fid") -> DataFrame:
    """Rows whose geometry is not a valid simple feature, with the first failing reason.

    Reasons in order: 'too_few_points' (a line under 2 distinct vertices, a ring
    under 4 vertices), 'ring_not_closed', 'self_intersection' (polygon rings
    only).  Points and NULL geometries are valid.  Only polygon rings that pass
    the cheap checks reach the crossing test.
    """
    g = stg.select(key, F.col(geom).alias("_ff_g")).filter(F.col("_ff_g").isNotNull())
    gtype = F.col("_ff_g.gtype")
    rings = F.flatten(F.col("_ff_g.parts"))
    line_verts = F.flatten(rings)
    too_few = F.when(
        gtype == "LineString", F.size(F.array_distinct(line_verts)) < 2
    ).when(gtype == "Polygon", F.exists(rings, lambda r: F.size(r) < 4)).otherwise(F.lit(False))
    not_closed = F.when(
        gtype == "Polygon", F.exists(rings, lambda r: ~F.element_at(r, 1).eqNullSafe(F.element_at(r, -1)))
    ).otherwise(F.lit(False))
    cheap = g.select(
        key,
        "_ff_g",
        F.when(too_few, F.lit("too_few_points")).when(not_closed, F.lit("ring_not_closed")).alias("reason"),
    )
    failed = cheap.filter(F.col("reason").isNotNull()).select(key, "reason")
    polys = cheap.filter(F.col("reason").isNull() & (F.col("_ff_g.gtype") == "Polygon"))
    ring_rows = polys.select(key, F.explode(F.flatten("_ff_g.parts")).alias("_ff_r"))
    tested = ring_rows.select(
        key,
        ring_self_intersects(
            F.transform("_ff_r", lambda v: v["x"]), F.transform("_ff_r", lambda v: v["y"])
        ).alias("_ff_x"),
    )
    crossing = tested.groupBy(key).agg(F.max(F.col("_ff_x").cast("int")).alias("_ff_x"))
    crossing = crossing.filter(F.col("_ff_x") == 1).select(key, F.lit("self_intersection").alias("reason"))
    return failed.unionByName(crossing)


# --------------------------------------------------------------------------- repair

_REPAIRED = T.StructType(
    [
        T.StructField("gtype", T.StringType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))),
    ]
)


def _meeting_point(a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray) -> np.ndarray:
    """A common point of two segments: an end of one that lies on the other, else where they cross."""
    for p, q, r in ((b0, a0, a1), (b1, a0, a1), (a0, b0, b1), (a1, b0, b1)):
        if _orient(*q, *r, *p) == 0 and _on_segment(*q, *r, *p):
            return p
    start, end = _orient(*b0, *b1, *a0), _orient(*b0, *b1, *a1)
    return a0 + start / (start - end) * (a1 - a0)


def _simple_loops(ring: np.ndarray) -> list[np.ndarray]:
    """The closed loops without crossings that a ring of (x, y) rows traces; flat ones are left out.

    Each cut leaves two loops with fewer vertices than before, so any number of crossings is resolved.
    """
    loops, todo = [], [ring]
    while todo:
        ring = todo.pop()
        ring = np.column_stack(_drop_repeats(*np.vstack([ring, ring[:1]]).T))
        n = len(ring) - 1
        if n < 3:
            continue
        crossings = ring_crossings(*ring.T)
        if not crossings:
            loops.append(ring)
            continue
        a, b = crossings[0]
        corners = ring[:-1]
        if b == a + 1 or (a == 0 and b == n - 1):
            # Neighbours that fold back on each other make a spike without area.
            todo.append(np.delete(corners, b if b == a + 1 else 0, axis=0))
            continue
        p = _meeting_point(ring[a], ring[a + 1], ring[b], ring[b + 1])
        todo.append(np.vstack([p, corners[a + 1 : b + 1]]))
        todo.append(np.vstack([corners[: a + 1], p, corners[b + 1 :]]))
    return loops


def _cuts(ring: np.ndarray, y: float) -> np.ndarray:
    """Where a closed ring crosses a horizontal line, from left to right."""
    (x0, y0), (x1, y1) = ring[:-1].T, ring[1:].T
    over = (y0 > y) != (y1 > y)
    return np.sort(x0[over] + (y - y0[over]) * (x1[over] - x0[over]) / (y1[over] - y0[over]))


def _polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Polygons (an outline, then its holes) of all loops of some rings, by the even-odd rule."""

    def area(loop: np.ndarray) -> float:
        x, y = (loop - loop[0]).T
        return abs(float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1])))

    loops = sorted((loop for ring in rings for loop in _simple_loops(ring)), key=area, reverse=True)
    polygons: dict[int, list[np.ndarray]] = {}
    for i, loop in enumerate(loops):
        y = np.unique(loop[:, 1])[:2].mean()
        x = _cuts(loop, y)[:2].mean()
        around = [j for j in range(i) if np.sum(_cuts(loops[j], y) < x) % 2]
        outlines = [j for j in around if j in polygons]
        if len(around) % 2 and outlines:
            polygons[outlines[-1]].append(loop)
        else:
            polygons[i] = [loop]
    return list(polygons.values())


@F.pandas_udf(_REPAIRED)
def valid_polygons(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
    """Arrow-batched repair of polygons, given as x and y by part and ring; no type where no area is left."""
    gtypes, parts = [], []
    for px, py in zip(xs, ys):
        found = [
            polygon
            for rx, ry in zip(px, py)
            for polygon in _polygons([np.column_stack([x, y]).astype(float) for x, y in zip(rx, ry)])
        ]
        gtypes.append("MultiPolygon" if len(found) > 1 else ("Polygon" if found else None))
        parts.append([[ring.tolist() for ring in polygon] for polygon in found])
    return pd.DataFrame({"gtype": gtypes, "parts": parts})


def repair_geometries(stg: DataFrame, geom: str = "geom_local", key: str = "fid") -> DataFrame:
    """Make invalid geometries valid, pending or not; returns ``stg`` with ``geom`` repaired and ``repair_reason``.

    Every ring of every part of an invalid polygon is closed, freed of repeated vertices and cut at its
    crossings into simple loops, which become outlines and holes by the even-odd rule.  A polygon without any
    area becomes a line through its vertices, a line without length a point.  Valid geometries are not
    touched, and only invalid polygons reach Python.
    """
    # Tested once for both branches below; as a small table it is broadcast, and whole rows stay where they are.
    bad = written(find_invalid_geometries(stg, geom, key).withColumnRenamed("reason", "repair_reason"), "invalid-geometries")
    marked = stg.join(bad, key, "left")
    g = F.col(geom)
    corners = F.array_distinct(F.flatten(F.flatten(g["parts"])))
    is_line = F.size(corners) >= 2
    collapsed = F.struct(
        F.when(is_line, F.lit("LineString")).otherwise(F.lit("Point")).alias("gtype"),
        g["srid"].alias("srid"),
        F.array(F.array(corners)).alias("parts"),
    )
    polygon = F.coalesce(F.col("repair_reason").isNotNull() & (g["gtype"] == "Polygon"), F.lit(False))

    def values(name: str) -> Column:
        return F.transform(g["parts"], lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v[name])))

    rebuilt = F.struct(
        F.col("_ff_valid.gtype").alias("gtype"),
        g["srid"].alias("srid"),
        F.transform(
            "_ff_valid.parts",
            lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))),
        ).alias("parts"),
    )
    repaired = marked.filter(polygon).withColumn("_ff_valid", valid_polygons(values("x"), values("y")))
    repaired = repaired.withColumn(geom, F.when(F.col("_ff_valid.gtype").isNotNull(), rebuilt).otherwise(collapsed))
    others = marked.filter(~polygon).withColumn(geom, F.when(F.col("repair_reason").isNotNull(), collapsed).otherwise(g))
    return others.unionByName(repaired.drop("_ff_valid"))
