"""Column expressions over the nested geometry struct (part -> ring -> vertex).

Everything here is a Spark higher-order function, so it runs in the JVM on
whole columns: reprojection, ring closing and the grid cells a shape touches.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lambert-93 (EPSG:2154) projection parameters: GRS80 ellipsoid, two standard
# parallels, origin latitude and central meridian in degrees, false easting and
# northing in metres.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LAMBERT93_PARALLELS = (44.0, 49.0)
LAMBERT93_ORIGIN = (46.5, 3.0)
LAMBERT93_FALSE_EN = (700000.0, 6600000.0)
LATITUDE_ITERATIONS = 12


def _lambert_constants() -> dict[str, float]:
    f = 1.0 / GRS80_INV_F
    e = math.sqrt(2 * f - f * f)

    def m(phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi: float) -> float:
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    p1, p2 = (math.radians(v) for v in LAMBERT93_PARALLELS)
    p0 = math.radians(LAMBERT93_ORIGIN[0])
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    c = GRS80_A * m(p1) / (n * t(p1) ** n)
    ys = LAMBERT93_FALSE_EN[1] + c * t(p0) ** n
    return {"e": e, "n": n, "c": c, "ys": ys}


LAMBERT93 = _lambert_constants()


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), lambda v: use(v)), 1)


def lambert93_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """Inverse Lambert conformal conic: (x, y) metres to (longitude, latitude) degrees.

    Latitude is the fixed point of phi = pi/2 - 2 atan(t ((1 - e sin phi)/(1 + e sin phi))^(e/2)),
    iterated with ``aggregate`` (an unrolled expression would double at each step).
    """
    k = LAMBERT93
    e, n = k["e"], k["n"]
    half_pi = F.lit(math.pi / 2)
    dx = x - F.lit(LAMBERT93_FALSE_EN[0])
    dy = F.lit(k["ys"]) - y
    r = F.hypot(dx, dy)
    t = F.pow(r / F.lit(k["c"]), F.lit(1.0 / n))
    lon = F.lit(LAMBERT93_ORIGIN[1]) + F.degrees(F.atan2(dx, dy) / F.lit(n))

    def latitude(t: Column) -> Column:
        def step(phi: Column, _i: Column) -> Column:
            return _once(F.lit(e) * F.sin(phi), lambda s: half_pi - 2 * F.atan(t * F.pow((1 - s) / (1 + s), F.lit(e / 2))))

        return F.aggregate(F.sequence(F.lit(1), F.lit(LATITUDE_ITERATIONS)), half_pi - 2 * F.atan(t), step)

    return lon, F.degrees(_once(t, latitude))


def close_ring(ring: Column) -> Column:
    """The ring with its first vertex appended when the last one differs."""
    first, last = F.element_at(ring, 1), F.element_at(ring, -1)
    return F.when((F.size(ring) > 0) & ~first.eqNullSafe(last), F.concat(ring, F.array(first))).otherwise(ring)


def segments(line: Column) -> Column:
    """Consecutive vertex pairs of a vertex array as structs (x1, y1, x2, y2)."""
    idx = F.when(F.size(line) >= 2, F.sequence(F.lit(0), F.size(line) - 2)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        idx,
        lambda i: F.struct(
            line[i]["x"].alias("x1"), line[i]["y"].alias("y1"), line[i + 1]["x"].alias("x2"), line[i + 1]["y"].alias("y2")
        ),
    )


def _seq(lo: Column, hi: Column) -> Column:
    """Ascending integer range lo..hi, empty when hi < lo."""
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def _cell(cx: Column, cy: Column) -> Column:
    return F.struct(cx.cast("int").alias("cx"), cy.cast("int").alias("cy"))


def vertex_cells(vertices: Column, size: float) -> Column:
    """The grid cell of each vertex."""
    return F.transform(
        vertices, lambda v: _cell(F.floor(v["x"] / F.lit(size)), F.floor(v["y"] / F.lit(size)))
    )


def segment_cells(seg: Column, size: float) -> Column:
    """Cells of half-open ``size`` squares that a closed segment passes through.

    The segment is cut into vertical slabs, one per cell column; within a slab
    its y-range gives the rows.  The slab's right edge belongs to the next
    column, so a row reached only at that open end is not counted.
    """
    sz = F.lit(size)
    x1, y1, x2, y2 = seg["x1"], seg["y1"], seg["x2"], seg["y2"]
    minx, maxx = F.least(x1, x2), F.greatest(x1, x2)
    miny, maxy = F.least(y1, y2), F.greatest(y1, y2)
    vertical = x1 == x2

    def y_at(x: Column) -> Column:
        return F.when(x == x1, y1).when(x == x2, y2).otherwise(y1 + (y2 - y1) * (x - x1) / (x2 - x1))

    def column_cells(cx: Column) -> Column:
        left = cx.cast("double") * sz
        right = left + sz
        a = F.greatest(minx, left)
        b_open = maxx >= right
        b = F.least(maxx, right)
        ya, yb = y_at(a), y_at(b)
        ylo = F.when(vertical, miny).otherwise(F.least(ya, yb))
        yhi = F.when(vertical, maxy).otherwise(F.greatest(ya, yb))
        top_open = ~vertical & b_open & (yb > ya)
        on_edge = F.floor(yhi / sz) * sz == yhi
        cy0 = F.floor(ylo / sz)
        cy1 = F.floor(yhi / sz) - F.when(top_open & on_edge & (ylo < yhi), F.lit(1)).otherwise(F.lit(0))
        return F.transform(_seq(cy0.cast("int"), cy1.cast("int")), lambda cy: _cell(cx, cy))

    return F.flatten(F.transform(_seq(F.floor(minx / sz).cast("int"), F.floor(maxx / sz).cast("int")), column_cells))


def interior_cells(rings: Column, size: float) -> Column:
    """Cells whose centre lies inside a polygon part (even-odd rule over all its rings).

    One horizontal scanline per cell row through the cell centres; crossings
    with the ring edges are sorted and paired into inside intervals.
    """
    sz = F.lit(size)
    half = F.lit(size / 2)
    ys = F.flatten(F.transform(rings, lambda r: F.transform(r, lambda v: v["y"])))
    row0 = F.floor(F.array_min(ys) / sz).cast("int")
    row1 = F.floor(F.array_max(ys) / sz).cast("int")

    def row_cells(edges: Column, cy: Column) -> Column:
        yc = cy.cast("double") * sz + half
        crossings = F.sort_array(
            F.filter(
                F.transform(
                    edges,
                    lambda e: F.when(
                        (e["y1"] > yc) != (e["y2"] > yc),
                        e["x1"] + (yc - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"]),
                    ),
                ),
                lambda v: v.isNotNull(),
            )
        )

        def span(xs: Column, i: Column) -> Column:
            lo = F.ceil((xs[i * 2] - half) / sz).cast("int")
            hi = F.floor((xs[i * 2 + 1] - half) / sz).cast("int")
            return F.transform(_seq(lo, hi), lambda cx: _cell(cx, cy))

        def spans(xs: Column) -> Column:
            pairs = _seq(F.lit(0), (F.size(xs) / 2).cast("int") - 1)
            return F.flatten(F.transform(pairs, lambda i: span(xs, i)))

        return _once(crossings, spans)

    def cells(edges: Column) -> Column:
        rows = F.transform(_seq(row0, row1), lambda cy: row_cells(edges, cy))
        return F.when(F.size(edges) > 0, F.flatten(rows)).otherwise(F.array().cast("array<struct<cx:int,cy:int>>"))

    return _once(F.flatten(F.transform(rings, lambda r: segments(close_ring(r)))), cells)


def touched_cells(geom: Column, size: float = 1000.0) -> Column:
    """Distinct grid cells a geometry touches: its vertices, its segments and, for polygons, the inside of each part."""
    is_polygon = geom["gtype"].isin("Polygon", "MultiPolygon")
    sz = F.lit(size)

    def leaving(line: Column) -> Column:
        # A segment with both ends in one cell touches no other, and its vertices have that cell already.
        def inside(s: Column) -> Column:
            return (F.floor(s["x1"] / sz) == F.floor(s["x2"] / sz)) & (F.floor(s["y1"] / sz) == F.floor(s["y2"] / sz))

        return F.filter(segments(line), lambda s: ~F.coalesce(inside(s), F.lit(False)))

    def part_cells(part: Column) -> Column:
        lines = F.transform(part, lambda r: F.when(is_polygon, close_ring(r)).otherwise(r))
        verts = F.flatten(F.transform(lines, lambda r: vertex_cells(r, size)))
        segs = F.flatten(
            F.transform(lines, lambda r: F.flatten(F.transform(leaving(r), lambda s: segment_cells(s, size))))
        )
        inside = F.when(is_polygon, interior_cells(part, size)).otherwise(F.array().cast("array<struct<cx:int,cy:int>>"))
        return F.concat(verts, segs, inside)

    return F.array_distinct(F.flatten(F.transform(geom["parts"], part_cells)))
