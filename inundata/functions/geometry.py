"""Planar geometry as Spark SQL expressions.

Map features keep their geometry as nested arrays of ``struct<x, y>``
vertices: part -> ring or path -> vertex. The builders here return SQL text
(so they also work on the lambda variables of ``transform``, ``exists`` and
``aggregate``) for validity checks, bounds, the even-odd point-in-polygon
rule, point-to-segment distance and the length of a segment inside a disc.
All of it runs as generated JVM code; no Python runs per row.
"""

from __future__ import annotations

from inundata.functions.projection import UTM22S, TransverseMercator

# Largest finite double, for the finiteness test.
_MAX = "1.7976931348623157E308D"
LINE_TYPES = ("LineString", "MultiLineString")
POLYGON_TYPES = ("Polygon", "MultiPolygon")
# Up to this many vertices, a ring's edges are compared pair by pair within its row.
SMALL_RING = 1000


def finite(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT isnan({v}) AND abs({v}) <= {_MAX})"


def project_parts(parts: str, srid: str, tm: TransverseMercator = UTM22S,
                  metric_srid: int = 31982) -> str:
    """Metric parts: degrees (srid 4326 or NULL) are projected, metres pass, other ids give NULL."""
    x, y = tm.forward_sql("v.x", "v.y")
    projected = (f"transform({parts}, p -> transform(p, r -> transform(r, "
                 f"v -> named_struct('x', {x}, 'y', {y}))))")
    return (f"CASE WHEN coalesce({srid}, 4326) = 4326 THEN {projected} "
            f"WHEN {srid} = {metric_srid} THEN {parts} END")


def _orient(a: str, b: str, c: str) -> str:
    return f"(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def _on_segment(a: str, b: str, c: str) -> str:
    return (f"({c}.x BETWEEN least({a}.x, {b}.x) AND greatest({a}.x, {b}.x) AND "
            f"{c}.y BETWEEN least({a}.y, {b}.y) AND greatest({a}.y, {b}.y))")


def segments_intersect(p1: str, p2: str, p3: str, p4: str) -> str:
    """Closed segments p1-p2 and p3-p4 share a point (touching counts)."""
    o1, o2 = _orient(p1, p2, p3), _orient(p1, p2, p4)
    o3, o4 = _orient(p3, p4, p1), _orient(p3, p4, p2)
    return (f"((sign({o1}) * sign({o2}) < 0 AND sign({o3}) * sign({o4}) < 0) "
            f"OR ({o1} = 0 AND {_on_segment(p1, p2, p3)}) "
            f"OR ({o2} = 0 AND {_on_segment(p1, p2, p4)}) "
            f"OR ({o3} = 0 AND {_on_segment(p3, p4, p1)}) "
            f"OR ({o4} = 0 AND {_on_segment(p3, p4, p2)}))")


def ring_self_crosses(r: str) -> str:
    """Two non-adjacent edges of closed ring ``r`` intersect (first and last edges are adjacent)."""
    m = f"size({r})"
    cross = segments_intersect(f"{r}[i]", f"{r}[i + 1]", f"{r}[j]", f"{r}[j + 1]")
    return (f"exists(sequence(0, {m} - 4), i -> exists(sequence(i + 2, {m} - 2), "
            f"j -> NOT (i = 0 AND j = {m} - 2) AND {cross}))")


def geometry_valid(parts: str, geom_type: str, small_ring: int = SMALL_RING) -> str:
    """Validity of raw ``parts`` of a ``geom_type``, but for crossing edges of rings with more than ``small_ring`` vertices."""
    vertices_ok = (f"forall({parts}, p -> p IS NOT NULL AND size(p) > 0 AND "
                   f"forall(p, r -> r IS NOT NULL AND size(r) > 0 AND "
                   f"forall(r, v -> v IS NOT NULL AND {finite('v.x')} AND {finite('v.y')})))")
    lines_ok = f"forall({parts}, p -> forall(p, r -> size(array_distinct(r)) >= 2))"
    rings_ok = (f"forall({parts}, p -> forall(p, r -> CASE WHEN size(r) < 4 THEN false "
                f"WHEN r[0] != r[size(r) - 1] THEN false WHEN size(r) > {small_ring} THEN true ELSE NOT {ring_self_crosses('r')} END))")
    lines = ", ".join(f"'{t}'" for t in LINE_TYPES)
    polys = ", ".join(f"'{t}'" for t in POLYGON_TYPES)
    return (f"CASE WHEN {parts} IS NULL OR {geom_type} IS NULL OR size({parts}) = 0 THEN false "
            f"WHEN NOT {vertices_ok} THEN false "
            f"WHEN {geom_type} IN ({lines}) THEN {lines_ok} "
            f"WHEN {geom_type} IN ({polys}) THEN {rings_ok} ELSE false END")


def all_coords(parts: str, axis: str) -> str:
    return f"flatten(flatten(transform({parts}, p -> transform(p, r -> transform(r, v -> v.{axis})))))"


def even_odd_contains(parts: str, px: str, py: str) -> str:
    """Point inside a polygon by the even-odd rule over all its rings (holes excluded)."""
    crossing = (f"((r[i].y > {py}) != (r[i + 1].y > {py})) AND "
                f"({px} < (r[i + 1].x - r[i].x) * ({py} - r[i].y) / (r[i + 1].y - r[i].y) + r[i].x)")
    count = (f"aggregate(flatten({parts}), 0, (acc, r) -> acc + "
             f"size(filter(sequence(0, size(r) - 2), i -> {crossing})))")
    return f"({count} % 2 = 1)"


def point_segment_distance(ax: str, ay: str, bx: str, by: str, px: str, py: str) -> str:
    """Distance from P to segment A-B; a zero-length segment is its point."""
    dx, dy = f"({bx} - {ax})", f"({by} - {ay})"
    dd = f"({dx} * {dx} + {dy} * {dy})"
    t = (f"(CASE WHEN {dd} = 0 THEN 0D ELSE least(1D, greatest(0D, "
         f"(({px} - {ax}) * {dx} + ({py} - {ay}) * {dy}) / {dd})) END)")
    return f"hypot({ax} + {t} * {dx} - {px}, {ay} + {t} * {dy} - {py})"


def segment_length_in_disc(ax: str, ay: str, bx: str, by: str, px: str, py: str, r: str) -> str:
    """Length of segment A-B inside the disc of radius r around P (tangents add 0)."""
    dx, dy = f"({bx} - {ax})", f"({by} - {ay})"
    ex, ey = f"({ax} - {px})", f"({ay} - {py})"
    a = f"({dx} * {dx} + {dy} * {dy})"
    b = f"(2D * ({dx} * {ex} + {dy} * {ey}))"
    c = f"({ex} * {ex} + {ey} * {ey} - {r} * {r})"
    disc = f"({b} * {b} - 4D * {a} * {c})"
    t1 = f"((-{b} - sqrt({disc})) / (2D * {a}))"
    t2 = f"((-{b} + sqrt({disc})) / (2D * {a}))"
    return (f"(CASE WHEN {a} = 0 OR {disc} <= 0 THEN 0D ELSE "
            f"sqrt({a}) * greatest(0D, least({t2}, 1D) - greatest({t1}, 0D)) END)")
