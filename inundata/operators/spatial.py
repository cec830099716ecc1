"""Map layers and spatial joins: validation, radius search and nearest line.

Spatial joins are equi-joins on square grid cells. Every segment is cut into
pieces no longer than ``MAX_PIECE_M`` and each piece goes to the one cell
holding its midpoint; a point looks at every cell within ``radius +
MAX_PIECE_M / 2`` of itself. So a piece meets a point at most once, sums over
pieces need no de-duplication, and work per point is bounded by the density
of the map around it, not by the size of the map. Dense cells are split by
adaptive skew-join handling; which side is broadcast is left to the planner's
measured sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inundata.functions import geometry as geo
from inundata.functions.projection import UTM22S, TransverseMercator

ALERT_RADII = (200, 300, 500)
CELL_M = 500.0
MAX_PIECE_M = 500.0
# Levels of the containment grid; the coarsest cells are CELL_M * 2**23 (over 4,000,000 km) wide.
CONTAIN_LEVELS = 24
# Cells for comparing a ring's edges are at least 2 to this power wide, in degrees or metres.
FINEST_EDGE_LEVEL = -24
# Levels of the nearest-line search, and how much wider the cells of each are.
COARSE_LEVELS, COARSER = 6, 8


def dedupe_features(features: DataFrame) -> DataFrame:
    """Each feature_id once; repeated rows are exact copies."""
    return features.dropDuplicates(["feature_id"])


def with_large_rings(features: DataFrame, small_ring: int = geo.SMALL_RING) -> DataFrame:
    """The polygons that have a ring of more than ``small_ring`` vertices."""
    return features.filter(F.col("geom_type").isin(*geo.POLYGON_TYPES) & F.expr(f"exists(flatten(parts), r -> size(r) > {small_ring})"))


def crossing_large_rings(features: DataFrame, small_ring: int = geo.SMALL_RING) -> DataFrame:
    """``feature_id`` of polygons with a ring of more than ``small_ring`` vertices whose edges cross or touch.

    Edges are filed in square cells about as wide as the edge is long, so each lies in at most 2 x 2 of them.
    An edge meets the longer ones in the wider cells around it. So only edges that are near each other
    are compared, in as many tasks as there are cells, however large the ring is.
    """
    large = with_large_rings(features, small_ring).select("feature_id", "parts").dropDuplicates(["feature_id"])
    rings = large.select("feature_id", F.posexplode(F.flatten("parts")).alias("ring", "r")).filter(F.size("r") > small_ring)
    rings = rings.withColumn("last", F.size("r") - 2)  # before the edges are listed, or each would carry its whole ring
    edges = rings.select("feature_id", "ring", "last", F.posexplode(F.expr(
        "transform(sequence(0, size(r) - 2), i -> struct(r[i] AS a, r[i + 1] AS b))")).alias("i", "e")).select("feature_id", "ring", "last", "i", "e.*")
    edges = edges.filter(" AND ".join(geo.finite(f"{end}.{axis}") for end in "ab" for axis in "xy"))
    extent = F.greatest(F.abs(F.col("a.x") - F.col("b.x")), F.abs(F.col("a.y") - F.col("b.y")), F.lit(2.0 ** FINEST_EDGE_LEVEL))
    edges = edges.withColumn("own", F.ceil(F.log2(extent)).cast("int"))
    levels = edges.agg(F.collect_set("own").alias("levels"))  # one row; an edge's length has few powers of two
    filed = (edges.crossJoin(levels).withColumn("level", F.explode(F.expr("filter(levels, k -> k >= own)"))).drop("levels")
             .withColumn("_side", F.pow(F.lit(2.0), F.col("level"))))
    for axis in "xy":
        low, high = F.least(f"a.{axis}", f"b.{axis}"), F.greatest(f"a.{axis}", f"b.{axis}")
        filed = filed.withColumn(f"c{axis}", F.explode(F.sequence(_cell(low, F.col("_side")), _cell(high, F.col("_side")))))
    cell = ["feature_id", "ring", "level", "cx", "cy"]
    longer = filed.filter("level = own").select(*cell, F.col("i").alias("j"), F.col("a").alias("c"), F.col("b").alias("d"))
    apart = "abs(i - j) > 1 AND abs(i - j) < last AND (own < level OR i < j)"
    return filed.join(longer, cell).filter(f"{apart} AND {geo.segments_intersect('a', 'b', 'c', 'd')}").select("feature_id").distinct()


def validate_features(features: DataFrame, tm: TransverseMercator = UTM22S) -> DataFrame:
    """Validity, metric parts and metric bounds of each distinct feature.

    Output: ``feature_id, layer, geom_type, tags, valid, mparts, xmin, ymin, xmax, ymax``
    where ``mparts`` are the metric parts (NULL when invalid).
    """
    df = dedupe_features(features)
    valid = F.coalesce(F.expr(geo.geometry_valid("parts", "geom_type")), F.lit(False))
    df = df.select("feature_id", "layer", "geom_type", "tags", "srid", "parts", valid.alias("valid"))
    # Most maps have no such ring; one look at the geometries spares them the joins.
    if not with_large_rings(features).isEmpty():
        crossing = crossing_large_rings(features).withColumn("_crossing", F.lit(True))
        df = df.join(crossing, "feature_id", "left").withColumn("valid", F.col("valid") & F.col("_crossing").isNull())
    # Only valid features are projected; a vertex that does not project
    # (outside the zone's domain) makes the feature invalid.
    mparts = F.when(F.col("valid"), F.expr(geo.project_parts("parts", "srid", tm)))
    df = df.select("feature_id", "layer", "geom_type", "tags", "valid", mparts.alias("_mp"))
    finite_mp = F.expr("_mp IS NOT NULL AND forall(flatten(flatten(_mp)), v -> "
                       f"{geo.finite('v.x')} AND {geo.finite('v.y')})")
    df = df.withColumn("valid", F.col("valid") & finite_mp)
    df = df.withColumn("mparts", F.when(F.col("valid"), F.col("_mp")))
    bounds = {f"{fn}{ax}": getattr(F, f"array_{fn}")(F.expr(geo.all_coords("mparts", ax)))
              for fn in ("min", "max") for ax in ("x", "y")}
    return df.select("feature_id", "layer", "geom_type", "tags", "valid", "mparts",
                     bounds["minx"].alias("xmin"), bounds["miny"].alias("ymin"),
                     bounds["maxx"].alias("xmax"), bounds["maxy"].alias("ymax"))


def segment_pieces(valid: DataFrame, max_piece_m: float = MAX_PIECE_M) -> DataFrame:
    """One row per piece of every segment of every valid feature.

    Output: ``feature_id, layer, ax, ay, bx, by`` with pieces at most
    ``max_piece_m`` long, so a piece lies within ``max_piece_m / 2`` of its midpoint.
    """
    paths = (valid.filter("valid")
             .select("feature_id", "layer", F.explode(F.flatten("mparts")).alias("r")))
    segs = paths.select(
        "feature_id", "layer",
        F.explode(F.expr("transform(sequence(0, size(r) - 2), i -> struct(r[i] AS a, r[i + 1] AS b))"))
        .alias("s"))
    segs = segs.select("feature_id", "layer",
                       F.col("s.a.x").alias("sx"), F.col("s.a.y").alias("sy"),
                       F.col("s.b.x").alias("ex"), F.col("s.b.y").alias("ey"))
    length = F.hypot(F.col("ex") - F.col("sx"), F.col("ey") - F.col("sy"))
    n = F.greatest(F.lit(1), F.ceil(length / F.lit(max_piece_m)).cast("int"))
    pieces = segs.withColumn("_n", n).withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))

    def at(frac):
        return (F.col("sx") + (F.col("ex") - F.col("sx")) * frac,
                F.col("sy") + (F.col("ey") - F.col("sy")) * frac)

    # The last piece ends exactly at the segment end.
    f0 = F.col("_k") / F.col("_n")
    f1 = F.when(F.col("_k") + 1 == F.col("_n"), F.lit(1.0)).otherwise((F.col("_k") + 1) / F.col("_n"))
    (ax, ay), (bx, by) = at(f0), at(f1)
    return pieces.select("feature_id", "layer", ax.alias("ax"), ay.alias("ay"),
                         bx.alias("bx"), by.alias("by"))


def project_points(points: DataFrame, lon: str = "lon", lat: str = "lat",
                   tm: TransverseMercator = UTM22S) -> DataFrame:
    """Add metric ``x, y`` to rows with non-NULL lon and lat; others are dropped."""
    x, y = tm.forward(lon, lat)
    return (points.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull())
            .withColumn("x", x).withColumn("y", y))


def _cell(v, cell):
    side = cell if isinstance(cell, Column) else F.lit(cell)
    return F.floor(v / side).cast("long")


def _nearby_cells(points: DataFrame, reach: float, cell: float) -> DataFrame:
    """Each point once per cell within ``reach`` of it (a small square block)."""
    cx = F.sequence(_cell(F.col("x") - F.lit(reach), cell), _cell(F.col("x") + F.lit(reach), cell))
    cy = F.sequence(_cell(F.col("y") - F.lit(reach), cell), _cell(F.col("y") + F.lit(reach), cell))
    return (points.withColumn("cx", F.explode(cx)).withColumn("cy", F.explode(cy)))


def radius_pairs(points: DataFrame, valid: DataFrame, radii: tuple[int, ...] = ALERT_RADII,
                 cell: float = CELL_M, max_piece_m: float = MAX_PIECE_M) -> DataFrame:
    """Every (point, feature) whose distance is at most the largest radius.

    ``points``: ``poi_id, x, y``. ``valid``: output of :func:`validate_features`.
    Output: ``poi_id, feature_id, layer, distance_m`` and ``inside_<r>`` (length
    in metres of the feature's lines inside each disc, for line layers).
    Polygons containing the point have distance 0 even when their edges are far.
    """
    r_max = float(max(radii))
    reach = r_max + max_piece_m / 2.0
    pieces = segment_pieces(valid, max_piece_m)
    pieces = (pieces
              .withColumn("cx", _cell((F.col("ax") + F.col("bx")) / 2, cell))
              .withColumn("cy", _cell((F.col("ay") + F.col("by")) / 2, cell)))
    near = _nearby_cells(points.select("poi_id", "x", "y"), reach, cell)
    joined = near.join(pieces, ["cx", "cy"])
    dist = F.expr(geo.point_segment_distance("ax", "ay", "bx", "by", "x", "y"))
    joined = joined.withColumn("d", dist).filter(F.col("d") <= F.lit(r_max))
    inside = {r: F.expr(geo.segment_length_in_disc("ax", "ay", "bx", "by", "x", "y", f"{float(r)}D"))
              for r in radii}
    seg_rows = joined.select("poi_id", "feature_id", "layer", F.col("d").alias("distance_m"),
                             *[inside[r].alias(f"inside_{r}") for r in radii])

    # Containment on a grid of levels: cells at level k are cell * 2**k wide,
    # and each polygon uses the first level whose cells are as wide as its
    # bounds, so it covers at most 2 x 2 cells however large it is. Points look
    # in their own cell at every level. Vertex arrays join only the candidates.
    polys = valid.filter(F.col("valid") & F.col("geom_type").isin(*geo.POLYGON_TYPES))
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    level = F.least(F.lit(CONTAIN_LEVELS - 1),
                    F.greatest(F.lit(0), F.ceil(F.log2(extent / F.lit(cell))).cast("int")))
    sized = (polys.select("feature_id", "xmin", "ymin", "xmax", "ymax", level.alias("level"))
             .withColumn("_side", F.pow(F.lit(2.0), F.col("level")) * F.lit(cell)))
    poly_cells = (sized.select("feature_id", "level", "ymin", "ymax", "_side",
                               F.explode(F.sequence(_cell(F.col("xmin"), F.col("_side")),
                                                    _cell(F.col("xmax"), F.col("_side")))).alias("cx"))
                  .select("feature_id", "level",
                          F.explode(F.sequence(_cell(F.col("ymin"), F.col("_side")),
                                               _cell(F.col("ymax"), F.col("_side")))).alias("cy"), "cx"))
    levels = F.sequence(F.lit(0), F.lit(CONTAIN_LEVELS - 1))
    used = sized.select("level").distinct()
    own = (points.select("poi_id", "x", "y", F.explode(levels).alias("level"))
           .join(used, "level", "left_semi")
           .withColumn("_side", F.pow(F.lit(2.0), F.col("level")) * F.lit(cell))
           .select("poi_id", "x", "y", "level", _cell(F.col("x"), F.col("_side")).alias("cx"),
                   _cell(F.col("y"), F.col("_side")).alias("cy")))
    candidates = own.join(poly_cells, ["level", "cx", "cy"]).select("poi_id", "x", "y", "feature_id")
    inside_poly = (candidates.join(polys.select("feature_id", "layer", "mparts", "xmin", "ymin", "xmax", "ymax"),
                                   "feature_id")
                   .filter((F.col("x") >= F.col("xmin")) & (F.col("x") <= F.col("xmax")) &
                           (F.col("y") >= F.col("ymin")) & (F.col("y") <= F.col("ymax")))
                   .filter(F.expr(geo.even_odd_contains("mparts", "x", "y")))
                   .select("poi_id", "feature_id", "layer", F.lit(0.0).alias("distance_m"),
                           *[F.lit(0.0).alias(f"inside_{r}") for r in radii]))
    both = seg_rows.unionByName(inside_poly)
    return (both.groupBy("poi_id", "feature_id", "layer")
            .agg(F.min("distance_m").alias("distance_m"),
                 *[F.sum(f"inside_{r}").alias(f"inside_{r}") for r in radii]))


def features_within_radius(pairs: DataFrame, radii: tuple[int, ...] = ALERT_RADII) -> DataFrame:
    """One row per point, radius and feature within that radius."""
    rs = F.array(*[F.lit(r) for r in radii])
    return (pairs.withColumn("radius_m", F.explode(rs))
            .filter(F.col("distance_m") <= F.col("radius_m"))
            .select("poi_id", F.col("radius_m").cast("int"), "layer", "feature_id", "distance_m"))


def nearest_line(points: DataFrame, valid: DataFrame, layer: str = "rivers",
                 cell: float = 1000.0, max_piece_m: float = MAX_PIECE_M) -> DataFrame:
    """Exact distance from each point to the nearest valid feature of ``layer``, with no distance limit.

    Points look at the pieces in the 3 x 3 cells around them first. A piece
    within one cell side less half a piece was seen there, so such a distance is
    final. The other points narrow down, from coarse cells to fine ones, which
    cells can hold their nearest piece, and measure only the pieces in those.
    Output: ``poi_id, distance_m, river_feature_id`` (NULL when the layer has no
    valid feature).
    """
    mid_x, mid_y = (F.col("ax") + F.col("bx")) / 2, (F.col("ay") + F.col("by")) / 2
    pieces = segment_pieces(valid.filter(F.col("layer") == layer), max_piece_m).select(
        "feature_id", "ax", "ay", "bx", "by", _cell(mid_x, cell).alias("cx"), _cell(mid_y, cell).alias("cy")).persist()
    todo = points.select("poi_id", "x", "y")
    near = _nearest_piece(_nearby_cells(todo, cell, cell), pieces)
    near = near.filter(F.col("distance_m") <= F.lit(cell - max_piece_m / 2.0)).persist()
    far = todo.join(near.select("poi_id"), "poi_id", "left_anti").persist()
    found = near if far.isEmpty() else near.unionByName(
        _nearest_piece(_cells_of_nearest(far, pieces.select("cx", "cy").distinct(), cell, max_piece_m), pieces))
    return points.select("poi_id").join(found, "poi_id", "left")


def _nearest_piece(probes: DataFrame, pieces: DataFrame) -> DataFrame:
    """The nearest piece of each point among those in the cells it probes; the smallest feature on ties."""
    d = F.expr(geo.point_segment_distance("ax", "ay", "bx", "by", "x", "y"))
    return (probes.join(pieces, ["cx", "cy"]).groupBy("poi_id")
            .agg(F.min(F.struct(d.alias("distance_m"), F.col("feature_id").alias("river_feature_id"))).alias("b"))
            .select("poi_id", "b.*"))


def _cells_of_nearest(points: DataFrame, occupied: DataFrame, cell: float, max_piece_m: float) -> DataFrame:
    """Each point with the occupied cells that can hold its nearest piece.

    Cells of one level are ``COARSER`` times as wide as those of the next. A cell stays if its
    nearest edge is no farther than the farthest corner of some other occupied
    cell, with half a piece to spare, since a piece is filed by its midpoint.
    """
    side = cell * COARSER ** COARSE_LEVELS  # wider than the earth, so the 3 x 3 cells around a point hold everything
    probes = _nearby_cells(points, side, side)
    for level in reversed(range(COARSE_LEVELS)):
        side = cell * COARSER ** level
        up = lambda c, factor: F.floor(F.col(c) / F.lit(factor)).cast("long")
        cells = occupied.select(up("cx", COARSER ** level).alias("nx"), up("cy", COARSER ** level).alias("ny")).distinct()
        cells = cells.select("nx", "ny", up("nx", COARSER).alias("cx"), up("ny", COARSER).alias("cy"))
        inner = probes.join(cells, ["cx", "cy"]).select("poi_id", "x", "y", F.col("nx").alias("cx"), F.col("ny").alias("cy"))
        low = {a: F.col(f"c{a}") * F.lit(side) for a in "xy"}
        nearest = [F.greatest(low[a] - F.col(a), F.col(a) - low[a] - F.lit(side), F.lit(0.0)) for a in "xy"]
        farthest = [F.greatest(F.abs(F.col(a) - low[a]), F.abs(F.col(a) - low[a] - F.lit(side))) for a in "xy"]
        reach = F.min(F.hypot(*farthest)).over(Window.partitionBy("poi_id"))
        probes = (inner.withColumn("_reach", reach).filter(F.hypot(*nearest) <= F.col("_reach") + F.lit(max_piece_m / 2.0))
                  .drop("_reach"))
    return probes
