"""Rasters as cell tables: unpacking, grids, derivatives, statistics and warping.

A raster is described by one ``raster_grids`` row (corner, cell size,
width, height, nodata) and stored as row-major blocks in ``terrain_tiles``.
Cells become rows ``(raster_id, row, col, value)``. Work that walks along
rows or columns (derivatives) uses windows partitioned by one raster row or
column, so a partition holds one line of cells, never a whole raster.
Large generated grids are seeded one row per raster line and spread over
the cluster before the columns are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inundata.functions.projection import UTM22S, TransverseMercator

GRADIENT_SPACING_M = 30.0
HISTOGRAM_RANGE = (-7.5, 252.5)
HISTOGRAM_BUCKETS = 260


def distinct_tiles(tiles: DataFrame) -> DataFrame:
    """Each block once; repeated blocks are exact copies."""
    return tiles.dropDuplicates(["raster_id", "row0", "col0"])


def missing_to_null(value: Column, nodata: Column) -> Column:
    """NULL for NaN and for the raster's nodata value."""
    return F.when(F.isnan(value) | (nodata.isNotNull() & (value == nodata)), F.lit(None)) \
        .otherwise(value).cast("double")


def explode_tiles(tiles: DataFrame, grids: DataFrame) -> DataFrame:
    """One row per cell present in some block: ``raster_id, row, col, value``."""
    t = distinct_tiles(tiles).select("raster_id", "row0", "col0", F.col("width").alias("bw"),
                                     F.posexplode("values").alias("i", "v"))
    g = grids.select("raster_id", "nodata")
    cells = t.join(g, "raster_id", "left")
    return cells.select(
        "raster_id",
        (F.col("row0") + F.floor(F.col("i") / F.col("bw"))).cast("int").alias("row"),
        (F.col("col0") + F.col("i") % F.col("bw")).cast("int").alias("col"),
        missing_to_null(F.col("v"), F.col("nodata")).alias("value"))


def spread(df: DataFrame) -> DataFrame:
    """Spread seed rows over the cluster before a large expansion."""
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n)


def full_grid(grids: DataFrame) -> DataFrame:
    """Every ``(raster_id, row, col)`` of each raster's grid."""
    rows = grids.select("raster_id", "width",
                        F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("row"))
    return (spread(rows)
            .select("raster_id", F.col("row").cast("int"),
                    F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("col"))
            .withColumn("col", F.col("col").cast("int")))


def grid_cells(tiles: DataFrame, grids: DataFrame) -> DataFrame:
    """The full grid with values; absent cells are NULL."""
    cells = explode_tiles(tiles, grids)
    return full_grid(grids).join(cells, ["raster_id", "row", "col"], "left")


def point_grid(grids: DataFrame, step: float = 0.005) -> DataFrame:
    """Regular points over each raster's extent, longitude varying fastest."""
    g = grids.select(
        "raster_id", F.col("x0").alias("lon_min"),
        (F.col("y0") - F.col("height") * F.col("dy")).alias("lat_min"),
        F.ceil(F.col("width") * F.col("dx") / F.lit(step)).cast("long").alias("nx"),
        F.ceil(F.col("height") * F.col("dy") / F.lit(step)).cast("long").alias("ny"))
    rows = g.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ny") - 1)).alias("j"))
    pts = spread(rows).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("nx") - 1)).alias("i"))
    return pts.select(
        "raster_id", (F.col("j") * F.col("nx") + F.col("i")).alias("point_index"),
        (F.col("lon_min") + F.col("i") * F.lit(step)).alias("lon"),
        (F.col("lat_min") + F.col("j") * F.lit(step)).alias("lat"))


def _diff(k: Column, n: Column, prev: Column, cur: Column, nxt: Column, h: Column) -> Column:
    """Finite difference at index k of a series of length n: central inside, one-sided at the ends."""
    return (F.when(n < 2, F.lit(None))
            .when(k == 0, (nxt - cur) / h)
            .when(k == n - 1, (cur - prev) / h)
            .otherwise((nxt - prev) / (h * 2))).cast("double")


def _line_derivatives(df: DataFrame, line: str, pos: str, size: str, value: str,
                      first: str, second: str, h: float | str) -> DataFrame:
    """First and second derivative of ``value`` along one line of cells.

    ``h`` is the spacing, a number or the name of a per-raster column.
    """
    h = F.col(h) if isinstance(h, str) else F.lit(float(h))
    w = Window.partitionBy("raster_id", line).orderBy(pos)
    v = {d: (F.lead(value, d).over(w) if d > 0 else F.lag(value, -d).over(w) if d < 0 else F.col(value))
         for d in (-2, -1, 0, 1, 2)}
    k, n = F.col(pos), F.col(size)
    d_prev = _diff(k - 1, n, v[-2], v[-1], v[0], h)
    d_cur = _diff(k, n, v[-1], v[0], v[1], h)
    d_next = _diff(k + 1, n, v[0], v[1], v[2], h)
    return (df.withColumn(first, d_cur)
            .withColumn(second, _diff(k, n, d_prev, d_cur, d_next, h)))


def derivatives(cells: DataFrame, grids: DataFrame, h: float | str = GRADIENT_SPACING_M,
                hy: float | str | None = None) -> DataFrame:
    """``gx, gy, gxx, gyy`` at every cell of the full grid, with ``value``.

    Along each row (columns order) the window yields gx and its own
    derivative gxx; along each column (rows order) gy and gyy. gy runs with
    the row index, southward. Absent or NULL neighbours make results NULL.
    ``h`` is the spacing of columns and ``hy`` that of rows, if it differs.
    """
    hy = h if hy is None else hy
    g = grids.select("raster_id", "width", "height", *{c for c in (h, hy) if isinstance(c, str)})
    df = cells.join(g, "raster_id")
    df = _line_derivatives(df, "row", "col", "width", "value", "gx", "gxx", h)
    df = _line_derivatives(df, "col", "row", "height", "value", "gy", "gyy", hy)
    return df.select("raster_id", "row", "col", "value", "gx", "gy", "gxx", "gyy")


def slope_degrees(gx: Column, gy: Column) -> Column:
    return F.degrees(F.atan(F.sqrt(gx * gx + gy * gy)))


def terrain(cells: DataFrame, grids: DataFrame, h: float | str = GRADIENT_SPACING_M,
            hy: float | str | None = None) -> DataFrame:
    """Slope (degrees) and curvature (gxx + gyy) per cell, NULL where elevation is NULL."""
    d = derivatives(cells, grids, h, hy)
    has = F.col("value").isNotNull()
    return d.select("raster_id", "row", "col", "value", "gx", "gy",
                    F.when(has, slope_degrees(F.col("gx"), F.col("gy"))).alias("slope"),
                    F.when(has, F.col("gxx") + F.col("gyy")).alias("curvature"))


def statistics(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Valid count, min, max, mean, population sd and valid share per raster."""
    agg = cells.filter(F.col("value").isNotNull()).groupBy("raster_id").agg(
        F.count(F.lit(1)).alias("valid"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"))
    out = grids.select("raster_id", "width", "height").join(agg, "raster_id", "left")
    valid = F.coalesce(F.col("valid"), F.lit(0)).cast("long")
    return out.select("raster_id", valid.alias("valid"), "min", "max", "mean", "stddev",
                      (valid / (F.col("width").cast("double") * F.col("height"))).alias("valid_share"))


def tile_statistics(tiles: DataFrame, grids: DataFrame) -> DataFrame:
    """The statistics of :func:`statistics`, summed per block from the value arrays.

    No cell rows are made: each block contributes its count, sum, sum of
    squares, minimum and maximum over usable values, and blocks are then
    combined per raster.
    """
    t = distinct_tiles(tiles).join(grids.select("raster_id", "nodata"), "raster_id", "left")
    ok = "filter(values, v -> NOT isnan(v) AND (nodata IS NULL OR v != nodata))"
    per = t.select("raster_id", F.expr(ok).alias("vs"))
    per = per.select("raster_id", F.size("vs").cast("long").alias("n"),
                     F.expr("aggregate(vs, 0D, (a, v) -> a + v)").alias("s"),
                     F.expr("aggregate(vs, 0D, (a, v) -> a + v * v)").alias("ss"),
                     F.array_min("vs").alias("lo"), F.array_max("vs").alias("hi"))
    agg = per.groupBy("raster_id").agg(F.sum("n").alias("valid"), F.sum("s").alias("s"),
                                       F.sum("ss").alias("ss"), F.min("lo").alias("min"),
                                       F.max("hi").alias("max"))
    out = grids.select("raster_id", "width", "height").join(agg, "raster_id", "left")
    valid = F.coalesce(F.col("valid"), F.lit(0)).cast("long")
    mean = F.when(valid > 0, F.col("s") / valid)
    var = F.when(valid > 0, F.greatest(F.lit(0.0), F.col("ss") / valid - mean * mean))
    return out.select("raster_id", valid.alias("valid"),
                      F.when(valid > 0, F.col("min")).alias("min"),
                      F.when(valid > 0, F.col("max")).alias("max"),
                      mean.alias("mean"), F.sqrt(var).alias("stddev"),
                      (valid / (F.col("width").cast("double") * F.col("height"))).alias("valid_share"))


def histogram(values: DataFrame, rasters: DataFrame, lo: float = HISTOGRAM_RANGE[0],
              hi: float = HISTOGRAM_RANGE[1], n: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """Equal-width buckets over [lo, hi] per raster, zero counts included.

    ``values``: ``raster_id, value``; ``rasters``: ``raster_id``.
    """
    width = (hi - lo) / n
    v = values.filter(F.col("value").isNotNull() & (F.col("value") >= lo) & (F.col("value") <= hi))
    b = F.least(F.floor((F.col("value") - F.lit(lo)) / F.lit(hi - lo) * F.lit(n)), F.lit(n - 1))
    counts = v.groupBy("raster_id", b.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    buckets = rasters.select("raster_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bucket"))
    out = buckets.join(counts, ["raster_id", "bucket"], "left")
    return out.select("raster_id", F.col("bucket").cast("int"),
                      (F.lit(lo) + F.col("bucket") * F.lit(width)).alias("lower"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def tile_values(tiles: DataFrame, grids: DataFrame) -> DataFrame:
    """Usable values straight from the blocks, without cell positions."""
    t = distinct_tiles(tiles).join(grids.select("raster_id", "nodata"), "raster_id")
    return t.select("raster_id", F.explode("values").alias("value"), "nodata") \
        .select("raster_id", missing_to_null(F.col("value"), F.col("nodata")).alias("value"))


def warp_grids(grids: DataFrame, tm: TransverseMercator = UTM22S, edge_points: int = 64) -> DataFrame:
    """Target metric grid of each geographic raster.

    The extent is the bounding box of the projected raster edges (sampled at
    ``edge_points`` points per side); pixels are square with side chosen so
    the pixel count along the diagonal is kept.
    """
    g = grids.select("raster_id", "x0", "y0", "dx", "dy", "width", "height")
    t = F.explode(F.sequence(F.lit(0), F.lit(edge_points))).alias("k")
    e = g.select("*", t)
    frac = F.col("k") / F.lit(edge_points)
    lon_l, lon_r = F.col("x0"), F.col("x0") + F.col("width") * F.col("dx")
    lat_t, lat_b = F.col("y0"), F.col("y0") - F.col("height") * F.col("dy")
    lon_f = lon_l + (lon_r - lon_l) * frac
    lat_f = lat_t + (lat_b - lat_t) * frac
    edges = F.array(F.struct(lon_f.alias("lon"), lat_t.alias("lat")),
                    F.struct(lon_f.alias("lon"), lat_b.alias("lat")),
                    F.struct(lon_l.alias("lon"), lat_f.alias("lat")),
                    F.struct(lon_r.alias("lon"), lat_f.alias("lat")))
    pts = e.select("raster_id", "width", "height", F.inline(edges))
    x, y = tm.forward("lon", "lat")
    box = (pts.select("raster_id", "width", "height", x.alias("x"), y.alias("y"))
           .groupBy("raster_id", "width", "height")
           .agg(F.min("x").alias("xmin"), F.max("x").alias("xmax"),
                F.min("y").alias("ymin"), F.max("y").alias("ymax")))
    diag = F.hypot(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    side = diag / F.sqrt(F.col("width").cast("double") ** 2 + F.col("height").cast("double") ** 2)
    box = box.withColumn("s", side)
    return box.select(
        "raster_id", F.col("xmin").alias("tx0"), F.col("ymax").alias("ty0"), "s",
        F.greatest(F.lit(1), F.round((F.col("xmax") - F.col("xmin")) / F.col("s"))).cast("int").alias("twidth"),
        F.greatest(F.lit(1), F.round((F.col("ymax") - F.col("ymin")) / F.col("s"))).cast("int").alias("theight"))


def cell_corners(cells: DataFrame) -> DataFrame:
    """The four cells around each corner point of a raster: ``raster_id, r0, c0, v00, v01, v10, v11``.

    ``r0, c0`` is the upper left one. Corners without any value are left out, and absent cells are NULL.
    """
    offsets = [(0, 0), (0, 1), (1, 0), (1, 1)]
    around = F.array(*[F.struct((F.col("row") - r).cast("long").alias("r0"), (F.col("col") - c).cast("long").alias("c0"),
                                F.lit(2 * r + c).alias("k")) for r, c in offsets])
    each = cells.filter(F.col("value").isNotNull()).select("raster_id", "value", F.inline(around))
    return each.groupBy("raster_id", "r0", "c0").agg(
        *[F.max(F.when(F.col("k") == 2 * r + c, F.col("value"))).alias(f"v{r}{c}") for r, c in offsets])


def warp_to_metric(cells: DataFrame, grids: DataFrame, tm: TransverseMercator = UTM22S) -> DataFrame:
    """Bilinear resampling of geographic rasters onto their square-pixel metric grid.

    Each target centre is mapped back to degrees. The value weights the four
    nearest source centres, renormalised over the non-NULL ones, and is NULL
    when the containing source cell is NULL, absent or outside. Output:
    ``raster_id, row, col, x, y, value`` plus the target grid columns.
    """
    src = grids.filter(F.col("epsg") == 4326)
    # The source grid is joined while there is one row per raster, before the cells are made.
    targets = warp_grids(src, tm).join(src.select("raster_id", "x0", "y0", "dx", "dy", "width", "height"), "raster_id")
    rows = targets.select("*", F.explode(F.sequence(F.lit(0), F.col("theight") - 1)).alias("row"))
    t = spread(rows).select("*", F.explode(F.sequence(F.lit(0), F.col("twidth") - 1)).alias("col"))
    t = (t.withColumn("x", F.col("tx0") + (F.col("col") + 0.5) * F.col("s"))
         .withColumn("y", F.col("ty0") - (F.col("row") + 0.5) * F.col("s")))
    lon, lat = tm.inverse("x", "y")
    t = t.withColumn("fc", (lon - F.col("x0")) / F.col("dx")).withColumn("fr", (F.col("y0") - lat) / F.col("dy"))
    t = t.withColumn("c0", F.floor(F.col("fc") - 0.5)).withColumn("r0", F.floor(F.col("fr") - 0.5))
    # Sizes are estimated from the few grid rows, so without the hint all target cells could be broadcast.
    got = t.join(cell_corners(cells).hint("merge"), ["raster_id", "r0", "c0"], "left")
    ax, ay = F.col("fc") - 0.5 - F.col("c0"), F.col("fr") - 0.5 - F.col("r0")
    weights = {"v00": (1 - ax) * (1 - ay), "v01": ax * (1 - ay), "v10": (1 - ax) * ay, "v11": ax * ay}
    inside = ((F.col("fr") >= 0) & (F.col("fr") < F.col("height")) & (F.col("fc") >= 0) & (F.col("fc") < F.col("width")))
    lower, right = F.floor("fr") > F.col("r0"), F.floor("fc") > F.col("c0")
    home = F.when(lower, F.when(right, F.col("v11")).otherwise(F.col("v10"))).otherwise(
        F.when(right, F.col("v01")).otherwise(F.col("v00")))
    wv = sum(F.coalesce(w * F.col(v), F.lit(0.0)) for v, w in weights.items())
    ws = sum(F.when(F.col(v).isNotNull(), w).otherwise(0.0) for v, w in weights.items())
    value = F.when(inside & home.isNotNull() & (ws > 0), wv / ws)
    return got.select("raster_id", F.col("row").cast("int"), F.col("col").cast("int"),
                      "x", "y", value.alias("value"), "s", "tx0", "ty0", "twidth", "theight")


def _coarse(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def locate(points: DataFrame, grids: DataFrame, px: str, py: str, rounding: str = "floor",
           coarse: float = 0.1) -> DataFrame:
    """Candidate cells of each point in every raster whose extent holds it.

    Rasters are indexed by coarse squares of side ``coarse`` (in the grids'
    units) so the point-raster match is an equi-join. ``rounding`` is
    ``floor`` (containing cell) or ``bround`` (nearest index, half to even).
    Output: point columns plus ``raster_id, row, col``.
    """
    g = grids.select("raster_id", "x0", "y0", "dx", "dy", "width", "height",
                     F.explode(F.sequence(_coarse(F.col("x0"), coarse),
                                          _coarse(F.col("x0") + F.col("width") * F.col("dx"), coarse)))
                     .alias("kx"),
                     F.col("y0").alias("_y"))
    g = g.withColumn("ky", F.explode(F.sequence(
        _coarse(F.col("y0") - F.col("height") * F.col("dy"), coarse), _coarse(F.col("y0"), coarse)))).drop("_y")
    p = points.withColumn("kx", _coarse(F.col(px), coarse)).withColumn("ky", _coarse(F.col(py), coarse))
    m = p.join(g, ["kx", "ky"]).drop("kx", "ky")
    fc = (F.col(px) - F.col("x0")) / F.col("dx")
    fr = (F.col("y0") - F.col(py)) / F.col("dy")
    if rounding == "floor":
        c, r = F.floor(fc), F.floor(fr)
    else:
        c, r = F.bround(fc, 0), F.bround(fr, 0)
    m = m.withColumn("col", c.cast("long")).withColumn("row", r.cast("long"))
    inside = ((F.col("col") >= 0) & (F.col("col") < F.col("width")) &
              (F.col("row") >= 0) & (F.col("row") < F.col("height")))
    return (m.filter(inside)
            .drop("x0", "y0", "dx", "dy", "width", "height")
            .withColumn("row", F.col("row").cast("int")).withColumn("col", F.col("col").cast("int")))


def first_raster(located: DataFrame, key: str) -> DataFrame:
    """Keep, per point, the candidate with the smallest raster_id."""
    best = located.groupBy(key).agg(F.min("raster_id").alias("raster_id"))
    return located.join(best, [key, "raster_id"])
