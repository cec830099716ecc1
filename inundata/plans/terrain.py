"""Terrain jobs: raster cells, derivatives, statistics, warping and point features."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.operators import raster, spatial
from inundata.operators.reports import HIGH_RISK_TEXT
from inundata.plans import exposure
from inundata.sources.tables import read_table

GRID_COLUMNS = ["raster_id", "area_code", "band", "epsg", "x0", "y0", "dx", "dy",
                "width", "height", "nodata"]
TILE_COLUMNS = ["raster_id", "row0", "col0", "width", "values"]
# Coarse index squares for matching points to raster extents.
COARSE_DEGREES = 0.1
COARSE_METRES = 10000.0


def grids(spark: SparkSession, root: str, band: str | None = None) -> DataFrame:
    g = read_table(spark, root, "raster_grids", GRID_COLUMNS)
    return g if band is None else g.filter(F.col("band") == band)


def tiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "terrain_tiles", TILE_COLUMNS)


def cells(spark: SparkSession, root: str, band: str | None = None) -> DataFrame:
    g = grids(spark, root, band)
    t = tiles(spark, root).join(g.select("raster_id"), "raster_id", "left_semi")
    return raster.explode_tiles(t, g)


def elevation_terrain(spark: SparkSession, root: str) -> DataFrame:
    """Slope and curvature of every cell of every elevation raster."""
    g = grids(spark, root, "elevation")
    t = tiles(spark, root).join(g.select("raster_id"), "raster_id", "left_semi")
    return raster.terrain(raster.grid_cells(t, g), g)


def explode_raster_tiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored cell, missing values as NULL."""
    return cells(spark, root)


def point_grid(spark: SparkSession, root: str) -> DataFrame:
    """Training point grid over each elevation raster."""
    return raster.point_grid(grids(spark, root, "elevation"))


def raster_gradient(spark: SparkSession, root: str) -> DataFrame:
    """gx and gy of every elevation cell."""
    g = grids(spark, root, "elevation")
    t = tiles(spark, root).join(g.select("raster_id"), "raster_id", "left_semi")
    return raster.derivatives(raster.grid_cells(t, g), g).select("raster_id", "row", "col", "gx", "gy")


def raster_slope(spark: SparkSession, root: str) -> DataFrame:
    """Slope in degrees of every elevation cell."""
    return elevation_terrain(spark, root).select("raster_id", "row", "col", "slope")


def raster_curvature(spark: SparkSession, root: str) -> DataFrame:
    """Curvature (gradient of the gradient) of every elevation cell."""
    return elevation_terrain(spark, root).select("raster_id", "row", "col", "curvature")


def raster_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-raster statistics over the cells."""
    return raster.statistics(cells(spark, root), grids(spark, root))


def approx_raster_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per-raster statistics summed from block arrays, without cell rows."""
    return raster.tile_statistics(tiles(spark, root), grids(spark, root))


def raster_histogram(spark: SparkSession, root: str) -> DataFrame:
    """260-bucket elevation histogram per elevation raster."""
    g = grids(spark, root, "elevation")
    return raster.histogram(cells(spark, root, "elevation"), g.select("raster_id"))


def approx_raster_histogram(spark: SparkSession, root: str) -> DataFrame:
    """The elevation histogram counted straight from block arrays."""
    g = grids(spark, root, "elevation")
    t = tiles(spark, root).join(g.select("raster_id"), "raster_id", "left_semi")
    return raster.histogram(raster.tile_values(t, g), g.select("raster_id"))


def warp_dem_to_metric(spark: SparkSession, root: str) -> DataFrame:
    """Geographic elevation rasters resampled onto square metric pixels."""
    g = grids(spark, root, "elevation")
    c = cells(spark, root, "elevation")
    return raster.warp_to_metric(c, g).select("raster_id", "row", "col", "x", "y", "value")


def poi_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poi_sites", ["poi_id", "lon", "lat"])


def elevation_at(points: DataFrame, key: str, g: DataFrame, c: DataFrame) -> DataFrame:
    """Containing-cell elevation from the smallest raster holding each point."""
    located = raster.first_raster(raster.locate(points.select(key, "lon", "lat"), g, "lon", "lat",
                                                "floor", COARSE_DEGREES), key)
    return located.join(c, ["raster_id", "row", "col"], "left") \
        .select(key, "raster_id", "row", "col", F.col("value").alias("elevation"))


def terrain_at(points: DataFrame, key: str, g: DataFrame, terr: DataFrame) -> DataFrame:
    """Slope and curvature at the rounded pixel index on the smallest raster holding it."""
    located = raster.first_raster(raster.locate(points.select(key, "lon", "lat"), g, "lon", "lat",
                                                "bround", COARSE_DEGREES), key)
    return located.join(terr.select("raster_id", "row", "col", "slope", "curvature"),
                        ["raster_id", "row", "col"], "left") \
        .select(key, "raster_id", "row", "col", "slope", "curvature")


def flooded_at(points_xy: DataFrame, key: str, g: DataFrame, c: DataFrame) -> DataFrame:
    """1 when some flood raster's containing cell is positive, else 0."""
    located = raster.locate(points_xy.select(key, "x", "y"), g, "x", "y", "floor", COARSE_METRES)
    hits = (located.join(c.filter(F.col("value") > 0), ["raster_id", "row", "col"])
            .select(key).distinct().withColumn("is_flooded", F.lit(1)))
    return points_xy.select(key).join(hits, key, "left") \
        .select(key, F.coalesce(F.col("is_flooded"), F.lit(0)).cast("int").alias("is_flooded"))


def sample_point_elevation(spark: SparkSession, root: str) -> DataFrame:
    """Elevation of the containing cell at each POI."""
    p = poi_points(spark, root)
    found = elevation_at(p.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()), "poi_id",
                         grids(spark, root, "elevation"), cells(spark, root, "elevation"))
    return p.select("poi_id").join(found, "poi_id", "left")


def sample_point_terrain(spark: SparkSession, root: str) -> DataFrame:
    """Slope and curvature at the rounded pixel index at each POI."""
    p = poi_points(spark, root)
    found = terrain_at(p.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()), "poi_id",
                       grids(spark, root, "elevation"), elevation_terrain(spark, root))
    return p.select("poi_id").join(found, "poi_id", "left")


def label_flooded_points(spark: SparkSession, root: str) -> DataFrame:
    """Flood label of each located POI from the flood rasters."""
    p = spatial.project_points(poi_points(spark, root))
    return flooded_at(p, "poi_id", grids(spark, root, "flood"), cells(spark, root, "flood"))


def alerts_against_flood_extent(spark: SparkSession, root: str) -> DataFrame:
    """Per station, how often places that flooded alerted, against those that stayed dry.

    Analyses are counted per POI first, so a POI with many of them is no single task.
    """
    alert = F.coalesce(F.col("status").contains(HIGH_RISK_TEXT), F.lit(False))
    known = F.when(~F.isnan("probability"), F.col("probability"))
    history = read_table(spark, root, "risk_assessments", ["poi_id", "status", "probability"]).groupBy("poi_id").agg(
        F.count(F.lit(1)).alias("analyses"), F.count_if(alert).alias("alerts"), F.sum(known).alias("total"), F.count(known).alias("known"))
    places = read_table(spark, root, "poi_sites", ["poi_id", "station_id"]).join(label_flooded_points(spark, root), "poi_id")
    sums = places.join(history, "poi_id", "left").groupBy("station_id", "is_flooded").agg(
        F.count(F.lit(1)).alias("pois"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("analyses", "alerts", "known")], F.sum("total").alias("total"))
    return sums.select("station_id", "is_flooded", "pois", "analyses", "alerts",
                       F.try_divide("alerts", "analyses").alias("alert_share"), F.try_divide("total", "known").alias("mean_probability"))


def poi_terrain_features(spark: SparkSession, root: str) -> DataFrame:
    """Elevation, slope, curvature, river distance and flood label per POI."""
    p = poi_points(spark, root)
    located = p.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    eg = grids(spark, root, "elevation")
    elev = elevation_at(located, "poi_id", eg, cells(spark, root, "elevation")).select("poi_id", "elevation")
    terr = terrain_at(located, "poi_id", eg, elevation_terrain(spark, root)).select("poi_id", "slope", "curvature")
    xy = spatial.project_points(p)
    river = exposure.river_distance(spark, root).select("poi_id", F.col("distance_m").alias("distance_to_river"))
    flood = flooded_at(xy, "poi_id", grids(spark, root, "flood"), cells(spark, root, "flood"))
    out = (p.select("poi_id").join(elev, "poi_id", "left").join(terr, "poi_id", "left")
           .join(river, "poi_id", "left").join(flood, "poi_id", "left"))
    complete = (F.col("elevation").isNotNull() & F.col("slope").isNotNull() &
                F.col("curvature").isNotNull() & F.col("distance_to_river").isNotNull())
    return out.select("poi_id", "elevation", "slope", "curvature", "distance_to_river",
                      "is_flooded", complete.alias("complete"))


def usable(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def grid_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Six features and the flood label at every grid point; incomplete points dropped."""
    eg = grids(spark, root, "elevation")
    pts = raster.point_grid(eg).persist(StorageLevel.MEMORY_AND_DISK)
    # Each point samples its own raster, by the containing cell and by the rounded index.
    geo = pts.join(eg.select("raster_id", "x0", "y0", "dx", "dy", "width", "height"), "raster_id")
    fc, fr = (F.col("lon") - F.col("x0")) / F.col("dx"), (F.col("y0") - F.col("lat")) / F.col("dy")
    geo = geo.select("raster_id", "point_index", "lon", "lat", "width", "height",
                     F.floor(fc).cast("long").alias("c1"), F.floor(fr).cast("long").alias("r1"),
                     F.bround(fc, 0).cast("long").alias("c2"), F.bround(fr, 0).cast("long").alias("r2"))

    def inside(r, c):
        return (F.col(c) >= 0) & (F.col(c) < F.col("width")) & (F.col(r) >= 0) & (F.col(r) < F.col("height"))

    c = cells(spark, root, "elevation")
    elev = (geo.filter(inside("r1", "c1"))
            .select("raster_id", "point_index", F.col("r1").cast("int").alias("row"),
                    F.col("c1").cast("int").alias("col"))
            .join(c, ["raster_id", "row", "col"])
            .select("raster_id", "point_index", F.col("value").alias("elevation")))
    terr = (geo.filter(inside("r2", "c2"))
            .select("raster_id", "point_index", F.col("r2").cast("int").alias("row"),
                    F.col("c2").cast("int").alias("col"))
            .join(elevation_terrain(spark, root), ["raster_id", "row", "col"])
            .select("raster_id", "point_index", "slope", "curvature"))
    keyed = pts.withColumn("pid", F.struct("raster_id", "point_index"))
    xy = spatial.project_points(keyed.select(F.col("pid").alias("poi_id"), "lon", "lat"))
    valid = exposure.valid_features(spark, root)
    river = spatial.nearest_line(xy, valid, "rivers").select(
        F.col("poi_id").alias("pid"), F.col("distance_m").alias("distance_to_river"))
    flood = flooded_at(xy, "poi_id", grids(spark, root, "flood"), cells(spark, root, "flood")) \
        .withColumnRenamed("poi_id", "pid")
    out = (keyed.join(elev, ["raster_id", "point_index"]).join(terr, ["raster_id", "point_index"])
           .join(river, "pid").join(flood, "pid", "left"))
    out = out.filter(usable("elevation") & usable("slope") & usable("curvature") &
                     usable("distance_to_river"))
    return out.select("raster_id", "point_index", "lon", "lat", "elevation", "distance_to_river",
                      "slope", "curvature", F.coalesce(F.col("is_flooded"), F.lit(0)).cast("int").alias("is_flooded"))
