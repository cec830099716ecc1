"""Exposure jobs: map validation, POI projection and what lies around each POI."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.functions.projection import UTM22S
from inundata.operators import impact, spatial
from inundata.session import keep
from inundata.sources import geojson, sinks
from inundata.sources.tables import read_table

FEATURE_COLUMNS = ["feature_id", "layer", "srid", "geom_type", "parts", "tags"]


def valid_features(spark: SparkSession, root: str) -> DataFrame:
    """Validated map features, kept for reuse: every exposure job reads them
    in several branches (segments, polygons, tags, layer availability)."""
    valid = spatial.validate_features(read_table(spark, root, "map_features", FEATURE_COLUMNS))
    return keep(valid)


def pois(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poi_sites", ["poi_id", "station_id", "name", "lon", "lat"])


def projected_pois(spark: SparkSession, root: str) -> DataFrame:
    return spatial.project_points(pois(spark, root))


def pairs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(valid features, POI-feature pairs within the largest alert radius)."""
    valid = valid_features(spark, root)
    found = spatial.radius_pairs(projected_pois(spark, root), valid)
    return valid, keep(found)


def validate_map_features(spark: SparkSession, root: str) -> DataFrame:
    """Validity and metric bounds of every distinct map feature."""
    return valid_features(spark, root).select("feature_id", "layer", "valid",
                                              "xmin", "ymin", "xmax", "ymax")


def load_geojson_layers(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load a delivery of GeoJSON layers as the new version of the stored table ``map_features``; returns its rows.

    Lines that can't be read, and features whose geometry is invalid, go to the table ``rejects`` with the
    reason. The parsed delivery is stored first (``delivered``), so its text is read only once.
    """
    read = sinks.write_version(geojson.parse_features(geojson.read_lines(spark, folder)), os.path.join(store, "delivered"))
    usable = read.filter(F.col("reason").isNull())
    invalid = spatial.validate_features(usable).filter(~F.col("valid")).select("feature_id")
    faulty = usable.join(invalid, "feature_id", "left_semi").withColumn("reason", F.lit("geometry not valid"))
    rejects = read.filter(F.col("reason").isNotNull()).unionByName(faulty)
    sinks.write_version(rejects.select("layer", "feature_id", "reason", "line"), os.path.join(store, "rejects"))
    return sinks.write_version(usable.join(invalid, "feature_id", "left_anti").select(*FEATURE_COLUMNS), os.path.join(store, "map_features"))


def layer_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Extent in metres of each map layer's valid features, and how many features are valid or not."""
    bounds = [extreme(F.when(F.col("valid"), F.col(c))).alias(c)
              for c, extreme in (("xmin", F.min), ("ymin", F.min), ("xmax", F.max), ("ymax", F.max))]
    return validate_map_features(spark, root).groupBy("layer").agg(
        F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid"), *bounds)


def reproject_points(spark: SparkSession, root: str) -> DataFrame:
    """POI positions in zone metres and back to degrees."""
    p = read_table(spark, root, "poi_sites", ["poi_id", "lon", "lat"])
    x, y = UTM22S.forward("lon", "lat")
    p = p.withColumn("x", x).withColumn("y", y)
    lon2, lat2 = UTM22S.inverse("x", "y")
    return p.select("poi_id", "x", "y", lon2.alias("lon2"), lat2.alias("lat2"))


def features_within_radius(spark: SparkSession, root: str) -> DataFrame:
    """Map features within 200, 300 and 500 m of each POI."""
    _, p = pairs(spark, root)
    return spatial.features_within_radius(p)


def building_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Building counts by class around each POI per radius."""
    valid, p = pairs(spark, root)
    return impact.building_exposure(p, valid, pois(spark, root))


def road_length_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres of road inside each POI's disc per radius."""
    _, p = pairs(spark, root)
    return impact.road_length_exposure(p, pois(spark, root)).drop("roads")


def top_road_types(spark: SparkSession, root: str) -> DataFrame:
    """Three most frequent road types around each POI per radius."""
    valid, p = pairs(spark, root)
    return impact.top_road_types(p, valid)


def road_asset_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Named roads, bridges and tunnels around each POI per radius."""
    valid, p = pairs(spark, root)
    return impact.road_asset_exposure(p, valid, pois(spark, root))


def river_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Rivers around each located POI per radius."""
    valid, p = pairs(spark, root)
    return impact.river_exposure(p, valid, projected_pois(spark, root))


def impact_tables(spark: SparkSession, root: str, located_only: bool = True) -> DataFrame:
    valid, p = pairs(spark, root)
    base = projected_pois(spark, root) if located_only else pois(spark, root)
    return impact.impact_summary(
        impact.building_exposure(p, valid, base),
        impact.road_length_exposure(p, base),
        impact.river_exposure(p, valid, base),
        impact.road_asset_exposure(p, valid, base),
        valid)


def poi_impact_summary(spark: SparkSession, root: str) -> DataFrame:
    """Building, road and river exposure with advice per layer."""
    return impact_tables(spark, root)


def river_distance(spark: SparkSession, root: str) -> DataFrame:
    """Exact distance from each located POI to the nearest valid river."""
    valid = valid_features(spark, root)
    return spatial.nearest_line(projected_pois(spark, root), valid, "rivers")
