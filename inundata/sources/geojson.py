"""Map layers delivered as GeoJSON: one Feature per line, positions in degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEATURE = ("type string, id string, properties map<string, string>, "
           "geometry struct<type: string, coordinates: string>, unreadable string")
# What each geometry type's coordinates hold, and how they become parts of rings or paths.
PATH, PATHS, PARTS = ("array<" * depth + "double" + ">" * depth for depth in (2, 3, 4))
TO_PARTS = {
    "LineString": f"array(array(from_json(coordinates, '{PATH}')))",
    "MultiLineString": f"transform(from_json(coordinates, '{PATHS}'), path -> array(path))",
    "Polygon": f"array(from_json(coordinates, '{PATHS}'))",
    "MultiPolygon": f"from_json(coordinates, '{PARTS}')",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(value, layer) per text line of a folder with one subfolder ``layer=...`` per map layer."""
    return spark.read.schema("value string, layer string").text(folder)


def parse_features(lines: DataFrame) -> DataFrame:
    """``feature_id, layer, srid, geom_type, parts, tags, reason, line`` of every line that isn't blank.

    ``reason`` tells why a line is no usable feature, and is NULL for the others. A feature's properties become
    its tags, all as text; without properties it has an empty map. Heights are ignored. If an id comes
    again, one of its lines counts and the others are repeats.
    """
    read = lines.filter(F.btrim("value") != "").select(
        "layer", F.col("value").alias("line"), F.from_json("value", FEATURE, {"columnNameOfCorruptRecord": "unreadable"}).alias("f"))
    read = read.select("layer", "line", F.expr("f.unreadable IS NULL AND f.type <=> 'Feature'").alias("is_feature"),
                       F.expr("try_cast(f.id AS long)").alias("feature_id"), F.col("f.geometry.type").alias("geom_type"),
                       F.col("f.geometry.coordinates").alias("coordinates"), F.coalesce("f.properties", F.create_map().cast("map<string, string>")).alias("tags"))
    by_type = " ".join(f"WHEN '{name}' THEN {parts}" for name, parts in TO_PARTS.items())
    read = read.withColumn("positions", F.expr(f"CASE geom_type {by_type} END"))
    fits = F.coalesce(F.expr("forall(flatten(flatten(positions)), v -> get(v, 0) IS NOT NULL AND get(v, 1) IS NOT NULL)"), F.lit(False))
    reason = (F.when(~F.col("is_feature"), "not a GeoJSON feature")
              .when(F.col("feature_id").isNull(), "no whole number as id")
              .when(F.col("coordinates").isNull(), "no geometry")
              .when(~F.coalesce(F.col("geom_type").isin(*TO_PARTS), F.lit(False)), "geometry type not supported")
              .when(~fits, "coordinates do not fit the geometry type"))
    parts = F.expr("transform(positions, p -> transform(p, r -> transform(r, v -> named_struct('x', get(v, 0), 'y', get(v, 1)))))")
    read = read.select("feature_id", "layer", F.lit(4326).alias("srid"), "geom_type", parts.alias("parts"), "tags", reason.alias("reason"), "line")
    # Faulty lines are dealt by their text, so that many of them don't meet in one task.
    same_id = Window.partitionBy("feature_id", F.when(F.col("reason").isNotNull(), F.xxhash64("line"))).orderBy("line", "layer")
    repeated = F.col("reason").isNull() & (F.row_number().over(same_id) > 1)
    return read.withColumn("reason", F.when(repeated, "id repeated").otherwise(F.col("reason")))
