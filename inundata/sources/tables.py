"""Stored input tables: declared schemas and a checked reader.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Readers
declare the schema instead of inferring it and select only the columns a job
names, so the scan prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampType()
_B = T.BooleanType()

VERTEX = T.StructType([T.StructField("x", _D), T.StructField("y", _D)])

SCHEMAS: dict[str, T.StructType] = {
    "stations": T.StructType([
        T.StructField("station_id", _L), T.StructField("station_code", _S),
        T.StructField("name", _S), T.StructField("area_code", _S),
        T.StructField("lon", _D), T.StructField("lat", _D),
        T.StructField("firmware", _S), T.StructField("installed_at", _TS),
    ]),
    "raster_grids": T.StructType([
        T.StructField("raster_id", _S), T.StructField("area_code", _S),
        T.StructField("band", _S), T.StructField("epsg", _I),
        T.StructField("x0", _D), T.StructField("y0", _D),
        T.StructField("dx", _D), T.StructField("dy", _D),
        T.StructField("width", _I), T.StructField("height", _I),
        T.StructField("nodata", _D),
    ]),
    "terrain_tiles": T.StructType([
        T.StructField("raster_id", _S), T.StructField("row0", _I),
        T.StructField("col0", _I), T.StructField("width", _I),
        T.StructField("values", T.ArrayType(_D)),
    ]),
    "map_features": T.StructType([
        T.StructField("feature_id", _L), T.StructField("layer", _S),
        T.StructField("srid", _I), T.StructField("geom_type", _S),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
        T.StructField("tags", T.MapType(_S, _S)),
    ]),
    "poi_sites": T.StructType([
        T.StructField("poi_id", _L), T.StructField("station_id", _L),
        T.StructField("name", _S), T.StructField("lon", _D), T.StructField("lat", _D),
        T.StructField("elevation", _D), T.StructField("distance_to_river", _D),
        T.StructField("slope", _D), T.StructField("curvature", _D),
        T.StructField("updated_at", _TS),
    ]),
    "poi_feature_updates": T.StructType([
        T.StructField("batch_id", _L), T.StructField("update_seq", _L),
        T.StructField("batch_ts", _TS), T.StructField("name", _S),
        T.StructField("lon", _D), T.StructField("lat", _D),
        T.StructField("slope", _D), T.StructField("curvature", _D),
    ]),
    "device_samples": T.StructType([
        T.StructField("station_id", _L), T.StructField("ts", _TS),
        T.StructField("seq", _L), T.StructField("echo_us", _L),
        T.StructField("rain_contact", _B),
    ]),
    "sensor_messages": T.StructType([
        T.StructField("station_id", _L), T.StructField("ts", _TS),
        T.StructField("seq", _L), T.StructField("topic", _S),
        T.StructField("payload", _S), T.StructField("received_at", _TS),
    ]),
    "labelled_points": T.StructType([
        T.StructField("point_id", _L), T.StructField("lon", _D), T.StructField("lat", _D),
        T.StructField("elevation", _D), T.StructField("distance_to_river", _D),
        T.StructField("slope", _D), T.StructField("curvature", _D),
        T.StructField("is_flooded", _I),
    ]),
    "model_runs": T.StructType([
        T.StructField("run_id", _S), T.StructField("trained_at", _TS),
        T.StructField("model_path", _S), T.StructField("params_json", _S),
        T.StructField("threshold", _D), T.StructField("metrics_json", _S),
    ]),
    "point_scores": T.StructType([
        T.StructField("point_id", _L), T.StructField("run_id", _S), T.StructField("probability", _D),
    ]),
    "poi_scores": T.StructType([
        T.StructField("poi_id", _L), T.StructField("run_id", _S), T.StructField("scored_at", _TS),
        T.StructField("probability", _D),
    ]),
    "risk_assessments": T.StructType([
        T.StructField("station_id", _L), T.StructField("tick", _TS),
        T.StructField("poi_id", _L), T.StructField("name", _S),
        T.StructField("lon", _D), T.StructField("lat", _D),
        T.StructField("probability", _D), T.StructField("geo_high", _B),
        T.StructField("water", _S), T.StructField("rain", _S),
        T.StructField("status", _S), T.StructField("radius_m", _I),
        T.StructField("building_impact", _S), T.StructField("road_impact", _S),
        T.StructField("river_impact", _S),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None, require_rows: bool = False) -> DataFrame:
    """Read one stored table with its declared schema.

    Raises ``ValueError`` when the table lacks a requested column, and, with
    ``require_rows``, when it holds no rows (training cannot start from nothing).
    """
    schema = SCHEMAS.get(name)
    path = table_path(root, name)
    if schema is None:
        df = spark.read.parquet(path)
    else:
        stored = spark.read.parquet(path).schema
        missing = [f.name for f in schema.fields
                   if (columns is None or f.name in columns) and f.name not in stored.names]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = spark.read.schema(schema).parquet(path)
    if columns is not None:
        absent = [c for c in columns if c not in df.columns]
        if absent:
            raise ValueError(f"table {name} lacks columns {absent}")
        df = df.select(*columns)
    if require_rows and df.isEmpty():
        raise ValueError(f"table {name} is empty")
    return df
