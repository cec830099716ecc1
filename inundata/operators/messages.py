"""Broker messages: topic routing, payload parsing and quarantine.

Station topics look like ``flood/st<id>/<kind>``. The three inbound kinds carry
one JSON object each; the wire vocabulary is the device's Portuguese and is
mapped to English codes here, keeping the raw value beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Topic kinds read by the hub, and the sensor each one feeds.
INBOUND_KINDS = {"water_level": "water", "rainfall": "rain", "critical_status": "critical"}

# Device vocabulary: water level classes and rainfall classes, wire value -> code.
WATER_CODES = {"Baixo": "low", "Medio": "medium", "Alto": "high"}
RAIN_CODES = {"Nenhuma": "none", "Leve": "light", "Moderada": "moderate", "Pesada": "heavy"}
# Critical status values, compared after upper-casing.
CRITICAL_CODES = {"ACTIVE": "active", "CLEARED": "cleared"}

READING_COLUMNS = ["station_id", "ts", "seq", "sensor", "category", "raw_category",
                   "distance_cm", "is_empty", "payload"]


def topic_kind(topic: Column) -> Column:
    """The text after the topic's last '/'."""
    return F.substring_index(topic, "/", -1)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each (station_id, seq) once; repeated deliveries are exact copies."""
    return messages.dropDuplicates(["station_id", "seq"])


def _lookup(value: Column, codes: dict[str, str]) -> Column:
    expr = None
    for wire, code in codes.items():
        expr = (F.when(value == F.lit(wire), F.lit(code)) if expr is None
                else expr.when(value == F.lit(wire), F.lit(code)))
    return expr.otherwise(F.lit("unknown"))


def _category(raw: Column, codes: dict[str, str]) -> Column:
    return F.when(raw.isNull() | (raw == F.lit("N/A")), F.lit(None).cast("string")) \
        .otherwise(_lookup(raw, codes))


# Strict JSON: double quotes only, and no NaN or infinity for numbers.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_payload_shape(df: DataFrame) -> DataFrame:
    """Add ``_json``, whether the payload is exactly one JSON value, and ``_keys``.

    ``_keys`` holds an object's keys, [] for ``{}``, and NULL for anything else.
    Parsers stop at the end of the first value, so the payload is read as the
    first of two array elements: text behind the value then breaks the array.
    """
    pair = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit(',"end"]')), "array<string>", STRICT_JSON)
    df = df.withColumn("_pair", pair)
    single = F.coalesce((F.size("_pair") == 2) & (F.get("_pair", F.lit(1)) == "end"), F.lit(False))
    return df.withColumn("_json", single).withColumn(
        "_keys", F.when(F.col("_json"), F.json_object_keys(F.col("payload")))).drop("_pair")


def inbound(messages: DataFrame) -> DataFrame:
    """Distinct messages of the three inbound kinds, with ``kind``."""
    kinds = list(INBOUND_KINDS)
    return (distinct_messages(messages.select("station_id", "ts", "seq", "topic", "payload"))
            .withColumn("kind", topic_kind(F.col("topic")))
            .filter(F.col("kind").isin(kinds)))


def parse_sensor_messages(messages: DataFrame) -> DataFrame:
    """Typed readings: one row per inbound message whose payload is a JSON object."""
    df = with_payload_shape(inbound(messages)).filter(F.col("_keys").isNotNull())
    sensor = (F.when(F.col("kind") == "water_level", F.lit("water"))
              .when(F.col("kind") == "rainfall", F.lit("rain"))
              .otherwise(F.lit("critical")))
    raw = (F.when(F.col("kind") == "water_level", F.get_json_object("payload", "$.level_category"))
           .when(F.col("kind") == "rainfall", F.get_json_object("payload", "$.intensity_category"))
           .otherwise(F.get_json_object("payload", "$.status")))
    df = df.withColumn("sensor", sensor).withColumn("raw_category", raw)
    category = (F.when(F.col("sensor") == "water", _category(F.col("raw_category"), WATER_CODES))
                .when(F.col("sensor") == "rain", _category(F.col("raw_category"), RAIN_CODES))
                .otherwise(_lookup(F.upper(F.col("raw_category")), CRITICAL_CODES)))
    # Only a JSON number counts as a distance; a quoted number or other text is NULL.
    distance = F.when(F.col("sensor") == "critical",
                      F.from_json("payload", "distance_cm double", STRICT_JSON).getField("distance_cm"))
    return (df.withColumn("category", category)
            .withColumn("distance_cm", distance)
            .withColumn("is_empty", F.size("_keys") == 0)
            .select(*READING_COLUMNS))


def sensor_message_rejects(messages: DataFrame) -> DataFrame:
    """Inbound messages that give no reading, with ``reason`` not_json or not_object."""
    df = with_payload_shape(inbound(messages)).filter(F.col("_keys").isNull())
    reason = F.when(F.col("_json"), F.lit("not_object")).otherwise(F.lit("not_json"))
    return df.select("station_id", "seq", "ts", "kind", reason.alias("reason"), "payload")


def route_sensor_topics(messages: DataFrame) -> DataFrame:
    """Distinct messages per station and topic kind, flagged inbound or not."""
    df = distinct_messages(messages.select("station_id", "seq", "topic"))
    return (df.groupBy("station_id", topic_kind(F.col("topic")).alias("kind"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("station_id", "kind", F.col("kind").isin(list(INBOUND_KINDS)).alias("inbound"), "n"))
