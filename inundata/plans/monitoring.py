"""Jobs over the broker log: parsing, quarantine, routing and per-tick sensor state.

Each job takes a session and the folder holding the stored tables, and
returns a lazy DataFrame; nothing is collected. The SQL files beside this
module state the same results in plain SQL and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.operators import messages as msg
from inundata.operators import reports
from inundata.operators import station_state as state
from inundata.operators.sensors import CHUNK_US, with_previous
from inundata.sources.tables import read_table

MESSAGE_COLUMNS = ["station_id", "ts", "seq", "topic", "payload"]


def sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_messages", MESSAGE_COLUMNS)


def readings(spark: SparkSession, root: str) -> DataFrame:
    return msg.parse_sensor_messages(sensor_messages(spark, root))


def parse_sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed water, rain and critical readings with the raw payload kept."""
    return readings(spark, root)


def sensor_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Inbound messages that give no reading, with the reason, for quarantine."""
    return msg.sensor_message_rejects(sensor_messages(spark, root))


def route_sensor_topics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct message counts per station and topic kind."""
    return msg.route_sensor_topics(sensor_messages(spark, root))


def latest_sensor_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest water and rain reading of every station at each 15 s tick."""
    return state.latest_sensor_state(readings(spark, root))


def sensor_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Fresh, stale, silent or empty, per sensor, station and tick."""
    return state.sensor_freshness(readings(spark, root))


def critical_latch(spark: SparkSession, root: str) -> DataFrame:
    """Whether each station's critical latch is set at each tick."""
    return state.critical_latch(readings(spark, root))


def analysis_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether a station's POIs are analysed at each tick."""
    return state.analysis_gate(readings(spark, root))


def sensor_severity_series(spark: SparkSession, root: str) -> DataFrame:
    """Water and rain readings on one 0-3 severity scale."""
    return reports.sensor_severity_series(readings(spark, root))


def station_health_report(spark: SparkSession, root: str) -> DataFrame:
    """How reliably each station reports: readings, rejects, longest silence, and how often its sensors are fresh."""
    messages = sensor_messages(spark, root)
    parsed, rejects = msg.parse_sensor_messages(messages), msg.sensor_message_rejects(messages)
    timed = parsed.select("station_id", "seq", F.unix_micros("ts").alias("us"))
    gaps = with_previous(timed.withColumn("chunk", F.floor(F.col("us") / F.lit(CHUNK_US)).cast("long")), ["us"])
    silence = gaps.groupBy("station_id").agg(F.max((F.col("us") - F.col("prev_us")) / 1e6).alias("longest_silence_s"))
    heard = parsed.select("station_id", "ts", F.lit(True).alias("read")).unionByName(rejects.select("station_id", "ts", F.lit(False).alias("read")))
    counts = heard.groupBy("station_id").agg(
        F.count_if("read").alias("readings"), F.count_if(~F.col("read")).alias("rejects"), F.max("ts").alias("last_heard"))
    fresh = state.sensor_freshness(parsed).groupBy("station_id").agg(
        *[F.avg((F.col(f"{s}_status") == "fresh").cast("int")).alias(f"{s}_fresh_share") for s in ("water", "rain")])
    stations = read_table(spark, root, "stations", ["station_id", "name", "firmware"])
    return (stations.join(counts, "station_id", "left").join(silence, "station_id", "left").join(fresh, "station_id", "left")
            .na.fill(0, ["readings", "rejects"])
            .select("station_id", "name", "firmware", "readings", "rejects", "last_heard", "longest_silence_s", "water_fresh_share", "rain_fresh_share"))
