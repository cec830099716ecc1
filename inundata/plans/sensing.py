"""Station telemetry jobs: the device's conditioning rules over raw samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.operators import messages as msg
from inundata.operators import sensors
from inundata.sources.tables import read_table

SAMPLE_COLUMNS = ["station_id", "ts", "seq", "echo_us", "rain_contact"]


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_samples", SAMPLE_COLUMNS)


def classify_water_level(spark: SparkSession, root: str) -> DataFrame:
    """Water distance and class per sample."""
    return sensors.classify_water_level(samples(spark, root))


def debounce_rain_tips(spark: SparkSession, root: str) -> DataFrame:
    """Debounced rain-gauge tips."""
    return sensors.debounce_rain_tips(samples(spark, root))


def classify_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Running tip count and rain class per sample."""
    return sensors.classify_rainfall(samples(spark, root))


def throttle_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings at the samples a station publishes."""
    return sensors.throttle_readings(samples(spark, root))


def critical_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Critical messages where the critical flag changes."""
    return sensors.critical_transitions(samples(spark, root))


def commands(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "sensor_messages", ["station_id", "ts", "seq", "topic", "payload"])
    return (msg.distinct_messages(m.filter(msg.topic_kind(F.col("topic")) == "alert_status"))
            .select("station_id", "seq", "ts", "payload"))


def station_alarm_state(spark: SparkSession, root: str) -> DataFrame:
    """Local alarm per sample: critical water or a latched remote command."""
    return sensors.station_alarm_state(samples(spark, root), commands(spark, root))


def condition_station_samples(spark: SparkSession, root: str) -> DataFrame:
    """The water, rain and critical messages each station publishes."""
    return sensors.condition_station_samples(samples(spark, root))
