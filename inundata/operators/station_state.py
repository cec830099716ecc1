"""Per-station sensor state at every decision tick.

Ticks are the multiples of ``tick_s`` seconds since the epoch, from the first
at or after a station's earliest reading to its latest reading. A reading is
visible at every tick at or after its ``ts``, so each reading belongs to the
bucket ``ceil(ts / tick_s)``: the first tick that sees it.

The as-of join is done without joining ticks to readings: readings are first
reduced to the latest per (station, bucket) -- a plain aggregation with a
map-side combine, so a station with a large share of the messages is spread
over many tasks -- and the non-empty buckets are then carried forward and
expanded into their run of ticks.

Carrying forward is blocked: buckets are windowed per (station, block of
``block_ticks`` ticks), and what a block needs from earlier ones (the latest
reading of each sensor, the next non-empty bucket) comes from one summary row
per block, scanned per station. So no window partition holds more than one
block of buckets, and the per-station scan holds one row per non-empty block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
TICK_SECONDS = 15
FRESH_SECONDS = 35
# Ticks per carry-forward block: one day of 15 s ticks.
BLOCK_TICKS = 5760


def floor_div(value: Column, step: int) -> Column:
    """Exact floor of ``value / step`` for long values (negative ones too)."""
    return ((value - F.pmod(value, F.lit(step))) / F.lit(step)).cast("long")


def ceil_div(value: Column, step: int) -> Column:
    """Exact ceiling of ``value / step`` for long values."""
    return floor_div(value + F.lit(step - 1), step)


def tick_state(readings: DataFrame, tick_s: int = TICK_SECONDS,
               block_ticks: int = BLOCK_TICKS, seed: DataFrame | None = None) -> DataFrame:
    """One row per station and tick with the latest visible readings.

    ``readings`` has the columns of ``parse_sensor_messages``. Output columns:
    ``station_id, tick, tick_us, water, rain, crit`` where ``water`` and
    ``rain`` are structs ``(us, seq, category, is_empty)`` of the latest
    visible reading (NULL if none) and ``crit`` is the latest visible critical
    reading whose category is active or cleared, ``(us, seq, category, distance_cm)``.
    Structs compare by ``(us, seq)`` first, so the greatest one is the latest.

    ``seed`` (``station_id, bucket, w, r, c, max_us``) stands for readings
    before ``readings`` start: one row per station with its latest readings up
    to the tick ``bucket``. Ticks then run from that bucket, as they would over
    the whole history, so a recomputation can start at any tick.
    """
    step = tick_s * MICROS
    r = (readings
         .select("station_id", "seq", "sensor", "category", "is_empty", "distance_cm",
                 F.unix_micros("ts").alias("us"))
         .withColumn("bucket", ceil_div(F.col("us"), step)))
    reading = F.struct("us", "seq", "category", "is_empty")
    known_critical = (F.col("sensor") == "critical") & F.col("category").isin("active", "cleared")
    r = r.select(
        "station_id", "bucket",
        F.when(F.col("sensor") == "water", reading).alias("w"),
        F.when(F.col("sensor") == "rain", reading).alias("r"),
        F.when(known_critical, F.struct("us", "seq", "category", "distance_cm")).alias("c"),
        F.col("us").alias("max_us"))
    if seed is not None:
        r = r.unionByName(seed.select("station_id", "bucket", "w", "r", "c", "max_us"))
    per_bucket = (r.groupBy("station_id", "bucket").agg(
        F.max("w").alias("w"), F.max("r").alias("r"), F.max("c").alias("c"),
        F.max("max_us").alias("max_us"))
        .withColumn("block", floor_div(F.col("bucket"), block_ticks)))

    # One row per (station, block): what later blocks carry in.
    per_block = per_bucket.groupBy("station_id", "block").agg(
        F.max("w").alias("bw"), F.max("r").alias("br"), F.max("c").alias("bc"),
        F.min("bucket").alias("first_bucket"), F.max("max_us").alias("block_max_us"))
    by_station = Window.partitionBy("station_id")
    blocks = by_station.orderBy("block")
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        "station_id", "block",
        F.max("bw").over(before).alias("cw"),
        F.max("br").over(before).alias("cr"),
        F.max("bc").over(before).alias("cc"),
        F.lead("first_bucket").over(blocks).alias("next_block_bucket"),
        floor_div(F.max("block_max_us").over(by_station), step).alias("last_tick"))

    in_block = Window.partitionBy("station_id", "block").orderBy("bucket")
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = per_bucket.join(carry, ["station_id", "block"]).select(
        "station_id", "bucket",
        F.coalesce(F.last("w", ignorenulls=True).over(running), F.col("cw")).alias("water"),
        F.coalesce(F.last("r", ignorenulls=True).over(running), F.col("cr")).alias("rain"),
        F.coalesce(F.last("c", ignorenulls=True).over(running), F.col("cc")).alias("crit"),
        F.coalesce(F.lead("bucket").over(in_block), F.col("next_block_bucket")).alias("next_bucket"),
        "last_tick")
    end = F.least(F.coalesce(F.col("next_bucket") - 1, F.col("last_tick")), F.col("last_tick"))
    ticks = (filled.filter(F.col("bucket") <= end)
             .withColumn("tick_idx", F.explode(F.sequence(F.col("bucket"), end))))
    return ticks.select(
        "station_id",
        F.timestamp_micros(F.col("tick_idx") * F.lit(step)).alias("tick"),
        (F.col("tick_idx") * F.lit(step)).alias("tick_us"),
        "water", "rain", "crit")


def freshness(reading: Column, tick_us: Column, fresh_s: int = FRESH_SECONDS) -> Column:
    """silent with no reading, empty after ``{}``, fresh if younger than ``fresh_s``, else stale."""
    return (F.when(reading.isNull(), F.lit("silent"))
            .when(reading.getField("is_empty"), F.lit("empty"))
            .when(tick_us - reading.getField("us") < F.lit(fresh_s * MICROS), F.lit("fresh"))
            .otherwise(F.lit("stale")))


def with_status(state: DataFrame, fresh_s: int = FRESH_SECONDS) -> DataFrame:
    """Add freshness, latch and gate columns to ``tick_state`` output.

    The gate opens on fresh light, moderate or heavy rain, and on fresh
    ``unknown`` rain while the critical latch is set.
    """
    tick_us = F.col("tick_us")
    critical = F.coalesce(F.col("crit.category") == "active", F.lit(False))
    rain = F.col("rain.category")
    rain_fresh = F.col("rain_status") == "fresh"
    analyse = (rain_fresh & rain.isin("light", "moderate", "heavy")) | \
        (rain_fresh & (rain == "unknown") & F.col("critical"))
    return (state
            .withColumn("water_status", freshness(F.col("water"), tick_us, fresh_s))
            .withColumn("rain_status", freshness(F.col("rain"), tick_us, fresh_s))
            .withColumn("critical", critical)
            .withColumn("critical_distance_cm",
                        F.when(F.col("critical"), F.col("crit.distance_cm")))
            .withColumn("analyse", F.coalesce(analyse, F.lit(False))))


def latest_sensor_state(readings: DataFrame, tick_s: int = TICK_SECONDS,
                        block_ticks: int = BLOCK_TICKS) -> DataFrame:
    """Latest water and rain reading of every station at each tick."""
    s = tick_state(readings, tick_s, block_ticks)
    return s.select(
        "station_id", "tick",
        F.timestamp_micros(F.col("water.us")).alias("water_ts"),
        F.col("water.category").alias("water"),
        F.col("water.is_empty").alias("water_empty"),
        F.timestamp_micros(F.col("rain.us")).alias("rain_ts"),
        F.col("rain.category").alias("rain"),
        F.col("rain.is_empty").alias("rain_empty"))


def sensor_freshness(readings: DataFrame, tick_s: int = TICK_SECONDS,
                     fresh_s: int = FRESH_SECONDS) -> DataFrame:
    s = with_status(tick_state(readings, tick_s), fresh_s)
    return s.select("station_id", "tick", "water_status", "rain_status")


def critical_latch(readings: DataFrame, tick_s: int = TICK_SECONDS) -> DataFrame:
    s = with_status(tick_state(readings, tick_s))
    return s.select("station_id", "tick", "critical",
                    F.col("critical_distance_cm").alias("distance_cm"))


def analysis_gate(readings: DataFrame, tick_s: int = TICK_SECONDS,
                  fresh_s: int = FRESH_SECONDS) -> DataFrame:
    s = with_status(tick_state(readings, tick_s), fresh_s)
    return s.select("station_id", "tick", "rain_status",
                    F.col("rain.category").alias("rain"), "critical", "analyse")
