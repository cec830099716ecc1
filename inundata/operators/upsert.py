"""Merging recomputed POI features into the stored POI feature table by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Comes after every update of a batch.
LAST_UPDATE = (1 << 63) - 1
POI_FEATURE_COLUMNS = ["name", "lon", "lat", "slope", "curvature", "updated_at", "batch_id"]


def latest_updates(updates: DataFrame) -> DataFrame:
    """The winning update per name after applying every batch in order.

    Batches apply in (batch_ts, batch_id) order and, within a batch, the
    greatest update_seq wins; each winner replaces the whole row. So the row
    that survives is the update with the greatest (batch_ts, batch_id,
    update_seq), found with one combinable aggregation per name.
    """
    row = F.struct("lon", "lat", "slope", "curvature", "batch_ts", "batch_id")
    order = F.struct("batch_ts", "batch_id", "update_seq")
    best = updates.groupBy("name").agg(F.max_by(row, order).alias("w"))
    return best.select("name", "w.lon", "w.lat", "w.slope", "w.curvature",
                       F.col("w.batch_ts").alias("updated_at"), F.col("w.batch_id").alias("batch_id"))


def upsert_by_name(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new names and replace existing ones; untouched rows keep batch_id NULL.

    Names match exactly. Applying the same batches again gives the same rows, and a row from a later batch
    than those of ``updates`` stays.
    """
    cur = current.select("name", "lon", "lat", "slope", "curvature", "updated_at",
                         (F.col("batch_id") if "batch_id" in current.columns
                          else F.lit(None).cast("long")).alias("batch_id"))
    merged = cur.filter("batch_id IS NOT NULL").withColumnRenamed("updated_at", "batch_ts").withColumn("update_seq", F.lit(LAST_UPDATE))
    winners = latest_updates(updates.select(*merged.columns).unionByName(merged))
    kept = cur.filter("batch_id IS NULL").join(winners.select("name"), "name", "left_anti")
    return kept.unionByName(winners).select(*POI_FEATURE_COLUMNS)


VERSION_COLUMNS = ["name", "batch_id", "lon", "lat", "slope", "curvature", "valid_from"]


def add_versions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """The history of POI features with one more version per name and batch of ``updates``.

    ``history`` holds ``VERSION_COLUMNS``; starting rows have a NULL batch_id and valid_from. Each version lasts
    until the next one of its name, in (batch_ts, batch_id) order. Batches that it holds already add nothing.
    """
    row = F.struct("lon", "lat", "slope", "curvature", F.col("batch_ts").alias("valid_from"))
    new = updates.groupBy("name", "batch_id").agg(F.max_by(row, "update_seq").alias("w")).select("name", "batch_id", "w.*")
    new = new.join(history.filter("batch_id IS NOT NULL").select("name", "batch_id"), ["name", "batch_id"], "left_anti")
    versions = history.select(*VERSION_COLUMNS).unionByName(new)
    order = Window.partitionBy("name").orderBy(F.asc_nulls_first("valid_from"), F.asc_nulls_first("batch_id"))
    return versions.withColumn("valid_to", F.lead("valid_from").over(order))
