"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC session time (ticks are epoch aligned),
# adaptive execution with skew splitting (hot stations and dense map cells),
# and Arrow for the few pandas steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "inundata", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


STORE_SETTING = "spark.inundata.store.dir"


def store_dir(spark: SparkSession) -> str:
    """Folder of the stored history tables and model artefacts.

    Taken from the ``spark.inundata.store.dir`` setting, else a fixed folder
    under the shared checkpoint folder.
    """
    configured = spark.conf.get(STORE_SETTING, None)
    if configured:
        return configured
    base = os.path.dirname(work_dir(spark, "store"))
    return os.path.join(base, "store")


def work_dir(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local session without either gets a folder of its own,
    which is then registered as the checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="inundata-")
        spark.sparkContext.setCheckpointDir(base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "inundata", f"{name or 'run'}-{uuid.uuid4().hex[:12]}")
    return path


SIZED_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def keep(df: DataFrame) -> DataFrame:
    """Keep a frame in memory or on disk, in partitions that suit its size.

    By default it would have one for each shuffle partition, and every later step over it as many tasks.
    The session's own setting is put back.
    """
    conf = df.sparkSession.conf
    before = conf.get(SIZED_CACHE, None)
    conf.set(SIZED_CACHE, "true")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        if before is None:
            conf.unset(SIZED_CACHE)
        else:
            conf.set(SIZED_CACHE, before)
