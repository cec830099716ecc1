"""Writers for the stored tables: append-only histories and versioned tables.

A versioned table is a folder of snapshots and a log that names them. A snapshot counts once its line is in
the log, which happens in one step after all its rows are written. So a crash at any time leaves the last
version readable. One job at a time may write to a table.
"""

from __future__ import annotations

import datetime
import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at the path; any fault other than its absence is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as fault:
        # No folder, or one that a first write left without data files.
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def append_history(df: DataFrame, path: str, time_col: str) -> None:
    """Append rows to a history table partitioned by the UTC date of ``time_col``."""
    (df.withColumn("date", F.to_date(F.col(time_col)))
     .write.mode("append").partitionBy("date").parquet(path))


def append_missing(df: DataFrame, path: str, time_col: str, key: list[str]) -> None:
    """Append the rows whose key the history does not hold yet, so that a repeated run adds no copies.

    Only the stored days that ``df`` covers are read for the check. NULL keys count as equal.
    """
    new = df.withColumn("date", F.to_date(F.col(time_col)))
    if table_exists(df.sparkSession, path):
        first, last = new.agg(F.min("date"), F.max("date")).first()
        stored = df.sparkSession.read.parquet(path).filter(F.col("date").between(F.lit(first), F.lit(last)))
        same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in key])
        new = new.alias("new").join(stored.select(*key).alias("stored"), same, "left_anti")
    new.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(path)


def append_changed(df: DataFrame, path: str, time_col: str, key: list[str], decided_at: datetime.datetime) -> None:
    """Append the rows that differ from the newest stored row of their key, marked with ``decided_at``.

    So a repeated run adds nothing, while a changed row joins the earlier one in the history.
    Only the stored days that ``df`` covers are read.
    """
    new = df.withColumn("date", F.to_date(F.col(time_col)))
    if table_exists(df.sparkSession, path):
        first, last = new.agg(F.min("date"), F.max("date")).first()
        stored = df.sparkSession.read.parquet(path).filter(F.col("date").between(F.lit(first), F.lit(last)))
        same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in df.columns])
        new = new.alias("new").join(newest_rows(stored, key).alias("stored"), same, "left_anti")
    new = new.withColumn("decided_at", F.lit(decided_at))
    new.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(path)


def newest_rows(history: DataFrame, key: list[str]) -> DataFrame:
    """The row that was decided last for each key of a history written by :func:`append_changed`."""
    row = F.struct(*[c for c in history.columns if c not in key])
    return history.groupBy(*key).agg(F.max_by(row, "decided_at").alias("row")).select(*key, "row.*")


def _newest(spark: SparkSession, base: str) -> tuple[int, str | None]:
    log = os.path.join(base, "log")
    if not table_exists(spark, log):
        return 0, None
    return tuple(spark.read.parquet(log).agg(F.max(F.struct("version", "folder")).alias("newest")).first().newest)


def newest_version(spark: SparkSession, base: str) -> DataFrame | None:
    """The current rows of a versioned table; None before its first version."""
    folder = _newest(spark, base)[1]
    return spark.read.parquet(os.path.join(base, folder)) if folder else None


def write_version(df: DataFrame, base: str) -> DataFrame:
    """Write the rows as the table's new version and return what was stored.

    ``df`` may be made from the version before. Older versions stay for audit and rollback.
    """
    spark = df.sparkSession
    version = _newest(spark, base)[0] + 1
    folder = f"snapshot={version:08d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(os.path.join(base, folder))
    line = spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1)
    line.write.mode("append").parquet(os.path.join(base, "log"))
    return spark.read.parquet(os.path.join(base, folder))
