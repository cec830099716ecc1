"""Reading input tables, cutting lineage and opening files in the shared working folder."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct ``doc``, so that a column added beside it can't clash with any of them."""
    return F.struct(*["`" + name.replace("`", "``") + "`" for name in df.columns]).alias("doc")


def settled(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder, so that a lost executor costs no rerun."""
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        work_dir(df.sparkSession)
    return df.checkpoint()


def rated_texts(docs: DataFrame, ratings: DataFrame, most: int) -> DataFrame:
    """(text, rating) of at most ``most`` documents, from ``ratings(doc_id, rating)`` without nulls.

    Those with the smallest hash of their id are taken. So few ids can be sent to every task, and the
    texts of the corpus stay where they are.
    """
    chosen = ratings.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "rating")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder that the driver and all executors share, already made."""
    folder = work_dir(spark, name)
    store, path = opened(folder)
    store.create_dir(path)
    return folder


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def readable(uri: str) -> pa.NativeFile:
    """A file to read at any position: memory-mapped where the store is a mounted folder."""
    store, path = opened(uri)
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
