"""Rasters delivered as text: one line "x y value" per cell, in any order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inundata.sources import sinks


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(raster_id, value) per text line of a folder with one subfolder ``raster_id=...`` per raster."""
    return spark.read.schema("value string, raster_id string").text(folder)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells, rejects): ``raster_id, x, y, value`` of readable lines, and the other lines.

    Fields are set apart by spaces, tabs, commas or semicolons. A value of nan is NULL. Blank lines are neither.
    """
    parts = F.split(F.btrim("value"), r"[\s,;]+")
    number = lambda k: F.try_element_at(parts, F.lit(k)).try_cast("double")
    is_nan = F.lower(F.try_element_at(parts, F.lit(3))) == "nan"
    read = lines.filter(F.btrim("value") != "").select(
        "raster_id", F.col("value").alias("line"), number(1).alias("x"), number(2).alias("y"), F.when(~is_nan, number(3)).alias("value"),
        ((F.size(parts) == 3) & (is_nan | number(3).isNotNull())).alias("complete"))
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))  # NaN counts as greater
    good = F.coalesce("complete", F.lit(False)) & finite("x") & finite("y")
    return read.filter(good).select("raster_id", "x", "y", "value"), read.filter(~good).select("raster_id", "line")


def find_grids(cells: DataFrame) -> DataFrame:
    """``raster_id, x_min, dx, y_max, dy``: the grid of each raster, from its cell centres alone.

    A step is the smallest distance between two different coordinates of an axis; it is 1 on an axis with only one.
    """
    def axis(name: str, origin: str, first) -> DataFrame:
        line = Window.partitionBy("raster_id").orderBy(name)
        steps = cells.select("raster_id", name).distinct().withColumn("step", F.col(name) - F.lag(name).over(line))
        return steps.groupBy("raster_id").agg(first(name).alias(origin), F.coalesce(F.min("step"), F.lit(1.0)).alias("d" + name))

    return axis("x", "x_min", F.min).join(axis("y", "y_max", F.max), "raster_id")


def number_cells(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """``raster_id, row, col, value``: columns count from the least x, rows down from the greatest y."""
    placed = cells.join(grids, "raster_id")
    return placed.select("raster_id", F.round((F.col("y_max") - F.col("y")) / F.col("dy")).cast("int").alias("row"),
                         F.round((F.col("x") - F.col("x_min")) / F.col("dx")).cast("int").alias("col"), "value")


def load_rasters(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Read all rasters of a folder and store them as the tables ``grids``, ``cells`` and ``rejects``; returns the cells."""
    cells, rejects = parse_lines(read_lines(spark, folder))
    grids = sinks.write_version(find_grids(cells), os.path.join(store, "grids"))
    sinks.write_version(rejects, os.path.join(store, "rejects"))
    return sinks.write_version(number_cells(cells, grids), os.path.join(store, "cells"))
