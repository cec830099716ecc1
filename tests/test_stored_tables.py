"""Versioned tables, the history of POI features, and decisions of successive models."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from inundata.plans import exposure, training
from inundata.session import SIZED_CACHE
from inundata.sources import sinks
from inundata.sources.tables import SCHEMAS


def test_a_failed_write_leaves_the_last_version(spark, tmp_path):
    base = str(tmp_path / "t")
    assert sinks.newest_version(spark, base) is None
    sinks.write_version(spark.range(3), base)
    broken = sinks.newest_version(spark, base).select(F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        sinks.write_version(broken, base)
    assert sinks.newest_version(spark, base).count() == 3
    sinks.write_version(sinks.newest_version(spark, base).union(spark.range(1)), base)
    assert sinks.newest_version(spark, base).count() == 4


def test_names_of_one_run_are_there_after_the_next(spark, sf, tmp_path):
    store = str(tmp_path)
    merged = training.upsert_poi_features(spark, sf, store).toPandas().set_index("name")
    computed = training.compute_poi_features(spark, sf, store).toPandas().set_index("name")
    sites = set(pd.read_parquet(f"{sf}/poi_sites.parquet").name)
    added = merged.index.difference(sites)
    assert len(added) and set(computed.index) == sites | set(added)
    pd.testing.assert_frame_equal(computed.loc[added].sort_index(), merged.loc[added].sort_index(), check_dtype=False)
    # The old batches come again, after the run: its newer values stay.
    again = training.upsert_poi_features(spark, sf, store).toPandas().set_index("name")
    pd.testing.assert_frame_equal(again.sort_index(), computed.sort_index(), check_dtype=False)
    assert set(training.poi_features_table(spark, sf, store).toPandas().name) == sites


def test_changed_decisions_join_the_history(spark, tmp_path):
    path, schema = str(tmp_path / "h"), "run_id string, tick timestamp, poi_id long, status string"
    at = pd.Timestamp("2026-01-01 10:00", tz="UTC").to_pydatetime()
    say = lambda *rows: spark.createDataFrame([(run, at, poi, status) for run, poi, status in rows], schema)
    history = [say(("a", 1, "low"), (None, 2, None)), say(("a", 1, "low"), (None, 2, None)), say(("a", 1, "high")), say(("a", 1, "low")), say(("b", 1, "high"))]
    counts = []
    for k, rows in enumerate(history):
        sinks.append_changed(rows, path, "tick", ["run_id", "tick", "poi_id"], at.replace(minute=k))
        counts.append(spark.read.parquet(path).count())
    assert counts == [2, 2, 3, 4, 5]
    newest = sinks.newest_rows(spark.read.parquet(path), ["tick", "poi_id"]).collect()
    assert {(r.poi_id, r.run_id, r.status) for r in newest} == {(1, "b", "high"), (2, None, None)}


def test_small_frames_kept_for_reuse_take_one_partition(spark, tmp_path):
    """A few road features, made up for the test."""
    roads = [(k, "roads", 4326, "line", [[[(-51.2, -30.0), (-51.2, -30.0 - k / 1000)]]], {}) for k in range(1, 6)]
    columns = [SCHEMAS["map_features"][c] for c in exposure.FEATURE_COLUMNS]
    spark.createDataFrame(roads, StructType(columns)).write.parquet(str(tmp_path / "map_features.parquet"))
    before = spark.conf.get(SIZED_CACHE, None)
    valid = exposure.valid_features(spark, str(tmp_path))
    assert valid.count() == 5 and valid.rdd.getNumPartitions() == 1
    assert spark.conf.get(SIZED_CACHE, None) == before
