"""Inputs and stores at fault: odd payloads, broken models, unreadable tables and uneven classes."""

import datetime as dt

import pytest

from inundata.operators import messages, model
from inundata.plans import training
from inundata.sources import sinks
from inundata.sources.tables import read_table

LEVEL, CRITICAL = "flood/st1/water_level", "flood/st1/critical_status"


def sent(spark, payloads, topic=LEVEL):
    """A broker log with one message per payload; the texts are made up for the test."""
    at = dt.datetime(2025, 10, 1)
    return spark.createDataFrame([(1, at, k, topic, p) for k, p in enumerate(payloads)],
                                 "station_id long, ts timestamp, seq long, topic string, payload string")


def test_only_single_json_objects_give_readings(spark):
    good = ['{"level_category":"Alto"}', ' {"level_category":"Alto","level_category":"Alto"} ', "{}"]
    not_objects = ["[1]", '[{"a":1,"a":2}]', "7", '"text"', "null"]
    not_json = ['{"level_category":"Alto"} trailing', '{"level_category":"Alto"}}', "{'level_category':'Alto'}",
                '{"level_category":"Alto"},{}', '{"level_category":', "", "N/A", None]
    log = sent(spark, good + not_objects + not_json)
    assert {r.seq for r in messages.parse_sensor_messages(log).collect()} == set(range(len(good)))
    reasons = {r.seq: r.reason for r in messages.sensor_message_rejects(log).collect()}
    expected = ["not_object"] * len(not_objects) + ["not_json"] * len(not_json)
    assert reasons == dict(enumerate(expected, start=len(good)))


def test_distance_is_a_finite_json_number(spark):
    log = sent(spark, ['{"status":"ACTIVE","distance_cm":%s}' % d for d in ("12.5", '"NaN"', '"12"', "null", "3")], CRITICAL)
    assert {r.seq: r.distance_cm for r in messages.parse_sensor_messages(log).collect()} == {0: 12.5, 1: None, 2: None, 3: None, 4: 3.0}


def test_class_quotas_round_each_class_share(spark):
    points = spark.range(1267 + 68).selectExpr("id AS point_id", "cast(id >= 1267 as int) AS is_flooded")
    assert {r.is_flooded: r.quota for r in model.test_quotas(points).collect()} == {0: 380, 1: 21}


def test_only_an_absent_table_counts_as_missing(spark, tmp_path):
    assert not sinks.table_exists(spark, str(tmp_path / "absent"))
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception):
        sinks.table_exists(spark, str(tmp_path / "damaged"))
    spark.range(1).write.parquet(str(tmp_path / "stored"))
    assert sinks.table_exists(spark, str(tmp_path / "stored"))


def test_upsert_writes_a_snapshot_each_time(spark, sf, tmp_path):
    first = training.upsert_poi_features(spark, sf, str(tmp_path))
    second = training.upsert_poi_features(spark, sf, str(tmp_path))
    assert len(list((tmp_path / training.POI_FEATURES_TABLE).glob("snapshot=*"))) == 2
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_reader_rejects_unknown_tables_and_columns(spark, sf):
    with pytest.raises(Exception):
        read_table(spark, sf, "no_such_table")
    with pytest.raises(Exception):
        read_table(spark, sf, "stations", ["no_such_column"])


def test_boosting_reads_small_tables_in_few_tasks(spark):
    """Each round runs several jobs over these rows, so tasks that hold almost nothing cost most of the time."""
    columns = [f"double(id % {k + 7}) {c}" for k, c in enumerate(model.FEATURES)]
    points = spark.range(2000).selectExpr("id point_id", *columns, "int(id % 9 = 0) is_flooded")
    split = training.split_files(points)
    assert split.filter("split = 'train'").rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert split.count() == 2000 and split.filter("split = 'test'").count() == 600
