"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from inundata.functions.projection import UTM22S
from inundata.operators import model, raster, spatial


def _grid(spark, rid, width, height, h=1.0):
    return spark.createDataFrame(
        [(rid, "elevation", 4326, 0.0, 0.0, h, h, width, height, None)],
        "raster_id string, band string, epsg int, x0 double, y0 double, dx double, dy double, "
        "width int, height int, nodata double")


def _cells(spark, rid, rows):
    data = [(rid, r, c, None if v is None else float(v)) for r, row in enumerate(rows) for c, v in enumerate(row)]
    return spark.createDataFrame(data, "raster_id string, row int, col int, value double")


def _line(df, col, row=0):
    return [r[col] for r in df.filter(F.col("row") == row).orderBy("col").collect()]


def test_gradient_of_one_row(spark):
    rows = [[0, 1, 4, None, 16, 25, 36]]
    d = raster.derivatives(_cells(spark, "r", rows), _grid(spark, "r", 7, 1), 1.0)
    assert _line(d, "gx") == [1, 2, None, 6, None, 10, 11]


def test_curvature_examples(spark):
    same = [[0, 1, 4, 9, 16]] * 3
    t = raster.terrain(_cells(spark, "r", same), _grid(spark, "r", 5, 3), 1.0)
    assert _line(t, "curvature", 1) == [1, 1.5, 2, 1.5, 1]
    holes = [[0, 1, 4, None, 16, 25, 36]] * 3
    t = raster.terrain(_cells(spark, "r", holes), _grid(spark, "r", 7, 3), 1.0)
    assert _line(t, "curvature", 1) == [1, None, 2, None, 2, None, 1]


def test_slope_of_a_plane(spark):
    rows = [[0.3 * 30 * c + 0.4 * 30 * r for c in range(6)] for r in range(5)]
    t = raster.terrain(_cells(spark, "r", rows), _grid(spark, "r", 6, 5), 30.0)
    slopes = [r["slope"] for r in t.collect()]
    assert all(abs(s - 26.565051177) < 1e-6 for s in slopes)


def test_gradient_matches_numpy(spark):
    rng = np.random.default_rng(7)
    z = rng.normal(size=(6, 9)).round(3)
    t = raster.derivatives(_cells(spark, "r", z.tolist()), _grid(spark, "r", 9, 6), 30.0).toPandas()
    gy, gx = np.gradient(z, 30.0)
    t = t.sort_values(["row", "col"])
    assert np.allclose(t["gx"].to_numpy(), gx.ravel())
    assert np.allclose(t["gy"].to_numpy(), gy.ravel())


def test_projection_points_and_round_trip(spark):
    df = spark.createDataFrame([(-51.0, -30.0), (-51.25, -30.1), (-54.0, -25.0), (-48.0, -33.0)],
                               "lon double, lat double")
    x, y = UTM22S.forward("lon", "lat")
    df = df.withColumn("x", x).withColumn("y", y)
    lon2, lat2 = UTM22S.inverse("x", "y")
    rows = df.withColumn("lon2", lon2).withColumn("lat2", lat2).collect()
    assert abs(rows[0].x - 500000.000) < 1e-3 and abs(rows[0].y - 6681214.648) < 1e-3
    assert abs(rows[1].x - 475912.252) < 1e-3 and abs(rows[1].y - 6670107.398) < 1e-3
    for r in rows:
        assert abs(r.lon2 - r.lon) < 1e-8 and abs(r.lat2 - r.lat) < 1e-8


def test_test_quotas_by_largest_remainder(spark):
    pts = spark.createDataFrame([(i, 1 if i < 20 else 0) for i in range(100)], "point_id long, is_flooded int")
    q = {r.is_flooded: r.quota for r in model.test_quotas(pts).collect()}
    assert q == {0: 24, 1: 6}
    split = model.stratified_split(pts)
    bal = {r.is_flooded: r.weight for r in model.class_balance(split).collect()}
    assert bal == {0: 1.0, 1: 4.0}
    counts = {(r.is_flooded, r.split): r["count"] for r in split.groupBy("is_flooded", "split").count().collect()}
    assert counts[(0, "test")] == 24 and counts[(1, "test")] == 6
    again = model.stratified_split(pts.repartition(7))
    assert sorted(split.collect()) == sorted(again.collect())


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = model.scaling_stats(df, ["a", "b"])
    out = sorted(r.a for r in model.standard_scale(df, stats, ["a", "b"]).collect())
    assert np.allclose(out, [-1.224745, 0, 1.224745], atol=1e-6)
    assert {r.b for r in model.standard_scale(df, stats, ["a", "b"]).collect()} == {0.0}


def test_report_example(spark):
    conf = spark.createDataFrame([(0.5, 5, 2, 1, 2, 0.7)],
                                 "threshold double, tn long, fp long, fn long, tp long, accuracy double")
    rows = {r.row: r for r in model.report(conf).collect()}
    assert abs(rows["1"].precision - 0.5) < 1e-12
    assert abs(rows["1"].recall - 2 / 3) < 1e-12
    assert abs(rows["1"].f1 - 4 / 7) < 1e-12


def _samples(spark, rows):
    base = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    data = [(1, base + dt.timedelta(milliseconds=ms), i, echo, contact)
            for i, (ms, echo, contact) in enumerate(rows)]
    return spark.createDataFrame(data, "station_id long, ts timestamp, seq long, echo_us long, rain_contact boolean")


def test_validity_rules(spark):
    sq = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]
    bow = [(0.0, 0.0), (10.0, 10.0), (10.0, 0.0), (0.0, 10.0), (0.0, 0.0)]
    rows = [
        (1, "buildings", 31982, "Polygon", [[sq]]),
        (2, "buildings", 31982, "Polygon", [[bow]]),
        (3, "buildings", 31982, "Polygon", [[sq[:-1]]]),
        (4, "roads", 31982, "LineString", [[[(1.0, 1.0), (1.0, 1.0)]]]),
        (5, "roads", 31982, "LineString", [[[(1.0, 1.0), (float("nan"), 1.0)]]]),
        (6, "roads", None, "LineString", [[[(-51.0, -30.0), (-51.001, -30.0)]]]),
        (7, "roads", 31982, None, [[[(1.0, 1.0), (2.0, 1.0)]]]),
    ]
    df = spark.createDataFrame(
        [(i, l, s, g, p, None) for i, l, s, g, p in rows],
        "feature_id long, layer string, srid int, geom_type string, "
        "parts array<array<array<struct<x double, y double>>>>, tags map<string,string>")
    v = {r.feature_id: r for r in spatial.validate_features(df).collect()}
    assert [v[i].valid for i in range(1, 8)] == [True, False, False, False, False, True, False]
    assert abs(v[6].xmax - 500000.0) < 1e-3 and v[6].xmin < v[6].xmax


def test_even_odd_containment_with_hole(spark):
    outer = [(0.0, 0.0), (100.0, 0.0), (100.0, 100.0), (0.0, 100.0), (0.0, 0.0)]
    hole = [(40.0, 40.0), (60.0, 40.0), (60.0, 60.0), (40.0, 60.0), (40.0, 40.0)]
    feats = spark.createDataFrame(
        [(1, "buildings", 31982, "Polygon", [[outer, hole]], None)],
        "feature_id long, layer string, srid int, geom_type string, "
        "parts array<array<array<struct<x double, y double>>>>, tags map<string,string>")
    valid = spatial.validate_features(feats)
    pois = spark.createDataFrame([(1, 20.0, 20.0), (2, 50.0, 50.0), (3, 5000.0, 5000.0)],
                                 "poi_id long, x double, y double")
    d = {r.poi_id: r.distance_m for r in spatial.radius_pairs(pois, valid).collect()}
    assert d[1] == 0.0 and abs(d[2] - 10.0) < 1e-9 and 3 not in d


def test_nearest_line_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    segs = [[(float(a), float(b)) for a, b in rng.uniform(0, 20000, size=(3, 2))] for _ in range(5)]
    feats = spark.createDataFrame(
        [(i, "rivers", 31982, "LineString", [[s]], None) for i, s in enumerate(segs)],
        "feature_id long, layer string, srid int, geom_type string, "
        "parts array<array<array<struct<x double, y double>>>>, tags map<string,string>")
    pts = rng.uniform(-30000, 50000, size=(25, 2))
    pois = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                                 "poi_id long, x double, y double")
    got = {r.poi_id: r.distance_m for r in spatial.nearest_line(pois, spatial.validate_features(feats)).collect()}

    def seg_d(p, a, b):
        a, b, p = np.array(a), np.array(b), np.array(p)
        d = b - a
        t = 0.0 if d @ d == 0 else min(1.0, max(0.0, (p - a) @ d / (d @ d)))
        return float(np.hypot(*(a + t * d - p)))

    for i, p in enumerate(pts):
        want = min(seg_d(p, s[k], s[k + 1]) for s in segs for k in range(len(s) - 1))
        assert abs(got[i] - want) < 1e-6


def test_upsert_is_idempotent(spark):
    from inundata.operators import upsert
    cur = spark.createDataFrame([("A", 1.0, 1.0, 1.0, 1.0, None)],
                                "name string, lon double, lat double, slope double, curvature double, updated_at timestamp")
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    upd = spark.createDataFrame([(1, 1, ts, "A", 2.0, 2.0, None, 3.0), (1, 2, ts, " A", 5.0, 5.0, 1.0, 1.0)],
                                "batch_id long, update_seq long, batch_ts timestamp, name string, "
                                "lon double, lat double, slope double, curvature double")
    once = upsert.upsert_by_name(cur, upd)
    twice = upsert.upsert_by_name(once, upd)
    assert sorted(once.collect()) == sorted(twice.collect())
    a = {r.name: r for r in once.collect()}
    assert a["A"].slope is None and a["A"].batch_id == 1 and " A" in a


def _throttle_by_hand(rows, every_us=10_000_000):
    """Sequential publish rule over one station's (us, seq) rows."""
    rows = sorted(set(rows))
    ref, out = rows[0][0], []
    for us, seq in rows:
        if us >= ref + every_us:
            out.append(seq)
            ref = us
    return out
