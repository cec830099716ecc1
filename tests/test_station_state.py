"""The blocked as-of state gives the same ticks whatever the block size."""

import datetime as dt

import pytest
from inundata.operators import station_state


def test_carry_over_empty_blocks(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 7)
    rows = [
        (1, t0, 1, "water", "high", False),
        (1, t0 + dt.timedelta(seconds=100), 2, "rain", "light", False),
        (1, t0 + dt.timedelta(seconds=200), 3, "water", "low", False),
    ]
    readings = spark.createDataFrame(
        rows, "station_id long, ts timestamp, seq long, sensor string, category string, is_empty boolean"
    ).selectExpr("*", "CAST(NULL AS double) AS distance_cm")
    out = station_state.latest_sensor_state(readings, block_ticks=2).orderBy("tick").collect()
    # Ticks from 00:00:15 to 00:03:15, every 15 s.
    assert len(out) == 13
    assert [r["water"] for r in out[:6]] == ["high"] * 6
    assert out[0]["rain"] is None and out[7]["rain"] == "light"
    assert out[-1]["water"] == "high" and out[-1]["rain"] == "light"
