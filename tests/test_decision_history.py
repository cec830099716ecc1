"""Stored decisions, alert replays and POI features against plain recomputation."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from inundata.plans import exposure, terrain, training
from inundata.sources import sinks

FEW_ROUNDS = {"maxIter": 3}


def table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_of_flooded_and_dry_places(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = terrain.alerts_against_flood_extent(spark, root).toPandas()
    places = terrain.label_flooded_points(spark, root).toPandas().merge(table(root, "poi_sites")[["poi_id", "station_id"]])
    history = table(root, "risk_assessments").merge(places[["poi_id", "is_flooded"]], on="poi_id")
    assert got.pois.sum() == len(places) and got.analyses.sum() == len(history)
    for row in got.itertuples():
        at = places[(places.station_id == row.station_id) & (places.is_flooded == row.is_flooded)]
        own = history[history.poi_id.isin(at.poi_id)]
        alerts = own.status.str.contains("high_risk").sum()
        assert (row.pois, row.analyses, row.alerts) == (len(at), len(own), alerts)
        assert np.isclose(row.alert_share, alerts / len(own) if len(own) else np.nan, equal_nan=True)
        assert np.isclose(row.mean_probability, own.probability.mean(), equal_nan=True)


def gradient(values, dx, dy):
    """Slope and curvature of a grid by finite differences, none where the cell itself has no value."""
    gy, gx = np.gradient(values, dy, dx)
    own = np.where(np.isnan(values), np.nan, 0)
    return own + np.degrees(np.arctan(np.hypot(gx, gy))), own + np.gradient(gx, dx, axis=1) + np.gradient(gy, dy, axis=0)


def test_poi_features_on_warped_and_on_metric_rasters(spark, sf, tmp_path):
    """The elevation raster once as it is, warped, and once stored on a metric grid with oblong pixels."""
    g = terrain.grids(spark, sf, "elevation")
    warped = training.raster.warp_to_metric(terrain.cells(spark, sf, "elevation"), g).toPandas()
    one = warped.iloc[0]
    values = warped.pivot(index="row", columns="col", values="value").to_numpy(float)
    sites = table(sf, "poi_sites")
    xy = exposure.reproject_points(spark, sf).toPandas().set_index("poi_id")

    metric = tmp_path / "metric"
    metric.mkdir()
    sites.to_parquet(metric / "poi_sites.parquet")
    dx, dy = one.s, one.s * 2
    grid = pd.DataFrame([["m", "a", "elevation", 31982, one.tx0, one.ty0, dx, dy, values.shape[1], values.shape[0], -32768.0]], columns=terrain.GRID_COLUMNS)
    spark.createDataFrame(grid, "raster_id string, area_code string, band string, epsg int, x0 double, y0 double, dx double, dy double, "
                          "width int, height int, nodata double").write.parquet(str(metric / "raster_grids.parquet"))
    spark.createDataFrame([("m", 0, 0, values.shape[1], np.nan_to_num(values, nan=-32768.0).ravel().tolist())],
                          "raster_id string, row0 int, col0 int, width int, values array<double>").write.parquet(str(metric / "terrain_tiles.parquet"))

    for root, h, v in ((sf, one.s, one.s), (str(metric), dx, dy)):
        got = training.poi_features_table(spark, root, str(tmp_path)).toPandas().set_index("name")
        slope, curvature = gradient(values, h, v)
        assert len(got) == len(sites) and got.updated_at.nunique() == 1 and got.slope.notna().any()
        for site in sites.itertuples():
            x, y = xy.loc[site.poi_id, ["x", "y"]]
            col, row = (np.round((x - one.tx0) / h), np.round((one.ty0 - y) / v)) if pd.notna(x) else (-1, -1)
            inside = 0 <= col < values.shape[1] and 0 <= row < values.shape[0]
            want = (slope[int(row), int(col)], curvature[int(row), int(col)]) if inside else (np.nan, np.nan)
            assert np.allclose(got.loc[site.name, ["slope", "curvature"]].to_numpy(float), want, atol=1e-9, equal_nan=True)


def test_model_trained_on_the_stored_terrain_table(spark, sf, tmp_path):
    row = training.train_on_terrain_table(spark, sf, FEW_ROUNDS, str(tmp_path)).first()
    stored = sinks.newest_version(spark, str(tmp_path / training.TRAINING_TABLE))
    assert row.rows == stored.count() and row.positives == stored.filter("is_flooded = 1").count()
    assert row.test_rows == -(-3 * row.rows // 10) == row.tn + row.fp + row.fn + row.tp
    assert row.fn + row.tp == row.test_positives and len(os.listdir(tmp_path / "models")) == 1
