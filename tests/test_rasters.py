"""Raster jobs against plain loops over arrays."""

import math
import re

import numpy as np
import pandas as pd
import pytest

from helpers import assert_same
from inundata.operators import raster
from inundata.plans import terrain
from inundata.sources import sinks, xyz


def arrays(root):
    """(grid row, cell values) per raster; cells without a usable value are NaN, absent ones infinite."""
    grids = pd.read_parquet(f"{root}/raster_grids.parquet").set_index("raster_id")
    tiles = pd.read_parquet(f"{root}/terrain_tiles.parquet")
    out = {}
    for name, g in grids.iterrows():
        values = np.full((g.height, g.width), np.inf)
        for t in tiles[tiles.raster_id == name].itertuples():
            block = np.array(t.values, float).reshape(-1, t.width)
            values[t.row0 : t.row0 + len(block), t.col0 : t.col0 + t.width] = np.where(block == g.nodata, np.nan, block)
        out[name] = g, values
    return out


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_cells_statistics_and_histogram(spark, root):
    stored = arrays(root)
    cells = [(name, r, c, v) for name, (_, values) in stored.items() for (r, c), v in np.ndenumerate(values) if v != np.inf]
    assert_same(terrain.explode_raster_tiles(spark, root).toPandas(), pd.DataFrame(cells, columns=["raster_id", "row", "col", "value"]), ["raster_id", "row", "col"])
    rows, counts = [], []
    for name, (g, values) in stored.items():
        v = values[np.isfinite(values)]
        measures = (v.min(), v.max(), v.mean(), v.std()) if len(v) else [np.nan] * 4
        rows.append((name, len(v), *measures, len(v) / values.size))
        if g.band == "elevation":
            n, edges = np.histogram(v, 260, (-7.5, 252.5))
            counts += [(name, b, edges[b], n[b]) for b in range(260)]
    want = pd.DataFrame(rows, columns=["raster_id", "valid", "min", "max", "mean", "stddev", "valid_share"])
    assert_same(terrain.raster_statistics(spark, root).toPandas(), want, ["raster_id"])
    want = pd.DataFrame(counts, columns=["raster_id", "bucket", "lower", "count"])
    assert_same(terrain.raster_histogram(spark, root).toPandas(), want, ["raster_id", "bucket"])


def test_samples_at_places(spark, root):
    stored = {name: pair for name, pair in sorted(arrays(root).items()) if pair[0].band == "elevation"}
    places = pd.read_parquet(f"{root}/poi_sites.parquet").set_index("poi_id")
    elevation = terrain.sample_point_elevation(spark, root).toPandas().set_index("poi_id")
    slopes = terrain.sample_point_terrain(spark, root).toPandas().set_index("poi_id")
    derived = terrain.elevation_terrain(spark, root).toPandas().set_index(["raster_id", "row", "col"])[["slope", "curvature"]].sort_index()
    assert set(elevation.index) == set(slopes.index) == set(places.index)

    def cell(p, index):
        for name, (g, values) in stored.items():
            if pd.notna(p.lon) and pd.notna(p.lat):
                r, c = index((g.y0 - p.lat) / g.dy), index((p.lon - g.x0) / g.dx)
                if 0 <= r < g.height and 0 <= c < g.width:
                    return name, r, c, g, values
        return None

    for poi_id, p in places.iterrows():
        found, got = cell(p, math.floor), elevation.loc[poi_id]
        assert (got.raster_id, got.row, got.col) == found[:3] if found else got.isna().all()
        value = found[4][found[1:3]] if found else np.nan
        assert got.elevation == value or (pd.isna(got.elevation) and not np.isfinite(value))
        found, got = cell(p, round), slopes.loc[poi_id]
        assert (got.raster_id, got.row, got.col) == found[:3] if found else got.isna().all()
        if found:
            assert np.allclose(got[["slope", "curvature"]].to_numpy(float), derived.loc[found[:3]].to_numpy(float), equal_nan=True)


def test_flood_labels_and_point_grid(spark, root):
    stored = arrays(root).values()
    xy = terrain.spatial.project_points(terrain.poi_points(spark, root)).select("poi_id", "x", "y").toPandas()
    want = {}
    for p in xy.itertuples():
        cells = [v[math.floor((g.y0 - p.y) / g.dy), math.floor((p.x - g.x0) / g.dx)] for g, v in stored
                 if g.band == "flood" and 0 <= g.y0 - p.y < g.dy * g.height and 0 <= p.x - g.x0 < g.dx * g.width]
        want[p.poi_id] = int(any(0 < v < np.inf for v in cells))
    got = terrain.label_flooded_points(spark, root).toPandas()
    assert dict(zip(got.poi_id, got.is_flooded)) == want
    grid = terrain.point_grid(spark, root).toPandas()
    for name, g in pd.read_parquet(f"{root}/raster_grids.parquet").query("band == 'elevation'").set_index("raster_id").iterrows():
        nx, ny = math.ceil(g.width * g.dx / 0.005), math.ceil(g.height * g.dy / 0.005)
        own = grid[grid.raster_id == name].sort_values("point_index")
        k = np.arange(nx * ny)
        assert np.array_equal(own.point_index, k)
        assert np.allclose(own.lon, g.x0 + k % nx * 0.005) and np.allclose(own.lat, g.y0 - g.height * g.dy + k // nx * 0.005)


def test_text_rasters(spark, tmp_path):
    """A raster of 3 x 2 cells with a gap, a missing value, odd separators, and lines that can't be read."""
    lines = ["10.5 7 1", "11.0,7,nan", "12;\t7 ;3", " 10.5  5 -4e0", "x 5 1", "11 5", "11 nan 5", "11 5 6 7", "", "11 5 high"]
    folder = str(tmp_path / "in")
    spark.createDataFrame([("007", line) for line in lines] + [("b", "3 3 3")], "raster_id string, line string").write.partitionBy("raster_id").text(folder)
    cells = xyz.load_rasters(spark, folder, str(tmp_path / "out"))
    assert sorted(map(tuple, cells.collect()), key=str) == sorted([("007", 0, 0, 1.0), ("007", 0, 1, None), ("007", 0, 3, 3.0), ("007", 1, 0, -4.0), ("b", 0, 0, 3.0)], key=str)
    grids = {r.raster_id: tuple(r)[1:] for r in sinks.newest_version(spark, str(tmp_path / "out" / "grids")).collect()}
    assert grids == {"007": (10.5, 0.5, 7, 2), "b": (3, 1, 3, 1)}
    assert {r.line for r in sinks.newest_version(spark, str(tmp_path / "out" / "rejects")).collect()} == {"x 5 1", "11 5", "11 nan 5", "11 5 6 7", "11 5 high"}


def test_warping_broadcasts_no_cells(spark):
    """The cells of a grid are far more than its one row, from which their size is estimated."""
    size = 120
    grids = spark.createDataFrame([("dem", 4326, -49.7, -31.1, 0.0003, 0.0003, size, size, None)],
                                  "raster_id string, epsg int, x0 double, y0 double, dx double, dy double, width int, height int, nodata double")
    line = spark.range(size).selectExpr("int(id) row")
    cells = line.crossJoin(line.selectExpr("row col")).selectExpr("'dem' raster_id", "row", "col", "double(row) value")
    warped = raster.warp_to_metric(cells, grids)
    assert len(warped.collect()) > size * size / 2
    plan = spark._jvm.PythonSQLUtils.explainString(warped._jdf.queryExecution(), "formatted")
    sent = re.findall(r"BroadcastQueryStage \(\d+\), Statistics\(.*?rowCount=([^)]+)\)", plan.split("== Initial Plan ==")[0])
    assert all(float(n) <= size for n in sent), sent
