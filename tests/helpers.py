"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import re

import duckdb
import numpy as np
import pandas as pd

TABLES = ["stations", "raster_grids", "terrain_tiles", "map_features", "poi_sites",
          "poi_feature_updates", "device_samples", "sensor_messages", "labelled_points",
          "model_runs", "risk_assessments"]


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(col: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(col):
        if getattr(col.dt, "tz", None) is not None:
            col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        return col.astype("datetime64[us]")
    return col


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (list, np.ndarray)):
        return (1, str(list(v)))
    return (1, v)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str],
                rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert sorted(spark_pdf.columns) == sorted(duck_pdf.columns), (spark_pdf.columns, duck_pdf.columns)
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    a = spark_pdf.apply(_norm)
    b = duck_pdf[list(spark_pdf.columns)].apply(_norm)
    order = key or list(a.columns)
    a = a.iloc[sorted(range(len(a)), key=lambda i: [_key(a[c].iloc[i]) for c in order])].reset_index(drop=True)
    b = b.iloc[sorted(range(len(b)), key=lambda i: [_key(b[c].iloc[i]) for c in order])].reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.astype("float64").to_numpy(), y.astype("float64").to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            for i, (u, v) in enumerate(zip(x, y)):
                nu = u is None or (isinstance(u, float) and math.isnan(u)) or u is pd.NaT
                nv = v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT
                if nu or nv:
                    assert nu and nv, f"column {c} row {i}: {u!r} vs {v!r}"
                elif isinstance(u, (list, np.ndarray)):
                    assert list(u) == list(v), f"column {c} row {i}: {u!r} vs {v!r}"
                else:
                    assert bool(u == v), f"column {c} row {i}: {u!r} vs {v!r}"


def key_of(contract_key: str) -> list[str]:
    return [k.strip() for k in re.split(r",", contract_key) if k.strip()]
