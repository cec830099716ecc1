"""Exposure, sensor and report jobs against plain recomputation with pandas."""

import json

import numpy as np
import pandas as pd
import pytest

from helpers import assert_same
from inundata.plans import exposure, monitoring, reporting, sensing


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_exposure_by_tags(spark, root):
    pairs = exposure.features_within_radius(spark, root).toPandas()
    features = pd.read_parquet(f"{root}/map_features.parquet").drop_duplicates("feature_id").set_index("feature_id")
    tags = {i: dict(t) if t is not None else {} for i, t in features.tags.items()}
    near = {key: sorted(own.feature_id) for key, own in pairs.groupby(["poi_id", "radius_m", "layer"])}
    buildings = exposure.building_exposure(spark, root).toPandas()
    homes = {"house", "apartments", "residential", "detached", "semidetached_house", "terrace", "bungalow", "cabin"}
    for r in buildings.itertuples():
        own = [tags[i] for i in near.get((r.poi_id, r.radius_m, "buildings"), [])]
        schools = [t for t in own if t.get("amenity") in ("school", "kindergarten", "college", "university")]
        shops = [t for t in own if t.get("building") in ("commercial", "retail", "office") or t.get("shop") is not None or t.get("office") is not None]
        want = len(own), sum(t.get("amenity") == "hospital" for t in own), len(schools), sum(t.get("building") in homes for t in own), len(shops)
        assert (r.total, r.hospitals, r.schools, r.residential, r.commercial) == want
    assert buildings.total.sum() == (pairs.layer == "buildings").sum() > 0

    yes = lambda own, tag: sum(t.get(tag) == "yes" for t in own)
    names = lambda own: list(dict.fromkeys(t["name"] for t in own if t.get("name") is not None))
    for r in exposure.road_asset_exposure(spark, root).toPandas().itertuples():
        own = [tags[i] for i in near.get((r.poi_id, r.radius_m, "roads"), [])]
        assert (list(r.names), r.more, r.bridges, r.tunnels) == (names(own)[:2], len(names(own)) > 2, yes(own, "bridge"), yes(own, "tunnel"))
    for r in exposure.river_exposure(spark, root).toPandas().itertuples():
        own = [tags[i] for i in near.get((r.poi_id, r.radius_m, "rivers"), [])]
        assert (r.n, list(r.names), r.more, r.intermittent, r.culverted) == (len(own), names(own)[:3], len(names(own)) > 3, yes(own, "intermittent") > 0, yes(own, "tunnel") > 0)


def test_water_level_and_alarm(spark, root):
    samples = pd.read_parquet(f"{root}/device_samples.parquet").drop_duplicates(["station_id", "seq"])
    missing = samples.echo_us.isna() | (samples.echo_us == 0)
    distance = np.where(missing, 400.0, samples.echo_us.astype(float) * 0.0343 / 2)
    water = np.select([distance < 50, distance < 150], ["high", "medium"], "low")
    want = samples[["station_id", "seq", "ts"]].assign(distance_cm=distance, echo_missing=missing, water=water)
    got = sensing.classify_water_level(spark, root).toPandas().sort_values(["station_id", "seq"], ignore_index=True)
    want = want.sort_values(["station_id", "seq"], ignore_index=True)
    assert (got[["seq", "water", "echo_missing"]] == want[["seq", "water", "echo_missing"]]).all(axis=None) and np.allclose(got.distance_cm, want.distance_cm)

    sent = sensing.commands(spark, root).toPandas().sort_values(["ts", "seq"])

    def setting(payload):
        try:
            body = json.loads(payload)
        except (TypeError, ValueError):
            body = None
        value = (body.get("system_risk") if isinstance(body, dict) else payload) or ""
        return {"high": True, "normal": False, "clear": False}.get(str(value).lower())

    sent = sent.assign(latch=sent.payload.map(setting)).dropna(subset="latch")
    want = want.assign(ts=pd.to_datetime(want.ts).dt.tz_localize(None).astype("datetime64[us]")).sort_values("ts")
    sent["ts"] = sent.ts.astype("datetime64[us]")
    joined = pd.merge_asof(want, sent[["station_id", "ts", "latch"]], on="ts", by="station_id").sort_values(["station_id", "seq"])
    latch, critical = joined.latch.eq(True).to_numpy(), ((joined.distance_cm > 0) & (joined.distance_cm < 10)).to_numpy()
    state = sensing.station_alarm_state(spark, root).toPandas().sort_values(["station_id", "seq"])
    assert len(state) == len(joined) and (state.latch == latch).all() and (state.critical == critical).all() and (state.alarm == (latch | critical)).all()


def test_newest_confusion_matrix(spark, root):
    usable = []
    for run in pd.read_parquet(f"{root}/model_runs.parquet").itertuples():
        try:
            metrics = json.loads(run.metrics_json)
            usable.append((run.trained_at, run.run_id, [metrics[k] for k in ("tn", "fp", "fn", "tp")]))
        except (TypeError, ValueError, KeyError):
            pass
    got = reporting.latest_run_confusion(spark, root).toPandas().sort_values(["actual", "predicted"])
    newest = max(usable)
    assert list(got.n) == newest[2] and set(got.run_id) == {newest[1]}


def test_station_health(spark, root):
    read, rejects = monitoring.readings(spark, root).toPandas(), monitoring.sensor_message_rejects(spark, root).toPandas()
    fresh = monitoring.sensor_freshness(spark, root).toPandas()
    rows = []
    for s in pd.read_parquet(f"{root}/stations.parquet").itertuples():
        own, bad, ticks = (df[df.station_id == s.station_id] for df in (read, rejects, fresh))
        share = lambda column: (column == "fresh").mean() if len(ticks) else np.nan
        rows.append((s.station_id, s.name, s.firmware, len(own), len(bad), pd.concat([own.ts, bad.ts]).max(), own.ts.sort_values().diff().dt.total_seconds().max(),
                     share(ticks.water_status), share(ticks.rain_status)))
    got = monitoring.station_health_report(spark, root).toPandas()
    assert_same(got, pd.DataFrame(rows, columns=got.columns), ["station_id"])
