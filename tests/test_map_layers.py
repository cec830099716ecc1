"""Map layers delivered as GeoJSON, and the validity of rings of any size."""

import json
import math

import numpy as np

from inundata.functions import geometry
from inundata.operators import spatial
from inundata.plans import exposure
from inundata.sources import sinks

FEATURES = "feature_id long, layer string, srid int, geom_type string, parts array<array<array<struct<x double, y double>>>>, tags map<string, string>"


def feature(fid, kind, coordinates, **properties):
    return json.dumps({"type": "Feature", "id": fid, "properties": properties or None, "geometry": {"type": kind, "coordinates": coordinates}})


def test_geojson_layers(spark, tmp_path):
    """Every geometry type, odd but correct features, and lines that must be set aside with their reason."""
    ring, hole = [[-51, -30], [-50.9, -30], [-50.9, -29.9], [-51, -30]], [[-50.93, -29.98], [-50.92, -29.98], [-50.92, -29.97], [-50.93, -29.98]]
    path, other = [[-51, -30], [-51.5, -30.25, 12]], [[-51, -30], [-51, -29]]
    bow = [[-51, -30], [-50.9, -29.9], [-50.9, -30], [-51, -29.9], [-51, -30]]
    good = [
        ("buildings", feature(1, "Polygon", [ring, hole], name='São "João"\n', levels=3)),
        ("buildings", feature("2", "MultiPolygon", [[ring], [hole]])),
        ("roads", feature(3, "LineString", path, highway=None)),
        ("rivers", feature(4, "MultiLineString", [path, other], layer="-1")),
    ]
    bad = {
        "not a GeoJSON feature": ["{", '{"type":"FeatureCollection","id":5}', "[1]", good[0][1][:-9]],
        "no whole number as id": [feature(None, "LineString", path), feature("way/7", "LineString", path)],
        "no geometry": ['{"type":"Feature","id":8,"properties":{},"geometry":null}'],
        "geometry type not supported": [feature(9, "Point", [-51, -30])],
        "coordinates do not fit the geometry type": [feature(10, "Polygon", [[ring]]), feature(11, "LineString", [[-51], [-50]]), feature(12, "MultiPolygon", [ring])],
        "geometry not valid": [feature(13, "Polygon", [bow]), feature(14, "LineString", []), feature(15, "Polygon", [ring[:3]])],
        "id repeated": [good[2][1]],
    }
    lines = good + [("roads", line) for some in bad.values() for line in some] + [("roads", " ")]
    spark.createDataFrame(lines, "layer string, line string").write.partitionBy("layer").text(str(tmp_path / "in"))
    found = {r.feature_id: r for r in exposure.load_geojson_layers(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    parts = lambda *given: [[[(v[0], v[1]) for v in r] for r in p] for p in given]
    assert {i: [[[tuple(v) for v in r] for r in p] for p in row.parts] for i, row in found.items()} == {
        1: parts([ring, hole]), 2: parts([ring], [hole]), 3: parts([path]), 4: parts([path], [other])}
    assert {i: (row.layer, row.srid, row.geom_type, row.tags) for i, row in found.items()} == {
        1: ("buildings", 4326, "Polygon", {"name": 'São "João"\n', "levels": "3"}), 2: ("buildings", 4326, "MultiPolygon", {}),
        3: ("roads", 4326, "LineString", {"highway": None}), 4: ("rivers", 4326, "MultiLineString", {"layer": "-1"})}
    rejects = sinks.newest_version(spark, str(tmp_path / "out" / "rejects")).collect()
    assert sorted((r.reason, r.line) for r in rejects) == sorted((reason, line) for reason, some in bad.items() for line in some)


def test_crossing_edges_equal_the_comparison_of_all_pairs(spark):
    """Stars with edges of very different length, some closed well, some with a vertex moved across or onto an edge."""
    rng = np.random.default_rng(5)
    rows = []
    for k in range(60):
        n = int(rng.integers(5, 40))
        angles = np.sort(rng.random(n)) * 2 * math.pi
        reach = 10.0 ** rng.uniform(-2, 3, n)
        ring = [(float(r * math.cos(a)), float(r * math.sin(a))) for r, a in zip(reach, angles)]
        if k % 3 == 1:
            ring[2] = tuple(float(v) for v in rng.normal(0, 300, 2))
        if k % 3 == 2:
            ring[1] = ring[4]
        rows.append((k, "buildings", 31982, "Polygon", [[[*ring, ring[0]]]], None))
    features = spark.createDataFrame(rows, FEATURES)
    expected = {r.feature_id for r in features.filter("NOT " + geometry.geometry_valid("parts", "geom_type")).collect()}
    assert 20 <= len(expected) < 60
    assert {r.feature_id for r in spatial.crossing_large_rings(features, small_ring=3).collect()} == expected


def test_ring_with_a_hundred_thousand_vertices(spark):
    n = 100_000
    ring = [(500_000 + 9000 * math.cos(2 * math.pi * k / n), 6_700_000 + 9000 * math.sin(2 * math.pi * k / n)) for k in range(n)]
    crossed = [*ring]
    crossed[70_000], crossed[70_001] = crossed[70_001], crossed[70_000]
    rows = [(i, "rivers", 31982, "Polygon", [[[*r, r[0]]]], None) for i, r in enumerate([ring, crossed])]
    found = {r.feature_id: r.valid for r in spatial.validate_features(spark.createDataFrame(rows, FEATURES)).select("feature_id", "valid").collect()}
    assert found == {0: True, 1: False}
