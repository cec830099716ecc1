"""The nearest river against a comparison with every river."""

import math
import random

from inundata.operators import spatial


def distance(x, y, ax, ay, bx, by):
    length = (bx - ax) ** 2 + (by - ay) ** 2
    t = min(1, max(0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length)) if length else 0
    return math.hypot(ax + t * (bx - ax) - x, ay + t * (by - ay) - y)


def test_clusters_near_and_far_from_every_river(spark):
    random.seed(3)
    lines = []
    for cx, cy in ((0, 0), (40_000, 5_000), (-900_000, 2_000_000)):
        for _ in range(12):
            ax, ay = cx + random.uniform(-9_000, 9_000), cy + random.uniform(-9_000, 9_000)
            lines.append((len(lines), ax, ay, ax + random.uniform(-3_000, 3_000), ay + random.uniform(-3_000, 3_000)))
    lines.append((99, *lines[0][1:]))  # a tie, which the smaller id wins
    centres = ((0, 0), (20_000, 0), (-300_000, 700_000), (5_000_000, -5_000_000))
    points = [(k, random.gauss(x, 4_000), random.gauss(y, 4_000)) for k, (x, y) in enumerate(centres * 25)]
    valid = spark.createDataFrame(
        [(i, "rivers", True, [[[(ax, ay), (bx, by)]]]) for i, ax, ay, bx, by in lines],
        "feature_id long, layer string, valid boolean, mparts array<array<array<struct<x double, y double>>>>")
    frame = spark.createDataFrame([(k, float(x), float(y)) for k, x, y in points], "poi_id long, x double, y double")
    found = {r.poi_id: r for r in spatial.nearest_line(frame, valid).collect()}
    assert len(found) == len(points)
    for k, x, y in points:
        want, river = min((distance(x, y, *line[1:]), line[0]) for line in lines)
        assert math.isclose(found[k].distance_m, want, abs_tol=1e-6) and found[k].river_feature_id == river
    assert {r.distance_m for r in spatial.nearest_line(frame, valid.filter("false")).collect()} == {None}
