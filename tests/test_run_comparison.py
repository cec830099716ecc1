"""Comparison of model runs and map extents against plain recomputation."""

import math
import random

from inundata.operators import model
from inundata.plans import exposure, training


def plain(points, threshold):
    positives = [p for p, y in points if y]
    negatives = [p for p, y in points if not y]
    pairs = len(positives) * len(negatives)
    auc = sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / pairs if pairs else None

    def results(t):
        tp, fp = sum(p >= t for p in positives), sum(p >= t for p in negatives)
        return tp / (tp + fp) if tp + fp else 0, tp / len(positives) if positives else 0, 2 * tp / (tp + fp + len(positives)) if tp else 0

    best = max((results(p)[2], p) for p, _ in points)
    return (auc, *results(threshold), best[1], best[0])


def test_runs_against_plain_counts(spark):
    random.seed(1)
    runs = {"hand": [(0.9, 1), (0.4, 1), (0.4, 0), (0.1, 0)], "none": [(0.2, 0), (0.3, 0)], "all": [(0.2, 1)]}
    runs["many"] = [(round(random.random() ** 2, 3), int(random.random() < 0.2)) for _ in range(400)]
    rows = [(run, p, y) for run, points in runs.items() for p, y in points]
    scores = spark.createDataFrame(rows, "run_id string, probability double, is_flooded int")
    known = spark.createDataFrame([("many", 0.5), ("hand", None)], "run_id string, threshold double")
    found = {r.run_id: r for r in model.compare_runs(scores, known).collect()}
    for run, points in runs.items():
        r = found[run]
        expected = plain(points, 0.5 if run == "many" else 0.028)
        for a, b in zip((r.auc, r.precision, r.recall, r.f1, r.best_threshold, r.best_f1), expected):
            assert a is b is None or math.isclose(a, b, abs_tol=1e-12), (run, r, expected)
    assert (found["hand"].auc, found["hand"].best_f1, found["hand"].best_threshold) == (0.875, 0.8, 0.4)


def test_layer_extents_cover_their_valid_features(spark, sf):
    features = exposure.validate_map_features(spark, sf).toPandas()
    for row in exposure.layer_bounds(spark, sf).collect():
        own = features[features.layer == row.layer]
        good = own[own.valid]
        assert (row.valid, row.invalid) == (len(good), len(own) - len(good))
        assert (row.xmin, row.ymax) == (good.xmin.min(), good.ymax.max())


def test_training_table_is_replaced_whole(spark, sf, tmp_path):
    first = training.build_training_table(spark, sf, str(tmp_path)).count()
    again = training.build_training_table(spark, sf, str(tmp_path))
    assert again.count() == first > 0
    assert again.dropDuplicates(["raster_id", "point_index"]).count() == first
