"""Hard negatives against scoring every pair."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from inundata.llm.hard_negatives import Rows, intervals, matrix, mine, rotation, sign_index

SCHEMA = "id long, label int, vector array<float>"


def plain_negatives(rows, is_anchor):
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for i, label, v in (r for r in rows if is_anchor(r[0])):
        ranked = sorted((-score(v, w), j, other) for j, other, w in rows if j != i)
        for positive, j, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and 30 * -positive <= 100 * -r[0] <= 90 * -positive][:10]
            found |= {(i, j, rank, k, -positive, -s) for rank, (s, k, _) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("dimensions,parts", [(3, 8), (64, 8), (70, 1)])
def test_equals_scoring_every_pair(spark, dimensions, parts):
    random.seed(dimensions)
    centres = [[random.gauss(0, 1) for _ in range(dimensions)] for _ in range(4)]
    rows = [(k, random.randint(0, 3), [x + random.gauss(0, 1.5) for x in random.choice(centres)]) for k in range(400)]
    rows += [(1000 + k, k % 4, rows[5][2]) for k in range(40)]  # equal vectors, so ties
    rows += [(2001, 1, None), (2002, None, [1.0]), (None, 1, [1.0]), (2003, 1, [math.nan]), (2004, 1, [None, 1.0]), (2005, 1, [math.inf]), (2006, 1, []), (2000, 2, [2.0])]
    random.shuffle(rows)
    found = mine(spark.createDataFrame(rows, SCHEMA).repartition(parts), "id % 20 = 0", part_rows=100).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_negatives(rows, lambda i: i % 20 == 0)


def test_intervals_hold_the_true_products(spark):
    random.seed(3)
    vectors = [(k, 0, [random.gauss(0, 0.2) * (k % 5) for _ in range(48)]) for k in range(200)]
    table = pa.Table.from_batches(sign_index(spark.createDataFrame(vectors, "id long, label long, vector array<double>"), 48).toArrow().to_batches())
    rows = Rows(table, 48)
    assert np.allclose(rotation(48) @ rotation(48).T, np.eye(48))
    low, high = intervals(rows.vector[:50], rows, slice(0, 200), 48)
    true = rows.vector[:50] @ rows.vector.T
    assert (low <= true).all() and (true <= high).all()
    assert (high < true.max(axis=1, keepdims=True)).mean() > 0.2  # some rows are ruled out without scoring


def test_odd_tables(spark):
    assert mine(spark.createDataFrame([], SCHEMA), "id = 0").collect() == []
    same = spark.createDataFrame([(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.5]), (2, 2, [0.5])], SCHEMA)
    assert sorted(tuple(r) for r in mine(same, "id = 0").collect()) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    huge = spark.createDataFrame([(0, 1, [1e30]), (1, 1, [1e30]), (2, 2, [5e29])], "id long, label int, vector array<double>")
    assert mine(huge, "id = 0").count() == 0  # both scores are cut to the largest long, so neither is below the other
    assert matrix(pa.array([[1.0, 2.0], [3.0]]), 2).tolist() == [[1, 2], [3, 0]]
