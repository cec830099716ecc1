"""Quality of texts on an ordered scale, by cumulative-link regression on graded ratings.

One set of weights over hashed text features gives each text a position on a line. Ordered thresholds cut
the line into grades: P(grade > k) is a logistic function of the position minus threshold k.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.llm.storage import rated_texts, read_table

FEATURES = 1 << 15
#: Length of every feature vector; a longer one lets the fit settle in fewer steps.
LENGTH = 5.0
# ASCII letters and digits, and all bytes of other characters: what remains of a word is its punctuation.
ALPHANUMERIC = bytes(b for b in range(256) if b > 127 or chr(b).isalnum())


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature numbers of a text and their values: words, their punctuation, and upper case."""
    words = text.split()
    counts: Counter = Counter(text.lower().split())
    marks = Counter(b" " + word.translate(None, ALPHANUMERIC) for word in words)
    capitals = sum(word.isupper() for word in words)
    names = [*counts, *marks, b"  upper"]
    values = np.array([*counts.values(), *marks.values(), capitals], np.float64)
    return np.array([crc32(name) % FEATURES for name in names]), LENGTH * values / max(1.0, np.linalg.norm(values))


class GradeModel:
    """Shared weights and ordered thresholds."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def tails(self, text: bytes) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2) and so on; their sum is the expected grade."""
        numbers, values = features(text)
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[numbers] @ values, -50, 50)))


def fit(texts: list[bytes], grades: list[int], rounds: int = 200, rate: float = 0.1, decay: float = 1e-4) -> GradeModel:
    """Maximum-likelihood fit by Adam steps over all texts at once. Grades count from 0."""
    top = max(grades, default=0)
    shares = np.array([(sum(g > k for g in grades) + 0.5) / (len(grades) + 1) for k in range(top)] or [0.5])
    start = -np.log(shares / (1 - shares))
    # The first threshold and the logarithms of the gaps after it, so that thresholds stay in order.
    cuts = np.r_[start[0], np.log(np.maximum(np.diff(start), 1e-3))]
    if not top:
        return GradeModel(np.zeros(FEATURES), start)
    rows = [features(text) for text in texts]
    of = np.repeat(np.arange(len(rows)), [len(numbers) for numbers, _ in rows])
    numbers, values = (np.concatenate(part) for part in zip(*rows))
    y = np.array(grades)
    state = np.r_[np.zeros(FEATURES), cuts]
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        weights, cuts = state[:FEATURES], state[FEATURES:]
        thresholds = np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])])
        place = np.bincount(of, weights[numbers] * values, len(rows))
        # above[:, k] = P(grade >= k), with 1 before the first grade and 0 after the last
        above = np.column_stack([np.ones(len(y)), 1 / (1 + np.exp(thresholds - place[:, None])), np.zeros(len(y))])
        slope = above * (1 - above)
        own = np.arange(len(y))
        chance = np.maximum(above[own, y] - above[own, y + 1], 1e-12)
        by_place = (slope[own, y] - slope[own, y + 1]) / chance
        by_threshold = np.zeros((len(y), top + 2))
        by_threshold[own, y] -= slope[own, y] / chance
        by_threshold[own, y + 1] += slope[own, y + 1] / chance
        by_threshold = by_threshold[:, 1:-1].sum(axis=0)
        behind = np.cumsum(by_threshold[::-1])[::-1]  # a gap moves all thresholds after it
        gradient = np.r_[np.bincount(numbers, by_place[of] * values, FEATURES), behind[0], behind[1:] * np.exp(cuts[1:])] / len(y)
        gradient[:FEATURES] -= decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        state = state + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    cuts = state[FEATURES:]
    return GradeModel(state[:FEATURES], np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])]))


def learn_grades(docs: DataFrame, ratings: DataFrame, texts: int = 10_000) -> GradeModel:
    """Fits on at most ``texts`` documents with a row in ``ratings(doc_id, rating)``; null ratings are left out."""
    rows = rated_texts(docs, ratings, texts).select(F.col("text").cast("binary"), "rating").collect()
    return fit([bytes(row.text) for row in rows], [row.rating for row in rows])


def _graded(model: Broadcast):
    @F.arrow_udf("struct<expected: double, tails: array<double>>")
    def graded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("expected", pa.float64()), ("tails", pa.list_(pa.float64()))])
        for batch in batches:
            tails = [model.value.tails(text or b"") for text in batch.to_pylist()]
            yield pa.array([{"expected": float(t.sum()), "tails": t} for t in tails], kind)

    return graded


def grade_texts(docs: DataFrame, model: GradeModel, result: str, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``result``: expected grade, and the probability of each grade from 1 or better.

    Null texts count as empty; texts without words are placed by the thresholds alone. All rows and columns are kept.
    """
    return docs.withColumn(result, _graded(docs.sparkSession.sparkContext.broadcast(model))(F.col(text_column).cast("binary")))


def document_grades(spark: SparkSession, tables: str, least_probability: float = 0.5) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to select.

    Ratings make three grades: 0 poor, 1 good prose but toxic, 2 good. A document is kept if grade 1 or better
    is likely enough. Labels of the documents marked ``held_out`` are not used.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    grade = F.when(F.col("quality") > 0, F.when(F.col("toxic") > 0, 1).otherwise(2)).when(F.col("quality") == 0, 0)
    ratings = read_table(spark, tables, "labels").where(~held_out).select("doc_id", grade.alias("rating"))
    graded = grade_texts(docs, learn_grades(docs, ratings), "grades")
    tail = F.col("grades.tails")[0]
    return graded.select(
        "doc_id", held_out.alias("held_out"), F.col("grades.expected").alias("expected_grade"), tail.alias("tail_probability"), (tail >= least_probability).alias("kept")
    )
