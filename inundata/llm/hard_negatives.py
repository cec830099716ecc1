"""Hard negatives for contrastive training: vectors of another label that are nearly as close as a positive.

Every vector is turned by a random rotation and stored as one sign bit per dimension, with its length and its
alignment: how much of it the sign vector explains. Counting equal bits estimates an inner product. What the sign
vector leaves unexplained is bounded by the Cauchy-Schwarz inequality, so each estimate is the middle of an
interval that is sure to hold the true value. Only vectors whose interval reaches a search's range are scored, with
exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inundata.llm.storage import new_folder, opened, settled

#: Bits per dimension of the rotated query vector.
QUERY_BITS = 6
#: Covers rounding errors in the bounds, as a share of the product of both lengths.
ROUNDING = 1e-9
TILE = 8192
#: Largest whole number up to which every one has an exact double.
EXACT = 2**53

INDEX = "id long, label long, vector array<double>, code binary, norm double, alignment double"
HITS = "anchor_id long, positive_id long, id long, score long"


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))[0]


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    if (lengths == dimensions).all():
        return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    rows = np.zeros((len(vectors), dimensions))
    rows[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def sign_index(vectors: DataFrame, dimensions: int, scale: float = 256.0) -> DataFrame:
    """``vectors(id, label, vector)`` with components floor(scale * x), sign code, length and alignment."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dimensions)
        for batch in batches:
            whole = np.floor(matrix(batch.column(2), dimensions) * scale)
            turned = whole @ turn
            code = np.zeros((len(whole), -(-dimensions // 64) * 8), np.uint8)
            code[:, : -(-dimensions // 8)] = np.packbits(turned >= 0, axis=1)
            lists = pa.ListArray.from_arrays(np.arange(len(whole) + 1, dtype=np.int32) * dimensions, whole.ravel())
            alignment = np.abs(turned).sum(axis=1) / np.sqrt(max(dimensions, 1))
            columns = [batch.column(0), batch.column(1), lists, pa.array(map(bytes, code), pa.binary()), pa.array(np.linalg.norm(whole, axis=1)), pa.array(alignment)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "code", "norm", "alignment"])

    return vectors.select("id", "label", "vector").mapInArrow(encode, INDEX)


class Rows:
    """One partition of the index, ordered by id."""

    def __init__(self, table: pa.Table, dimensions: int):
        table = table.sort_by("id").combine_chunks()
        self.id, self.label, self.norm, self.alignment = (table[c].to_numpy() for c in ("id", "label", "norm", "alignment"))
        self.vector = np.concatenate([matrix(chunk, dimensions) for chunk in table["vector"].chunks] or [np.zeros((0, dimensions))])
        self.code = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint64).reshape(len(table), -1)
        self.rest = np.sqrt(np.maximum(self.norm**2 - self.alignment**2, 0))


def intervals(queries: np.ndarray, rows: Rows, part: slice, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of the inner product of each query with each row of the part.

    A row is alignment * sign vector + rest, and the rest is at right angles to the sign vector. The rest's product
    with a query is at most its length times that of the query's own part at right angles.
    """
    turned = queries @ rotation(dimensions)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-300) / (2**QUERY_BITS - 1)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    code = rows.code[part]
    sums = np.zeros((len(queries), len(code)))  # of the levels where the row's sign bit is set
    for bit in range(QUERY_BITS):
        plane = np.zeros((len(queries), code.shape[1] * 8), np.uint8)
        plane[:, : -(-dimensions // 8)] = np.packbits(levels >> bit & 1, axis=1)
        for word, mask in enumerate(plane.view(np.uint64).T):
            sums += np.bitwise_count(mask[:, None] & code[:, word]) * float(1 << bit)
    ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
    total = (low * dimensions + step * levels.sum(axis=1, keepdims=True, dtype=np.int64))
    root = np.sqrt(dimensions)
    along = (2 * (low * ones + step * sums) - total) / root  # the query's product with the sign vector of length 1
    error = step * root / 2
    length = np.linalg.norm(queries, axis=1, keepdims=True)
    across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - error, 0) ** 2, 0))
    middle = along * rows.alignment[part]
    spread = error * rows.alignment[part] + across * rows.rest[part] + ROUNDING * length * rows.norm[part]
    return middle - spread, middle + spread


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; those beyond the range of a long are cut to it."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(queries.shape[1], 1)
    if largest < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    whole = [np.array([int(x) for x in part.ravel()], object).reshape(part.shape) for part in (queries, vectors)]
    return np.clip(whole[0] @ whole[1].T, -(2**63), 2**63 - 1).astype(np.int64)


def _search(batches: Iterator[pa.RecordBatch], folder: str, dimensions: int, same_label: bool, most: int, percent: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """The best rows of this partition for every range of every anchor in the folder."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if not table:
        return
    rows = Rows(table, dimensions)
    store, path = opened(folder)
    files = [f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")]
    for file in files:
        with store.open_input_file(file) as source:
            for anchors in pq.ParquetFile(source).iter_batches(512):
                yield from _best(anchors, rows, dimensions, same_label, most, percent)


def _best(anchors: pa.RecordBatch, rows: Rows, dimensions: int, same_label: bool, most: int, percent: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    ids, labels = anchors.column(0).to_pylist(), anchors.column(1).to_numpy()
    queries = matrix(anchors.column(2), dimensions)
    ranges = [[(r["positive_id"], r["positive_score"]) for r in part] for part in anchors.column(3).to_pylist()]
    best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}  # scores and places in the partition, best first
    for start in range(0, len(rows.id), TILE):
        part = slice(start, start + TILE)
        low, high = intervals(queries, rows, part, dimensions)
        fits = (rows.label[part] == labels[:, None]) == same_label
        if same_label:
            fits &= rows.id[part] != np.array(ids)[:, None]
        for k, wanted in enumerate(ranges):
            # The lowest and highest score that any range of this anchor still needs.
            needed = [_limits(score, percent, best.get((k, r)), most) for r, (_, score) in enumerate(wanted)]
            fits[k] &= (high[k] >= min((n[0] for n in needed), default=np.inf)) & (low[k] <= max((n[1] for n in needed), default=-np.inf))
        scored = np.flatnonzero(fits.any(axis=0))
        scores = exact_scores(queries, rows.vector[part][scored])
        for k, wanted in enumerate(ranges):
            mine = fits[k][scored]
            places, found = scored[mine] + start, scores[k][mine]
            for r, (_, score) in enumerate(wanted):
                inside = slice(None)
                if score is not None:
                    inside = (found >= -(-percent[0] * score // 100)) & (found <= percent[1] * score // 100)
                old = best.get((k, r), (found[:0], places[:0]))
                merged, at = np.concatenate([old[0], found[inside]]), np.concatenate([old[1], places[inside]])
                order = np.argsort(-merged, kind="stable")[:most]  # rows come by id, so ties go to the smaller id
                best[k, r] = merged[order], at[order]
    hits = [(ids[k], ranges[k][r][0], rows.id[at], scores) for (k, r), (scores, at) in best.items() if len(at)]
    if hits:
        counts = [len(hit[2]) for hit in hits]
        keys = [pa.array([hit[c] for hit in hits], pa.int64()).take(pa.array(np.repeat(np.arange(len(hits)), counts))) for c in (0, 1)]
        values = [pa.array(np.concatenate([hit[c] for hit in hits]), pa.int64()) for c in (2, 3)]
        yield pa.RecordBatch.from_arrays([*keys, *values], ["anchor_id", "positive_id", "id", "score"])


def _limits(score: int | None, percent: tuple[int, int], found: tuple[np.ndarray, np.ndarray] | None, most: int) -> tuple[float, float]:
    lowest, highest = (-np.inf, np.inf) if score is None else (percent[0] * score / 100, percent[1] * score / 100)
    if found and len(found[0]) == most:
        lowest = max(lowest, found[0][-1])
    return lowest, highest


def nearest(index: DataFrame, searches: DataFrame, dimensions: int, same_label: bool, most: int, percent: tuple[int, int] = (0, 0)) -> DataFrame:
    """(anchor_id, positive_id, id, score, rank): the best ``most`` rows of the index for each range of each search.

    ``searches`` is a small share of the index. It is written to the shared folder, and each task reads it piece by
    piece beside its own part of the index, so neither is sent to the driver or held whole in one task.
    """
    folder = new_folder(index.sparkSession, "anchors")
    searches.write.parquet(f"{folder}/searches")
    find = partial(_search, folder=f"{folder}/searches", dimensions=dimensions, same_label=same_label, most=most, percent=percent)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return index.mapInArrow(find, HITS).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: float = 256.0, part_rows: int = 200_000
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of ``vectors(id, label, vector)``.

    ``anchors`` is a condition on id. Scores are inner products of the components floor(scale * x). An anchor's positives
    are its best rows of the same label; for each, the best rows of other labels with ``percent`` of the positive's score are its
    negatives. Ties go to the smaller id. Rows without an id or label, or with a null or non-finite component, take no
    part, and neither does an empty vector. Shorter vectors count as filled up with zeros. A repeated row of the anchor
    itself is never its positive; other repeated rows each count among the best. A positive without negatives has no rows.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
    count, dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    folder = new_folder(spark, "vectors")
    parts = max(-(-count // part_rows), spark.sparkContext.defaultParallelism)
    sign_index(rows, dimensions or 1, scale).repartition(parts).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    chosen = index.where(anchors).select("id", "label", "vector").dropDuplicates(["id"])
    whole = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("positive_score")))
    near = nearest(index, chosen.withColumn("ranges", whole), dimensions or 1, True, positives)
    pairs = settled(near.groupBy("anchor_id", F.col("id").alias("positive_id")).agg(F.max("score").alias("positive_score")))
    ranges = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("ranges"))
    searches = chosen.join(ranges, "id")
    found = nearest(index, searches, dimensions or 1, False, negatives, percent)
    return found.join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
