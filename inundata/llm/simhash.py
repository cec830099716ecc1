"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inundata.llm.components import connected_components, share, with_least
from inundata.llm.storage import new_folder, read_table, settled, whole_row

BITS = 64
TILE = 512


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    Words are separated by ASCII white space and compared without regard to the case of A-Z. A text of
    fewer words than a shingle is one shingle. A bit is 1 where more than half of the hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *[end + 1 for end in ends]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle_words - 1 :] or ends[-1:])]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 65_536):
        part = np.array(hashes[k : k + 65_536], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text, shingle_words: int = 4):
    """Column of fingerprints, as signed 64-bit integers; null texts count as empty."""

    @F.arrow_udf("long")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(x or b"", shingle_words) for x in batch.to_pylist()], np.uint64).view(np.int64))

    return column(F.col(text).cast("binary"))


def near_links(prints: DataFrame, max_distance: int = 4, group_rows: int = 16_384) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``prints(fp)`` that differ in few enough bits.

    ``max_distance`` bits cannot touch all of ``max_distance + 1`` separate blocks of a fingerprint, so
    two near fingerprints have a block in common. Within the fingerprints that share a block, tiles are
    compared exactly. A block shared by more than ``group_rows`` of them is split by population count
    into groups, and each pair of groups whose counts are near enough is a unit of work of its own.
    Each unit returns links to one representative per cluster, never all pairs.
    """
    edges = np.linspace(0, BITS, max_distance + 2).astype(int)
    blocks = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("fp", int(BITS - hi)), int(BITS - hi + lo)).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]
    keyed = prints.select("fp", F.bit_count("fp").alias("ones"), F.explode(F.array(*blocks)).alias("k")).select("fp", "ones", "k.*")

    # Large blocks only: where the groups of each population count begin, and how many it is dealt to.
    key = Window.partitionBy("block", "value")
    counts = keyed.groupBy("block", "value", "ones").agg(F.count("*").alias("n"))
    counts = counts.withColumn("upto", F.sum("n").over(key.orderBy("ones"))).withColumn("total", F.sum("n").over(key))
    dealt = counts.where(F.col("total") > group_rows).select(
        "block", "value", "ones",
        F.floor((F.col("upto") - F.col("n")) / group_rows).alias("first"), F.ceil(F.col("n") / group_rows).alias("spread"),
    )
    groups = dealt.select("block", "value", "ones", F.explode(F.expr("sequence(first, first + spread - 1)")).alias("g"))
    groups = groups.groupBy("block", "value", "g").agg(F.min("ones").alias("least"), F.max("ones").alias("most"))
    other = groups.toDF("block", "value", "h", "least_h", "most_h")
    units = groups.join(other, ["block", "value"]).where(
        (F.col("least_h") - F.col("most") <= max_distance) & (F.col("least") - F.col("most_h") <= max_distance)
    )
    units = units.groupBy("block", "value", "g").agg(
        F.collect_list(F.struct(F.least("g", "h").alias("g1"), F.greatest("g", "h").alias("g2"))).alias("units")
    )
    placed = keyed.join(dealt, ["block", "value", "ones"], "left").withColumn(
        "g", F.expr("coalesce(first + pmod(xxhash64(fp), spread), 0)")
    ).join(units, ["block", "value", "g"], "left")
    alone = F.array(F.struct(F.lit(0).cast("long").alias("g1"), F.lit(0).cast("long").alias("g2")))
    work = placed.select("block", "value", "ones", "fp", F.explode(F.coalesce("units", alone)).alias("u"))
    work = work.select("block", "value", "u.g1", "u.g2", "ones", "fp")
    ordered = work.repartition("block", "value", "g1", "g2").sortWithinPartitions("block", "value", "g1", "g2", "ones")
    return ordered.mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long")


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows that have the same block, value and pair of groups."""
    rest = np.empty((0, 6), np.int64)
    for batch in chain(batches, [None]):
        if batch is None:
            rows, upto = rest, len(rest)
        else:
            rows = np.concatenate([rest, np.column_stack([column.to_numpy().astype(np.int64) for column in batch.columns])])
            upto = None
        starts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
        cuts = [0, *starts.tolist()] + ([upto] if upto else [])
        found = [_run_links(rows[i:j, 4], rows[i:j, 5], max_distance) for i, j in zip(cuts, cuts[1:]) if j - i > 1]
        rest = rows[cuts[-1] :]
        if found:
            a, b = (np.concatenate(ends) for ends in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _run_links(ones: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint that has near ones, with its cluster's representative; rows come by population count."""
    roots = np.arange(len(prints))
    bits = np.ascontiguousarray(prints).view(np.uint64)  # of a negative number, numpy would count the absolute value's bits
    for i in range(0, len(prints), TILE):
        left = bits[i : i + TILE, None]
        for j in range(i, len(prints), TILE):
            if ones[j] - ones[min(i + TILE, len(ones)) - 1] > max_distance:
                break  # this tile and all later ones have too many more bits set
            a, b = np.nonzero(np.bitwise_count(left ^ bits[None, j : j + TILE]) <= max_distance)
            roots = _merged(roots, a + i, b + j)
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return prints[linked], prints[roots[linked]]


def _merged(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The roots after the clusters of a[k] and b[k] are joined, for every k."""
    a, b = roots[a], roots[b]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (above := roots[roots])).any():
            roots = above
        a, b = roots[a], roots[b]
    return roots


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) per document; the component is the smallest id reachable over near fingerprints.

    Fingerprints are 16 hexadecimal digits. Null texts count as empty, and all texts without words are
    near each other. Repeated rows each give a row. A null id takes part but never names a component
    that has another id. Other columns of ``docs`` are not read, and an empty table gives an empty result.
    Documents with the same fingerprint, and fingerprints of the same group, are dealt to several tasks.
    """
    prints = settled(docs.select(F.col(id_column).alias("id"), fingerprints(text_column, shingle_words).alias("fp")).withColumn("part", share("id")))
    firsts = settled(prints.groupBy("fp").agg(F.min("id").alias("first"), F.collect_set("part").alias("parts")))
    groups = connected_components(near_links(firsts.select("fp"), max_distance))
    grouped = firsts.join(groups, firsts["fp"] == groups["node"], "left").select("fp", "first", "parts", F.coalesce("component", "fp").alias("component"))
    named = with_least(grouped, "component", "first", deal_by="fp").select("fp", F.col("least").alias("component_id"), F.explode("parts").alias("part"))
    return prints.join(named, ["fp", "part"]).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each group of near duplicates, with the smallest id that the group has.

    Ids may repeat or be null, so rows are told apart by their file and their place in it. Documents that don't
    come straight from files are stored first.
    """
    row = F.struct("_metadata.file_path", "_metadata.row_index").alias("row")
    try:
        rows = docs.select(whole_row(docs), row)
    except AnalysisException:
        folder = f"{new_folder(spark, 'documents')}/rows"
        docs.select(whole_row(docs)).write.parquet(folder)
        rows = spark.read.parquet(folder).select("doc", row)
    place = F.struct(F.col("doc.doc_id").isNull().alias("without_id"), F.col("doc.doc_id").alias("doc_id"), "row")
    copies = near_duplicates(rows.select(place.alias("place"), "doc.text"), "place").where(~F.col("place").eqNullSafe(F.col("component_id")))
    return rows.join(copies.select("place.row").hint("merge"), "row", "left_anti").select("doc.*")
