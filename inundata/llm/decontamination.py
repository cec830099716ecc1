"""Benchmark passages in training documents, found by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.llm.storage import read_table, settled, whole_row

# Bytes that separate words: ASCII other than digits and letters. A-Z become lower case.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

HITS = "struct<n_words: long, spans: array<struct<first: long, stop: long>>, items: array<string>>"
HITS_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())]))), ("items", pa.list_(pa.string()))])


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, with A-Z in lower case; every character beyond ASCII is a letter here."""
    return text.translate(WORD_BYTES).split()


class WindowSearch:
    """Finds all occurrences of windows of equal length in a list of words.

    ``shift`` tells for a block of two words how far the search may move on because no window has the
    block any later; where it is 0, ``suffixes`` names the windows that end in that block, by their
    first words, and a direct comparison confirms the occurrence.
    """

    def __init__(self, windows: dict[tuple[bytes, ...], list[str]], length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.suffixes: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                key = window[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, length), length - end)
            self.suffixes[window[-self.block :]][window[: self.block]].append((window, items))
        self.suffixes = {key: dict(by_prefix) for key, by_prefix in self.suffixes.items()}

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """(position after the occurrence, items that have the window) for every occurrence."""
        block, length, shift = self.block, self.length, self.shift
        end, longest = length, length - block + 1
        while end <= len(words):
            key = tuple(words[end - block : end])
            step = shift.get(key, longest)
            if not step:
                first = end - length
                for window, items in self.suffixes[key].get(tuple(words[first : first + block]), ()):
                    if tuple(words[first:end]) == window:
                        yield end, items
                step = 1
            end += step


def build_searches(items: list[tuple[str | None, str | None]], window_words: int) -> list[WindowSearch]:
    """One search per window length; items shorter than a window are one window of their own length."""
    windows: dict[int, dict[tuple[bytes, ...], list[str]]] = defaultdict(lambda: defaultdict(list))
    for name, text in items:
        words = words_of((text or "").encode())
        length = min(window_words, len(words))
        for k in range(len(words) - length + 1 if length else 0):
            found = windows[length][tuple(words[k : k + length])]
            if name is not None and name not in found:
                found.append(name)
    return [WindowSearch(dict(by_window), length) for length, by_window in sorted(windows.items())]


def search(text: bytes, searches: list[WindowSearch]) -> dict:
    """Word count, hit stretches of words, and the items found, of one text."""
    words, hits, names = words_of(text), [], set()
    for one in searches:
        for end, items in one.find(words):
            hits.append((end - one.length, end))
            names.update(items)
    spans: list[list[int]] = []
    for first, stop in sorted(hits):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(stop, spans[-1][1])
        else:
            spans.append([first, stop])
    return {"n_words": len(words), "spans": [{"first": a, "stop": b} for a, b in spans], "items": sorted(names)}


def _hits(searches: Broadcast):
    @F.arrow_udf(HITS)
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([search(text or b"", searches.value) for text in batch.to_pylist()], HITS_ARROW)

    return hits


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, result: str, window_words: int = 10, part_bytes: int = 32 << 20, text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a column ``result``: struct of n_words, spans of hit words, and ids of the items found.

    A window is ``window_words`` consecutive words of an item; a shorter item is one window. All rows
    and columns of ``docs`` are kept. Null texts have no words. An item without an id marks words but is
    not listed; items that share an id count as one. An empty benchmark finds nothing. The benchmark
    reaches the tasks in parts of about ``part_bytes`` of text, one pass over the documents for each.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    parts = size // part_bytes + 1
    items = benchmark.select(F.col(item_column).cast("string"), item_text)
    context, found = docs.sparkSession.sparkContext, []
    for part in range(parts):
        rows = items.where(F.expr(f"pmod(xxhash64(`{item_text}`), {parts}) = {part}")).collect()  # at most a part
        searches = context.broadcast(build_searches([tuple(row) for row in rows], window_words))
        found.append(f"{result}_{part}")
        docs = docs.withColumn(found[-1], _hits(searches)(F.col(text_column).cast("binary")))
        if parts > 1:
            docs = settled(docs)  # so that no task holds the searches of two parts
    merged = F.struct(
        F.col(found[0]).n_words.alias("n_words"),
        F.flatten(F.array(*[F.col(name).spans for name in found])).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(name)["items"] for name in found])))).alias("items"),
    )
    return docs.withColumn(result, F.col(found[0]) if parts == 1 else merged).drop(*found)


def contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items these come from."""
    found = benchmark_hits(read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "benchmark"), "hits")
    hit_words = F.expr("size(array_distinct(flatten(transform(hits.spans, s -> sequence(s.first, s.stop - 1)))))").cast("long")
    return found.select(
        "doc_id", F.col("hits.n_words"), hit_words.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), (F.size("hits.spans") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return benchmark_hits(docs.select(whole_row(docs), "text"), read_table(spark, tables, "benchmark"), "hits").where("size(hits.spans) = 0").select("doc.*")
