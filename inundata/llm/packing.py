"""Packing of tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inundata.llm.encoding import encoder, tokenizer_path
from inundata.llm.storage import read_table

#: Token ids that are gathered before they are handed on.
BATCH_BYTES = 8 << 20
PIECES = "piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, its end token included.

    A longer document is cut so that only its first piece can be shorter than ``capacity``. ``start``
    counts the document's tokens before the piece. ``keep_ids`` adds the piece's token ids, as
    little-endian unsigned 32-bit integers. Null texts count as empty and give one piece with the end
    token. Repeated rows are documents of their own. Other columns are not read.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, {PIECES}" + ", ids binary" * keep_ids
    return docs.select(id_column, text_column).mapInArrow(partial(_cut, tokenizer=tokenizer, capacity=capacity, end_id=end_id, keep_ids=keep_ids), schema)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of each (id, text), given on whenever their token ids take ``BATCH_BYTES``."""
    encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
    types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())[: 4 + keep_ids]

    def pieces(ids: pa.Array, rows: list[tuple], taken: list[int]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays([ids.take(pa.array(taken)), *columns], [ids_name, "piece", "start", "length", "ids_crc32", "ids"][: len(columns) + 1])

    for batch in batches:
        ids_name, rows, taken, size = batch.schema.names[0], [], [], 0
        for k, text in enumerate(batch.column(1)):
            ids = encode(text.as_py() or "") + end
            total = len(ids) // 4
            bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                part = ids[4 * a : 4 * b]
                rows.append((piece, a, b - a, crc32(part), part if keep_ids else None))
                taken.append(k)
            size += len(ids)
            if size >= BATCH_BYTES:
                yield pieces(batch.column(0), rows, taken)
                rows, taken, size = [], [], 0
        if rows:
            yield pieces(batch.column(0), rows, taken)


def pack_as_read(docs: DataFrame, tokenizer: str, group_pieces: int = 5_000, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces with their token ids, packed by the task that reads the documents, so no ids are shuffled.

    Columns and odd rows are as in ``cut_documents`` and ``pack_pieces``. Each task packs ``group_pieces``
    pieces at a time, or fewer at the end of its rows; a group can waste most of one sequence.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []
        for batch in chain(_cut(batches, tokenizer, capacity, end_id, True), [None]):
            if batch is not None:
                waiting.append(batch)
            if waiting and (batch is None or sum(map(len, waiting)) >= group_pieces):
                lengths = np.concatenate([part["length"].to_numpy() for part in waiting])
                bins = pack(lengths, capacity)
                offsets = pd.Series(lengths).groupby(bins).cumsum().to_numpy() - lengths
                done = 0
                for part in waiting:
                    rows = slice(done, done := done + len(part))
                    columns = [*part.columns, pa.array(bins[rows] + used), pa.array(offsets[rows])]
                    yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "sequence_id", "offset"])
                used += int(bins.max()) + 1
                waiting = []

    return docs.select("doc_id", "text").mapInArrow(place, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECES}, ids binary, sequence_id long, offset long")


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = 1024) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: their sequence, and their gapless place in it.

    Pieces are dealt evenly to ``groups`` tasks by hash, and each task packs its own. A group wastes
    less than one sequence more than it would in a single pack, so thousands of pieces a group are
    enough. All columns of ``pieces`` are kept; it needs a ``length`` from 1 to ``capacity``.
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    kept = pieces.columns

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins = pack(lengths, capacity)
        rows = rows[kept].assign(sequence_id=(key[0] << 32) + bins)
        return rows.assign(offset=rows.groupby("sequence_id")["length"].cumsum() - lengths)

    return pieces.groupBy(F.expr(f"pmod(xxhash64(*), {groups})").alias("packing_group")).applyInPandas(place, schema)


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin number for each length: best fit, longest first, then local search among underfull bins."""
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some open bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i] = chosen
        if room := room - size:
            by_room[room].append(chosen)
            rooms |= 1 << room
    return improve(lengths, bins, capacity)


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int, patience: int = 16) -> np.ndarray:
    """Fewer bins, by moves and exchanges that each raise the sum of squared fills.

    The emptiest bin gives documents away: it moves one to a bin with room, swaps one for a smaller one,
    swaps one for two that are smaller together, or two for one. What it gives goes to fuller bins, so
    squared fill grows until the bin is empty or nothing fits. The search ends when no arrangement could
    use fewer bins, or after ``patience`` bins in a row that could not be emptied.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    open_bins = np.flatnonzero(fill < capacity)
    items = np.flatnonzero(fill[bins] < capacity)
    failed = 0
    for victim in open_bins[np.argsort(fill[open_bins], kind="stable")].tolist():
        if np.count_nonzero(fill) <= least or failed >= patience:
            break
        while fill[victim] and _give(victim, items, lengths, bins, fill, capacity):
            pass
        failed = failed + 1 if fill[victim] else 0
    return np.unique(bins, return_inverse=True)[1]


def _give(victim: int, items: np.ndarray, lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, capacity: int) -> bool:
    """One change that moves tokens from the victim to a fuller bin; False if there is none."""
    own = items[bins[items] == victim]
    own = own[np.argsort(-lengths[own], kind="stable")]
    others = np.flatnonzero((fill >= fill[victim]) & (fill < capacity))
    others = others[others != victim]
    rest = items[(bins[items] != victim) & (fill[bins[items]] >= fill[victim])]
    room = capacity - fill
    for i in own:
        fits = others[room[others] >= lengths[i]]
        if len(fits):
            _move([i], fits[np.argmin(room[fits])], lengths, bins, fill)
            return True
    for given in [*([i] for i in own), *(list(pair) for pair in combinations(own[:32], 2))]:
        gain = lengths[given].sum() - lengths[rest]
        gain[gain > room[bins[rest]]] = 0
        if len(gain) and gain.max() > 0:
            taken = rest[np.argmax(gain)]
            target = bins[taken]
            _move([taken], victim, lengths, bins, fill)
            _move(given, target, lengths, bins, fill)
            return True
    for i in own:  # one for two: the two smallest documents of a bin that together are smaller
        small = rest[lengths[rest] < lengths[i]]
        small = small[np.lexsort((lengths[small], bins[small]))]
        first = np.flatnonzero(np.r_[True, bins[small][1:] != bins[small][:-1]][: len(small)])
        first = first[(first + 1 < len(small))]
        first = first[bins[small[first]] == bins[small[first + 1]]]
        gain = lengths[i] - lengths[small[first]] - lengths[small[first + 1]]
        gain[gain > room[bins[small[first]]]] = 0
        if len(gain) and gain.max() > 0:
            k = first[np.argmax(gain)]
            target = bins[small[k]]
            _move([small[k], small[k + 1]], victim, lengths, bins, fill)
            _move([i], target, lengths, bins, fill)
            return True
    return False


def _move(documents: list[int], target: int, lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray) -> None:
    for i in documents:
        fill[bins[i]] -= lengths[i]
        fill[target] += lengths[i]
        bins[i] = target


def pack_table(docs: DataFrame, tokenizer_folder: str | None = None, group_documents: int = 20_000, keep_ids: bool = False) -> DataFrame:
    """All documents cut and packed into sequences of at most 1024 tokens; see the two steps for odd rows."""
    pieces = cut_documents(docs, tokenizer_path(tokenizer_folder, "byte_bpe_50k.json"), keep_ids=keep_ids)
    return pack_pieces(pieces, groups=-(-docs.count() // group_documents) or 1)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_table(read_table(spark, tables, "documents"))


def pack_corpus(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The packed pieces with their token ids, ready to be laid out as sequences."""
    return pack_as_read(docs, tokenizer_path(None, "byte_bpe_50k.json"))
