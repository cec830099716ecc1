"""Token files for training: flat unsigned integers and 64-bit document offsets, written by many tasks.

One shard per partition of documents in ascending id order, as three flat little-endian files:
``.tokens`` holds the ids of all its documents (16 or 32 bits each), ``.offsets`` 64-bit token positions
(one more than documents), ``.documents`` 64-bit document ids. The shard table lists the files with
their ``base``, the number of tokens in all shards before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inundata.llm.encoding import encoder, tokenizer_path
from inundata.llm.storage import new_folder, opened, read_table, readable

NO_ID = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, token_bits: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Writes the token files of all documents and returns the shard table, which is stored beside them.

    Each document is followed by ``end_id``. Null texts count as empty. Rows without an id come first
    and read back as null. Repeated rows are documents of their own. Each attempt of a task writes files of its own
    name, and only those of successful attempts enter the shard table, so lost executors leave no trace
    in the result.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        shard = TaskContext.get().partitionId()
        store, path = opened(f"{folder}/{shard:06d}-{uuid.uuid4().hex}")
        tokens = documents = 0
        with ExitStack() as files:
            out = [files.enter_context(store.open_output_stream(f"{path}.{kind}")) for kind in ("tokens", "offsets", "documents")]
            out[1].write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                ends = []
                for text in batch.column(1).to_pylist():
                    ids = np.frombuffer(encode(text or "") + end, "<u4")
                    out[0].write(ids.astype(f"<u{token_bits // 8}").tobytes())
                    ends.append(tokens := tokens + len(ids))
                out[1].write(np.array(ends, "<i8").tobytes())
                out[2].write(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                documents += batch.num_rows
        yield pa.RecordBatch.from_pydict({"shard": [shard], "name": [path.rpartition("/")[2]], "token_bits": [token_bits], "documents": [documents], "tokens": [tokens]})

    in_order = docs.select(F.col(id_column).cast("long"), text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    shards = in_order.mapInArrow(write, "shard long, name string, token_bits long, documents long, tokens long")
    shards.write.parquet(f"{folder}/shards")
    shards = docs.sparkSession.read.parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return shards.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, folder: str, id_column: str = "doc_id", block: int = 4096) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) per stored document; ``start`` counts the tokens of all documents before it.

    Files in a mounted folder are memory-mapped, so a document is read without the rest of its shard.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            width = row["token_bits"] // 8
            with ExitStack() as files:
                tokens, offsets, documents = (files.enter_context(readable(f"{folder}/{row['name']}.{kind}")) for kind in ("tokens", "offsets", "documents"))
                for k in range(0, row["documents"], block):
                    n = min(block, row["documents"] - k)
                    ends = np.frombuffer(offsets.read_at(8 * (n + 1), 8 * k), "<i8")
                    ids = np.frombuffer(documents.read_at(8 * n, 8 * k), "<i8")
                    sums = [
                        crc32(np.frombuffer(tokens.read_at(int(b - a) * width, int(a) * width), f"<u{width}").astype("<u4").tobytes())
                        for a, b in zip(ends, ends[1:])
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, mask=ids == NO_ID), pa.array(ends[:-1] + row["base"]), pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                        [id_column, "start", "n_tokens", "ids_crc32"],
                    )

    spread = shards.repartition(max(1, shards.count()))
    return spread.mapInArrow(read, f"`{id_column}` long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from the token files just written."""
    folder = new_folder(spark, "tokens")
    tokenizer = tokenizer_path(tokenizer_folder, "word_bpe_49k.json")
    return read_token_files(write_token_files(read_table(spark, tables, "documents"), folder, tokenizer), folder)
