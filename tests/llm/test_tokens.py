"""Token ids, packed sequences and token files against plain recomputation."""

import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from inundata.llm import packing, token_files
from inundata.llm.encoding import TextEncoder

ODD = [None, "", " ", "a", "a  b\n c", "tail \n", "word " * 3000, "é́ 中文 😀\t x\x1c y", "same text", "same text"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(tokenizer, name):
    random.seed(1)
    parts = ["ab", " ", " ", "  ", "\n", "\t", "'s", "é", "́", "12", "中", "!", "<|endoftext|>", "\x1c", "　", "😀"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 20))) for _ in range(3000)]
    whole, encoder = Tokenizer.from_file(tokenizer(name)), TextEncoder(tokenizer(name), max_bytes=100_000)
    for text in texts:
        assert encoder.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_words_in_use_are_encoded_once_however_many_others_pass(tokenizer):
    encoder, encoded = TextEncoder(tokenizer("word_bpe_49k.json"), max_bytes=20_000), []
    encode = encoder._encode
    encoder._encode = lambda parts: encoded.extend(parts) or encode(parts)
    for i in range(1000):
        encoder.encode(f"a common w{i}")
    assert encoded.count(" common") == 1
    assert len(encoder._known) + len(encoder._older) < 150


def test_pieces_rebuild_every_document_and_fit_their_sequences(spark, table, tokenizer):
    folder = table("documents", [(i, text, "x") for i, text in enumerate(ODD)], "doc_id long, text string, length string")
    rows = packing.pack_table(spark.read.parquet(f"{folder}/documents.parquet"), keep_ids=True).toPandas()
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*whole.encode(ODD[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert b"".join(pieces.ids) == ids.tobytes()
        assert list(pieces.start) == list(pieces.length.cumsum() - pieces.length)
        assert (pieces.length[1:] == 1024).all()
        assert list(pieces.ids_crc32) == [crc32(part) for part in pieces.ids]
    assert rows.doc_id.nunique() == len(ODD)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 1024
        assert list(sequence.offset) == list(sequence.length.cumsum() - sequence.length)


def test_local_search_empties_bins_that_best_fit_leaves():
    # By best fit: 6+4, 5+5 are not found from this start; exchanges must reach two full bins.
    lengths, start = np.array([6, 5, 4, 5]), np.array([0, 1, 1, 2])
    assert len(set(packing.improve(lengths, start, 10))) == 2
    random.seed(2)
    for _ in range(50):
        lengths = np.array([random.randint(1, 60) for _ in range(80)])
        bins = packing.pack(lengths, 100)
        fill = np.bincount(bins, lengths)
        assert fill.max() <= 100 and fill.min() > 0
        assert len(fill) <= -(-lengths.sum() // 100) + 1


def test_packing_an_empty_table(spark, table):
    folder = table("documents", [], "doc_id long, text string")
    assert packing.packed_documents(spark, folder).count() == 0


def test_token_files_round_trip(spark, table, tokenizer, fresh):
    rows = [(i * 7 % 10, text) for i, text in enumerate(ODD)] + [(None, "no id")]
    folder = table("documents", rows, "doc_id long, text string")
    result = token_files.tokenized_documents(spark, folder).toPandas()
    whole, start = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0
    found = {None if np.isnan(r.doc_id) else int(r.doc_id): (r.start, r.n_tokens, r.ids_crc32) for r in result.itertuples()}
    for doc_id, text in sorted(rows, key=lambda row: -1 if row[0] is None else row[0]):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert found[doc_id] == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
