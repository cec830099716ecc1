"""The corpus pipeline and each of its stages; the texts and the credential are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "te", "vo", "di") for c in ("n", "s", "m")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def say(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


PASSAGE = say("benchmark", 12)
KEY = "password = hunter2hunter2"


@pytest.fixture
def tables(table):
    table("labels", [(k, 1, 0) for k in (*range(40), 50, 51, 60, 70, 90)], "doc_id long, quality int, toxic int")
    return table("benchmark", [(1, PASSAGE), (2, None)], "item_id long, text string")


def documents():
    texts = {k: say(k) for k in range(40)}
    texts |= {50: say(3), 51: say(3) + " kara", 60: say(60) + " " + PASSAGE + " " + say(61), 70: say(70) + " " + KEY + " end.", 80: "too short", 81: None, 82: ""}
    texts |= {90: say("long", 30_000)}
    return [(k, text, None, "x", len(text or "")) for k, text in texts.items()]


def test_whole_run(spark, table, tables):
    docs = documents()
    docs += [docs[5], (None, say(7), None, None, None)]  # a repeated row, and a copy without an id
    table("documents", docs, SCHEMA)
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(40), 70, 90}
    assert packed.where("doc_id = 5").count() == 1
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.expr("offset + length")).alias("end"), F.min("offset").alias("first")).collect()
    assert all(p.n == p.end <= 1024 and p.first == 0 for p in places)
    long = packed.where("doc_id = 90").orderBy("piece").collect()
    assert len(long) > 30 and sum(p.length for p in long) == long[-1].start + long[-1].length
    assert all(len(p.ids) == 4 * p.length for p in long)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns_and_takes_empty_tables(spark, tables, name, stage):
    """Added columns have names that the stages might use for themselves."""
    clashing = ["Verdict", "hits", "benchmark_hits_0", "a.b", "row", "doc", "component_id", "score", "ratios"]
    docs = spark.createDataFrame(documents(), SCHEMA).select("*", *[F.lit(k).alias(c) for k, c in enumerate(clashing)])
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(list(r[5:]) == list(range(len(clashing))) for r in rows)
    assert stage(spark, docs.limit(0), tables).count() == 0
    gone = {
        "quality rules": {80, 81, 82}, "near duplicates": {50, 51, 82}, "benchmark decontamination": {60}, "secret masking": set(),
    }[name]
    assert {d[0] for d in documents()} - {r.doc_id for r in rows} == gone
    texts = {r.doc_id: r.text for r in rows}
    assert texts[1] == say(1)
    if name == "secret masking":
        assert "hunter2" not in texts[70] and texts[70].endswith("[secret] end.")
