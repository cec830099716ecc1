"""Quality rules for documents: text statistics, and likeness to trusted text by hashed word n-grams.

Words and word pairs are hashed to buckets. Two multinomial distributions over the buckets, one of the
trusted documents and one of the whole corpus, give each bucket a log-likelihood ratio. A document's
score is its mean ratio, so that length doesn't matter, and a fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.llm.storage import read_table, whole_row

SPACE = r"[ \t-\r]+"
WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 16
#: Enough for the place of any word in the longest string.
PLACE_BITS = 30


def _with_hashes(docs: DataFrame) -> DataFrame:
    """Adds one hash per word, per pair and per three neighbouring words of ``text``, in order."""
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    longer = lambda shorter, n: F.zip_with(shorter, F.slice("words", n, F.size("words")), lambda a, b: F.xxhash64(a, b))
    with_words = docs.withColumn("words", F.transform(words, lambda word: F.xxhash64(word)))
    with_pairs = with_words.withColumn("pairs", longer(_without_last(F.col("words"), 1), 2))
    return with_pairs.withColumn("triples", longer(_without_last(F.col("pairs"), 1), 3))


def _without_last(values: Column, n: int) -> Column:
    return F.slice(values, 1, F.greatest(F.size(values) - n, F.lit(0)))


def _bucket(gram: Column) -> Column:
    return gram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _equal_neighbours(ordered: Column, same: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
    """Places of all elements that are the same as the one before or after."""
    pairs = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), lambda a, b: F.when(same(a, b), F.array(place(a), place(b))))
    return F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull())))


def _with_ordered_windows(hashed: DataFrame) -> DataFrame:
    """Adds part of the hash and the place of every three-word window, as one number each, in order.

    A column of its own, since Spark sorts plain numbers fast only outside of lambda functions.
    """
    packed = F.transform("triples", lambda h, k: h.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(k.cast("long")))
    return hashed.withColumn("packed", packed).withColumn("ordered", F.sort_array("packed"))


def _repeated_window_words() -> Column:
    """How many words lie in three-word windows that the text has at least twice.

    The ordered numbers show the few windows that may repeat; a sort of their full hashes confirms them.
    """
    places = F.lit((1 << PLACE_BITS) - 1)
    same_part = lambda a, b: F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)
    maybe = _equal_neighbours(F.col("ordered"), same_part, lambda a: a.bitwiseAND(places).cast("int"))
    full = F.sort_array(F.transform(maybe, lambda k: F.struct(F.get("triples", k).alias("hash"), k.alias("at"))))
    starts = _equal_neighbours(full, lambda a, b: a.hash == b.hash, lambda a: a["at"])
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda k: F.array(k, k + 1, k + 2))))).cast("long")


def text_statistics() -> dict[str, Column]:
    """Word count, characters in words, symbols, lines equal to an earlier one, and words in repeated windows."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.translate("text", WHITE_SPACE, "")).cast("long"),
        "n_symbols": (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _repeated_window_words(),
    }


def learn_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: per bucket, the log-likelihood ratio of trusted text against the corpus.

    ``docs(doc_id, text)`` are all counted where they lie, and all of ``trusted(doc_id)`` are the target. Only for the
    target are texts joined with ids; the join is a merge at every size, and on large tables Spark drops most other
    texts before it with a Bloom filter of the ids. The trusted count of a bucket is compared with the one to expect from
    the corpus, half a count added to both, so that rare buckets say little.
    """
    target = docs.join(trusted.select("doc_id").distinct().hint("merge"), "doc_id").select("text", F.lit(1).alias("target"))
    both = docs.select("text", F.lit(None).cast("int").alias("target")).union(target)
    grams = _with_hashes(both.na.fill("", "text")).select("target", F.explode(F.concat("words", "pairs")).alias("gram"))
    counts = grams.groupBy(_bucket(F.col("gram")).alias("bucket")).agg(F.count("target").alias("trusted"), F.count_if(F.col("target").isNull()).alias("all"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0)
    table = every.agg(
        F.array_sort(F.collect_list(F.struct("bucket", "trusted", "all"))).alias("rows"), F.sum("trusted").alias("n_trusted"), F.sum("all").alias("n_all")
    )
    expected = lambda row: F.col("n_trusted") * row["all"] / F.greatest("n_all", F.lit(1))
    ratio = lambda row: F.log(row.trusted + 0.5) - F.log(expected(row) + 0.5)
    return table.select(F.transform("rows", ratio).alias("ratios"))


def judge(docs: DataFrame, trusted: DataFrame, result: str, threshold: float = -0.1) -> DataFrame:
    """``docs`` with a column ``result``: struct of the text statistics, base_failed, score and kept.

    A text fails outright with fewer than 50 words, or if over half of its words lie in repeated windows.
    Any other is kept if its score is at least ``threshold``. Null texts have no words. Without trusted
    documents every score is near 0. All rows and columns are kept; repeated rows count as often as they occur.
    """
    ratios = learn_ratios(docs.select("doc_id", "text"), trusted).scalar()
    inner = docs.select(whole_row(docs), F.coalesce("text", F.lit("")).alias("text"), ratios.alias("ratios"))
    inner = _with_ordered_windows(_with_hashes(inner))
    sums = [F.aggregate(grams, F.lit(0.0), lambda total, gram: total + F.get("ratios", _bucket(gram))) for grams in ("words", "pairs")]
    score = (sums[0] + sums[1]) / F.greatest(2 * F.size("words") - 1, F.lit(1))
    statistics = text_statistics()
    scored = inner.select("doc", *[column.alias(name) for name, column in statistics.items()], score.alias("score"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdict = F.struct(*statistics, failed.alias("base_failed"), "score", (~failed & (F.col("score") >= threshold)).alias("kept"))
    # Behind a generator, so that a later filter on the verdict does not repeat its expressions further down.
    return scored.select("doc", F.explode_outer(F.array(verdict)).alias("verdict")).select("doc.*", F.col("verdict").alias(result))


def _trusted(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that reviewers rated good."""
    return read_table(spark, tables, "labels").where("quality = 1")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics, score and verdict of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return judge(docs, _trusted(spark, tables), "verdict").select("doc_id", "verdict.*")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return judge(docs.select(whole_row(docs), "doc_id", "text"), _trusted(spark, tables), "verdict").where("verdict.kept").select("doc.*")
