"""Toxicity of texts by a weighted lexicon, matched with an Aho-Corasick automaton.

The lexicon holds word beginnings. Letters that look alike and digits that stand for letters are folded
first, so that disguised words match. Exception phrases hide the words they contain.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.llm.storage import rated_texts, read_table, settled

# Cyrillic and Greek letters and the Latin letters they look like.
LOOKALIKES = str.maketrans("аеорсухіјѕԁһԛԝαορντκι", "aeopcyxijsdhqwaopvtki")
OTHER_ALPHABETS = re.compile("[\u0370-\u052f]")
# Digits and signs written for letters, folded only next to letters.
SUBSTITUTES = str.maketrans("0134578@$", "oieastbas")
DISGUISED = re.compile("[0134578@$]+")
NOT_LETTERS = re.compile(r"[\W\d_]+")

#: Added to a density before its logarithm.
SMALLEST = 1e-4

# Harmless phrases with words that abuse also uses.
EXCEPTIONS = ("trash can", "trash bag", "trash collection", "stupid mistake of mine", "clown fish", "circus clown", "white trash bin")


def fold(text: str) -> str:
    """Lower-case words of letters only, each after one space, with disguises undone."""
    text = unicodedata.normalize("NFKC", text).lower()
    if OTHER_ALPHABETS.search(text):
        text = text.translate(LOOKALIKES)
    text = DISGUISED.sub(_undisguised, text)
    return f" {NOT_LETTERS.sub(' ', text).strip()} "


def _undisguised(match: re.Match) -> str:
    """Letters for digits and signs that stand next to a letter; others stay."""
    a, b = match.span()
    return match[0].translate(SUBSTITUTES) if match.string[max(0, a - 1) : a].isalpha() or match.string[b : b + 1].isalpha() else match[0]


class Lexicon:
    """Weights of word beginnings, and how a text's weighted density becomes a score from 0 to 1."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS, slope: float = 1.0, centre: float = 0.0):
        self.weights, self.exceptions, self.slope, self.centre = weights, exceptions, slope, centre
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def density(self, text: str) -> float:
        """Weight of the longest match of each word, per word of the text; short texts count as ten words."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(" " + term, (len(term) + 1, weight))
            for phrase in self.exceptions:
                self._automaton.add_word(fold(phrase), (len(fold(phrase)), None))
            self._automaton.make_automaton()
        if not len(self._automaton):
            return 0.0
        folded, hits, hidden = fold(text), {}, []
        for end, (length, weight) in self._automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                hidden.append((start, end))
            else:
                hits[start] = end, weight  # matches come by their end, so the longest stays
        total = sum(w for a, (b, w) in hits.items() if not any(x <= a and b <= y for x, y in hidden))
        return total / max(10, folded.count(" ") - 1)

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * (math.log(self.density(text) + SMALLEST) - self.centre)))))


def count_terms(texts: DataFrame, longest: int) -> DataFrame:
    """(term, toxic_texts, toxic_n, clean_texts, clean_n) per term of ``texts(text, toxic)``: texts that have it, and occurrences.

    Terms are word beginnings of 4 to ``longest`` letters, and words of 3 letters with the space after them.
    """
    names = ["toxic_texts", "toxic_n", "clean_texts", "clean_n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[int]] = {}

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"term": [*found]} | {name: [n[k] for n in found.values()] for k, name in enumerate(names)})

        for batch in batches:
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                side = 0 if toxic else 2
                for word, times in Counter(_terms(text, longest)).items():
                    counts = found.setdefault(word, [0, 0, 0, 0])
                    counts[side] += 1
                    counts[side + 1] += times
                if len(found) > 100_000:
                    yield result()
                    found = {}
        if found:
            yield result()

    parts = texts.select("text", "toxic").mapInArrow(count, "term string, " + ", ".join(f"{name} long" for name in names))
    return parts.groupBy("term").agg(*[F.sum(name).alias(name) for name in names])


def _terms(text: str, longest: int) -> Iterator[str]:
    for word in fold(text).split():
        if len(word) == 3:
            yield word + " "
        for n in range(4, min(longest, len(word)) + 1):
            yield word[:n]


def evidence(toxic: int, clean: int, toxic_share: float) -> float:
    """Log-likelihood ratio of a term's split over toxic and clean texts, against the split of all texts."""
    total = toxic + clean
    return sum(n * math.log(n / (total * share)) for n, share in ((toxic, toxic_share), (clean, 1 - toxic_share)) if n and share)


def learn_lexicon(texts: DataFrame, longest: int = 12, least_texts: int = 3, least_evidence: float = 12.0, examples: int = 20_000) -> Lexicon:
    """A lexicon from ``texts(text, rating)``, rating above 0 for toxic; copies of a text count once.

    Word beginnings of 4 to ``longest`` letters and whole words of 3 enter if they are in ``least_texts`` toxic
    texts, over seven times as common there as elsewhere, and have ``least_evidence``. With few toxic texts, some
    harmless word is always in three of them and nowhere else; 12 is a chance of about 1 in 160,000. The scale of
    the score is fitted on at most ``examples`` texts of each kind, those with the smallest hash. Without toxic
    texts the lexicon is empty.
    """
    labelled = settled(texts.groupBy("text").agg((F.max("rating") > 0).alias("toxic")))
    toxic, clean = labelled.where("toxic"), labelled.where("not toxic")
    context, n_toxic, n_clean = texts.sparkSession.sparkContext, toxic.count(), clean.count()

    @F.arrow_udf("double")
    def support(toxic_texts: pa.Array, clean_texts: pa.Array) -> pa.Array:
        share = n_toxic / (n_toxic + n_clean)
        return pa.array([evidence(*row, share) for row in zip(toxic_texts.to_pylist(), clean_texts.to_pylist())], pa.float64())

    weight = F.log(F.col("toxic_n") + 0.5) - F.log(F.col("clean_n") * n_toxic / max(1, n_clean) + 0.5)
    terms = count_terms(labelled, longest).where(F.col("toxic_texts") >= least_texts).withColumn("weight", weight).where("weight > 2")
    if n_clean:
        terms = terms.where(support("toxic_texts", "clean_texts") >= least_evidence)
    weights = {row.term: row.weight for row in terms.select("term", "weight").collect()}
    lexicon = Lexicon(weights)
    density = _scores(context.broadcast(lexicon), "density")
    points = [
        [row.density for row in side.select(F.xxhash64("text").alias("hash"), density("text").alias("density")).orderBy("hash").limit(examples).collect()]
        for side in (toxic, clean)
    ]
    lexicon.slope, lexicon.centre = fit_scale(*points)
    return lexicon


def fit_scale(toxic: list[float], clean: list[float], ridge: float = 0.01) -> tuple[float, float]:
    """Slope and centre of a logistic curve over the logarithm of the density."""
    x = np.log(np.array([*toxic, *clean]) + SMALLEST)
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    if not toxic or not clean:
        return 1.0, 0.0
    rows, w = np.stack([x - x.mean(), np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -50, 50)))
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(2)
        w -= np.linalg.solve(bend, rows.T @ (p - y) + ridge * w)
    slope = max(float(w[0]), 1e-3)
    return slope, float(x.mean() - w[1] / slope)


def _scores(lexicon: Broadcast, measure: str = "score"):
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = getattr(lexicon.value, measure)
        for batch in batches:
            yield pa.array([of(text or "") for text in batch.to_pylist()], pa.float64())

    return scores


def score_texts(docs: DataFrame, lexicon: Lexicon, result: str, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``result``, its toxicity from 0 to 1. Null and empty texts get the score of no match."""
    return docs.withColumn(result, _scores(docs.sparkSession.sparkContext.broadcast(lexicon))(text_column))


def document_toxicity(spark: SparkSession, tables: str, threshold: float = 0.7, most_labels: int = 50_000) -> DataFrame:
    """Toxicity of every document by a lexicon learned from at most ``most_labels`` of the labelled ones.

    ``held_out`` marks the third whose labels are not used: crc32 of the id, as text, leaves 1 when divided by 3.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    ratings = read_table(spark, tables, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("rating"))
    scored = score_texts(docs, learn_lexicon(rated_texts(docs, ratings, most_labels)), "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
