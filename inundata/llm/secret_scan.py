"""Secrets in texts: fixed patterns, and the formats of credentials learned from those they find.

The values that stand behind a label such as ``token =`` or a known prefix are examples of credentials.
Their character classes form a prefix tree. States that behave alike within a statistical bound are merged,
which gives a probabilistic automaton of the formats in use. Every long run of key characters is then
scored by how much likelier the automaton makes it than the words of the corpus do.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.llm.storage import read_table, settled

# Kind, pattern, and the least length of its last group (or of the whole match).
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "format")

# Character classes of the automaton's alphabet: digit, hexadecimal and other letters in either case, sign.
CLASSES = str.maketrans({
    **dict.fromkeys("0123456789", "d"), **dict.fromkeys("abcdef", "h"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "l"),
    **dict.fromkeys("ABCDEF", "H"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "L"), **dict.fromkeys("+/_=-.", "s"),
})
END = "$"


def fixed_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each match of the fixed patterns, by start and then kind."""
    labelled = ASSIGN.finditer(text) if "=" in text or ":" in text else ()
    spans = [(m.start(), m.end(), "assign", m[2]) for m in labelled if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), "access", m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), "hex", m[0]) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


class FormatAutomaton:
    """Probabilistic automaton over character classes, inferred by merging states of a prefix tree."""

    def __init__(self, values: list[str], confidence: float = 0.05):
        """Two states are compatible if, for each next class, their shares differ by less than a Hoeffding
        bound of the given confidence, and so do the states behind."""
        self.counts: list[Counter] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        # Where a single value goes on, the value and the place: no states are made for it, so long values take little memory.
        self._rest: dict[int, tuple[str, int]] = {}
        self._bound = math.sqrt(0.5 * math.log(2 / confidence))
        for value in values:
            self._add(0, value.translate(CLASSES) + END, 0)
        self._merge_states()
        self.scores = [{c: math.log((n[c] + 0.1) / (sum(n.values()) + 0.7)) for c in "dhlHLs" + END} for n in self.counts]

    def _add(self, state: int, value: str, at: int) -> None:
        """Counts a value from a place on, up to the first state that no other value has reached."""
        while True:
            self._open(state)
            c = value[at]
            self.counts[state][c] += 1
            at += 1
            if c == END:
                return
            if c not in self.next[state]:
                self.next[state][c] = self._new_state(value, at)
                return
            state = self.next[state][c]

    def _new_state(self, value: str, at: int) -> int:
        self.counts.append(Counter())
        self.next.append({})
        self._rest[len(self.next) - 1] = value, at
        return len(self.next) - 1

    def _open(self, state: int) -> None:
        """Counts the next character of a single value, so that another can join it."""
        if state in self._rest:
            value, at = self._rest.pop(state)
            self.counts[state][value[at]] += 1
            if value[at] != END:
                self.next[state][value[at]] = self._new_state(value, at + 1)

    def _merge_states(self) -> None:
        """From the root on, each state next to a settled one joins the first settled state like it, or is settled."""
        settled_states = [0]
        while found := next(((p, c) for p in settled_states for c, to in self.next[p].items() if to not in settled_states), None):
            parent, c = found
            state = self.next[parent][c]
            like = next((old for old in settled_states if self._alike(old, state)), None)
            if like is None:
                settled_states.append(state)
            else:
                self.next[parent][c] = like
                self._fold(like, state)
        order = {old: new for new, old in enumerate(settled_states)}
        self.next = [{c: order[to] for c, to in self.next[old].items()} for old in settled_states]
        self.counts = [self.counts[old] for old in settled_states]

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            m, n = sum(self.counts[a].values()), sum(self.counts[b].values())
            if not m or not n:
                continue
            bound = self._bound * (1 / math.sqrt(m) + 1 / math.sqrt(n))
            if any(abs(self.counts[a][c] / m - self.counts[b][c] / n) > bound for c in self.counts[a] | self.counts[b]):
                return False
            pairs += [(self.next[a][c], to) for c, to in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds a state and the tree below it to another state."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            if state in self._rest:
                self._add(into, *self._rest.pop(state))
                continue
            self._open(into)
            self.counts[into].update(self.counts[state])
            for c, to in self.next[state].items():
                if c in self.next[into]:
                    pairs.append((self.next[into][c], to))
                else:
                    self.next[into][c] = to

    def likelihood(self, value: str) -> float:
        """Mean log-likelihood per character; what the automaton has not seen continues from its start."""
        state, total = 0, 0.0
        for c in value.translate(CLASSES):
            total += self.scores[state].get(c, -5.0)
            state = self.next[state].get(c, 0)
        return total / max(1, len(value))


class FormatScore:
    """How well a run of characters fits the credentials seen, and whether that makes it one."""

    def __init__(self, credentials: list[str], others: list[str], least_share: float = 0.01):
        self._credential, self._other = FormatAutomaton(credentials), FormatAutomaton(others)
        known = sorted(map(self._credential.likelihood, credentials))
        self._least = known[int(least_share * len(known))] if known else math.inf

    def of(self, value: str) -> float:
        """Log-likelihood ratio per character, credential against other run."""
        return self._credential.likelihood(value) - self._other.likelihood(value)

    def accepts(self, value: str) -> bool:
        """Likelier a credential than not, and no less typical than all but the oddest known ones."""
        return self._credential.likelihood(value) >= self._least and self.of(value) > 0


def _runs(text: str, spans: list[tuple[int, int, str, str]]) -> list[re.Match]:
    """Long runs of key characters that no span overlaps."""
    return [m for m in CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, b, *_ in spans)]


def learn_formats(docs: DataFrame, text_column: str = "text", examples: int = 4_000) -> FormatScore:
    """Learns from at most ``examples`` distinct credentials, and as many other runs, of all texts.

    Beyond that number, those with the smallest hash are taken, so the choice depends neither on order
    nor on how often a value is copied.
    """

    @F.arrow_udf("array<struct<secret: boolean, value: string>>")
    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("secret", pa.bool_()), ("value", pa.string())]))
        for batch in batches:
            found = []
            for text in batch.to_pylist():
                spans = fixed_spans(text or "")
                known = {(True, value) for *_, value in spans} | {(False, m[0]) for m in _runs(text or "", spans)}
                found.append([{"secret": secret, "value": value} for secret, value in known])
            yield pa.array(found, kind)

    seen = settled(docs.select(F.explode(values(text_column)).alias("v")).select("v.secret", "v.value").distinct())
    chosen = [seen.where(side).orderBy(F.xxhash64("value"), "value").limit(examples).collect() for side in (F.col("secret"), ~F.col("secret"))]
    return FormatScore(*[[row.value for row in rows] for rows in chosen])


def all_spans(text: str, formats: FormatScore) -> list[dict]:
    """Every secret of a text by start, with its kind and format score; positions count code points.

    Runs that overlap a fixed match are scored too, since a key may go on where the fixed pattern ends.
    """
    fixed = fixed_spans(text)
    learned = [(m.start(), m.end(), "format", m[0]) for m in CANDIDATE.finditer(text) if formats.accepts(m[0])]
    return [{"kind": kind, "start": a, "stop": b, "score": formats.of(value)} for a, b, kind, value in sorted(fixed + learned, key=lambda s: (s[0], KINDS.index(s[2])))]


def _secrets(formats: Broadcast):
    @F.arrow_udf("array<struct<kind: string, start: long, stop: long, score: double>>")
    def secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            yield pa.array([all_spans(text or "", formats.value) for text in batch.to_pylist()], kind)

    return secrets


def _masked(formats: Broadcast, mask: str):
    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if text is None else mask_spans(text, all_spans(text, formats.value), mask) for text in batch.to_pylist()], pa.string())

    return masked


def mask_spans(text: str, spans: list[dict], mask: str) -> str:
    """The text with each stretch of overlapping or touching spans replaced by the mask."""
    parts, done = [], -1
    for span in spans:
        if span["start"] > done:
            parts += [text[max(done, 0) : span["start"]], mask]
        done = max(done, span["stop"])
    return "".join([*parts, text[max(done, 0) :]])


def find_secrets(docs: DataFrame, result: str, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``result``: the text's secrets as (kind, start, stop, score), by start.

    Kinds are ``assign``, ``access`` and ``hex`` for the fixed patterns and ``format`` for runs that fit the
    formats learned from these texts. All rows and columns are kept. Null and empty texts have no secrets, and
    without any fixed match nothing is learned and no ``format`` span is made.
    """
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, text_column))
    return docs.withColumn(result, _secrets(formats)(text_column))


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, places and format scores of the secrets in every document."""
    found = find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"), "found").select("doc_id", "found")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("found", lambda s: s.kind != "format")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(places(fixed), 256).alias("base_sha256"), places(F.col("found")).alias("spans"),
        count("format"), F.transform("found", lambda s: s.score).alias("scores"),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with every secret in their texts replaced by ``[secret]`` and their length counted anew."""
    formats = spark.sparkContext.broadcast(learn_formats(docs))
    return docs.withColumn("text", _masked(formats, "[secret]")("text")).withColumn("n_chars", F.length("text").cast("long"))
