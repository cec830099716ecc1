"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.llm.storage import read_table

#: Kinds of the fixed patterns, which need no context, in the order of results.
FIXED = ("email", "ip", "card", "phone")

# Patterns by kind. Possessive repeats and looks behind keep the time linear on long runs without changing what
# matches. ``hint`` is a necessary sign of a match that is cheap to look for in the whole text. Of an account number
# only the first four characters are matched, and group 1 looks ahead, as capitals and digits behind it may not belong to it.
EMAIL_CHARS = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": {"hint": "@", "pattern": rf"(?:(?<![{EMAIL_CHARS}])|\G)[{EMAIL_CHARS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"},
    "ip": {"hint": r"[0-9]\.[0-9]", "pattern": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"},
    "card": {"hint": r"[0-9]{2}|[0-9][ -][0-9]", "pattern": r"[0-9](?:[ -]?[0-9])++"},
    "phone": {"hint": r"\+[0-9]", "pattern": r"\+[0-9][ ().0-9-]+[0-9]"},
    "iban": {"hint": r"[A-Z]{2}[0-9]{2}", "pattern": r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9]))[A-Z]{2}[0-9]{2}"},
    "local_phone": {"hint": r"[0-9]{3}[ -][0-9]", "pattern": r"(?<![+0-9A-Za-z().-])\(?0?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9A-Za-z-])"},
}

# Characters of an account number by country. Those of other countries may have any length.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}

# Score without context, and lower-case words that raise or lower it when they stand shortly before the span.
SCORES = {"email": 0.95, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT = {
    "email": "mail|contact|write", "ip": "ip|address|host|server|login", "card": "card|visa|mastercard|credit|payment|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|móvil", "iban": "iban|account|bank|konto|compte|cuenta", "local_phone": "phone|tel|call|mobile|fax|telefon|móvil",
}
COUNTER_CONTEXT = "version|isbn|order|invoice|serial|chapter|section"
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Remainder of an account number by 97: the first four characters go last, and A-Z count 10 to 35."""
    code = F.translate(match, " ", "")
    characters = F.split(F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4))), "")
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(characters, F.lit(0), lambda rest, c: F.when(value(c) > 9, rest * 100 + value(c)).otherwise(rest * 10 + value(c)) % 97)


def _account(run: Column) -> Column:
    """The account number at the start of a run of groups, or null: the longest that ends with a group and is confirmed."""
    groups = F.split(run, " ")
    starts = F.transform(F.sequence(F.lit(1), F.size(groups)), lambda n: F.array_join(F.slice(groups, 1, n), " "))
    fixed = F.create_map(*[F.lit(x) for n, countries in ACCOUNT_LENGTHS.items() for country in countries.split() for x in (country, n)])
    length = lambda start: F.length(F.translate(start, " ", ""))
    right_length = lambda start: F.coalesce(length(start) == F.element_at(fixed, F.substr(run, F.lit(1), F.lit(2))), length(start) >= 15)
    return F.try_element_at(F.filter(starts, lambda start: right_length(start) & (_mod_97(start) == 1)), F.lit(-1))


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed matches of a kind as (kind, start, stop, score); positions count code points.

    The stretches between matches and the matches themselves have the text's length, so their running
    sum gives every position.
    """
    pattern = PATTERNS[kind]["pattern"]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(int(kind == "iban")))
    if kind == "iban":
        matches = F.transform(matches, _account)
    between = F.transform(F.split(text, pattern, -1), lambda part: F.struct(F.length(part).alias("n"), F.right(part, F.lit(CONTEXT_CHARS)).alias("before")))
    parts = F.zip_with(between, matches, lambda gap, match: F.struct(gap.n.alias("gap"), gap.before.alias("before"), match.alias("match")))
    kind_type = "array<struct<kind: string, start: long, stop: long, score: double>>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(kind_type).alias("spans"))

    def add(done: Column, part: Column) -> Column:
        first = done["at"] + part.gap
        stop = first + F.coalesce(F.length(part.match), F.lit(0))
        lower = F.lower(part.before)
        score = F.lit(SCORES[kind]) + F.when(lower.rlike(rf"\b(?:{CONTEXT[kind]})"), 0.25).otherwise(0.0) - F.when(lower.rlike(rf"\b(?:{COUNTER_CONTEXT})\b"), 0.25).otherwise(0.0)
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), stop.alias("stop"), F.round(F.least(score, F.lit(1.0)), 2).alias("score"))
        good = part.match.isNotNull() & _confirmed(kind, part.match)
        if kind not in FIXED:
            good = good & (score >= LEAST_SCORE)
        if kind == "iban":
            good = good & (first >= F.coalesce(F.try_element_at(done.spans, F.lit(-1)).stop, F.lit(0)))
        return F.struct((first + 4 if kind == "iban" else stop).alias("at"), F.when(good, F.concat(done.spans, F.array(span))).otherwise(done.spans).alias("spans"))

    found = F.aggregate(parts, start, add, lambda done: done.spans)
    return F.when(text.rlike(PATTERNS[kind]["hint"]), found).otherwise(F.array().cast(kind_type))


def find_personal_data(docs: DataFrame, result: str, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``result``: spans (kind, start, stop, score) by kind, then start.

    E-mail addresses, IP addresses, card numbers (Luhn) and international phone numbers are always
    reported, with a score that nearby words adjust. Account numbers (mod 97) and local phone numbers are
    reported if their score reaches 0.5; a local phone number needs a word such as "call" before it. Null
    and empty texts have no spans. All rows and columns are kept.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.withColumn(result, F.concat(*[_spans(text, kind) for kind in PATTERNS]))


def personal_data_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, tables, "documents").select("doc_id", "text"), "found").select("doc_id", "found")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("found", lambda s: s.kind.isin(*FIXED))
    return found.select(
        "doc_id", *map(count, FIXED), F.sha2(places(fixed), 256).alias("base_sha256"), places(F.col("found")).alias("spans"), F.transform("found", lambda s: s.score).alias("scores")
    )
