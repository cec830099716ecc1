"""Secrets, personal data, toxicity, quality and archives on rows made up for the tests."""

import base64
import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from inundata.llm import graded_quality, personal_data, quality_rules, secret_scan, toxicity, web_archive

KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up, like every credential and address here


def test_fixed_secrets_and_their_places():
    text = f'é Token = "{KEY}" secret=abc password: hunter22 AKIA{"Z" * 16} AKIASHORT'
    spans = [(kind, text[a:b]) for a, b, kind, _ in secret_scan.fixed_spans(text)]
    assert spans == [("assign", f'Token = "{KEY}'), ("hex", KEY), ("assign", "password: hunter22"), ("access", "AKIA" + "Z" * 16)]
    assert secret_scan.mask_spans(text, [{"start": 2, "stop": 5}, {"start": 4, "stop": 9}], "*") == "é *" + text[9:]


def test_learned_format_finds_unlabelled_keys(spark):
    random.seed(6)
    key = lambda: "-".join("".join(random.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=5)) for _ in range(5))
    plain = lambda: "".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=20))
    rows = [(i, f"api_key={key()} and {plain()}") for i in range(300)]
    bare = key()
    rows += [(900, f"lost {bare} here"), (901, f"only {plain()} here"), (902, None), (903, "")]
    found = {r.doc_id: r.s for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), "s").collect()}
    assert [(s.kind, s.start, s.stop) for s in found[900]] == [("format", 5, 5 + len(bare))]
    assert all(found[i] == [] for i in (901, 902, 903)) and all(found[i][0].kind == "assign" for i in range(300))


def test_keys_are_masked_beyond_their_fixed_part():
    random.seed(11)
    part = lambda: "".join(random.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=8))
    key = lambda: "-".join(["".join(random.choices("0123456789abcdef", k=32)), part(), part()])
    formats = secret_scan.FormatScore([key() for _ in range(300)], ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=20)) for _ in range(300)])
    text = f"lost {key()} here"
    spans = secret_scan.all_spans(text, formats)
    assert [(s["kind"], s["start"], s["stop"]) for s in spans] == [("hex", 5, 37), ("format", 5, 55)]
    assert secret_scan.mask_spans(text, spans, "*") == "lost * here"


def test_formats_are_learned_to_their_end():
    automaton = secret_scan.FormatAutomaton(["7" * 50 + "-" + "x" * 9] * 100)
    assert automaton.likelihood("7" * 50 + "-" + "x" * 9) > automaton.likelihood("7" * 50 + "x" + "-" * 9) + 0.5
    assert len(secret_scan.FormatAutomaton(["7x" * 500_000, "-" * 1_000_000]).next) < 10


def test_personal_data_by_hand(spark):
    cases = {
        "write to a.b@c-d.org_x@y.z now": ["email:9:20", "email:20:26"],
        "é 10.0.0.256 and 10.0.0.255.9": ["ip:17:27"],
        "card 4111 1111-1111 1111, not 4111111111111112": ["card:5:24"],
        "+1 (609) 555-7932 or +12": ["phone:0:17"],
        "DE89370400440532013000 and DE88370400440532013000": ["iban:0:22"],
        "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": ["iban:0:27"], "GB82WEST12345698765432 AND": ["iban:0:22"],
        "é DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32 15 EUR": ["iban:2:29", "iban:30:57"], "DE88 3704 0044 0532 0130 00 BIC": [],
        "call 555-123-4567": ["local_phone:5:17"], "part 555-123-4567": [], "": [], None: [],
        "1 " * 20_000 + "1(" * 20_000 + "a" * 20_000: [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.stop}" for s in r.f] for r in personal_data.find_personal_data(docs, "f").collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_folding_and_exceptions():
    assert toxicity.fold("1D1OT, Іdiоt 2024 ｉdiot") == " idiot idiot idiot "
    lexicon = toxicity.Lexicon({"trash": 5.0})
    assert lexicon.density("you trash") == 0.5 and lexicon.density("the trash can") == 0 and lexicon.density("") == 0


def test_chance_finds_are_no_evidence():
    assert toxicity.evidence(4, 0, 1 / 8) < 12 < toxicity.evidence(7, 0, 1 / 8) and toxicity.evidence(5, 35, 1 / 8) == 0


def test_lexicon_on_held_out_texts(spark):
    random.seed(7)
    words = [f"w{chr(97 + i)}{chr(97 + j)}er" for i in range(20) for j in range(20)]
    say = lambda bad: " ".join(random.choices(words, k=60) + ["vermin"] * 2 * bad)
    rows = [(say(i % 5 == 0), int(i % 5 == 0)) for i in range(400)] + [("", 0)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, rating int"))
    assert "vermin" in lexicon.weights
    assert lexicon.score(say(True)) > 0.7 > 0.3 > lexicon.score(say(False))
    assert toxicity.learn_lexicon(spark.createDataFrame([], "text string, rating int")).score("vermin") < 0.7


def test_lexicon_learns_rare_and_short_words(spark):
    random.seed(12)
    words = [f"w{chr(97 + i)}{chr(97 + j)}er" for i in range(20) for j in range(20)]
    bad = [f"{chr(97 + i)}{chr(97 + j)}zzle" for i in range(10) for j in range(6)] + ["zog"]  # made-up abuse, each in under 2% of the toxic texts
    rows = [(" ".join(random.choices(words, k=30) + [bad[i // 5 % len(bad)]] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(5 * 10 * len(bad))]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, rating int"))
    assert all(lexicon.density(word) > 0 for word in bad) and lexicon.density("zogger") == 0
    assert not any(lexicon.density(word) for word in words)


def test_text_statistics_by_brute_force(spark):
    random.seed(8)
    pieces = ["a", "b", "the", "#", "é$", " ", " ", " ", "\n", "\t", "a b c", "\na b\n"]
    texts = ["".join(random.choices(pieces, k=random.randint(0, 200))) for _ in range(200)] + [None, "", " \n", "x y z " * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, verdict int")
    trusted = docs.where("doc_id < 50").select("doc_id")
    for row in quality_rules.judge(docs, trusted, "v").collect():
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\f")]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if count[w] > 1 for i in range(3)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (row.v.n_words, row.v.word_chars, row.v.n_symbols, row.v.n_dup_lines, row.v.n_repeat_words) == expected
        assert row.v.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_rules_keep_trusted_prose_and_drop_noise(spark):
    random.seed(9)
    vocabulary = [f"{a}{b}" for a in "bcdfg" for b in ("an", "en", "ion", "ought", "ild")]
    good = lambda: " ".join(random.choices(vocabulary, k=80))
    noise = lambda: " ".join(w + "%%&" for w in random.choices(vocabulary, k=80))
    rows = [(i, noise() if i % 4 == 0 else good()) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = quality_rules.judge(docs, docs.where("doc_id % 4 > 0 and doc_id < 200").select("doc_id"), "v").where("v.kept")
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4}


def test_every_trusted_document_counts(spark):
    docs = spark.range(210_000).selectExpr("id AS doc_id", "concat('w', id % 500) AS text")
    ratios = quality_rules.learn_ratios(docs, docs.select("doc_id")).first().ratios
    assert max(map(abs, ratios)) < 1e-9  # trusted text and corpus are the same


def test_grades_are_ordered_and_hold_on_new_texts():
    random.seed(10)
    levels = [["bad"], ["fair"], ["good"], ["great"]]
    say = lambda g: " ".join(random.choices([f"n{i}" for i in range(200)], k=30) + levels[g] * 3).encode()
    model = graded_quality.fit([say(i % 4) for i in range(800)], [i % 4 for i in range(800)])
    assert list(model.thresholds) == sorted(model.thresholds)
    right = sum(round(float(model.tails(say(i % 4)).sum())) == i % 4 for i in range(200))
    assert right > 180
    assert len(graded_quality.fit([], []).tails(b"")) == 1


def test_archive_round_trip_and_random_access(spark, table, fresh):
    pages = [(1, "u", "same"), (2, None, "same"), (3, "x\r\ny", None), (4, "u", ""), (5, "u", "é" * 3000), (6, "u", "a\r\n\r\nb"), (None, "u", "lone")]
    folder = table("pages", pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in web_archive.archived_pages(spark, folder).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 2, 3: 4}
    where = Path(fresh())
    where.mkdir()
    marked = web_archive.mark_revisits(spark.read.parquet(f"{folder}/pages.parquet")).coalesce(1)
    index = web_archive.write_archives(marked, str(where), frame_bytes=100)
    assert index.select("frame").distinct().count() > 1
    one = web_archive.read_records(index.where("frame = 1"), str(where)).collect()
    assert one and all(r.html == dict((i, h or "") for i, _, h in pages)[r.page_id] for r in one if r.record_type == "response")


def test_page_found_by_id_reads_one_frame(spark, fresh):
    pages = spark.createDataFrame([(i, f"u{i}", f"page {i} " * 50) for i in range(20)], "page_id long, url string, html string")
    where = Path(fresh())
    where.mkdir()
    index = web_archive.write_archives(web_archive.mark_revisits(pages).coalesce(1), str(where), frame_bytes=1000)
    wanted = index.where("page_id = 13").first()
    file = where / wanted.file
    sizes = web_archive.Bundle(str(file))._sizes
    start = sum(packed for packed, _ in sizes[: wanted.frame])
    end, data = start + sizes[wanted.frame][0], file.read_bytes()
    others = sum(packed for packed, _ in sizes)
    file.write_bytes(bytes(start) + data[start:end] + bytes(others - end) + data[others:])  # only the wanted frame is still readable
    found = web_archive.read_records(index.where("page_id = 13"), str(where)).collect()
    assert [(r.page_id, r.html) for r in found] == [(13, "page 13 " * 50)]


@pytest.mark.parametrize("job", [secret_scan.secrets_in_documents, personal_data.personal_data_in_documents, quality_rules.document_quality, toxicity.document_toxicity, graded_quality.document_grades])
def test_jobs_on_empty_tables(spark, table, job):
    table("documents", [], "doc_id long, text string")
    assert job(spark, table("labels", [], "doc_id long, quality int, toxic int")).count() == 0
