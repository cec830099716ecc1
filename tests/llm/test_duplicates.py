"""Near duplicates and benchmark passages against brute force."""

import random
import re

import numpy as np
import xxhash

from inundata.llm import decontamination, simhash
from inundata.llm.components import connected_components, with_least


def brute_components(ids, prints, near):
    group = {i: i for i in ids}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and near(prints[a], prints[b]):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (300, 301), (301, 300)]
    random.seed(1)
    random.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {300: 300, 301: 300}


def test_least_value_of_a_key_that_holds_most_rows(spark):
    rows = [(1, k, (k * 37) % 1000 + 5) for k in range(1000)] + [(2, 7, 3), (2, 7, 3), (3, 0, None)]
    found = with_least(spark.createDataFrame(rows, "k int, item int, v int"), "k", "v", deal_by="item").collect()
    assert sorted((r.k, r.item, r.v or 0, r.least) for r in found) == sorted((k, i, v or 0, {1: 5, 2: 3, 3: None}[k]) for k, i, v in rows)


def test_groups_by_brute_force(spark):
    random.seed(8)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        text = random.choices(words, k=random.choice([3, 60, 400]))
        for _ in range(8):
            rows.append((len(rows), " ".join(text)))
            text = text if random.random() < 0.4 else [*text, random.choice(words)]
    rows += [(len(rows) + k, text) for k, text in enumerate([None, "", " \n", rows[0][1]] + [rows[20][1]] * 200)]
    prints = {i: simhash.fingerprint((text or "").encode()) for i, text in rows}
    expected = brute_components([i for i, _ in rows], prints, lambda a, b: (a ^ b).bit_count() <= 4)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == [(i, f"{prints[i]:016x}", expected[i]) for i, _ in rows]


def test_fingerprint_by_definition():
    def plain(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ["", " \n", "One", "a b c", "É ÉA b c d e f", "x y z w " * 50, "a b c d e"]:
        assert simhash.fingerprint(text.encode()) == plain(text)


def test_links_connect_exactly_the_near_prints(spark):
    random.seed(4)
    prints = [0, 2**64 - 1]
    for _ in range(30):
        seed = random.getrandbits(64)
        for _ in range(12):
            prints.append(seed)
            for bit in random.sample(range(64), random.randint(1, 5)):
                seed ^= 1 << bit
    prints = sorted({int(np.array(p, np.uint64).view(np.int64)) for p in prints})
    rows = spark.createDataFrame([(p,) for p in prints], "fp long")
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    expected = brute_components(prints, {p: p for p in prints}, near)
    for group_rows in (16_384, 8):  # the small value splits shared blocks into groups
        found = {r.node: r.component for r in connected_components(simhash.near_links(rows, 4, group_rows)).collect()}
        assert {p: found.get(p, p) for p in prints} == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, 1), (3, text, 2), (9, text + " more", 3), (4, "something else entirely here", 4), (7, None, 5), (8, "", 6), (None, text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = simhash.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    say = lambda name: " ".join(f"{name}{i}" for i in range(300))
    rows = [(1, say("a"))] * 3 + [(2, say("a"))] + [(None, say("b"))] * 3 + [(5, say("c")), (4, say("d")), (5, say("d"))]
    kept = simhash.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", 1), ("b", None), ("c", 5), ("d", 4)]


def test_benchmark_windows_by_brute_force(spark, table):
    random.seed(5)
    words = ["a", "B", "c", "é", "d1"]
    say = lambda n: " ".join(random.choices(words, k=n))
    items = [(i, say(random.choice([0, 1, 2, 5, 12, 14]))) for i in range(12)] + [(3, "Zulu yankee xray"), (None, "quebec romeo"), (50, None)]
    docs = [(i, say(random.randint(0, 60)), 0) for i in range(60)] + [(90, None, 0), (91, "say ZULU-yankee, xray! quebec romeo", 0)]
    table("documents", docs, "doc_id long, text string, items int")
    folder = table("benchmark", items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = {r.doc_id: r for r in decontamination.contamination(spark, folder).collect()}
    for doc_id, text, _ in docs:
        own, hit, names = split(text), set(), set()
        for item, item_text in items:
            item_words = split(item_text)
            n = min(10, len(item_words))
            for k in range(len(item_words) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == item_words[k : k + n]:
                        hit.update(range(at, at + n))
                        names |= {str(item)} if item is not None else set()
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(own), len(hit), len(names), bool(hit))
    small_parts = decontamination.benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), "hits", part_bytes=40)
    assert {r.doc_id for r in small_parts.where("size(hits.spans) > 0").collect()} == {d for d, r in found.items() if r.contaminated}
