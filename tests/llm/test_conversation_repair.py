"""Conversation repair; all turns here are made up for the tests."""

import random
from functools import cache
from hashlib import sha256

import pytest

from inundata.llm.conversation_repair import DELETE, INSERT, KEEP, REROLE, Message, Repair, repair, summaries

SCHEMA = "conv_id long, turn long, role string, text string"
RULES = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(messages):
    """(cost, edits) by trying every edit at every message, with up to two insertions before each."""

    @cache
    def best(k, last, inserted):
        found = [(0, "")] if k == len(messages) and last in ("", "a") else []
        turn = "a" if last == "u" else "u"
        if inserted < 2:
            cost, edits = best(k, turn, inserted + 1)
            found.append((cost + 5, INSERT + edits))
        if k < len(messages):
            role, fault = messages[k]
            extra = 5 if fault == "truncated" else 0
            steps = [(DELETE, 2, last)]
            if fault in (None, "truncated"):
                steps.append((REROLE, 1 + extra, turn))
                if (last, role[:1]) in RULES:
                    steps.append((KEEP, extra, role[0]))
            for edit, cost, after in steps:
                rest, edits = best(k + 1, after, 0)
                found.append((cost + rest, edit + edits))
        return min(found, default=(10**6, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("block", [1, 2, 5, 64])
def test_cheapest_and_first_in_order(block):
    random.seed(block)
    for _ in range(300):
        roles = ["user", "assistant", "system", "", "tool"]
        messages = [(random.choices(roles, [9, 9, 3, 1, 1])[0], random.choices([None, "blank", "duplicate", "truncated"], [9, 1, 1, 2])[0]) for _ in range(random.randint(0, 14))]
        fixer = Repair(block)
        edits = [edit for k, (role, fault) in enumerate(messages) for edit in fixer.add(Message(k, role, "x", fault))]
        edits += fixer.finish()
        cost, audit = plain_repair(messages)
        assert "".join(edit[3] for edit in edits) == audit
        assert sum({"K": 0, "R": 1, "D": 2, "I": 5}[e[3]] + 5 * (e[2] == "truncated" and e[3] != "D") for e in edits) == cost
        kept = "".join(e[4][0] for e in edits if e[3] != "D")
        assert kept.removeprefix("s") == "ua" * (len(kept) // 2)
        assert [(e[0], e[1]) for e in edits if e[3] != "I"] == [(k, role) for k, (role, _) in enumerate(messages)]


def test_rows_with_faults(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", " \n"), (1, 5, "user", "Go!"), (1, 6, "user", "Fine. "),
        (2, None, "user", "cut"), (2, None, None, None),
        (3, 7, "assistant", "Alone."),
    ]
    found = {r.conv_id: r for r in summaries(repair(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", `TEXT2` int"))).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 0, 3, 5, "KKDDKR")
    assert one.repaired_sha256 == sha256(b"user:Hi.\nassistant:Yes?\nuser:Go!\nassistant:Fine. ").hexdigest()
    assert found[2][1:] == (0, 1, 0, 1, 1, 4, "DD", sha256().hexdigest())
    assert found[3][1:] == (0, 0, 0, 0, 0, 2, "D", sha256().hexdigest())


def test_long_conversation_and_no_conversation(spark):
    """A conversation of 20,001 turns, one of them from the wrong speaker, another one repeated from far before."""
    turns = [(9, k, "assistant" if k % 2 or k == 5000 else "user", f"Turn {k}.") for k in range(20_000)] + [(9, 20_000, "user", "Turn 0.")]
    found = summaries(repair(spark.createDataFrame(turns, SCHEMA))).first()
    assert (found.duplicate, found.cost, found.audit.count("K"), found.audit[5000]) == (1, 3, 19_999, "R")
    assert summaries(repair(spark.createDataFrame([], SCHEMA))).collect() == []
