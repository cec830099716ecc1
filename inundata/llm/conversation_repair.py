"""Repair of conversations whose turns are lost, repeated, cut off or given to the wrong speaker.

A sound conversation starts with the user, or with a system message before it, and then user and assistant
take turns; it ends with the assistant. Iterative-deepening A* finds the cheapest edits that lead there:
each search goes down the edits in ASCII order within a cost bound, and the bound grows until a path is
found. So of equally cheap repairs, the one whose edits come first in ASCII order is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a text that was cut off and stays.
TRUNCATED_COST = 5

#: Per state of a conversation, the state after a message whose role has the given initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
COMPLETE = {START, ASSISTANT}

EDITS = "conv_id {id}, turn long, old_role string, fault string, edit string, role string, text string"
SUMMARY = (
    "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class Message(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


def expected(state: int) -> str:
    return "assistant" if state == USER else "user"


def cheapest_edits(messages: list[Message], start: int, goals: set[int], limit: int | None = None) -> tuple[int, str] | None:
    """Least cost and edits that lead from one state to any of the goals; None if that costs more than ``limit``."""
    least = _least_costs(messages)
    failed: dict[tuple[int, int], int] = {}  # the largest budget that did not suffice from here
    path: list[str] = []

    def search(k: int, state: int, budget: int) -> bool:
        if k == len(messages) and state in goals:
            return True
        if budget < least[k] or budget <= failed.get((k, state), -1):
            return False
        for edit, cost, after in _moves(messages[k] if k < len(messages) else None, state):
            path.append(edit)
            if cost <= budget and search(k + (edit != INSERT), after, budget - cost):
                return True
            path.pop()
        failed[k, state] = budget
        return False

    if limit is None:
        limit = 2 * len(messages) + 10  # everything deleted, and a question and an answer put in
    for bound in range(least[0], limit + 1):
        if search(0, start, bound):
            return bound, "".join(path)
    return None


def _moves(message: Message | None, state: int) -> Iterator[tuple[str, int, int]]:
    """The possible edits in ASCII order, with their costs and the states after them."""
    turn_taken = NEXT[state][expected(state)[0]]
    if message:
        yield DELETE, COST[DELETE], state
    yield INSERT, COST[INSERT], turn_taken
    if message and message.fault in (None, "truncated"):
        extra = TRUNCATED_COST if message.fault else 0
        if (after := NEXT[state].get(message.role[:1])) is not None:
            yield KEEP, COST[KEEP] + extra, after
        yield REROLE, COST[REROLE] + extra, turn_taken


def _least_costs(messages: list[Message]) -> list[int]:
    """For each message, a cost that it and those after it need at least.

    A faulty message costs 2. Two neighbouring sound ones whose roles can't follow each other need one edit or
    more between them; each message counts in one such pair only.
    """
    least = [0]
    following = None  # the initial of the next sound message, unless a pair has used it
    for message in reversed(messages):
        cost = COST[DELETE] if message.fault else 0
        if not message.fault:
            if following is not None and message.role[:1] + following not in ("su", "ua", "au"):
                cost, following = 1, None
            else:
                following = message.role[:1]
        least.append(least[-1] + cost)
    return least[::-1]


class Repair:
    """Repairs one conversation message by message, in bounded memory.

    Messages are searched in blocks. For each state that a block can end in, the cheapest edits so far are kept;
    what all of them share is decided and given out. Any state can be left for any other by inserting at most
    two messages, so states that cost more than that above the cheapest are dropped.
    """

    def __init__(self, block: int = 64):
        self._block = block
        self._new: list[Message] = []
        self._undecided: list[Message] = []
        self._state = START  # after all decided edits
        self._paths = {START: (0, "")}

    def add(self, message: Message) -> Iterator[tuple]:
        if len(self._new) == self._block:
            yield from self._search([{USER}, {ASSISTANT}, {SYSTEM}, {START}])
        self._new.append(message)

    def finish(self) -> Iterator[tuple]:
        yield from self._search([COMPLETE])

    def _search(self, ends: list[set[int]]) -> Iterator[tuple]:
        found: dict[int, tuple[int, str]] = {}
        slack = 2 * COST[INSERT]
        for goals in ends:
            for start, (spent, edits) in self._paths.items():
                limit = min(cost for cost, _ in found.values()) + slack - spent if found else None
                if path := cheapest_edits(self._new, start, goals, limit):
                    goal = min(goals)
                    found[goal] = min(found.get(goal, (path[0] + spent, edits + path[1])), (path[0] + spent, edits + path[1]))
        cheapest = min(cost for cost, _ in found.values())
        self._paths = {state: path for state, path in found.items() if path[0] <= cheapest + slack}
        self._undecided += self._new
        self._new = []
        shared = commonprefix([edits for _, edits in self._paths.values()])
        yield from self._apply(shared)
        self._paths = {state: (cost - cheapest, edits[len(shared) :]) for state, (cost, edits) in self._paths.items()}

    def _apply(self, edits: str) -> Iterator[tuple]:
        """(turn, old_role, fault, edit, role, text) per edit."""
        done = 0
        for edit in edits:
            role = expected(self._state)
            if edit == INSERT:
                yield None, None, None, edit, role, ""
            else:
                message = self._undecided[done]
                done += 1
                if edit != REROLE:
                    role = message.role
                yield message.turn, message.role, message.fault, edit, role, message.text
            if edit != DELETE:
                self._state = NEXT[self._state][role[0]]
        del self._undecided[:done]


def repair(conversations: DataFrame, block: int = 64) -> DataFrame:
    """One row per edit of ``conversations(conv_id, turn, role, text)``, also for messages kept as they are.

    The columns are conv_id, turn, old_role, fault, edit (Keep, Rerole, Delete or Insert), role and text. The rows
    of a conversation come together and in order, so a following step can read them as a stream. A fault is "blank",
    "duplicate" (role and text came earlier) or "truncated" (no full stop, question or exclamation mark at the end).

    Null turns come first; messages of the same turn are ordered by role and text. Null roles and texts count as
    empty. Repeated rows are duplicates. Other columns are not read. A conversation may have any number of
    messages: first occurrences are found by aggregation and sorted in before the messages of their turn.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("key", F.sha1(F.concat_ws(":", F.length("role"), "role", "text")))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    firsts = rows.groupBy("conv_id", "key").agg(F.min(place).alias("first")).select(
        "conv_id", F.col("first.turn").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "key"
    )
    ordered = firsts.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), F.asc_nulls_first("role"), "text")
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(partial(_repaired, block=block), EDITS.format(id=id_type))


def _repaired(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation; each turn starts with the keys of messages that occur there first."""
    current, fixer = None, None
    turn, firsts = None, set()
    for batch in batches:
        out = []
        for conv_id, at, role, text, key in zip(*(column.to_pylist() for column in batch.columns)):
            if fixer is None or conv_id != current:
                out += [(current, *edit) for edit in fixer.finish()] if fixer else []
                current, fixer, turn, firsts = conv_id, Repair(block), at, set()
            if at != turn:
                turn, firsts = at, set()
            if role is None:
                firsts.add(key)
                continue
            fault = _fault(text, key in firsts)
            firsts.discard(key)
            out += [(conv_id, *edit) for edit in fixer.add(Message(at, role, text, fault))]
        yield _batch(out, EDITS, batch.schema.field(0).type)
        id_type = batch.schema.field(0).type
    if fixer:
        yield _batch([(current, *edit) for edit in fixer.finish()], EDITS, id_type)


def _fault(text: str, first: bool) -> str | None:
    bare = text.rstrip(WHITE_SPACE)
    if not bare:
        return "blank"
    if not first:
        return "duplicate"
    return None if bare[-1] in ".!?" else "truncated"


def _batch(rows: list[tuple], schema: str, id_type: pa.DataType) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    arrays = [pa.array(column, types.get(kind, id_type)) for column, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


class Summary:
    """Counts of faults, cost, edits and digest of one conversation, from its edits in order."""

    def __init__(self) -> None:
        self._turns: list[int] = []  # first, last
        self._distinct = 0
        self._faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self._illegal = self._cost = 0
        self._role: str | None = None
        self._audit: list[str] = []
        self._digest, self._empty = sha256(), True

    def add(self, turn: int | None, old_role: str | None, fault: str | None, edit: str, role: str, text: str) -> None:
        self._audit.append(edit)
        self._cost += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != DELETE:
            self._digest.update(("" if self._empty else "\n").encode() + f"{role}:{text}".encode())
            self._empty = False
        if edit == INSERT:
            return
        if turn is not None and self._turns[-1:] != [turn]:
            self._turns = [*self._turns[:1], turn]
            self._distinct += 1
        if fault:
            self._faults[fault] += 1
        if self._role is not None and self._role[:1] + old_role[:1] not in ("su", "ua", "au"):
            self._illegal += 1
        self._role = old_role

    def row(self) -> tuple:
        gaps = self._turns[-1] - self._turns[0] + 1 - self._distinct if self._turns else 0
        return gaps, *self._faults.values(), self._illegal, self._cost, "".join(self._audit), self._digest.hexdigest()


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of the result of ``repair``: faults, cost, edits and a digest of the repaired text.

    ``gaps`` counts turns missing between the first and the last, and ``illegal`` neighbours in the original order
    whose roles can't follow each other. ``edits`` must come straight from ``repair``, whose order it needs.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary, id_type = None, None, None
        for batch in batches:
            id_type = batch.schema.field(0).type
            out = []
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conv_id != current:
                    out += [(current, *summary.row())] if summary else []
                    current, summary = conv_id, Summary()
                summary.add(*edit)
            yield _batch(out, SUMMARY, id_type)
        if summary:
            yield _batch([(current, *summary.row())], SUMMARY, id_type)

    return edits.mapInArrow(summarise, SUMMARY.format(id=edits.schema["conv_id"].dataType.simpleString()))
