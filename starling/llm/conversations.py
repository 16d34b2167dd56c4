"""Repair the order of roles in chat conversations at the least cost.

A repaired conversation has an optional system message and then pairs of a user's
and an assistant's message, or no message at all. Every message is kept (``K``),
given another role (``R``) or deleted (``D``), and empty messages may be inserted
(``I``) anywhere. Of all cheapest repairs the one whose edits come first in the
alphabet is taken, so that reruns agree.

The search reads each conversation as a stream. It keeps one survivor for every
state that the repaired part may be in: its cost, and its edits as a path in a tree
of steps. A step that no survivor builds on any more is dropped, and once all
survivors share their first steps, these are final and leave memory. Ties are told
apart by all edits not final yet: survivors are ranked by them after every message.

Defined cases: a null or white text is blank; a null role never fits; rows with a
null ``conv_id`` form one conversation; rows of one turn (nulls first) are taken by
role, then text. An empty table gives an empty one. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import ship_package

#: What edits cost. A message that ends in the middle of a sentence costs CUT more unless it is deleted.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT = 5

#: States of the repaired part, and what may follow each by the first letter of its role.
NOTHING, SYSTEM, USER, ANSWERED = range(4)
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ANSWERED}, ANSWERED: {"u": USER}}
ROLE = {USER: "user", ANSWERED: "assistant"}
#: The state after a message of a new role, which the state before it determines.
RENEWED = {NOTHING: USER, SYSTEM: USER, USER: ANSWERED, ANSWERED: USER}

WHITE = " \t\n\v\f\r"
EDITS = "step long, edit string, cost long, turn {turn}, role string, text string, old_role string, fault string"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Step:
    """Edits up to and with one message; ``heirs`` are the steps that refer to it."""

    __slots__ = ("before", "heirs", "edits", "message")

    def __init__(self, before: Step | None, edits: str, message: tuple | None):
        self.before, self.heirs, self.edits, self.message = before, [], edits, message


@cache
def moves(role: str, fault: str | None) -> list[list[tuple[int, int, str]]]:
    """Per state, the cheapest edits to every state: (state after, cost, edits).
    ``role`` is s, u, a or empty for any other first letter."""
    found = []
    for state in FOLLOWS:
        best, at = {}, state
        for inserted in range(3):
            ways = [("D", at, COSTS["D"])]
            if fault not in ("blank", "duplicate"):
                extra = CUT if fault == "truncated" else 0
                ways.append(("R", RENEWED[at], COSTS["R"] + extra))
                if role in FOLLOWS[at]:
                    ways.append(("K", FOLLOWS[at][role], COSTS["K"] + extra))
            for letter, to, cost in ways:
                way = (cost + inserted * COSTS["I"], "I" * inserted + letter)
                best[to] = min(best.get(to, way), way)
            at = RENEWED[at]
        found.append([(to, *way) for to, way in best.items()])
    return found


def cheapest_edits(messages: Iterable[tuple]) -> Iterator[tuple]:
    """Edits of one conversation in order: (edit, message or None, new role).

    A message is (role, fault, ...). Edits are given out as soon as no later
    message can change them.
    """
    root = Step(None, "", None)
    state = NOTHING
    survivors = {NOTHING: (0, 0, root)}  # cost, rank of all edits so far, last step

    def given(step: Step) -> Iterator[tuple]:
        nonlocal state
        for edit in step.edits:
            if edit == "D":
                yield edit, step.message, None
                continue
            kept = edit == "K"
            state = FOLLOWS[state][step.message[0][0]] if kept else RENEWED[state]
            yield edit, None if edit == "I" else step.message, step.message[0] if kept else ROLE[state]

    for message in messages:
        first = (message[0] or "")[:1]
        step_moves = moves(first if first in ("s", "u", "a") else "", message[1])
        best: dict[int, tuple] = {}
        for at, (cost, rank, last) in survivors.items():
            for to, more, edits in step_moves[at]:
                way = (cost + more, rank, edits)
                if to not in best or way < best[to][0]:
                    best[to] = way, last
        if ANSWERED in best:  # whatever follows the first two states can follow this one, but for a system message
            least = best[ANSWERED][0][0]
            for early, spare in ((NOTHING, COSTS["D"]), (SYSTEM, 0)):
                if early in best and best[early][0][0] > least + spare:
                    del best[early]
        old, survivors = survivors, {}
        for rank, to in enumerate(sorted(best, key=lambda to: best[to][0][1:])):
            (cost, _, edits), last = best[to]
            step = Step(last, edits, message)
            last.heirs.append(step)
            survivors[to] = cost, rank, step
        for _, _, step in old.values():
            while not step.heirs and step.before:
                step.before.heirs.remove(step)
                step = step.before
        while len(root.heirs) == 1:
            root = root.heirs[0]
            root.before = None
            yield from given(root)

    ends = []
    for at, (cost, rank, last) in survivors.items():
        for inserted in range(3):
            if at in (NOTHING, ANSWERED):
                ends.append((cost + inserted * COSTS["I"], rank, "I" * inserted, last))
            at = RENEWED[at]
    *_, edits, last = min(ends, key=itemgetter(0, 1, 2))
    path = [Step(last, edits, None)]
    while path[-1].before and path[-1].before is not root:
        path.append(path[-1].before)
    for step in reversed(path):
        yield from given(step)


def _by_conversation(fold: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema):
    """A function over Arrow batches that applies ``fold`` to the rows of each
    conversation, which follow each other, and passes on what it gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        ready, size = [], 0
        for conv_id, own in groupby(rows, key=itemgetter(0)):
            for result in fold(own):
                ready.append((conv_id, *result))
                size += 100 + sum(len(value) for value in result if isinstance(value, str))
                if size > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)
                    ready, size = [], 0
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)

    return run


def _apply(df: DataFrame, fold: Callable, columns: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ship_package(df.sparkSession)
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(columns).fields])
    return df.mapInArrow(_by_conversation(fold, to_arrow_schema(schema)), schema)


def with_faults(conversations: DataFrame) -> DataFrame:
    """Messages with their first ``fault``: blank, duplicate (an earlier message
    of the conversation has the same role and text), truncated (no ``.``, ``!``
    or ``?`` at the end) or null. Conversations lie whole and in order in their partitions."""
    rows = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return (
        rows.withColumn("copy", copy)
        .withColumn("fault", fault)
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
        .select("conv_id", "turn", "role", "text", "fault")
    )


def repair(conversations: DataFrame) -> DataFrame:
    """The edits that repair ``conversations`` (``conv_id``, ``turn``, ``role``,
    ``text``), one row each, numbered by ``step`` from 0 in every conversation.

    ``role`` is the new one, null for a deleted message; ``text`` is empty for an
    inserted one. The rows without ``edit`` D are the repaired conversations.
    """

    def edits(rows: Iterator[tuple]) -> Iterator[tuple]:
        messages = ((role, fault, turn, text) for _, turn, role, text, fault in rows)
        for step, (edit, message, role) in enumerate(cheapest_edits(messages)):
            old, fault, turn, text = message or (None, None, None, "")
            yield step, edit, COSTS[edit] + CUT * (fault == "truncated" and edit != "D"), turn, role, text, old, fault

    turn = conversations.schema["turn"].dataType.simpleString()
    return _apply(with_faults(conversations), edits, EDITS.format(turn=turn))


def summarize(edits: DataFrame) -> DataFrame:
    """One row per conversation of the edits that :func:`repair` returns: gaps in
    its turns, its faults, neighbours whose roles cannot follow each other, the cost,
    all edits as letters, and a digest of the repaired messages.

    Takes the rows in the order that :func:`repair` gives them; stored ones have to
    be dealt by ``conv_id`` and sorted by ``conv_id`` and ``step`` first.
    """

    def summary(rows: Iterator[tuple]) -> Iterator[tuple]:
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        digest, joint, letters, total, illegal = hashlib.sha256(), "", [], 0, 0
        low = turn_before = role_before = None
        turns = 0
        for _, _, edit, cost, turn, role, text, old, fault in rows:
            letters.append(edit)
            total += cost
            if edit != "D":
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            if edit == "I":
                continue
            if fault:
                faults[fault] += 1
            if turn is not None and turn != turn_before:
                low, turn_before, turns = turn if low is None else low, turn, turns + 1
            first = (old or "")[:1]
            illegal += role_before is not None and role_before + first not in ("su", "ua", "au")
            role_before = first
        gaps = turn_before - low + 1 - turns if turns else 0
        yield gaps, *faults.values(), illegal, total, "".join(letters), digest.hexdigest()

    return _apply(edits, summary, REPORT)


def structure_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """:func:`summarize` for every conversation named in ``conv_ids``; one
    without messages has zeros, no edits and the digest of an empty text."""
    found = summarize(repair(conversations)).withColumnRenamed("conv_id", "own_id")
    named = conv_ids.select("conv_id").distinct()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return named.join(found, F.col("conv_id").eqNullSafe(F.col("own_id")), "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
