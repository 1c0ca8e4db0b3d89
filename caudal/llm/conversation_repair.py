"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty or has an optional system turn and then pairs
of a user and an assistant turn.  Rows are kept, given another role, deleted or
preceded by an inserted empty turn; each edit has a cost.  Every conversation
is streamed twice through one task in bounded memory: backwards, where each row
notes the best edit for every state that may precede it, and forwards, where
the noted edits are followed.  The notes take one byte a row and travel with the
rows, so Spark's sort spills them to disk when a conversation is very long.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's task functions by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = ("s", "u", "a")

# What came before: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The role that an added or renamed turn takes in each state, and the state after it.
NEEDED = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
# Edits in the order of their initials, which settles ties.
DELETE, INSERT, KEEP, RENAME = range(4)
EDITS = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, RENAME: 3}
TRUNCATED_COST = 3
# Cost of what must still be added after the last row, by state.
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

REPAIR_SCHEMA = (
    "conv_id long, place long, turn long, found_role string, fault string, edit string, role string, text string")
SUMMARY_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " repaired_sha256 string")


def after(state: int, initial: int) -> int | None:
    """State after a turn whose role has this initial (its place in ``INITIALS``), None where it can't stand."""
    if initial == 0:
        return SYSTEM if state == NOTHING else None
    wanted = initial + 1
    return wanted if wanted == NEEDED[state] else None


@lru_cache(maxsize=None)
def step_back(later: tuple[int, ...], initial: int, fault: int) -> tuple[tuple[int, ...], int]:
    """Costs from each state on, before a row, and the best edits packed in two bits a state.

    ``later`` holds the costs after the row; both lists are relative to their
    smallest value, so only a few of them exist.
    """
    extra = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
    options = []
    for state in range(4):
        choices = [(COSTS[DELETE] + later[state], DELETE)]
        if FAULTS[fault] not in ("blank", "duplicate"):
            kept = after(state, initial)
            if kept is not None:
                choices.append((extra + later[kept], KEEP))
            choices.append((COSTS[RENAME] + extra + later[NEEDED[state]], RENAME))
        options.append(min(choices))
    # Two added turns in a row lead back to the same needs, so one is enough to look at.
    best = [min(options[state], (COSTS[INSERT] + options[NEEDED[state]][0], INSERT)) for state in range(4)]
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), sum(edit << 2 * state for state, (_, edit) in enumerate(best))


def note_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the packed edits to rows that arrive from the last to the first of each conversation."""
    current, later = object(), AT_END
    for batch in batches:
        notes = []
        for conversation, initial, fault in zip(
                batch["conv_id"].to_pylist(), batch["initial"].to_pylist(), batch["fault"].to_pylist(), strict=True):
            if conversation != current:
                current, later = conversation, AT_END
            later, packed = step_back(later, initial, fault)
            notes.append(packed)
        yield batch.append_column("notes", pa.array(notes, pa.int32()))


def repair_batch(conversations: list, places: list, edits: list, roles: list, rows: list, batch: pa.RecordBatch):
    """One row for each edit; ``rows`` names its row of ``batch``, None for an added turn."""
    taken = pa.array(rows, pa.int64())
    found = {name: batch[name].take(taken) for name in ("turn", "role", "text", "fault")}
    faults = pa.array(FAULTS).take(found["fault"])
    role = pa.array([own if new is None else new for own, new in zip(found["role"].to_pylist(), roles, strict=True)], pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(conversations, pa.int64()), pa.array(places, pa.int64()), found["turn"], found["role"], faults,
         pa.array([EDITS[e] for e in edits], pa.string()), role, found["text"].fill_null("")],
        ["conv_id", "place", "turn", "found_role", "fault", "edit", "role", "text"])


def follow_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the noted edits to rows that arrive from the first to the last of each conversation."""
    current, state, place, last = object(), NOTHING, 0, None
    for batch in batches:
        out = ([], [], [], [], [])

        def add(edit: int, new: int | None, row: int | None) -> None:
            nonlocal place
            place += 1
            for column, value in zip(out, (current, place, edit, ROLE_NAMES.get(new), row), strict=True):
                column.append(value)

        def close() -> None:
            nonlocal state
            while state in (SYSTEM, USER):
                state = NEEDED[state]
                add(INSERT, state, None)

        rows = zip(batch["conv_id"].to_pylist(), batch["initial"].to_pylist(), batch["notes"].to_pylist(), strict=True)
        for row, (conversation, initial, notes) in enumerate(rows):
            if conversation != current:
                close()
                current, state, place = conversation, NOTHING, 0
            while (edit := notes >> 2 * state & 3) == INSERT:
                state = NEEDED[state]
                add(INSERT, state, None)
            if edit == KEEP:
                state = after(state, initial)
            elif edit == RENAME:
                state = NEEDED[state]
            add(edit, state if edit == RENAME else None, row)
        last = batch
        if out[0]:
            yield repair_batch(*out, batch)
    if last is not None and state in (SYSTEM, USER):
        out = ([], [], [], [], [])
        while state in (SYSTEM, USER):
            state, place = NEEDED[state], place + 1
            for column, value in zip(out, (current, place, INSERT, ROLE_NAMES[state], None), strict=True):
                column.append(value)
        yield repair_batch(*out, last)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair, in order.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  Returns a row for each row and each added turn: ``place`` in the
    order of edits, ``found_role`` and ``fault`` of the row, the ``edit`` (keep,
    rename, delete or insert, by initial), and ``role`` and ``text`` afterwards.
    Leaving out ``edit = 'D'`` gives the repaired conversation.

    Rows are ordered by turn, nulls first, then role and text.  Null roles and
    texts count as empty, null ids as one conversation.  Of repeated rows the
    first stays, the others are duplicates.  Among equally cheap repairs the one
    whose initials sort first is taken.  A conversation's rows leave in one
    partition and in order.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ending = F.right(F.btrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.array_position(F.array(*map(F.lit, INITIALS)), F.left("role", F.lit(1)))
    fault = F.when(ending == "", 1).when(F.col("copy") > 1, 2).when(~ending.isin(*SENTENCE_ENDS), 3).otherwise(0)
    judged = rows.withColumn("copy", F.row_number().over(same)).withColumns({
        "fault": fault, "initial": ((initial + 3) % 4).cast("int")})
    order = ["turn", "role", "text", "copy"]
    backwards = judged.sortWithinPartitions("conv_id", *[F.col(c).desc_nulls_last() for c in order])
    noted = backwards.mapInArrow(
        note_edits, "conv_id long, turn long, role string, text string, copy int, fault int, initial int, notes int")
    forwards = noted.sortWithinPartitions("conv_id", *[F.col(c).asc_nulls_first() for c in order])
    return forwards.mapInArrow(follow_edits, REPAIR_SCHEMA)


class Summary:
    """Counts and digest of one conversation, row by row."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.turns, self.last_turn, self.first_turn = 0, None, None
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal, self.cost, self.before = 0, 0, None
        self.audit: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, turn: int | None, found_role: str, fault: str, edit: str, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += COSTS[EDITS.index(edit)]
        if edit != "I":
            self.faults[fault] += 1
            initial = found_role[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.last_turn:
                self.turns, self.last_turn = self.turns + 1, turn
                self.first_turn = turn if self.first_turn is None else self.first_turn
        if edit != "D":
            self.cost += TRUNCATED_COST * (fault == "truncated")
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *[self.faults[name] for name in FAULTS[1:]], self.illegal, self.cost,
                "".join(self.audit), self.digest.hexdigest())


def summarise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SUMMARY_SCHEMA.split(", ")]
    kinds = [pa.string() if name in ("audit", "repaired_sha256") else pa.int64() for name in names]

    def packed(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*done, strict=True), kinds, strict=True)], names)

    summary = None
    for batch in batches:
        done = []
        fields = [batch[c].to_pylist() for c in ("conv_id", "turn", "found_role", "fault", "edit", "role", "text")]
        for conversation, *row in zip(*fields, strict=True):
            if summary is None or conversation != summary.conversation:
                if summary is not None:
                    done.append(summary.row())
                summary = Summary(conversation)
            summary.add(*row)
        if done:
            yield packed(done)
    if summary is not None:
        yield packed([summary.row()])


def summarise_repairs(repairs: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, whose rows it needs as they left.

    Counts the missing turn numbers (``gaps``), rows by fault and ``illegal``
    neighbours as found, and gives the ``cost``, the initials of all edits
    (``audit``) and a digest of the repaired turns.
    """
    return repairs.mapInArrow(summarise_batches, SUMMARY_SCHEMA)


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The summary for every id of ``ids``; one without rows has zeros and the digest of nothing."""
    found = summarise_repairs(repair_conversations(conversations)).withColumnRenamed("conv_id", "found_id")

    def filled(name: str) -> Column:
        empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}.get(name, 0)
        return F.coalesce(name, F.lit(empty)).alias(name)

    wanted = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return wanted.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *[filled(c) for c in found.columns if c != "found_id"])
