"""Repair of the structure of conversations, by the cheapest edits.

A whole conversation has an optional system turn, then pairs of a user's and an
assistant's turn.  Turns can be kept, given the other role, deleted, or inserted without
text, each at a cost; blank and repeated turns have to go.  Dynamic programming over the
turns in order finds the cheapest edits.

Spark sorts the turns of each conversation into one stream.  Carried from turn to turn,
across Arrow batches, is the best way to each of four states.  Turns wait for the end of
their conversation with one byte per state that points back.  Those of a long conversation
wait in a scratch file of the task, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
#: Costs of edits, and of leaving a turn that breaks off in the middle of a sentence.
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns, or characters of their texts, after which waiting turns go to the scratch file.
WAITING_TURNS, WAITING_CHARS = 10_000, 8_000_000

#: States: nothing yet; after a system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a kept turn leads to, by its role's initial, and the role that may be put in.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
PUT_IN = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
#: Turns missing at the end.
OPEN = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: Edits of a turn in alphabetical order.  An inserted turn before a deleted one could as
#: well follow it, and two in a row could come at the end.
STEPS = ("D", "IK", "IR", "K", "R")
NEVER = 1 << 60

REPAIRED = "conv_id long, place long, turn long, role string, text string, edit string, fault string, old_role string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
EDITS = {"K": "keep", "R": "relabel", "D": "delete", "I": "insert"}


def _ways(initial: str, must_go: bool, truncated: bool) -> list[list[tuple[int, int, int]]]:
    """For each state after a turn, the ways there: state before, cost and step."""
    ways = [[] for _ in range(4)]
    for before in range(4):
        ways[before].append((before, DELETE, 0))
        for number, step in enumerate(STEPS[1:] if not must_go else (), 1):
            state, cost = (PUT_IN[before][0], INSERT) if step[0] == "I" else (before, 0)
            cost += TRUNCATED * truncated
            if step[-1] == "R":
                ways[PUT_IN[state][0]].append((before, cost + RELABEL, number))
            elif (state, initial) in KEPT:
                ways[KEPT[state, initial]].append((before, cost, number))
    return ways


WAYS = {(i, m, t): _ways(i, m, t) for i in ("s", "u", "a", "") for m in (False, True) for t in (False, True)}


class Conversation:
    """The turns of one conversation, taken in order, and the cheapest edits up to here.

    Of equally cheap edits, those whose initials come first in the alphabet count.  At any
    turn no state's initials begin with those of another, so their order decides all later ones.
    """

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.costs, self.order = [0, NEVER, NEVER, NEVER], [0, 1, 2, 3]
        self.turns, self.back, self.chars = [], bytearray(), 0
        self.scratch, self.stored = None, []

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if repeated else "truncated" if end not in SENTENCE_ENDS else None
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        best, costs = [], []
        for state, ways in enumerate(WAYS[initial, fault in ("blank", "duplicate"), fault == "truncated"]):
            cost, order, step, before = min((self.costs[b] + cost, self.order[b], step, b) for b, cost, step in ways)
            best.append((order, step, state))
            costs.append(min(cost, NEVER))
            self.back.append(before * len(STEPS) + step)
        self.costs = costs
        for place, (_, _, state) in enumerate(sorted(best)):
            self.order[state] = place
        self.turns.append((turn, role, text, fault))
        self.chars += len(text)
        if len(self.turns) >= WAITING_TURNS or self.chars >= WAITING_CHARS:
            self._store()

    def _store(self) -> None:
        self.scratch = self.scratch or tempfile.TemporaryFile()
        self.scratch.seek(0, 2)
        self.stored.append((self.scratch.tell(), len(self.turns)))
        self.scratch.write(self.back)
        pickle.dump(self.turns, self.scratch)
        self.turns, self.back, self.chars = [], bytearray(), 0

    def _steps(self, state: int, back: bytes) -> tuple[int, bytes]:
        """Follow the bytes back from ``state``: the state before them, and the steps in order."""
        steps = bytearray(len(back) // 4)
        for i in range(len(steps) - 1, -1, -1):
            state, steps[i] = divmod(back[4 * i + state], len(STEPS))
        return state, bytes(steps)

    def _blocks(self, last: int) -> Iterator[tuple[list, bytes]]:
        """The turns in blocks, with the step of each on the best way to the state ``last``."""
        state, newest = self._steps(last, self.back)
        for at, n in reversed(self.stored):
            self.scratch.seek(at)
            state, steps = self._steps(state, self.scratch.read(4 * n))
            self.scratch.seek(at)
            self.scratch.write(steps)
        for at, n in self.stored:
            self.scratch.seek(at)
            steps = self.scratch.read(n)
            self.scratch.seek(at + 4 * n)
            yield pickle.load(self.scratch), steps
        yield self.turns, newest

    def repaired(self) -> Iterator[tuple]:
        """All turns with their edits, as rows of ``REPAIRED`` without id and place."""
        last = min(range(4), key=lambda s: (self.costs[s] + INSERT * OPEN[s], self.order[s]))
        state = START
        for turns, steps in self._blocks(last):
            for (turn, role, text, fault), step in zip(turns, steps):
                for edit in STEPS[step]:
                    new = role
                    if edit in "IR":
                        state, new = PUT_IN[state]
                    elif edit == "K":
                        state = KEPT[state, role[0]]
                    yield (None, new, "", "insert", None, None) if edit == "I" else (turn, new, text, EDITS[edit], fault, role)
        for _ in range(OPEN[state]):
            state, new = PUT_IN[state]
            yield None, new, "", "insert", None, None
        if self.scratch:
            self.scratch.close()


def _in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, repeated``, each conversation in one partition, in order."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    # Sorted by Spark within the same partitions, so no memory of earlier turns is needed.
    time = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    return rows.withColumn("time", time).sortWithinPartitions("conv_id", "turn", "role", "text", "time").select(
        "conv_id", "turn", "role", "text", (F.col("time") > 1).alias("repeated"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    current = None
    for batch in batches:
        ids, turns, roles, _, repeated = (c.to_pylist() if i != 3 else None for i, c in enumerate(batch.columns))
        for conv_id, turn, role, text, again in zip(ids, turns, roles, batch.column(3), repeated):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current
                current = Conversation(conv_id)
            current.add(turn, role, text.as_py(), again)
    if current:
        yield current


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the inserted ones: ``conv_id, place, turn, role,
    text, edit, fault, old_role``.

    ``turns`` has ``conv_id, turn, role`` and ``text``.  Turns are taken by ``turn``, null first,
    and at the same ``turn`` by role and text.  The repaired conversation are the rows whose
    ``edit`` is not ``delete``, by ``place``.  A turn's first ``fault`` is named: ``blank`` without
    anything but white space, ``duplicate`` if its role and text came before, ``truncated`` if it
    doesn't end in a full stop, exclamation or question mark.  A null role or text counts as
    empty; rows without a ``conv_id`` are one conversation.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for conversation in _conversations(batches):
            for place, row in enumerate(conversation.repaired()):
                rows.append((conversation.conv_id, place, *row))
                chars += len(row[2])
                if len(rows) >= WAITING_TURNS or chars >= WAITING_CHARS:
                    yield _batch(rows, REPAIRED)
                    rows, chars = [], 0
        if rows:
            yield _batch(rows, REPAIRED)

    return _in_order(turns).mapInArrow(repair, REPAIRED)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64() if kind == "long" else pa.string()) for c, kind in zip(zip(*rows), kinds)], names=names)


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit, repaired_sha256``.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbouring turns whose roles
    don't follow each other.  ``audit`` has the initial of each edit in order, with ``R`` for a new
    role.  The checksum is that of the repaired conversation, one ``role:text`` a line.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conversation in _conversations(batches):
            rows.append((conversation.conv_id, *_summary(conversation)))
            if len(rows) >= WAITING_TURNS:
                yield _batch(rows, REPORT)
                rows = []
        if rows:
            yield _batch(rows, REPORT)

    return _in_order(turns).mapInArrow(report, REPORT)


def _summary(conversation: Conversation) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    first = last = before = None
    numbers = illegal = cost = 0
    audit, digest, between = [], hashlib.sha256(), ""
    for turn, role, text, edit, fault, old_role in conversation.repaired():
        audit.append("R" if edit == "relabel" else edit[0].upper())
        cost += {"keep": 0, "relabel": RELABEL, "delete": DELETE, "insert": INSERT}[edit]
        cost += TRUNCATED * (fault == "truncated" and edit != "delete")
        faults[fault] += 1
        if edit != "insert":
            illegal += before is not None and before[:1] + old_role[:1] not in ("su", "ua", "au")
            before = old_role
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        if edit != "delete":
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()
