"""Repair of conversations whose turns are missing, empty, repeated, cut off or wrongly labelled.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Among all ways to keep, relabel, delete and insert turns the cheapest is taken, found with a Viterbi
search over the role that came last. Rows pass through in order and only the edits that are still open are
held, as a tree of back pointers with a count of what builds on each. Once all surviving states share an
ancestor, its edits are final and leave the task. Of equally cheap edits the first in alphabetical order
wins; the survivors' order is carried along, so that every tie is settled by the whole open history.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, RELABEL, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, RELABEL: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
OUTPUT_ROWS = 2048

# What came last: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Inserts that complete a conversation which ends in each state.
ENDING = ["", INSERT * 2, INSERT, ""]
# How much more a conversation can cost from the state of the row than from that of the column. A survivor
# that is behind another by more can't win any more.
CATCH_UP = [[0, 0, 2, 0], [4, 0, 2, 4], [5, 2, 0, 2], [3, 0, 2, 0]]


class OpenEdits:
    """The edits of one turn in one possible history; ``used`` counts the histories that build on it."""

    __slots__ = ("before", "edits", "used")

    def __init__(self, before: "OpenEdits | None", edits: str):
        self.before, self.edits, self.used = before, edits, 0


class ConversationRepair:
    """Takes the turns of one conversation in order and returns edited turns as soon as they are final.

    An edited turn is ``(edit, role, text)``, with nulls for a deleted one.
    """

    def __init__(self):
        self.survivors = {START: (0, 0, OpenEdits(None, ""))}  # state: cost, alphabetical place, last edits
        self.levels: deque[set[OpenEdits]] = deque()  # per open turn, the edits that survivors build on
        self.turns: deque[tuple[str, str]] = deque()
        self.state = START  # after the final edits
        self.cost = 0

    def _choices(self, role: str, must_go: bool, extra: int) -> dict[int, tuple]:
        """The best way into each state: cost, place of the history before, edits, that history."""
        best: dict[int, tuple] = {}

        def offer(state: int, cost: int, place: int, edits: str, before: OpenEdits) -> None:
            if state not in best or (cost, place, edits) < best[state][:3]:
                best[state] = cost, place, edits, before

        initial = role[:1]
        for state, (cost, place, before) in self.survivors.items():
            offer(state, cost + COST[DELETE], place, DELETE, before)
            if must_go:
                continue
            kept, relabelled = cost + extra, cost + extra + COST[RELABEL]
            follows, label, other, other_label = \
                (ASSISTANT, "a", USER, "u") if state == USER else (USER, "u", ASSISTANT, "a")
            if initial == label:
                offer(follows, kept, place, KEEP, before)
            else:
                offer(follows, relabelled, place, RELABEL, before)
            if initial == other_label:
                offer(other, kept + COST[INSERT], place, INSERT + KEEP, before)
            else:
                offer(other, relabelled + COST[INSERT], place, INSERT + RELABEL, before)
            if state == START and initial == "s":
                offer(SYSTEM, kept, place, KEEP, before)
        return best

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> Iterator[tuple]:
        best = self._choices(role, must_go, TRUNCATED_COST if truncated else 0)
        costs = [(state, choice[0]) for state, choice in best.items()]
        best = {state: choice for state, choice in best.items()
                if all(choice[0] <= cost + CATCH_UP[other][state] for other, cost in costs)}
        old, self.survivors, level = self.survivors, {}, set()
        for place, (state, (cost, _, edits, before)) in enumerate(sorted(best.items(), key=lambda c: c[1][1:3])):
            now = OpenEdits(before, edits)
            before.used += 1
            self.survivors[state] = cost, place, now
            level.add(now)
        self.levels.append(level)
        self.turns.append((role, text))
        for _, _, edits in old.values():
            self._release(edits)
        while self.levels and len(self.levels[0]) == 1:
            (final,) = self.levels.popleft()
            final.before = None
            yield from self._apply(final.edits, *self.turns.popleft())

    def _release(self, edits: OpenEdits) -> None:
        """Forget edits that no survivor builds on, and what only led to them."""
        at = len(self.levels) - 2  # those of the turn before the newest
        while at >= 0 and edits is not None and not edits.used:
            self.levels[at].discard(edits)
            edits, at = edits.before, at - 1
            if edits is not None:
                edits.used -= 1

    def _apply(self, edits: str, role: str = "", text: str = "") -> Iterator[tuple]:
        for edit in edits:
            if edit == DELETE:
                yield edit, None, None
                continue
            if edit == KEEP:
                self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[:1]]
                yield edit, role, text
                continue
            self.state = ASSISTANT if self.state == USER else USER
            yield edit, "user" if self.state == USER else "assistant", "" if edit == INSERT else text

    def finish(self) -> Iterator[tuple]:
        """The edits that are still open, once all turns have been added."""
        self.cost, _, ending, last = min(
            (cost + COST[INSERT] * len(ENDING[state]), place, ENDING[state], edits)
            for state, (cost, place, edits) in self.survivors.items())
        path = []
        for _ in self.turns:
            path.append(last.edits)
            last = last.before
        for edits in reversed(path):
            yield from self._apply(edits, *self.turns.popleft())
        yield from self._apply(ending)


class Audit:
    """Faults found in a conversation, its edits, and a running digest of what it became."""

    def __init__(self, conv_id):
        self.conv_id, self.repair = conv_id, ConversationRepair()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.initial = None
        self.edits: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, turn: int | None, role: str, text: str, again: bool) -> Iterator[tuple]:
        if turn is not None:
            self.turns += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        self.illegal += self.initial is not None and self.initial + role[:1] not in LEGAL_NEIGHBOURS
        self.initial = role[:1]
        end = text.rstrip(WHITE_SPACE)[-1:]
        blank, duplicate = not end, bool(end) and again
        truncated = not blank and not duplicate and end not in ".!?"
        self.blank, self.duplicate, self.truncated = \
            self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        return self._noted(self.repair.add(role, text, blank or duplicate, truncated))

    def finish(self) -> Iterator[tuple]:
        return self._noted(self.repair.finish())

    def _noted(self, edited: Iterator[tuple]) -> Iterator[tuple]:
        for edit, role, text in edited:
            self.edits.append(edit)
            if role is not None:
                self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
                self.empty = False
            yield edit, role, text

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.repair.cost,
                "".join(self.edits), self.digest.hexdigest())


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns together and in order; ``again`` marks those with the role and text of an
    earlier one. The window needs no shuffle of its own, and nothing here holds a conversation in memory."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (rows.withColumn("again", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Audit, Iterator[tuple], bool]]:
    """The audit of the current conversation, turns that became final, and whether it is complete."""
    audit = None
    for batch in batches:
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "again"))):
            if audit is None or conv_id != audit.conv_id:
                if audit is not None:
                    yield audit, audit.finish(), True
                audit = Audit(conv_id)
            yield audit, audit.add(*turn), False
    if audit is not None:
        yield audit, audit.finish(), True


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == OUTPUT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (``conv_id, turn, role, text``): one row per edit with its
    ``place`` from 0 in its conversation, ``edit`` (K kept, R relabelled, D deleted, I inserted), and the
    ``role`` and ``text`` after it, which are null for deleted turns.

    Turns are taken by number, null ones first, equal numbers by role and text. Blank turns and turns whose
    role and text came before are always deleted. A turn whose text doesn't end in a full stop, exclamation
    or question mark counts as cut off: it may stay, at a cost. A null text is blank, and a null role fits
    nowhere. Rows with a null ``conv_id`` form one conversation. An empty table gives no rows. Other columns
    are not read. A long run of turns whose best repair stays open is held until it is decided.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place = 0
        for audit, final, complete in _audits(batches):
            for edited in final:
                yield audit.conv_id, place, *edited
                place += 1
            place = 0 if complete else place

    return _in_order(turns).mapInArrow(lambda batches: _batches(rows(batches), schema),
                                       "conv_id long, place long, edit string, role string, text string")


AUDIT_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: missing turn numbers, faulty turns by their first fault,
    neighbours whose roles don't follow each other, the cost and letters of the repair that
    ``repair_conversations`` makes, and the SHA-256 of its ``role:text`` lines."""
    schema = pa.schema([("conv_id", pa.int64())] + [(c, pa.int64()) for c in AUDIT_COUNTS]
                       + [("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for audit, final, complete in _audits(batches):
            deque(final, maxlen=0)
            if complete:
                yield audit.row()

    return _in_order(turns).mapInArrow(
        lambda batches: _batches(rows(batches), schema),
        "conv_id long, " + ", ".join(f"{c} long" for c in AUDIT_COUNTS) + ", audit string, repaired_sha256 string")
