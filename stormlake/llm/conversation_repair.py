"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong role.

A sound conversation is an optional system turn, then user and assistant in
turns, ending with the assistant. The cheapest edits that make a conversation
sound are found by a Viterbi search over the role of the last turn kept:

    D  delete a turn (3)                    K  keep it (0)
    I  insert an empty turn (2)             R  give it the other role (2)

Blank turns and repeats must go; a turn cut off before its last sentence ended
costs 1 more unless it goes. Of equally cheap repairs, the one whose letters
come first in ASCII order counts.

The search reads a conversation once, in order. Each state keeps its best way so
far as a leaf of one tree, whose branches end when no state needs them any more
(reference counts). As soon as all ways that are left begin alike, that
beginning is final: its edits are returned and forgotten. Memory thus grows with
the undecided stretch, not with the conversation. Equally cheap ways are compared
over that whole stretch, from the turn where they part.

A conversation is read by one task, since each turn's repair depends on those
before it. It is sorted by Spark and streamed, never held as a whole.

Turns are ordered by turn (null first), role and text. A null role or text counts
as empty. Rows without a conv_id are left out; repeated rows are repeats. An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.llm.tables import partitions

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
DELETE_COST, INSERT_COST, REROLE_COST, CUT_COST = 3, 2, 2, 1
#: Edits that a task returns at a time.
ROWS_AT_ONCE = 4096

#: What was kept last: nothing yet, a system turn, a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Roles a turn can have after each of these, by initial.
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
SOUND_PAIRS = {"su", "ua", "au"}


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    repeat: bool

    @property
    def fault(self) -> str | None:
        """The first that holds of blank, duplicate and truncated."""
        said = self.text.rstrip(SPACES)
        return "blank" if not said else "duplicate" if self.repeat else "truncated" if said[-1] not in SENTENCE_ENDS else None


class Edit(NamedTuple):
    letter: str
    cost: int
    role: str
    text: str
    source: Turn | None


class Step:
    """An edit as a node of the tree of ways; `jump` leads to an ancestor far up, the same for all steps of one depth."""

    __slots__ = ("parent", "edit", "depth", "jump", "children", "references")

    def __init__(self, parent: Step | None, edit: Edit | None) -> None:
        self.parent, self.edit = parent, edit
        self.children: list[Step] = []
        #: Children and states that need this step.
        self.references = 0
        if parent is None:
            self.depth, self.jump = 0, self
        else:
            self.depth = parent.depth + 1
            above = parent.jump
            self.jump = above.jump if parent.depth - above.depth == above.depth - above.jump.depth else parent


def precedes(a: Step, b: Step) -> bool:
    """Whether the letters up to a come before those up to b in ASCII order."""
    shorter = a.depth < b.depth
    while a.depth != b.depth:
        if a.depth > b.depth:
            a = a.jump if a.jump.depth >= b.depth else a.parent
        else:
            b = b.jump if b.jump.depth >= a.depth else b.parent
    if a is b:
        return shorter
    while a.parent is not b.parent:
        a, b = (a.jump, b.jump) if a.jump is not b.jump else (a.parent, b.parent)
    return a.edit.letter < b.edit.letter


Ways = dict[int, tuple[int, Step]]


def _offer(ways: Ways, state: int, cost: int, step: Step) -> None:
    held = ways.get(state)
    if held is None or cost < held[0] or cost == held[0] and precedes(step, held[1]):
        ways[state] = cost, step


def _insert(ways: Ways) -> Ways:
    """Let each way go on with inserted turns."""
    for state in (USER, ASSISTANT):
        edit = Edit("I", INSERT_COST, ROLES[state], "", None)
        for before, (cost, step) in list(ways.items()):
            if state in FOLLOWS[before].values():
                _offer(ways, state, cost + INSERT_COST, Step(step, edit))
    return ways


def _advance(ways: Ways, turn: Turn) -> Ways:
    """The best ways after one more turn."""
    new: Ways = {}
    fault = turn.fault
    extra = CUT_COST if fault == "truncated" else 0
    keep, delete = Edit("K", extra, turn.role, turn.text, turn), Edit("D", DELETE_COST, turn.role, turn.text, turn)
    for state, (cost, step) in ways.items():
        _offer(new, state, cost + DELETE_COST, Step(step, delete))
        if fault in ("blank", "duplicate"):
            continue
        for initial, after in FOLLOWS[state].items():
            if turn.role[:1] == initial:
                _offer(new, after, cost + extra, Step(step, keep))
            elif after in ROLES:
                _offer(new, after, cost + REROLE_COST + extra, Step(step, Edit("R", REROLE_COST + extra, ROLES[after], turn.text, turn)))
    _insert(new)
    # After an assistant's turn all can follow that can after nothing, but for a system turn, which can be deleted.
    for state, lead in ((NOTHING, DELETE_COST), (SYSTEM, 0)):
        if state in new and new[ASSISTANT][0] + lead < new[state][0]:
            del new[state]
    return new


class Tree:
    """The steps that some state's best way needs, from the last final one on."""

    def __init__(self) -> None:
        self.root = Step(None, None)
        self.leaves: list[Step] = []

    def _hold(self, step: Step) -> None:
        step.references += 1
        while step.references == 1 and step is not self.root:
            step.parent.children.append(step)
            step = step.parent
            step.references += 1

    def _release(self, step: Step) -> None:
        step.references -= 1
        while step.references == 0 and step is not self.root:
            step.parent.children.remove(step)
            step = step.parent
            step.references -= 1

    def settle(self, leaves: list[Step]) -> Iterator[Edit]:
        """Replace the leaves; returns and forgets the edits that all ways now begin with."""
        for leaf in leaves:
            self._hold(leaf)
        for leaf in self.leaves:
            self._release(leaf)
        self.leaves = leaves
        while self.root.references == 1 and self.root.children:
            self.root.edit, self.root = None, self.root.children[0]
            self.root.parent = None
            yield self.root.edit


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of a conversation, each as soon as it is final."""
    tree = Tree()
    ways = _insert({NOTHING: (0, tree.root)})
    for turn in turns:
        ways = _advance(ways, turn)
        yield from tree.settle([step for _, step in ways.values()])
    end: Ways = {}
    for state in (NOTHING, ASSISTANT):
        if state in ways:
            _offer(end, ASSISTANT, *ways[state])
    yield from tree.settle([end[ASSISTANT][1]])


def in_order(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The turns of each conversation together and in order, with `repeat`: an earlier turn has the same role and text.

    conv_ids of conversations that are without turns get a row of nulls.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    rows = rows.withColumn("said", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    # Found by an aggregate, so no task has to remember all that a conversation says.
    place = F.coalesce("turn", F.lit(-(1 << 63)))
    again = rows.groupBy("conv_id", "said").agg(F.min(place).alias("since"), F.count("*").alias("times")).where("times > 1").drop("times")
    rows = rows.join(again, ["conv_id", "said"], "left").select("conv_id", "turn", "role", "text", F.coalesce(place > F.col("since"), F.lit(False)).alias("repeat"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    return rows.repartition(partitions(turns), "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Each conv_id and its turns; equal ones of one place stand together, and all but the first are repeats."""

    def turns(rows: Iterator[tuple]) -> Iterator[Turn]:
        before = None
        for _, turn, role, text, repeat in rows:
            if role is not None:
                yield Turn(turn, role, text, repeat or before == (turn, role, text))
                before = turn, role, text

    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, turns(group)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, ROWS_AT_ONCE):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema)


EDITS = {"D": "delete", "I": "insert", "K": "keep", "R": "rerole"}
REPAIRED = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "cost": pa.int64(), "role": pa.string(), "text": pa.string(), "turn": pa.int64(), "fault": pa.string()})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation (conv_id, turn, role, text), in order.

    conv_id, place (from 0), edit (keep, rerole, delete or insert), cost, role and text after the edit, turn (null for an
    inserted one) and fault (blank, duplicate, truncated or null). Without the deleted ones the rows are the repaired
    conversations.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, given in _conversations(batches):
            for place, (letter, cost, role, text, source) in enumerate(repair(given)):
                yield conv_id, place, EDITS[letter], cost, role, text, source and source.turn, source and source.fault

    return in_order(turns).mapInArrow(lambda batches: _batches(rows(batches), REPAIRED), "conv_id long, place long, edit string, cost long, role string, text string, turn long, fault string")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


class Tally:
    """Counts over a conversation's turns while they are read."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = None
        self.distinct = self.illegal = 0

    def count(self, turns: Iterator[Turn]) -> Iterator[Turn]:
        before = None
        for turn in turns:
            if turn.fault:
                self.faults[turn.fault] += 1
            if turn.turn is not None and turn.turn != self.last:
                self.first = turn.turn if self.first is None else self.first
                self.last = turn.turn
                self.distinct += 1
            self.illegal += before is not None and before + turn.role[:1] not in SOUND_PAIRS
            before = turn.role[:1]
            yield turn

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.distinct


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation, and its cheapest repair.

    conv_id; gaps: turn numbers missing between the first and the last; blank, duplicate and truncated turns; illegal:
    neighbours whose roles can't follow each other; cost and audit (letters) of the edits; repaired_sha256 of the
    repaired conversation, a line `role:text` for each turn. conv_ids of conversations that have no turns get zeros.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, given in _conversations(batches):
            tally, audit, digest, cost, between = Tally(), bytearray(), hashlib.sha256(), 0, ""
            for edit in repair(tally.count(given)):
                audit += edit.letter.encode()
                cost += edit.cost
                if edit.letter != "D":
                    digest.update(f"{between}{edit.role}:{edit.text}".encode())
                    between = "\n"
            yield conv_id, tally.gaps, *tally.faults.values(), tally.illegal, cost, audit.decode(), digest.hexdigest()

    return in_order(turns, conversations).mapInArrow(
        lambda batches: _batches(rows(batches), REPORT),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
