"""Repair of conversation structure with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns are kept, given another role, deleted, or
added without text. Blank turns and turns seen before in the conversation must
go. Of all cheapest repairs, the one whose letters (D delete, I insert, K keep,
R change role) sort first is taken.

What the rest of a conversation costs from each of four states (nothing yet,
after the system turn, after a user, after an assistant) differs by a few units
only. With the smallest cost taken out, few such vectors exist. A table, made
once per worker, holds for every vector and every block of four turns the
vector before the block. A conversation is read backwards block by block
through that table; blocks are opened again, back to front, to choose edits
from the first turn on, so ties are decided exactly.

Turns follow turn number (null first), then role and text. Null roles and texts
are empty. A row with neither turn, role nor text names its conversation, which
then has a result without having a turn. Spark sorts every conversation twice
into one stream, first its turns' kinds, then their texts: a task holds a few
bytes per turn of one conversation, and no conversation's text as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SYSTEM, USER, ASSISTANT, OTHER = range(4)
TRUNCATED = 4  # added to the role of a turn without a sentence end
UNWANTED = 8  # blank or repeated
KINDS = 9
BLOCK = 4
RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
KEPT = {
    (START, SYSTEM): AFTER_SYSTEM, (START, USER): AFTER_USER, (AFTER_SYSTEM, USER): AFTER_USER,
    (AFTER_ASSISTANT, USER): AFTER_USER, (AFTER_USER, ASSISTANT): AFTER_ASSISTANT,
}
DUE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)  # where the turn that is due leads from each state
DUE_ROLE = ("user", "user", "assistant", "user")
AT_END = (0, 2 * INSERT, INSERT, 0)

WHITE = " \t\n\x0b\x0c\r"

Vector = tuple[int, ...]


def _choices(state: int, kind: int, after: Vector) -> list[tuple[int, str, int]]:
    """Cost, letter and next state of each way to use up a turn, given what the rest costs from every state."""
    found = [(DELETE + after[state], "D", state)]
    if kind != UNWANTED:
        extra, role = divmod(kind, TRUNCATED)
        extra *= UNFINISHED
        if (state, role) in KEPT:
            found.append((extra + after[KEPT[state, role]], "K", KEPT[state, role]))
        found.append((RELABEL + extra + after[DUE[state]], "R", DUE[state]))
    return found


def _before(kind: int, after: Vector) -> Vector:
    """What one turn and the rest cost from every state, where turns may be added first."""
    costs = [min(_choices(state, kind, after))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class Tables(NamedTuple):
    """Cost vectors with smallest cost 0, and how single turns and whole blocks lead from one to another."""

    vectors: list[Vector]
    turn: np.ndarray  # [vector after, kind]: vector before
    turn_cost: np.ndarray  # the smallest cost that this takes out
    block: np.ndarray  # [vector after, block number]: vector before
    block_cost: np.ndarray


@lru_cache(maxsize=1)
def tables() -> Tables:
    """The transitions for every cost vector that can occur and every block of ``BLOCK`` turns."""
    number, turn, turn_cost = {AT_END: 0}, [], []
    for vector in (queue := [AT_END]):
        befores = [_before(kind, vector) for kind in range(KINDS)]
        turn_cost.append([min(before) for before in befores])
        reduced = [tuple(cost - min(before) for cost in before) for before in befores]
        for each in reduced:
            if each not in number:
                number[each] = len(number)
                queue.append(each)
        turn.append([number[each] for each in reduced])
    turn, turn_cost = np.array(turn), np.array(turn_cost)
    block, block_cost = np.arange(len(turn))[:, None], np.zeros((len(turn), 1), int)
    for _ in range(BLOCK):  # one more turn in front, as the highest digit of the block's number
        block, block_cost = (
            turn[block].transpose(0, 2, 1).reshape(len(turn), -1),
            (block_cost[:, :, None] + turn_cost[block]).transpose(0, 2, 1).reshape(len(turn), -1))
    return Tables(queue, turn, turn_cost, block, block_cost)


@lru_cache(maxsize=None)
def _edits(state: int, kind: int, after: int) -> tuple[str, int]:
    """The first letters in order among the cheapest ways from ``state`` past one turn, and the next state."""
    found = tables()
    rest, letters = found.vectors[after], ""
    costs = _before(kind, rest)
    while True:
        cheapest = [(letter, following) for cost, letter, following in _choices(state, kind, rest) if cost == costs[state]]
        if INSERT + costs[DUE[state]] == costs[state]:
            cheapest.append(("I", None))
        letter, following = min(cheapest, key=lambda each: each[0])
        letters += letter
        if following is not None:
            return letters, following
        state = DUE[state]


def cheapest_edits(kinds: np.ndarray) -> tuple[list[str], int]:
    """Letters used before and at each turn, with those after the last turn at the end, and the cost."""
    found = tables()
    blocks, vector, cost = len(kinds) // BLOCK, 0, 0
    for kind in kinds[:blocks * BLOCK - 1 if blocks else None:-1].tolist():
        cost += found.turn_cost[vector, kind]
        vector = found.turn[vector, kind]
    numbers = kinds[:blocks * BLOCK].astype(int).reshape(blocks, BLOCK) @ KINDS ** np.arange(BLOCK - 1, -1, -1)
    after = [vector]
    for block in numbers[::-1].tolist():
        cost += found.block_cost[vector, block]
        vector = found.block[vector, block]
        after.append(vector)
    after = after[::-1]
    edits, state = [], START
    for at in range(0, len(kinds), BLOCK):
        part = kinds[at:at + BLOCK].tolist()
        inside = [after[at // BLOCK + 1] if at // BLOCK < blocks else 0]
        for kind in part[:0:-1]:
            inside.append(found.turn[inside[-1], kind])
        for kind, rest in zip(part, reversed(inside)):
            letters, state = _edits(state, kind, int(rest))
            edits.append(letters)
    return [*edits, "I" * (AT_END[state] // INSERT)], int(cost + found.vectors[vector][START])


class Findings(NamedTuple):
    """Faults of one conversation and its cheapest repair."""

    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    edits: list[str]


def examine(turns: list[int | None], kinds: list[int], digests: list[int], blank: list[bool]) -> Findings:
    """Findings of one conversation, whose turns are given in order."""
    known = np.array([turn for turn in turns if turn is not None], np.int64)
    gaps = int(known.max() - known.min()) + 1 - len(np.unique(known)) if len(known) else 0
    kinds, blank = np.array(kinds, np.int8), np.array(blank, bool)
    repeated = np.ones(len(kinds), bool)
    repeated[np.unique(np.array(digests, np.int64), return_index=True)[1]] = False
    repeated &= ~blank
    roles = kinds % TRUNCATED
    sound = np.zeros((4, 4), bool)
    sound[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
    truncated = (kinds >= TRUNCATED) & ~blank & ~repeated
    edits, cost = cheapest_edits(np.where(blank | repeated, UNWANTED, kinds))
    return Findings(
        gaps, int(blank.sum()), int(repeated.sum()), int(truncated.sum()),
        int((~sound[roles[:-1], roles[1:]]).sum()), cost, edits)


def _in_order(turns: DataFrame) -> DataFrame:
    """Every conversation's turns twice in one task: their kinds (text null), then their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = F.rtrim(text, F.lit(WHITE))
    kind = (
        F.when(role.startswith("s"), SYSTEM).when(role.startswith("u"), USER).when(role.startswith("a"), ASSISTANT).otherwise(OTHER)
        + F.when(F.right(written, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED))
    is_turn = F.col("turn").isNotNull() | F.col("role").isNotNull() | F.col("text").isNotNull()
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), kind.cast("int").alias("kind"),
        (F.length(written) == 0).alias("blank"), F.xxhash64(role, text).alias("digest"), is_turn.alias("is_turn"))
    phases = F.when(F.col("is_turn"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (
        rows.withColumn("phase", F.explode(phases))
        .withColumn("text", F.when(F.col("phase") == 1, F.col("text")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "phase", F.asc_nulls_first("turn"), "role", "digest")
    )


class Edit(NamedTuple):
    """One step of a repair; ``turn`` is null for an added turn."""

    letter: str
    turn: int | None
    role: str
    text: str


class Repair:
    """The findings of one conversation and its edits, as they come in."""

    def __init__(self, conv_id):
        self.conv_id, self.state, self.place = conv_id, START, 0
        self.seen: tuple[list, ...] = ([], [], [], [])
        self.findings: Findings | None = None

    def note(self, *facts) -> None:
        for column, fact in zip(self.seen, facts):
            column.append(fact)

    def settle(self) -> Findings:
        if self.findings is None:
            self.findings, self.seen = examine(*self.seen), ()
        return self.findings

    def edited(self, turn: int | None, role: str, text: str) -> Iterator[Edit]:
        """The edits before and at the next turn."""
        for letter in self.settle().edits[self.place]:
            if letter == "I":
                yield self.added()
            elif letter == "D":
                yield Edit("D", turn, role, text)
            else:
                kept = role if letter == "K" else DUE_ROLE[self.state]
                self.state = KEPT[self.state, {"s": SYSTEM, "u": USER, "a": ASSISTANT}[kept[0]]]
                yield Edit(letter, turn, kept, text)
        self.place += 1

    def last_edits(self) -> Iterator[Edit]:
        """The turns added after the last one."""
        for _ in self.settle().edits[-1]:
            yield self.added()

    def added(self) -> Edit:
        role, self.state = DUE_ROLE[self.state], DUE[self.state]
        return Edit("I", None, role, "")


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Repair, Edit | None]]:
    """Every edit with the repair it belongs to, and each repair once more with None at its end."""
    repair = None
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("conv_id", "phase", "turn", "role", "text", "kind", "digest", "blank", "is_turn")]
        for conv_id, phase, turn, role, text, kind, digest, blank, is_turn in zip(*columns):
            if repair is None or repair.conv_id != conv_id:
                if repair is not None:
                    yield from ((repair, edit) for edit in (*repair.last_edits(), None))
                repair = Repair(conv_id)
            if phase:
                yield from ((repair, edit) for edit in repair.edited(turn, role, text))
            elif is_turn:
                repair.note(turn, kind, digest, blank)
    if repair is not None:
        yield from ((repair, edit) for edit in (*repair.last_edits(), None))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_chars: int = 1 << 22, most_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows in batches of limited size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if size >= most_chars or len(held) >= most_rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _streamed(turns: DataFrame, rows, fields: str) -> DataFrame:
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)
    return _in_order(turns).mapInArrow(lambda batches: _batches(rows(_repairs(batches)), arrow), schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """A row per edit: conv_id, place (from 1), edit, turn, role and text.

    Without the rows with edit D, these are the sound conversations. Added
    turns have no turn number.
    """
    def rows(found):
        place, current = 0, None
        for repair, edit in found:
            place = place + 1 if repair is current else 1
            current = repair
            if edit:
                yield repair.conv_id, place, *edit

    return _streamed(turns, rows, "place long, edit string, turn long, role string, text string")


def structure_reports(turns: DataFrame) -> DataFrame:
    """A row per conversation: its faults, the cost and letters of its repair, and a digest of the repaired turns.

    gaps counts turn numbers missing between the first and the last one. Each
    turn counts for its first fault: blank, duplicate or truncated (no sentence
    end). illegal counts neighbours whose roles cannot follow each other.
    repaired_sha256 is over ``role:text`` lines.
    """
    def rows(found):
        digest, between = hashlib.sha256(), ""
        for repair, edit in found:
            if edit is None:
                findings = repair.settle()
                yield repair.conv_id, *findings[:6], "".join(findings.edits), digest.hexdigest()
                digest, between = hashlib.sha256(), ""
            elif edit.letter != "D":
                digest.update(f"{between}{edit.role}:{edit.text}".encode())
                between = "\n"

    return _streamed(
        turns, rows,
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
