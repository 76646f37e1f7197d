"""Find and repair broken turn structure in conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Faulty rows are blank (no visible character),
duplicate (role and text as in an earlier row) or truncated (the last visible
character ends no sentence). Edits keep, delete or rerole a row, or insert an
empty turn; of the cheapest lists of edits, the one first in ASCII order wins.

Costs to the end of a conversation depend on the rows behind, edits on the
rows before. So a backward pass keeps its vectors of costs, one value for each
state of the conversation, at every square root of its length only, and a
forward pass computes each block between two of them again while it emits the
edits. Spark sorts the rows by conversation and marks repeated rows; a task
then holds one byte of each row, and texts beyond a bound wait in a temporary
file, so that one very long conversation fits in any executor.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseworks.llm.words import text_slices

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# Texts of a conversation that a task holds in memory, in bytes.
TEXTS_IN_MEMORY = 4 << 20

# States of a repaired conversation: nothing yet, after the system turn, after a
# user turn and after an assistant turn; it may end in the first and the last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_NEXT_TURN = (USER, USER, ASSISTANT, USER)
_ENDS = (0, math.inf, math.inf, 0)
_ROLES = {USER: "user", ASSISTANT: "assistant"}

# A row as one number: 4 * the initial of its role + its fault.
_INITIALS = {"s": 0, "u": 1, "a": 2}
_OTHER = 3
_FAULTS = SOUND, CUT_OFF, REPEATED, BLANK = range(4)
_ALLOWED_PAIRS = ((0, 1), (1, 2), (2, 1))


def _inserting(costs: tuple) -> tuple:
    """Costs of each state when turns may be inserted first; more than two never pay."""
    for _ in range(2):
        costs = tuple(min(cost, INSERT + costs[_NEXT_TURN[q]]) for q, cost in enumerate(costs))
    return costs


AT_END = _inserting(_ENDS)


def _kept_state(state: int, initial: int) -> int | None:
    """The state after a row that keeps its role, if the row fits there."""
    if initial == 0:
        return SYSTEM if state == EMPTY else None
    return _NEXT_TURN[state] if initial == _NEXT_TURN[state] - 1 else None


def _edits_of_row(row: int, state: int, after: tuple) -> Iterator[tuple[str, float, int]]:
    """(initial, cost to the end, next state) of the edits that consume a row."""
    initial, fault = divmod(row, 4)
    yield "D", DELETE + after[state], state
    if fault < REPEATED:
        extra = TRUNCATED if fault == CUT_OFF else 0
        kept = _kept_state(state, initial)
        if kept is not None:
            yield "K", KEEP + extra + after[kept], kept
        yield "R", REROLE + extra + after[_NEXT_TURN[state]], _NEXT_TURN[state]


@lru_cache(maxsize=1 << 16)
def costs_before(row: int, after: tuple) -> tuple[tuple, float]:
    """Costs to the end from before a row, less their smallest, and that smallest."""
    costs = _inserting(tuple(min(cost for _, cost, _ in _edits_of_row(row, q, after)) for q in range(4)))
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@lru_cache(maxsize=1 << 16)
def first_edits(row: int, state: int, after: tuple) -> tuple[str, int]:
    """The ASCII-least cheapest edits up to and with a row, and the state after them."""
    before, least = costs_before(row, after)
    edits = ""
    while True:
        tight = [(letter, q) for letter, cost, q in _edits_of_row(row, state, after) if cost == before[state] + least]
        turn = _NEXT_TURN[state]
        if before[state] == INSERT + before[turn]:
            tight.append(("I", turn))
        letter, state = min(tight)
        edits += letter
        if letter != "I":
            return edits, state


def cheapest_edits(rows: bytes) -> tuple[int, Iterator[str]]:
    """The cost of the repair and its edits: for each row those up to it, then those after the last."""
    step = max(1, math.isqrt(len(rows)))
    after, total, checkpoints = AT_END, 0, []
    for at in range(len(rows) - 1, -1, -1):
        if (at + 1) % step == 0 or at == len(rows) - 1:
            checkpoints.append(after)
        after, least = costs_before(rows[at], after)
        total += least

    def walk() -> Iterator[str]:
        state = EMPTY
        for start in range(0, len(rows), step):
            block = rows[start:start + step]
            behind = [checkpoints.pop()]
            for row in block[:0:-1]:
                behind.append(costs_before(row, behind[-1])[0])
            for row in block:
                edits, state = first_edits(row, state, behind.pop())
                yield edits
        edits = ""
        while AT_END[state]:
            edits, state = edits + "I", _NEXT_TURN[state]
        yield edits

    return int(total + after[EMPTY]), walk()


class _Conversation:
    """The rows of one conversation, added in order."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.rows = bytearray()
        self.texts = SpooledTemporaryFile(TEXTS_IN_MEMORY)
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.rows.append(4 * _INITIALS.get(role[:1], _OTHER) + fault)
        pickle.dump((role, text), self.texts)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1

    def repaired(self) -> tuple:
        """The result row: counts of faults, the cost, the edits and a hash of the repaired turns."""
        rows = np.frombuffer(bytes(self.rows), np.uint8)
        faults = np.bincount(rows % 4, minlength=4)
        pairs = rows[:-1] // 4 * 4 + rows[1:] // 4
        legal = np.isin(pairs, [4 * a + b for a, b in _ALLOWED_PAIRS]).sum()
        cost, walk = cheapest_edits(bytes(self.rows))
        self.texts.seek(0)
        digest, audit, state, between = hashlib.sha256(), [], EMPTY, b""
        for at, edits in enumerate(walk):
            audit.append(edits)
            role, text = pickle.load(self.texts) if at < len(rows) else ("", "")
            for edit in edits:
                if edit == "D":
                    continue
                if edit == "K" and role[:1] == "s":
                    state = SYSTEM
                else:
                    state = _NEXT_TURN[state]
                name = role if edit == "K" else _ROLES[state]
                digest.update(between + f"{name}:{'' if edit == 'I' else text}".encode())
                between = b"\n"
        self.texts.close()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, int(faults[BLANK]), int(faults[REPEATED]), int(faults[CUT_OFF]),
                max(len(rows) - 1, 0) - int(legal), cost, "".join(audit), digest.hexdigest())


RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _fault(text: Column, repeated: Column) -> Column:
    """The first fault of a row, as its number."""
    visible = r"[^\x20\x09-\x0D]"
    return (F.when(~text.rlike(visible), BLANK).when(repeated, REPEATED)
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_OFF).otherwise(SOUND))


def repaired(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Rows count in the order of turn, nulls first, then of role and text. A
    null role or text is one space, and further columns are ignored. A null
    conv_id is a conversation of its own. Each conv_id that only
    ``conversations`` has gets zeros, no edits and the hash of an empty text.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"), F.lit(True).alias("is_row"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id").distinct().select(
            "conv_id", F.lit(None), F.lit(""), F.lit(""), F.lit(False)))
    same = Window.partitionBy("conv_id", "is_row", "role", "text").orderBy("turn")
    rows = (rows.repartition("conv_id")
            .withColumn("fault", _fault(F.col("text"), F.row_number().over(same) > 1).cast("byte"))
            .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches):
        current = None
        for batch in batches:
            for part in text_slices(batch):
                done = []
                for conv_id, turn, role, text, is_row, fault in zip(*(c.to_pylist() for c in part.columns)):
                    if current is None or conv_id != current.conv_id:
                        if current is not None:
                            done.append(current.repaired())
                        current = _Conversation(conv_id)
                    if is_row:
                        current.add(turn, role, text, fault)
                yield _result(done, part.schema.field("conv_id").type)
        if current is not None:
            yield _result([current.repaired()], part.schema.field("conv_id").type)

    return rows.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {RESULT}")


def _result(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type] + [pa.string() if c.endswith("string") else pa.int64() for c in RESULT.split(", ")]
    names = ["conv_id"] + [c.split()[0] for c in RESULT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)
