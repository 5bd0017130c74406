"""Repair of the turn structure of conversations.

A well-formed conversation has the roles ``(system? (user assistant)+)?``. Its
repair is the cheapest sequence of edits: keep a message, give it another role,
delete it, or insert an empty one. What the rest of a conversation costs depends only on what was
said last, so a vector of four costs describes it. Normalised to a smallest
cost of zero, few such vectors exist. ``BlockTables`` holds, for every one of them and
every possible block of four messages, the vector and the cost before that
block. Conversations are read from their end, one block at a lookup; then
the edits are traced from their start, expanding each block backward from the vector
behind it, so that ties always go to the same edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import Scratch

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 4

#: What was said last: nothing, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What may be said next other than a system message.
_TURN = (USER, USER, ASSISTANT, USER)
#: Role initials in the order of their symbols; the fourth is any other role.
_ROLES = "sua-"
_AFTER = (SYSTEM, USER, ASSISTANT, None)
#: Symbols are a role, plus four if the message is truncated, or the last one if it has to go.
_SYMBOLS = 9
_WHITE_SPACE = " \t\n\x0b\f\r"
#: Messages whose symbols are joined at once.
_SEGMENT = 4096


def _edits(costs: tuple, symbol: int, state: int) -> list[tuple]:
    """Cost, edit and next state of all ways to deal with a message."""
    found = [(DELETE + costs[state], "D", state)]
    if symbol < _SYMBOLS - 1:
        extra = TRUNCATED * (symbol // 4)
        after = _AFTER[symbol % 4]
        if after == _TURN[state] or (after == SYSTEM and state == START):
            found.append((extra + costs[after], "K", after))
        found.append((extra + REROLE + costs[_TURN[state]], "R", _TURN[state]))
    return found


def _with_inserts(costs: list[int]) -> tuple:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_TURN[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class BlockTables:
    """Costs and edits of messages and blocks before every possible rest of a conversation."""

    def __init__(self):
        ends = _with_inserts([0, 99, 99, 0])
        self.vectors = [ends]
        numbers = {ends: 0}
        before, cost, self.steps = [], [], []
        for vector in self.vectors:
            befores, costs, steps = [], [], []
            for symbol in range(_SYMBOLS):
                exact = _with_inserts([min(_edits(vector, symbol, state))[0] for state in range(4)])
                least = min(exact)
                normal = tuple(value - least for value in exact)
                if normal not in numbers:
                    numbers[normal] = len(numbers)
                    self.vectors.append(normal)
                befores.append(numbers[normal])
                costs.append(least)
                steps.append([self._step(vector, exact, symbol, state) for state in range(4)])
            before.append(befores)
            cost.append(costs)
            self.steps.append(steps)
        self.before, self.cost = np.array(before), np.array(cost)
        self.block_before, self.block_cost = np.arange(len(before))[:, None], np.zeros((len(before), 1), int)
        for _ in range(BLOCK):
            rests, earlier = self.block_before, np.arange(_SYMBOLS)[:, None]
            self.block_cost = (self.block_cost[:, None] + self.cost[rests[:, None], earlier]).reshape(len(before), -1)
            self.block_before = self.before[rests[:, None], earlier].reshape(len(before), -1)
        self.powers = _SYMBOLS ** np.arange(BLOCK)[::-1]

    def _step(self, vector: tuple, exact: tuple, symbol: int, state: int) -> tuple[str, int]:
        """The first edits in ASCII order that deal with a message at the least cost, and the next state."""
        inserted = ""
        while True:
            best = {edit: after for cost, edit, after in _edits(vector, symbol, state) if cost == exact[state]}
            if "D" not in best and exact[state] == INSERT + exact[_TURN[state]]:
                state = _TURN[state]
                inserted += "I"
                continue
            edit = min(best)
            return inserted + edit, best[edit]

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """The least cost of a conversation and its edits, ties to those first in ASCII order."""
        head = len(symbols) % BLOCK
        blocks = symbols[head:].reshape(-1, BLOCK)
        rest, total, rests = 0, 0, []
        for code in (blocks @ self.powers)[::-1].tolist():
            rests.append(rest)
            total += int(self.block_cost[rest, code])
            rest = int(self.block_before[rest, code])
        pieces = [(symbols[:head].tolist(), rest), *zip(blocks.tolist(), rests[::-1])]
        for symbol in pieces[0][0][::-1]:
            total += int(self.cost[rest, symbol])
            rest = int(self.before[rest, symbol])
        total += self.vectors[rest][START]
        audit, state = [], START
        for piece, rest in pieces:
            behind = []
            for symbol in reversed(piece):
                behind.append(rest)
                rest = int(self.before[rest, symbol])
            for symbol, rest in zip(piece, reversed(behind)):
                edits, state = self.steps[rest][symbol][state]
                audit.append(edits)
        while state in (SYSTEM, USER):
            audit.append("I")
            state = _TURN[state]
        return total, "".join(audit)


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


def _messages(turns: DataFrame) -> DataFrame:
    return turns.select(
        F.col("conv_id").alias("conv"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def _in_order(messages: DataFrame, *first: Column) -> DataFrame:
    """Sort each partition by conversation, then by turn; messages of one turn go by role, then text."""
    return messages.sortWithinPartitions("conv", *first, F.asc_nulls_first("turn"), "role", "text")


def plan_repairs(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns one row
    per conversation:

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: messages without words, with the
      role and text of an earlier one, and without ``.``, ``!`` or ``?`` at the end.
      A message counts once, under the first of these;
    * ``illegal``: neighbours other than system-user, user-assistant and assistant-user;
    * ``cost`` and ``audit``: the cheapest edits, a letter each (Keep, Rerole,
      Delete, Insert), ties to the first in ASCII order. Blank messages and duplicates
      have to be deleted; a truncated one costs extra if it stays.

    Messages are in the order of their turns, those without a turn first, then by
    role and text. A null role or text is an empty one. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    last = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    ranges = ["conv", F.asc_nulls_first("turn"), "role", F.left("text", F.lit(32))]
    placed = scratch.table(
        _in_order(_messages(turns).repartitionByRange(*ranges)).select(
            "conv",
            "turn",
            "role",
            F.md5(F.col("text").cast("binary")).alias("digest"),
            (last == "").alias("blank"),
            (~last.isin("", ".", "!", "?")).alias("truncated"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    same = ["conv", "role", "digest"]
    repeated = placed.where("NOT blank").groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    repeated = repeated.where("copies > 1").select(*[F.col(name).alias(f"same_{name}") for name in same], "first")
    is_same = [F.col(name).eqNullSafe(F.col(f"same_{name}")) for name in same]
    role = F.instr(F.lit(_ROLES), F.left("role", F.lit(1)))
    role = F.when((F.col("role") == "") | (role == 0), len(_ROLES)).otherwise(role) - 1
    judged = (
        placed.join(repeated, is_same, "left")
        .withColumn("duplicate", F.coalesce(F.col("place") > F.col("first"), F.lit(False)))
        .withColumn("truncated", F.col("truncated") & ~F.col("duplicate"))
        .withColumn("fault", F.when(F.col("blank") | F.col("duplicate"), 2).when(F.col("truncated"), 1).otherwise(0))
        .withColumn("symbol", F.char(F.ascii(F.lit("0")) + role + 4 * F.col("fault")))
    )
    joined = lambda name, order: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, name))), lambda x: x[name]), "")
    count = lambda name: F.sum(F.col(name).cast("long")).alias(name)
    segments = judged.groupBy("conv", F.expr(f"place div {_SEGMENT}").alias("segment")).agg(joined("symbol", "place").alias("symbols"))
    symbols = segments.groupBy("conv").agg(joined("symbols", "segment").alias("symbols"))
    counts = judged.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *map(count, ("blank", "duplicate", "truncated")),
    )
    repairs = symbols.mapInArrow(_repairs, "same_conv long, illegal long, cost long, audit string")
    return (
        counts.join(repairs, F.col("conv").eqNullSafe(F.col("same_conv")))
        .select(F.col("conv").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    )


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = block_tables()
    for batch in batches:
        illegal, costs, audits = [], [], []
        for text in batch.column("symbols").to_pylist():
            codes = np.frombuffer(text.encode(), np.uint8).astype(np.int64) - ord("0")
            roles = codes % 4
            pairs = 4 * roles[:-1] + roles[1:]
            illegal.append(int(np.count_nonzero(~np.isin(pairs, (1, 6, 9)))))
            cost, audit = tables.repair(np.minimum(codes, _SYMBOLS - 1))
            costs.append(cost)
            audits.append(audit)
        columns = [batch.column("conv"), *(pa.array(c, pa.int64()) for c in (illegal, costs)), pa.array(audits, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["same_conv", "illegal", "cost", "audit"])


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired messages of all conversations, by the edits of ``plan_repairs``.

    Returns ``conv_id``, ``position`` (from 0), ``role``, ``text`` and ``edit``;
    deleted messages are gone, inserted ones have an empty text. The rows of a conversation lie
    together and in order. One task streams through a whole conversation, but
    holds only its edits and one batch of its messages.
    """
    edits = plans.select(F.col("conv_id").alias("conv"), "audit").withColumns(
        {"turn": F.lit(None).cast("long"), "role": F.lit(""), "text": F.lit("")}
    )
    both = _messages(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(edits).repartition("conv")
    return _in_order(both, F.col("audit").isNull()).select("conv", "audit", "role", "text").mapInArrow(_edited, _MESSAGE)


_MESSAGE = "conv_id long, position long, role string, text string, edit string"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("", "system", "user", "assistant")
    audit, place, state, position = "", 0, START, 0
    for batch in batches:
        rows = []
        for conv, plan, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if plan is not None:
                audit, place, state, position = plan, 0, START, 0
            else:
                edit = audit[place]
                place += 1
                if edit != "D":
                    state = SYSTEM if edit == "K" and role[0] == "s" else _TURN[state]
                    rows.append((conv, position, names[state] if edit == "R" else role, text, edit))
                    position += 1
            while audit[place : place + 1] == "I":
                state = _TURN[state]
                rows.append((conv, position, names[state], "", "I"))
                place += 1
                position += 1
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [part.split()[0] for part in _MESSAGE.split(", ")])


def digest_messages(messages: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation's ``role:text`` lines.

    Takes the rows as ``apply_repairs`` returns them and reads them as a stream.
    A conversation without messages has no row.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "repaired_sha256"]
        current, state = None, None
        for batch in batches:
            done = []
            for conv, position, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if position == 0:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], names)

    return messages.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` with a digest of every repaired conversation, ``repaired_sha256``."""
    with Scratch(turns.sparkSession, "conversations") as scratch:
        plans = scratch.table(plan_repairs(turns, scratch))
        digests = digest_messages(apply_repairs(turns, plans)).withColumnRenamed("conv_id", "same_conv")
        digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
        report = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("same_conv")), "left")
        return scratch.result(report.select(*plans.columns, digest))
