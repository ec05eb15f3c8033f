"""Repairs the turn structure of conversations at the least cost, by Four-Russians block tables.

A sound conversation is empty, or an optional system turn and then pairs of
user and assistant turns. Each turn becomes a symbol: its role, and whether it
is truncated or must go. What it costs to finish a conversation depends on
where in the structure one stands, so it is a vector of four costs. Without
their common part only sixteen vectors exist. A table, made once, says for
every vector and every block of four symbols which vector comes before the
block and how much the common part grows.

A conversation is read from its end, one look-up per block. Then edits are
traced from its start: each block is expanded backward from the vector behind
it, and of equally cheap edits the first in the alphabet is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiment_engine.llm.words import small_batches

WHITE_SPACE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3  # a turn's first fault
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; the last is for keeping a truncated turn

# Places in the structure: at the start, after the system turn, after a user's, after an assistant's.
TO_END = (0, 2 * INSERT, INSERT, 0)
NEXT = (2, 2, 3, 2)  # where an inserted turn, or one with a new role, leads
KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "?": {}}
# Symbol 0 is no turn, 1 a turn that must go, the others are a role, plain or truncated.
SYMBOLS = [None, None, *[(role, cut) for role in KEEP for cut in (0, CUT_OFF)]]
BLOCK = 4
DIGITS = len(SYMBOLS) ** np.arange(BLOCK)[::-1]

ORDER = ["turn", "role", "head", "digest"]


def cheapest(after: tuple, symbol: int) -> tuple:
    """Costs to finish from each place before a turn, given those behind it."""
    if symbol == 0:
        return after
    costs = [DELETE + c for c in after]
    if symbol > 1:
        role, cut = SYMBOLS[symbol]
        for place in range(4):
            costs[place] = min(costs[place], cut + REROLE + after[NEXT[place]])
            if place in KEEP[role]:
                costs[place] = min(costs[place], cut + after[KEEP[role][place]])
    for _ in range(3):  # inserted turns before this one
        costs = [min(c, INSERT + costs[NEXT[place]]) for place, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(1)
def block_tables() -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """All normalised vectors, and for each vector and block the vector before it and what it adds."""
    vectors, steps = [TO_END], []
    for vector in vectors:
        row = []
        for symbol in range(len(SYMBOLS)):
            costs = cheapest(vector, symbol)
            least = min(costs)
            costs = tuple(c - least for c in costs)
            if costs not in vectors:
                vectors.append(costs)
            row.append((vectors.index(costs), least))
        steps.append(row)
    steps = np.array(steps)
    before = np.repeat(np.arange(len(vectors))[:, None], len(SYMBOLS) ** BLOCK, 1)
    added = np.zeros_like(before)
    for digit in DIGITS[::-1]:
        symbol = np.arange(len(SYMBOLS) ** BLOCK) // digit % len(SYMBOLS)
        added += steps[before, symbol, 1]
        before = steps[before, symbol, 0]
    return vectors, before, added


@lru_cache(1 << 16)
def trace_block(block: int, behind: int, place: int) -> tuple[str, int]:
    """The first in the alphabet of a block's cheapest edits, and the place they lead to."""
    symbols = [block // digit % len(SYMBOLS) for digit in DIGITS.tolist()]
    costs = [block_tables()[0][behind]]
    for symbol in reversed(symbols):
        costs.append(cheapest(costs[-1], symbol))
    costs.reverse()
    edits = ""
    for i, symbol in enumerate(symbols):
        role, cut = SYMBOLS[symbol] or ("?", 0)
        while symbol:
            left, after = costs[i][place], costs[i + 1]
            if left == DELETE + after[place]:
                edits += "D"
            elif left == INSERT + costs[i][NEXT[place]]:
                edits += "I"
                place = NEXT[place]
                continue
            elif place in KEEP[role] and left == cut + after[KEEP[role][place]]:
                edits += "K"
                place = KEEP[role][place]
            else:
                edits += "R"
                place = NEXT[place]
            break
    return edits, place


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Least cost of repairing a conversation, and the edits: K(eep), R(erole), D(elete) and I(nsert)."""
    vectors, before, added = block_tables()
    padded = np.zeros(-(-len(symbols) // BLOCK) * BLOCK, np.int64)
    padded[:len(symbols)] = np.frombuffer(symbols, np.uint8)
    blocks = padded.reshape(-1, BLOCK) @ DIGITS
    behind, vector, cost = np.zeros(len(blocks), np.int16), 0, 0
    for i in range(len(blocks) - 1, -1, -1):
        behind[i] = vector
        cost += int(added[vector, blocks[i]])
        vector = int(before[vector, blocks[i]])
    cost += vectors[vector][0]
    edits, place = [], 0
    for block, vector in zip(blocks.tolist(), behind.tolist()):
        piece, place = trace_block(block, vector, place)
        edits.append(piece)
    return cost, "".join(edits) + "I" * (TO_END[place] // INSERT)


def with_order(turns: DataFrame) -> DataFrame:
    """The columns used here, and a short stand-in for the text by which turns can be told apart and ordered."""
    filled = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    return turns.select("conv_id", "turn", filled("role"), filled("text")).select(
        "*", F.left("text", F.lit(32)).alias("head"), F.unhex(F.sha2("text", 256)).alias("digest"))


def first_fault() -> Column:
    """A turn's first fault, from its last visible character and its number among equal turns."""
    return (F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
            .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(0))


def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns without texts to one plan per conversation; a turn takes one byte until its conversation ends."""
    legal = {"su", "ua", "au"}
    code = {symbol: i for i, symbol in enumerate(SYMBOLS) if symbol}
    conv_id, symbols, faults, illegal, last, turns = None, None, None, 0, "", None
    done = []

    def finish():
        cost, edits = cheapest_edits(bytes(symbols))
        low, high, distinct = turns
        done.append((conv_id, high - low + 1 - distinct if distinct else 0, *faults[1:], illegal, cost, edits))

    def finished():
        kinds = [*[pa.int64()] * 7, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], PLAN_COLUMNS)

    for batch in batches:
        for now, turn, role, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if symbols is None or now != conv_id:
                if symbols is not None:
                    finish()
                conv_id, symbols, faults, illegal, last, turns = now, bytearray(), [0] * 4, 0, None, (0, 0, 0)
            if last is not None and last + role not in legal:
                illegal += 1
            last = role
            faults[fault] += 1
            symbols.append(1 if fault in (BLANK, DUPLICATE) else code[role if role in KEEP else "?", CUT_OFF if fault else 0])
            if turn is not None:
                low, high, distinct = turns
                turns = (low, turn, distinct + (turn != high)) if distinct else (turn, turn, 1)
        if done:
            yield finished()
            done.clear()
    if symbols is not None:
        finish()
        yield finished()


PLAN_COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the least ``cost`` of a sound structure and the edits (``audit``).

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns go by ``turn``, nulls first, ties by role and text. Null
    roles and texts are one space; turns without a ``conv_id`` form one
    conversation. A turn's first fault counts: ``blank``, ``duplicate`` (role
    and text seen earlier) or ``truncated`` (no final stop). Blank and duplicate
    turns must go. ``gaps`` counts missing turn numbers, ``illegal`` neighbours
    whose roles don't follow each other. Texts are read once and not moved, so
    their length doesn't matter. An empty table gives no rows.
    """
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    slim = (with_order(turns).select("conv_id", *ORDER, F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("last"))
            .withColumn("copy", F.row_number().over(seen)))
    return (slim.withColumn("fault", first_fault()).withColumn("initial", F.left("role", F.lit(1)))
            .repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", "initial", "fault")
            .mapInArrow(plan_batches, ", ".join(f"{c} {'string' if c == 'audit' else 'long'}" for c in PLAN_COLUMNS)))


def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits of each conversation, which come as its first row, to the turns behind it."""
    conv_id, edits, at, place, number = None, "", 0, 0, 0
    rows = []

    def put(edit, turn=None, role=None, text=""):
        nonlocal place, number
        if edit == "K":
            place = KEEP[role[0]][place]
        else:
            place = NEXT[place]
            role = "user" if place == 2 else "assistant"
        rows.append((conv_id, number, turn, role, text, edit))
        number += 1

    def insert():
        nonlocal at
        while at < len(edits) and edits[at] == "I":
            put("I")
            at += 1

    def repaired():
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "position", "turn", "role", "text", "edit"])

    for batch in small_batches(batches):
        for now, audit, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "turn", "role", "text"))):
            if audit is not None:
                insert()
                conv_id, edits, at, place, number = now, audit, 0, 0, 0
                continue
            insert()
            if edits[at] != "D":
                put(edits[at], turn, role, text)
            at += 1
        if rows:
            yield repaired()
            rows.clear()
    insert()
    if rows:
        yield repaired()


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position``, old ``turn``, ``role``, ``text`` and ``edit`` (K, R or I).

    ``plans`` is the stored result of ``plan_repairs`` for the same ``turns``.
    A conversation's turns follow each other in order within one partition,
    and stream through it, so no conversation has to fit in memory.
    """
    rows = with_order(turns).withColumn("audit", F.lit(None).cast("string"))
    first = plans.select("conv_id", "audit", *[F.lit(None).cast(t).alias(c) for c, t in rows.dtypes if c not in ("conv_id", "audit")])
    return (rows.unionByName(first).repartition("conv_id").withColumn("row", F.col("audit").isNull())
            .sortWithinPartitions("conv_id", "row", *ORDER).select("conv_id", "audit", "turn", "role", "text")
            .mapInArrow(repair_batches, "conv_id long, position long, turn long, role string, text string, edit string"))


def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None
    for batch in batches:
        done = []
        for conv_id, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text"))):
            if position == 0:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), (pa.int64(), pa.string()))], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def digest_repairs(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, read from the output of ``apply_repairs`` as it comes."""
    return repaired.mapInArrow(digest_batches, "conv_id long, repaired_sha256 string")
