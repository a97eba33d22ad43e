"""Repair conversations at the least cost, so that user and assistant take turns.

A turn counts by its role and its fault alone. Equal symbols that follow one
another form a run. What a symbol costs between any two states of the dialogue is
a small matrix of minima over sums, and a run of any length is a product of its
stored binary powers. From the values between runs the cheapest edits of every
turn are read off, and the texts then stream past them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stress_signals.llm.ranks import ordered_places

SPACE = " \t\n\x0b\x0c\r"
#: Roles by initial, others last; the symbol of a turn is its role's place times four, plus its fault.
ROLES = "sua"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: What each edit costs; keeping is free. A truncated turn that stays costs 1.
REROLE, DELETE, INSERT, CUT = 2, 3, 2, 1

# States of a dialogue: nothing yet, after the system's turn, the user's, the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the user or assistant turn that may come next.
NEXT = (USER, USER, ASSISTANT, USER)
#: States in which a dialogue may end.
END = (0, inf, inf, 0)
NAMES = {USER: "user", ASSISTANT: "assistant"}

Matrix = tuple[tuple[float, ...], ...]
Values = tuple[float, ...]


def _edits(symbol: int, state: int) -> Iterator[tuple[str, float, int]]:
    """Edits that use up a turn in a state, by letter: the cost and the state that follows."""
    role, fault = divmod(symbol, 4)
    yield "D", DELETE, state
    if fault in (SOUND, TRUNCATED):
        cost = CUT * (fault == TRUNCATED)
        if ROLES[role : role + 1] == "s" and state == START:
            yield "K", cost, SYSTEM
        elif ROLES[role : role + 1] == NAMES[NEXT[state]][0]:
            yield "K", cost, NEXT[state]
        yield "R", cost + REROLE, NEXT[state]


def _product(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + b[k][j] for k, x in enumerate(row)) for j in range(4)) for row in a)


def _advance(step: Matrix, after: Values) -> Values:
    """The least cost from each state on, before a step, given that after it."""
    return tuple(min(x + after[k] for k, x in enumerate(row)) for row in step)


def _insertions() -> Matrix:
    steps = [[0 if i == j else inf for j in range(4)] for i in range(4)]
    for state in range(4):
        steps[state][NEXT[state]] = INSERT
    once = tuple(map(tuple, steps))
    return _product(once, once)


ANY_INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def power(symbol: int, exponent: int) -> Matrix:
    """The matrix of ``2**exponent`` turns with the same symbol, turns inserted before each included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return _product(half, half)
    steps = [[inf] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, then in _edits(symbol, state):
            steps[state][then] = min(steps[state][then], cost)
    return _product(ANY_INSERTIONS, tuple(map(tuple, steps)))


def _unroll(symbol: int, length: int, state: int, after: Values, audit: list[str]) -> int:
    """Append the cheapest edits of a run, of equal ones the first by letter, and return the state after it."""
    if length > 1:
        exponent = (length - 1).bit_length() - 1
        middle = _advance(power(symbol, exponent), after)
        state = _unroll(symbol, length - (1 << exponent), state, middle, audit)
        return _unroll(symbol, 1 << exponent, state, after, audit)
    before = _advance(power(symbol, 0), after)
    while True:
        choices = [(letter, cost + after[then], then) for letter, cost, then in _edits(symbol, state)]
        choices.append(("I", INSERT + before[NEXT[state]], NEXT[state]))
        letter, _, then = min(c for c in choices if c[1] == before[state])
        audit.append(letter)
        state = then
        if letter != "I":
            return state


def plan_repair(symbols: bytes) -> tuple[str, int]:
    """The edits of a conversation, a letter for each, and what they cost together.

    K keeps a turn, R gives it the role that is due, D deletes it and I inserts
    an empty one. Of equally cheap audits the first in the alphabet is chosen.
    """
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    after = [_advance(ANY_INSERTIONS, END)]
    for symbol, length in reversed(runs):
        value = after[-1]
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                value = _advance(power(symbol, exponent), value)
        after.append(value)
    audit: list[str] = []
    state = START
    for (symbol, length), then in zip(runs, after[-2::-1], strict=True):
        state = _unroll(symbol, length, state, then, audit)
    while END[state]:
        audit.append("I")
        state = NEXT[state]
    return "".join(audit), int(after[-1][START])


@lru_cache(maxsize=1 << 16)
def _plan_short(symbols: bytes) -> tuple[str, int]:
    """The same for short conversations, most of which are alike."""
    return plan_repair(symbols)


def _order() -> list[Column]:
    """Turns in order. Those with the same number stand by role, then by digest."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with null roles and texts as one space, and a digest that is equal for equal role and text."""
    plain = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return plain.withColumn("digest", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")), 256)))


def conversation_symbols(turns: DataFrame) -> DataFrame:
    """Per conversation: ``parts``, its symbols in order with the numbers of first, last and distinct turns of each part."""
    marked = _marked(turns)
    written = F.rtrim("text", F.lit(SPACE))
    fault = F.when(written == "", BLANK).when(F.substring(written, -1, 1).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    role = F.pmod(F.position(F.substring("role", 1, 1), F.lit(ROLES)) - 1, F.lit(len(ROLES) + 1))
    role = F.when(F.col("role") == "", len(ROLES)).otherwise(role)
    counted = marked.groupBy("conv_id", "turn", "role", "digest", (role * 4 + fault).alias("symbol")).agg(F.count("*").alias("copies"))
    # A text that is repeated throughout a conversation is counted before it is looked up.
    first = counted.groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest")).agg(F.min(F.struct("turn")).alias("_first"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest")) & F.col("turn").eqNullSafe(F.col("_first.turn"))
    known = counted.join(first, same, "left").select(*counted.columns, F.col("_first").isNull().alias("seen"))
    placed = ordered_places(known, F.col("conv_id"), *_order())
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place bigint, symbols binary, first bigint, last bigint, turns bigint"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            symbol, copies = batch["symbol"].to_numpy(), batch["copies"].to_numpy()
            repeat = np.where(symbol % 4 == BLANK, symbol, symbol - symbol % 4 + DUPLICATE)
            ends = np.cumsum(copies)
            every = np.repeat(repeat, copies).astype(np.uint8)
            every[ends - copies] = np.where(batch["seen"].to_numpy(zero_copy_only=False), repeat, symbol)
            conversations, turn = batch["conv_id"].to_pylist(), batch["turn"].to_pylist()
            rows = []
            for _, own in groupby(range(len(batch)), conversations.__getitem__):
                own = list(own)
                numbers = [t for t in turn[own[0] : own[-1] + 1] if t is not None]
                span = every[ends[own[0]] - copies[own[0]] : ends[own[-1]]].tobytes()
                rows.append((own[0], span, numbers[0] if numbers else None, numbers[-1] if numbers else None, len(set(numbers))))
            rows, *columns = zip(*rows, strict=True)
            types = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch[c].take(pa.array(rows)) for c in ("conv_id", "place")] + columns, ["conv_id", "place", "symbols", "first", "last", "turns"])

    parts = placed.select("conv_id", "turn", "symbol", "copies", "seen", "place").mapInArrow(encode, schema)
    return parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "symbols", "first", "last", "turns"))).alias("parts"))


COUNTS = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, its faults, and the cheapest repair with its cost.

    Turns are ordered by number, null first. A turn is ``blank`` without a
    character that is no space, else ``duplicate`` if its role and text came
    before, else ``truncated`` if it ends in no full stop, exclamation or question
    mark; blank and duplicate ones have to go. ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours whose roles do not follow each other. Null roles
    and texts are one space. A null conv_id is a conversation too. One row holds
    the whole audit, a letter for each turn, and its task a byte more.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    legal = {(0, 1), (1, 2), (2, 1)}

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts in batch["parts"].to_pylist():
                symbols = b"".join(p["symbols"] for p in parts)
                numbered = [p for p in parts if p["turns"]]
                distinct = sum(p["turns"] for p in numbered) - sum(a["last"] == b["first"] for a, b in pairwise(numbered))
                gaps = numbered[-1]["last"] - numbered[0]["first"] + 1 - distinct if numbered else 0
                values = np.frombuffer(symbols, np.uint8)
                faults = np.bincount(values % 4, minlength=4).tolist()
                pairs = np.bincount(values[:-1] // 4 * 4 + values[1:] // 4, minlength=16).tolist()
                illegal = sum(n for pair, n in enumerate(pairs) if divmod(pair, 4) not in legal)
                audit, cost = (_plan_short if len(symbols) < 64 else plan_repair)(symbols)
                rows.append((gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, audit))
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            types = [*[pa.int64()] * 6, pa.string()]
            columns = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], ["conv_id", *(c.split()[0] for c in COUNTS.split(", "))])

    return conversation_symbols(turns).mapInArrow(plan, f"conv_id {kind}, {COUNTS}")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that remain, in order within each conversation: conv_id, edit, role and text.

    A conversation's turns stream through one task behind its audit. Inserted turns have an empty text.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = _marked(turns).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select("conv_id", *(F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("role", "string"), ("text", "string"), ("digest", "binary"))), "audit")
    ordered = rows.union(plans).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last, state = "", 0, 0, START
        for batch in batches:
            found: list[tuple] = []

            def inserted(row: int, audit: str, at: int, state: int, found: list[tuple] = found) -> tuple[int, int]:
                while audit[at : at + 1] == "I":
                    state = NEXT[state]
                    found.append((row, "I", NAMES[state], ""))
                    at += 1
                return at, state

            columns = (batch[c].to_pylist() for c in ("audit", "role", "text"))
            for row, (plan, role, text) in enumerate(zip(*columns, strict=True)):
                if plan is not None:
                    # What is inserted at the end has no turn behind it.
                    audit, at, last, state = plan, 0, len(plan.rstrip("I")), START
                    continue
                at, state = inserted(row, audit, at, state)
                edit = audit[at]
                at += 1
                if edit != "D":
                    state = SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
                    found.append((row, edit, NAMES[state] if edit == "R" else role, text))
                if at == last:
                    at, state = inserted(row, audit, at, state)
            if found:
                rows, *values = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([batch["conv_id"].take(pa.array(rows)), *(pa.array(v, pa.string()) for v in values)], ["conv_id", "edit", "role", "text"])

    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(repair, f"conv_id {kind}, edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, from rows that stand together and in order."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if running is None or conv_id != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, sha256(f"{role}:{text}".encode())
                else:
                    running.update(f"\n{role}:{text}".encode())
            if done:
                yield _digests(done, batch.schema.field("conv_id").type)
            kept = batch.schema.field("conv_id").type
        if running is not None:
            yield _digests([(current, running.hexdigest())], kept)

    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, values = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(values)], ["conv_id", "repaired_sha256"])
