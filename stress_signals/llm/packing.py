"""Pack tokenised documents into sequences with little padding.

Whole sequences are cut off each document first, so that only its rest, shorter
than a sequence, needs company. How many rests of each length exist is a small
histogram. Column generation finds patterns of lengths that fill a sequence: a
linear program weighs the patterns, a knapsack prices new ones. The plan says
which ranks of each length go where, and ranked documents look up their places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stress_signals.llm.running_totals import running_totals
from stress_signals.llm.tokens import BytePairTokenizer
from stress_signals.session import materialize

SEQUENCE = 1024


def token_pieces(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise whole texts, end each with id 0, and cut them into pieces of at most ``sequence`` ids.

    Null texts are empty and give one piece that holds the closing id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BytePairTokenizer(shared.value)
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = tokenizer.document_ids(text.as_py())
                for start in range(0, len(ids), sequence):
                    piece = ids[start : start + sequence]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
                    totals.append(len(ids))
            columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def _knapsack(lengths: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The most valuable multiset of lengths that fits, by dynamic programming over capacities."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for size in range(1, capacity + 1):
        best[size] = best[size - 1]
        if fits[size]:
            values = worth[: fits[size]] + best[size - lengths[: fits[size]]]
            top = int(values.argmax())
            if values[top] > best[size] + 1e-12:
                best[size], choice[size] = values[top], top
    pattern, size = Counter(), capacity
    while size > 0:
        if choice[size] < 0:
            size -= 1
        else:
            pattern[int(choice[size])] += 1
            size -= int(lengths[choice[size]])
    return float(best[capacity]), pattern


def _generate_columns(lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float, rounds: int) -> list[tuple[Counter, float]]:
    """Patterns (length number to copies) with how often the linear program uses each.

    The simplex method starts from patterns of one length each and stops when no
    pattern could save more than the share ``gap``, or after ``rounds`` columns.
    """
    copies = capacity // lengths
    patterns = [Counter({i: int(c)}) for i, c in enumerate(copies)]
    inverse, used = np.diag(1 / copies), demand / copies
    prices = inverse.sum(0)
    for _ in range(rounds):
        value, pattern = _knapsack(lengths, prices, capacity)
        if value <= 1 + gap:
            break
        change = inverse[:, list(pattern)] @ np.array(list(pattern.values()), float)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        used = np.maximum(used - step * change, 0)
        used[leaves] = step
        row = inverse[leaves] / change[leaves]
        change[leaves] -= 1
        prices = prices - change.sum() * row
        inverse -= np.outer(change, row)
        patterns[leaves] = pattern
    return list(zip(patterns, used, strict=True))


def _fill(left: np.ndarray, lengths: np.ndarray, capacity: int) -> Counter:
    """The longest length left, with a set of others that comes as near to ``capacity`` as any."""
    first = int(np.flatnonzero(left)[-1])
    room = capacity - int(lengths[first])
    left = left.copy()
    left[first] -= 1
    reach, steps, limit = 1, [], (2 << room) - 1
    for number in np.flatnonzero(left)[::-1]:
        for _ in range(min(int(left[number]), room // int(lengths[number]))):
            steps.append((int(number), reach))
            reach |= (reach << int(lengths[number])) & limit
            if reach >> room:
                break
        if reach >> room:
            break
    total, pattern = reach.bit_length() - 1, Counter({first: 1})
    for number, before in reversed(steps):
        if not before >> total & 1:
            pattern[number] += 1
            total -= int(lengths[number])
    return pattern


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE, gap: float = 0.003, rounds: int = 600) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, ranks, first sequence, offset).

    Pieces of a length with ranks from ``first rank`` on take one sequence each,
    from ``first sequence`` on, at ``offset``. Uses of each pattern are rounded
    down, and patterns that the program has yet to replace by fuller ones are not
    used. What is left is filled from the longest length down, by subset sums.
    """
    lengths = np.array(sorted(k for k, n in histogram.items() if n > 0))
    left = np.array([histogram[int(k)] for k in lengths], np.int64)
    if not len(lengths):
        return []
    places: list[tuple[int, int, int, int, int]] = []
    ranks, sequences = np.zeros(len(lengths), np.int64), 0

    def place(pattern: Counter, times: int) -> None:
        nonlocal sequences
        offset = 0
        for number in sorted(pattern, reverse=True):
            for _ in range(pattern[number]):
                places.append((int(lengths[number]), int(ranks[number]), times, sequences, offset))
                ranks[number] += times
                left[number] -= times
                offset += int(lengths[number])
        sequences += times

    for pattern, times in _generate_columns(lengths, left.astype(float), capacity, gap, rounds):
        times = min([int(times + 1e-9), *(int(left[n]) // c for n, c in pattern.items())])
        if times > 0 and sum(int(lengths[n]) * c for n, c in pattern.items()) >= (1 - gap) * capacity:
            place(pattern, times)
    while left.any():
        pattern = _fill(left, lengths, capacity)
        place(pattern, max(1, min(int(left[n]) // c for n, c in pattern.items())))
    return places


def pack_documents(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file. The histogram has
    at most ``sequence`` rows and the plan a few places for each, whatever the
    number of documents; both are small enough for the driver and a broadcast.
    Repeated rows are packed like any others.
    """
    pieces = materialize(token_pieces(docs, vocabulary, sequence))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_sequences(histogram, sequence), "piece_length bigint, first_rank bigint, ranks bigint, first_sequence bigint, offset bigint"
    )
    ranked = running_totals(pieces, "length", F.lit(1), ["doc_id", "start"])
    here = (F.col("length") == F.col("piece_length")) & F.col("before").between(F.col("first_rank"), F.col("first_rank") + F.col("ranks") - 1)
    return ranked.join(F.broadcast(plan), here).select(*pieces.columns, (F.col("first_sequence") + F.col("before") - F.col("first_rank")).alias("sequence_id"), "offset")
