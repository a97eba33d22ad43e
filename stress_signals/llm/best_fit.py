"""Pack whole documents into as few sequences as possible, by best fit in rounds.

Every task packs the pieces that it has just tokenised. Sequences that are
nearly full are finished there. The others become items themselves: they are
dealt to fewer and larger groups, where best fit puts them together again, until
one group holds all that is left or another round gains nothing.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stress_signals.llm.groups import by_whole_groups
from stress_signals.llm.tokens import BytePairTokenizer
from stress_signals.session import materialize

SEQUENCE = 2048
#: Pieces that are packed together in one task.
GROUP = 100_000
#: A round has to save this share of the open sequences, or it is the last.
GAIN = 0.01

COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "filled")
SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint, filled bigint"


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item: the fullest one with room for it, or else a new one.

    Bins wait in lists by the room they have left. The bits of one number tell
    which lists hold any, so that the smallest room that will do is found at once.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins, chosen = 0, 0, []
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, bins
            bins += 1
        waiting[room - size].append(number)
        rooms |= 1 << (room - size)
        chosen.append(number)
    return chosen


def merge_sequences(table: pa.Table, capacity: int) -> pa.Table:
    """Put whole sequences together, largest first. A merged one goes by the id of its first part."""
    table = table.sort_by([("filled", "descending"), ("sequence_id", "ascending"), ("offset", "ascending")])
    ids, offsets, filled = (table[c].to_numpy() for c in ("sequence_id", "offset", "filled"))
    first = np.flatnonzero(offsets == 0)
    item = np.cumsum(offsets == 0) - 1
    sizes = filled[first]
    bins = np.array(best_fit(sizes.tolist(), capacity), np.int64)
    order = np.argsort(bins, kind="stable")
    head = np.searchsorted(bins[order], np.arange(bins.max() + 1))
    total = np.cumsum(sizes[order]) - sizes[order]
    shift = np.empty_like(sizes)
    shift[order] = total - total[head][bins[order]]
    name = ids[first][order[head]]
    values = {"sequence_id": name[bins][item], "offset": offsets + shift[item], "filled": np.bincount(bins, sizes).astype(np.int64)[bins][item]}
    return pa.table({c: pa.array(values[c]) if c in values else table[c] for c in COLUMNS})


def packed_locally(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise whole texts, cut those that are too long, and pack the pieces of each task.

    The first piece of a cut document is the short one, the others fill sequences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BytePairTokenizer(shared.value)
        held: list[tuple] = []
        number = TaskContext.get().partitionId() << 33

        def packed() -> list[pa.RecordBatch]:
            columns = [pa.array(c, t) for c, t in zip(zip(*held, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 6), strict=True)]
            held.clear()
            return merge_sequences(pa.table(dict(zip(COLUMNS, columns, strict=True))), sequence).to_batches()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = tokenizer.document_ids(text.as_py())
                cuts = [0, *range(len(ids) % sequence or sequence, len(ids) + 1, sequence)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    held.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), number, 0, end - start))
                    number += 1
            if len(held) >= GROUP:
                yield from packed()
        if held:
            yield from packed()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def pack_best_fit(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset and ``filled``, its sequence's length.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file. Null texts are
    empty and give a piece with the closing id alone. Repeated rows are packed like
    any others. Sequences with room for less than 1/256 of their length are done.
    """
    done = None
    nearly = sequence - sequence // 256
    packed = materialize(packed_locally(docs, vocabulary, sequence))
    while True:
        full, left = packed.where(F.col("filled") >= nearly), packed.where(F.col("filled") < nearly)
        rows, before = left.agg(F.count("*"), F.count(F.when(F.col("offset") == 0, 1))).first()
        groups = math.ceil(rows / group)
        done = full if done is None else done.union(full)
        if before < 2:
            return done.union(left)
        dealt = left.withColumn("_group", F.pmod(F.xxhash64("sequence_id", F.lit(groups)), F.lit(groups)))
        packed = materialize(by_whole_groups(dealt, ["_group"], lambda table: _merge_groups(table, sequence), SCHEMA))
        after = packed.where("offset = 0").count()
        if groups == 1 or after > (1 - GAIN) * before:
            return done.union(packed)


def _merge_groups(table: pa.Table, sequence: int) -> pa.Table:
    groups = table["_group"].to_numpy()
    ends = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(table)]
    return pa.concat_tables([merge_sequences(table.slice(a, b - a), sequence) for a, b in zip(ends, ends[1:], strict=False)])
