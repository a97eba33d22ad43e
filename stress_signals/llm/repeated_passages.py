"""Remove passages that occurred before, by sorting suffixes bucket by bucket.

A byte goes if it lies in a window of 100 bytes that also starts earlier in the
corpus. Equal windows are neighbours in sorted order, but a corpus has too many
suffixes to sort at once. So each window belongs to the bucket of its anchor, the
32 bytes in it with the smallest hash: equal windows have equal anchors. Windows
in a row with one anchor form a segment. Of equal segments all but the first are
repeats as a whole. Only the first ones of different segments that share an
anchor have to have their suffixes sorted.

That sort compares 32 bytes at each end of a window. Between them, ties are
resolved by ranks that were computed before for a cover sample, one position in
32. Since segments are aligned by their anchors, one residue covers all shifts.

Where very many different segments share an anchor, as around a passage that
stands in a large part of all texts, no task could hold them. Their windows are
grouped by hashes instead, and all but the first of each group are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stress_signals.llm.groups import by_whole_groups
from stress_signals.llm.texts import TextBlock, mix, text_blocks
from stress_signals.session import materialize

WINDOW = 100
ANCHOR = 32
#: Bytes that a window has on both sides of its anchor together; one side holds half of them.
AROUND = WINDOW - ANCHOR
HALF = AROUND // 2
#: Segments of one anchor that are sorted together at most; the sort takes some KB for each.
CROWD = 1 << 14
#: Windows of a text that are looked at together; their numbers fit below the hash.
STRETCH = 1 << 23
_NUMBER = np.uint64((1 << 24) - 1)


def segments(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First window, number of windows, anchor position and anchor hash of each segment."""
    total = len(block.data) - WINDOW + 1
    for begin in range(0, total, STRETCH):
        count = min(STRETCH, total - begin)
        grams = block.hashes(slice(begin, begin + count + AROUND), slice(begin + ANCHOR, begin + count + WINDOW))
        lowest, size = grams & ~_NUMBER | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * size <= AROUND + 1:
            lowest = np.minimum(lowest[:-size], lowest[size:])
            size *= 2
        lowest = np.minimum(lowest[: count], lowest[AROUND + 1 - size :][:count])
        anchor = (lowest & _NUMBER).astype(np.int64)
        # Windows that reach beyond their text don't count.
        edges = np.zeros(count + 1, np.int64)
        first = np.clip(block.offsets[:-1] - begin, 0, count)
        last = np.clip(np.maximum(block.offsets[1:] - WINDOW + 1, block.offsets[:-1]) - begin, 0, count)
        np.add.at(edges, first, 1)
        np.add.at(edges, last, -1)
        inside = np.cumsum(edges[:-1]) > 0
        new = np.ones(count + 1, bool)
        new[1:-1] = anchor[1:] != anchor[:-1]
        new[1:-1] |= ~inside[:-1]
        starts = np.flatnonzero(inside & new[:-1])
        after = np.append(inside[1:], False)
        ends = np.flatnonzero(inside & (new[1:] | ~after)) + 1
        yield starts + begin, ends - starts, anchor[starts] + begin, grams[anchor[starts]]


def _all_segments(docs: DataFrame) -> DataFrame:
    """Columns anchor, segment (hashes), doc_id and ``at``: start, anchor's distance and windows in one number.

    Of equal segments in a batch only the first needs a comparison with others.
    The rest are known repeats: they get a negative ``at`` and go to even buckets,
    so that a passage that stands in very many texts doesn't fill the bucket of its anchor.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch["doc_id"].to_numpy(), []
            for block in text_blocks(batch["text"]):
                for starts, windows, anchors, hashes in segments(block):
                    row = block.row_of(starts)
                    at = (starts - block.offsets[row]) << 16 | (anchors - starts) << 8 | windows
                    whole = block.hashes(starts, starts + windows + WINDOW - 1)
                    parts.append((hashes.view(np.int64), whole.view(np.int64), ids[block.first + row], at))
            if not parts:
                continue
            anchor, segment, doc, at = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.lexsort([at, doc, segment])
            # A repeated row brings the same places again.
            copy = (segment[order[1:]] == segment[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]]) & (at[order[1:]] == at[order[:-1]])
            order = order[np.append(True, ~copy)]
            known = order[1:][segment[order[1:]] == segment[order[:-1]]]
            anchor[known] = mix((doc[known] * 31 + at[known]).view(np.uint64)).view(np.int64)
            at[known] = ~at[known]
            yield pa.RecordBatch.from_arrays([pa.array(c[order]) for c in (anchor, segment, doc, at)], ["anchor", "segment", "doc_id", "at"])

    return docs.mapInArrow(find, "anchor bigint, segment bigint, doc_id bigint, at bigint")


def _repeats(parts: DataFrame) -> DataFrame:
    """Of the segments of each anchor, the repeated ones (``open`` false) and first ones of several (``open`` true)."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "doc_id", "at", "open"]
        before = None  # the row before
        waiting = None  # the first segment of the last anchor, until another one follows
        for batch in batches:
            columns = [batch[c].to_numpy() for c in ("anchor", "segment", "doc_id", "at")]
            known = columns[3] < 0
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (columns[0][known], columns[2][known], ~columns[3][known], np.zeros(known.sum(), bool))], names)
            rows = np.stack([c[~known] for c in columns])
            # Repeated rows in different batches bring the same places, too.
            last = rows[:, :0] if before is None else before[:, None]
            copy = (np.diff(np.concatenate([last, rows], 1)) == 0).all(0)
            anchor, segment, ids, at = rows = rows[:, ~np.append(np.zeros(rows.shape[1] - len(copy), bool), copy)]
            if not len(anchor):
                continue
            new_anchor, new = np.ones(len(anchor), bool), np.ones(len(anchor), bool)
            new_anchor[1:] = anchor[1:] != anchor[:-1]
            new[1:] = new_anchor[1:] | (segment[1:] != segment[:-1])
            if before is not None:
                new_anchor[0] = anchor[0] != before[0]
                new[0] = new_anchor[0] or segment[0] != before[1]
            before = rows[:, -1]
            first = np.flatnonzero(new)
            shared = ~new_anchor[first]
            shared[:-1] |= ~new_anchor[first][1:]
            rows = np.stack([anchor, ids, at])
            out = [rows[:, ~new], rows[:, first[shared]]]
            if len(first):
                if waiting is not None and not new_anchor[first[0]]:
                    out.append(waiting)
                waiting = None if shared[-1] else rows[:, first[-1:]]
            found = np.concatenate(out, 1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(np.arange(found.shape[1]) >= out[0].shape[1])], names)

    return parts.repartition("anchor").sortWithinPartitions("anchor", "segment", "doc_id", "at").mapInArrow(sift, "anchor bigint, doc_id bigint, at bigint, open boolean")


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of open segments, in two parts: windows with half of their rest before the anchor, and the others.

    All windows of a part hold the same 66 bytes around the anchor, whose hash is
    the bucket. ``lead`` is where the anchor stands in the part's bytes.
    """
    for batch in batches:
        lists = batch["open"]
        counts, at = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        for block in text_blocks(batch["text"], 1 << 20):
            a, b = counts[: block.first].sum(), counts[: block.first + block.rows].sum()
            row = np.repeat(np.arange(block.rows), counts[block.first : block.first + block.rows])
            first = (at[a:b] >> 16) + block.offsets[row]
            anchor, end = first + (at[a:b] >> 8 & 255), first + (at[a:b] & 255)
            middle = np.clip(anchor - HALF + 1, first, end)
            for side, low, high, shared in ((0, first, middle, anchor - HALF), (1, middle, end, anchor)):
                some = np.flatnonzero(high > low)
                low, high, shared, own = low[some], high[some], shared[some], row[some]
                bucket = block.hashes(shared, shared + ANCHOR + HALF) ^ np.uint64(side)
                stops = high + WINDOW - 1
                sizes = stops - low
                places = np.concatenate([[0], np.cumsum(sizes)])
                content = block.data[np.arange(places[-1]) + np.repeat(low - places[:-1], sizes)]
                texts = pa.Array.from_buffers(pa.binary(), len(low), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(content)])
                ids = batch["doc_id"].take(pa.array(block.first + own))
                columns = [pa.array(bucket.view(np.int64)), ids, pa.array(low - block.offsets[own]), pa.array((anchor[some] - low).astype(np.int32)), texts]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "doc_id", "start", "lead", "bytes"])


def _first_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of each window of the open segments, and where it stands first in a block."""
    for batch in batches:
        lists, ids = batch["open"], batch["doc_id"].to_numpy()
        counts, at = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        for block in text_blocks(batch["text"]):
            a, b = counts[: block.first].sum(), counts[: block.first + block.rows].sum()
            row, windows = np.repeat(np.arange(block.rows), counts[block.first : block.first + block.rows]), at[a:b] & 255
            inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            row, start = np.repeat(row, windows), np.repeat(at[a:b] >> 16, windows) + inner
            place = start + block.offsets[row]
            whole, half = (block.hashes(place, place + size).view(np.int64) for size in (WINDOW, WINDOW // 2))
            doc = ids[block.first + row]
            order = np.lexsort([start, doc, half, whole])
            new = np.ones(len(order), bool)
            new[1:] = (whole[order[1:]] != whole[order[:-1]]) | (half[order[1:]] != half[order[:-1]])
            yield pa.RecordBatch.from_arrays([pa.array(c[order[new]]) for c in (whole, half, doc, start)], ["whole", "half", "doc_id", "start"])


def _sorted_suffixes(table: pa.Table) -> pa.Table | None:
    """Sort the windows of whole buckets; those equal to an earlier one come back as runs."""
    bucket = table["bucket"].to_numpy()
    same = bucket[1:] == bucket[:-1]
    some = np.flatnonzero(np.append(same, False) | np.append(False, same))
    if not len(some):
        return None
    table = table.take(pa.array(some)).combine_chunks()
    block = next(text_blocks(table["bytes"], 1 << 62))
    sizes = np.diff(block.offsets) - WINDOW + 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = block.offsets[row] + inner
    # Eight bytes from each position on, as one number that sorts like them.
    eight = np.concatenate([block.data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] << np.uint64(8 * step) | eight[step:]
    # Ranks of the middle bytes, for one position in 32, counted from the anchor.
    shift = (table["lead"].to_numpy()[row] - inner) % ANCHOR
    sample, place = np.unique(at + shift, return_inverse=True)
    keys = np.stack([eight[sample + step] for step in (*range(0, AROUND - 8, 8), AROUND - 8)])
    order = np.lexsort(keys[::-1])
    rank = np.empty(len(sample), np.int64)
    rank[order] = np.cumsum(np.append(False, (keys[:, order[1:]] != keys[:, order[:-1]]).any(0)))
    ends = [eight[at + step] for step in (0, 8, 16, 24, WINDOW - 32, WINDOW - 24, WINDOW - 16, WINDOW - 8)]
    ids, start = table["doc_id"].to_numpy()[row], table["start"].to_numpy()[row] + inner
    # In text that repeats itself, windows can have equal samples at different places.
    keys = [*ends[:4], rank[place] * ANCHOR + shift, *ends[4:]]
    order = np.lexsort([start, ids, *keys[::-1]])
    equal = np.ones(len(order) - 1, bool)
    for key in keys:
        equal &= key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(order), bool)
    again[order[1:][equal]] = True
    again = np.flatnonzero(again)
    if not len(again):
        return None
    new = np.append(True, (np.diff(again) > 1) | (np.diff(row[again]) > 0))
    firsts = again[new]
    windows = np.diff(np.append(np.flatnonzero(new), len(again)))
    return pa.table({"doc_id": ids[firsts], "at": start[firsts] << 16 | windows})


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lists = batch["text"].cast(pa.large_binary()), batch["runs"]
        columns: list[list] = [[], [], [], [], []]
        for text, runs in zip(texts, lists, strict=True):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            at = np.array(runs.values.to_numpy() if runs.is_valid else (), np.int64)
            firsts, at = ~at[at < 0], at[at >= 0]
            if len(firsts):
                # Runs of whole segments, less the windows that stand here first.
                np.add.at(edges, at >> 16, 1)
                np.add.at(edges, (at >> 16) + (at & 255), -1)
                again = np.cumsum(edges) > 0
                again[firsts] = False
                at, edges = np.flatnonzero(again) << 16 | 1, np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, at >> 16, 1)
            np.add.at(edges, (at >> 16) + (at & 255) + WINDOW - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = data[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            for column, value in zip(columns, (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept), strict=True):
                column.append(value)
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept``, the bytes that stay.

    Texts are UTF-8 bytes, null ones empty. Earlier means a smaller doc_id, or the
    same text and an earlier start; windows are judged on the input. ``kept`` may
    begin or end within a character. A doc_id names one text: repeated rows get
    equal results and are no repeats of each other. Rows without a doc_id have no
    place in the order and stay whole. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    placed = docs.where("doc_id IS NOT NULL")
    found = materialize(_repeats(_all_segments(placed.where(F.octet_length("text") >= WINDOW))))
    # Both joins below read this one exchange of the texts.
    texts = placed.repartition("doc_id")
    crowds = F.broadcast(materialize(found.where("open").groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor")))

    def with_open(segments_: DataFrame) -> DataFrame:
        open_ = segments_.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("at").alias("open"))
        return texts.join(open_, F.col("doc_id") == F.col("id")).select("doc_id", "text", "open").dropDuplicates(["doc_id"])

    contexts = with_open(found.where("open").join(crowds, "anchor", "left_anti"))
    contexts = contexts.mapInArrow(_contexts, "bucket bigint, doc_id bigint, start bigint, lead int, bytes binary")
    others = by_whole_groups(contexts, ["bucket"], _sorted_suffixes, "doc_id bigint, at bigint")
    crowded = found.where("open").join(crowds, "anchor", "left_semi").select("doc_id", "at")
    firsts = with_open(crowded).mapInArrow(_first_windows, "whole bigint, half bigint, doc_id bigint, start bigint")
    firsts = firsts.groupBy("whole", "half").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("first.doc_id", F.bitwise_not("first.start").alias("at"))
    runs = found.where("NOT open").select("doc_id", "at").union(others).union(crowded).union(firsts)
    runs = runs.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("at").alias("runs"))
    result = texts.join(runs, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "runs")
    result = result.union(docs.where("doc_id IS NULL").select("*", F.lit(None).cast("array<bigint>").alias("runs")))
    return result.mapInArrow(_kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
