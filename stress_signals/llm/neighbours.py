"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions several times over. Each projection is
shifted at random within a grid whose Hilbert curve puts all rows in one order.
The orders are cut into blocks of even size. A query meets the rows of the blocks
around its own place on every curve, and the nearest of all of these are kept by
their true distance.

Rows with equal vectors would crowd these blocks, so they go through the search as
one, with as many of their smallest ids as an answer can hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.session import materialize

DIMS = 8
BITS = 4
#: Rows in a block of a curve.
BLOCK = 2048
FIT_ROWS = 2000


def usable(vector: str) -> Column:
    """Not null or zero, and without null or non-finite parts."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers, by Skilling's transposition."""
    cells = cells.astype(np.int64).copy()
    dims, top = cells.shape[1], 1 << (bits - 1)
    level = top
    while level > 1:
        low = level - 1
        for i in range(dims):
            high = (cells[:, i] & level) != 0
            swap = np.where(high, 0, (cells[:, 0] ^ cells[:, i]) & low)
            cells[:, 0] ^= np.where(high, low, swap)
            cells[:, i] ^= swap
        level >>= 1
    for i in range(1, dims):
        cells[:, i] ^= cells[:, i - 1]
    flips, level = np.zeros(len(cells), np.int64), top
    while level > 1:
        flips ^= np.where((cells[:, -1] & level) != 0, level - 1, 0)
        level >>= 1
    cells ^= flips[:, None]
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = keys << 1 | cells[:, i] >> bit & 1
    return keys


class Curves:
    """Projections, their scale as fitted on a sample, and shifts; the same for all rows of one length."""

    def __init__(self, count: int, sample: np.ndarray):
        draw = np.random.default_rng(7)
        self.axes = [np.linalg.qr(draw.normal(size=(sample.shape[1], min(DIMS, sample.shape[1]))))[0] for _ in range(count)]
        self.centre = [(sample @ a).mean(0) for a in self.axes]
        self.spread = [(sample @ a).std(0) + 1e-12 for a in self.axes]
        self.shifts = draw.random((count, DIMS))

    def keys(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """A column of keys for each curve; the fraction parts rows that share a cell, by their ids."""
        part = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)) / float(1 << 20)
        found = []
        for axes, centre, spread, shift in zip(self.axes, self.centre, self.spread, self.shifts, strict=True):
            even = 1 / (1 + np.exp(-1.702 * np.clip((vectors @ axes - centre) / spread, -20, 20)))
            cells = np.floor((even + shift[: axes.shape[1]]) / 2 * ((1 << BITS) - 1e-6))
            found.append(hilbert_keys(cells, BITS) + part)
        return np.stack(found, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _distinct(rows: DataFrame, most: int) -> DataFrame:
    """One row for each vector: ``id``, a hash of it, its ``most`` smallest ``ids``, and whether any of its rows asks."""
    first = Window.partitionBy("v", "asks").orderBy("own")
    some = rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= most)
    groups = some.groupBy("v").agg(F.slice(F.array_sort(F.array_distinct(F.collect_list("own"))), 1, most).alias("ids"), F.max("asks").alias("asks"))
    return groups.select(F.xxhash64("v").alias("id"), "v", "asks", "ids", F.size("v").alias("dims"))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, neighbours: int = 10, curves: int = 14, reach: float = 0.1, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Columns query_id, rank, vec_id and ``score``, the Euclidean distance in double precision.

    Rows where ``is_query`` holds look for their nearest ``neighbours`` among all
    other rows of their length. On each of ``curves`` orders a query sees at least
    the share ``reach`` of all distinct vectors around its place; the recall depends on these
    two alone, not on the number of rows. Equal vectors are always found. Unusable vectors take no part. Repeated
    ids are one row if their vectors agree. Ties go to the smaller id.
    """
    rows = vectors.where(usable(vector) & F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("own"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    asking = rows.where("asks").select(F.col("own").alias("query_id"), F.xxhash64("v").alias("id")).distinct()
    # A row that asks is no answer to itself, so one more than the answer holds is kept.
    rows = materialize(_distinct(rows.distinct(), neighbours + 1))
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("dims", "v").toArrow()
    sizes = {r["dims"]: r["count"] for r in rows.groupBy("dims").count().collect()}
    fitted = {}
    for dims in sizes:
        own = drawn.filter(pa.compute.equal(drawn["dims"], dims))
        fitted[dims] = Curves(curves, _matrix(own["v"]) if len(own) else np.random.default_rng(1).normal(size=(100, dims)))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in batch["dims"].unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch["dims"], dims))
                keys = fitted[dims].keys(_matrix(own["v"]), own["id"].to_numpy())
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*own.columns, lists], [*batch.schema.names, "keys"])

    kind = dict(rows.dtypes)["v"]
    keyed = rows.mapInArrow(order, f"id bigint, v {kind}, asks boolean, ids array<bigint>, dims int, keys array<double>")
    placed = keyed.select("dims", F.posexplode("keys").alias("curve", "key"))
    most = max(sizes.values(), default=1)
    blocks = max(1, math.ceil(most / BLOCK))
    cuts = placed.groupBy("dims", "curve").agg(F.percentile_approx("key", [i / blocks for i in range(1, blocks)] or [0.5], 100 * blocks).alias("cuts"))
    bounds = {(r["dims"], r["curve"]): np.array(r["cuts"]) if blocks > 1 else np.zeros(0) for r in cuts.collect()}
    beside = math.ceil((reach * blocks - 1) / 2) if blocks > 1 else 0

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack(batch["keys"].to_numpy(zero_copy_only=False))
            ids, asks, dims = np.arange(len(keys)), batch["asks"].to_numpy(zero_copy_only=False), batch["dims"].to_numpy()
            for curve in range(keys.shape[1]):
                at = np.zeros(len(keys), np.int64)
                for d in np.unique(dims):
                    at[dims == d] = np.searchsorted(bounds[d, curve], keys[dims == d, curve], "right")
                takes = [(ids, at, False)]
                for step in range(-beside, beside + 1):
                    # At an end of the curve the window moves inwards, so that it keeps its size.
                    centre = np.clip(at, beside, max(beside, blocks - 1 - beside))
                    near = asks & (centre + step < blocks)
                    takes.append((ids[near], (centre + step)[near], True))
                for some, block, asking in takes:
                    columns = [batch[c].take(pa.array(some)) for c in ("id", "v", "ids", "dims")]
                    columns += [pa.array(np.full(len(some), curve), pa.int32()), pa.array(block, pa.int32()), pa.array(np.full(len(some), asking))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "v", "ids", "dims", "curve", "block", "asking"])

    met = keyed.mapInArrow(spread, f"id bigint, v {kind}, ids array<bigint>, dims int, curve int, block int, asking boolean")

    def rank(group: pa.Table) -> pa.Table:
        asking = group.filter(group["asking"])
        others = group.filter(pa.compute.invert(group["asking"]))
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asking) and len(others):
            a, b, ids = _matrix(asking["v"]), _matrix(others["v"]), others["id"].to_numpy()
            squares = (b**2).sum(1)
            lists = others["ids"].combine_chunks()
            members, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for query, vector_ in zip(asking["id"].to_numpy(), a, strict=True):
                rough = squares - 2 * (b @ vector_)
                rough[ids == query] = np.inf
                if len(rough) > neighbours:
                    edge = np.partition(rough, neighbours - 1)[neighbours - 1]
                    near = np.flatnonzero(rough <= edge + 1e-9 * (1 + abs(edge) + vector_ @ vector_))
                else:
                    near = np.arange(len(rough))
                near = near[ids[near] != query]
                exact = np.sqrt(((b[near] - vector_) ** 2).sum(1))
                count = sizes[near]
                own = members[np.repeat(starts[near] - np.cumsum(count) + count, count) + np.arange(count.sum())]
                exact = np.repeat(exact, count)
                best = np.lexsort((own, exact))[:neighbours]
                found.append((np.full(len(best), query), own[best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.table(dict(zip(("id", "vec_id", "score"), columns, strict=True)))

    nearest = met.groupBy("dims", "curve", "block").applyInArrow(rank, "id bigint, vec_id bigint, score double")
    equal = rows.where("asks").select("id", F.explode("ids").alias("vec_id"), F.lit(0.0).alias("score"))
    answers = nearest.union(equal).groupBy("id").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, neighbours + 1).alias("answers"))
    nearest = asking.join(answers, "id").select("query_id", F.inline("answers")).where("vec_id <> query_id")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        nearest.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )
