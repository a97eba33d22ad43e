"""Work on many small groups within one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def by_whole_groups(df: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``work`` to tables of many groups at once, each group whole. A task streams through its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            last = _ends(held, keys)[-2] if len(held) else 0
            if last:
                if (result := work(held.slice(0, last).combine_chunks())) is not None:
                    yield from result.combine_chunks().to_batches()
                held = held.slice(last)
        if held is not None and len(held) and (result := work(held.combine_chunks())) is not None:
            yield from result.combine_chunks().to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def by_group(df: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each group, for groups that are small."""

    def each(table: pa.Table) -> pa.Table | None:
        ends = _ends(table, keys)
        results = [r for a, b in zip(ends, ends[1:], strict=False) if (r := work(table.slice(a, b - a))) is not None]
        return pa.concat_tables(results) if results else None

    return by_whole_groups(df, keys, each, schema)


def _ends(table: pa.Table, keys: list[str]) -> list[int]:
    """0, then where each run of equal keys ends."""
    change = np.zeros(len(table) - 1, bool)
    for key in keys:
        values = table[key].to_numpy()
        change |= values[1:] != values[:-1]
    return [0, *(np.flatnonzero(change) + 1).tolist(), len(table)]


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it is connected with."""
    root = np.arange(len(linked))
    for start in range(len(linked)):
        if root[start] != start or not linked[start].any():
            continue
        edge = np.zeros(len(linked), bool)
        edge[start] = True
        seen = edge.copy()
        while edge.any():
            edge = linked[edge].any(0) & ~seen
            seen |= edge
        root[seen] = np.minimum(root[seen], start)
    return root
