"""Words, lines and hashes of UTF-8 text columns, taken from whole Arrow buffers.

A column is cut into blocks of whole texts. One running sum per block gives the
hash of any byte range in constant time, so that words, lines, n-grams and long
windows are all compared by 64-bit hashes without creating Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: tab to carriage return, and space.
SPACES = (9, 10, 11, 12, 13, 32)
IS_SPACE = np.isin(np.arange(256), SPACES)
BLOCK_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_CODES = np.random.default_rng(20240701).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, for exponents up to ``length``."""
    table = _powers.get(base)
    if table is None or len(table) <= length:
        steps = np.full(max(length + 1, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can pick a bucket."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for every row i."""
    if values.dtype.kind == "f":
        # Each row is summed by itself, so that its neighbours don't change how it is rounded.
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        return np.bincount(rows, values[offsets[0] : offsets[-1]], len(offsets) - 1)
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


class TextBlock:
    """Some whole texts: their bytes end to end, and ``offsets`` where each begins and ends."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets
        self.rows = len(offsets) - 1
        self._sums: np.ndarray | None = None

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash of the bytes of each range; equal bytes have equal hashes wherever they stand."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_CODES[self.data] * _power_table(_MULTIPLIER, len(self.data))[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * _power_table(_INVERSE, len(self.data))[starts])

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` bytes within one text, and where they begin."""
        inside = np.ones(len(self.data), bool)
        for step in range(1, length):
            inside[np.maximum(self.offsets[1:] - step, 0)[self.offsets[1:] >= step]] = False
        starts = np.flatnonzero(inside)
        return self.hashes(starts, starts + length), starts

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and the offsets of each text's words in them."""
        inside = ~IS_SPACE[self.data]
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        before[self.offsets[self.offsets < len(inside)]] = False
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        after[self.offsets[self.offsets > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, self.offsets)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string or binary column into blocks of about ``limit`` bytes; nulls are empty texts.

    A longer text is a block of its own, whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.cast(pa.large_binary())
    if values.null_count:
        values = pc.fill_null(values, b"")
    _, where, content = values.buffers()
    if not len(values):
        return
    offsets = np.frombuffer(where, np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(values):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield TextBlock(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop
