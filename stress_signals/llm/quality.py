"""Quality rules: counts that junk fails, then a calibrated classifier of hashed n-grams.

The classifier is a logistic regression on the mean weight of a text's hashed
words and hashed 4-byte grams. It is fitted with numpy on a bounded sample of
labelled rows; a part of the sample that the fit doesn't see calibrates its
probabilities. Scoring runs in Arrow batches over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stress_signals.llm.samples import labelled_texts
from stress_signals.llm.texts import TextBlock, mix, per_row, text_blocks

BITS = 16
GRAM = 4
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Features are frequencies; this factor brings their weights to a common size.
SCALE = 30.0
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, score double"
)


@dataclass(frozen=True)
class QualityModel:
    """Weights by hashed word, then by hashed gram; slope and shift turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def _features(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, then for grams: the feature of each occurrence, and each text's offsets in them."""
    starts, ends, offsets = block.words()
    yield (block.hashes(starts, ends) >> np.uint64(64 - BITS)).astype(np.int64), offsets
    grams, starts = block.grams(GRAM)
    yield (grams >> np.uint64(64 - BITS)).astype(np.int64) + (1 << BITS), np.searchsorted(starts, block.offsets)


def _margins(block: TextBlock, model: QualityModel) -> np.ndarray:
    total = np.full(block.rows, model.bias)
    for found, offsets in _features(block):
        total += SCALE * per_row(model.weights[found], offsets) / np.maximum(np.diff(offsets), 1)
    return total


def fit_quality(sample: pa.Table, steps: int = 150, penalty: float = 1e-4) -> QualityModel:
    """Fit on columns ``label`` (0 or 1) and ``text``. One class alone or no rows give a constant model."""
    labels = sample["label"].to_numpy().astype(float)
    size = 2 << BITS
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(size, np.float32), 0.0, 0.0, 30.0 if labels.sum() or not len(labels) else -30.0)
    index, value, row = [], [], []
    for block in text_blocks(sample["text"]):
        for found, offsets in _features(block):
            counts = np.diff(offsets)
            rows = np.repeat(np.arange(block.rows), counts)
            keys, times = np.unique(rows * size + found[: len(rows)], return_counts=True)
            index.append(keys % size)
            row.append(keys // size + block.first)
            value.append(SCALE * times / counts[keys // size])
    index, value, row = map(np.concatenate, (index, value, row))
    held = np.arange(len(labels)) % 4 == 3
    share = np.where(labels == 1, 0.5 / max(1, labels[~held].sum()), 0.5 / max(1, (1 - labels[~held]).sum())) * ~held
    weights, bias = np.zeros(size), 0.0
    speed, scale = np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):  # Adam on the whole sample
        margins = np.bincount(row, value * weights[index], len(labels)) + bias
        error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels) * share
        slope = np.bincount(index, value * error[row], size) + penalty * weights
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
        bias -= 0.5 * error.sum()
    margins = np.bincount(row, value * weights[index], len(labels)) + bias
    return QualityModel(weights.astype(np.float32), float(bias), *_calibrate(margins[held], labels[held]))


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-out margins, by Newton's method."""
    x = np.stack([margins, np.ones(len(margins))], 1)
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        found = found - np.clip(np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (found - [1, 0])), -1, 1)
    return float(found[0]), float(found[1])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of them are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | later, later


def _rules(block: TextBlock) -> dict[str, np.ndarray]:
    starts, ends, offsets = block.words()
    words = block.hashes(starts, ends)
    row = np.repeat(np.arange(block.rows), np.diff(offsets))
    chars = (~np.isin(block.data >> 6, 2)) & ~np.isin(block.data, (9, 10, 11, 12, 13, 32))
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        inside = np.flatnonzero(row[2:] == row[:-2])
        triples = mix(words[inside] + mix(words[inside + 1] + mix(words[inside + 2] + row[inside].astype(np.uint64))))
        again = inside[_repeats(triples)[0]]
        for step in range(3):
            repeated[again + step] = True
    breaks = np.flatnonzero(block.data == 10)
    begins = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    begins = begins[begins < len(block.data)]
    begins = begins[block.data[begins] != 10]
    limits = np.unique(np.concatenate([breaks, block.offsets[1:]]))
    stops = limits[np.searchsorted(limits, begins, "right")]
    full = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops = begins[full], stops[full]
    line_row = block.row_of(begins)
    later = _repeats(mix(block.hashes(begins, stops) + line_row.astype(np.uint64)))[1]
    return {
        "n_words": np.diff(offsets),
        "word_chars": per_row(chars, block.offsets),
        "n_symbols": per_row(SYMBOLS[block.data], block.offsets),
        "n_dup_lines": np.bincount(line_row[later], minlength=block.rows),
        "n_repeat_words": per_row(repeated, offsets),
    }


def quality_verdicts(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """One row per document: its rule counts, ``base_failed``, ``score`` and ``kept``.

    A text fails the base rules with fewer than 50 words, or when over half of
    its words lie in three-word windows that occur twice or more. ``kept`` is
    true for the others where the calibrated probability of good quality reaches
    ``threshold``. A null text counts as empty and fails. Other columns of
    ``docs`` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                found = _rules(block)
                failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
                good = model.probability(_margins(block, model))
                columns = [batch["doc_id"].slice(block.first, block.rows), *(pa.array(v, pa.int64()) for v in found.values())]
                columns += [pa.array(failed), pa.array(~failed & (good >= threshold)), pa.array(good)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *found, "base_failed", "kept", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, SCHEMA)


def classify_quality(docs: DataFrame, labels: DataFrame, rows: int = 1500, threshold: float = 0.5) -> DataFrame:
    """Fit on up to ``rows`` labelled texts of each class, then judge every document."""
    return quality_verdicts(docs, fit_quality(labelled_texts(docs, labels, "quality", rows)), threshold)
