"""Toxicity by positive-unlabelled learning.

Confirmed toxic texts are the positives; everything else is unlabelled text that
may hold toxic texts too. Words and short byte grams that are several times as
frequent in the positives become features. A logistic model of their presence is
fitted with numpy under the non-negative risk estimator, which corrects the risk
of the unlabelled part by the share of toxic texts in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stress_signals.llm.samples import labelled_texts
from stress_signals.llm.texts import TextBlock, text_blocks

GRAMS = (5, 6)
_TABLE_BITS = 20
_SLOT_BITS = 23


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes with their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        """Marks the top bits of all features, to pass over most others at once."""
        marks = np.zeros(1 << _TABLE_BITS, bool)
        marks[(self.features >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
        return marks


def _lower(block: TextBlock) -> TextBlock:
    """The same texts with ASCII letters in lower case and other ASCII signs as spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[:128][[not chr(c).isalnum() for c in range(128)]] = 32
    return TextBlock(block.first, table[block.data], block.offsets)


def _occurrences(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature hashes with the positions where they begin: words, then grams within one text."""
    starts, ends, _ = block.words()
    yield block.hashes(starts, ends), starts
    for length in GRAMS:
        yield block.grams(length)


def _present(block: TextBlock, features: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and feature numbers, once for each feature that a text holds."""
    rows, numbers = [], []
    for hashes, positions in _occurrences(block):
        near = np.flatnonzero(marks[(hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
        place = np.minimum(np.searchsorted(features, hashes[near]), len(features) - 1)
        hit = features[place] == hashes[near]
        rows.append(block.row_of(positions[near[hit]]))
        numbers.append(place[hit])
    pairs = np.unique(np.concatenate(rows) * len(features) + np.concatenate(numbers))
    return pairs // len(features), pairs % len(features)


def _text_counts(texts: pa.ChunkedArray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The feature hashes that occur in ``least`` texts or more, and in how many of them.

    Most hashes are rare. A first pass counts texts by hash slot, which is never
    below the count of any hash in it; the second keeps only hashes of full slots.
    """
    slots = np.zeros(1 << _SLOT_BITS, np.int32)
    for found in _each_text(texts):
        slots[found >> np.uint64(64 - _SLOT_BITS)] += 1
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, times = np.unique(np.concatenate([keys[:0], *waiting]), return_counts=True)
        both, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
        return both, np.bincount(place, np.concatenate([counts, times]), len(both)).astype(np.int64)

    for found in _each_text(texts):
        waiting.append(np.unique(found[slots[found >> np.uint64(64 - _SLOT_BITS)] >= least]))
        if sum(map(len, waiting)) > 1 << 21:
            keys, counts = merged()
            waiting = []
    keys, counts = merged()
    return keys[counts >= least], counts[counts >= least]


def _each_text(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The feature hashes of one text after the other."""
    for block in text_blocks(texts):
        block = _lower(block)
        for row in range(block.rows):
            own = TextBlock(0, block.data[block.offsets[row] : block.offsets[row + 1]], block.offsets[row : row + 2] - block.offsets[row])
            yield np.concatenate([h for h, _ in _occurrences(own)])


def _text_shares(texts: pa.ChunkedArray, features: np.ndarray) -> np.ndarray:
    """The share of texts that hold each feature."""
    marks = ToxicityModel(features, np.zeros(len(features)), 0.0).table()
    times = np.zeros(len(features), np.int64)
    for block in text_blocks(texts):
        times += np.bincount(_present(_lower(block), features, marks)[1], minlength=len(features))
    return times / len(texts)


def _presence(texts: pa.ChunkedArray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Rows and feature numbers of all texts, and how many texts there are."""
    marks = ToxicityModel(features, np.zeros(len(features)), 0.0).table()
    rows, numbers = [], []
    for block in text_blocks(texts):
        r, n = _present(_lower(block), features, marks)
        rows.append(r + block.first)
        numbers.append(n)
    return np.concatenate(rows), np.concatenate(numbers), len(texts)


def fit_toxicity(
    positives: pa.ChunkedArray, unlabelled: pa.ChunkedArray, prior: float, min_texts: int = 12, lift: float = 3.5, steps: int = 400
) -> ToxicityModel:
    """Fit on toxic and unlabelled texts; ``prior`` is the share of toxic texts among the latter.

    A feature occurs in ``min_texts`` positives at least, and ``lift`` times as
    often as in unlabelled text. Without any, every text scores the prior.
    """
    base = float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    if not len(positives) or not len(unlabelled):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), base)
    keys, counts = _text_counts(positives, min_texts)
    if not len(keys):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), base)
    keys = keys[counts / len(positives) >= lift * _text_shares(unlabelled, keys)]
    if not len(keys):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), base)
    toxic, mixed = _presence(positives, keys), _presence(unlabelled, keys)
    weights, bias = np.zeros(len(keys)), base
    speed, scale = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)

    def risk(sample, target: int) -> tuple[float, np.ndarray]:
        """Mean sigmoid loss of calling every text ``target`` (1 or -1), and its gradient."""
        rows, numbers, size = sample
        margins = np.bincount(rows, weights[numbers], size) + bias
        loss = 1 / (1 + np.exp(np.clip(target * margins, -30, 30)))
        back = -target * loss * (1 - loss) / size
        return loss.mean(), np.append(np.bincount(numbers, back[rows], len(keys)), back.sum())

    for step in range(1, steps + 1):
        (_, up), (wrong, down), (all_risk, all_down) = risk(toxic, 1), risk(toxic, -1), risk(mixed, -1)
        # The corrected risk of clean texts can't be negative; where it is, the step undoes it.
        clean = all_risk - prior * wrong
        slope = prior * up + (all_down - prior * down) if clean >= 0 else prior * down - all_down
        slope = slope + np.append(1e-5 * weights, 0)
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        move = 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], float(bias - move[-1])
    return ToxicityModel(keys, weights, bias)


def _batch_scores(texts: pa.Array, model: ToxicityModel, marks: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(texts))
    for block in text_blocks(texts):
        rows, numbers = _present(_lower(block), model.features, marks)
        margins = np.bincount(rows, model.weights[numbers], block.rows) + model.bias
        scores[block.first : block.first + block.rows] = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
    return scores


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns doc_id, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) of every document.

    Whole texts are read. Null and empty texts hold no feature and get the score
    of a text without any. Other columns of ``docs`` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = model.table()
        for batch in batches:
            scores = _batch_scores(batch["text"], model, marks)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = model.table()
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(batch["text"], model, marks) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def learn_toxicity(docs: DataFrame, labels: DataFrame, positives: int = 2500, unlabelled: int = 10_000) -> ToxicityModel:
    """Fit on a bounded sample: toxic rows of ``labels``, and documents drawn whatever their label.

    The prior is the share of toxic rows among the labelled ones. Only
    ``docs`` and ``labels`` rows that may be learned from should be given.
    """
    known = labels.where("toxic IS NOT NULL")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = labelled_texts(docs, known.where("toxic = 1"), "toxic", positives)
    drawn = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(unlabelled)
    mixed = labelled_texts(docs, drawn.withColumn("any", F.lit(0)), "any", unlabelled)
    return fit_toxicity(_distinct(toxic), _distinct(mixed), prior)


def _distinct(sample: pa.Table) -> pa.ChunkedArray:
    """Each text once, so that copies don't pass for evidence."""
    return sample.select(["text"]).group_by("text").aggregate([])["text"]
