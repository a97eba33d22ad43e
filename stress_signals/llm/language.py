"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text finds the longest match
from any point of a new text. Reading on from where a match ends parses the text
into phrases. The fewer phrases a language needs, each weighed by the bits that
name a place in its labelled text, the nearer the text is to that language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stress_signals.llm.samples import labelled_texts
from stress_signals.llm.texts import per_row, text_blocks

UNDETERMINED = "und"
#: Words whose phrases one task remembers before it starts afresh.
REMEMBERED = 300_000
#: Signs and digits tell nothing about a language.
_LETTERS = re.compile(r"[^\W\d_]{1,64}")
#: Bytes of text whose new words are parsed together.
PORTION = 1 << 21


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, in lower case; runs of over 64 letters come in pieces."""
    return _LETTERS.findall(text.lower())


class SuffixAutomaton:
    """All substrings of a text: following its characters from state 0 succeeds for exactly these.

    Its steps lie in sorted arrays, so that many words are followed at once.
    """

    def __init__(self, text: str):
        self.bits = float(np.log2(len(text) + 2))
        steps: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for char in text:
            state = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and char not in steps[at]:
                steps[at][char] = state
                at = link[at]
            if at >= 0:
                reached = steps[at][char]
                if length[at] + 1 < length[reached]:
                    copy = len(steps)
                    steps.append(dict(steps[reached]))
                    length.append(length[at] + 1)
                    link.append(link[reached])
                    while at >= 0 and steps[at].get(char) == reached:
                        steps[at][char] = copy
                        at = link[at]
                    link[reached] = copy
                    reached = copy
                link[state] = reached
            last = state
        keys = np.array([(state << 21) + ord(char) for state, own in enumerate(steps) for char in own], np.int64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._reached = np.array([reached for own in steps for reached in own.values()], np.int64)[order]

    def _follow(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The states reached from ``states``, -1 where a character leads nowhere."""
        if not len(self._keys):
            return np.full(len(states), -1)
        wanted = (states << 21) + chars
        place = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[place] == wanted, self._reached[place], -1)

    def phrases(self, words: list[str]) -> np.ndarray:
        """Number of longest matches that parse each word; an unknown character is a phrase of its own."""
        words_chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        length = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-length, kind="stable")
        begins, longest_first = (np.cumsum(length) - length)[order], -length[order]
        states, counts = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
        for step in range(int(length.max(initial=0))):
            open_ = int(np.searchsorted(longest_first, -step))
            chars = words_chars[begins[:open_] + step]
            found = self._follow(states[:open_], chars)
            lost = np.flatnonzero(found < 0)
            counts[lost] += 1
            found[lost] = np.maximum(self._follow(np.zeros(len(lost), np.int64), chars[lost]), 0)
            states[:open_] = found
        result = np.empty_like(counts)
        result[order] = counts
        return result


def fit_languages(sample: pa.Table, chars: int = 60_000) -> dict[str, SuffixAutomaton]:
    """An automaton of up to ``chars`` characters of lower-case text for each ``label`` of the sample.

    Every text gives an equal part. Nothing is learned of labels whose texts hold no letter.
    """
    texts: dict[str, list[str]] = {}
    for label, text in zip(sample["label"].to_pylist(), sample["text"].to_pylist(), strict=True):
        if words := words_of(text):
            texts.setdefault(label, []).append(" ".join(words))
    parts = {label: sorted(own, key=len) for label, own in sorted(texts.items())}
    learned = {}
    for label, own in parts.items():
        taken, left = [], chars
        for done, text in enumerate(own):
            taken.append(text[: left // (len(own) - done)])
            left -= len(taken[-1])
        learned[label] = SuffixAutomaton(" ".join(taken))
    return learned


def predict_languages(docs: DataFrame, languages: dict[str, SuffixAutomaton]) -> DataFrame:
    """Columns doc_id, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    Phrases end with their word, so each distinct word is parsed once. ``score``
    is the saving against the second-best language, from 0 to 1. Texts that are
    null or hold no letter get ``und`` and 0; ties go to the first language by name.
    """
    names = sorted(languages)
    bits = np.array([languages[n].bits for n in names])
    parsers = docs.sparkSession.sparkContext.broadcast([languages[n] for n in names])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        phrases = np.zeros((0, len(names)))
        for batch in batches:
            for block in text_blocks(batch["text"], PORTION):
                own = batch.slice(block.first, block.rows)
                texts = [text or "" for text in own["text"].to_pylist()]
                lettered = np.array([bool(names) and any(map(str.isalpha, text)) for text in texts])
                words = [words_of(text) if has else [] for text, has in zip(texts, lettered, strict=True)]
                if len(known) > REMEMBERED:
                    known, phrases = {}, phrases[:0]
                new = [word for word in set().union(*words) if word not in known]
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                    spaced = [" " + word for word in new]
                    phrases = np.concatenate([phrases, np.stack([p.phrases(spaced) for p in parsers.value], 1)])
                offsets = np.cumsum([0, *map(len, words)])
                numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, offsets[-1])
                found, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
                if lettered.any():
                    needed = np.stack([per_row(phrases[numbers, i], offsets) * bits[i] for i in range(len(names))], 1)[lettered]
                    found[lettered] = np.array(names, object)[needed.argmin(1)]
                    least = np.sort(needed, 1)
                    scores[lettered] = 1 - least[:, 0] / least[:, 1] if len(names) > 1 else 1.0
                yield pa.RecordBatch.from_arrays([own["doc_id"], pa.array(found, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def identify_languages(docs: DataFrame, learn_from: DataFrame, rows: int = 60) -> DataFrame:
    """Learn from up to ``rows`` texts of each ``lang`` in ``learn_from``, then label every document."""
    sample = labelled_texts(learn_from, learn_from, "lang", rows)
    return predict_languages(docs, fit_languages(sample))
