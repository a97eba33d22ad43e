"""Token ids of whole texts by a byte-level BPE vocabulary, as the ``tokenizers`` library gives them."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The id that closes every document.
END = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest run of white space that tiktoken's backtracking split is given.
LONGEST_GAP = 10_000
_GAP = re.compile(r"\s{100,}+")


class BytePairTokenizer:
    """The vocabulary of a ``tokenizers`` JSON file, run by tiktoken, which is several times as fast.

    Such a file writes bytes as printable characters and numbers its tokens in
    the order of their merges, which are just the ranks that tiktoken needs. Its
    added tokens, such as an end-of-text mark, are found in texts too. Texts with
    a very long run of white space go to ``tokenizers`` itself.
    """

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        content = json.loads(vocabulary)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in added}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    @cached_property
    def exact(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary)

    def document_ids(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, then the closing id. A null text is empty."""
        text = text or ""
        if len(text) > LONGEST_GAP and max(map(len, _GAP.findall(text)), default=0) > LONGEST_GAP:
            ids = self.exact.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode(text, allowed_special="all")
        return np.array([*ids, END], "<u4")
