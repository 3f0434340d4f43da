"""Byte-level BPE from a public rank file, for texts of any kind and length."""

from __future__ import annotations

import base64

import numpy as np
import regex
import tiktoken

# How the vocabulary's texts are cut before merging (part of its definition).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANKS = 50_000
_BLANKS = regex.compile(r"\p{White_Space}{%d,}" % LONG_BLANKS)


def load_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 and rank in each line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class ByteBpe:
    """The token ids of texts, and how many bytes each token stands for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        # Merges a piece that is already cut out.
        self.piece = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; strings of special tokens are plain text.

        The pattern's search fails on very long runs of blanks.  They are cut
        out where it would cut them: before the last blank, which may belong to
        the word behind it, or at the end of the text.
        """
        if len(text) < LONG_BLANKS:
            return np.array(self.encoding.encode_ordinary(text), np.int64)
        ids, at = [], 0
        for run in _BLANKS.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self.encoding.encode_ordinary(text[at:run.start()])
            ids += self.piece.encode_ordinary(text[run.start():end])
            at = end
        return np.array(ids + self.encoding.encode_ordinary(text[at:]), np.int64)
