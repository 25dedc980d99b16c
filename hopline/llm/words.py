"""Vectorised word tokenisation that ignores case and punctuation."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from hopline.llm.arrays import hash_spans, lengths_to_offsets

# The CJK blocks, whose scripts do not separate words with spaces.
_IDEOGRAPHS = range(0x2E80, 0xA000)
# Maps each Basic Multilingual Plane code point to its lowercase form if it is a letter, mark or digit, otherwise 0.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in map(chr, range(0x10000))
    ],
    np.uint16,
)


def case_fold(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate and case-fold UTF-8 texts, padding each with a space on both sides.

    Returns the original code points, the lowercase code points with 0 for word separators, and the text offsets.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return (
        codepoints,
        _CASE_FOLD_TABLE.take(codepoints, mode="clip"),
        lengths_to_offsets([len(s) for s in padded]),
    )


class Words:
    """A tokenised batch of texts. A word is a run of letters, marks and digits, or a single ideograph.

    ``starts`` holds each word's offset into the ``points`` and ``folded`` arrays from :func:`case_fold`, and
    ``owners`` holds the index of its source text.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.points, self.folded, text_offsets = case_fold(texts)
        is_word_char = self.folded != 0
        is_joinable = is_word_char & (
            (self.folded < _IDEOGRAPHS.start) | (self.folded >= _IDEOGRAPHS.stop)
        )
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        self.lengths = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1 - self.starts
        self.owners = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self.starts, text_offsets))
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.folded, self.starts, self.lengths)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and ``length``-character prefix hash of each word longer than ``length``."""
        indices = np.flatnonzero(self.lengths > length)
        return self.owners[indices], ~hash_spans(
            self.folded, self.starts[indices], np.full(len(indices), length)
        )


class HashSet:
    """Immutable set of uniformly distributed 64-bit hashes, optimised for bulk lookups with a low hit rate."""

    _TABLE_BITS = 20

    def __init__(self, members: np.ndarray):
        self._order = np.argsort(members)
        self._sorted = members[self._order]
        self._occupied = np.zeros(1 << self._TABLE_BITS, bool)
        self._occupied[self._cells(members)] = True

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._TABLE_BITS).view(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the set and their indices in the original ``members``."""
        candidates = np.flatnonzero(self._occupied[self._cells(hashes)])
        positions = np.minimum(
            np.searchsorted(self._sorted, hashes[candidates]), len(self._sorted) - 1
        )
        is_match = self._sorted[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]
