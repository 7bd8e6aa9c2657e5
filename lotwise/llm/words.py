"""Vectorized tokenization of a batch of texts into runs of letters, digits and symbols."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lotwise.llm.arrays import counts_to_offsets, hash_spans

SPACE, LETTER, DIGIT, SYMBOL, IDEOGRAPH = range(5)

# Kana and Han, which are written without spaces. All code points beyond the first two planes are treated as Han.
_UNSPACED_SCRIPT_RANGES = (
    slice(0x3040, 0x3100),
    slice(0x3400, 0xA000),
    slice(0x20000, None),
)
_MAX_CODE_POINT = 0x20000


class WordBatch(NamedTuple):
    """Per-word arrays in reading order, plus the batch's case-folded code points. Hashes are case-insensitive."""

    row: np.ndarray
    hash: np.ndarray
    kind: np.ndarray
    start: np.ndarray
    end: np.ndarray
    starts_upper: np.ndarray
    ends_upper: np.ndarray
    folded: np.ndarray

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and prefix hash of each alphabetic word longer than ``prefix_length``."""
        word_indices = np.flatnonzero(
            (self.end - self.start > prefix_length) & (self.kind == LETTER)
        )
        starts = self.start[word_indices]
        return self.row[word_indices], hash_spans(
            self.folded.view(np.uint8), 4 * starts, 4 * (starts + prefix_length)
        )


class WordSplitter:
    """Tokenizer backed by character lookup tables. Create one instance per task.

    If ``symbols`` is false, punctuation is treated as a delimiter and produces no tokens.
    """

    def __init__(self, symbols: bool) -> None:
        self._folded = np.arange(_MAX_CODE_POINT + 1, dtype="<u4")
        characters = self._folded.copy().view("<U1")
        self._kind = np.full(len(characters), SYMBOL if symbols else SPACE, np.uint8)
        self._kind[np.char.isspace(characters)] = SPACE
        self._kind[np.char.isalpha(characters)] = LETTER
        self._kind[np.char.isdecimal(characters)] = DIGIT
        for script_range in _UNSPACED_SCRIPT_RANGES:
            self._kind[script_range] = IDEOGRAPH
        self._upper = np.char.isupper(characters)
        self._folded[self._upper] = [
            ord(char.lower()[0]) for char in characters[self._upper].tolist()
        ]
        self._folded[ord("ς")] = ord("σ")

    def split(self, texts: Sequence[str]) -> WordBatch:
        """Tokenize all texts into words. Each ideograph is a separate word."""
        texts = [text.replace("ß", "ss") for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        lookup_indices = np.minimum(code_points, _MAX_CODE_POINT).astype(np.intp)
        kinds = self._kind[lookup_indices]
        boundaries = (
            np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == IDEOGRAPH)) + 1
        )
        word_runs = np.flatnonzero(kinds[boundaries] != SPACE)
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]
        folded = np.where(
            code_points < _MAX_CODE_POINT, self._folded[lookup_indices], code_points
        )
        counts = np.diff(
            np.searchsorted(
                starts,
                counts_to_offsets(
                    np.array([len(text) + 1 for text in texts], np.int64)
                ),
            )
        )
        return WordBatch(
            row=np.repeat(np.arange(len(texts)), counts),
            hash=hash_spans(folded.view(np.uint8), 4 * starts, 4 * ends),
            kind=kinds[starts],
            start=starts,
            end=ends,
            starts_upper=self._upper[lookup_indices[starts]],
            ends_upper=self._upper[lookup_indices[ends - 1]],
            folded=folded,
        )
