"""Load trained tokenizers and split texts into pre-tokens: substrings that a tokenizer encodes independently."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotwise.llm.arrays import to_utf8_buffer

Encoder = Callable[[list[str]], list[list[int]]]

_WORDS_PER_CALL = 2048
_PROBE_TEXT = " One  two, three.\n\nIt's 12.5%   of  café ▁ x\t y 日本 語 New York, McDonald of the END. "
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer backed by the broadcast bytes of a SentencePiece ``.model`` or Hugging Face ``.json`` file.

    ``spelling`` is a per-character normalization map. The tokenizer treats a word made only of its letters as one
    pre-token, separate from any trailing punctuation. Such words are normalized with the map and passed directly to
    the tokenizer's model, which is much faster than running the full pipeline.
    """

    content: Broadcast
    is_sentencepiece: bool
    spelling: dict[int, str] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a tokenizer file on the driver and broadcast it. Raise ``ValueError`` if its pieces span words."""
        base_vocab = cls(
            spark.sparkContext.broadcast(Path(path).read_bytes()),
            str(path).endswith(".model"),
        )
        candidates, probe = [base_vocab], _PROBE_TEXT
        if not base_vocab.is_sentencepiece:
            tokenizer = base_vocab._tokenizer()
            candidates.insert(
                0, replace(base_vocab, spelling=_build_normalization_map(tokenizer))
            )
            probe += " ".join(
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            )
        [expected] = base_vocab.encoder()([probe])
        for candidate in candidates:
            if (
                list(
                    chain(
                        *candidate.encode(
                            candidate.encoder(),
                            candidate.pre_tokens(pa.array([probe]))[0],
                        )
                    )
                )
                == expected
            ):
                return candidate
        raise ValueError(
            f"the tokenizer in {path} does not encode words independently of each other"
        )

    def encoder(self) -> Encoder:
        """Build an encoder that applies no special tokens, truncation or padding. Create one per task."""
        if self.is_sentencepiece:
            return partial(
                SentencePieceProcessor(model_proto=self.content.value).encode,
                num_threads=1,
            )
        tokenizer = self._tokenizer()
        normalization_map = self.spelling
        matches_fast_path = re.compile(
            f" [{''.join(map(chr, normalization_map)).strip()}]+"
            if normalization_map
            else "(?!)"
        ).fullmatch
        tokenize = tokenizer.model.tokenize

        def encode(text: str) -> list[int]:
            if matches_fast_path(text):
                return [
                    token.id for token in tokenize(text.translate(normalization_map))
                ]
            return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

        return lambda texts: list(map(encode, texts))

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Return the pre-tokens of all texts in order, and the pre-token count per text. No bytes are dropped.

        A pre-token starts at a space that follows a visible character. SentencePiece prepends a space to every
        text, so one is prepended here too, and a word yields the same pre-token whether or not it comes first.
        """
        data, offsets = to_utf8_buffer(texts)
        if self.is_sentencepiece:
            is_nonempty = np.diff(offsets) > 0
            data, offsets = np.insert(
                data, offsets[:-1][is_nonempty], ord(" ")
            ), offsets + np.append(0, np.cumsum(is_nonempty))
        space_idx = np.flatnonzero(data == ord(" "))
        prev1, prev2, prev3 = (
            data.take(space_idx - lag, mode="clip") for lag in (1, 2, 3)
        )
        # All other whitespace characters, and the SentencePiece space marker, have one of these UTF-8 lead bytes.
        may_follow_whitespace = (
            (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_idx[~may_follow_whitespace]] = True
        # Keep a trailing space attached to the last word, since SentencePiece cannot encode it on its own.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        if self.spelling:
            is_boundary[
                _find_punctuation_after_letters(
                    data, letters=list(self.spelling.keys() - {ord(" ")})
                )
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words, np.diff(np.searchsorted(boundaries, offsets))

    def encode(self, encoder: Encoder, pre_tokens: pa.Array) -> Iterator[list[int]]:
        """Yield the token ids of each pre-token."""
        for start in range(0, len(pre_tokens), _WORDS_PER_CALL):
            words = (
                pre_tokens.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            yield from encoder(
                [word[1:] for word in words] if self.is_sentencepiece else words
            )

    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_punctuation_after_letters(data: np.ndarray, letters: list[int]) -> np.ndarray:
    """Return the UTF-8 byte offsets where punctuation ("!" to "/", except apostrophes) follows a given Latin letter."""
    punct_idx = np.flatnonzero(
        (data >= ord("!")) & (data <= ord("/")) & (data != ord("'"))
    )
    prev_byte, lead_byte = (
        data.take(punct_idx - lag, mode="clip").astype(np.int32) for lag in (1, 2)
    )
    two_byte_code_points = np.where(
        lead_byte >> 5 == 0b110, (lead_byte & 0x1F) << 6 | prev_byte & 0x3F, 0
    )
    return punct_idx[
        np.isin(np.where(prev_byte < 0x80, prev_byte, two_byte_code_points), letters)
    ]


def _build_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the leading space, and each letter that does not split a word, to the form the tokenizer's model receives."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    prefix = "".join(pre_tokenize(" a"))
    normalization_map = {}
    for letter in _LATIN_LETTERS:
        words = pre_tokenize(f" a{letter}a")
        if len(words) == 1 and words[0].startswith(prefix) and words[0].endswith("a"):
            normalization_map[ord(letter)] = words[0][len(prefix) : -1]
    return {ord(" "): prefix[:-1], **normalization_map} if normalization_map else {}
