"""Vectorized tokenization and hashing of text batches, without allocating a Python object per word."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from podiumlake.llm.arrays import lengths_to_offsets, mix64, segment_ids, concat_ranges

# The multiplier must be odd to have an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def is_visible(character: str) -> bool:
    """Return whether the character is non-whitespace, which gives the same tokens as ``str.split``."""
    return not character.isspace()


def is_wordlike(character: str) -> bool:
    """Return whether the character is a Unicode letter, mark or number, which excludes punctuation."""
    return unicodedata.category(character)[0] in "LMN"


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each terminated by a newline, and the text offsets."""
    joined = "\n".join([*texts, ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


class CharacterTable:
    """Lookup table that applies a per-character function to arrays of code points and grows on demand."""

    def __init__(self, function: Callable[[str], int], dtype: type) -> None:
        self._function = function
        self._values = np.empty(0, dtype)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        current_size = len(self._values)
        required_size = int(codes.max(initial=0)) + 1
        if required_size > current_size:
            new_values = map(
                self._function,
                map(
                    chr,
                    range(current_size, min(required_size + 256, sys.maxunicode + 1)),
                ),
            )
            self._values = np.append(
                self._values, np.fromiter(new_values, self._values.dtype)
            )
        return self._values.take(codes)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    running_sums: np.ndarray
    inverse_powers: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        sums = self.running_sums.take(ends) - self.running_sums.take(self.starts)
        return mix64(sums * self.inverse_powers.take(self.starts))


class WordSplitter:
    """Tokenizer for runs of characters satisfying ``is_word_char``. Create one per task and reuse it across batches."""

    def __init__(
        self, is_word_char: Callable[[str], bool], ignore_case: bool = True
    ) -> None:
        def encode_character(character: str) -> int:
            return (
                1 + ord(character.lower()[0] if ignore_case else character)
                if is_word_char(character)
                else 0
            )

        self._values = CharacterTable(encode_character, np.uint64)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, texts: Sequence[str]) -> Words:
        codes, text_offsets = code_points(texts)
        if len(codes) > len(self._powers):
            capacity = len(codes) + len(codes) // 4
            self._powers = np.full(capacity, _HASH_BASE, np.uint64).cumprod()
            self._inverse_powers = np.full(
                capacity, pow(_HASH_BASE, -1, 1 << 64), np.uint64
            ).cumprod()
        values = self._values(codes)
        word_boundaries = np.flatnonzero(np.diff(values != 0, prepend=False))
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        values *= self._powers[: len(values)]
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=prefix_sums[1:])
        bounds = np.searchsorted(starts, text_offsets)
        return Words(
            codes, text_offsets, starts, ends, bounds, prefix_sums, self._inverse_powers
        )


def rolling_hashes(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Rabin-Karp hash of each sliding window of tokens. Runtime is independent of ``window_size``."""
    count = max(len(tokens) - window_size + 1, 0)
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.full(len(tokens), _HASH_BASE, np.uint64).cumprod(), out=sums[1:]
    )
    return mix64(
        (sums[window_size:] - sums[:count])
        * np.full(count, pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod()
    )


def window_hashes(
    tokens: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start token index and text index of each sliding window that lies within a single text."""
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    window_starts = concat_ranges(offsets[:-1], window_counts)
    return (
        rolling_hashes(tokens, window_size).take(window_starts),
        window_starts,
        segment_ids(window_counts),
    )
