"""Suffix ordering, range partitioning and per-bucket sorting for :mod:`podiumlake.llm.suffix_dedup`.

Only the first ``width`` bytes of a suffix, its *prefix*, are compared. The 16-byte token with the smallest hash in
the prefix is the suffix's *anchor* (a minimizer). Suffixes are ordered by anchor hash, then prefix, then document
id. Equal prefixes have the same anchor and are therefore adjacent, as in any suffix array. About eighteen
consecutive suffixes of a text also share an anchor, so they fall into one bucket and can be shuffled as a single
*run* that stores their overlapping bytes once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from podiumlake.llm.arrays import (
    as_byte_strings,
    segment_ids,
    concat_ranges,
    find_run_offsets,
)

TOKEN_BYTES = 16
# A buffer scanned for anchors must be smaller than 2**POSITION_BITS bytes.
POSITION_BITS = 20
_NO_SUFFIX = np.iinfo(np.uint64).max


class Runs(NamedTuple):
    """Runs of ``count`` consecutive suffixes from buffer offset ``start``, with the anchor at ``start + anchor``."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray) -> Runs:
        """Select runs by index array or boolean mask."""
        return Runs(*(column[selection] for column in self))

    def suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and run index of every suffix."""
        return concat_ranges(self.start, self.count), segment_ids(self.count)


def find_anchored_runs(
    data: bytes, bounds: np.ndarray, width: int
) -> tuple[Runs, np.ndarray]:
    """Group consecutive suffixes that share an anchor, returning the runs and their anchor hashes.

    ``bounds`` delimits the texts in ``data``, each of which must be at least ``width`` bytes long. Suffixes with
    fewer than ``width`` bytes left in their text are skipped.
    """
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    tokens = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    tokens += words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    tokens &= np.uint64(_NO_SUFFIX >> POSITION_BITS << POSITION_BITS)
    tokens |= np.arange(len(tokens), dtype=np.uint64)
    window_size = 1
    target_size = width - TOKEN_BYTES + 1
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        tokens = np.minimum(tokens[:-step], tokens[step:])
        window_size = window_size + step
    tokens[
        concat_ranges(bounds[1:-1] - width + 1, np.full(len(bounds) - 2, width - 1))
    ] = _NO_SUFFIX
    run_offsets = find_run_offsets(tokens)
    is_valid = tokens[run_offsets[:-1]] != _NO_SUFFIX
    starts = run_offsets[:-1][is_valid]
    hashes, positions = np.divmod(tokens[starts], np.uint64(1 << POSITION_BITS))
    return (
        Runs(starts, np.diff(run_offsets)[is_valid], positions.view(np.int64) - starts),
        hashes,
    )


def build_sort_keys(
    anchor_hashes: np.ndarray, prefixes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Build a byte-comparable sort key for each suffix from its anchor hash, prefix and document id."""

    def to_big_endian(values: np.ndarray) -> np.ndarray:
        return values.astype(">u8").view(np.uint8).reshape(-1, 8)

    return np.hstack(
        [
            to_big_endian(anchor_hashes),
            prefixes,
            to_big_endian(doc_ids.view(np.uint64) ^ np.uint64(1 << 63)),
        ]
    )


class Splitters:
    """Sorted range partition bounds. Bucket ``n`` holds the suffixes in ``(splitter[n - 1], splitter[n]]``."""

    def __init__(self, keys: bytes, width: int) -> None:
        self._width = width
        self._keys = np.frombuffer(keys, np.uint8).reshape(-1, width + 16)
        self._anchor_hashes = np.append(
            self._keys[:, :8].copy().view(">u8"), np.uint64(_NO_SUFFIX)
        )

    def last_before(self, bucket: int) -> tuple[bytes, int]:
        """Return the prefix and document id of the last suffix in the previous bucket."""
        key = self._keys[bucket - 1].tobytes()
        return key[8:-8], int.from_bytes(key[-8:]) - (1 << 63)

    def deal(
        self,
        data: bytes,
        bounds: np.ndarray,
        doc_ids: np.ndarray,
        runs: Runs,
        hashes: np.ndarray,
    ) -> tuple[Runs, np.ndarray]:
        """Split the runs from :func:`find_anchored_runs` at bucket boundaries and return them with their buckets."""
        buckets = np.searchsorted(self._anchor_hashes, hashes)
        # If a run has the same anchor hash as a splitter, assign each of its suffixes by full sort key.
        is_tied = self._anchor_hashes[buckets] == hashes
        tied = runs.take(is_tied)
        starts, run_idx = tied.suffixes()
        prefixes = sliding_window_view(np.frombuffer(data, np.uint8), self._width)[
            starts
        ]
        keys = build_sort_keys(
            hashes[is_tied][run_idx],
            prefixes,
            doc_ids[np.searchsorted(bounds, starts, side="right") - 1],
        )
        suffix_buckets = np.searchsorted(
            as_byte_strings(self._keys), as_byte_strings(keys)
        )
        offsets = find_run_offsets(run_idx, suffix_buckets)
        first_idx = offsets[:-1]
        subruns = Runs(
            starts[first_idx],
            np.diff(offsets),
            (tied.start + tied.anchor)[run_idx[first_idx]] - starts[first_idx],
        )
        return Runs(*map(np.append, runs.take(~is_tied), subruns)), np.append(
            buckets[~is_tied], suffix_buckets[first_idx]
        )


def pack_key_words(
    buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack substrings of ``buffer`` into zero-padded rows of 64-bit words that preserve lexicographic order.

    From each start offset, the buffer must extend for at least the longest substring's length plus seven bytes.
    """
    num_words = (int(np.max(lengths, initial=1)) + 7) // 8
    masks = np.tri(8 * num_words + 1, 8 * num_words, -1, np.uint8) * np.uint8(255)
    words = sliding_window_view(buffer, 8 * num_words)[starts].view("<u8")
    words &= masks.view("<u8")[lengths]
    return words.byteswap(inplace=True)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Rank each row by the number of smaller rows; equal rows share a rank (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a pivot on one word, and only the rows equal to the pivot advance to
    the next word. This step is vectorized across all partitions, so the number of array operations scales with the
    recursion depth. Rows are never moved; only their partition ids are updated.
    """
    num_rows, num_words = keys.shape
    ranks = np.zeros(num_rows, np.int64)
    rows = np.random.default_rng(0).permutation(num_rows)
    words, partitions = keys[rows, 0], np.zeros(num_rows, np.int64)
    first_ranks = np.zeros(1, np.int64)
    depths = np.zeros(1, np.int64)
    while len(rows):
        # The rows are in random order and the last write wins, so each partition gets a random pivot.
        pivots = np.empty(len(depths), keys.dtype)
        pivots[partitions] = words
        row_pivots = pivots.take(partitions)
        sides = (words >= row_pivots).view(np.int8) + (words > row_pivots).view(np.int8)
        child_ids = 3 * partitions + sides
        sizes = np.bincount(child_ids, minlength=3 * len(depths))
        first_ranks = np.repeat(first_ranks, 3)
        depths = np.repeat(depths, 3)
        first_ranks[1::3] += sizes[0::3]
        first_ranks[2::3] += sizes[0::3] + sizes[1::3]
        depths[1::3] += 1
        is_unsorted = (sizes > 1) & (depths < num_words)
        active = is_unsorted.take(child_ids)
        if not active.all():
            finished, active = np.flatnonzero(~active), np.flatnonzero(active)
            ranks[rows.take(finished)] = first_ranks.take(child_ids.take(finished))
            rows, words, child_ids, sides = (
                column.take(active) for column in (rows, words, child_ids, sides)
            )
        equal_idx = np.flatnonzero(sides == 1)
        words[equal_idx] = keys[
            rows.take(equal_idx), depths.take(child_ids.take(equal_idx))
        ]
        partitions = (np.cumsum(is_unsorted) - 1).take(child_ids)
        remaining = np.flatnonzero(is_unsorted)
        first_ranks = first_ranks.take(remaining)
        depths = depths.take(remaining)
    return ranks
