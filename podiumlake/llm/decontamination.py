"""Benchmark decontamination using greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Tiling marks the longest run of words shared by a benchmark item and a document, then repeats on the unmarked
words. Tiles may occur in any order, so an item is detected even if its sentences were reordered or interleaved
with other text. Words are lowercased runs of letters and digits.

Only candidate pairs are tiled. Each n-gram of the minimum tile length is a *seed*; a document's seeds are joined
with the benchmark's, and the coverage of the matching seeds is an upper bound on tile coverage.

The join runs map-side during the scan, so the corpus is not shuffled. The benchmark is measured and split into
shards of bounded size, and each shard is broadcast for one scan.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64

from podiumlake.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sorted_distinct,
)
from podiumlake.llm.batches import Batches, decoded, map_batches, slice_batches
from podiumlake.llm.texts import wrap_in_struct, doc_id, text_bytes, text_key
from podiumlake.llm.words import (
    WordSplitter,
    is_wordlike,
    rolling_hashes,
    window_hashes,
)
from podiumlake.operators.frames import union_all
from podiumlake.operators.joins import lookup, not_matching
from podiumlake.sources.scratch import materialize

Tile = tuple[int, int, int]

_OVERLAP_SCHEMA = "text_key binary, item_id long, coverage double, tiles array<struct<item_word:int, doc_word:int, words:int>>"


@dataclass(frozen=True)
class TilingSettings:
    """Contamination thresholds: tiles of at least ``min_tile`` words must cover ``min_coverage`` of an item's words.

    They must also cover ``min_words`` words, or all of a shorter item, so that one common phrase is not a match.
    ``part_bytes`` is the target size of each broadcast benchmark shard.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    min_words: int = 8
    part_bytes: int = 8 << 20


def _unmarked_windows(
    tokens: np.ndarray, marked: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and Karp-Rabin hashes of all windows that contain no marked token."""
    marked_cumsum = lengths_to_offsets(marked)
    starts = np.flatnonzero(marked_cumsum[width:] == marked_cumsum[:-width])
    return starts, rolling_hashes(tokens, width)[starts]


def find_greedy_tiles(item: np.ndarray, text: np.ndarray, min_tile: int) -> list[Tile]:
    """Tile two sequences of token hashes and return ``(item_start, text_start, length)`` for each tile.

    Longer tiles are marked first. Ties are broken by the leftmost position in the item, then in the text.
    """
    item_marks = np.zeros(len(item), bool)
    text_marks = np.zeros(len(text), bool)

    def has_match(width: int) -> bool:
        item_hashes = _unmarked_windows(item, item_marks, width)[1]
        text_hashes = _unmarked_windows(text, text_marks, width)[1]
        return not set(item_hashes.tolist()).isdisjoint(text_hashes.tolist())

    tiles: list[Tile] = []
    width = min(len(item), len(text))
    while width >= min_tile and has_match(min_tile):
        # Binary search for the longest remaining match, trying the upper bound first.
        low = width if has_match(width) else min_tile
        while low < width:
            mid = (low + width + 1) // 2
            low, width = (mid, width) if has_match(mid) else (low, mid - 1)
        text_starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
        for start, window_hash in zip(
            *(a.tolist() for a in _unmarked_windows(text, text_marks, width)),
            strict=True,
        ):
            text_starts_by_hash[window_hash].append(start)
        for start, window_hash in zip(
            *(a.tolist() for a in _unmarked_windows(item, item_marks, width)),
            strict=True,
        ):
            item_span = slice(start, start + width)
            while text_starts_by_hash[window_hash] and not item_marks[item_span].any():
                text_start = text_starts_by_hash[window_hash].popleft()
                text_span = slice(text_start, text_start + width)
                if not text_marks[text_span].any() and np.array_equal(
                    item[item_span], text[text_span]
                ):
                    item_marks[item_span] = text_marks[text_span] = True
                    tiles.append((start, text_start, width))
        width = min(width - 1, len(item) - int(item_marks.sum()))
    return tiles


class SeedIndex:
    """Inverted index from seeds to their positions in the items of one benchmark shard."""

    def __init__(self, items: pa.Table, settings: TilingSettings) -> None:
        self._split = WordSplitter(is_wordlike)
        self._min_tile = settings.min_tile
        self._ids = items["item_id"].to_pylist()
        tokens, counts = [np.empty(0, np.uint64)], []
        for batch in slice_batches(iter(items.to_batches())):
            words = self._split(decoded(batch["text"]))
            tokens.append(words.hashes())
            counts += words.counts.tolist()
        self._tokens = np.concatenate(tokens)
        self._bounds = lengths_to_offsets(counts)
        self._needed = np.maximum(
            np.multiply(counts, settings.min_coverage),
            np.minimum(counts, settings.min_words),
        )
        seeds, starts, _ = window_hashes(self._tokens, self._bounds, settings.min_tile)
        order = np.argsort(seeds)
        self._starts = starts[order]
        self._postings = find_run_offsets(seeds[order])
        self._seeds = HashIndex(seeds[order][self._postings[:-1]])

    def _promising_items(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of candidate items whose coverage by these seeds meets the threshold."""
        offsets = self._postings[seeds]
        starts = np.sort(
            self._starts[concat_ranges(offsets, self._postings[seeds + 1] - offsets)]
        )
        items = np.searchsorted(self._bounds, starts, side="right") - 1
        added_coverage = np.minimum(
            np.diff(starts, append=self._bounds[-1]), self._min_tile
        )
        run_starts = find_run_offsets(items)[:-1]
        return items[run_starts][
            np.add.reduceat(added_coverage, run_starts)
            >= self._needed[items[run_starts]]
        ]

    def leaks(
        self, texts: list[str]
    ) -> Iterator[tuple[int, int | None, float, list[Tile]]]:
        """Yield ``(text_index, item_id, coverage, tiles)`` for each benchmark item detected in each text."""
        words = self._split(texts)
        tokens = words.hashes()
        hashes, starts, text_indices = window_hashes(
            tokens, words.bounds, self._min_tile
        )
        hits, seeds = self._seeds.find(hashes)
        for low, high in pairwise(find_run_offsets(text_indices[hits])):
            # Every tile consists of seeds, so words before the first matching seed and after the last can be skipped.
            text_index = text_indices[hits[low]]
            first = starts[hits[low]]
            stop = starts[hits[high - 1]] + self._min_tile
            offset = int(first - words.bounds[text_index])
            for item_index in self._promising_items(sorted_distinct(seeds[low:high])):
                item_tokens = self._tokens[
                    self._bounds[item_index] : self._bounds[item_index + 1]
                ]
                tiles = find_greedy_tiles(
                    item_tokens, tokens[first:stop], self._min_tile
                )
                covered_words = sum(length for _, _, length in tiles)
                if covered_words >= self._needed[item_index]:
                    doc_tiles = [
                        (item_start, text_start + offset, length)
                        for item_start, text_start, length in tiles
                    ]
                    yield text_index, self._ids[item_index], covered_words / len(
                        item_tokens
                    ), doc_tiles


def _find_shard_overlaps(
    documents: DataFrame, shard: DataFrame, settings: TilingSettings
) -> DataFrame:
    broadcast_items = documents.sparkSession.sparkContext.broadcast(shard.toArrow())

    def find_matches(batches: Batches) -> Iterator[tuple]:
        index = SeedIndex(broadcast_items.value, settings)
        for batch in slice_batches(batches):
            if leaks := list(index.leaks(decoded(batch["text"]))):
                text_indices, *match_columns = zip(*leaks)
                yield batch["text_key"].take(list(text_indices)), *match_columns

    matches = map_batches(
        documents.select(text_key(), text_bytes()), find_matches, _OVERLAP_SCHEMA
    )
    overlaps = materialize(matches.distinct())
    broadcast_items.destroy()
    return overlaps


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return ``(text_key, item_id, coverage, tiles)`` for each benchmark item detected in each distinct text.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Tile word offsets are zero-based. Texts and items that
    are null or shorter than ``min_tile`` words never match, and items are deduplicated.
    """
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), text_bytes()
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 8)).first()[0] or 1
    n_shards = math.ceil(total_bytes / settings.part_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return union_all(
        _find_shard_overlaps(documents, items.where(shard_id == i), settings)
        for i in range(n_shards)
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, coverage, tiles)`` for each input row.

    The last three columns describe the item with the highest coverage among the ``n_items`` detected, with ties
    broken by the lowest id, and are null for clean documents. Duplicate rows and rows with a null id are kept.
    Other columns are ignored, and an empty benchmark flags nothing.
    """
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles")).alias(
        "best"
    )
    leaks = (
        find_benchmark_overlaps(documents, benchmark, settings)
        .groupBy("text_key")
        .agg(count("*").alias("n"), best_match)
    )
    return lookup(documents.select(doc_id(), text_key()), leaks, "text_key").selectExpr(
        "doc_id",
        "n is not null as contaminated",
        "coalesce(n, 0) as n_items",
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all input columns."""
    overlaps = find_benchmark_overlaps(documents, benchmark, settings)
    return not_matching(
        wrap_in_struct(documents, text_key()), overlaps, "text_key"
    ).select("row.*")
