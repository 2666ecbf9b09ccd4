"""Tests for greedy string tiling against a quadratic reference implementation, and for benchmark leak detection."""

from __future__ import annotations

import random

import numpy as np
import pytest

from podiumlake.llm.arrays import mix64
from podiumlake.llm.decontamination import (
    TilingSettings,
    drop_contaminated,
    flag_contaminated,
    find_greedy_tiles,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    table,
    with_colliding_columns,
    words,
)
from tests.support import assert_same_rows

RNG = random.Random(4)
ITEM, OTHER = words(RNG, 30), words(RNG, 20)
BENCHMARK = [
    (1, " ".join(ITEM)),
    (2, " ".join(OTHER)),
    (2, " ".join(OTHER)),
    (3, None),
    (4, ""),
    (5, "too short"),
]
CLEAN_DOCS = [
    (10, " ".join(ITEM[:14])),
    (11, " ".join(ITEM[:10] * 5)),
    (12, " ".join(reversed(ITEM))),
    (13, "this is too short"),
    *EDGE_CASE_ROWS,
]
CONTAMINATED_DOCS = [
    (1, f"{random_text(RNG, 60_000)} {', '.join(ITEM).replace('a', 'A')}!"),
    (2, " ".join([*ITEM[20:], "filler", *ITEM[8:20], "filler", *ITEM[:8]])),
    (3, " ".join(ITEM[:15])),
    (None, " ".join(OTHER + ITEM)),
]


def _make_benchmark(spark, rows=BENCHMARK):
    return table(spark, rows, "item_id long, text string")


def _reference_greedy_tiling(item, text, min_tile):
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (
                    i + n < len(item)
                    and j + n < len(text)
                    and item[i + n] == text[j + n]
                ):
                    n += 1
                longest_match = (i, j, n) if n > longest_match[2] else longest_match
        i, j, n = longest_match
        if n < min_tile:
            return tiles
        item[i : i + n], text[j : j + n] = ["item mark"] * n, ["text mark"] * n
        tiles.append(longest_match)


def test_tiles_match_reference_implementation():
    rng = np.random.default_rng(5)
    for _ in range(200):
        item, text = (
            rng.integers(1, rng.integers(2, 5), rng.integers(0, 40), np.uint64)
            for _ in range(2)
        )
        min_tile = int(rng.integers(1, 5))
        assert find_greedy_tiles(
            mix64(item), mix64(text), min_tile
        ) == _reference_greedy_tiling(item.tolist(), text.tolist(), min_tile)


@pytest.mark.parametrize("part_bytes", [200, 1 << 20])
def test_flags_full_reordered_and_partial_matches(spark, part_bytes):
    settings = TilingSettings(part_bytes=part_bytes)
    flags = flag_contaminated(
        make_documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
        _make_benchmark(spark),
        settings,
    )
    expected = [
        (1, True, 1, 1, 1.0, [(0, 60_000, 30)]),
        (2, True, 1, 1, 1.0, [(8, 11, 12), (20, 0, 10), (0, 24, 8)]),
        (3, True, 1, 1, 0.5, [(0, 0, 15)]),
        (None, True, 2, 1, 1.0, [(0, 20, 30)]),
    ]
    assert_same_rows(
        flags,
        expected + [(doc_id, False, 0, None, None, None) for doc_id, _ in CLEAN_DOCS],
    )


def test_keeps_clean_documents_and_preserves_columns(spark):
    assert_same_rows(
        drop_contaminated(
            make_documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
            _make_benchmark(spark),
        ),
        with_colliding_columns(CLEAN_DOCS),
    )


def test_empty_tables(spark):
    assert drop_contaminated(
        make_documents(spark, CONTAMINATED_DOCS), _make_benchmark(spark, [])
    ).count() == len(CONTAMINATED_DOCS)
    assert (
        flag_contaminated(make_documents(spark, []), _make_benchmark(spark)).collect()
        == []
    )
