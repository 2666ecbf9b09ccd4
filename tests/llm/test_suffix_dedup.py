"""Tests comparing substring deduplication with a brute-force sliding-window index."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from podiumlake.llm.suffix_dedup import SuffixSettings, remove_repeats
from podiumlake.llm.suffix_order import multikey_quicksort
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import assert_same_rows


def _brute_force(rows, width):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(
        (row for row in encoded_docs if row[0] is not None), reverse=True
    ):
        first_doc_by_window.update(
            {
                data[start : start + width]: doc_id
                for start in range(len(data) - width + 1)
            }
        )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + width]] < doc_id:
                duplicate_mask[start : start + width] = b"x" * width
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def _run_suffix_dedup(spark, rows, settings):
    results = remove_repeats(make_documents(spark, rows), settings).collect()
    return [
        (doc_id, size, [tuple(span) for span in spans], bytes(data))
        for doc_id, size, spans, data in results
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    long_text = random_text(rng, 20_000)
    common_suffix = random_text(rng, 9)

    def random_excerpt():
        start = rng.choice([rng.randrange(300), rng.randrange(len(long_text))])
        return long_text[start : start + rng.randint(30, 200)]

    texts = [
        random_text(rng, 3).join(random_excerpt() for _ in range(3)) + common_suffix
        for _ in range(300)
    ]
    texts += [
        long_text,
        long_text[50_000:80_000],
        "a" * 3_000,
        "a" * 60,
        "ab" * 500,
        "ba" * 40,
        "\x00" * 70,
        "\x00" * 51,
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(20)]
    doc_ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    return [
        *zip(doc_ids, texts),
        *EDGE_CASE_ROWS,
        (9004, long_text[:500]),
        (None, common_suffix),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SuffixSettings(),
        SuffixSettings(bucket_suffixes=256),
        SuffixSettings(width=21, bucket_suffixes=8_000, max_splitters=25),
    ],
    ids=["one bucket", "passages span buckets", "several passes"],
)
def test_removes_exactly_the_substrings_seen_in_earlier_documents(
    spark, rows, settings
):
    assert_same_rows(
        _run_suffix_dedup(spark, rows, settings), _brute_force(rows, settings.width)
    )


def test_default_minimum_match_length_is_50_bytes(spark):
    text = "".join(map(chr, range(48, 98)))
    rows = [(1, text + text), (2, f"({text})"), (3, f"!{text[1:]}!")]
    expected = [
        (1, 100, [], 2 * text.encode()),
        (2, 52, [(1, 51)], b"()"),
        (3, 51, [], rows[2][1].encode()),
    ]
    assert_same_rows(_run_suffix_dedup(spark, rows, SuffixSettings()), expected)


def test_multikey_quicksort_ranks_rows():
    rng = np.random.default_rng(11)
    for row_count in (0, 1, 2, 500):
        keys = rng.integers(3, size=(row_count, 4), dtype=np.uint64) << 62
        sorted_keys = sorted(keys.tolist())
        assert multikey_quicksort(keys).tolist() == [
            sorted_keys.index(row) for row in keys.tolist()
        ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
