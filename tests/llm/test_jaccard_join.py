"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import compress, permutations

import pytest

from podiumlake.llm import jaccard_join
from podiumlake.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_core,
    compute_jaccard_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_colliding_columns,
    words,
)
from tests.support import assert_same_rows, reference_connected_components


def _brute_force(rows):
    def make_shingles(text):
        tokens = (text or "").lower().split()
        return {
            " ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, 1))
        }

    shingle_sets = [make_shingles(text) for _, text in rows]
    links = [
        (i, j)
        for (i, a), (j, b) in permutations(enumerate(shingle_sets), 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    components = {
        member: component
        for component in reference_connected_components(links)
        for member in component
    }
    for index, (doc_id, _) in enumerate(rows):
        component = components.get(index, {index})
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, min(ids, default=None), len(component), sum(
            src == index for src, _ in links
        )


def _apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = random_text(rng, 1)
    return " ".join(edited)


@pytest.fixture
def tile_counts(monkeypatch):
    """Record the number of block pairs compared by each join in a test."""
    counts, make_tiles = [], jaccard_join._tiles

    def tiles_spy(*args):
        tiles = make_tiles(*args)
        counts.append(tiles.where("left").count())
        return tiles

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    return counts


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 80)) for _ in range(30)]
    for size, length in [(60, 120), (8, 60), (5, 200), (2, 40_000)]:
        original = words(rng, length)
        texts += [
            _apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(size)
        ]
    chain = words(rng, 200)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 8)]
    # Sharing 40 of 50 shingles is exactly at the similarity threshold; 39 of 50 is below it.
    at_threshold = words(rng, 54)
    below_threshold = words(rng, 54)
    texts += [
        " ".join(at_threshold),
        " ".join(at_threshold[:44]),
        " ".join(below_threshold),
        " ".join(below_threshold[:43]),
        "Two  words",
        "two\nWORDS",
    ]
    return [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_ROWS]


def test_classes_and_link_counts_are_exact_when_groups_span_many_blocks(spark, rows):
    assert_same_rows(
        compute_jaccard_classes(
            make_documents(spark, rows), JoinSettings(block_words=4_000)
        ),
        _brute_force(rows),
    )


def test_keeps_one_document_per_class_and_preserves_columns(spark):
    rng = random.Random(2)
    text = random_text(rng, 100)
    other = random_text(rng, 100)
    rows = [
        (7, text),
        (3, text + " more"),
        (5, text.replace(" ", "\n")),
        (None, text),
        (8, other),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (3, text + " more"),
        (8, other),
        (9001, None),
        *dict.fromkeys(EDGE_CASE_ROWS[3:]),
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents(spark, rows)),
        with_colliding_columns(expected),
    )


def test_deduplication_matches_brute_force_when_groups_span_many_blocks(spark, rows):
    deduplicated = drop_near_duplicates(
        make_documents(spark, rows), JoinSettings(block_words=500)
    )
    expected = {class_id for _, class_id, _, _ in _brute_force(rows)}
    assert {row.doc_id for row in deduplicated.select("doc_id").collect()} == expected


def test_blocks_share_centre_and_core_forms_clique():
    rng = random.Random(3)
    original = words(rng, 300)
    blocks = [
        [_apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(60)]
        for _ in range(3)
    ]
    centres, core_masks = zip(*(find_core(block, JoinSettings()) for block in blocks))
    core = [
        text
        for block, mask in zip(blocks, core_masks)
        for text in compress(block, mask)
    ]
    assert len(set(centres)) == 1 and 60 < len(core) < 120
    assert all(
        n_links == len(core) - 1 for *_, n_links in _brute_force(list(enumerate(core)))
    )


def test_large_group_counts_are_exact_without_comparing_all_block_pairs(
    spark, tile_counts
):
    rng = random.Random(4)
    original = words(rng, 200)
    texts = [
        _apply_random_edits(rng, original, n_edits)
        for n_edits in [1] * 400 + [3, 4, 4, 5, 5, 6]
    ]
    rows = list(enumerate(texts + texts[-10:]))
    assert_same_rows(
        compute_jaccard_classes(
            make_documents(spark, rows), JoinSettings(block_words=10_000)
        ),
        _brute_force(rows),
    )
    # Only the six outliers' blocks are compared with the 21 core blocks, which alone would produce 231 pairs.
    assert 21 < tile_counts[0] < 100


def test_deduplication_skips_block_pairs_within_connected_component(spark, tile_counts):
    rng = random.Random(5)
    original = words(rng, 200)
    rows = [
        (doc_id, _apply_random_edits(rng, original, 3 if doc_id % 4 == 0 else 1))
        for doc_id in range(400)
    ]
    deduplicated = drop_near_duplicates(
        make_documents(spark, rows), JoinSettings(block_words=20_000)
    )
    assert_same_rows(deduplicated, with_colliding_columns(rows[:1]))
    assert tile_counts == [0]


def test_prefix_depth_is_reduced_only_as_needed_for_target_recall():
    settings = JoinSettings(target_recall=0.9999)
    assert settings.sufficient_depth({0.97: 10_000}, searched=8) == 8
    assert settings.sufficient_depth({0.97: 10_000, 0.8: 1_000}, searched=8) == 7
    assert (
        settings.sufficient_depth({0.8: 10_000}, searched=8)
        == settings.sufficient_depth({}, searched=8)
        == 6
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_jaccard_classes(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
