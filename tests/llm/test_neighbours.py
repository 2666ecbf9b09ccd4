"""Tests comparing the hash-prefix forest with brute-force nearest-neighbour search."""

from __future__ import annotations

import numpy as np
import pytest

from podiumlake.llm.neighbours import (
    ForestSettings,
    PrefixForest,
    measure_recall,
    find_nearest_neighbours,
)
from tests.llm.corpus import table
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def _brute_force_neighbours(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix.astype(float) * matrix[query_id].astype(float)).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        )


def _search(spark, matrix, k, settings):
    vectors_df = table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    return find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), k, settings
    ).collect()


@pytest.mark.parametrize("spread", [0.0, 0.5], ids=["equal lengths", "unequal lengths"])
def test_recall_on_random_vectors(spark, spread):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3_000, 64))
    matrix = (
        matrix
        / np.linalg.norm(matrix, axis=1)[:, None]
        * rng.lognormal(0, spread, (3_000, 1))
    ).astype("f4")
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in _search(spark, matrix, 20, ForestSettings())
    }
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in _brute_force_neighbours(
            matrix, range(0, 3_000, 20), 20
        )
    }
    hits = expected.keys() & actual.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-13) for pair in hits
    )


@pytest.mark.parametrize("shard_rows", [90, 20], ids=["two waves", "three waves"])
def test_merges_shards_and_blocks_exactly_and_breaks_ties_by_lowest_id(
    spark, shard_rows
):
    matrix = np.random.default_rng(2).integers(1, 4, (400, 3)) * [1.0, -1.0, 1.0]
    settings = ForestSettings(
        trees=4, target_recall=1, shard_rows=shard_rows, block_queries=7
    )
    assert_same_rows(
        _search(spark, matrix, 5, settings),
        _brute_force_neighbours(matrix, range(0, 400, 20), 5),
    )


def test_recall_holds_when_score_threshold_propagates_across_shards(spark):
    matrix = np.random.default_rng(4).normal(size=(4_000, 32)).astype("f4")
    actual = {
        (row.query_id, row.vec_id)
        for row in _search(spark, matrix, 10, ForestSettings(shard_rows=100))
    }
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in _brute_force_neighbours(
            matrix, range(0, 4_000, 20), 10
        )
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_shard_search_excludes_scores_below_threshold():
    matrix = np.random.default_rng(5).integers(-9, 10, (500, 8)).astype(float)
    scores = np.sort(matrix[1:] @ matrix[0])[::-1]
    _, actual = PrefixForest(matrix, ForestSettings(target_recall=1)).search(
        matrix[0], 20, np.array([0]), scores[2]
    )
    assert actual.tolist() == scores[scores >= scores[2]].tolist()


def test_lower_target_reduces_recall_but_is_still_met(spark):
    matrix = np.random.default_rng(3).normal(size=(1_000, 16))
    vectors_df = table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    assert (
        0.4
        <= measure_recall(
            vectors_df,
            vectors_df.where("vec_id < 50"),
            10,
            ForestSettings(target_recall=0.4),
        )
        < 0.9
    )


def test_ignores_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [0.5, 1.0]),
        (3, [2.0, 1.0]),
        (4, [1.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [9.0, 9.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr("*", "0 as id", "0 as width", "0 as score")
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id not in (2, 3)"), k=20
    )
    assert_same_rows(neighbours_df, [(1, 1, 3, 2.0), (1, 2, 2, -3.0)])


def test_empty_input_returns_no_rows(spark):
    assert _search(spark, np.empty((0, 3)), 5, ForestSettings()) == []
