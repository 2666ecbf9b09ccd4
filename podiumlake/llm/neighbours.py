"""Approximate nearest neighbour search by inner product, using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to 48 random-hyperplane bits and is stored as a sorted array of those hashes, so a node
is the range of hashes with a common prefix. A query descends to its longest matching prefix, then ascends all
trees level by level and scores the new candidates at each level. It stops once a vector as close as its current
k-th result would have been found with the target probability (Aumüller et al., 2019). The recall guarantee
therefore holds for any data; only the cost depends on how well separated the nearest neighbours are.

Spark hash-partitions the vectors by id into size-bounded shards, which also avoids skew from duplicate vectors,
and partitions the queries into blocks. Each task builds the forest for one shard and searches it for one block.
Shards are searched in waves that grow fourfold, and each query uses its k-th best score from earlier waves as a
minimum score (``floor``). Later shards can therefore stop at a longer prefix than their local top k would allow,
and return only results that can still reach the overall top k. Nothing is broadcast or collected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from podiumlake.llm.arrays import concat_ranges
from podiumlake.llm.steps import materialize_and_release
from podiumlake.operators.dedupe import top_n_per_key
from podiumlake.operators.frames import empty_dataframe
from podiumlake.operators.joins import lookup
from podiumlake.sources.scratch import materialize

_BITS = 48
_HASH_BATCH_SIZE = 1024
_WAVE_GROWTH = 4
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """Settings for the LSH forest search.

    ``target_recall`` is the minimum probability of finding each true neighbour; 1 makes the search exhaustive.
    """

    trees: int = 64
    target_recall: float = 0.95
    shard_rows: int = 65_536
    block_queries: int = 1_024
    seed: int = 7


class PrefixForest:
    """LSH forest over one shard. Rows must be sorted by id, because score ties are broken by row position."""

    def __init__(self, vectors: np.ndarray, settings: ForestSettings) -> None:
        self._vectors, self._settings = vectors, settings
        shape = (vectors.shape[1] + 1, settings.trees * _BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        # An extra coordinate maps all vectors onto a sphere, where the largest inner product is the smallest angle.
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._radius = norms.max()
        hashes = self._hash_strings(
            vectors / self._radius, np.sqrt(1 - (norms / self._radius) ** 2)
        ).T.copy()
        self._rows = hashes.argsort(axis=1).astype(np.int32).ravel()
        hashes.sort(axis=1)
        self._strings = hashes.ravel()

    def _hash_strings(
        self, scaled_vectors: np.ndarray, extra_coordinate: np.ndarray
    ) -> np.ndarray:
        """Return one row of hashes per vector, prefixed with the tree index so that all trees can share one array."""
        num_trees = self._settings.trees
        points = np.column_stack([scaled_vectors, extra_coordinate]).astype(np.float32)
        hash_bytes = np.zeros((len(points), num_trees, 8), np.uint8)
        for start in range(0, len(points), _HASH_BATCH_SIZE):
            batch = slice(start, start + _HASH_BATCH_SIZE)
            hash_bytes[batch, :, : _BITS // 8] = np.packbits(
                points[batch] @ self._planes > 0
            ).reshape(-1, num_trees, _BITS // 8)
        return hash_bytes.view("<i8")[:, :, 0] | (np.arange(num_trees) << _BITS)

    def search(
        self, query: np.ndarray, k: int, excluded_rows: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top ``k`` vectors found, in descending score order.

        Vectors in ``excluded_rows`` or scoring below ``min_score`` are skipped.
        """
        norm = np.hypot.reduce(query, initial=0)
        query_hashes = self._hash_strings(query[None] / norm, np.zeros(1))[0]
        low = high = np.searchsorted(self._strings, query_hashes)
        unseen = np.ones(len(self._vectors), bool)
        unseen[excluded_rows] = False
        rows, scores = np.empty(0, np.int64), np.empty(0)
        for depth in range(self._longest_match(query_hashes, low), -1, -1):
            suffix_bits = _BITS - depth
            next_low = np.searchsorted(
                self._strings, query_hashes >> suffix_bits << suffix_bits
            )
            next_high = np.searchsorted(
                self._strings, (query_hashes >> suffix_bits) + 1 << suffix_bits
            )
            matched = np.zeros_like(unseen)
            matched[
                self._rows.take(
                    concat_ranges(
                        np.r_[next_low, high], np.r_[low - next_low, next_high - high]
                    )
                )
            ] = True
            new_rows = np.flatnonzero(matched & unseen)
            unseen[new_rows] = False
            new_scores = np.einsum(
                "ij,j->i", self._vectors.take(new_rows, axis=0), query
            )
            is_eligible = new_scores >= min_score
            rows, scores = _top_k(
                np.append(rows, new_rows[is_eligible]),
                np.append(scores, new_scores[is_eligible]),
                k,
            )
            min_score = scores[-1] if len(rows) == k else min_score
            if self._has_seen_enough(min_score / norm / self._radius, depth):
                break
            low, high = next_low, next_high
        return rows, scores

    def _longest_match(
        self, query_hashes: np.ndarray, insertion_points: np.ndarray
    ) -> int:
        """Return the length of the longest prefix that any tree shares with the query.

        The array is sorted, so only the entries adjacent to each insertion point need checking.
        """
        adjacent_hashes = self._strings.take(
            [insertion_points - 1, insertion_points], mode="clip"
        )
        return max(_BITS - int((adjacent_hashes ^ query_hashes).min()).bit_length(), 0)

    def _has_seen_enough(self, cosine: float, depth: int) -> bool:
        collision_probability = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        return (
            1 - collision_probability**depth
        ) ** self._settings.trees < 1 - self._settings.target_recall


def _top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        rows = rows[candidates]
        scores = scores[candidates]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(id, vector, width)`` with one finite, non-zero vector per id."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_rows = vectors.where(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    deduplicated = valid_rows.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.max(vector).alias("vector")
    )
    return deduplicated.withColumn("width", size("vector"))


def _count_partitions(
    vectors: DataFrame, rows_per_partition: int, output_col: str
) -> DataFrame:
    return vectors.groupBy("width").agg(
        ceil(count("*") / rows_per_partition).alias(output_col)
    )


def _partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("id"), col(num_partitions_col))


def _explode_range(start: int, stop: Column) -> Column:
    return explode(sequence(lit(start), stop - 1))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _search_wave(
    vectors: DataFrame,
    queries: DataFrame,
    wave: range,
    k: int,
    settings: ForestSettings,
) -> DataFrame:
    """Search each shard in ``wave`` for each query's top ``k`` matches scoring at least the query's ``floor``."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(block):
            shard = shard.sort_by("id")
            ids = shard["id"].to_numpy()
            forest = PrefixForest(_to_matrix(shard), settings)
            min_scores = block["floor"].fill_null(-np.inf).to_numpy()
            for query_id, query, min_score in zip(
                block["id"].to_numpy(), _to_matrix(block), min_scores, strict=True
            ):
                rows, scores = forest.search(
                    query, k, np.flatnonzero(ids == query_id), min_score
                )
                results.append((np.full(len(rows), query_id), ids[rows], scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    wave_vectors = vectors.withColumn("shard", _partition_id("shards")).where(
        col("shard").between(wave[0], wave[-1])
    )
    shards = wave_vectors.select(
        "width",
        "shard",
        _explode_range(0, col("blocks")).alias("block"),
        "id",
        "vector",
    )
    shard_id = _explode_range(wave.start, least("shards", lit(wave.stop))).alias(
        "shard"
    )
    active_queries = queries.where(col("shards") > wave.start)
    blocks = active_queries.select(
        "width",
        shard_id,
        _partition_id("blocks").alias("block"),
        "id",
        "vector",
        "floor",
    )
    group_keys = ("width", "shard", "block")
    return (
        shards.groupBy(*group_keys)
        .cogroup(blocks.groupBy(*group_keys))
        .applyInArrow(search_shard, _RESULT_SCHEMA)
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` vectors by inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact, in double
    precision. Ties go to the smaller id, and a query never matches its own id. If there are ``k`` candidates or
    fewer, all are returned.

    Rows are skipped if the id or vector is null, or the vector is empty, zero or has a null or non-finite
    component. Duplicate ids keep the lexicographically greatest vector. Only vectors of the same dimension are
    compared.
    """
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    shard_counts = _count_partitions(vectors, settings.shard_rows, "shards")
    partition_counts = materialize(
        shard_counts.join(
            _count_partitions(queries, settings.block_queries, "blocks"), "width"
        )
    )
    vectors = lookup(vectors, partition_counts, "width", "inner")
    queries = lookup(queries, partition_counts, "width", "inner")
    max_shards = partition_counts.agg(F.max("shards")).first()[0] or 0
    neighbours = empty_dataframe(
        partition_counts.sparkSession, f"{_RESULT_SCHEMA}, rank int"
    )
    wave = range(_WAVE_GROWTH)
    while wave.start < max_shards:
        min_scores = neighbours.where(col("rank") == k).selectExpr(
            "query_id as id", "score as floor"
        )
        candidates = _search_wave(
            vectors, lookup(queries, min_scores, "id"), wave, k, settings
        ).union(neighbours.drop("rank"))
        neighbours = materialize_and_release(
            top_n_per_key(
                candidates, "query_id", [desc("score"), asc("vec_id")], k, "rank"
            )
        )
        wave = range(wave.stop, wave.stop * _WAVE_GROWTH)
    return neighbours.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> float | None:
    """Return recall@k for these settings against an exhaustive search, or None if there are no true neighbours."""
    approximate = find_nearest_neighbours(vectors, queries, k, settings).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    ground_truth = find_nearest_neighbours(
        vectors, queries, k, replace(settings, trees=1, target_recall=1)
    )
    return (
        ground_truth.join(approximate, ["query_id", "vec_id"], "left")
        .agg(avg(zeroifnull("found")))
        .first()[0]
    )
