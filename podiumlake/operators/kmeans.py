"""k-means clustering for points on the unit sphere.

Centres are initialized with k-means|| (Bahmani et al., 2012): Spark clusters all points into several times ``k``
clusters, and greedy k-means++ reduces their weighted centres to ``k``. Lloyd iterations over all points then
update the centres until convergence. Empty clusters are reseeded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from podiumlake.functions.geo import AXES
from podiumlake.sources.scratch import materialize_with_count

# The fit has converged when updating the centres would reduce the cost by less than this fraction.
TOLERANCE = 0.002

_GROUPS_PER_CENTRE = 8
_STARTS = 8
_TRIALS_PER_CENTRE = 6
# Squared distances below this are floating-point noise.
_COST_EPSILON = 1e-26


def with_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of each point's nearest centre, ``cluster_no``, and the squared ``distance`` to it."""
    distance_exprs = (
        " + ".join(
            f"pow({axis} - {float(value)!r}d, 2)"
            for axis, value in zip(AXES, centre, strict=True)
        )
        for centre in centres
    )
    return points.selectExpr(
        "*", f"array({', '.join(distance_exprs)})::array<double> as distances"
    ).selectExpr(
        *points.columns,
        "int(array_position(distances, array_min(distances)) - 1) as cluster_no",
        "array_min(distances) as distance",
    )


@dataclass(frozen=True)
class _ClusterStats:
    """Per-cluster aggregates from one iteration, the total cost, and the point farthest from its centre."""

    sums: np.ndarray
    weights: np.ndarray
    cost: float
    farthest: np.ndarray


def _compute_cluster_stats(points: DataFrame, centres: np.ndarray) -> _ClusterStats:
    aggregates = [f"sum(weight * {term})" for term in (*AXES, "1", "distance")]
    aggregates += ["max(distance)", *(f"max_by({axis}, distance)" for axis in AXES)]
    stats = np.zeros((len(centres), len(aggregates)))
    stats_df = (
        with_nearest_centre(points, centres)
        .groupBy("cluster_no")
        .agg(*map(expr, aggregates))
    )
    for cluster_no, *values in stats_df.collect():
        stats[cluster_no] = values
    return _ClusterStats(
        stats[:, :3],
        stats[:, 3],
        float(stats[:, 4].sum()),
        stats[stats[:, 5].argmax(), 6:],
    )


def _update_centres(centres: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the cluster means projected onto the unit sphere, and the resulting cost reduction."""
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    new_centres = np.divide(sums, norms, out=centres.copy(), where=norms > 0)
    return new_centres, float((norms * (new_centres - centres) ** 2).sum())


def _squared_distances(positions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum((positions[:, axis] - centres[:, axis, None]) ** 2 for axis in range(3))


def _fit_weighted_kmeans(
    positions: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run greedy k-means++ and Lloyd's algorithm once on weighted points, and return the cost and centres."""
    rng = np.random.default_rng(seed)
    centre_indices = []
    min_distances = np.full(len(positions), 4.0)
    for _ in range(k):
        sampling_weights = weights * (min_distances + np.finfo(float).tiny)
        candidates = rng.choice(
            len(positions),
            _TRIALS_PER_CENTRE,
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_distances = np.minimum(
            min_distances, _squared_distances(positions, positions[candidates])
        )
        best = (candidate_distances * weights).sum(axis=1).argmin()
        centre_indices.append(candidates[best])
        min_distances = candidate_distances[best]
    centres, _ = _update_centres(positions[centre_indices], positions[centre_indices])
    while True:
        distances = _squared_distances(positions, centres)
        cost, labels = float((distances.min(axis=0) * weights).sum()), distances.argmin(
            axis=0
        )
        sums = np.stack(
            [np.bincount(labels, weights * positions[:, axis], k) for axis in range(3)],
            axis=1,
        )
        new_centres, cost_reduction = _update_centres(centres, sums)
        if cost_reduction <= TOLERANCE / 10 * cost + _COST_EPSILON * weights.sum():
            return cost, centres
        centres = new_centres


def _init_centres(points: DataFrame, k: int) -> np.ndarray:
    vectors = points.select(array_to_vector(array(*AXES)).alias("features"), "weight")
    model = KMeans(
        k=_GROUPS_PER_CENTRE * k, weightCol="weight", initSteps=4, maxIter=2, seed=1
    ).fit(vectors)
    cluster_ids, weights = zip(
        *sorted(model.transform(vectors).groupBy("prediction").sum("weight").collect())
    )
    positions = np.array(model.clusterCenters())[list(cluster_ids)]
    fits = (
        _fit_weighted_kmeans(positions, np.array(weights, float), k, seed)
        for seed in range(_STARTS)
    )
    return min(fits, key=lambda fit: fit[0])[1]


def fit_centres(points: DataFrame, k: int) -> np.ndarray:
    """Fit ``k`` centres to ``x``, ``y``, ``z``, one per array row; fewer if there are fewer distinct points."""
    points, count = materialize_with_count(
        points.groupBy(*AXES).agg(F.count("*").alias("weight"))
    )
    if count <= k:
        return np.array(sorted(points.select(*AXES).collect()), dtype=float).reshape(
            count, 3
        )
    centres = _init_centres(points, k)
    while True:
        stats = _compute_cluster_stats(points, centres)
        new_centres, cost_reduction = _update_centres(centres, stats.sums)
        if stats.cost > 0 and not stats.weights.all():
            centres[stats.weights.argmin()] = stats.farthest
        elif (
            cost_reduction
            <= TOLERANCE * stats.cost + _COST_EPSILON * stats.weights.sum()
        ):
            return centres
        else:
            centres = new_centres
