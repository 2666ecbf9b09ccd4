"""Positive-unlabelled (PU) learning with a non-negative risk estimator (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Unlabelled data is a mixture of positives (a fraction ``prior``) and negatives. The loss on negatives can therefore
be estimated without negative labels, as the loss on the unlabelled examples minus ``prior`` times the same loss
on the positives. A flexible model drives that estimate below zero by overfitting the positives, so it is clamped
at zero, giving the *non-negative* risk.

Models are fitted with NumPy on a sample capped by :class:`SampleBounds`. Spark draws the sample,
computes its features and scores the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, broadcast, col, lit, xxhash64

from podiumlake.llm.batches import decoded, slice_batches
from podiumlake.llm.texts import doc_id, text_bytes
from podiumlake.sources.scratch import materialize

Scorer = Callable[[list[str]], np.ndarray]

_STEPS = 600
_LEARNING_RATE = 0.15


@dataclass(frozen=True)
class SampleBounds:
    """Maximum training sample sizes, in documents. Only their features are collected to the driver."""

    positives: int = 8_000
    unlabelled: int = 24_000


@dataclass(frozen=True)
class Examples:
    """A sparse feature matrix in coordinate (COO) format, with ``count`` examples and ``width`` features."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int
    width: int

    @classmethod
    def of(cls, matrix: np.ndarray) -> Examples:
        """Build a sparse matrix from the non-zero entries of a dense one."""
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns], *matrix.shape)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's sigmoid score under a linear model whose last weight is the intercept."""
        margins = (
            np.bincount(self.rows, self.values * weights[self.columns], self.count)
            + weights[-1]
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient with respect to the weights."""
        scores = self.scores(weights)
        margin_grads = scores * (1 - scores) / self.count
        gradient = np.bincount(
            self.columns, self.values * margin_grads[self.rows], self.width
        )
        return scores.mean(), np.append(gradient, margin_grads.sum())


def constant_model(prior: float, num_features: int) -> np.ndarray:
    """Return intercept-only weights that predict the prior for every example."""
    clipped_prior = np.clip(prior, 1e-6, 1 - 1e-6)
    return np.append(
        np.zeros(num_features), np.log(clipped_prior / (1 - clipped_prior))
    )


def minimise_nonnegative_risk(
    positives: Examples, unlabelled: Examples, prior: float, sign: int, penalty: float
) -> np.ndarray:
    """Fit linear model weights with Adam, minimising the non-negative risk under the sigmoid loss.

    Feature weights are constrained to be non-negative if ``sign`` is 1 and non-positive if it is -1. ``penalty``
    is the weight decay, which spreads weight across correlated features.
    """
    weights = constant_model(prior, positives.width)
    if not (positives.count and unlabelled.count and positives.width):
        return weights
    decay = np.append(np.full(positives.width, penalty), 0)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        positive_mean, positive_grad = positives.mean_score(weights)
        unlabelled_mean, unlabelled_grad = unlabelled.mean_score(weights)
        # risk = prior * (1 - positive_mean) + max(0, unlabelled_mean - prior * positive_mean)
        gradient = decay * weights - prior * positive_grad
        if unlabelled_mean > prior * positive_mean:
            gradient += unlabelled_grad - prior * positive_grad
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= _LEARNING_RATE * min(1, 3 * (1 - step / _STEPS)) * direction
        weights[:-1] = sign * np.maximum(sign * weights[:-1], 0)
    return weights


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data by best-bin estimation (Garg et al., 2021).

    Above a threshold that only positives reach, the tail probability of the unlabelled scores is ``prior`` times
    that of the positive scores. The estimate is that ratio at the threshold with the lowest upper confidence bound.
    """
    thresholds = np.unique(positive_scores)
    samples = (np.sort(positive_scores), np.sort(unlabelled_scores))
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(scores, thresholds) / len(scores) for scores in samples
    )
    error_margin = sum(np.sqrt(np.log(40) / (2 * len(scores))) for scores in samples)
    best_idx = np.argmin((unlabelled_tail + error_margin) / positive_tail)
    return float(min(unlabelled_tail[best_idx] / positive_tail[best_idx], 1))


def draw_sample(
    documents: DataFrame, positive_ids: DataFrame, bounds: SampleBounds
) -> DataFrame:
    """Materialize a training sample of ``(doc_id, text, positive, unlabelled)`` in the shared scratch directory.

    Unlabelled examples are sampled from all documents, including known positives, to match the mixture that the
    risk estimator assumes. Both samples are selected by id hash, so they are deterministic. Rows with a null id
    are skipped, and duplicate ids are deduplicated by keeping the lexicographically greatest text.
    """

    def sample_ids(df: DataFrame, size: int, is_positive: bool) -> DataFrame:
        ids = df.select(doc_id()).dropna().distinct()
        return (
            ids.orderBy(xxhash64("doc_id"), "doc_id")
            .limit(size)
            .withColumn("positive", lit(is_positive))
        )

    sampled = sample_ids(positive_ids, bounds.positives, True).union(
        sample_ids(documents, bounds.unlabelled, False)
    )
    texts = documents.select(doc_id(), text_bytes()).join(broadcast(sampled), "doc_id")
    label_flags = bool_or("positive").alias("positive"), bool_or(
        ~col("positive")
    ).alias("unlabelled")
    return materialize(
        texts.groupBy("doc_id").agg(F.max("text").alias("text"), *label_flags)
    )


def score_column(make_scorer: Callable[[], Scorer]) -> Column:
    """Return a column that scores each row's full ``text``, creating the scorer once per task."""

    @arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = make_scorer()
        for texts in text_batches:
            batches = slice_batches(iter([pa.record_batch([texts], ["text"])]))
            yield pa.array(
                np.concatenate(
                    [
                        np.empty(0),
                        *(scorer(decoded(batch["text"])) for batch in batches),
                    ]
                )
            )

    return score(text_bytes())
