"""A quality classifier trained on trusted documents and unlabelled web text, with an estimated class prior.

Each text is summarised by language-independent style statistics: character class distribution, word and line
lengths, and repetition. The features measure how far each statistic deviates below or above the reference range
of the trusted documents.

The fraction of good documents in the unlabelled data is estimated by comparing its deviations with those of the
trusted documents. Given that prior, a linear model minimises the non-negative risk from
:mod:`podiumlake.llm.positive_unlabelled` to learn which deviations indicate low quality and which are harmless.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from podiumlake.llm.arrays import segment_ids, find_run_offsets
from podiumlake.llm.batches import Batches, decoded, map_batches, slice_batches
from podiumlake.llm.positive_unlabelled import (
    Examples,
    SampleBounds,
    Scorer,
    constant_model,
    draw_sample,
    estimate_prior,
    minimise_nonnegative_risk,
    score_column,
)
from podiumlake.llm.words import CharacterTable, WordSplitter, is_visible, window_hashes

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "line_feed",
    "stop",
    "symbol",
)
STATISTICS = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "log_words",
    "log_word_length",
    "short_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
)

# Fraction of trusted documents trimmed from each tail when computing a statistic's reference range.
_TAIL_QUANTILE = 0.025
_WEIGHT_DECAY = 1e-5


def _character_class(character: str) -> int:
    if character.isspace():
        name = "line_feed" if character == "\n" else "space"
    elif character in ".,。、":
        name = "stop"
    elif character.isupper():
        name = "capital"
    else:
        name = {"L": "letter", "M": "letter", "N": "digit"}.get(
            unicodedata.category(character)[0], "symbol"
        )
    return CHARACTER_CLASSES.index(name)


def _count_repeats(hashes: np.ndarray, text_ids: np.ndarray, count: int) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    keys = np.sort(text_ids << 44 | (hashes >> 20).view(np.int64))
    return np.bincount(text_ids, minlength=count) - np.bincount(
        keys[find_run_offsets(keys)[:-1]] >> 44, minlength=count
    )


class StyleFeatureExtractor:
    """Computes one row of :data:`STATISTICS` per text, over its full length."""

    def __init__(self) -> None:
        self._split = WordSplitter(is_visible)
        self._classes = CharacterTable(_character_class, np.uint8)

    def __call__(self, texts: list[str]) -> np.ndarray:
        words = self._split(texts)
        num_texts = len(texts)
        num_classes = len(CHARACTER_CLASSES)
        char_counts = np.diff(words.text_bounds)
        flat_idx = np.repeat(
            np.arange(num_texts) * num_classes, char_counts
        ) + self._classes(words.codes)
        class_counts = np.bincount(flat_idx, minlength=num_texts * num_classes).reshape(
            num_texts, num_classes
        )
        word_hashes = words.hashes()
        text_ids = segment_ids(words.counts)
        word_lengths = words.ends - words.starts
        is_adjacent_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
            text_ids[1:] == text_ids[:-1]
        )
        trigram_hashes, _, trigram_text_ids = window_hashes(
            word_hashes, words.bounds, 3
        )
        safe_word_counts = np.maximum(words.counts, 1)
        return np.column_stack(
            [
                class_counts / char_counts[:, None],
                np.log1p(words.counts),
                np.log1p(
                    np.bincount(text_ids, word_lengths, num_texts) / safe_word_counts
                ),
                np.bincount(text_ids, word_lengths <= 3, num_texts) / safe_word_counts,
                np.bincount(text_ids[1:][is_adjacent_repeat], minlength=num_texts)
                / safe_word_counts,
                _count_repeats(word_hashes, text_ids, num_texts) / safe_word_counts,
                _count_repeats(trigram_hashes, trigram_text_ids, num_texts)
                / safe_word_counts,
            ]
        )


@dataclass(frozen=True)
class ReferenceRange:
    """Lower and upper bounds of each statistic that cover nearly all trusted documents."""

    low: np.ndarray
    high: np.ndarray

    def departures(self, statistics: np.ndarray) -> np.ndarray:
        """Return each statistic's deviation below and above the range, normalised by range width and log-scaled."""
        width = self.high - self.low + 0.02
        return np.log1p(
            np.maximum(
                np.hstack(
                    [(self.low - statistics) / width, (statistics - self.high) / width]
                ),
                0,
            )
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the reference range, one weight per deviation followed by the intercept, and the class prior."""

    usual: ReferenceRange
    weights: np.ndarray
    prior: float

    def scorer(self) -> Scorer:
        """Return a function that scores a batch of texts."""
        extractor = StyleFeatureExtractor()

        def score_texts(texts: list[str]) -> np.ndarray:
            statistics = extractor(texts)
            has_words = statistics[:, STATISTICS.index("log_words")] > 0
            return (
                Examples.of(self.usual.departures(statistics)).scores(self.weights)
                * has_words
            )

        return score_texts

    def score(self) -> Column:
        """Return a column scoring the full ``text`` from 0 to 1 (higher is better). Null or blank text scores 0."""
        return score_column(self.scorer)


def _sample_statistics(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sample's style statistics as ``(trusted, unlabelled)`` matrices."""

    def compute_statistics(batches: Batches) -> Iterator[tuple]:
        extractor = StyleFeatureExtractor()
        for batch in slice_batches(batches):
            yield batch["doc_id"], batch["positive"], batch["unlabelled"], *extractor(
                decoded(batch["text"])
            ).T

    columns = [
        "doc_id long",
        "positive boolean",
        "unlabelled boolean",
        *(f"{name} double" for name in STATISTICS),
    ]
    table = (
        map_batches(sample, compute_statistics, ", ".join(columns))
        .toArrow()
        .sort_by("doc_id")
    )

    def to_matrix(subset: pa.Table) -> np.ndarray:
        return np.column_stack([subset[name].to_numpy() for name in STATISTICS])

    return to_matrix(table.filter(table["positive"])), to_matrix(
        table.filter(table["unlabelled"])
    )


def train_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    bounds: SampleBounds = SampleBounds(),
) -> QualityModel:
    """Fit a quality model on ``documents`` (``doc_id``, ``text``), using ``trusted_ids`` as the known positives.

    ``prior`` is the overall fraction of good documents and is estimated if omitted. Null and duplicate ids are
    handled as in :func:`draw_sample`, and other columns are ignored. If there are no trusted documents, every
    text with at least one word scores the prior, or 0.5 if none is given.
    """
    trusted, unlabelled = _sample_statistics(
        draw_sample(documents, trusted_ids, bounds)
    )
    if not (len(trusted) and len(unlabelled)):
        prior = 0.5 if prior is None else prior
        zeros = np.zeros(len(STATISTICS))
        return QualityModel(
            ReferenceRange(zeros, zeros),
            constant_model(prior, 2 * len(STATISTICS)),
            prior,
        )
    reference_range = ReferenceRange(
        *np.quantile(trusted, [_TAIL_QUANTILE, 1 - _TAIL_QUANTILE], axis=0)
    )
    trusted = reference_range.departures(trusted)
    unlabelled = reference_range.departures(unlabelled)
    if prior is None:
        prior = estimate_prior(-trusted.sum(axis=1), -unlabelled.sum(axis=1))
    weights = minimise_nonnegative_risk(
        Examples.of(trusted), Examples.of(unlabelled), prior, -1, _WEIGHT_DECAY
    )
    return QualityModel(reference_range, weights, prior)
