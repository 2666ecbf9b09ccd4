"""Toxicity classifier trained with positive-unlabelled (PU) learning, so it needs no labelled non-toxic examples.

Terms are lowercase words and their five-letter stems. Spark computes each term's document frequency in the toxic
and unlabelled sets and selects the discriminative terms. A linear model over binary term features then minimises
the non-negative, prior-corrected risk from :mod:`podiumlake.llm.positive_unlabelled`.

Term weights are non-negative, so padding a toxic document with benign text cannot lower its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count_if, log, struct

from podiumlake.llm.arrays import (
    HashIndex,
    segment_ids,
    find_run_offsets,
    sorted_distinct,
)
from podiumlake.llm.batches import Batches, decoded, map_batches, slice_batches
from podiumlake.llm.positive_unlabelled import (
    Examples,
    SampleBounds,
    Scorer,
    draw_sample,
    minimise_nonnegative_risk,
    score_column,
)
from podiumlake.llm.words import Words, WordSplitter, is_wordlike, rolling_hashes
from podiumlake.sources.scratch import materialize

STEM_LETTERS = 5
# Minimum log-likelihood ratio and minimum estimated precision for a candidate term.
_MIN_EVIDENCE = 10
_MIN_PRECISION = 0.5
# Weight decay, in units of positive examples.
_PENALTY = 0.02


def _hash_terms(words: Words) -> np.ndarray:
    """Return one row per word, containing the word hash and the stem hash."""
    return np.column_stack([~words.hashes(), words.hashes(STEM_LETTERS)])


def _vectorize_terms(words: Words, vocabulary: HashIndex) -> Examples:
    """Build a sparse binary document-term matrix over the vocabulary."""
    vocab_size = len(vocabulary.hashes)
    match_indices, columns = vocabulary.find(_hash_terms(words).ravel())
    text_indices = np.searchsorted(words.bounds, match_indices // 2, side="right") - 1
    rows, columns = np.divmod(
        sorted_distinct(text_indices * vocab_size + columns), max(vocab_size, 1)
    )
    return Examples(rows, columns, np.ones(len(rows)), len(words.counts), vocab_size)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with term hashes in ascending order and one weight per term, followed by the intercept."""

    terms: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Scorer:
        """Return a function that scores a batch of texts."""
        tokenizer = WordSplitter(is_wordlike)
        vocabulary = HashIndex(self.terms)
        return lambda texts: _vectorize_terms(tokenizer(texts), vocabulary).scores(
            self.weights
        )

    def score(self) -> Column:
        """Score the full ``text`` from 0 to 1. Null or empty text scores the same as text with no known terms."""
        return score_column(self.scorer)


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Remove most near-duplicates using MinHash, so that heavily copied texts do not inflate term frequencies."""

    def compute_minhashes(batches: Batches) -> Iterator[tuple]:
        tokenizer = WordSplitter(is_wordlike)
        for batch in slice_batches(batches):
            words = tokenizer(decoded(batch["text"]))
            tokens = words.hashes()
            shingles = rolling_hashes(tokens, 5)
            minhashes = [
                (
                    shingles[start : stop - 4].min()
                    if stop - start >= 5
                    else tokens[start:stop].sum()
                )
                for start, stop in pairwise(words.bounds)
            ]
            yield batch["doc_id"], batch["positive"], batch["unlabelled"], np.array(
                minhashes
            ).view(np.int64)

    sketches_df = map_batches(
        sample_df,
        compute_minhashes,
        "doc_id long, positive boolean, unlabelled boolean, sketch long",
    )
    deduplicated_df = sketches_df.groupBy("sketch").agg(
        F.max(struct("positive", "doc_id")).alias("first"),
        bool_or("unlabelled").alias("unlabelled"),
    )
    labels_df = materialize(deduplicated_df.select("first.*", "unlabelled"))
    return sample_df.select("doc_id", "text").join(broadcast(labels_df), "doc_id")


def _select_candidate_terms(
    sample_df: DataFrame, prior: float, max_terms: int
) -> np.ndarray:
    """Select the terms most significantly overrepresented in toxic examples relative to unlabelled ones."""

    def count_terms(batches: Batches) -> Iterator[tuple]:
        tokenizer = WordSplitter(is_wordlike)
        for chunk in slice_batches(batches, size=1 << 23):
            doc_terms = []
            for batch in slice_batches(iter([chunk])):
                words = tokenizer(decoded(batch["text"]))
                terms = _hash_terms(words).view(np.int64)
                doc_terms += [
                    sorted_distinct(terms[start:stop].ravel())
                    for start, stop in pairwise(words.bounds)
                ]
            for label in ("positive", "unlabelled"):
                label_terms = [
                    terms
                    for terms, has_label in zip(
                        doc_terms, chunk[label].to_pylist(), strict=True
                    )
                    if has_label
                ]
                terms = np.sort(np.concatenate([np.empty(0, np.int64), *label_terms]))
                offsets = find_run_offsets(terms)
                counts = np.diff(offsets)
                yield terms[offsets[:-1]], counts * (label == "positive"), counts * (
                    label == "unlabelled"
                )

    num_positives, num_unlabelled = sample_df.select(
        count_if("positive"), count_if("unlabelled")
    ).first()
    counts_df = map_batches(
        sample_df, count_terms, "term long, positives long, unlabelled long"
    )
    totals_df = counts_df.groupBy("term").agg(
        F.sum("positives").alias("positives"), F.sum("unlabelled").alias("unlabelled")
    )
    lift = (col("positives") / max(num_positives, 1)) / (
        (col("unlabelled") + 1) / (num_unlabelled + 1)
    )
    evidence = col("positives") * log(lift)
    # Lower the threshold when there are too few positive examples for any term to reach it.
    candidates_df = totals_df.where(
        (evidence > min(_MIN_EVIDENCE, num_positives / 3))
        & (prior * lift >= _MIN_PRECISION)
    )
    top_terms_df = candidates_df.orderBy(evidence.desc(), "term").limit(max_terms)
    return np.sort(
        top_terms_df.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )


def _build_examples(
    sample_df: DataFrame, terms: np.ndarray
) -> tuple[Examples, Examples]:
    """Build the positive and unlabelled feature matrices, using ``terms`` as the vocabulary."""

    def extract_features(batches: Batches) -> Iterator[tuple]:
        tokenizer = WordSplitter(is_wordlike)
        vocabulary = HashIndex(terms)
        for batch in slice_batches(batches):
            features = _vectorize_terms(tokenizer(decoded(batch["text"])), vocabulary)
            offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
            columns = pa.ListArray.from_arrays(
                offsets, features.columns.astype(np.int32)
            )
            yield batch["doc_id"], batch["positive"], batch["unlabelled"], columns

    schema = "doc_id long, positive boolean, unlabelled boolean, columns array<int>"
    table = map_batches(sample_df, extract_features, schema).toArrow().sort_by("doc_id")

    def get_examples(label: str) -> Examples:
        term_indices = table.filter(table[label])["columns"].combine_chunks()
        rows = segment_ids(term_indices.value_lengths().to_numpy())
        return Examples(
            rows,
            term_indices.flatten().to_numpy(),
            np.ones(len(rows)),
            len(term_indices),
            len(terms),
        )

    return get_examples("positive"), get_examples("unlabelled")


def train_toxicity(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    bounds: SampleBounds = SampleBounds(),
    max_terms: int = 4_096,
) -> ToxicityModel:
    """Train a model on ``documents`` (``doc_id``, ``text``), using ``toxic_ids`` as the positive labels.

    ``prior`` is the fraction of all documents that are toxic. See :func:`draw_sample` for how null and duplicate
    ids are handled; other columns are ignored. If there are no documents, no toxic examples or no discriminative
    terms, the model predicts the prior for every text.
    """
    sample_df = _deduplicate_sample(draw_sample(documents, toxic_ids, bounds))
    terms = _select_candidate_terms(sample_df, prior, max_terms)
    positives, unlabelled = _build_examples(sample_df, terms)
    penalty = _PENALTY * prior / max(positives.count, 1)
    weights = minimise_nonnegative_risk(
        positives, unlabelled, prior, sign=1, penalty=penalty
    )
    active_mask = weights[:-1] > 0
    return ToxicityModel(terms[active_mask], weights[np.append(active_mask, True)])


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep documents whose toxicity score is below ``threshold``, preserving all columns."""
    return documents.where(model.score() < threshold)
