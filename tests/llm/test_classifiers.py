"""Tests for the toxicity and quality classifiers, evaluated on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from podiumlake.llm.positive_unlabelled import (
    Examples,
    SampleBounds,
    draw_sample,
    estimate_prior,
    minimise_nonnegative_risk,
)
from podiumlake.llm.quality import train_quality
from podiumlake.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    table,
    with_colliding_columns,
    words,
)
from tests.support import assert_same_rows

# Made-up insults; the last three share a stem.
INSULTS = ("grobnik", "zurfle", "quaxton", "blertig", "blertous", "blerter")


def _ids(spark, ids):
    return table(spark, zip(ids), "doc_id long")


def _make_toxic_text(rng):
    tokens = words(rng, rng.randint(10, 150)) + rng.sample(INSULTS, 2)
    return " ".join(rng.sample(tokens, len(tokens)))


def _make_low_quality_text(rng):
    tokens = words(rng, rng.randint(30, 150))
    variants = [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(word for word in tokens[:9] for _ in range(9)),
    ]
    return rng.choice(variants)


def test_nonnegative_risk_minimisation_recovers_unlabelled_positives():
    rng = np.random.default_rng(0)

    def make_examples(labels):
        return Examples.of(
            np.column_stack([labels, rng.random((len(labels), 20)) < 0.05]).astype(
                float
            )
        )

    true_labels = rng.random(2_000) < 0.3
    unlabelled = make_examples(true_labels)
    weights = minimise_nonnegative_risk(
        make_examples(np.ones(100)), unlabelled, prior=0.3, sign=1, penalty=1e-4
    )
    assert ((unlabelled.scores(weights) > 0.5) == true_labels).mean() > 0.97


def test_estimates_prior_from_scores():
    rng = np.random.default_rng(1)
    unlabelled = np.append(rng.normal(3, 1, 7_000), rng.normal(-3, 1, 3_000))
    assert estimate_prior(rng.normal(3, 1, 3_000), unlabelled) == pytest.approx(
        0.7, abs=0.02
    )


def test_sample_respects_size_limits(spark):
    rows = [(doc_id, "text") for doc_id in range(200)] + EDGE_CASE_ROWS
    sample = draw_sample(
        make_documents(spark, rows),
        _ids(spark, [None, *range(50), 7]),
        SampleBounds(10, 30),
    ).collect()
    assert (
        sum(row.positive for row in sample),
        sum(row.unlabelled for row in sample),
    ) == (10, 30)


def test_learns_toxicity_without_negative_labels(spark):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            (
                _make_toxic_text(rng)
                if doc_id % 8 == 0
                else random_text(rng, rng.randint(10, 150))
            ),
        )
        for doc_id in range(800)
    ]
    model = train_toxicity(
        make_documents(spark, rows + EDGE_CASE_ROWS),
        _ids(spark, [None, 0, *range(0, 800, 16)]),
        prior=1 / 8,
    )

    long_text = random_text(rng, 100_000)
    toxic = [(doc_id, _make_toxic_text(rng)) for doc_id in range(30)] + [
        (30, f"{long_text} Grobnik, ZURFLE!"),
        (31, "blertish zurfles"),
    ]
    clean = [(doc_id, random_text(rng, 100)) for doc_id in range(100, 200)] + [
        (200, long_text),
        *EDGE_CASE_ROWS,
    ]
    assert_same_rows(
        drop_toxic(make_documents(spark, toxic + clean), model, 0.3),
        with_colliding_columns(clean),
    )


def test_learns_quality_and_prior_without_negative_labels(spark):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            (
                _make_low_quality_text(rng)
                if doc_id % 4 == 0
                else random_text(rng, rng.randint(30, 150))
            ),
        )
        for doc_id in range(1_200)
    ]
    model = train_quality(
        make_documents(spark, rows + EDGE_CASE_ROWS), _ids(spark, range(1, 1_200, 4))
    )
    assert model.prior == pytest.approx(0.75, abs=0.03)

    held_out = [(1, random_text(rng, 90)) for _ in range(50)] + [
        (0, _make_low_quality_text(rng)) for _ in range(50)
    ]
    held_out += [
        (0, random_text(rng, 90) + " SPAM!!" * 100_000),
        (0, None),
        (0, ""),
        (0, " \n"),
    ]
    scores = (
        make_documents(spark, held_out + EDGE_CASE_ROWS)
        .select("doc_id", model.score())
        .collect()
    )
    assert len(scores) == len(held_out + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all((score >= 0.7) == label for label, score in scores if label in (0, 1))


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS], ids=["no documents", "no labels"]
)
@pytest.mark.parametrize("train", [train_toxicity, train_quality])
def test_score_falls_back_to_prior_without_training_data(spark, train, rows):
    model = train(make_documents(spark, rows), _ids(spark, []), prior=0.2)
    assert model.scorer()(["any text"]) == pytest.approx([0.2])
    assert len(make_documents(spark, rows).select(model.score()).collect()) == len(rows)
