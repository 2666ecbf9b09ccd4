"""Tests for boilerplate removal, using hand-computed cases and a brute-force reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from podiumlake.llm.line_templates import TemplateSettings, drop_template_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows


def _brute_force(rows, min_documents):
    def token_keys(line):
        tokens = [
            "*" if any(map(str.isdigit, token)) else token for token in line.split()
        ]
        return [
            (len(tokens), *tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    def extract_template(line):
        supports = sorted((support[key] for key in token_keys(line)), reverse=True)
        min_support = supports[math.ceil(len(supports) * 60 / 100) - 1]
        return tuple(
            key if support[key] >= min_support else (*key[:-1], "*")
            for key in token_keys(line)
        )

    lines = [
        (text, line)
        for text in {text for _, text in rows if text}
        for line in text.split("\n")
        if line.split()
    ]
    support = Counter(key for _, line in lines for key in token_keys(line))
    texts_by_template = defaultdict(set)
    for text, line in lines:
        texts_by_template[extract_template(line)].add(text)
    boilerplate = {
        line
        for _, line in lines
        if len(texts_by_template[extract_template(line)]) >= min_documents
    }
    return [
        (
            doc_id,
            text
            and "\n".join(line for line in text.split("\n") if line not in boilerplate),
        )
        for doc_id, text in rows
    ]


def test_masks_variable_fields_and_counts_duplicate_documents_once(spark):
    duplicate_text = "a story that is copied whole\nkeeps its lines"
    rows = [
        (1, "Posted by Ann in News today\nfirst body\n\nPage 1 of 12"),
        (2, "second body\nPosted by Bo in Sport today\nPage 7 of 9"),
        (3, "Posted by Cy in News today\nPage 3 of 3"),
        (4, "Posted by mistake, she then said\nagain again\nagain again\nagain again"),
        *((doc_id, duplicate_text) for doc_id in (5, 6, 7)),
    ]
    cleaned_df = drop_template_lines(
        make_documents(spark, rows), TemplateSettings(min_documents=3), dropped="lines"
    )
    expected = [
        (1, "first body\n", [0, 3]),
        (2, "second body", [1, 2]),
        (3, "", [0, 1]),
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "lines"),
        expected + [(*row, []) for row in rows[3:]],
    )


@pytest.mark.parametrize("leaf_tokens", [40, 400, 1_000_000])
def test_result_is_independent_of_leaf_size_threshold(spark, leaf_tokens):
    rng = random.Random(3)

    def random_line():
        if rng.random() < 0.3:
            return random_text(rng, rng.randint(0, 12))
        return " ".join(
            rng.choices(
                ["the", "of", "é", "42", "x9"], [8, 4, 2, 1, 1], k=rng.randint(1, 7)
            )
        )

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(rng.randint(1, 9))))
        for doc_id in range(150)
    ]
    rows += [
        (200, rows[0][1]),
        (201, "\n".join(random_line() for _ in range(8_000))),
        (202, random_text(rng, 50_000)),
        *EDGE_CASE_ROWS,
    ]
    expected = _brute_force(rows, min_documents=4)
    assert expected != rows
    settings = TemplateSettings(min_documents=4, leaf_tokens=leaf_tokens)
    assert_same_rows(
        drop_template_lines(make_documents(spark, rows), settings),
        with_colliding_columns(expected),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(make_documents(spark, [])).collect() == []
