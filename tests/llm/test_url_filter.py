"""Tests for the glob automaton against equivalent regexes and for site rules against hand-computed cases."""

from __future__ import annotations

import random
import re

from podiumlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    apply_url_rules,
    sort_by_specificity,
    site_rule,
)
from tests.llm.corpus import table
from tests.support import assert_same_rows

RULES = sort_by_specificity(
    [
        site_rule(ALLOW, "com"),
        site_rule(BLOCK, "example.com", "/en/"),
        site_rule(ALLOW, "www.example.com", "/en/"),
    ]
)
GLOB_TO_REGEX = {
    "*": "[^/]*",
    "**": ".*",
    "?": "[^/]",
    "\\*": r"\*",
    "a": "a",
    "b": "b",
    "/": "/",
    "😀": "😀",
}


def test_automaton_spanning_multiple_bitset_words_matches_regex_reference():
    rng = random.Random(1)
    patterns = [
        rng.choices(list(GLOB_TO_REGEX), k=rng.randint(3, 7)) for _ in range(150)
    ]
    patterns = [
        ["a"] * 150,
        [],
        *(
            p
            for p in patterns
            if not any(a[0] == b[0] == "*" for a, b in zip(p, p[1:]))
        ),
    ]
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, pattern)), re.DOTALL)
        for pattern in patterns
    ]
    texts = [
        "a" * 150,
        "a" * 149,
        *("".join(rng.choices("ab/😀*\n", k=rng.randint(0, 8))) for _ in range(5_000)),
    ]
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]

    automaton = GlobAutomaton(["".join(pattern) for pattern in patterns])
    assert automaton.words > 8 and len(set(expected)) > 30
    assert automaton.first_matches(texts).tolist() == expected


def test_longest_matching_host_or_parent_domain_rule_takes_precedence(spark):
    long_path = "/en/" + "x" * 20_000
    cases = [
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        (
            "HTTP://A.B.Example.COM/en/?q#f",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        (
            "https://www.example.com/en/1",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", ALLOW),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
        ("http://example.com?/en/", "example.com", "", None, "unknown"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "unknown"),
        (
            "http://É.org/x://.example.com/en/",
            "É.org",
            "/x://.example.com/en/",
            None,
            "unknown",
        ),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        *((url, "", "", None, "unknown") for url in ("example.com/en/", "", None)),
    ]
    pages_df = table(
        spark,
        [(url, "stale", "kept") for url, *_ in cases],
        "url string, rule string, other string",
    )
    verdicts_df = apply_url_rules(pages_df, RULES, default="unknown").select(
        "url", "host", "path", "rule", "verdict", "other"
    )
    assert_same_rows(verdicts_df, [(*case, "kept") for case in cases])


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    assert (
        apply_url_rules(table(spark, [("http://example.com/",)], "url string"), [])
        .first()
        .verdict
        == ALLOW
    )
    assert apply_url_rules(table(spark, [], "url string"), RULES).collect() == []
