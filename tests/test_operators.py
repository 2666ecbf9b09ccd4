"""Test the reusable DataFrame operators and the DAG runner."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import asc, col, desc, lit

from podiumlake.operators.concurrency import run_dag
from podiumlake.operators.dedupe import (
    deduplicate_by_key,
    most_frequent_per_key,
    latest_per_key,
)
from podiumlake.operators.diff import diff_by_key
from podiumlake.operators.joins import (
    lookup,
    matching,
    not_matching,
    with_membership_flag,
)
from podiumlake.operators.quarantine import (
    Rule,
    filter_rejected_rows,
    filter_valid_rows,
)
from podiumlake.operators.ranking import (
    add_row_number,
    add_row_number_per_group,
    rank_descending,
)
from tests.support import assert_same_rows, make_dataframe, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_deduplication_keeps_whole_row_prefers_non_nulls_and_ignores_input_order(spark):
    rows = [
        ("a", None, "x"),
        ("a", 2000, "x"),
        ("a", 1995, None),
        ("a", 1995, "z"),
        (None, 1, "p"),
        (None, 2, "a"),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        deduplicated_df = deduplicate_by_key(
            make_dataframe(spark, input_rows, "key string, year int, name string"),
            "key",
            ["year"],
        )
        assert_same_rows(deduplicated_df, [("a", 1995, "z"), (None, 1, "p")])


def test_latest_and_most_frequent_row_per_key(spark):
    df = make_dataframe(
        spark,
        [(1, 5, "b"), (1, 6, "b"), (1, 7, "c"), (2, 1, "z"), (2, 2, "y")],
        "key int, at int, x string",
    )
    assert_same_rows(latest_per_key(df, "key", ["at"]), [(1, 7, "c"), (2, 2, "y")])
    assert_same_rows(
        most_frequent_per_key(df, "key", ["x"], "rows"), [(1, "b", 2), (2, "y", 1)]
    )


def test_null_safe_joins_are_opt_in_and_only_lookups_fan_out_on_duplicate_keys(spark):
    df = make_dataframe(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = make_dataframe(
        spark, [("a", 1), ("a", 2), (None, 3)], "key string, value int"
    )
    assert_same_rows(
        lookup(df, lookup_df, "key"), [("a", 1), ("a", 2), ("b", None), (None, None)]
    )
    assert_same_rows(
        lookup(df, lookup_df, "key", "inner", nulls_match=True),
        [("a", 1), ("a", 2), (None, 3)],
    )
    assert_same_rows(matching(df, lookup_df, "key"), [("a",)])
    assert_same_rows(not_matching(df, lookup_df, "key"), [("b",), (None,)])
    assert_same_rows(
        with_membership_flag(df, lookup_df, "key", "known"),
        [("a", True), ("b", False), (None, False)],
    )


def test_quarantine_splits_valid_and_rejected_rows(spark):
    df = make_dataframe(spark, [(2,), (3,), (-3,), (None,)], "n int")
    rules = [
        Rule(col("n") > 0, lit("not positive")),
        Rule(col("n") % 2 == 0, lit("odd")),
    ]
    assert_same_rows(filter_valid_rows(df, rules), [(2,)])
    assert_same_rows(
        filter_rejected_rows(df, rules),
        [(3, "odd"), (-3, "not positive | odd"), (None, "not positive | odd")],
    )


def test_diff_counts_duplicates_and_treats_nulls_as_equal(spark):
    old_df = make_dataframe(
        spark, [(1, None), (2, "x"), (2, "x"), (3, "x")], "key int, value string"
    )
    new_df = make_dataframe(
        spark, [(1, None), (2, "x"), (3, "y"), (4, "x")], "key int, value string"
    )
    assert_same_rows(
        diff_by_key(old_df, new_df, "key"),
        [(2, 2, 1, 1, 0), (3, 1, 1, 1, 1), (4, 0, 1, 0, 1)],
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = Random(1).sample(range(5_000), 600)
    df = make_dataframe(
        spark, [(value % 3 or None, value) for value in values], "kind int, value int"
    )
    with settings(spark, NO_COALESCE_CONF):
        global_df = add_row_number(df, [desc("value")], "position")
        per_group_df = add_row_number_per_group(df, "kind", [asc("value")], "position")
    assert_same_rows(
        global_df.select("position", "value"),
        enumerate(sorted(values, reverse=True), 1),
    )
    expected = [
        (value, sum(other <= value and other % 3 == value % 3 for other in values))
        for value in values
    ]
    assert_same_rows(per_group_df.select("value", "position"), expected)


def test_equal_scores_share_a_rank(spark):
    scores = Random(2).choices(range(20), k=100)
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = rank_descending(
            make_dataframe(spark, zip(scores), "score int"), ["score"], "rank"
        )
    assert_same_rows(
        ranked_df,
        [(score, 1 + sum(other > score for other in scores)) for score in scores],
    )


def test_dag_task_failure_blocks_only_downstream_tasks(spark):
    completed = []

    def run_task(task, upstream_results):
        if task == "broken":
            raise KeyError(task)
        completed.append((task, upstream_results))
        return task.upper()

    with pytest.raises(KeyError):
        run_dag(
            spark,
            {"broken": [], "first": [], "second": ["first"], "blocked": ["broken"]},
            run_task,
        )
    assert completed == [("first", {}), ("second", {"first": "FIRST"})]
