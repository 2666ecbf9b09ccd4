"""Tests for how each type of data quality check counts failures."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from podiumlake.quality.checks import (
    WARN,
    AcceptedValues,
    Relationship,
    RowCheck,
    SameRowCount,
    Unique,
)
from podiumlake.quality.evaluation import ChecksFailedError, raise_on_errors, run_checks
from podiumlake.quality.reports import store_check_results, warehouse_test_report
from podiumlake.quality.suite import CHECKS
from podiumlake.warehouse.tables import MODELS, get_warehouse_table
from tests.support import assert_same_rows, make_dataframe

NOT_NULL_CHECK = RowCheck(
    kind="not_null",
    table="child",
    columns=("key",),
    fails_when="key is null",
    severity=WARN,
)
FOREIGN_KEY_CHECK = Relationship(
    table="child", columns=("key",), parent="parent", parent_key="id"
)


@pytest.fixture
def tables(spark):
    child_rows = [
        ("a", 1),
        ("lost", 7),
        ("lost", 7),
        ("lost", 8),
        (None, None),
        (None, None),
    ]
    return {
        "child": make_dataframe(spark, child_rows, "key string, level int"),
        "parent": make_dataframe(
            spark, [("a",), ("a",), (None,), ("unused",)], "id string"
        ),
    }


def test_failures_count_rows_or_distinct_values_depending_on_check_type(tables):
    checks = [
        NOT_NULL_CHECK,
        FOREIGN_KEY_CHECK,
        RowCheck(kind="range", table="child", fails_when="level > 9"),
        Unique(table="child", columns=("key", "level")),
        AcceptedValues(table="child", columns=("level",), allowed=(0, 1)),
        SameRowCount(table="child", parent="parent"),
    ]
    expected = [
        ("not_null", 2, "warn"),
        ("relationships", 3, "error"),
        ("range", 0, "pass"),
        ("unique", 1, "error"),
        ("accepted_values", 2, "error"),
        ("row_count", 1, "error"),
    ]
    assert_same_rows(
        run_checks(tables, checks).select("check_kind", "failures", "status"), expected
    )


def test_only_errors_raise(tables):
    raise_on_errors(run_checks(tables, [NOT_NULL_CHECK]))
    with pytest.raises(ChecksFailedError, match=r"relationships child\(key\): 3"):
        raise_on_errors(run_checks(tables, [NOT_NULL_CHECK, FOREIGN_KEY_CHECK]))


def test_failing_records_are_stored_for_inspection(tables, store):
    store_check_results(
        tables,
        store,
        [
            FOREIGN_KEY_CHECK,
            RowCheck(kind="range", table="child", fails_when="level > 7"),
        ],
    )
    findings = store.table("quality", "check_findings").read().collect()
    assert {row.check_kind: json.loads(row.offender) for row in findings} == {
        "relationships": {"key": ["lost"], "occurrences": 3},
        "range": {"key": "lost", "level": 8},
    }


def test_suite_has_no_duplicate_checks():
    assert set(
        Counter((check.kind, check.table, check.columns) for check in CHECKS).values()
    ) == {1}


def test_failing_report_is_stored_without_modifying_warehouse(
    spark, sample_dir, sample_store
):
    report_table = sample_store.table("quality", "check_report")
    version_before = report_table.version().number
    with pytest.raises(ChecksFailedError):
        warehouse_test_report(spark, sample_dir, sample_store, fail_on_error=True)
    assert report_table.version().number == version_before + 1
    assert {
        get_warehouse_table(sample_store, name).version().number for name in MODELS
    } == {1}
