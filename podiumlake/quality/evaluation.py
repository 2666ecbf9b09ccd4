"""Batch evaluation of data-quality checks.

Checks of the same type are evaluated together: all row checks of a table in one scan, and all key
checks of all tables in one shuffle of pre-aggregated keys, so hot keys do not cause skew.
Intermediate results identify a check by ``check_no``, its index in the input list.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Protocol, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, to_json, when

from podiumlake.functions.columns import named, quote_identifiers, total
from podiumlake.operators.frames import literal_dataframe, union_all
from podiumlake.quality.checks import (
    ERROR,
    PASS,
    WARN,
    Check,
    KeyCheck,
    KeySource,
    Relationship,
    RowCheck,
    SameRowCount,
)

CHECK_KEY = ("check_kind", "table_name", "column_name")

REPORT_SCHEMA = "check_kind string, table_name string, column_name string, severity string, failures bigint, status string"

Family = TypeVar("Family", bound=Check)

# (table name, key columns, row filter)
_KeySourceId = tuple[str, tuple[str, ...], str]


class TablesByName(Protocol):
    """Any object that looks up DataFrames by name, such as a plain dictionary."""

    def __getitem__(self, name: str) -> DataFrame: ...


class ChecksFailedError(RuntimeError):
    """At least one check of severity ``error`` has failures."""


def _filter_checks_by_type(
    checks: Iterable[Check], check_type: type[Family]
) -> dict[int, Family]:
    return {
        check_no: check
        for check_no, check in enumerate(checks)
        if isinstance(check, check_type)
    }


def _build_check_metadata(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    rows = [
        (
            check_no,
            check.kind,
            check.table,
            ",".join(check.columns),
            check.parent,
            check.severity,
        )
        for check_no, check in enumerate(checks)
    ]
    string_fields = ", ".join(
        f"{name} string" for name in [*CHECK_KEY, "parent_table", "severity"]
    )
    return literal_dataframe(spark, rows, f"check_no int, {string_fields}")


def with_check_metadata(results: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Join check metadata on ``check_no``. It has one row per check declared in code, so it is safe to broadcast."""
    return results.join(
        broadcast(_build_check_metadata(results.sparkSession, checks)), "check_no"
    )


def aggregate_per_check(
    results: DataFrame, checks: Sequence[Check], **metrics: Column
) -> DataFrame:
    """Return one row per check with its metadata and aggregated ``metrics``, which are 0 if it has no results."""
    agg_df = results.groupBy("check_no").agg(*named(metrics))
    return (
        _build_check_metadata(results.sparkSession, checks)
        .join(agg_df, "check_no", "left")
        .fillna(0, list(metrics))
    )


def _evaluate_in_single_scan(
    tables: TablesByName, structs: dict[str, list[str]]
) -> DataFrame:
    """Evaluate each table's struct expressions in a single scan, returning one row per struct."""
    return union_all(
        tables[table].selectExpr(f"inline(array({', '.join(exprs)}))")
        for table, exprs in structs.items()
    )


def compute_row_check_metrics(
    tables: TablesByName, checks: Sequence[Check]
) -> DataFrame:
    """Return ``(check_no, checked_rows, failures)`` for each row check."""
    structs = defaultdict(list)
    for check_no, check in _filter_checks_by_type(checks, RowCheck).items():
        fields = f"{check_no} as check_no, count(*) as checked_rows, count_if({check.fails_when}) as failures"
        structs[check.table].append(f"struct({fields})")
    return _evaluate_in_single_scan(tables, structs)


def _key_source_id(source: KeySource) -> _KeySourceId:
    return source.table, source.columns, source.where


def _key_occurrence_expr(
    domain: int, counter: int, source_id: _KeySourceId, key_width: int
) -> str:
    """Build SQL for a key padded to ``key_width``. A leading digest does not compress, so it shuffles as 16 bytes."""
    _, columns, row_filter = source_id
    first, *rest = string_exprs = [
        f"string({quote_identifiers(column)})" for column in columns
    ]
    predicate = " and ".join(
        [row_filter, *(f"{expr} is not null" for expr in string_exprs)]
    )
    is_digest = f"octet_length({first}) = 32 and {first} <=> lower(hex(unhex({first})))"
    parts = [
        f"if({is_digest}, null, {first})",
        *rest,
        *["string(null)"] * (key_width - len(string_exprs)),
    ]
    key = ", ".join(f"{part} as part_{position}" for position, part in enumerate(parts))
    fields = f"{domain} as domain, {counter} as counter, if({is_digest}, unhex({first}), null) as digest, {key}"
    return f"if({predicate}, struct({fields}), null)"


def _key_check_expr(
    check_no: int, check: KeyCheck, source_ids: list[_KeySourceId]
) -> str:
    """Build SQL for a check's metrics from a key's counters. ``permitted`` is null if the check skips the key."""
    counts = [
        (f"count_{source_ids.index(_key_source_id(source))}", source)
        for source in check.mentions()
    ]
    occurrences = " + ".join(
        f"{count} * {source.occurrences}" for count, source in counts
    )
    permitted = ", ".join(
        f"if({count} > 0, {source.permitted}L, null)" for count, source in counts
    )
    fields = f"{occurrences} as occurrences, greatest(null, {permitted}) as permitted"
    return f"struct({check_no} as check_no, {fields})"


def compute_key_check_metrics(
    tables: TablesByName, checks: Sequence[Check]
) -> DataFrame:
    """Return ``(check_no, key, occurrences, failed)`` for each key a key check covers; ``key`` is a string array.

    The uniqueness and referential integrity checks on a table's key form a *domain*. Each key is aggregated once per
    domain, with one counter per key source, and the checks are then evaluated from those counters.
    """
    domains: dict[_KeySourceId, dict[int, KeyCheck]] = defaultdict(dict)
    for check_no, check in _filter_checks_by_type(checks, KeyCheck).items():
        domains[_key_source_id(check.mentions()[-1])][check_no] = check
    key_width = max(len(columns) for _, columns, _ in domains)
    structs, cases, num_counters = defaultdict(list), [], 0
    for domain, domain_checks in enumerate(domains.values()):
        source_ids = list(
            dict.fromkeys(
                _key_source_id(source)
                for check in domain_checks.values()
                for source in check.mentions()
            )
        )
        for counter, source_id in enumerate(source_ids):
            structs[source_id[0]].append(
                _key_occurrence_expr(domain, counter, source_id, key_width)
            )
        check_exprs = ", ".join(
            _key_check_expr(check_no, check, source_ids)
            for check_no, check in domain_checks.items()
        )
        cases.append(f"when {domain} then array({check_exprs})")
        num_counters = max(num_counters, len(source_ids))
    first, *rest = parts = [f"part_{position}" for position in range(key_width)]
    string_exprs = ", ".join([f"coalesce({first}, lower(hex(digest)))", *rest])
    key = f"array_compact(array({string_exprs})) as key"
    return (
        _evaluate_in_single_scan(tables, structs)
        .where("domain is not null")
        .groupBy("domain", "digest", *parts)
        .agg(
            *(
                F.expr(f"count_if(counter = {counter}) as count_{counter}")
                for counter in range(num_counters)
            )
        )
        .selectExpr("digest", *parts, f"inline(case domain {' '.join(cases)} end)")
        .where("permitted is not null")
        .selectExpr("check_no", key, "occurrences", "occurrences > permitted as failed")
    )


def compute_count_check_metrics(
    tables: TablesByName, checks: Sequence[Check]
) -> DataFrame:
    """Return ``(check_no, parent_rows, table_rows)`` for each row-count check, counting each table only once."""
    structs = defaultdict(list)
    for check_no, check in _filter_checks_by_type(checks, SameRowCount).items():
        structs[check.parent].append(
            f"struct({check_no} as check_no, count(*) as parent_rows, 0L as table_rows)"
        )
        structs[check.table].append(
            f"struct({check_no} as check_no, 0L as parent_rows, count(*) as table_rows)"
        )
    totals = {name: total(name) for name in ("parent_rows", "table_rows")}
    return (
        _evaluate_in_single_scan(tables, structs)
        .groupBy("check_no")
        .agg(*named(totals))
    )


def get_failing_rows(tables: TablesByName, check: RowCheck) -> DataFrame:
    """Return the rows that fail a row check, with all their columns."""
    return tables[check.table].where(check.fails_when)


def _find_row_violations(tables: TablesByName, checks: Sequence[Check]) -> DataFrame:
    exprs_by_table = defaultdict(list)
    for check_no, check in _filter_checks_by_type(checks, RowCheck).items():
        exprs_by_table[check.table].append(f"if({check.fails_when}, {check_no}, null)")
    # Filter first to avoid serializing the many passing rows to JSON.
    violations = union_all(
        tables[table]
        .where(f"coalesce({', '.join(check_exprs)}) is not null")
        .selectExpr(
            f"array({', '.join(check_exprs)}) as failed",
            "to_json(struct(*)) as offender",
        )
        for table, check_exprs in exprs_by_table.items()
    )
    return violations.selectExpr(
        "explode(array_compact(failed)) as check_no", "offender", "1L as failures"
    )


def _find_key_violations(tables: TablesByName, checks: Sequence[Check]) -> DataFrame:
    # An orphaned foreign key counts as one failure per row; any other failing key counts once.
    failures = when(
        col("check_no").isin(list(_filter_checks_by_type(checks, Relationship))),
        col("occurrences"),
    ).otherwise(1)
    violation_json = to_json(struct("key", "occurrences"))
    failed_keys = compute_key_check_metrics(tables, checks).where("failed")
    return failed_keys.select(
        "check_no", violation_json.alias("offender"), failures.alias("failures")
    )


def _find_count_violations(tables: TablesByName, checks: Sequence[Check]) -> DataFrame:
    mismatches = compute_count_check_metrics(tables, checks).where(
        "parent_rows != table_rows"
    )
    return mismatches.selectExpr(
        "check_no",
        "to_json(struct(parent_rows, table_rows)) as offender",
        "1L as failures",
    )


def find_violations(tables: TablesByName, checks: Sequence[Check]) -> DataFrame:
    """Return ``(check_no, offender, failures)`` per failing row, key or pair of counts, with ``offender`` as JSON."""
    finders = {
        RowCheck: _find_row_violations,
        KeyCheck: _find_key_violations,
        SameRowCount: _find_count_violations,
    }
    return union_all(
        find(tables, checks)
        for check_type, find in finders.items()
        if _filter_checks_by_type(checks, check_type)
    )


def status(failures: Column, severity: Column) -> Column:
    """Return ``pass`` if there are no failures, else ``warn`` for severity ``warn`` and ``error`` for any other."""
    return when(failures == 0, PASS).when(severity == WARN, WARN).otherwise(ERROR)


def summarize_violations(violations: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Aggregate :func:`find_violations` output into a failure count and status per check, including passing checks."""
    return aggregate_per_check(violations, checks, failures=F.sum("failures")).select(
        *CHECK_KEY,
        "severity",
        "failures",
        status(col("failures"), col("severity")).alias("status"),
    )


def run_checks(tables: TablesByName, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks without stopping on failures and return the report."""
    return summarize_violations(find_violations(tables, checks), checks)


def raise_on_errors(report: DataFrame) -> None:
    """Raise :class:`ChecksFailedError` if the report (one row per check) has an error. Warnings never raise."""
    errors = (
        report.where(col("status") == ERROR).select(*CHECK_KEY, "failures").collect()
    )
    if errors:
        lines = sorted(
            f"{kind} {table}({column}): {failures}"
            for kind, table, column, failures in errors
        )
        raise ChecksFailedError("\n".join(["checks with failures:", *lines]))
