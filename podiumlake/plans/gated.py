"""Build the warehouse with data quality checks on each table, skipping everything downstream of a failure."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from podiumlake.operators.frames import literal_dataframe
from podiumlake.plans.build import new_run_id, row_counts, store_tables
from podiumlake.quality.checks import ERROR, WARN
from podiumlake.quality.evaluation import REPORT_SCHEMA, raise_on_errors, run_checks
from podiumlake.quality.suite import checks_on
from podiumlake.sources.readers import read_source
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse.tables import MODELS, SOURCE, Tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GatedBuildResult:
    """Result of a gated build: per-table outcomes, per-check results, and whether all error-level checks passed."""

    outcomes: DataFrame
    check_report: DataFrame
    succeeded: bool


def _get_ready_tables(written: list[str], results: list[Row]) -> list[str]:
    """Return the unwritten tables whose parents have all been written and passed their checks."""
    passed = {SOURCE, *written}.difference(
        result.table_name for result in results if result.status == ERROR
    )
    return [
        name
        for name, model in MODELS.items()
        if name not in written and passed.issuperset(model.parents)
    ]


def _build_status_report(
    spark: SparkSession, tables: Tables, written: list[str], results: list[Row]
) -> DataFrame:
    check_counts = Counter((result.table_name, result.status) for result in results)
    status_rows = [
        (
            name,
            "failed" if check_counts[name, ERROR] else "passed",
            check_counts[name, ERROR],
            check_counts[name, WARN],
        )
        for name in written
    ]
    status_rows += [
        (name, "skipped", None, None) for name in MODELS if name not in written
    ]
    return (
        literal_dataframe(
            spark,
            status_rows,
            "table_name string, status string, errors bigint, warnings bigint",
        )
        .join(row_counts(tables, written), "table_name", "left")
        .select("table_name", "status", "row_count", "errors", "warnings")
    )


def build_gated(
    source: DataFrame, store: Store, run_id: str | None = None
) -> GatedBuildResult:
    """Write and validate the tables in dependency order, and store the results as ``quality/build_report``.

    A table that fails an error-level check is not rolled back, but its descendants are skipped and keep
    their previous versions. Warnings never block the build, and source checks only produce warnings.
    """
    run_id = run_id or new_run_id()
    tables = Tables.from_source(source, store)
    written: list[str] = []
    results: list[Row] = []
    while ready := _get_ready_tables(written, results):
        tables = store_tables(tables, store, ready, run_id)
        # The report has one row per declared check, so collecting it is safe at any data volume.
        results += run_checks(
            tables, checks_on(ready if written else [SOURCE, *ready])
        ).collect()
        written += ready

    failed = sorted({result.table_name for result in results if result.status == ERROR})
    if failed:
        logger.warning("tables with failing checks: %s", ", ".join(failed))
    report = store.table("quality", "build_report").replace(
        literal_dataframe(store.spark, results, REPORT_SCHEMA)
    )
    return GatedBuildResult(
        _build_status_report(store.spark, tables, written, results),
        report,
        succeeded=not failed,
    )


def warehouse_build_gated(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Build and validate the warehouse so that bad data cannot propagate to reporting tables.

    Returns one row per table with its status (``passed``, ``failed``, or ``skipped`` after an upstream failure),
    its ``row_count`` and its counts of ``errors`` and ``warnings``; all three counts are null for a skipped
    table. With ``fail_on_error``, a failure raises after all results are stored.
    """
    result = build_gated(read_source(spark, data_dir), store_or_scratch(spark, store))
    if fail_on_error:
        raise_on_errors(result.check_report)
    return result.outcomes
