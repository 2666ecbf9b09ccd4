"""The nightly job: check arrivals, land the files, merge them into the source and rebuild the warehouse.

Loading reads only the requested days of the feed, and merging reads only the partitions with new files. The full
job also runs the data-quality checks, updates the country history and logs the run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from podiumlake.changes.history import update_country_history
from podiumlake.changes.merge import MergedSource
from podiumlake.operators.concurrency import run_concurrently
from podiumlake.operators.frames import empty_dataframe
from podiumlake.plans.build import count_rows, refresh_from_merged_source
from podiumlake.quality.checks import ERROR, WARN
from podiumlake.quality.reports import store_check_results
from podiumlake.sources.parquet import filter_preserving_scan
from podiumlake.sources.readers import read_feed, read_input, read_source
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.sources.table import Table
from podiumlake.staging.arrivals import incomplete_partitions, record_arrivals
from podiumlake.staging.landing import land_files, landing_table, record_daily_ledger
from podiumlake.warehouse.tables import MODELS, SOURCE, Tables

logger = logging.getLogger(__name__)

_LOG_SCHEMA = "run_date date, table_name string, row_count bigint, errors bigint, warnings bigint, failures bigint"


@dataclass(frozen=True)
class NightlyInputs:
    """The initial load (read only on the first run), the change feed, and the feed's file arrival notices."""

    source: DataFrame
    feed: DataFrame
    notices: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> NightlyInputs:
        """Read the inputs from a data directory."""
        return cls(
            read_source(spark, data_dir),
            read_feed(spark, data_dir),
            read_input(spark, data_dir, "stage_files"),
        )


@dataclass(frozen=True)
class NightlyResult:
    """The result of a nightly run: a report with one row per check, and whether all error-level checks passed."""

    check_report: DataFrame
    succeeded: bool


def completed_days_table(store: Store) -> Table:
    """Return the control table that counts the landed ``changes`` merged into the source per ``load_date``."""
    return store.table("control", "finished_days")


def run_log_table(store: Store) -> Table:
    """Return the control table that logs row counts and check results per ``run_date`` and table."""
    return store.table("control", "run_log")


def _in_date_range(first_day: date | None, last_day: date | None) -> Column:
    load_date = col("load_date")
    return load_date.between(first_day or load_date, last_day or load_date)


def _read_newly_landed(
    checkpoint: Table, store: Store
) -> tuple[DataFrame, list[str], int]:
    """Return the rows and days changed since the checkpoint's ``landing_version``, and the current version."""
    landing = landing_table(store).pinned()
    days = landing.version().partitions_changed_since(
        landing.version(checkpoint.note("landing_version") or 0)
    )
    return landing.read_partitions(days), days, landing.version().number


def _check_and_land(inputs: NightlyInputs, store: Store, in_range: Column) -> None:
    if (
        incomplete_count := incomplete_partitions(
            record_arrivals(inputs.notices, store)
        )
        .where(in_range)
        .count()
    ):
        logger.warning(
            "%d daily partitions are late or missing; see the table arrival_status",
            incomplete_count,
        )
    land_files(filter_preserving_scan(inputs.feed, in_range), inputs.notices, store)


def _merge_and_build(store: Store) -> Tables:
    completed_days = completed_days_table(store)
    landed_df, pending_days, landing_version = _read_newly_landed(completed_days, store)
    if pending_days:
        MergedSource(store).merge(landed_df)
        daily_counts = landed_df.groupBy("load_date").agg(count("*").alias("changes"))
        completed_days.upsert(
            daily_counts, "load_date", landing_version=landing_version
        )
    return refresh_from_merged_source(store)


def run_nightly(
    inputs: NightlyInputs,
    store: Store,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Tables:
    """Load a range of days, all by default, into the store's target and return the rebuilt warehouse.

    Late or missing files are reported but do not fail the job; rerunning their day picks them up. Loads are
    idempotent and days can run in any order. Rerun an interrupted job to resume it.
    """
    spark = store.spark
    in_range = _in_date_range(first_day, last_day)
    run_concurrently(
        spark,
        lambda: _check_and_land(inputs, store, in_range),
        lambda: MergedSource(store).seed(inputs.source),
    )
    feed = inputs.feed.where(in_range)
    notices = inputs.notices.where(in_range)
    tables, _ = run_concurrently(
        spark,
        lambda: _merge_and_build(store),
        lambda: record_daily_ledger(feed, notices, store),
    )
    return tables


def run_nightly_with_checks(
    inputs: NightlyInputs, store: Store, first_day: date | None, last_day: date
) -> NightlyResult:
    """Run :func:`run_nightly` and all checks, and update the country history and run log even if checks fail.

    The run is logged under ``last_day``, and its check results are kept in ``quality/check_history``. The log is
    written last, so rerunning completes an interrupted run. A repeated run overwrites its own entries.
    """
    tables = run_nightly(inputs, store, first_day, last_day)
    run_log = run_log_table(store)
    landed_df, _, landing_version = _read_newly_landed(run_log, store)
    report, history = run_concurrently(
        store.spark,
        lambda: store_check_results(tables, store),
        lambda: update_country_history(landed_df, store),
    )
    run_date = lit(last_day).alias("run_date")
    store.table("quality", "check_history").replace_partitions(
        report.select(run_date, "*"), "run_date", [last_day]
    )

    check_summary = report.groupBy("table_name").agg(
        count_if(col("status") == ERROR).alias("errors"),
        count_if(col("status") == WARN).alias("warnings"),
        F.sum("failures").alias("failures"),
    )
    row_counts = count_rows(
        {name: tables[name] for name in [SOURCE, *MODELS]}
        | {"country_snapshot_history": history}
    )
    log_entries = (
        row_counts.join(check_summary, "table_name", "left")
        .fillna(0)
        .select(run_date, "*")
    )
    run_log.replace_partitions(
        log_entries, "run_date", [last_day], landing_version=landing_version
    )
    return NightlyResult(
        report, succeeded=report.where(col("status") == ERROR).isEmpty()
    )


def daily_load_and_build(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Run the nightly job on a data directory and return the published country dimension.

    A file is loaded only once it has an arrival notice. See :func:`run_nightly`.
    """
    inputs = NightlyInputs.read(spark, data_dir)
    return run_nightly(inputs, store_or_scratch(spark, store), first_day, last_day)[
        "dim_pais"
    ]


def daily_build_test_snapshot(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Run the nightly job with checks for the feed's last day and return the full run log.

    If the previous day has no log entries, an extra run first backfills through that day. Each run logs the sixteen
    tables, the merged source and the country history, with their ``row_count``, the number of check ``errors``
    and ``warnings``, and the total ``failures``. See :func:`run_nightly_with_checks`.
    """
    inputs = NightlyInputs.read(spark, data_dir)
    store = store_or_scratch(spark, store)
    run_log = run_log_table(store)
    last_day = inputs.feed.agg(F.max("load_date")).first()[0]
    if last_day is not None:
        previous_day = last_day - timedelta(days=1)
        if not run_log.exists() or run_log.read_partitions([previous_day]).isEmpty():
            run_nightly_with_checks(inputs, store, None, previous_day)
        if not run_nightly_with_checks(inputs, store, last_day, last_day).succeeded:
            logger.warning(
                "error-level checks failed on %s; see the table check_history", last_day
            )
    return run_log.read() if run_log.exists() else empty_dataframe(spark, _LOG_SCHEMA)
