"""Load change files that have an arrival notice into the landing table exactly once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnull, when

from podiumlake.changes.feed import deduplicate_changes
from podiumlake.operators.frames import union_all
from podiumlake.operators.in_place import split_in_place
from podiumlake.operators.joins import matching
from podiumlake.sources.readers import read_feed, read_input
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.sources.table import Table


def landing_table(store: Store) -> Table:
    """Return the change feed's landing table, partitioned by ``load_date``."""
    return store.table("bronze", "feed_landing", bulky=True)


def _deduplicate_announced_changes(feed: DataFrame, notices: DataFrame) -> DataFrame:
    def filter_and_deduplicate(changes: DataFrame) -> DataFrame:
        return deduplicate_changes(matching(changes, notices, "file_id"))

    deduplicated, _ = split_in_place(
        feed, ["change_id", "file_id"], filter_and_deduplicate
    )
    return deduplicated


def land_files(feed: DataFrame, notices: DataFrame, store: Store) -> DataFrame:
    """Append the files that have an arrival notice and are not loaded yet, and return the full landing table.

    Loaded files are detected from the landing table's partitions for the feed's load dates, not from the ledger,
    so a failure between the two writes cannot cause a file to be loaded twice.
    """
    table = landing_table(store)
    table.append_missing(
        _deduplicate_announced_changes(feed, notices),
        ["file_id", "load_date"],
        "load_date",
    )
    return table.read()


def reload_day(
    feed: DataFrame, notices: DataFrame, store: Store, load_date: date
) -> DataFrame:
    """Overwrite one ``load_date`` partition after its files were resent, leaving all others untouched."""
    deduplicated = _deduplicate_announced_changes(
        feed.where(col("load_date") == load_date), notices
    )
    landing_table(store).replace_partitions(deduplicated, "load_date", [load_date])
    return landing_table(store).read()


def load_ledger(
    feed: DataFrame, notices: DataFrame, loaded: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the notice count, declared, delivered and loaded row counts, and status per file and ``group_cols``."""
    records = union_all(
        [
            notices.selectExpr(
                *group_cols, "file_id", "true as notices", "declared_rows"
            ),
            feed.selectExpr(*group_cols, "file_id", "true as delivered_rows"),
            loaded.selectExpr(*group_cols, "file_id", "true as loaded_rows"),
        ],
        fill_missing=True,
    )
    status = (
        when(col("notices") == 0, "waiting")
        .when(isnull("declared_rows"), "unverified")
        .when(col("loaded_rows") == col("declared_rows"), "complete")
        .otherwise("mismatch")
    )
    return (
        records.groupBy(*group_cols, "file_id")
        .agg(
            count("notices").alias("notices"),
            F.max("declared_rows").alias("declared_rows"),
            count("delivered_rows").alias("delivered_rows"),
            count("loaded_rows").alias("loaded_rows"),
        )
        .withColumn("status", status)
    )


def record_daily_ledger(feed: DataFrame, notices: DataFrame, store: Store) -> None:
    """Write the :func:`load_ledger` for the load dates in ``feed`` and ``notices``, leaving other dates untouched."""
    load_dates = (
        feed.select("load_date")
        .union(notices.select("load_date"))
        .agg(collect_set("load_date"))
        .first()[0]
    )
    ledger = load_ledger(
        feed, notices, landing_table(store).read_partitions(load_dates), "load_date"
    )
    store.table("control", "daily_load_ledger").replace_partitions(
        ledger, "load_date", load_dates
    )


def stage_copy_once(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load each change file that has an arrival notice exactly once, and return the ledger with one row per file.

    A file is ``waiting`` until it has a notice. It is then always loaded, and marked ``complete`` or ``mismatch``
    by comparison with the sender's declared row count, or ``unverified`` if no count was declared.
    """
    store = store_or_scratch(spark, store)
    feed = read_feed(spark, data_dir)
    notices = read_input(spark, data_dir, "stage_files")
    return store.table("control", "load_ledger").replace(
        load_ledger(feed, notices, land_files(feed, notices, store))
    )
