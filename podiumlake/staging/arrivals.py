"""Check whether each dataset's daily files arrived before the nightly run's deadline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence, when

from podiumlake.sources.readers import read_input
from podiumlake.sources.store import Store, store_or_scratch

# Each load date is processed at 02:00 UTC the next day, and the run waits ten minutes for files.
RUN_START_DELAY = timedelta(days=1, hours=2)
ARRIVAL_TIMEOUT = timedelta(seconds=600)

COMPLETE = "complete"


def arrival_status(notices: DataFrame) -> DataFrame:
    """Return the file count, late file count and status per dataset and day, over the notices' full date range."""
    partition_cols = ["dataset", "load_date"]
    deadline = col("load_date").cast("timestamp_ntz") + lit(
        RUN_START_DELAY + ARRIVAL_TIMEOUT
    )
    actual = (
        notices.groupBy(*partition_cols, "file_id")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("files"),
            count_if(col("arrived_at") > deadline).alias("late_files"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    load_dates = notices.agg(sequence(F.min("load_date"), F.max("load_date"))).scalar()
    datasets = notices.select("dataset").distinct().withColumn("days", load_dates)
    expected = datasets.select("dataset", explode("days").alias("load_date"))
    status = (
        when(col("files") == 0, "missing")
        .when(col("late_files") > 0, "late")
        .otherwise(COMPLETE)
    )
    return (
        expected.join(actual, partition_cols, "left")
        .fillna(0, ["files", "late_files"])
        .withColumn("status", status)
    )


def record_arrivals(notices: DataFrame, store: Store) -> DataFrame:
    """Write the :func:`arrival_status` report and return it."""
    return store.table("control", "arrival_status").replace(arrival_status(notices))


def incomplete_partitions(status: DataFrame) -> DataFrame:
    """Filter an arrival status report to its missing and late partitions."""
    return status.where(col("status") != COMPLETE)


def stage_arrival_check(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report for each dataset and day whether its files are ``complete``, ``late`` or ``missing``.

    A file's arrival time comes from its first notice. The file is late if that time is after the deadline
    for its load date. The report is written to ``control/arrival_status``.
    """
    return record_arrivals(
        read_input(spark, data_dir, "stage_files"), store_or_scratch(spark, store)
    )
