"""Parquet helpers shared by inputs, tables and intermediate results."""

from __future__ import annotations

from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, DataFrameWriter

# Maximum concurrent output file writers per task. If more are needed, Spark sorts the task's remaining rows.
OPEN_FILES = 16

_SCANS: WeakSet[DataFrame] = WeakSet()


def mark_as_scan(df: DataFrame) -> DataFrame:
    """Mark a DataFrame as a direct file scan, in which file and row position uniquely identify each row."""
    _SCANS.add(df)
    return df


def is_scan(df: DataFrame) -> bool:
    """Return whether this instance was marked by :func:`mark_as_scan`; derived DataFrames do not inherit the mark."""
    return df in _SCANS


def filter_preserving_scan(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a deterministic condition, marking the result as a scan if the input is one."""
    return mark_as_scan(df.where(condition)) if is_scan(df) else df.where(condition)


def zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using Zstandard, which compresses ids and hashes far better than Spark's default codec."""
    return df.write.option("compression", "zstd")


def write_partitions_in_place(df: DataFrame, partition_col: str, path: str) -> None:
    """Write partitioned Parquet without a shuffle or sort; each task writes its own file per partition value.

    This requires a config change, so the write runs in a separate session to leave the caller's unchanged.
    """
    spark = df.sparkSession
    view = f"rows_{uuid4().hex}"
    write_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(name, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
    df.createGlobalTempView(view)
    try:
        view_df = write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        zstd_writer(view_df).partitionBy(partition_col).parquet(path)
    finally:
        spark.catalog.dropGlobalTempView(view)
