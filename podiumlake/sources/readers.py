"""Batch and streaming readers for the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from podiumlake.operators.joins import lookup
from podiumlake.sources.folders import Folder
from podiumlake.sources.parquet import mark_as_scan
from podiumlake.sources.schemas import INPUT_SCHEMAS, SOURCE_COLUMNS
from podiumlake.sources.scratch import materialize


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or a folder) from ``data_dir`` using its declared schema."""
    return mark_as_scan(
        spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the medal source, which has 46 string columns."""
    return read_input(spark, data_dir, "medal_source")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full change feed for the medal source, including duplicates."""
    return read_input(spark, data_dir, "medal_feed")


def stream_feed(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the change feed, picking up new files as they arrive and processing any backlog in micro-batches."""
    reader = spark.readStream.schema(INPUT_SCHEMAS["medal_feed"]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = f"{data_dir}/medal_feed.parquet"
    # The file stream source rejects a plain path to a single file but accepts a glob that matches it.
    return reader.parquet(
        f"{data_dir}/{{medal_feed.parquet}}"
        if Folder(spark, path).is_single_file()
        else path
    )


def read_source_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the medal source from well-formed CSV files with identical headers.

    Columns are matched by name: undeclared ones are dropped and missing ones are null. For exports with
    differing headers or malformed lines, use :func:`read_lines` and :mod:`podiumlake.staging.exports`.
    """
    df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    missing_columns = {
        name: lit(None).cast("string")
        for name in SOURCE_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(missing_columns).select(*SOURCE_COLUMNS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line_text)``, numbering lines from 1 within each file.

    Large files are split into blocks read by separate tasks. Ids are consecutive within a block, so a line's
    number is its position in its block plus the line count of all preceding blocks.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path as file_name",
            "_metadata.file_block_start as block",
            "monotonically_increasing_id() as id",
            "value as line_text",
        )
    )
    blocks = lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = blocks.select(
        "file_name", "block", (last_line_no - col("last_id")).alias("shift")
    )
    return lookup(lines, offsets, ["file_name", "block"]).selectExpr(
        "file_name", "id + shift as line_no", "line_text"
    )
