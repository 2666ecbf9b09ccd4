"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from podiumlake.functions.columns import named
from podiumlake.sources.parquet import mark_as_scan, zstd_writer


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="podiumlake-")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder named by ``spark.checkpoint.dir``.

    All paths of one Spark application share a parent, which can be expired once the application has ended.
    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = _local_temp_folder()
    return (
        f"{base_dir.rstrip('/')}/podiumlake-{sc.applicationId}/{prefix}-{uuid4().hex}"
    )


def materialize(df: DataFrame, dense: bool = False) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to the shared folder.

    Uses Parquet rather than ``checkpoint()`` so that downstream plans get accurate size statistics
    and column pruning. ``dense`` enables Zstandard, trading compression time for smaller files.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    (zstd_writer(df) if dense else df.write).parquet(path)
    return mark_as_scan(spark.read.schema(df.schema).parquet(path))


def materialize_with_metrics(
    df: DataFrame, dense: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *named(aggregates)), dense)
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count computed in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows_written=count("*"))
    return materialized_df, metrics["rows_written"]
