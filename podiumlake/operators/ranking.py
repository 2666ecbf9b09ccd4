"""Global row numbering and ranking without the single-task bottleneck of an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from podiumlake.operators.joins import Keys, key_names, lookup
from podiumlake.sources.scratch import materialize, materialize_with_metrics


def add_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``; tied rows get consecutive numbers.

    Rows are sorted globally and materialized with ids that are consecutive within each partition.
    The row number is the row's position in its partition plus the sizes of all preceding partitions.
    """
    id_cols = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    indexed_df = df.orderBy(*order_by).withColumns(id_cols)
    sorted_df, metrics = materialize_with_metrics(
        indexed_df, dense=True, last_slice=F.max("_slice")
    )
    offset = (
        _partition_offset(sorted_df, metrics["last_slice"])
        if metrics["last_slice"]
        else 1
    )
    return sorted_df.withColumn(output_col, col("_id") + offset).drop(*id_cols)


def _partition_offset(sorted_df: DataFrame, max_partition_id: int) -> Column:
    """Return the offset that converts an id to a row number. Collects only one row per partition."""
    offsets = [0] * (max_partition_id + 1)
    cumulative_count = 0
    for partition_id, row_count, max_id in sorted(
        sorted_df.groupBy("_slice").agg(count("*"), F.max("_id")).collect()
    ):
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_id
    return expr(f"array({', '.join(map(str, offsets))})[_slice]")


def add_row_number_per_group(
    df: DataFrame, group_by: Keys, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``. Supports groups too large for one task."""
    numbered_df = add_row_number(
        df, [*map(asc, key_names(group_by)), *order_by], output_col
    )
    # Materializing gives the offsets a known size, so the join avoids a shuffle when there are few groups.
    offsets = materialize(
        numbered_df.groupBy(*key_names(group_by)).agg(
            (F.min(output_col) - 1).alias("_before")
        )
    )
    row_number = col(output_col) - col("_before")
    return (
        lookup(numbered_df, offsets, group_by, nulls_match=True)
        .withColumn(output_col, row_number)
        .drop("_before")
    )


def rank_descending(
    df: DataFrame, score_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Rank rows by ``score_cols`` in descending order. Tied rows share a rank and leave a gap after it."""
    numbered_df = add_row_number(
        df, [desc(score_col) for score_col in score_cols], "_position"
    )
    ranks = numbered_df.groupBy(*score_cols).agg(F.min("_position").alias(output_col))
    return lookup(numbered_df.drop("_position"), ranks, score_cols, nulls_match=True)
