"""Filter wide rows without shuffling them, using row position bitmaps.

Only the filter columns and each row's position in its file are shuffled. The selection is stored as a bitmap with
one bit per row and joined back during a second scan. The bitmap stays broadcastable at scales where the keys far
exceed Spark's broadcast threshold. Beyond that, Spark joins on row position, which is unaffected by key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from podiumlake.functions.columns import ColumnOrName
from podiumlake.operators.joins import Keys, key_names, lookup, matching
from podiumlake.sources.parquet import is_scan
from podiumlake.sources.scratch import materialize

# Each block of 64 consecutive rows in a file maps to one 64-bit bitmap.
_POSITION_EXPRS = (
    "xxhash64(_metadata.file_path) as _file",
    "_metadata.row_index div 64 as _block",
    "int(_metadata.row_index % 64) as _bit",
)
_BLOCK_KEYS = ("_file", "_block")
_IS_MARKED = "bit_get(_bits, _bit) <=> 1"


def _ensure_materialized(df: DataFrame) -> DataFrame:
    return df if is_scan(df) else materialize(df, dense=True)


def _build_bitmaps(positions_df: DataFrame, *group_cols: str) -> DataFrame:
    return materialize(
        positions_df.groupBy(*_BLOCK_KEYS, *group_cols).agg(
            expr("bit_or(shiftleft(1L, _bit)) as _bits")
        ),
        dense=True,
    )


def split_in_place(
    df: DataFrame,
    filter_cols: Sequence[ColumnOrName],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows selected by ``filter_fn`` and the rest. The filter is evaluated eagerly.

    ``filter_fn`` receives ``filter_cols`` plus the row position columns, which it must pass through unchanged.
    If ``df`` is not a direct scan of an input or stored table, it is first materialized to the scratch directory.
    """
    df = _ensure_materialized(df)
    bitmaps_df = _build_bitmaps(
        filter_fn(df.select(*filter_cols, *map(expr, _POSITION_EXPRS)))
    )
    joined_df = lookup(df.selectExpr("*", *_POSITION_EXPRS), bitmaps_df, _BLOCK_KEYS)
    is_selected = expr(_IS_MARKED)
    temp_cols = (*_BLOCK_KEYS, "_bit", "_bits")
    return joined_df.where(is_selected).drop(*temp_cols), joined_df.where(
        ~is_selected
    ).drop(*temp_cols)


def split_matching(
    df: DataFrame, members_df: DataFrame, on: Keys, nulls_match: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows, based on whether the join key exists in ``members_df``."""
    return split_in_place(
        df,
        key_names(on),
        lambda keys_df: matching(keys_df, members_df, on, nulls_match),
    )


def lookup_in_place(
    df: DataFrame,
    dimension_df: DataFrame,
    on: Keys,
    column: str,
    values: Sequence[str | int],
) -> DataFrame:
    """Add ``column`` from a dimension with unique keys, using null for anything outside the short ``values`` list."""
    df = _ensure_materialized(df)
    lookup_df = dimension_df.where(col(column).isin(*values))
    bitmaps_df = _build_bitmaps(
        lookup(
            df.select(*key_names(on), *map(expr, _POSITION_EXPRS)),
            lookup_df,
            on,
            "inner",
        ),
        column,
    )
    result_df = df.selectExpr("*", *_POSITION_EXPRS).withColumn(
        column, lit(None).cast(dimension_df.schema[column].dataType)
    )
    for value in values:
        # Materialize each value's bitmaps separately to keep them small enough to broadcast.
        result_df = lookup(
            result_df,
            materialize(
                bitmaps_df.where(col(column) == value).drop(column), dense=True
            ),
            _BLOCK_KEYS,
        )
        result_df = result_df.withColumn(
            column, when(expr(_IS_MARKED), value).otherwise(col(column))
        ).drop("_bits")
    return result_df.drop(*_BLOCK_KEYS, "_bit")


def distinct_in_place(df: DataFrame) -> DataFrame:
    """Remove exact duplicates. Only rows that share a hash with another row are shuffled and compared in full."""

    def find_duplicate_hashes(hashes_df: DataFrame) -> DataFrame:
        return matching(
            hashes_df, hashes_df.groupBy("_hash").count().where("count > 1"), "_hash"
        )

    candidates_df, unique_df = split_in_place(
        df, [xxhash64(*df.columns).alias("_hash")], find_duplicate_hashes
    )
    return unique_df.union(candidates_df.distinct())
