"""Deduplication and top-N selection by key.

Rows are reduced map-side before the shuffle, so deduplicating a heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from podiumlake.functions.columns import quote_identifiers
from podiumlake.operators.joins import Keys, key_names


def deduplicate_by_key(
    df: DataFrame, keys: Keys, order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` ascending with nulls last.

    Ties are broken by the remaining columns in schema order, so neither input order nor duplicates affect
    the result. Rows with a null key form one group.
    """
    key_cols = key_names(keys)
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*key_cols, *order_by)),
    ]
    # Structs compare field by field with nulls first; an is-null flag before each value sorts them last.
    sort_fields = ", ".join(
        f"{quote_identifiers(name)} is null, {quote_identifiers(name)}"
        for name in sort_cols
    )
    # The aggregate sorts its input by grouping key, which is much cheaper on a hash than on long ids.
    # Two bytes are enough; a longer hash would add shuffle overhead to every row.
    short_hash = shiftrightunsigned(xxhash64(*key_cols), 48)
    deduplicated_df = df.groupBy(short_hash, *key_cols).agg(
        expr(f"min(struct({sort_fields})) as _best")
    )
    return deduplicated_df.selectExpr(
        *(
            ("" if name in key_cols else "_best.") + quote_identifiers(name)
            for name in df.columns
        )
    )


def top_n_per_key(
    df: DataFrame, keys: Keys, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark pushes row number limits of up to 1,000 down to each task before the shuffle.
    """
    window = Window.partitionBy(*key_names(keys)).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).where(
        col(rank_col) <= limit
    )


def latest_per_key(
    df: DataFrame, keys: Keys, sequence_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``sequence_cols``. Tied rows must be exact duplicates."""
    return top_n_per_key(
        df, keys, [desc(name) for name in sequence_cols], 1, "_position"
    ).drop("_position")


def most_frequent_per_key(
    df: DataFrame, keys: Keys, value_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return the most frequent ``value_cols`` combination per key with its count, taking the smallest on ties."""
    counts_df = df.groupBy(*key_names(keys), *value_cols).agg(
        count("*").alias(count_col)
    )
    return top_n_per_key(
        counts_df,
        keys,
        [desc(count_col), *map(asc_nulls_last, value_cols)],
        1,
        "_position",
    ).drop("_position")
