"""Helpers for building dimension tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, make_date, sequence, year

from podiumlake.functions.cleaning import is_present, null_if_missing
from podiumlake.functions.columns import ColumnOrName, named
from podiumlake.functions.dates import calendar_levels
from podiumlake.operators.joins import lookup


def select_and_clean(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Select and rename columns, replacing the missing-value marker with null in those passed by name."""
    exprs = [
        null_if_missing(column) if isinstance(column, str) else column
        for column in columns.values()
    ]
    return df.select(*exprs).toDF(*columns)


def mentions(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Apply :func:`select_and_clean` to rows where the entity id, the first of ``columns``, is present."""
    id_col = next(iter(columns.values()))
    return select_and_clean(df.where(is_present(id_col)), **columns)


def with_unknown_member(dimension_df: DataFrame, **attributes: Any) -> DataFrame:
    """Append an unknown member row for facts that reference no member. Unspecified columns are null."""
    literals = named({name: lit(value) for name, value in attributes.items()})
    unknown_member_df = dimension_df.sparkSession.range(1, numPartitions=1).select(
        *literals
    )
    return dimension_df.unionByName(unknown_member_df, allowMissingColumns=True)


def with_fact_counts(
    dimension_df: DataFrame,
    facts_df: DataFrame,
    key: str,
    count_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add fact counts to the dimension, defaulting to 0 for members with no facts.

    Facts are pre-aggregated, so the join processes one row per member regardless of skew.
    """
    joined_df = lookup(
        dimension_df, facts_df.groupBy(key).agg(*named(count_exprs)), key
    )
    return joined_df.fillna(0, list(count_exprs))


def deduplicate_dimension(
    dimension_df: DataFrame, key: str, **attributes: str
) -> DataFrame:
    """Keep the minimum non-null value of each attribute per key to prevent join fan-out."""
    return dimension_df.groupBy(key).agg(
        *(F.min(column).alias(name) for name, column in attributes.items())
    )


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Build a date dimension with one row per day, covering the full years spanned by ``date_col``."""
    years_df = df.agg(
        sequence(year(F.min(date_col)), year(F.max(date_col))).alias("years")
    )
    days_of_year = sequence(
        make_date("year", lit(1), lit(1)), make_date("year", lit(12), lit(31))
    )
    return (
        years_df.select(explode("years").alias("year"))
        .select(explode(days_of_year).alias("calendar_date"))
        .withColumns(calendar_levels("calendar_date"))
    )
