"""Unpivot columns into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from podiumlake.functions.columns import quote_identifiers, quote_literals


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given string columns into ``(column_name, value)`` rows, reading only those columns."""
    if not columns:
        return df.selectExpr("'' as column_name", "'' as value").limit(0)
    stack_args = ", ".join(
        f"{quote_literals(name)}, {quote_identifiers(name)}" for name in columns
    )
    return df.selectExpr(f"stack({len(columns)}, {stack_args}) as (column_name, value)")
