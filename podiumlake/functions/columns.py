"""Small helpers shared by the other column functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, try_divide

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def named(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Build a select list from a mapping of alias to expression or input column name."""
    return [
        (
            expr(f"{quote_identifiers(column)} as {quote_identifiers(name)}")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]


def quote_identifiers(*names: str) -> str:
    """Quote column names and join them with commas for use in a SQL expression.

    Frequently used expressions are written as SQL strings, which take a single JVM call. Composing
    them from ``Column`` objects takes dozens of calls and slows down planning for every job.
    """
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def quote_literals(*values: str) -> str:
    """Quote string literals and join them with commas for use in a SQL expression."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float = 0.0
) -> Column:
    """Divide two columns, returning ``default`` if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def floor_to_multiple(column: ColumnOrName, step: Column | int) -> Column:
    """Round down to the nearest multiple of ``step`` and cast to an integer."""
    return (floor(as_column(column) / step) * step).cast("int")


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
