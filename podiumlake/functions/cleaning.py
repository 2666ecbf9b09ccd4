"""Missing-value handling, safe casts and key generation.

Four values are treated as distinct: null, the source's missing-value marker ``NA``, the empty string (a
regular value) and ``N/A``, the key of a dimension's unknown member.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from podiumlake.functions.columns import quote_identifiers, quote_literals

MISSING_MARKER = "NA"
UNKNOWN_KEY = "N/A"

# Spark's casts also accept '1.5d', 'NaN', '1999' and '1999-02', so validate the format before casting.
_DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_ISO_DATE_PATTERN = r"^ *+(?!0000)\d{4}-\d\d-\d\d(?:T| *+\z)"


def null_if_missing(column: str, markers: Sequence[str] = (MISSING_MARKER,)) -> Column:
    """Replace values that exactly match one of ``markers`` with null."""
    quoted = quote_identifiers(column)
    return expr(f"if({quoted} in ({quote_literals(*markers)}), null, {quoted})")


def is_present(column: str) -> Column:
    """Return true unless the value is null or the missing marker. Written to allow predicate pushdown."""
    quoted = quote_identifiers(column)
    return expr(
        f"{quoted} is not null and {quoted} != {quote_literals(MISSING_MARKER)}"
    )


def key_or_unknown(column: str, markers: Sequence[str] = (MISSING_MARKER,)) -> Column:
    """Map missing foreign keys to the dimension's unknown member so that they always resolve."""
    return coalesce(null_if_missing(column, markers), lit(UNKNOWN_KEY))


def with_overrides(value: Column, key: str, overrides: Mapping[str, str]) -> Column:
    """Return ``value``, with manual overrides applied for the keys in ``overrides``."""
    for override_key, replacement in overrides.items():
        value = when(col(key) == override_key, replacement).otherwise(value)
    return value


def safe_double(column: str) -> Column:
    """Parse a finite double, or return null. Allows a sign, decimal point, exponent and surrounding spaces."""
    quoted = quote_identifiers(column)
    parsed = f"try_cast({quoted} as double)"
    return expr(
        f"if({quoted} rlike {quote_literals(_DECIMAL_PATTERN)} and abs({parsed}) < double('inf'), {parsed}, null)"
    )


def safe_date(column: str) -> Column:
    """Parse a ``YYYY-MM-DD`` date, optionally followed by ``T`` and a time. Return null if invalid."""
    quoted = quote_identifiers(column)
    return expr(
        f"if({quoted} rlike {quote_literals(_ISO_DATE_PATTERN)}, try_cast(left(ltrim({quoted}), 10) as date), null)"
    )


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic key as the MD5 of the natural keys joined by ``|``, or null if any of them is null."""
    concat_expr = " || '|' || ".join(quote_identifiers(column) for column in columns)
    return expr(f"md5({concat_expr})")
