"""Strict parsing of single CSV lines.

Spark's ``from_csv`` silently repairs stray quotes and pads short lines, and requires the schema
up front. These expressions accept only well-formed lines, with any number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers
# prevent backtracking, so matching takes linear time and cannot overflow the stack on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})")),
    )


def field_value(field: Column) -> Column:
    """Unquote a raw field without trimming whitespace. An empty, unquoted field becomes null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
