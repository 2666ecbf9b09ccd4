"""Expressions for ages, age bands and the date hierarchy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    get,
    lit,
    month,
    quarter,
    when,
    year,
)

from podiumlake.functions.columns import ColumnOrName, floor_to_multiple

# Ages are calculated as of the opening day of the season.
OPENING_DAY = date(2024, 7, 26)

# Month labels for the reports, which are in Spanish.
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)


def age(birth_date: ColumnOrName, blank_as_zero: bool = False) -> Column:
    """Compute the age in calendar years as of the opening day, with no birthday adjustment.

    A null date returns null. With ``blank_as_zero`` it is treated as year 0 instead, to match
    reporting tools that coerce blanks to zero.
    """
    birth_year = year(birth_date)
    return OPENING_DAY.year - (
        coalesce(birth_year, lit(0)) if blank_as_zero else birth_year
    )


def age_band(years: ColumnOrName, width: int = 5) -> Column:
    """Return the age band label, such as ``05-09``, ``125-129`` or ``-10--06``."""
    lower_bound = floor_to_multiple(years, width)
    return concat(
        _zero_pad(lower_bound), lit("-"), _zero_pad(lower_bound + (width - 1))
    )


def _zero_pad(number: Column) -> Column:
    abs_value = F.abs(number)
    sign = when(number < 0, "-").otherwise("")
    padding = when(abs_value < 10, "0").otherwise("")
    return concat(sign, padding, abs_value.cast("string"))


def calendar_levels(day: ColumnOrName) -> dict[str, Column]:
    """Return the year, quarter, month and day columns of a date, with a numeric sort key for each label."""
    return {
        "year_no": year(day),
        "quarter_no": quarter(day),
        "quarter_name": concat(lit("Qtr "), quarter(day).cast("string")),
        "month_no": month(day),
        # Avoid element_at: on a literal array in ANSI mode, it returns the last element for a null index.
        "month_name": get(lit(list(MONTH_NAMES)), month(day) - 1),
        "day_no": dayofmonth(day),
    }
