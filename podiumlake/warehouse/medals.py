"""Medal types and medal count aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, lit, when

# Ordered from best to worst.
MEDAL_TYPES = ("gold", "silver", "bronze")

# Maps each medal type to its count column in the country standings.
STANDINGS_COLUMNS = {
    "gold": "medallas_oro",
    "silver": "medallas_plata",
    "bronze": "medallas_bronce",
}


def podium_place(medal_column: str) -> Column:
    """Return the zero-based medal rank: 0 for gold, 1 for silver and 2 for bronze."""
    return array_position(lit(list(MEDAL_TYPES)), col(medal_column)).cast("int") - 1


def counts_by_type(medal_column: str, suffix: str) -> dict[str, Column]:
    """Return row-count aggregates named ``gold_<suffix>``, ``silver_<suffix>`` and ``bronze_<suffix>``."""
    return {
        f"{medal}_{suffix}": count_if(col(medal_column) == medal)
        for medal in MEDAL_TYPES
    }


def standings_counts(
    medal_column: str, weight_column: str | None = None
) -> dict[str, Column]:
    """Return total and per-type aggregates for the country standings, optionally weighted by ``weight_column``."""
    weight = lit(1) if weight_column is None else col(weight_column)
    by_type = {
        name: F.sum(when(col(medal_column) == medal, weight).otherwise(0))
        for medal, name in STANDINGS_COLUMNS.items()
    }
    return {"total_medallas": F.sum(weight), **by_type}
