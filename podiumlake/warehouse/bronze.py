"""Bronze layer: raw source rows, split into accepted and quarantined tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, current_timestamp, lit

from podiumlake.operators.quarantine import (
    Rule,
    filter_rejected_rows,
    filter_valid_rows,
)
from podiumlake.warehouse.medals import MEDAL_TYPES

# Consumers of the quarantine table expect these exact rejection reasons.
NO_NAME_REASON = "medalist_name es NULL"
BAD_MEDAL_REASON = "medal inválido: "


def validation_rules() -> list[Rule]:
    """Return the rules requiring a non-null medalist name and an exact match on a valid medal type."""
    medal = col("medal")
    return [
        Rule(col("medalist_name").isNotNull(), lit(NO_NAME_REASON)),
        Rule(
            medal.isin(*MEDAL_TYPES),
            concat(lit(BAD_MEDAL_REASON), coalesce(medal, lit("NULL"))),
        ),
    ]


def with_load_time(df: DataFrame) -> DataFrame:
    """Add a ``_loaded_at`` column with the same timestamp on every row."""
    return df.withColumn("_loaded_at", current_timestamp())


def accepted(source: DataFrame) -> DataFrame:
    """Return the source rows that pass validation, unchanged apart from a load timestamp."""
    return with_load_time(filter_valid_rows(source, validation_rules()))


def rejected(source: DataFrame) -> DataFrame:
    """Return the source rows that fail validation, with a rejection reason and load timestamp."""
    return with_load_time(filter_rejected_rows(source, validation_rules()))
