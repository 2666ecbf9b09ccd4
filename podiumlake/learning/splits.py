"""Deterministic, hash-based train/holdout split for labelled rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, md5, substring, when

from podiumlake.functions.columns import ColumnOrName

TRAIN = "train"
HOLDOUT = "holdout"
UNLABELLED = "missing"

# Ids whose MD5 hash starts with one of these hex digits are held out (3/16 of all ids).
HOLDOUT_DIGITS = ("0", "1", "2")


def assign_split(key: ColumnOrName, label_col: str) -> Column:
    """Assign each row to a split. Labelled rows are split by key alone, so assignments are stable as data is added."""
    is_holdout = substring(md5(key), 1, 1).isin(*HOLDOUT_DIGITS)
    return (
        when(isnull(label_col), UNLABELLED).when(is_holdout, HOLDOUT).otherwise(TRAIN)
    )


def in_split(split: str) -> Column:
    """Return a predicate matching rows whose ``split`` column equals the given value."""
    return col("split") == split
