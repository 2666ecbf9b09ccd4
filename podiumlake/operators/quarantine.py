"""Split a DataFrame into rows that pass validation and quarantined rows with a rejection reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, when

REASON_SEPARATOR = " | "


@dataclass(frozen=True)
class Rule:
    """A validation rule. A row passes if ``holds`` is true and is rejected with ``reason`` if false or null."""

    holds: Column
    reason: Column


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that pass every rule."""
    return reduce(and_, (rule.holds for rule in rules))


def rejection_reason(rules: Sequence[Rule]) -> Column:
    """Return the reasons of all failed rules, concatenated in rule order, or null for a valid row."""
    reasons = [when(rule.holds, None).otherwise(rule.reason) for rule in rules]
    return when(passes_all_rules(rules), None).otherwise(
        concat_ws(REASON_SEPARATOR, *reasons)
    )


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    return df.where(passes_all_rules(rules))


def filter_rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return exactly the rows that :func:`filter_valid_rows` excludes, each with its ``rejection_reason``."""
    return df.where(~passes_all_rules(rules).eqNullSafe(True)).withColumn(
        "rejection_reason", rejection_reason(rules)
    )
