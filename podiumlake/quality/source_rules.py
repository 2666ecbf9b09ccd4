"""Validation rules for the raw source, stored in a table so that they can change without a release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    when,
)

from podiumlake.functions.cleaning import safe_double
from podiumlake.operators.joins import lookup
from podiumlake.operators.reshape import unpivot_columns
from podiumlake.quality.evaluation import status
from podiumlake.sources.readers import read_input, read_source

_UNIQUE = "unique"


def _violation_conditions() -> dict[str, Column]:
    """Map each row-level rule kind to the condition under which ``value`` violates the rule joined to it."""
    value = col("value")
    numeric_value = safe_double("value")
    return {
        "not_null": value.isNull(),
        "allowed": value.isNotNull()
        & ~array_contains("allowed_values", value).eqNullSafe(True),
        "prefix": ~value.startswith(col("prefix_text")),
        "range": (numeric_value < col("bounds.min_value"))
        | (numeric_value > col("bounds.max_value")),
    }


def evaluate_rules(source: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's failure count and status. Unusable rules are marked ``invalid`` and do not block others.

    Rules are evaluated as data by joining them to the values of the columns they reference, and only those
    columns are read. Values are shuffled only for columns that have a uniqueness rule.
    """
    kind = col("rule_kind")
    conditions = _violation_conditions()
    is_valid_rule = (
        col("column_name").isin(source.columns)
        & kind.isin(_UNIQUE, *conditions)
        & ((kind != "prefix") | col("prefix_text").isNotNull())
    )
    valid_rules = rules.where(is_valid_rule)
    # Safe to collect: both sets contain only source column names, regardless of the number of rules.
    row_rule_cols, unique_rule_cols = valid_rules.agg(
        collect_set(when(kind != _UNIQUE, col("column_name"))),
        collect_set(when(kind == _UNIQUE, col("column_name"))),
    ).first()

    is_violation = coalesce(
        *(when(kind == name, condition) for name, condition in conditions.items())
    )
    violation_counts = (
        lookup(
            unpivot_columns(source, sorted(row_rule_cols)),
            valid_rules.where(kind != _UNIQUE),
            "column_name",
            "inner",
        )
        .groupBy("rule_id")
        .agg(count_if(is_violation).alias("bad_values"))
    )
    duplicate_counts = (
        unpivot_columns(source, sorted(unique_rule_cols))
        .where("value is not null")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(count_if(col("count") > 1).alias("repeated_values"))
    )

    raw_failures = when(kind == _UNIQUE, col("repeated_values")).otherwise(
        col("bad_values")
    )
    failures = when(is_valid_rule, coalesce(raw_failures, lit(0)))
    return lookup(
        lookup(rules, violation_counts, "rule_id"), duplicate_counts, "column_name"
    ).select(
        "rule_id",
        "column_name",
        "rule_kind",
        failures.alias("failures"),
        when(is_valid_rule, status(failures, col("severity")))
        .otherwise("invalid")
        .alias("status"),
    )


def check_declared_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw source against the rules in ``source_rules`` and return one row per rule.

    The rule kinds are ``not_null``, ``allowed``, ``prefix``, ``range`` and ``unique``. ``failures`` counts
    the failing rows, or the duplicated values for ``unique``. Raw values are validated as is, including
    ``NA``; only ``range`` skips non-numeric values.
    """
    return evaluate_rules(
        read_source(spark, data_dir), read_input(spark, data_dir, "source_rules")
    )
