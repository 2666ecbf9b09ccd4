"""Helpers for unioning DataFrames and creating small literal or empty DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill_missing`` is set, missing columns are filled with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of strings, numbers and booleans as a literal in the query plan.

    Unlike ``createDataFrame``, this starts no Python worker, and the optimizer knows the result is small.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)
