"""Compare two versions of a table that may contain duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from podiumlake.operators.joins import Keys, key_names


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Keys | Column) -> DataFrame:
    """Return the keys whose rows differ in any column or in count, using null-safe comparison.

    ``old_rows`` and ``new_rows`` are the key's row counts in each version. ``rows_only_old`` and
    ``rows_only_new`` count the unmatched rows after identical rows are paired one-to-one.
    The key may also be an aliased column expression.
    """
    tagged_df = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
    return (
        tagged_df.groupBy(*old_df.columns)
        .agg(expr("count_if(not _is_new) as _old"), expr("count_if(_is_new) as _new"))
        .groupBy([keys] if isinstance(keys, Column) else key_names(keys))
        .agg(
            expr("sum(_old) as old_rows"),
            expr("sum(_new) as new_rows"),
            expr("sum(greatest(_old - _new, 0)) as rows_only_old"),
            expr("sum(greatest(_new - _old, 0)) as rows_only_new"),
        )
        .where("rows_only_old + rows_only_new > 0")
    )
