"""Skew-tolerant equi-joins.

These joins use no broadcast hints. Spark broadcasts a side whose on-disk or runtime size is below the broadcast
threshold. Otherwise it shuffles both sides, and adaptive query execution (AQE) splits skewed partitions; see
:mod:`podiumlake.session` for the required settings.

AQE can only split a join that reads directly from two dedicated shuffles and whose output partitioning no
downstream operator requires. An aggregation on the join key just before or after the join would share its
shuffle and silently send the hot key to one task. These joins therefore match on both the key and its hash,
a partitioning that no adjacent operator uses. Putting the hash first also speeds up sorting, since ids with
a long common prefix can be distinguished by a single integer comparison.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from podiumlake.functions.columns import quote_identifiers
from podiumlake.operators.frames import union_all

Keys = str | Sequence[str]


def key_names(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: Keys,
    how: str = "left",
    nulls_match: bool = False,
    scatter_nulls_by: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``dimension`` on key columns with the same names.

    The result has the columns of ``rows`` followed by the dimension's non-key columns. If many rows have null keys,
    which match nothing, set ``scatter_nulls_by`` to a salt column that distributes them across partitions.
    """
    key_aliases = {key: f"_dimension_{key}" for key in key_names(on)}
    equality_op = "<=>" if nulls_match else "="
    hash_args = quote_identifiers(*key_aliases)
    if scatter_nulls_by:
        # xxhash64 ignores nulls, so the hash is unchanged for rows with non-null keys.
        has_null_key = " or ".join(
            f"{quote_identifiers(key)} is null" for key in key_aliases
        )
        hash_args += (
            f", if({has_null_key}, {quote_identifiers(scatter_nulls_by)}, null)"
        )
    conditions = [
        f"xxhash64({hash_args}) = xxhash64({quote_identifiers(*key_aliases.values())})"
    ]
    conditions += [
        f"{quote_identifiers(key)} {equality_op} {quote_identifiers(alias)}"
        for key, alias in key_aliases.items()
    ]
    joined_df = rows.join(
        dimension.withColumnsRenamed(key_aliases), expr(" and ".join(conditions)), how
    )
    return joined_df.drop(*key_aliases.values())


def _distinct_join_keys(members: DataFrame, on: Keys) -> DataFrame:
    """Deduplicate join keys, since Spark cannot split skewed partitions on the right side of a semi or anti join."""
    return members.select(*key_names(on)).distinct()


def matching(
    rows: DataFrame, members: DataFrame, on: Keys, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key exists in ``members`` (left semi join). Duplicate members cause no fan-out."""
    return lookup(rows, _distinct_join_keys(members, on), on, "left_semi", nulls_match)


def not_matching(
    rows: DataFrame, members: DataFrame, on: Keys, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key does not exist in ``members`` (left anti join)."""
    return lookup(rows, _distinct_join_keys(members, on), on, "left_anti", nulls_match)


def match_by_columns(
    rows: DataFrame,
    lookup_dfs: Mapping[str, DataFrame],
    output_cols: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Semi-join several string columns to their ``lookup_dfs`` in one pass, emitting a row per matching column.

    ``matched_by`` names the matching column, and only its ``output_cols`` are populated. Matching is null-safe.
    """
    columns = dict.fromkeys(name for names in output_cols.values() for name in names)

    def build_probe_struct(key: str) -> Column:
        fields = (
            when(lit(name in output_cols[key]), col(name)).alias(name)
            for name in columns
        )
        return struct(lit(key).alias("matched_by"), col(key).alias("_value"), *fields)

    members = union_all(
        df.toDF("_value").withColumn("matched_by", lit(key))
        for key, df in lookup_dfs.items()
    )
    unpivoted_df = rows.select(inline(array(*map(build_probe_struct, lookup_dfs))))
    return matching(
        unpivoted_df, members, ["matched_by", "_value"], nulls_match=True
    ).drop("_value")


def with_membership_flag(
    rows: DataFrame, members: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key exists in ``members``."""
    flagged_keys_df = _distinct_join_keys(members, on).withColumn(flag_col, lit(True))
    return lookup(rows, flagged_keys_df, on).fillna(False, [flag_col])
