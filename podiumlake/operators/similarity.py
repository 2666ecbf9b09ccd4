"""Link names within edit distance 2, exactly and without an all-pairs comparison.

Two names are within two insertions, deletions or substitutions if and only if they match a common
*pattern*: a string with two wildcards, each matching zero or one character. Enumerating every pattern of
every name would take quadratic space, so the two wildcard positions are narrowed down iteratively. A
*bucket* holds the names that are identical outside two windows of the pattern. Singleton buckets are
dropped, sparse buckets are compared pairwise, and in dense buckets both windows are split into four.
Once the windows are one character wide, all names in a bucket match each other and each is linked to the
smallest id. This bounds the work per name even if a whole block consists of near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, expr, struct

from podiumlake.operators.frames import union_all
from podiumlake.operators.joins import Keys, key_names, lookup
from podiumlake.sources.scratch import materialize_with_metrics

# ``i <= j`` index two windows of ``width`` characters each. ``empty`` counts the wildcards that match no
# character and ``first_empty`` flags whether the first is one of them; each offsets the name from the pattern.
_OUTSIDE_WINDOWS = """concat(
    left(name, i * width),
    substr(name, (i + 1) * width - first_empty + 1, (j - i - 1) * width),
    substr(name, (j + 1) * width - empty + 1)
)"""
_PATTERN = f"struct(block, length(name) + empty, width, i, j, {_OUTSIDE_WINDOWS})"


def _link_to_first(df: DataFrame, keys: Keys) -> DataFrame:
    min_ids = df.groupBy(*key_names(keys)).agg(F.min("id").alias("other"))
    return lookup(df, min_ids, keys, "inner").select("id", "other")


def _compare_within_buckets(df: DataFrame) -> DataFrame:
    match_condition = "other.id < id and levenshtein(other.name, name, 2) >= 0"
    return (
        df.groupBy("bucket")
        .agg(collect_list(struct("id", "name")).alias("members"))
        .selectExpr("inline(members)", "members")
        .selectExpr(
            "id", f"explode(filter(members, other -> {match_condition}).id) as other"
        )
    )


def _initial_patterns(names: DataFrame) -> DataFrame:
    """Expand each name with zero, one and two empty wildcards, in one window that covers the whole pattern."""
    next_power_of_four = (
        "shiftleft(1, 2 * int(ceil(length(bin(length(name) + empty - 1)) / 2)))"
    )
    return (
        names.selectExpr("block", "id", "name", "explode(array(0, 1, 2)) as empty")
        .where("length(name) + empty >= 2")
        .selectExpr(
            "*",
            "int(empty = 2) as first_empty",
            f"{next_power_of_four} as width",
            "0 as i",
            "0 as j",
        )
    )


def _narrow_windows(patterns: DataFrame) -> DataFrame:
    """Split both windows into quarters and return every valid combination."""
    # Which wildcard is empty only matters once the two fall into different windows.
    first_empty = (
        "if(empty = 1 and i div 4 = j div 4 and i < j, array(0, 1), array(first_empty))"
    )
    return (
        patterns.withColumn("width", expr("shiftright(width, 2)"))
        .withColumn("i", expr("explode(sequence(4 * i, 4 * i + 3))"))
        .withColumn("j", expr("explode(sequence(4 * j, 4 * j + 3))"))
        .where("j * width < length(name) + empty and (i < j or (i = j and width > 1))")
        .withColumn("first_empty", expr(f"explode({first_empty})"))
    )


def _find_candidate_buckets(
    df: DataFrame, max_bucket_size: int
) -> tuple[DataFrame, bool]:
    """Return the rows in non-singleton buckets, flagged ``crowded`` if dense, and whether any bucket is dense."""
    sizes = df.groupBy("bucket").count().where("count > 1")
    flagged = lookup(
        df,
        sizes.select("bucket", (col("count") > max_bucket_size).alias("crowded")),
        "bucket",
        "inner",
    )
    candidates, metrics = materialize_with_metrics(flagged, crowded=count_if("crowded"))
    return candidates, metrics["crowded"] > 0


def link_similar_names(df: DataFrame, max_bucket_size: int = 32) -> DataFrame:
    """Return ``(id, other)`` links between ``(block, id, name)`` rows in the same block within edit distance 2.

    Not every matching pair is listed, but each is connected transitively. Buckets of up to
    ``max_bucket_size`` names are compared pairwise; the value affects performance only.
    """
    candidates, has_dense_buckets = _find_candidate_buckets(
        df.withColumn("bucket", col("block")), max_bucket_size
    )
    links = [_compare_within_buckets(candidates.where("not crowded"))]
    if has_dense_buckets:
        links.append(_link_to_first(candidates.where("crowded"), ["block", "name"]))
    patterns = _initial_patterns(
        candidates.where("crowded")
        .groupBy("block", "name")
        .agg(F.min("id").alias("id"))
    )
    while has_dense_buckets:
        # Hashing keeps shuffled rows small. Collisions are harmless: within a block they only add candidates.
        bucketed = _narrow_windows(patterns).withColumn(
            "bucket", expr(f"xxhash64({_PATTERN})")
        )
        candidates, has_dense_buckets = _find_candidate_buckets(
            bucketed, max_bucket_size
        )
        sparse_rows = candidates.where("not crowded").withColumn(
            "bucket", struct("bucket", "block")
        )
        resolved_rows = candidates.where("crowded and width = 1").withColumn(
            "pattern", expr(_PATTERN)
        )
        links += [
            _compare_within_buckets(sparse_rows),
            _link_to_first(resolved_rows, "pattern"),
        ]
        patterns = candidates.where("crowded and width > 1").drop("bucket", "crowded")
    return union_all(links).where("id != other")
