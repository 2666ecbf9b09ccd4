"""Build parent-child tables from level columns, flatten them and traverse them to any depth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    every,
    inline,
    lit,
    struct,
)

from podiumlake.functions.columns import named, quote_identifiers
from podiumlake.operators.frames import union_all
from podiumlake.operators.joins import lookup
from podiumlake.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class Level:
    """Column mapping for one hierarchy level in a denormalized table."""

    id: str
    name: str
    figures: Mapping[str, Column] = field(default_factory=dict)


def build_parent_child_table(df: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Return one row per distinct ``(id, level, name, parent)``, with the maximum of each measure.

    ``levels`` is ordered from root to leaf. All levels are extracted in a single pass over ``df``.
    """
    measure_cols = list(
        dict.fromkeys(name for level in levels for name in level.figures)
    )
    node_structs = []
    for depth, level in enumerate(levels):
        parent = levels[depth - 1].id if depth else lit(None).cast("string")
        fields = {
            "id": level.id,
            "level": lit(depth),
            "name": level.name,
            "parent": parent,
        }
        node_structs.append(
            struct(
                *named(
                    fields
                    | {
                        name: level.figures.get(name, lit(None))
                        for name in measure_cols
                    }
                )
            )
        )
    nodes_df = df.select(inline(array(*node_structs))).where(col("id").isNotNull())
    if not measure_cols:
        return nodes_df.distinct()
    return nodes_df.groupBy("id", "level", "name", "parent").agg(
        *(F.max(name).alias(name) for name in measure_cols)
    )


def flatten_ancestors(
    leaves_df: DataFrame, nodes_df: DataFrame, mappings: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Denormalize the hierarchy by adding ancestor columns to each leaf.

    Both inputs must have ``id`` and ``parent`` columns. ``mappings`` maps output names to source columns, first
    for the leaf and then for each ancestor. A missing ancestor yields nulls at that level and above, and
    duplicate ids produce one output row per match.
    """

    def build_level_exprs(level: int) -> list[str]:
        aliases = [
            f"{quote_identifiers(column)} as {quote_identifiers(name)}"
            for name, column in mappings[level].items()
        ]
        return [f"id as _id{level}", f"parent as _id{level + 1}", *aliases]

    flattened_df = leaves_df.selectExpr(*build_level_exprs(0))
    for level in range(1, len(mappings)):
        flattened_df = lookup(
            flattened_df, nodes_df.selectExpr(*build_level_exprs(level)), f"_id{level}"
        )
    return flattened_df.drop(*(f"_id{level}" for level in range(len(mappings) + 1)))


def build_ancestor_closure(nodes_df: DataFrame) -> DataFrame:
    """Return the reflexive transitive closure of the ``(id, parent)`` edges as ``(id, ancestor, hops, is_root)``.

    ``hops`` is the shortest path length, and a root is an ancestor with no outgoing edge. Each iteration
    extends the longest known paths with all known paths, doubling the depth covered. Cycles add no rows
    because they never produce a shorter path.
    """
    self_path_sql = "id, 0, parent is null"
    parent_path_sql = "parent, 1, true"
    paths_df = nodes_df.selectExpr(
        "id",
        f"stack(2, {self_path_sql}, {parent_path_sql}) as (ancestor, hops, is_root)",
    )
    paths_df = paths_df.where("ancestor is not null")
    depth = 1
    while True:
        shortest_df = paths_df.groupBy("id", "ancestor").agg(
            F.min("hops").alias("hops"), every("is_root").alias("is_root")
        )
        closure_df, metrics = materialize_with_metrics(
            shortest_df, at_depth=count_if(col("hops") == depth)
        )
        if not metrics["at_depth"]:
            return closure_df
        # is_root is provisional for frontier paths; joining the ancestor's own row here resolves it.
        frontier_df = closure_df.where(col("hops") == depth).selectExpr(
            "id", "ancestor as via"
        )
        extensions_df = closure_df.selectExpr(
            "id as via", "ancestor", f"hops + {depth} as hops", "is_root"
        )
        paths_df = closure_df.unionByName(
            lookup(frontier_df, extensions_df, "via", "inner").drop("via")
        )
        depth *= 2


def find_chain_roots(nodes_df: DataFrame) -> DataFrame:
    """Resolve each ``(id, parent)`` chain to its root and return ``(id, root, hops)``. Ids must be unique.

    A root is an id with a null parent or no row of its own. ``root`` and ``hops`` are null for chains that
    reach a cycle. Pointer jumping resolves a chain of n edges in about log2(n) iterations. Each iteration
    resolves at least one chain as long as any unresolved chain has a root, so an iteration that makes no
    progress means only cyclic chains remain.
    """
    is_unresolved = ~col("closed")
    pointers_df = nodes_df.select(
        "id",
        coalesce("parent", "id").alias("root"),
        col("parent").isNotNull().cast("long").alias("hops"),
        col("parent").isNull().alias("closed"),
    )
    resolved_dfs: list[DataFrame] = []
    prev_unresolved_count = None
    while True:
        pointers_df, metrics = materialize_with_metrics(
            pointers_df, open=count_if(is_unresolved)
        )
        targets_df = union_all([*resolved_dfs, pointers_df]).toDF(
            "root", "next_root", "next_hops", "next_closed"
        )
        resolved_dfs.append(pointers_df.where("closed"))
        if metrics["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["open"]
        pointers_df = lookup(
            pointers_df.where(is_unresolved), targets_df, "root"
        ).select(
            "id",
            coalesce("next_root", "root").alias("root"),
            (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
            coalesce("next_closed", lit(True)).alias("closed"),
        )
    cyclic_df = pointers_df.where(is_unresolved).select("id")
    return union_all([*resolved_dfs, cyclic_df], fill_missing=True).select(
        "id", "root", "hops"
    )
