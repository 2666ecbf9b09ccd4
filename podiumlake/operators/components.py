"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node selects the node with the smallest hash among itself and its neighbours as its
representative, and nodes with the same representative are merged. This shrinks any graph, including long chains,
by a constant factor. It uses only aggregations and joins, so it scales to nodes with very high degree.
The first iteration orders by node id instead of by hash: callers usually link to the smallest member of a group,
and such star graphs then converge in one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from podiumlake.operators.joins import lookup
from podiumlake.sources.scratch import materialize, materialize_with_count


def _select_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, component)``, mapping each node to whichever of itself and its neighbours sorts first."""

    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("candidate")
    )
    return candidates_df.groupBy("node").agg(
        min_by("candidate", sort_key("candidate")).alias("component")
    )


def _contract_edges(edges_df: DataFrame, representatives_df: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges_df = lookup(
            edges_df,
            representatives_df.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            "inner",
        )
    remaining_df = edges_df.where("leader_a != leader_b")
    return remaining_df.selectExpr(
        "least(leader_a, leader_b) as a", "greatest(leader_a, leader_b) as b"
    ).distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another node in a two-column edge list.

    The component id is the id of one of its nodes, not necessarily the smallest.
    """
    edges_df = materialize(edges_df.toDF("a", "b").where("a != b"))
    mappings = []
    edges_remaining = True
    while edges_remaining:
        mappings.append(
            materialize(_select_representatives(edges_df, seed=len(mappings)))
        )
        edges_df, edges_remaining = materialize_with_count(
            _contract_edges(edges_df, mappings[-1])
        )
    components_df = mappings.pop()
    for representatives_df in reversed(mappings):
        joined_df = lookup(
            representatives_df, components_df.toDF("component", "final"), "component"
        )
        components_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(components_df) if mappings else components_df
