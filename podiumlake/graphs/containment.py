"""Geographic hierarchies: the ancestors of each region and the root area of each birthplace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podiumlake.operators.hierarchy import build_ancestor_closure, find_chain_roots
from podiumlake.sources.store import Store
from podiumlake.warehouse.tables import Tables


def get_region_ancestors(regions: DataFrame) -> DataFrame:
    """Build the region-ancestor closure table, including self-pairs, with hop counts and a root flag."""
    closure = build_ancestor_closure(
        regions.selectExpr("id_nuts as id", "id_nuts_padre as parent")
    )
    return closure.selectExpr(
        "id as id_nuts",
        "ancestor as ancestor_id",
        "hops",
        "is_root as ancestor_is_root",
    )


def find_place_roots(places: DataFrame) -> DataFrame:
    """Find the root of each place's located-in chain, or flag the place as ``looped`` if the chain has a cycle."""
    roots = find_chain_roots(
        places.selectExpr("wikidata_id_lugar as id", "wikidata_id_ubicado_en as parent")
    )
    return roots.selectExpr(
        "id as wikidata_id_lugar",
        "root as root_id",
        "int(hops) as hops",
        "root is null as looped",
    )


def region_ancestor_closure(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Expand the region table into all region-ancestor pairs, so that any level rolls up in one join.

    A region with several parents inherits the ancestors of all of them. ``hops`` is the shortest path length.
    """
    return get_region_ancestors(
        Tables.open(spark, data_dir, store)["silver_region_nuts"]
    )


def place_containment_roots(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Follow each birthplace's located-in chain to its highest known ancestor, and detect cycles.

    The root does not have to be a birthplace. A place with no parent is its own root, with ``hops`` set to 0.
    """
    return find_place_roots(Tables.open(spark, data_dir, store)["silver_lugar"])
