"""Fact table grain: diagnose join fan-out and build a deduplicated fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from podiumlake.functions.cleaning import UNKNOWN_KEY
from podiumlake.operators.dedupe import deduplicate_by_key
from podiumlake.operators.frames import union_all
from podiumlake.operators.joins import lookup
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse import gold
from podiumlake.warehouse.medals import podium_place
from podiumlake.warehouse.tables import MODELS, Tables

# Dimensions that may contain duplicate keys, mapped to the foreign key that joins medals to them.
_FOREIGN_KEYS = {
    "dim_pais": "wikidata_id_pais",
    "dim_evento": "wikidata_id_evento",
    "dim_nuts": "id_nuts3_nacimiento",
}


def find_fanout_causes(tables: Tables) -> DataFrame:
    """Count the dimension rows, referencing medals and extra fact rows for each duplicate dimension key."""
    key = ["table_name", "key_value"]
    dimension_keys = union_all(
        tables[name].select(lit(name), MODELS[name].key).toDF(*key)
        for name in _FOREIGN_KEYS
    )
    duplicate_keys = (
        dimension_keys.groupBy(*key)
        .agg(count("*").alias("dimension_rows"))
        .where("dimension_rows > 1")
    )

    birth_regions = tables["dim_atleta"].selectExpr(
        "id_atleta as wikidata_id_atleta", "id_nuts3_nacimiento"
    )
    stack_args = ", ".join(
        f"'{name}', {column}" for name, column in _FOREIGN_KEYS.items()
    )
    medal_counts = (
        lookup(tables["silver_medalla"], birth_regions, "wikidata_id_atleta")
        .selectExpr(
            f"stack({len(_FOREIGN_KEYS)}, {stack_args}) as (table_name, key_value)"
        )
        .groupBy(*key)
        .agg(count("*").alias("medals"))
    )
    extra_rows = col("medals") * (col("dimension_rows") - 1)
    return (
        lookup(duplicate_keys, medal_counts, key)
        .fillna(0, ["medals"])
        .withColumn("extra_rows", extra_rows)
    )


def build_deduplicated_fact(tables: Tables) -> DataFrame:
    """Build the fact table after deduplicating medals by athlete and event, and dimensions by key."""
    sort_columns = {
        "place": podium_place("tipo"),
        "stateless": col("wikidata_id_pais") == UNKNOWN_KEY,
    }
    medals = tables["silver_medalla"].withColumns(sort_columns)
    events = tables["dim_evento"].withColumn(
        "ungrouped", col("id_disciplina") == UNKNOWN_KEY
    )
    return gold.medal_fact(
        deduplicate_by_key(
            medals, ["wikidata_id_atleta", "wikidata_id_evento"], list(sort_columns)
        ),
        tables["dim_atleta"],
        deduplicate_by_key(tables["dim_pais"], "id_pais"),
        deduplicate_by_key(events, "id_evento", ["ungrouped"]),
        deduplicate_by_key(
            tables["dim_nuts"], "id_nuts3", ["id_nuts0", "id_nuts1", "id_nuts2"]
        ),
    )


def fact_fanout_causes(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report the fan-out caused by duplicate country, event and region keys, to help prioritize fixes.

    ``extra_rows`` counts each key in isolation; fan-out multiplies when a medal matches several duplicate keys.
    """
    return find_fanout_causes(Tables.open(spark, data_dir, store))


def fact_medalla_unique(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish a fact table with exactly one row per athlete and event, so duplicates do not inflate counts.

    For conflicting medal rows, prefer the highest medal, then a known country. For duplicate events, prefer
    a known discipline. For duplicate regions, prefer the row with the most ancestors.
    """
    fact = build_deduplicated_fact(Tables.open(spark, data_dir, store))
    return (
        store_or_scratch(spark, store)
        .table("gold", "fact_medalla_unique")
        .replace(fact)
    )
