"""Jobs that build a single warehouse table, write it to its layer and return it.

Each job takes a data directory and an optional store. It reads upstream tables from that store and writes only the
target table; without a store, it builds from the raw source and writes to a scratch store. Transformation logic
is defined by the models in :mod:`~podiumlake.warehouse.bronze`, :mod:`~podiumlake.warehouse.silver`
and :mod:`~podiumlake.warehouse.gold`. Use :mod:`podiumlake.plans.build` to share computation across several tables.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse import gold
from podiumlake.warehouse.tables import Tables


def publish(
    spark: SparkSession, data_dir: str, store: Store | None, table_name: str
) -> DataFrame:
    """Build a table from its upstream tables, replace the stored version and return the result."""
    tables = Tables.open(spark, data_dir, store).replacing({}, without=[table_name])
    return tables.write(table_name, store_or_scratch(spark, store), run_id=uuid4().hex)


def bronze_accepted(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the raw source rows that have a name and a valid medal, with a load timestamp."""
    return publish(spark, data_dir, store, "bronze_accepted")


def bronze_rejected(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the quarantined source rows with their rejection reasons."""
    return publish(spark, data_dir, store, "bronze_rejected")


def silver_pais(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the countries credited with medals, including all spelling variants and an unknown member."""
    return publish(spark, data_dir, store, "silver_pais")


def silver_delegacion(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the delegations and the countries their medals are credited to."""
    return publish(spark, data_dir, store, "silver_delegacion")


def silver_deporte(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the sports, including all spelling variants and an unknown member."""
    return publish(spark, data_dir, store, "silver_deporte")


def silver_disciplina(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish one row per discipline with its sport, plus an unknown member."""
    return publish(spark, data_dir, store, "silver_disciplina")


def silver_evento(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the events and their disciplines, with manual overrides applied."""
    return publish(spark, data_dir, store, "silver_evento")


def silver_region_nuts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the birth regions at all four NUTS levels as one parent-child table."""
    return publish(spark, data_dir, store, "silver_region_nuts")


def silver_lugar(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish one row per birthplace, with numeric coordinates."""
    return publish(spark, data_dir, store, "silver_lugar")


def silver_atleta(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish one row per athlete, keeping the row with the earliest birth date."""
    return publish(spark, data_dir, store, "silver_atleta")


def silver_medalla(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the medals with their surrogate keys."""
    return publish(spark, data_dir, store, "silver_medalla")


def dim_pais(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the country dimension with medal counts."""
    return publish(spark, data_dir, store, "dim_pais")


def dim_atleta(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the athlete dimension with denormalized birthplace attributes."""
    return publish(spark, data_dir, store, "dim_atleta")


def dim_evento(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the event dimension with denormalized discipline and sport attributes."""
    return publish(spark, data_dir, store, "dim_evento")


def dim_nuts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the region dimension: each NUTS 3 region with its three ancestors."""
    return publish(spark, data_dir, store, "dim_nuts")


def fact_medalla(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the fact table: each medal joined to its athlete, country, event and birth region."""
    return publish(spark, data_dir, store, "fact_medalla")


def fact_medalla_wide(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish the denormalized fact table with all descriptive attributes, for tools that cannot join."""
    tables = Tables.open(spark, data_dir, store)
    wide_fact = gold.wide_fact(tables.star(), tables["silver_delegacion"])
    return (
        store_or_scratch(spark, store)
        .table("gold", "fact_medalla_wide")
        .replace(wide_fact)
    )
