"""Cross-table audits: row count reconciliation, missing data and fact table grain violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
)

from podiumlake.changes.feed import is_delete
from podiumlake.functions.cleaning import is_present, key_or_unknown
from podiumlake.functions.columns import named, total
from podiumlake.operators.frames import union_all
from podiumlake.operators.joins import not_matching
from podiumlake.operators.quarantine import passes_all_rules
from podiumlake.sources.readers import read_feed
from podiumlake.sources.store import Store
from podiumlake.warehouse import bronze, silver
from podiumlake.warehouse.medals import MEDAL_TYPES
from podiumlake.warehouse.tables import MODELS, SOURCE, Tables

# The source foreign key column for each silver table that the feed can reference.
MEMBER_COLUMNS = {
    "silver_atleta": "medalist_wikidata_id",
    "silver_evento": "event_wikidata_id",
    "silver_delegacion": "delegation_wikidata_id",
    "silver_pais": "country_medal_wikidata_id",
    "silver_lugar": "place_of_birth_wikidata_id",
}


def reconcile_row_counts(tables: Tables) -> DataFrame:
    """Reconcile row counts per country from the source through each layer."""
    is_valid = passes_all_rules(bronze.validation_rules()).eqNullSafe(True)
    source_counts = (
        tables[SOURCE]
        .groupBy(key_or_unknown("country_medal_wikidata_id").alias("id_pais"))
        .agg(
            count("*").alias("source_rows"),
            count_if(~is_valid).alias("rejected_rows"),
            count_if(is_valid & ~silver.has_medal_key()).alias("keyless_rows"),
        )
    )
    silver_counts = (
        tables["silver_medalla"]
        .groupBy(col("wikidata_id_pais").alias("id_pais"))
        .agg(
            count("*").alias("silver_rows"),
            count_distinct("id_medalla").alias("silver_keys"),
        )
    )
    gold_counts = (
        tables["fact_medalla"].groupBy("id_pais").agg(count("*").alias("fact_rows"))
    )
    metrics = {
        **{
            name: total(name)
            for name in ("source_rows", "rejected_rows", "keyless_rows", "silver_rows")
        },
        "repeated_rows": total("silver_rows") - total("silver_keys"),
        "fact_rows": total("fact_rows"),
        "fanout_rows": total("fact_rows") - total("silver_rows"),
    }
    return (
        union_all([source_counts, silver_counts, gold_counts], fill_missing=True)
        .groupBy("id_pais")
        .agg(*named(metrics))
    )


def birth_data_coverage(tables: Tables) -> DataFrame:
    """Count medals with a birth region and athletes with missing birth data, per country."""
    missing_flags = {
        "without_birth_date": isnull("fecha_nacimiento"),
        "without_place_name": isnull("lugar_nacimiento"),
        "without_coordinates": isnull("lat_nacimiento") | isnull("lon_nacimiento"),
    }
    athletes = (
        tables.fact_with_athletes()
        .groupBy("id_pais", "id_atleta", *named(missing_flags))
        .agg(count("*").alias("medals"), count("id_nuts3").alias("with_region"))
    )
    return athletes.groupBy("id_pais").agg(
        F.sum("medals").alias("medals"),
        F.sum("with_region").alias("medals_with_region"),
        (F.sum("with_region") / F.sum("medals")).alias("region_share"),
        count("*").alias("athletes"),
        *(count_if(flag).alias(flag) for flag in missing_flags),
    )


def find_invalid_podiums(medals: DataFrame) -> DataFrame:
    """Return the events that are missing a medal type or award multiple types to one athlete."""
    medal_flags = medals.groupBy("wikidata_id_evento", "wikidata_id_atleta").agg(
        *(
            F.max((col("tipo") == medal).cast("int")).alias(medal)
            for medal in MEDAL_TYPES
        )
    )
    athlete_counts = {f"{medal}_athletes": F.sum(medal) for medal in MEDAL_TYPES}
    medal_type_count = sum(col(medal) for medal in MEDAL_TYPES)
    podiums = medal_flags.groupBy("wikidata_id_evento").agg(
        *named(athlete_counts),
        count_if(medal_type_count > 1).alias("conflicting_athletes"),
    )
    return podiums.where(
        (least(*athlete_counts) == 0) | (col("conflicting_athletes") > 0)
    )


def find_unknown_members(tables: Tables, feed: DataFrame) -> DataFrame:
    """Return the feed ids missing from their silver table, with their change count and first load date."""
    join_keys = ["parent_table", "member_id"]
    stack_args = ", ".join(
        f"'{table}', {column}" for table, column in MEMBER_COLUMNS.items()
    )
    changes = (
        feed.where(~is_delete())
        .select("change_id", "load_date", *MEMBER_COLUMNS.values())
        .distinct()
    )
    referenced_ids = (
        changes.selectExpr(
            "load_date",
            f"stack({len(MEMBER_COLUMNS)}, {stack_args}) as (parent_table, member_id)",
        )
        .where(is_present("member_id"))
        .groupBy(*join_keys)
        .agg(count("*").alias("changes"), F.min("load_date").alias("first_load_date"))
    )
    known_ids = union_all(
        tables[table].select(lit(table), MODELS[table].key).toDF(*join_keys)
        for table in MEMBER_COLUMNS
    )
    return not_matching(referenced_ids, known_ids, join_keys)


def row_flow_reconciliation(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Break down the row count difference between the source and the fact table, per country.

    ``source_rows`` splits into ``rejected_rows``, ``keyless_rows`` and ``silver_rows``. ``repeated_rows`` counts
    the duplicate medals in silver. Duplicate dimension keys add ``fanout_rows`` to silver, giving ``fact_rows``.
    """
    return reconcile_row_counts(Tables.open(spark, data_dir, store))


def enrichment_coverage(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Measure the completeness of the data behind each country's age and birthplace metrics.

    Region coverage is counted over medals. Missing birth dates, place names and coordinates are counted over
    athletes, each once per country.
    """
    return birth_data_coverage(Tables.open(spark, data_dir, store))


def event_podium_audit(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Find the events whose podium is incomplete or inconsistent.

    Each row counts the athletes per medal type and the ``conflicting_athletes``, who have more than one
    type. Team medals and ties are valid and are not reported.
    """
    return find_invalid_podiums(Tables.open(spark, data_dir, store)["silver_medalla"])


def feed_unknown_members(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List the athletes, events, delegations, countries and places that the next load would introduce.

    Returns one row per ``parent_table`` and ``member_id`` with the number of ``changes`` that reference it,
    excluding deletes and duplicate deliveries, and their earliest load date.
    """
    return find_unknown_members(
        Tables.open(spark, data_dir, store), read_feed(spark, data_dir)
    )
