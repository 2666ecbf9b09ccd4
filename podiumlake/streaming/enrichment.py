"""Enrich incoming medals with their surrogate key and dimension attributes ahead of the nightly build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from podiumlake.changes.feed import is_valid_upsert
from podiumlake.operators.dimensions import deduplicate_dimension
from podiumlake.operators.joins import lookup, not_matching
from podiumlake.plans.build import ensure_stored
from podiumlake.sources.readers import stream_feed
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.streaming.consumer import FeedConsumer, stored_change_ids
from podiumlake.warehouse import silver
from podiumlake.warehouse.tables import Tables

DIMENSIONS = ("dim_atleta", "dim_evento", "dim_pais")


def enrich(medals: DataFrame, published: Tables) -> DataFrame:
    """Left join medals to three dimensions. Unmatched medals are kept and duplicate dimension keys do not fan out."""
    lookups = {
        "athlete_known": published["dim_atleta"].selectExpr(
            "id_atleta", "id_nuts3_nacimiento as id_nuts3"
        ),
        "event_known": deduplicate_dimension(
            published["dim_evento"], "id_evento", nombre_deporte="nombre_deporte"
        ),
        "country_known": deduplicate_dimension(
            published["dim_pais"], "id_pais", nombre_pais="nombre"
        ),
    }
    enriched = medals
    for flag, dimension in lookups.items():
        enriched = lookup(
            enriched, dimension.withColumn(flag, lit(True)), dimension.columns[0]
        )
    attributes = (dimension.columns[1] for dimension in lookups.values())
    return enriched.fillna(False, list(lookups)).select(
        *medals.columns, *lookups, *attributes
    )


class FactEnrichment(FeedConsumer):
    """Appends each new valid medal exactly once, enriched from the ``published`` dimensions."""

    name = "fact_enrichment"

    def __init__(self, store: Store, published: Tables) -> None:
        super().__init__(store)
        self.published = published
        self.medals = store.table("gold", "incoming_medals")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return silver.medal_rows(
            feed.where(is_valid_upsert()), "change_id", "load_date"
        ).selectExpr(
            "change_id",
            "load_date",
            "id_medalla",
            "wikidata_id_atleta as id_atleta",
            "wikidata_id_evento as id_evento",
            "wikidata_id_pais as id_pais",
            "tipo as tipo_medalla",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_medals = not_matching(
            batch.distinct(), stored_change_ids(self.medals, batch), "change_id"
        )
        self.medals.append(enrich(new_medals, self.published), partition_by="load_date")

    def result(self) -> DataFrame:
        return self.medals.read().drop("load_date")


def stream_fact_enrichment(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich incoming medals as they stream in, and return them with one row per change.

    Each row gets a surrogate key, birth region, sport and country name, plus three flags indicating whether
    its athlete, event and country exist in the dimensions yet. Dimensions missing from the store are published
    first; the stream itself never modifies them.
    """
    store = store_or_scratch(spark, store)
    job = FactEnrichment(store, ensure_stored(spark, data_dir, store, DIMENSIONS))
    return job.run(stream_feed(spark, data_dir), every)
