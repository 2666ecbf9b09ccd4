"""Live medal counts per country, updated incrementally for new medals, corrections and withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from podiumlake.changes.feed import (
    CHANGE_ORDER_COLUMNS,
    get_change_credits,
    get_source_credits,
)
from podiumlake.functions.columns import named
from podiumlake.operators.dedupe import latest_per_key
from podiumlake.sources.readers import read_source, stream_feed
from podiumlake.sources.schemas import SOURCE_KEY
from podiumlake.sources.scratch import materialize
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.streaming.consumer import FeedConsumer, has_batch
from podiumlake.warehouse.medals import standings_counts


def _count(credits: DataFrame) -> DataFrame:
    return credits.groupBy("id_pais").agg(*named(standings_counts("medal", "weight")))


class LiveMedalTable(FeedConsumer):
    """Tracks which country each medal is credited to and applies each batch's deltas to the counts.

    The credits are bucketed by event, so a batch reads and rewrites only the buckets of its events.
    """

    name = "medal_table"

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.credits = store.table(
            "silver", "medal_credits", bucket_by="event_wikidata_id"
        )
        self.counts = store.table("gold", "live_medal_table")

    def seed(self, source: DataFrame) -> None:
        """Initialize the tables from the source medals if they do not exist yet."""
        if not self.credits.exists():
            null_change_cols = (
                "null::timestamp_ntz as changed_at",
                "null::bigint as change_id",
            )
            self.credits.replace(
                get_source_credits(source).selectExpr("*", *null_change_cols)
            )
        if not self.counts.exists():
            self.counts.replace(_count(self.credits.read()))

    def prepare(self, feed: DataFrame) -> DataFrame:
        return get_change_credits(feed).drop("load_date")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.credits, batch_id):
            return
        existing = self.credits.read_keys(batch.select(*SOURCE_KEY))
        combined = materialize(
            existing.withColumn("stored", lit(True)).unionByName(
                batch, allowMissingColumns=True
            )
        )
        latest = latest_per_key(combined, SOURCE_KEY, CHANGE_ORDER_COLUMNS)
        # Commit the counts first: until the credits are committed, a replayed batch computes the same deltas.
        if not has_batch(self.counts, batch_id):
            retractions = combined.where("stored").withColumn("weight", -col("weight"))
            subtotals = _count(latest.unionByName(retractions)).unionByName(
                self.counts.read()
            )
            totals = subtotals.groupBy("id_pais").agg(
                *(F.sum(name).alias(name) for name in subtotals.columns[1:])
            )
            self.counts.replace(totals.where("total_medallas > 0"), batch_id=batch_id)
        self.credits.upsert(
            latest.where("stored is null").drop("stored"),
            *SOURCE_KEY,
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def stream_medal_table(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the country medal counts current as the changes stream in, and return them.

    After every batch the counts reflect the source merged with all changes so far. A correction moves
    a medal between countries or medal types, and a country with no medals left is removed.
    """
    job = LiveMedalTable(store_or_scratch(spark, store, updated=True))
    job.seed(read_source(spark, data_dir))
    return job.run(stream_feed(spark, data_dir), every)
