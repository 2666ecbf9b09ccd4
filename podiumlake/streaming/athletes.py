"""A continuously maintained athlete table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from podiumlake.changes.feed import is_valid_upsert
from podiumlake.sources.readers import stream_feed
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.streaming.consumer import FeedConsumer
from podiumlake.warehouse import silver
from podiumlake.warehouse.tables import Tables

_KEY = "wikidata_id_atleta"


class AthleteUpsert(FeedConsumer):
    """Upserts athletes, ranking incoming and existing rows by the silver layer's deduplication rule.

    The top-ranked row does not depend on arrival order or duplicates, so replays are idempotent. A batch reads
    only the buckets of its athletes, and rewrites only those in which an incoming row ranks first.
    """

    name = "athlete_upsert"

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.athletes = store.table("silver", "live_athletes", bucket_by=_KEY)

    def seed(self, athletes: DataFrame) -> None:
        """Initialize the table from the silver athletes if it does not exist yet."""
        if not self.athletes.exists():
            self.athletes.replace(athletes)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return silver.athlete_candidates(feed.where(is_valid_upsert()))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.athletes.read_keys(batch.select(_KEY))
        # The flag is the last column, so it is only the final tiebreaker and prefers the existing row.
        combined = existing.withColumn("incoming", lit(False)).unionByName(
            batch.withColumn("incoming", lit(True))
        )
        self.athletes.upsert(
            silver.deduplicate_athletes(combined).where("incoming").drop("incoming"),
            _KEY,
        )

    def result(self) -> DataFrame:
        return self.athletes.read()


def stream_athlete_upsert(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert an athlete's row whenever a higher-ranked one arrives, and return the athlete table.

    The table is seeded from ``silver_atleta``. The result equals that table rebuilt with the valid changes as
    additional source rows. Deleting a medal never deletes its athlete.
    """
    job = AthleteUpsert(store_or_scratch(spark, store, updated=True))
    job.seed(Tables.open(spark, data_dir, store)["silver_atleta"])
    return job.run(stream_feed(spark, data_dir), every)
