"""Streaming ingestion that routes each change exactly once to the accepted, rejected or withdrawn table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from podiumlake.changes.feed import deduplicate_changes, is_valid_upsert, is_delete
from podiumlake.operators.concurrency import map_concurrently
from podiumlake.operators.frames import union_all
from podiumlake.operators.joins import not_matching
from podiumlake.operators.quarantine import rejection_reason
from podiumlake.sources.readers import stream_feed
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.sources.table import Table
from podiumlake.streaming.consumer import FeedConsumer, stored_change_ids
from podiumlake.warehouse import bronze

ROUTES = ACCEPTED, REJECTED, WITHDRAWN = "accepted", "rejected", "withdrawn"


def with_route(feed: DataFrame) -> DataFrame:
    """Add each change's ``route`` and, for rejected changes, the ``rejection_reason``."""
    return feed.withColumns(
        {
            "route": when(is_delete(), WITHDRAWN)
            .when(is_valid_upsert(), ACCEPTED)
            .otherwise(REJECTED),
            "rejection_reason": when(
                ~is_delete(), rejection_reason(bronze.validation_rules())
            ),
        }
    )


class BronzeSplit(FeedConsumer):
    """Appends each change to the bronze table for its route, skipping duplicates."""

    name = "bronze_split"

    def table(self, route: str) -> Table:
        """Return the bronze table for a route."""
        return self.store.table("bronze", f"feed_{route}")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return bronze.with_load_time(with_route(feed))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def append_new_changes(route: str) -> None:
            table = self.table(route)
            routed = batch.where(col("route") == route)
            new_changes = not_matching(
                deduplicate_changes(routed),
                stored_change_ids(table, routed),
                "change_id",
            )
            table.append(new_changes, partition_by="load_date")

        map_concurrently(batch.sparkSession, ROUTES, append_new_changes)

    def result(self) -> DataFrame:
        changes = union_all(self.table(route).read() for route in ROUTES)
        return changes.select(
            "change_id", "file_id", "load_date", "route", "rejection_reason"
        )


def stream_bronze_split(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the change files as a stream and report each change's ``route``.

    Deletes are routed to ``withdrawn``. All other changes are ``accepted`` or ``rejected`` by the bronze layer's
    validation rules, and rejected ones get the same ``rejection_reason`` as in that layer.
    """
    return BronzeSplit(store_or_scratch(spark, store)).run(
        stream_feed(spark, data_dir), every
    )
