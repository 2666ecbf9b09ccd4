"""Hourly data quality metrics for the change feed: volume, duplicates, late arrivals and rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from podiumlake.functions.columns import named, safe_ratio
from podiumlake.operators.joins import with_membership_flag
from podiumlake.sources.readers import stream_feed
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.streaming.consumer import FeedConsumer, has_batch, stored_change_ids
from podiumlake.streaming.routing import REJECTED, WITHDRAWN, with_route


class HourlyQualityMonitor(FeedConsumer):
    """Aggregates each batch into hourly event-time windows, with no limit on lateness."""

    name = "hourly_quality"

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.hours = store.table("quality", "feed_hours")
        self.seen = store.table("quality", "feed_changes_seen")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return with_route(feed).select(
            "change_id",
            "load_date",
            "route",
            window("changed_at", "1 hour")["start"].alias("hour_start"),
            (col("load_date") > col("changed_at").cast("date")).alias("late"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.seen, batch_id):
            return
        delivery_counts = batch.groupBy(*batch.columns).agg(
            count("*").alias("deliveries")
        )
        changes = with_membership_flag(
            delivery_counts, stored_change_ids(self.seen, batch), "change_id", "seen"
        )
        # Commit the metrics first: until the ids are committed, a replayed batch treats the same changes as new.
        if not has_batch(self.hours, batch_id):
            self.hours.replace(self._hours_with(changes), batch_id=batch_id)
        new_ids = changes.where("not seen").select("change_id", "load_date")
        self.seen.append(new_ids, partition_by="load_date", batch_id=batch_id)

    def _hours_with(self, changes: DataFrame) -> DataFrame:
        is_new, route = ~col("seen"), col("route")
        flags = {
            "changes": is_new,
            "deletes": is_new & (route == WITHDRAWN),
            "late_changes": is_new & col("late"),
            "rejected": is_new & (route == REJECTED),
        }
        indicators = {name: flag.cast("long") for name, flag in flags.items()}
        counts = changes.select("hour_start", "deliveries", *named(indicators))
        if self.hours.exists():
            counts = counts.unionByName(self.hours.read().drop("reject_rate"))
        metrics = counts.groupBy("hour_start").agg(
            *named({name: F.sum(name) for name in ["deliveries", *flags]})
        )
        return metrics.withColumn(
            "reject_rate", safe_ratio("rejected", col("changes") - col("deletes"))
        )

    def result(self) -> DataFrame:
        return self.hours.read()


def stream_hourly_quality(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the change feed as a stream and return its metrics per event-time hour.

    ``deliveries`` includes duplicates; ``changes``, ``deletes``, ``late_changes`` and ``rejected`` do not. A
    change is late if its load date is after its event date. ``reject_rate`` excludes deletes.
    """
    return HourlyQualityMonitor(store_or_scratch(spark, store)).run(
        stream_feed(spark, data_dir), every
    )
