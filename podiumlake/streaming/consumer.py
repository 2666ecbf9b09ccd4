"""Base class and helpers for the streaming jobs.

A change or its duplicate may arrive arbitrarily late and must still be counted exactly once, so no
watermark could safely evict state. The jobs therefore keep their state in tables rather than in the
executors' state store, and update those tables in ``foreachBatch``. Spark replays the last batch after
an interruption, so every write is idempotent. A job's tables and its checkpoint must stay in sync:
to start from scratch, use a new store rather than resetting one of them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from podiumlake.operators.frames import empty_dataframe
from podiumlake.sources.store import Store
from podiumlake.sources.table import MissingTableError, Table


class FeedConsumer(ABC):
    """Base class for jobs that keep tables up to date with the change feed."""

    name: str

    def __init__(self, store: Store) -> None:
        self.store = store

    @abstractmethod
    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply the row-level transformations. These run before ``foreachBatch`` so that the scan can be pruned."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, with a trigger interval such as ``1 minute`` or, by default, ``availableNow``."""
        writer = self.prepare(feed).writeStream.foreachBatch(self.apply)
        writer = writer.option(
            "checkpointLocation", self.store.path("streams", self.name)
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def run(self, feed: DataFrame, every: str | None = None) -> DataFrame:
        """:meth:`start` the stream, await termination, and return the :meth:`result`."""
        self.start(feed, every).awaitTermination()
        try:
            return self.result()
        except MissingTableError:
            # No file has arrived yet. Create the tables from an empty batch whose id precedes all real ones.
            self.apply(self.prepare(empty_dataframe(self.store.spark, feed.schema)), -1)
            return self.result()


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether this ``batch_id`` or a later one has already been committed to the table."""
    last_batch_id = table.note("batch_id")
    return last_batch_id is not None and last_batch_id >= batch_id


def stored_change_ids(table: Table, batch: DataFrame) -> DataFrame:
    """Read the change ids to deduplicate the batch against, from a table partitioned by ``load_date``.

    A duplicate has the same ``load_date`` as the original, so only the batch's partitions are read and the
    cost per batch does not grow with the table's history.
    """
    if not table.exists():
        return batch.select("change_id").limit(0)
    load_dates = batch.agg(collect_set("load_date")).first()[0]
    return table.read_partitions(load_dates).select("change_id")
