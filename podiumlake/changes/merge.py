"""Merge CSV exports and daily changes into the stored source."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from podiumlake.changes.feed import (
    DEDUP_COLUMNS,
    apply_winners,
    deduplicate_changes,
    get_latest_unapplied_changes,
    winning_changes,
)
from podiumlake.operators.concurrency import memoize, run_concurrently
from podiumlake.operators.frames import empty_dataframe
from podiumlake.operators.in_place import split_in_place
from podiumlake.sources.readers import read_feed, read_source
from podiumlake.sources.schemas import INPUT_SCHEMAS, SOURCE_KEY
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse.silver import has_medal_key

# Value of :meth:`MergedSource.state` before the first merge.
INITIAL_MERGE_STATE = {"exports": 0, "merge_no": 0}


class MergedSource:
    """A merge-on-read view of the initial load, the merged exports and the latest change per key.

    A merge never rewrites the initial load. Deletes are retained as tombstones, so an older, late-arriving
    change cannot restore a deleted medal. This makes merges idempotent and independent of arrival order.
    """

    def __init__(self, store: Store) -> None:
        self._spark = store.spark
        self._winners = store.table(
            "landing", "winning_changes", bucket_by="event_wikidata_id", bulky=True
        )
        self.first_load = store.table("landing", "medal_source")
        self.with_exports = store.table("landing", "source_with_exports")
        self.keyless_changes = store.table("landing", "keyless_changes")

    def seed(self, source: DataFrame) -> None:
        """Write the initial load if it does not exist yet."""
        if not self.first_load.exists():
            self.first_load.replace(source)

    def merge(self, changes: DataFrame) -> None:
        """Upsert and delete by key, and quarantine changes with a missing key."""
        keyless = deduplicate_changes(changes.where(~has_medal_key()))
        run_concurrently(
            self._spark,
            lambda: self._update_winners(changes),
            lambda: self.keyless_changes.append_missing(
                keyless, "change_id", partition_by="load_date"
            ),
        )

    def state(self) -> dict[str, int]:
        """Return the current exports version and the latest merge number."""
        return {
            "exports": self.with_exports.version().number,
            "merge_no": self._winners.version().number,
        }

    def winners(self, after_merge: int = 0) -> DataFrame:
        """Return the latest change, including deletes, for each key updated after merge ``after_merge``."""
        if not self._winners.exists():
            return empty_dataframe(self._spark, INPUT_SCHEMAS["medal_feed"])
        return (
            self._winners.read().where(col("merge_no") > after_merge).drop("merge_no")
        )

    def rows(self, *change_columns: str) -> DataFrame:
        """Return the current source rows, optionally with columns from the change that produced each row."""
        return self.snapshot(*change_columns)()

    def snapshot(self, *change_columns: str) -> Callable[[], DataFrame]:
        """Return a memoized callable that lazily computes :meth:`rows` as of this call."""
        base_table = (
            self.with_exports if self.with_exports.exists() else self.first_load
        )
        return memoize(
            partial(apply_winners, base_table.read(), self.winners(), *change_columns)
        )

    def _update_winners(self, changes: DataFrame) -> None:
        winners_table = self._winners.pinned()

        def select_latest_unapplied(candidates: DataFrame) -> DataFrame:
            if not winners_table.exists():
                return winning_changes(candidates)
            applied_changes = winners_table.read_keys(candidates.select(*SOURCE_KEY))
            return get_latest_unapplied_changes(
                candidates, applied_changes.select(*DEDUP_COLUMNS)
            )

        new_changes, _ = split_in_place(changes, DEDUP_COLUMNS, select_latest_unapplied)
        winners_table.upsert(
            new_changes.withColumn("merge_no", lit(winners_table.version().number + 1)),
            *SOURCE_KEY,
        )


def feed_merge_source(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Merge new medals, corrections and withdrawals into the stored source and return the result.

    For each athlete and event, the latest change by event time is applied, regardless of arrival order. It
    replaces all source rows with that key, or removes them if it is a delete. The result has the source
    columns plus the applied ``change_id``, which is null for unchanged rows.
    """
    merged = MergedSource(store_or_scratch(spark, store))
    run_concurrently(
        spark,
        lambda: merged.seed(read_source(spark, data_dir)),
        lambda: merged.merge(read_feed(spark, data_dir)),
    )
    return merged.rows("change_id")
