"""Incrementally refresh the stored warehouse by recomputing only the rows that changes can affect.

Every build records the merged source's high-water mark, so the refresh resumes from whichever job built last. In
tables that grow with the data, the affected keys are rebuilt with the table's own model, and buckets without
those keys are neither read nor written. Only finding the rows that reference a changed athlete, place or
country requires a full table scan, limited to a few columns. Small tables are fully rebuilt, the silver ones
from running counts (:mod:`podiumlake.warehouse.spellings`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from podiumlake.changes.feed import get_upsert_rows
from podiumlake.changes.merge import INITIAL_MERGE_STATE, MergedSource
from podiumlake.operators.concurrency import map_concurrently, run_concurrently, run_dag
from podiumlake.plans.build import new_run_id, refresh_from_merged_source, store_tables
from podiumlake.plans.scopes import GOLD_SCOPES, RefreshedTable, Upstream
from podiumlake.sources.readers import read_feed, read_source
from podiumlake.sources.schemas import SOURCE_KEY
from podiumlake.sources.scratch import materialize, materialize_with_count
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.sources.table import Table
from podiumlake.warehouse.silver import ATHLETE_SOURCE_COLUMNS, PLACE_SOURCE_COLUMNS
from podiumlake.warehouse.spellings import (
    SMALL_TABLES,
    count_spellings,
    update_spellings,
)
from podiumlake.warehouse.standing import Corrections
from podiumlake.warehouse.tables import (
    MODELS,
    Tables,
    ancestors,
    find_stale_tables,
    get_parent_run_ids,
    get_warehouse_table,
    tables_in,
)

_ACCEPTED = "bronze_accepted"
_EVENT = "event_wikidata_id"

# Source columns, key first, of the silver tables whose input can be in any bucket of the accepted table.
_CROSS_BUCKET_SOURCE_COLUMNS = {
    "silver_atleta": ATHLETE_SOURCE_COLUMNS,
    "silver_lugar": PLACE_SOURCE_COLUMNS,
}

# Large tables whose new rows are reused to determine the refresh scope of downstream tables.
_DIFFED_TABLES = (_ACCEPTED, "silver_lugar", "dim_atleta", "dim_evento")


def applied_changes_table(store: Store) -> Table:
    """Return the control table that records each applied ``change_id`` and the ``run_id`` that applied it."""
    return store.table("control", "applied_changes")


class _IncrementalRefresh:
    """A single refresh that applies the deduplicated ``pending`` changes to a consistent set of stored tables."""

    def __init__(
        self, store: Store, pending: DataFrame, source_state: dict[str, int]
    ) -> None:
        self._store = store
        self._pending = pending
        self._corrections = Corrections(store)
        self._run_id = new_run_id()
        self._notes = {
            "run_id": self._run_id,
            "source": source_state,
            "corrections": self._corrections.versions,
        }

    def run(self) -> None:
        """Refresh all tables in dependency order."""
        spark = self._store.spark
        last_run_id = get_warehouse_table(self._store, _ACCEPTED).note("run_id")
        applied = self._pending.select("change_id", lit(self._run_id).alias("run_id"))
        applied_changes_table(self._store).append_missing(applied, "change_id")
        bronze = map_concurrently(spark, tables_in("bronze"), self._refresh_bronze)
        accepted = bronze[_ACCEPTED]
        spelling_counts, cross_bucket_rows = run_concurrently(
            spark,
            lambda: self._update_spellings(accepted, last_run_id),
            lambda: map_concurrently(
                spark,
                _CROSS_BUCKET_SOURCE_COLUMNS,
                lambda name: self._find_scattered(name, accepted),
            ),
        )

        def refresh_table(name: str, upstream: Upstream) -> RefreshedTable:
            if name in SMALL_TABLES:
                return self._rebuild(name, spelling_counts)
            if name in _CROSS_BUCKET_SOURCE_COLUMNS:
                return self._rebuild_keys(
                    name,
                    accepted.named(_CROSS_BUCKET_SOURCE_COLUMNS[name][0]),
                    cross_bucket_rows[name],
                )
            return self._refresh_from_parents(name, bronze | upstream)

        run_dag(
            spark,
            {
                name: ancestors(name) - bronze.keys()
                for name in tables_in("silver", "gold")
            },
            refresh_table,
        )

    def _refresh_bronze(self, name: str) -> RefreshedTable:
        return self._replace(
            name,
            self._pending.select(*SOURCE_KEY),
            self._build(name, get_upsert_rows(self._pending)),
        )

    def _update_spellings(
        self, accepted: RefreshedTable, last_run_id: str
    ) -> DataFrame:
        table = self._store.table("control", "spelling_counts")
        if table.exists() and table.note("run_id") == last_run_id:
            counts = update_spellings(table.read(), accepted.removed, accepted.added)
        else:
            counts = count_spellings(accepted.table.read())
        return table.replace(counts, run_id=self._run_id)

    @staticmethod
    def _find_scattered(name: str, accepted: RefreshedTable) -> DataFrame:
        """Return the accepted rows, across all buckets, for the athletes or birthplaces the changes reference."""
        columns = _CROSS_BUCKET_SOURCE_COLUMNS[name]
        return accepted.table.pick_keys(accepted.named(columns[0])).select(*columns)

    def _refresh_from_parents(self, name: str, upstream: Upstream) -> RefreshedTable:
        first_parent, *other_parents = (
            upstream[parent].table for parent in MODELS[name].parents
        )
        other_parents = [table.read() for table in other_parents]
        if MODELS[name].bucket_by is None:
            return self._rebuild(name, first_parent.read(), *other_parents)
        if name in GOLD_SCOPES:
            scope = materialize(GOLD_SCOPES[name](upstream).distinct())
        else:
            scope = self._pending.select(_EVENT)
        return self._rebuild_keys(
            name, scope, first_parent.pick_keys(scope), *other_parents
        )

    def _build(self, name: str, *parents: DataFrame) -> DataFrame:
        return self._corrections.build(name, MODELS[name].build, *parents)

    def _rebuild(self, name: str, *parents: DataFrame) -> RefreshedTable:
        table = get_warehouse_table(self._store, name)
        metadata = self._notes | {"built_from": get_parent_run_ids(self._store, name)}
        return RefreshedTable(
            table,
            removed=table.read(),
            added=table.replace(self._build(name, *parents), **metadata),
        )

    def _rebuild_keys(
        self, name: str, scope: DataFrame, *parents: DataFrame
    ) -> RefreshedTable:
        return self._replace(
            name, scope.toDF(MODELS[name].bucket_by), self._build(name, *parents)
        )

    def _replace(self, name: str, scope: DataFrame, df: DataFrame) -> RefreshedTable:
        table = get_warehouse_table(self._store, name)
        added = materialize(df, dense=True) if name in _DIFFED_TABLES else df
        removed = table.replace_keys(
            scope,
            added,
            built_from=get_parent_run_ids(self._store, name),
            **self._notes,
        )
        # Materialize the rows removed from the accepted table, since several steps reuse them.
        return RefreshedTable(
            table,
            materialize(removed, dense=True) if name == _ACCEPTED else removed,
            added,
            scope,
        )


def refresh_incrementally(
    source: DataFrame, changes: DataFrame, store: Store
) -> Tables:
    """Merge ``changes`` into the stored source and update the warehouse to match a full rebuild from it.

    ``source`` is the initial load, which is needed only if the store does not have it yet. Missing or stale tables,
    for example after an interrupted run, are first built from their stored parents, so no table ever
    regresses to older data. New exports or persisted corrections can affect any row and trigger a full rebuild.
    """
    merged = MergedSource(store)

    def rebuild_stale_tables() -> None:
        merged.seed(source)
        if stale_tables := find_stale_tables(store):
            store_tables(
                Tables.from_store(store, merged.first_load.read), store, stale_tables
            )

    run_concurrently(store.spark, rebuild_stale_tables, lambda: merged.merge(changes))
    source_state = merged.state()
    corrections = Corrections(store).versions
    bronze_states = [
        get_warehouse_table(store, name).note("source") or INITIAL_MERGE_STATE
        for name in tables_in("bronze")
    ]
    same_exports = all(
        state["exports"] == source_state["exports"] for state in bronze_states
    )
    if not (
        same_exports
        and all(
            get_warehouse_table(store, name).note("corrections") == corrections
            for name in MODELS
        )
    ):
        return refresh_from_merged_source(store)
    pending, count = materialize_with_count(
        merged.winners(after_merge=min(state["merge_no"] for state in bronze_states))
    )
    if count:
        _IncrementalRefresh(store, pending, source_state).run()
    return Tables.from_store(store)


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Apply the change feed incrementally to the stored star schema, and return the fact table.

    The fact table matches a full rebuild from the merged source exactly, including duplicates.
    Previously applied changes are skipped, so the job can be given the whole feed on every run.
    """
    source = read_source(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return refresh_incrementally(
        source, feed, store_or_scratch(spark, store, updated=True)
    )["fact_medalla"]
