"""Build and persist the warehouse, in full or in part."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, when

from podiumlake.changes.merge import MergedSource
from podiumlake.operators.concurrency import run_dag
from podiumlake.operators.frames import literal_dataframe, union_all
from podiumlake.sources.readers import read_source
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.sources.table import MissingTableError
from podiumlake.warehouse.standing import Corrections
from podiumlake.warehouse.tables import (
    MODELS,
    SOURCE,
    Tables,
    ancestors,
    get_parent_run_ids,
    get_warehouse_table,
    tables_in,
    with_descendants,
)

logger = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a run id and log it, since it is needed to resume the run."""
    run_id = uuid4().hex
    logger.info("starting run %s", run_id)
    return run_id


def store_tables(
    tables: Tables, store: Store, names: Iterable[str], run_id: str | None = None
) -> Tables:
    """Write the named tables and return ``tables`` updated with their stored versions.

    Each table starts as soon as the selected tables upstream of it are written, and is built from those files.
    The ``run_id`` is stored with the table as a completion marker, so retrying an interrupted run
    with the same id builds only the remaining tables.
    """
    selected, run_id = set(names), run_id or new_run_id()

    def write_table(name: str, upstream: dict[str, DataFrame]) -> DataFrame:
        table = get_warehouse_table(store, name)
        if table.note("run_id") == run_id and table.note(
            "built_from"
        ) == get_parent_run_ids(store, name):
            logger.info("%s is already finished", name)
            return table.read()
        stored_df = tables.replacing(upstream, without=[name]).write(
            name, store, run_id
        )
        logger.info("stored %s", name)
        return stored_df

    dependencies = {
        name: ancestors(name) & selected for name in MODELS if name in selected
    }
    return tables.replacing(run_dag(store.spark, dependencies, write_table))


def ensure_stored(
    spark: SparkSession, data_dir: str, store: Store, names: Iterable[str] = MODELS
) -> Tables:
    """Return the warehouse with the named tables read from the store, first building any that are missing."""
    tables = Tables.open(spark, data_dir, store)
    missing = [name for name in names if not tables.is_given(name)]
    return store_tables(tables, store, missing) if missing else tables


def full_refresh(source: DataFrame, store: Store, run_id: str | None = None) -> Tables:
    """Rebuild all sixteen tables of the store's target from ``source``, applying the persisted corrections."""
    return store_tables(Tables.from_source(source, store), store, MODELS, run_id)


def refresh_from_merged_source(store: Store) -> Tables:
    """Rebuild all sixteen tables from the store's merged source.

    The run id is derived from the input versions, so a rerun skips tables that are already up to date.
    """
    input_versions = MergedSource(store).state() | Corrections(store).versions
    run_id = "/".join(f"{name}={version}" for name, version in input_versions.items())
    return store_tables(
        Tables.from_merged_source(store), store, MODELS, f"{store.target}/{run_id}"
    )


def resolve_selection(selection: str) -> list[str]:
    """Resolve a layer or table name to the selected tables and everything downstream of them."""
    selected = [selection] if selection in MODELS else tables_in(selection)
    if not selected:
        raise ValueError(f"{selection!r} is neither a layer nor a warehouse table")
    return with_descendants(selected)


def rebuild(
    store: Store,
    selection: str,
    source: DataFrame | None = None,
    run_id: str | None = None,
) -> list[str]:
    """Rebuild a layer or table and everything downstream, and return the names of the rebuilt tables.

    All other tables are read from the store. Nothing is written if a required table is missing.
    Bronze is built from the store's merged source if its last build was; otherwise it requires the raw ``source``.
    """
    names = resolve_selection(selection)
    required = {parent for name in names for parent in MODELS[name].parents}.difference(
        names
    )
    tables = Tables.from_store(store, source)
    if missing := sorted(name for name in required if not tables.is_given(name)):
        raise MissingTableError(f"rebuilding {selection} needs {', '.join(missing)}")
    store_tables(tables, store, names, run_id)
    return names


def count_rows(dataframes: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count)`` for each DataFrame, including empty ones, counted in a single job."""
    rows = union_all(
        df.selectExpr(f"'{name}' as table_name", "1 as counts")
        for name, df in dataframes.items()
    )
    zeros = literal_dataframe(
        rows.sparkSession,
        [(name, 0) for name in dataframes],
        "table_name string, counts int",
    )
    return (
        rows.union(zeros).groupBy("table_name").agg(F.sum("counts").alias("row_count"))
    )


def row_counts(tables: Tables, names: Sequence[str] = tuple(MODELS)) -> DataFrame:
    """Return ``(layer, table_name, row_count)`` for the named warehouse tables."""
    layers = map_from_arrays(
        lit(list(names)), lit([MODELS[name].layer for name in names])
    )
    return count_rows({name: tables[name] for name in names}).select(
        layers[col("table_name")].alias("layer"), "*"
    )


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild bronze, silver and gold from the raw source and report each table's row count.

    The store determines the target, ``dev`` or ``pro``. Each table is replaced atomically, so readers never see
    a partial write, and rerunning after an interruption completes the warehouse. The result has one
    ``(layer, table_name, row_count)`` row per table, counted from the files just written.
    """
    return row_counts(
        full_refresh(
            read_source(spark, data_dir), store_or_scratch(spark, store), run_id
        )
    )


def warehouse_rebuild_selected(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    selections: Sequence[str] = ("silver", "gold", "silver_lugar"),
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild parts of the warehouse sequentially, for example after a model change.

    Each selection names a layer or a table. Tables missing from the store are built first. The result
    shows, per selection and table, whether the table was ``rebuilt`` or ``kept`` and its resulting row count.
    """
    store = store_or_scratch(spark, store)
    run_id = run_id or new_run_id()
    source = ensure_stored(spark, data_dir, store)[SOURCE]
    reports = []
    for selection in selections:
        rebuilt = rebuild(store, selection, source, f"{run_id}/{selection}")
        outcome = (
            when(col("table_name").isin(rebuilt), "rebuilt")
            .otherwise("kept")
            .alias("outcome")
        )
        counts = row_counts(Tables.from_store(store))
        reports.append(
            counts.select(
                lit(selection).alias("selection"), "table_name", outcome, "row_count"
            )
        )
    return union_all(reports)
