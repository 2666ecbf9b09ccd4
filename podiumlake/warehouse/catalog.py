"""Expose stored warehouse tables as SQL views."""

from __future__ import annotations

from podiumlake.functions.columns import quote_identifiers
from podiumlake.sources.store import Store
from podiumlake.sources.table import Table
from podiumlake.warehouse.tables import MODELS, get_warehouse_table, visible_versions


def register_views(store: Store) -> list[str]:
    """Register a temporary view for each stored warehouse table and return the view names.

    Each view is pinned to the table version at registration; register again to pick up a later build.
    """
    versions = visible_versions(store)
    for name, version in versions.items():
        get_warehouse_table(store, name).read(version).createOrReplaceTempView(name)
    return list(versions)


def _build_view_query(table: Table, version: int) -> str:
    columns = table.read(version).dtypes
    folders = table.version(version).folders
    if not folders:
        return f"select {', '.join(f'cast(null as {dtype}) as {quote_identifiers(name)}' for name, dtype in columns)} where false"
    path_glob = quote_identifiers(f"{table.path}/{{{','.join(folders)}}}")
    return f"select {quote_identifiers(*dict(columns))} from parquet.{path_glob}"


def publish_catalog(store: Store) -> list[str]:
    """Create a permanent view ``<layer>_<target>.<table>`` for each stored warehouse table; return the view names.

    The views let reporting tools and other Spark applications query the warehouse without this library.
    Each view is replaced atomically and reads the Parquet files directly.
    """
    views = []
    for name, version in visible_versions(store).items():
        database = store.namespace(MODELS[name].layer)
        store.spark.sql(f"create database if not exists {database}")
        store.spark.sql(
            f"create or replace view {database}.{name} as {_build_view_query(get_warehouse_table(store, name), version)}"
        )
        views.append(f"{database}.{name}")
    return views
