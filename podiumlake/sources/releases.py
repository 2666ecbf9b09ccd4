"""Atomic multi-table releases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from podiumlake.operators.concurrency import map_concurrently
from podiumlake.operators.frames import literal_dataframe
from podiumlake.sources.store import Store
from podiumlake.sources.table import MissingTableError

_RELEASE = "release"


def write_release(
    store: Store, layer: str, dataframes: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Replace a layer's tables and return the stored versions.

    The layer's ``release`` table is a manifest of the other tables' versions. It is written last, so
    :func:`read_release` never returns data from an in-progress or aborted run.
    """

    def write_table(name: str) -> int:
        table = store.table(layer, name).pinned()
        table.replace(dataframes[name])
        return table.version().number + 1

    versions = map_concurrently(store.spark, dataframes, write_table)
    manifest_df = literal_dataframe(
        store.spark, versions.items(), "table_name string, version int"
    )
    store.table(layer, _RELEASE).replace(manifest_df, versions=versions)
    return read_release(store, layer)


def read_release(store: Store, layer: str) -> dict[str, DataFrame]:
    """Read the tables from the latest completed :func:`write_release` run."""
    versions = store.table(layer, _RELEASE).note("versions")
    if versions is None:
        raise MissingTableError(
            f"nothing has been released in {store.namespace(layer)}"
        )
    return {
        name: store.table(layer, name).read(version)
        for name, version in versions.items()
    }
