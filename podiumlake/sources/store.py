"""Table locations for a deployment target, with one namespace per layer to isolate ``dev`` from ``pro``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from podiumlake.sources.folders import Folder
from podiumlake.sources.scratch import scratch_folder
from podiumlake.sources.table import Table

TARGETS = ("dev", "pro")
DEFAULT_BUCKETS = 8


@dataclass(frozen=True)
class Store:
    """The tables of one target, stored at ``<root>/<layer>_<target>/<table>``.

    Tables that are updated by key are hash-partitioned into ``buckets``, and an update reads and rewrites only the
    affected buckets. Aim for a few hundred megabytes per bucket, or use 1 if the store only gets full refreshes.
    Using fewer than 16 buckets avoids one shuffle for each large warehouse table.
    """

    spark: SparkSession
    root: str
    target: str = "dev"
    buckets: int = DEFAULT_BUCKETS

    def __post_init__(self) -> None:
        if self.target not in TARGETS:
            raise ValueError(
                f"unknown target {self.target!r}; choose one of {', '.join(TARGETS)}"
            )

    def namespace(self, layer: str) -> str:
        """Return the layer's namespace for this target."""
        return f"{layer}_{self.target}"

    def path(self, layer: str, name: str) -> str:
        """Return the directory of a table or other job artifact in a layer."""
        return f"{self.root}/{self.namespace(layer)}/{name}"

    def table(
        self, layer: str, name: str, bucket_by: str | None = None, bulky: bool = False
    ) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.spark, self.path(layer, name), bucket_by, self.buckets, bulky)

    def stored_tables(self) -> list[Table]:
        """List all existing tables for this target."""
        namespaces = [
            name
            for name in Folder(self.spark, self.root).names()
            if name.endswith(f"_{self.target}")
        ]
        tables = [
            Table(self.spark, f"{self.root}/{namespace}/{name}")
            for namespace in namespaces
            for name in Folder(self.spark, f"{self.root}/{namespace}").names()
        ]
        return [table for table in tables if table.exists()]


def store_or_scratch(
    spark: SparkSession, store: Store | None, updated: bool = False
) -> Store:
    """Return ``store`` if given, otherwise an empty ``dev`` store in the shared scratch directory.

    Scratch tables are not reused across runs, so they are bucketed only if they are ``updated`` within the run.
    """
    return store or Store(
        spark, scratch_folder(spark, "store"), buckets=DEFAULT_BUCKETS if updated else 1
    )
