"""A versioned Parquet table with atomic commits.

Spark's overwrite mode deletes a table before writing the new data, so an interrupted run would leave nothing
to read. Here every write goes to a new directory and is committed through a small version file that lists
the directories to read. If two runs commit the same version, the second fails. Nothing is ever deleted;
:meth:`Table.superseded_folders` lists what a retention policy may remove.

A table may be partitioned by a column or bucketed by a column's hash. Both use plain Parquet partitions,
and an update rewrites only the affected partitions.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from copy import copy
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from podiumlake.operators.in_place import split_matching
from podiumlake.operators.joins import Keys, matching, not_matching
from podiumlake.sources.folders import Folder
from podiumlake.sources.parquet import (
    OPEN_FILES,
    mark_as_scan,
    zstd_writer,
    write_partitions_in_place,
)
from podiumlake.sources.scratch import materialize

_BUCKET = "bucket"


class MissingTableError(LookupError):
    """Raised when a required table has never been written."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` is commit metadata that identifies the writer, so interrupted jobs can resume.

    If ``buckets`` is set, rows are partitioned by the hash of ``partition_by`` modulo ``buckets``, not by its value.
    """

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None
    buckets: int | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    def altered(self, **changes: Any) -> Version:
        """Return a copy with the given fields replaced."""
        return Version(**vars(self) | changes)

    def split(self, partitions: Iterable[Any]) -> tuple[Version, Version]:
        """Split this version into one with the given partitions and one with the rest."""
        partition_values = set(map(str, partitions))
        selected = [
            name
            for name in self.folders
            if _parse_partition_value(name) in partition_values
        ]
        remaining = [
            name
            for name in self.folders
            if _parse_partition_value(name) not in partition_values
        ]
        return self.altered(folders=selected), self.altered(folders=remaining)

    def partitions_changed_since(self, previous: Version) -> list[str]:
        """Return the partitions whose files differ from those of a previous version."""
        return sorted(
            set(map(_parse_partition_value, set(self.folders) ^ set(previous.folders)))
        )

    def bucket(self) -> Column:
        """Return an expression for a row's bucket number."""
        return pmod(xxhash64(self.partition_by), lit(self.buckets))


class Table:
    """A versioned table. Write methods accept ``notes``, metadata that is committed atomically with the rows.

    A ``bulky`` table avoids shuffling its rows when replacing keys or writing a small number of partitions.
    The trade-off is more files: one per task and partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_by: str | None = None,
        buckets: int = 1,
        bulky: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self._bulky = bulky
        self._layout = (
            {"partition_by": bucket_by, "buckets": buckets}
            if bucket_by and buckets > 1
            else {}
        )
        self._versions = Folder(spark, f"{path}/_versions")
        self._pinned: int | None = None

    def pinned(self) -> Table:
        """Return a handle pinned to the current version, for read-modify-write operations.

        Writing through it raises ``FileExistsError`` if another writer has committed in the meantime.
        """
        handle = copy(self)
        handle._pinned = self._latest_number()
        return handle

    def version(self, number: int | None = None) -> Version:
        """Return the given version, by default the current one. A table with no commits is at version 0."""
        number = self._latest_number() if number is None else number
        return (
            Version(**json.loads(self._versions.read_text(_version_file(number))))
            if number
            else Version()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest_number() > 0

    def note(self, name: str) -> Any:
        """Return the latest commit's metadata value for ``name``, or None."""
        return self.version().notes.get(name)

    def read(self, number: int | None = None) -> DataFrame:
        """Read a snapshot of the current or an earlier version, unaffected by later writes."""
        return self._scan(self._stored_version(number))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, pruning buckets if the keys include the bucket column."""
        pruned, _ = _split_by_keys(self._stored_version(), keys)
        return matching(self._scan(pruned), keys, keys.columns, nulls_match=True)

    def pick_keys(self, keys: DataFrame) -> DataFrame:
        """Like :meth:`read_keys`, but find the matching rows eagerly, shuffling at most their keys."""
        pruned, _ = _split_by_keys(self._stored_version(), keys)
        matched, _ = split_matching(
            self._scan(pruned), keys, keys.columns, nulls_match=True
        )
        return matched

    def read_partitions(self, partitions: Iterable[Any]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        pruned, _ = self._stored_version().split(partitions)
        return self._scan(pruned)

    def replace(
        self, df: DataFrame, partition_by: str | None = None, **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``df``, optionally partitioned by a date column, and return its contents."""
        empty = Version(
            self._latest_number(), df.schema.jsonValue(), partition_by=partition_by
        )
        return self._scan(self._extend(empty.altered(**self._layout), df, notes))

    def append(
        self, df: DataFrame, partition_by: str | None = None, **notes: Any
    ) -> None:
        """Append ``df`` to the table. The first write determines the partitioning."""
        table = self.pinned()
        if table.exists():
            table._extend(table.version(), df, notes)
        else:
            table.replace(df, partition_by, **notes)

    def append_missing(
        self, df: DataFrame, keys: Keys, partition_by: str | None = None
    ) -> None:
        """Append the rows whose keys are not in the table yet, exactly once even with concurrent writers.

        In a partitioned table, only the partitions present in ``df`` are checked for existing keys.
        """
        partitions = (
            _distinct_values(df, col(partition_by))
            if partition_by and self.exists()
            else None
        )
        while True:
            table, new_rows = self.pinned(), df
            if table.exists():
                existing = (
                    table.read()
                    if partitions is None
                    else table.read_partitions(partitions)
                )
                new_rows = not_matching(df, existing, keys)
            try:
                return table.append(new_rows, partition_by)
            except FileExistsError:
                continue

    def replace_partitions(
        self, df: DataFrame, partition_by: str, partitions: Iterable[Any], **notes: Any
    ) -> None:
        """Overwrite the given partitions with the matching rows of ``df``, leaving all others untouched."""
        table = self.pinned()
        partition_values = list(map(str, partitions))
        df = df.where(col(partition_by).isin(partition_values))
        if table.exists():
            table._extend(table.version().split(partition_values)[1], df, notes)
        else:
            table.replace(df, partition_by, **notes)

    def replace_keys(self, keys: DataFrame, df: DataFrame, **notes: Any) -> DataFrame:
        """Replace the rows matching ``keys`` with ``df``, which must have no other keys; return the removed rows."""
        affected, unaffected = _split_by_keys(self._stored_version(), keys)
        existing = self._scan(affected)
        if self._bulky:
            removed, rest = split_matching(
                existing, keys, keys.columns, nulls_match=True
            )
        else:
            removed, rest = (
                join(existing, keys, keys.columns, nulls_match=True)
                for join in (matching, not_matching)
            )
        self._extend(unaffected, rest.unionByName(df), notes)
        return removed

    def upsert(self, df: DataFrame, *keys: str, **notes: Any) -> None:
        """Upsert ``df`` by ``keys``, creating the table if it does not exist."""
        table = self.pinned()
        if table.exists():
            df = materialize(df)
            table.replace_keys(df.select(*keys), df, **notes)
        else:
            table.replace(df, **notes)

    def compact(self) -> Version:
        """Compact the table, or each partition, if it spans multiple writes. Rows and commit metadata are preserved."""
        current = self._stored_version()
        if current.partition_by:
            write_counts = Counter(map(_parse_partition_value, current.folders))
            fragmented, rest = current.split(
                partition for partition, count in write_counts.items() if count > 1
            )
        else:
            fragmented = current
            rest = current.altered(folders=[])
        return (
            self._extend(rest, self._scan(fragmented), current.notes)
            if len(fragmented.folders) > 1
            else current
        )

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the current version, including those of uncommitted writes."""
        referenced = set(self.version().folders)
        partitioned_writes = {
            name.partition("/")[0] for name in referenced
        } - referenced
        names = [
            name
            for name in Folder(self.spark, self.path).names()
            if name not in partitioned_writes
        ]
        names += [
            folder
            for name in partitioned_writes
            for folder in self._partition_folders(name)
        ]
        return sorted(f"{self.path}/{name}" for name in names if name not in referenced)

    def _latest_number(self) -> int:
        if self._pinned is not None:
            return self._pinned
        name = self._versions.last_name("*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _stored_version(self, number: int | None = None) -> Version:
        version = self.version(number)
        if not version.number:
            raise MissingTableError(f"no table is stored at {self.path}")
        return version

    def _partition_folders(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in Folder(self.spark, f"{self.path}/{write_folder}").names()
        ]

    def _write(self, df: DataFrame, version: Version) -> list[str]:
        """Write ``df`` to a new, uncommitted location and return its data directories."""
        folder = f"write=v{version.number}-{uuid4().hex[:12]}"
        column = version.partition_by
        if column is None:
            zstd_writer(df).parquet(f"{self.path}/{folder}")
            return [folder]
        if version.buckets:
            df = df.withColumn(_BUCKET, version.bucket())
            column = _BUCKET
        if self._bulky and (version.buckets or 0) < OPEN_FILES:
            write_partitions_in_place(df, column, f"{self.path}/{folder}")
        else:
            # Rebalance to limit the files per partition while still spreading large partitions across tasks.
            zstd_writer(df.hint("rebalance", column)).partitionBy(column).parquet(
                f"{self.path}/{folder}"
            )
        return self._partition_folders(folder)

    def _extend(
        self, base_version: Version, df: DataFrame, notes: dict[str, Any]
    ) -> Version:
        next_version = base_version.altered(number=base_version.number + 1, notes=notes)
        return self._commit(
            next_version.altered(
                folders=base_version.folders + self._write(df, next_version)
            )
        )

    def _commit(self, version: Version) -> Version:
        self._versions.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        return version

    def _scan(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema)
        paths = [f"{self.path}/{name}" for name in version.folders]
        if version.partition_by and not version.buckets:
            return mark_as_scan(
                reader.option("basePath", self.path)
                .parquet(*paths)
                .selectExpr(*schema.names)
            )
        return mark_as_scan(reader.parquet(*paths))


def _distinct_values(df: DataFrame, partition_col: Column) -> list[Any]:
    return df.agg(collect_set(partition_col)).first()[0]


def _split_by_keys(version: Version, keys: DataFrame) -> tuple[Version, Version]:
    """Split a version into one with the files that may contain ``keys`` and one with the rest."""
    if version.buckets and version.partition_by in keys.columns:
        return version.split(_distinct_values(keys, version.bucket()))
    return version, version.altered(folders=[])


def _version_file(number: int) -> str:
    return f"{number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
