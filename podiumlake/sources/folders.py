"""Basic file operations for table storage, on any file system Spark can write to.

PySpark has no public file system API, so this is the only module that calls into the JVM directly.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on cluster storage, accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_single_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(self._path_class(self._path, pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small text file."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, never overwriting an existing one.

        If two writers race, one raises ``FileExistsError``. This holds on local disk and on file systems
        with an atomic, non-overwriting rename, such as HDFS; object stores may offer weaker guarantees.
        """
        temp_path = self._path_class(self._path, f"_draft-{uuid4().hex}")
        target_path = self._path_class(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.getScheme() == "file":
            # A local rename silently overwrites its target, but a hard link does not.
            os.link(
                *(
                    self._files.makeQualified(path).toUri().getPath()
                    for path in (temp_path, target_path)
                )
            )
            self._files.delete(temp_path, False)
        elif self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            error_class = (
                FileExistsError if self._files.exists(target_path) else OSError
            )
            raise error_class(f"{target_path.toString()} could not be created")
