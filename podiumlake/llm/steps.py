"""Materialization for steps that shuffle several times the corpus size but produce a small result."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from podiumlake.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialize_and_release(df: DataFrame, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch directory and have Spark clean up its shuffle files immediately.

    The files are not needed once the result is stored, but would otherwise pile up alongside the next step's until
    the next garbage collection. ``batch_bytes`` caps the Arrow batch size for memory-intensive Python tasks.
    The original session configuration is restored on exit.
    """
    conf = df.sparkSession.conf
    overrides = {_SHUFFLE_CLEANUP_CONF: "true"} | (
        {_BATCH_BYTES_CONF: batch_bytes} if batch_bytes else {}
    )
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.callback(conf.set, key, conf.get(key))
            conf.set(key, value)
        return materialize(df)
