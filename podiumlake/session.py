"""A Spark session with the settings the jobs are tuned for.

These settings do not affect results, and jobs never modify a session passed to them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution uses runtime statistics to choose broadcast joins and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports only the mean size of shuffle blocks, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Jobs share most of their stages; compile each once, regardless of its position in a plan.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Every sort and aggregation allocates a memory page up front. 64 MB pages stall small tasks with GC pauses.
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("podiumlake").config(
        map=RECOMMENDED_SETTINGS
    )
    if master is not None:
        builder = builder.master(master).config(
            map=SINGLE_MACHINE_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
