"""Helpers for running NumPy code in Spark tasks over bounded-size Arrow batches of a partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from podiumlake.llm.arrays import find_run_offsets

Batches = Iterator[pa.RecordBatch]

# Sized so that a slice's per-character arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Per-row overhead added to the text length, so that slices of empty strings are also bounded.
_ROW_BYTES = 64


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence[Any]]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch as one list or array per column of ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if len(columns[0]):
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about ``size`` bytes in ``column``. Larger values are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        for start, stop in pairwise(find_run_offsets(cumulative_bytes // size)):
            yield batch.slice(start, stop - start)


def decoded(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values to strings, replacing invalid byte sequences with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by an integer ``key`` so that no group spans multiple batches.

    Groups are buffered in memory, so the caller must ensure their size is bounded.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def iter_groups(batches: Batches, key: str) -> Batches:
    """Yield one batch per group. Input requirements are the same as for :func:`align_batches_to_groups`."""
    for batch in align_batches_to_groups(batches, key):
        for start, stop in pairwise(find_run_offsets(batch[key].to_numpy())):
            yield batch.slice(start, stop - start)


def repartition_and_sort(
    df: DataFrame, key: str, *secondary_sort_cols: str
) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, as required by :func:`align_batches_to_groups`."""
    return df.repartition(key).sortWithinPartitions(key, *secondary_sort_cols)
