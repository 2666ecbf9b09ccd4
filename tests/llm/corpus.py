"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "ßo", "ñi", "pa", "do", "wen")

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "text_key",
    "node",
    "score",
    "gone",
    "identity",
    "holder",
    "variant",
    "leaf",
    "positive",
    "a.b",
)

# Edge cases every operator must handle: null text, blank text, a null ID, a duplicate row, and one ID with two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (
        None,
        "a text that has lost its id but is long enough to be looked at by every operator",
    ),
    (
        9004,
        "the very same row comes twice, and is long enough to be looked at by every operator",
    ),
    (
        9004,
        "the very same row comes twice, and is long enough to be looked at by every operator",
    ),
    (
        9004,
        "another text under that id, which is also long enough to be looked at by every operator",
    ),
    (-9005, "漢字だけの行\r\n😀 \x00 İstanbul"),
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of two to four syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(words(rng, count))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with the operators' internal names."""
    return table(spark, rows, "doc_id long, text string").withColumns(
        {name: lit(name) for name in COLLIDING_COLUMNS}
    )


def with_colliding_columns(rows: Iterable[Sequence]) -> list[tuple]:
    """Append the colliding column values to each row to match the output of :func:`make_documents`."""
    return [(*row, *COLLIDING_COLUMNS) for row in rows]
