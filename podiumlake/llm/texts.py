"""Column expressions shared by the operators for reading, identifying and wrapping documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    md5,
    struct,
    transform,
    unhex,
)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def text_key() -> Column:
    """Return a 128-bit content hash of ``text``, independent of the document id."""
    return unhex(md5(text_bytes())).alias("text_key")


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def wrap_in_struct(documents: DataFrame, *keys: Column) -> DataFrame:
    """Select ``keys`` and nest all input columns in a ``row`` struct to avoid collisions with internal column names."""
    return documents.select(*keys, struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In an array function Spark would evaluate it per element."""
    return transform(array(value), body)[0]
