"""Merge loaded CSV exports into the source and build the warehouse from the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, sha2, to_json, unhex

from podiumlake.changes.merge import MergedSource
from podiumlake.operators.concurrency import run_concurrently
from podiumlake.operators.dedupe import latest_per_key
from podiumlake.operators.frames import union_all
from podiumlake.operators.in_place import (
    lookup_in_place,
    split_in_place,
    split_matching,
)
from podiumlake.operators.joins import lookup
from podiumlake.plans.build import refresh_from_merged_source
from podiumlake.sources.readers import read_input, read_source
from podiumlake.sources.schemas import SOURCE_COLUMNS, SOURCE_KEY
from podiumlake.sources.scratch import materialize
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.staging.exports import load_exports
from podiumlake.warehouse.silver import has_medal_key

_PRECEDENCE = ("priority", "file_name", "line_no")


def _deduplicate_by_source_key(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.where(has_medal_key()), SOURCE_KEY, _PRECEDENCE)


def upsert_export_rows(source: DataFrame, exports: Sequence[DataFrame]) -> DataFrame:
    """Upsert the latest export row per key, replacing all source rows with that key, and add each row's ``outcome``.

    Later ``exports`` take precedence; ties are broken by the greater file name, then the greater line number.
    """
    rows = union_all(
        export.withColumn("priority", lit(priority))
        for priority, export in enumerate(exports)
    )
    latest, _ = split_in_place(
        rows, [*SOURCE_KEY, *_PRECEDENCE], _deduplicate_by_source_key
    )
    matched, unmatched = split_matching(source, latest, SOURCE_KEY)
    # Shuffle only a hash of each matched row to detect whether the export row changes it.
    row_hash = unhex(sha2(to_json(array(*SOURCE_COLUMNS)), 256))
    old = matched.select(*SOURCE_KEY, row_hash.alias("old"))
    new = latest.select(*SOURCE_KEY, row_hash.alias("new"))
    hashes_by_key = lookup(old, new, SOURCE_KEY, "inner").groupBy(*SOURCE_KEY)
    outcomes = hashes_by_key.agg(
        expr("if(bool_or(old = new), 'repeated', 'corrected') as outcome")
    )
    classified = lookup_in_place(
        latest, outcomes, SOURCE_KEY, "outcome", ["repeated", "corrected"]
    )
    parts = [
        classified.fillna("added", ["outcome"]),
        rows.where(~has_medal_key()).withColumn("outcome", lit("keyless")),
        unmatched.withColumn("outcome", lit("kept")),
    ]
    return union_all(parts, fill_missing=True).selectExpr(
        *SOURCE_COLUMNS, "file_name", "line_no", "outcome"
    )


def merge_exports(
    source: DataFrame, export_lines: DataFrame, reexport_lines: DataFrame, store: Store
) -> DataFrame:
    """Load new export and re-export files, then persist and return the source merged with all loaded files.

    The merge always starts from the initial load and every file loaded so far, so neither load order nor
    an interruption affects the result. Changes from the feed, whether earlier or later, are applied on top.
    """
    merged = MergedSource(store)
    _, *exports = run_concurrently(
        store.spark,
        lambda: merged.seed(source),
        lambda: load_exports(export_lines, store),
        lambda: load_exports(reexport_lines, store, kind="reexport"),
    )
    return merged.with_exports.replace(
        upsert_export_rows(merged.first_load.read(), exports)
    )


def _with_fact_row_counts(rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Add ``fact_rows``: usually 1, or 2 with an alternate spelling. Only rows with other counts are shuffled."""
    counts = materialize(
        fact.groupBy("id_atleta", "id_evento").count().toDF(*SOURCE_KEY, "fact_rows"),
        dense=True,
    )
    fast_path = lookup_in_place(rows, counts, SOURCE_KEY, "fact_rows", [1, 2])
    fallback = lookup(
        fast_path.where("fact_rows is null").drop("fact_rows"),
        counts.where("fact_rows > 2"),
        SOURCE_KEY,
    )
    return (
        fast_path.where("fact_rows is not null")
        .union(fallback)
        .fillna(0, ["fact_rows"])
    )


def stage_csv_merge(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Merge the staged exports and re-exports into the source, rebuild the warehouse, and return the merged rows.

    Each export row includes its ``file_name`` and ``line_no``. Its ``outcome`` is ``added`` if its key is new,
    ``repeated`` if it equals a row it replaced, ``corrected`` if it differs, or ``keyless`` if the athlete or event
    is missing. Unmatched source rows are ``kept``. ``fact_rows`` counts the fact rows with the row's key.
    """
    store = store_or_scratch(spark, store)
    staged = (
        read_input(spark, data_dir, name) for name in ("stage_lines", "stage_reexports")
    )
    merged_rows = merge_exports(read_source(spark, data_dir), *staged, store)
    return _with_fact_row_counts(
        merged_rows, refresh_from_merged_source(store)["fact_medalla"]
    )
