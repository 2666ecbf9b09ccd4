"""Post-load corrections: manual discipline overrides and replay of quarantined rows."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from podiumlake.operators.concurrency import map_concurrently
from podiumlake.operators.joins import lookup, with_membership_flag
from podiumlake.operators.quarantine import passes_all_rules
from podiumlake.sources.readers import read_input
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse import bronze, silver
from podiumlake.warehouse.publish import publish
from podiumlake.warehouse.standing import (
    get_latest_fixes,
    persist_medal_repairs,
    normalized_medal,
)
from podiumlake.warehouse.tables import Tables, get_warehouse_table, tables_in


def apply_event_fixes(tables: Tables, fixes: DataFrame) -> DataFrame:
    """Return each event's source discipline and its final discipline after applying the latest fix."""
    # The stored event table may already include the fixes, so derive the source disciplines from the accepted rows.
    events = silver.events(tables["bronze_accepted"])
    source_disciplines = events.selectExpr(
        "wikidata_id_evento", "wikidata_id_disciplina as source_discipline"
    )
    corrected = lookup(
        source_disciplines.distinct(), get_latest_fixes(fixes), "wikidata_id_evento"
    ).select(
        *source_disciplines.columns,
        coalesce("fixed_discipline", "source_discipline").alias("final_discipline"),
        col("fixed_discipline").isNotNull().alias("overridden"),
    )
    known_disciplines = tables["silver_disciplina"].selectExpr(
        "wikidata_id_disciplina as final_discipline"
    )
    return with_membership_flag(
        corrected, known_disciplines, "final_discipline", "discipline_known"
    )


def event_discipline_overrides(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Apply the manual discipline overrides in ``event_fixes``, so corrections need no code change.

    Return one row per event and ``source_discipline``, with its ``final_discipline``, an ``overridden``
    flag, and ``discipline_known``, which is false when a fix references a nonexistent discipline.
    """
    return apply_event_fixes(
        Tables.open(spark, data_dir, store), read_input(spark, data_dir, "event_fixes")
    )


def replay_quarantine(store: Store) -> DataFrame:
    """Move quarantined rows whose medal is invalid only in case or surrounding spaces to the accepted table.

    The repair is persisted, so later builds also accept these rows. The accepted table's metadata records
    which quarantine version was replayed, so a replay that fails between the two writes can be retried
    without appending duplicates.
    """
    persist_medal_repairs(store)
    accepted = get_warehouse_table(store, "bronze_accepted")
    quarantine = get_warehouse_table(store, "bronze_rejected")
    replay_version = quarantine.version().number
    rejected = quarantine.read()
    repaired = rejected.withColumns(
        {"original_medal": col("medal"), "medal": normalized_medal()}
    )
    is_valid = passes_all_rules(bronze.validation_rules()).eqNullSafe(True)

    if accepted.note("replayed_quarantine") != replay_version:
        recovered = bronze.accepted(repaired).select(accepted.read().columns)
        accepted.append(
            recovered,
            **accepted.version().notes
            | {"run_id": uuid4().hex, "replayed_quarantine": replay_version},
        )
    remaining = (
        repaired.where(~is_valid)
        .withColumn("medal", col("original_medal"))
        .drop("original_medal")
    )
    quarantine.replace(remaining, **quarantine.version(replay_version).notes)

    return repaired.groupBy("rejection_reason").agg(
        count("*").alias("rejected_rows"),
        count_if(is_valid).alias("recovered_rows"),
        count_if(~is_valid).alias("remaining_rows"),
        F.max(when(is_valid, col("medal"))).alias("recovered_medal"),
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Replay rows with a repairable medal and report recovered and remaining counts per rejection reason.

    Bronze tables missing from the store are loaded from the source first. The next build propagates the
    recovered rows to the star schema.
    """
    store = store_or_scratch(spark, store)
    missing_tables = [
        name
        for name in tables_in("bronze")
        if not get_warehouse_table(store, name).exists()
    ]
    map_concurrently(
        spark, missing_tables, lambda name: publish(spark, data_dir, store, name)
    )
    return replay_quarantine(store)
