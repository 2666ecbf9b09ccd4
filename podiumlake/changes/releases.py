"""Diff the published fact table against the one that the pending changes would produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from podiumlake.changes.feed import DEDUP_COLUMNS, apply_winners, winning_changes
from podiumlake.operators.diff import diff_by_key
from podiumlake.operators.in_place import split_in_place
from podiumlake.sources.readers import read_feed
from podiumlake.sources.scratch import materialize
from podiumlake.sources.store import Store
from podiumlake.warehouse import silver
from podiumlake.warehouse.gold import medal_id, drop_derived_ids
from podiumlake.warehouse.tables import SOURCE, Tables


def compare_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the medals that were added, removed or changed between two releases of the fact table."""
    diff_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return diff_by_key(
        drop_derived_ids(old), drop_derived_ids(new), medal_id().alias("id_medalla")
    ).select(
        "id_medalla",
        diff_type.alias("difference"),
        "old_rows",
        "new_rows",
        "rows_only_old",
        "rows_only_new",
    )


def fact_release_diff(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List the medals whose fact rows the change feed would alter, before the new release is promoted.

    Each affected ``id_medalla`` is marked ``added``, ``removed`` or ``changed``, with its total and unmatched
    row counts in each release. Indirect changes are included, such as a corrected birth date that affects
    all of an athlete's medals. The published fact table is read from ``store`` if it exists there.
    """
    published = Tables.open(spark, data_dir, store)
    latest_changes, _ = split_in_place(
        read_feed(spark, data_dir), DEDUP_COLUMNS, winning_changes
    )
    next_release = Tables.from_source(
        apply_winners(published[SOURCE], latest_changes), store
    )
    # Every silver table reads the merged rows, so prune unused columns and materialize the result once.
    accepted = materialize(
        next_release["bronze_accepted"].selectExpr(*silver.MODELLED_COLUMNS), dense=True
    )
    return compare_facts(
        published["fact_medalla"],
        next_release.replacing({"bronze_accepted": accepted})["fact_medalla"],
    )
