"""Change feed semantics: deduplication, last-write-wins resolution and applying changes to the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from podiumlake.functions.cleaning import key_or_unknown
from podiumlake.operators.dedupe import latest_per_key
from podiumlake.operators.in_place import split_matching
from podiumlake.operators.quarantine import passes_all_rules
from podiumlake.sources.schemas import SOURCE_COLUMNS, SOURCE_KEY
from podiumlake.warehouse.bronze import validation_rules
from podiumlake.warehouse.silver import has_medal_key

# Changes are applied in this order, regardless of arrival order.
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")

# Columns needed to pick the latest change per key.
DEDUP_COLUMNS = (*SOURCE_KEY, *CHANGE_ORDER_COLUMNS)


def is_delete() -> Column:
    """Return true for deletes. Every other change is an upsert that contains a full row."""
    return col("change_type").eqNullSafe("delete")


def is_valid_upsert() -> Column:
    """Return true for upserts that pass the bronze validation rules."""
    return ~is_delete() & passes_all_rules(validation_rules())


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id``. Rows with the same id are identical, so any one can be kept."""
    return latest_per_key(changes, "change_id", ["change_id"])


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per athlete and event, excluding changes that are missing either key."""
    return latest_per_key(
        changes.where(has_medal_key()), SOURCE_KEY, CHANGE_ORDER_COLUMNS
    )


def get_latest_unapplied_changes(
    changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Return the latest change per key, unless the same change or a newer one has already been applied."""
    candidates = applied_changes.withColumn("_earlier", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    latest = latest_per_key(
        candidates.where(has_medal_key()),
        SOURCE_KEY,
        [*CHANGE_ORDER_COLUMNS, "_earlier"],
    )
    return latest.where("_earlier is null").drop("_earlier")


def get_upsert_rows(changes: DataFrame, *carried: str) -> DataFrame:
    """Return the upserts with the source columns, followed by any ``carried`` columns."""
    return changes.where(~is_delete()).selectExpr(*SOURCE_COLUMNS, *carried)


def apply_winners(source: DataFrame, winners: DataFrame, *carried: str) -> DataFrame:
    """Apply each change in ``winners`` to the source, replacing or deleting all rows with its key.

    ``carried`` columns come from the change and are null for unchanged rows. The rows to replace are looked up
    eagerly, using only the key columns.
    """
    _, unchanged = split_matching(source, winners, SOURCE_KEY)
    return unchanged.selectExpr(*SOURCE_COLUMNS).unionByName(
        get_upsert_rows(winners, *carried), allowMissingColumns=True
    )


def get_source_credits(source: DataFrame) -> DataFrame:
    """Return the key, ``id_pais``, ``medal`` and a ``weight`` of 1 for each valid source row with a key."""
    valid_rows = source.where(passes_all_rules(validation_rules()) & has_medal_key())
    return valid_rows.select(*_credit_columns(lit(1)))


def get_change_credits(feed: DataFrame) -> DataFrame:
    """Return a medal credit for each change with a key. Deletes and invalid upserts have a ``weight`` of 0."""
    weight = when(is_valid_upsert(), 1).otherwise(0)
    return feed.where(has_medal_key()).select(
        *_credit_columns(weight), *CHANGE_ORDER_COLUMNS, "load_date"
    )


def _credit_columns(weight: Column) -> list[Column | str]:
    return [
        *SOURCE_KEY,
        key_or_unknown("country_medal_wikidata_id").alias("id_pais"),
        "medal",
        weight.alias("weight"),
    ]
