"""History tables derived from the change feed: SCD Type 2 country history and daily standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lag, lead, struct

from podiumlake.changes.feed import (
    CHANGE_ORDER_COLUMNS,
    get_change_credits,
    is_delete,
    get_source_credits,
)
from podiumlake.functions.columns import named
from podiumlake.operators.dedupe import latest_per_key
from podiumlake.operators.dimensions import mentions
from podiumlake.operators.joins import lookup
from podiumlake.sources.readers import read_feed, read_source
from podiumlake.sources.schemas import SOURCE_KEY
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse.medals import standings_counts
from podiumlake.warehouse.silver import COUNTRY_COLUMNS

_COUNTRY, *_COUNTRY_ATTRIBUTES = COUNTRY_COLUMNS


def extract_country_states(feed: DataFrame) -> DataFrame:
    """Extract the country attributes from each upsert, with the change date as ``day``."""
    order_columns = {name: col(name) for name in CHANGE_ORDER_COLUMNS}
    return mentions(
        feed.where(~is_delete()),
        **COUNTRY_COLUMNS,
        day=col("changed_at").cast("date"),
        **order_columns,
    )


def build_country_versions(daily_states: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each country's name and codes from one state per country and day."""
    country_window = Window.partitionBy(_COUNTRY).orderBy("day")
    state = struct(*_COUNTRY_ATTRIBUTES)
    next_start = lead("day").over(country_window)
    return (
        daily_states.withColumn(
            "unchanged", state.eqNullSafe(lag(state).over(country_window))
        )
        .where("not unchanged")
        .select(
            _COUNTRY,
            *named(
                {
                    "valid_from": "day",
                    "valid_to": next_start,
                    "is_current": next_start.isNull(),
                }
            ),
            *_COUNTRY_ATTRIBUTES,
        )
    )


def update_country_history(changes: DataFrame, store: Store) -> DataFrame:
    """Merge changes into the stored country history and return it.

    The latest state per country and day is stored in a separate small table. Versions are rebuilt from
    that table, so late-arriving changes correct past versions and replays are idempotent.
    """
    snapshot_table = store.table("silver", "country_daily_states")
    states = extract_country_states(changes)
    if snapshot_table.exists():
        states = states.unionByName(snapshot_table.read())
    daily_states = snapshot_table.replace(
        latest_per_key(states, [_COUNTRY, "day"], CHANGE_ORDER_COLUMNS)
    )
    return store.table("silver", "country_history").replace(
        build_country_versions(daily_states)
    )


def country_snapshot_history(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Keep the history of each country's name and codes, so that old reports can be explained.

    This is an SCD Type 2 table. The last change of a day sets the country's state for that day, and a new
    version starts whenever the state changes. ``valid_from`` is inclusive and ``valid_to`` is exclusive.
    The current version has a null ``valid_to`` and ``is_current`` set to true.
    """
    return update_country_history(
        read_feed(spark, data_dir), store_or_scratch(spark, store)
    )


def _get_effective_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that were the latest for their key at load time, with their ``replaced_on`` date.

    Each window partition has at most one row per day, no matter how often the key changes.
    """
    key_window = Window.partitionBy(*SOURCE_KEY).orderBy("load_date")
    change_order = struct(*CHANGE_ORDER_COLUMNS)
    return (
        latest_per_key(changes, [*SOURCE_KEY, "load_date"], CHANGE_ORDER_COLUMNS)
        .withColumn(
            "takes_effect", change_order == F.max(change_order).over(key_window)
        )
        .where("takes_effect")
        .withColumn("replaced_on", lead("load_date").over(key_window))
    )


def _compute_credit_deltas(source: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute signed medal credits by effective ``load_date``. A null date marks the initial load."""
    changes = get_change_credits(feed)
    first_changes = changes.groupBy(*SOURCE_KEY).agg(
        F.min("load_date").alias("replaced_on")
    )
    initial_credits = lookup(get_source_credits(source), first_changes, SOURCE_KEY)
    credit = "load_date, weight"
    debit = "replaced_on, if(replaced_on is null, 0, -weight)"
    return (
        initial_credits.unionByName(
            _get_effective_changes(changes), allowMissingColumns=True
        )
        .selectExpr(
            "id_pais", "medal", f"stack(2, {credit}, {debit}) as (load_date, weight)"
        )
        .where("weight != 0")
    )


def compute_daily_standings(source: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute medal counts per country as of each daily load.

    Instead of merging the source once per day, each medal is credited when it takes effect and debited
    when it is replaced. The standings are running totals, so additional days need no extra pass over the source.
    """
    counts = standings_counts("medal", "weight")
    country_window = Window.partitionBy("id_pais").orderBy("since")
    periods = (
        _compute_credit_deltas(source, feed)
        .groupBy("id_pais", col("load_date").alias("since"))
        .agg(*named(counts))
        .withColumns({name: F.sum(name).over(country_window) for name in counts})
        .withColumns(
            {
                "until": lead("since").over(country_window),
                "days": feed.agg(collect_set("load_date")).scalar(),
            }
        )
        .where("total_medallas > 0")
    )
    in_period = "(since is null or day >= since) and (until is null or day < until)"
    return periods.selectExpr(
        f"explode(filter(days, day -> {in_period})) as load_date", "id_pais", *counts
    )


def daily_country_standings(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Backfill the country medal counts as each nightly run would have published them.

    The result has one row per ``load_date`` in the feed and country with a medal as of that load.
    Counts are point-in-time, so late-arriving changes do not affect earlier dates.
    The standings are written to ``gold/daily_standings``, partitioned by ``load_date``.
    """
    standings = compute_daily_standings(
        read_source(spark, data_dir), read_feed(spark, data_dir)
    )
    return (
        store_or_scratch(spark, store)
        .table("gold", "daily_standings")
        .replace(standings, partition_by="load_date")
    )
