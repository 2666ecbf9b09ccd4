"""Build the warehouse with corrections that persist across later nightly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podiumlake.plans.build import ensure_stored
from podiumlake.plans.nightly import NightlyInputs, run_nightly
from podiumlake.sources.readers import read_input
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse.standing import persist_event_fixes, persist_medal_repairs


def warehouse_build_corrected(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Persist medal repairs and manual discipline overrides, run the nightly job, and return the fact table.

    Every later build of the store accepts rows whose medal is invalid only in case or whitespace, and assigns
    each event the discipline from its latest fix. If that discipline does not exist, the event's medals stay in the
    fact table without a discipline or sport. See :mod:`podiumlake.warehouse.standing`, which also covers athlete links.
    """
    store = store_or_scratch(spark, store)
    ensure_stored(spark, data_dir, store)
    persist_medal_repairs(store)
    persist_event_fixes(read_input(spark, data_dir, "event_fixes"), store)
    return run_nightly(NightlyInputs.read(spark, data_dir), store)["fact_medalla"]
