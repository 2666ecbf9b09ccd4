"""Promote the whole warehouse from ``dev`` to ``pro``, unless its data-quality checks would regress."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from podiumlake.changes.merge import feed_merge_source
from podiumlake.operators.concurrency import map_concurrently, run_concurrently
from podiumlake.operators.frames import union_all
from podiumlake.operators.in_place import distinct_in_place
from podiumlake.plans.build import (
    ensure_stored,
    full_refresh,
    refresh_from_merged_source,
    row_counts,
)
from podiumlake.quality.checks import WARN
from podiumlake.quality.evaluation import CHECK_KEY, run_checks
from podiumlake.quality.suite import checks_on
from podiumlake.sources.readers import read_source
from podiumlake.sources.scratch import materialize_with_metrics
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.sources.table import MissingTableError
from podiumlake.warehouse.tables import (
    MODELS,
    Tables,
    promotion_record,
    get_warehouse_table,
    visible_versions,
)

_ERROR_CHECKS = [check for check in checks_on(MODELS) if check.severity != WARN]


@dataclass(frozen=True)
class PromotionResult:
    """The decision, and each error-level check with its failures in both targets and whether it is ``blocking``."""

    promoted: bool
    checks: DataFrame


def _compare_check_failures(dev: Tables, pro: Tables) -> DataFrame:
    def count_failures(tables: Tables, alias: str) -> DataFrame:
        return run_checks(tables, _ERROR_CHECKS).select(
            *CHECK_KEY, col("failures").alias(alias)
        )

    failures = count_failures(dev, "dev_failures").withColumn("pro_failures", lit(0))
    if all(map(pro.is_given, MODELS)):
        failures = union_all(
            [failures, count_failures(pro, "pro_failures")], fill_missing=True
        )
    totals = failures.groupBy(*CHECK_KEY).agg(
        *(F.sum(name).alias(name) for name in ("dev_failures", "pro_failures"))
    )
    return totals.withColumn("blocking", col("dev_failures") > col("pro_failures"))


def _record_promotion_decision(dev: Store, pro: Store) -> None:
    dev_versions = visible_versions(dev)
    pro_versions = visible_versions(pro)
    if missing := MODELS.keys() - dev_versions.keys():
        raise MissingTableError(f"dev lacks {', '.join(sorted(missing))}")
    comparison = _compare_check_failures(
        Tables.at_versions(dev, dev_versions), Tables.at_versions(pro, pro_versions)
    )
    checks, metrics = materialize_with_metrics(
        comparison, blocking=count_if("blocking")
    )
    pending_promotion = (
        {} if metrics["blocking"] else {"tested": dev_versions, "held": pro_versions}
    )
    promotion_record(pro).replace(
        checks, promoted=not metrics["blocking"], **pending_promotion
    )


def _copy_table_version(name: str, version: int, dev: Store, pro: Store) -> None:
    dev_table = get_warehouse_table(dev, name)
    pro_table = get_warehouse_table(pro, name)
    if pro_table.note("dev_version") != version:
        # Copy only the lineage: dev's metadata about its own source and corrections does not apply to pro.
        lineage = {
            key: dev_table.version(version).notes.get(key)
            for key in ("run_id", "built_from")
        }
        pro_table.replace(dev_table.read(version), dev_version=version, **lineage)


def promote(store: Store) -> PromotionResult:
    """Replace the sixteen ``pro`` tables with those of ``dev``, unless an error-level check has more failures there.

    An empty ``pro`` has no failures. The decision and the tested versions are stored in its ``control/promotion``
    table. Those versions are copied even if ``dev`` changes in the meantime, and readers of ``pro`` stay pinned
    to the previous release until every table is copied. Rerunning completes an interrupted promotion.
    """
    dev = replace(store, target="dev")
    pro = replace(store, target="pro")
    record = promotion_record(pro)
    if not record.note("tested"):
        _record_promotion_decision(dev, pro)
    if versions := record.note("tested"):
        map_concurrently(
            store.spark,
            versions,
            lambda name: _copy_table_version(name, versions[name], dev, pro),
        )
        record.replace(record.read(), promoted=True)
    return PromotionResult(record.note("promoted"), record.read())


def _attempt_promotion(attempt_name: str, dev: Store, pro: Store) -> DataFrame:
    result = promote(dev)
    check_summary = result.checks.groupBy("table_name").agg(
        F.sum("dev_failures").alias("dev_failures"),
        F.sum("pro_failures").alias("pro_failures"),
        count_if("blocking").alias("blocking_checks"),
    )
    dev_counts, pro_counts = (
        row_counts(Tables.from_store(store)).selectExpr(
            "table_name", f"row_count as {store.target}_rows"
        )
        for store in (dev, pro)
    )
    report = (
        dev_counts.join(pro_counts, "table_name")
        .join(check_summary, "table_name", "left")
        .fillna(0)
    )
    decision = lit(result.promoted).alias("promoted")
    return report.select(
        lit(attempt_name).alias("attempt"),
        *check_summary.columns,
        decision,
        "dev_rows",
        "pro_rows",
    )


def warehouse_promote(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Build two candidate releases in ``dev``, try to :func:`promote` each, and report the decisions per table.

    The ``distinct`` attempt uses the deduplicated source, and ``merged`` uses the source with the change feed applied.
    ``pro`` is built from the source first if it is empty. Error-level check failures are counted before the
    decision, and rows are counted after it.
    """
    store = store_or_scratch(spark, store)
    dev = replace(store, target="dev")
    pro = replace(store, target="pro")
    run_concurrently(
        spark,
        lambda: ensure_stored(spark, data_dir, pro),
        lambda: full_refresh(distinct_in_place(read_source(spark, data_dir)), dev),
        lambda: feed_merge_source(spark, data_dir, dev),
    )
    distinct_report = _attempt_promotion("distinct", dev, pro)
    refresh_from_merged_source(dev)
    return distinct_report.unionByName(_attempt_promotion("merged", dev, pro))
