"""Dashboard pages, served from the imported reporting model so that they all reflect the same release."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from podiumlake.changes.merge import feed_merge_source
from podiumlake.operators.concurrency import map_concurrently, run_concurrently
from podiumlake.operators.frames import union_all
from podiumlake.plans.build import ensure_stored, refresh_from_merged_source
from podiumlake.reports import dashboard
from podiumlake.reports.model import read_model, refresh_model
from podiumlake.sources.releases import read_release, write_release
from podiumlake.sources.store import Store, store_or_scratch

REPORTS = {
    "report_kpi_cards": dashboard.kpi_cards,
    "report_medals_by_sport": dashboard.medals_by_sport,
    "report_medals_by_age_band": dashboard.medals_by_age_band,
    "report_country_efficiency": dashboard.country_efficiency,
    "report_medal_detail": dashboard.medal_detail,
    "report_athlete_medal_map": dashboard.athlete_medal_map,
    "report_slicer_lists": dashboard.slicer_lists,
}

_LAYER = "pages"
# The category column of each report that shows metrics. All other reports are lists.
_CATEGORIES = {
    "report_kpi_cards": None,
    "report_medals_by_sport": "nombre_deporte",
    "report_medals_by_age_band": "grupo_edad",
    "report_country_efficiency": "country_name",
}


def publish_pages(store: Store) -> dict[str, DataFrame]:
    """Run all reports against the stored model (never gold), publish them as one release and return them."""
    model = read_model(store)
    return write_release(
        store,
        _LAYER,
        map_concurrently(store.spark, REPORTS, lambda name: REPORTS[name](model)),
    )


def read_pages(store: Store) -> dict[str, DataFrame]:
    """Read the reports from the latest completed :func:`publish_pages` run."""
    return read_release(store, _LAYER)


def extract_page_metrics(pages: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot metrics to ``(report_name, category, measure_name, measure_value)``; lists yield a ``rows`` count."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        category_col = _CATEGORIES.get(name)
        metrics_df = (
            report if name in _CATEGORIES else report.agg(count("*").alias("rows"))
        )
        category = (
            (col(category_col) if category_col else lit(None))
            .cast("string")
            .alias("category")
        )
        metric_cols = [
            col(column).cast("double")
            for column in metrics_df.columns
            if column != category_col
        ]
        wide_df = metrics_df.select(
            lit(name).alias("report_name"), category, *metric_cols
        )
        return wide_df.unpivot(
            ["report_name", "category"], None, "measure_name", "measure_value"
        )

    return union_all(unpivot_report(name, report) for name, report in pages.items())


def report_pages_from_model(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Apply the change feed and return the dashboard metrics before and after the next model refresh.

    The model is imported, then gold is rebuilt from the merged source. Rows whose ``moment`` is ``before_refresh``
    still reflect the imported release; ``after_refresh`` rows reflect the new one. See :func:`extract_page_metrics`.
    """
    store = store_or_scratch(spark, store)

    def snapshot_metrics(moment: str) -> DataFrame:
        return extract_page_metrics(publish_pages(store)).select(
            lit(moment).alias("moment"), "*"
        )

    first_release = ensure_stored(spark, data_dir, store)
    run_concurrently(
        spark,
        lambda: refresh_model(first_release, store),
        lambda: feed_merge_source(spark, data_dir, store),
    )
    gold = refresh_from_merged_source(store)
    before_df = snapshot_metrics("before_refresh")
    refresh_model(gold, store)
    return before_df.unionByName(snapshot_metrics("after_refresh"))
