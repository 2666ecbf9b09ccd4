"""Registry of all jobs, by name and by category.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Nearly all jobs
also accept a ``store``, from which they read their input tables and to which they write their output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from podiumlake.changes import history, merge, releases
from podiumlake.graphs import athletes as athlete_graphs
from podiumlake.graphs import containment, strength
from podiumlake.learning import ages, disciplines, linkage, places, regions
from podiumlake.plans import (
    build,
    corrected,
    export_merge,
    gated,
    incremental,
    nightly,
    promotion,
)
from podiumlake.quality import audits, profiling, repairs, source_rules
from podiumlake.quality import reports as check_reports
from podiumlake.reports import (
    countries,
    dashboard,
    geography,
    measures,
    model,
    pages,
    rollups,
    selections,
    sketches,
)
from podiumlake.staging import arrivals, exports, landing
from podiumlake.streaming import athletes as live_athletes
from podiumlake.streaming import enrichment, monitoring, routing, standings
from podiumlake.warehouse import corrections, grain, publish

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Builds": (
        build.warehouse_full_refresh,
        build.warehouse_rebuild_selected,
        gated.warehouse_build_gated,
        nightly.daily_load_and_build,
        nightly.daily_build_test_snapshot,
        corrected.warehouse_build_corrected,
        export_merge.stage_csv_merge,
        promotion.warehouse_promote,
        incremental.fact_incremental_refresh,
        model.bi_model_refresh,
        pages.report_pages_from_model,
    ),
    "Staging": (
        arrivals.stage_arrival_check,
        landing.stage_copy_once,
        exports.stage_csv_load,
        exports.stage_csv_quarantine,
    ),
    "Single tables": (
        publish.bronze_accepted,
        publish.bronze_rejected,
        publish.silver_pais,
        publish.silver_delegacion,
        publish.silver_deporte,
        publish.silver_disciplina,
        publish.silver_evento,
        publish.silver_region_nuts,
        publish.silver_lugar,
        publish.silver_atleta,
        publish.silver_medalla,
        publish.dim_pais,
        publish.dim_atleta,
        publish.dim_evento,
        publish.dim_nuts,
        publish.fact_medalla,
        publish.fact_medalla_wide,
        grain.fact_medalla_unique,
        model.birth_calendar,
    ),
    "Checks": (
        check_reports.warehouse_test_report,
        check_reports.check_not_null,
        check_reports.check_unique_keys,
        check_reports.check_accepted_values,
        check_reports.check_relationships,
        check_reports.check_birth_date_range,
        check_reports.check_coordinate_range,
        check_reports.check_country_totals,
        check_reports.check_row_counts,
        check_reports.check_id_format,
        source_rules.check_declared_rules,
    ),
    "Audits": (
        profiling.source_column_profile,
        profiling.cast_loss_audit,
        profiling.dimension_conflicts,
        audits.row_flow_reconciliation,
        audits.enrichment_coverage,
        audits.event_podium_audit,
        audits.feed_unknown_members,
        grain.fact_fanout_causes,
    ),
    "Corrections": (
        corrections.event_discipline_overrides,
        corrections.quarantine_replay,
        repairs.entity_id_repairs,
        repairs.coordinate_repairs,
        repairs.region_parent_repairs,
        repairs.event_sport_repairs,
    ),
    "Dashboard": (
        dashboard.report_kpi_cards,
        dashboard.report_medals_by_sport,
        dashboard.report_medals_by_age_band,
        dashboard.report_medal_detail,
        dashboard.report_athlete_medal_map,
        dashboard.report_country_efficiency,
        dashboard.report_slicer_lists,
        selections.report_cross_filter,
        measures.measure_query_ad_hoc,
    ),
    "Analyses": (
        rollups.measures_cube,
        rollups.birth_date_drilldown,
        rollups.sport_hierarchy_rollup,
        countries.medal_table_ranking,
        countries.top_athletes_by_country,
        countries.born_abroad_flows,
        countries.country_sport_specialization,
        geography.region_medal_rates,
        geography.birthplace_map_cells,
        sketches.approx_distinct_athletes,
        sketches.approx_age_quantiles,
        sketches.approx_frequent_birthplaces,
    ),
    "Changes": (
        merge.feed_merge_source,
        releases.fact_release_diff,
        history.country_snapshot_history,
        history.daily_country_standings,
    ),
    "Streams": (
        routing.stream_bronze_split,
        monitoring.stream_hourly_quality,
        standings.stream_medal_table,
        live_athletes.stream_athlete_upsert,
        enrichment.stream_fact_enrichment,
    ),
    "Graphs": (
        containment.region_ancestor_closure,
        containment.place_containment_roots,
        athlete_graphs.duplicate_athlete_groups,
        athlete_graphs.teammate_groups,
        strength.country_podium_strength,
    ),
    "Models": (
        places.region_from_nearest_place,
        places.birthplace_clusters,
        ages.age_imputation,
        disciplines.event_discipline_suggestion,
        regions.region_medal_regression,
        linkage.athlete_record_linkage,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
