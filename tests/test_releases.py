"""Tests for nightly runs, persistent corrections, export merges, promotions and report pages, using hand-computed results."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from podiumlake.plans.build import full_refresh
from podiumlake.plans.corrected import warehouse_build_corrected
from podiumlake.plans.export_merge import stage_csv_merge
from podiumlake.plans.nightly import (
    daily_build_test_snapshot,
    daily_load_and_build,
    run_log_table,
)
from podiumlake.plans.promotion import promote, warehouse_promote
from podiumlake.reports.pages import read_pages, report_pages_from_model
from podiumlake.warehouse.corrections import quarantine_replay
from podiumlake.warehouse.tables import Tables, get_warehouse_table
from tests.support import (
    FIRST_DAY,
    assert_same_rows,
    make_change,
    make_dataframe,
    notice,
    source_row,
    stopped_before,
    write_inputs,
)


def test_interrupted_nightly_run_resumes_and_logs_failed_checks(spark, tmp_path, store):
    feed = [
        make_change(1, source_row(2)),
        make_change(2, source_row(3, country_medal="Renamed"), day=1, minute=2_000),
    ]
    data_dir = write_inputs(
        tmp_path,
        medal_source=[source_row(1)],
        medal_feed=feed,
        stage_files=map(notice, (0, 1)),
    )
    with stopped_before(run_log_table(store), writes_allowed=1):
        daily_build_test_snapshot(spark, data_dir, store)
    log_df = daily_build_test_snapshot(spark, data_dir, store)

    last_day = FIRST_DAY + timedelta(days=1)
    expected = [
        (FIRST_DAY, "medal_source", 2, 0, 0, 0),
        (FIRST_DAY, "silver_pais", 2, 0, 0, 0),
        (FIRST_DAY, "country_snapshot_history", 1, 0, 0, 0),
        (last_day, "medal_source", 3, 0, 0, 0),
        (last_day, "silver_pais", 3, 1, 0, 1),
        (last_day, "country_snapshot_history", 2, 0, 0, 0),
    ]
    assert_same_rows(
        log_df.where(log_df.table_name.isin([name for _, name, *_ in expected])),
        expected,
    )
    assert log_df.count() == 36 and [dtype for _, dtype in log_df.dtypes] == [
        "date",
        "string",
        *["bigint"] * 4,
    ]
    check_counts_df = (
        store.table("quality", "check_history").read().groupBy("run_date").count()
    )
    assert_same_rows(check_counts_df, [(FIRST_DAY, 83), (last_day, 83)])


def test_empty_feed_logs_no_runs(spark, empty_dir):
    assert daily_build_test_snapshot(spark, empty_dir).collect() == []


def test_corrections_apply_to_changed_rows_and_persist_after_next_nightly_run(
    spark, tmp_path, store
):
    source = [source_row(1), source_row(2, 2, " Gold"), source_row(3, 2, "GOLD")]
    source += [source_row(4, 2, "Gold", medalist_name=None)]
    feed = [
        make_change(1, source_row(3, 2), change_type="delete"),
        make_change(2, source_row(5, 3, "Silver")),
    ]
    fixes = [
        (1, "Q41", "Q59", datetime(2024, 8, 1)),
        (2, "Q43", "Q59", datetime(2024, 8, 1)),
    ]
    fixes += [(3, "Q43", None, datetime(2024, 8, 2))]
    data_dir = write_inputs(
        tmp_path,
        medal_source=source,
        medal_feed=feed,
        stage_files=[notice(0)],
        event_fixes=fixes,
    )

    assert (
        sum(
            row.recovered_rows
            for row in quarantine_replay(spark, data_dir, store).collect()
        )
        == 2
    )
    assert (
        daily_load_and_build(spark, data_dir, store)
        .where("id_pais = 'Q31'")
        .first()
        .total_medallas
        == 3
    )

    fact_df = warehouse_build_corrected(spark, data_dir, store)
    expected = [
        ("Q11", "gold", None),
        ("Q12", "gold", "sprint"),
        ("Q15", "silver", "sprint"),
    ]
    assert_same_rows(
        fact_df.select("id_atleta", "tipo_medalla", "nombre_disciplina"), expected
    )
    daily_load_and_build(spark, data_dir, store)
    assert_same_rows(get_warehouse_table(store, "fact_medalla").read(), fact_df)
    rejected_df = get_warehouse_table(store, "bronze_rejected").read()
    assert_same_rows(
        rejected_df.select("medalist_wikidata_id", "medal"), [("Q14", "Gold")]
    )


def test_merge_keeps_latest_export_and_next_nightly_run_uses_it(spark, tmp_path, store):
    def make_export_lines(file_name, *lines):
        header = "medalist_wikidata_id,event_wikidata_id,medalist_name,medal"
        return [
            (file_name, line_no, text)
            for line_no, text in enumerate([header, *lines], 1)
        ]

    unchanged_row = source_row(2)
    data_dir = write_inputs(
        tmp_path,
        medal_source=[
            source_row(1),
            source_row(1),
            unchanged_row,
            source_row(2, medal="silver"),
            source_row(3),
        ],
        stage_lines=make_export_lines(
            "z.csv",
            "Q11,Q41,A,silver",
            "Q14,Q41,D,gold",
            "Q14,Q41,D,tin",
            "NA,Q41,E,gold",
            "cut",
        ),
        stage_reexports=make_export_lines("a.csv", "Q11,Q41,A,bronze")
        + [
            ("z.csv", 1, ",".join(unchanged_row)),
            ("z.csv", 2, ",".join(unchanged_row.values())),
        ],
        medal_feed=[make_change(1, source_row(3), change_type="delete")],
        stage_files=[notice(0)],
    )
    merged_df = stage_csv_merge(spark, data_dir, store)
    # The exports omit the event name, so the event has two name variants and each of its medals fans out to two fact rows.
    expected = [
        ("Q11", "bronze", "a.csv", 2, "corrected", 2),
        ("Q12", "gold", "z.csv", 2, "repeated", 2),
        ("Q13", "gold", None, None, "kept", 2),
        ("Q14", "tin", "z.csv", 4, "added", 0),
        ("NA", "gold", "z.csv", 5, "keyless", 0),
    ]
    assert_same_rows(
        merged_df.select("medalist_wikidata_id", "medal", *merged_df.columns[-4:]),
        expected,
    )
    daily_load_and_build(spark, data_dir, store)
    medals_df = (
        get_warehouse_table(store, "silver_medalla")
        .read()
        .select("wikidata_id_atleta", "tipo")
    )
    assert_same_rows(medals_df, [("Q11", "bronze"), ("Q12", "gold")])


def test_release_is_promoted_only_if_no_error_check_regresses(spark, tmp_path):
    feed = [make_change(1, source_row(2, place_of_birth_wikidata_id="Q7", lat="999"))]
    data_dir = write_inputs(tmp_path, medal_source=[source_row(1)] * 2, medal_feed=feed)
    report = warehouse_promote(spark, data_dir).collect()
    expected = [
        ("distinct", "silver_medalla", 0, 2, 0, True, 1, 1),
        ("distinct", "silver_lugar", 0, 0, 0, True, 0, 0),
        ("merged", "silver_medalla", 2, 0, 2, False, 3, 1),
        ("merged", "silver_lugar", 1, 0, 1, False, 1, 0),
    ]
    assert_same_rows(
        [row for row in report if row.table_name in ("silver_medalla", "silver_lugar")],
        expected,
    )
    assert len(report) == 32


def test_promotion_is_atomic_and_retry_publishes_tested_release(spark, store):
    def build_warehouse(target_store, athlete_count):
        return full_refresh(
            make_dataframe(
                spark, map(source_row, range(athlete_count)), "medal_source"
            ),
            target_store,
        )

    prod_store = replace(store, target="pro")
    build_warehouse(prod_store, 1)
    tested_tables = build_warehouse(store, 2)
    with stopped_before(get_warehouse_table(prod_store, "dim_atleta")):
        promote(store)
    assert [
        Tables.from_store(prod_store)[name].count()
        for name in ("dim_atleta", "fact_medalla")
    ] == [1, 1]

    get_warehouse_table(store, "dim_atleta").replace(
        tested_tables["dim_atleta"].limit(0)
    )
    assert promote(store).promoted
    for name in ("bronze_accepted", "dim_atleta", "fact_medalla"):
        assert_same_rows(Tables.from_store(prod_store)[name], tested_tables[name])


def test_pages_show_imported_release_until_model_is_refreshed(spark, tmp_path, store):
    feed = [make_change(1, source_row(2, medal="silver"))]
    data_dir = write_inputs(
        tmp_path, medal_source=[source_row(1, date_of_birth="NA")], medal_feed=feed
    )
    measures = {
        tuple(row[:4]): row.measure_value
        for row in report_pages_from_model(spark, data_dir, store).collect()
    }
    expected = {
        ("report_kpi_cards", None, "total_medals"): (1.0, 2.0),
        ("report_kpi_cards", None, "mean_age"): (None, 24.0),
        ("report_medals_by_sport", "running", "sort_no"): (1.0, 1.0),
        ("report_country_efficiency", "Country 1", "gold_share"): (1.0, 0.5),
        ("report_slicer_lists", None, "rows"): (2.0, 3.0),
    }
    assert {
        key: (measures["before_refresh", *key], measures["after_refresh", *key])
        for key in expected
    } == expected
    assert len(measures) == 2 * (14 + 2 + 6 + 3) + 2
    assert read_pages(store)["report_medal_detail"].count() == 2
