"""Test exactly-once landing and merging of changes, including out-of-order delivery and interrupted runs."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from podiumlake.changes.history import update_country_history
from podiumlake.changes.merge import MergedSource
from podiumlake.plans.nightly import daily_load_and_build, completed_days_table
from podiumlake.sources.readers import read_feed, read_input
from podiumlake.staging.exports import load_exports
from podiumlake.staging.landing import (
    land_files,
    landing_table,
    reload_day,
    stage_copy_once,
)
from podiumlake.warehouse.tables import get_warehouse_table
from tests.support import (
    FIRST_DAY,
    assert_matches_reference_sql,
    assert_same_rows,
    make_change,
    make_dataframe,
    notice,
    source_row,
    stopped_before,
    write_inputs,
)


def test_load_exports_is_idempotent(spark, awkward_dir, store):
    lines_df = read_input(spark, awkward_dir, "stage_lines")
    load_exports(lines_df.where("file_name in ('plain.csv', 'broken.csv')"), store)
    assert_matches_reference_sql(
        load_exports(lines_df, store), "stage_csv_load", awkward_dir
    )
    assert_matches_reference_sql(
        store.table("landing", "export_quarantine").read(),
        "stage_csv_quarantine",
        awkward_dir,
    )


def test_copy_interrupted_before_ledger_commit_retries_without_duplicates(
    spark, awkward_dir, store
):
    with stopped_before(store.table("control", "load_ledger")):
        stage_copy_once(spark, awkward_dir, store)
    assert_matches_reference_sql(
        stage_copy_once(spark, awkward_dir, store), "stage_copy_once", awkward_dir
    )


def test_landing_requires_file_notification_and_reload_overwrites_only_target_partition(
    spark, store
):
    def make_feed(*changes):
        return make_dataframe(
            spark,
            [make_change(change_id, source_row(), day) for change_id, day in changes],
            "medal_feed",
        )

    notifications_df = make_dataframe(spark, [notice(0), notice(1)], "stage_files")
    assert (
        land_files(
            make_feed((1, 0), (2, 1)), notifications_df.where("file_id = 0"), store
        ).count()
        == 1
    )
    assert land_files(make_feed((1, 0), (2, 1)), notifications_df, store).count() == 2
    first_day_files = landing_table(store).read_partitions([FIRST_DAY]).inputFiles()
    reloaded_df = reload_day(
        make_feed((7, 0), (8, 1), (8, 1)),
        notifications_df,
        store,
        FIRST_DAY + timedelta(days=1),
    )
    assert_same_rows(reloaded_df.select("change_id"), [(1,), (8,)])
    assert (
        landing_table(store).read_partitions([FIRST_DAY]).inputFiles()
        == first_day_files
    )


def test_late_arriving_changes_do_not_override_newer_updates_or_deletes(spark, store):
    merged_source = MergedSource(store)
    merged_source.seed(
        make_dataframe(
            spark, [source_row(athlete) for athlete in (1, 1, 2, 3, 3)], "medal_source"
        )
    )
    assert merged_source.rows().count() == 5
    newer_changes = [
        make_change(1, source_row(1, medal="silver"), minute=9),
        make_change(2, source_row(2), minute=9, change_type="delete"),
        make_change(3, source_row(medalist_wikidata_id="NA")),
    ]
    older_changes = [
        make_change(4, source_row(1, medal="bronze"), minute=1),
        make_change(5, source_row(2), minute=1),
    ]
    for changes in (newer_changes, older_changes, newer_changes):
        merged_source.merge(make_dataframe(spark, changes, "medal_feed"))
        merged_df = merged_source.rows("change_id").select(
            "medalist_wikidata_id", "medal", "change_id"
        )
        assert_same_rows(
            merged_df,
            [("Q11", "silver", 1), ("Q13", "gold", None), ("Q13", "gold", None)],
        )
    assert_same_rows(merged_source.keyless_changes.read().select("change_id"), [(3,)])


def test_daily_load_handles_out_of_order_interrupted_and_repeated_runs(
    spark, awkward_dir, store
):
    middle_day = FIRST_DAY + timedelta(days=2)
    daily_load_and_build(spark, awkward_dir, store, first_day=middle_day)
    assert (
        completed_days_table(store).read().agg(F.min("load_date")).first()[0]
        == middle_day
    )
    with stopped_before(get_warehouse_table(store, "silver_medalla")):
        daily_load_and_build(spark, awkward_dir, store, last_day=middle_day)
    resumed_df = daily_load_and_build(spark, awkward_dir, store, last_day=middle_day)
    assert_matches_reference_sql(resumed_df, "daily_load_and_build", awkward_dir)

    published_version = get_warehouse_table(store, "fact_medalla").version()
    assert_matches_reference_sql(
        daily_load_and_build(spark, awkward_dir, store),
        "daily_load_and_build",
        awkward_dir,
    )
    assert get_warehouse_table(store, "fact_medalla").version() == published_version


def test_daily_load_does_not_read_previously_completed_partitions(
    spark, tmp_path, store
):
    feed = [make_change(day, source_row(athlete=day, event=day), day) for day in (0, 1)]
    data_dir = write_inputs(
        tmp_path / "inputs", medal_feed=feed, stage_files=[notice(0), notice(1)]
    )
    daily_load_and_build(spark, data_dir, store, FIRST_DAY, FIRST_DAY)
    # Corrupt the completed partition so that any attempt to read it fails.
    (completed_file,) = Path(landing_table(store).path).rglob("*.parquet")
    completed_file.write_bytes(b"spoiled")
    second_day = FIRST_DAY + timedelta(days=1)
    countries_df = daily_load_and_build(spark, data_dir, store, second_day, second_day)
    assert_same_rows(
        countries_df.select("id_pais", "total_medallas"), [("Q31", 2), ("N/A", 0)]
    )
    ledger_df = store.table("control", "daily_load_ledger").read()
    assert_same_rows(
        ledger_df.select("load_date", "loaded_rows"), [(FIRST_DAY, 1), (second_day, 1)]
    )


def test_country_history_applies_late_changes_and_ignores_replays(
    spark, awkward_dir, store
):
    feed_df = read_feed(spark, awkward_dir)
    is_recent = col("changed_at") > "2024-07-28"
    for changes_df in (
        feed_df.where(is_recent),
        feed_df.where(~is_recent),
        feed_df.where(is_recent),
    ):
        history_df = update_country_history(changes_df, store)
    assert_matches_reference_sql(history_df, "country_snapshot_history", awkward_dir)
