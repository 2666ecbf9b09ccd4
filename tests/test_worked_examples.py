"""Tests that run jobs on small inputs and compare against hand-computed rows and column types."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from podiumlake.jobs import JOBS
from podiumlake.reports.measures import measure_query
from podiumlake.warehouse.tables import Tables, get_warehouse_table
from tests.support import (
    FIRST_DAY,
    assert_same_rows,
    make_change,
    make_dataframe,
    notice,
    source_row,
    write_inputs,
)

DAYS = [FIRST_DAY + timedelta(days=day) for day in range(3)]
SWIMMING = {"event_part_of_wikidata_id": "Q52", "event_part_of": "crawl"}
SWIMMING |= {"sport_wikidata_id": "Q62", "sport": "swimming"}
MEDALS = [
    source_row(1, 1),
    source_row(1, 2, "silver"),
    source_row(2, 2, country=2, sex_or_gender="male", date_of_birth="1994-05-05"),
    source_row(
        3,
        3,
        "bronze",
        country_medal_wikidata_id="NA",
        sex_or_gender="NA",
        date_of_birth="NA",
        **SWIMMING,
    ),
]


def assert_result(result_df, expected_types, expected_rows):
    assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
    assert_same_rows(result_df, expected_rows)


def test_detects_corrupted_country_total(spark, tmp_path, store):
    data_dir = write_inputs(tmp_path, medal_source=MEDALS[:2])
    JOBS["warehouse_full_refresh"](spark, data_dir, store)
    country_table = get_warehouse_table(store, "dim_pais")
    country_table.replace(
        country_table.read().withColumn("medallas_oro", 5 * col("medallas_oro"))
    )
    expected = [
        ("Q31", "Country 1", 2, 6, False),
        ("N/A", "País Desconocido", 0, 0, True),
    ]
    assert_result(
        JOBS["check_country_totals"](spark, data_dir, store),
        "string string bigint bigint boolean",
        expected,
    )
    failed_checks_df = JOBS["warehouse_test_report"](spark, data_dir, store).where(
        "status != 'pass'"
    )
    assert_same_rows(
        failed_checks_df.select("table_name", "failures", "status"),
        [("dim_pais", 1, "error")],
    )


def test_sport_hierarchy_rollup(spark, tmp_path):
    expected = [
        ("sport", "running", None, None, 3, 2, 2, 0.75),
        ("discipline", "running", "sprint", None, 3, 2, 2, 1.0),
        ("event", "running", "sprint", "Q41", 1, 1, 1, 1 / 3),
        ("event", "running", "sprint", "Q42", 2, 2, 2, 2 / 3),
        ("sport", "swimming", None, None, 1, 1, 0, 0.25),
        ("discipline", "swimming", "crawl", None, 1, 1, 0, 1.0),
        ("event", "swimming", "crawl", "Q43", 1, 1, 0, 1.0),
    ]
    result_df = JOBS["sport_hierarchy_rollup"](
        spark, write_inputs(tmp_path, medal_source=MEDALS)
    )
    assert_result(
        result_df, "string string string string bigint bigint bigint double", expected
    )


def test_cross_filter(spark, tmp_path):
    selections = [
        {"selection_id": 1, "sport_names": []},
        {"selection_id": 2, "country_names": ["Country 1", "Country 1", "Atlantis"]},
        {
            "selection_id": 3,
            "age_bands": ["20-24", "30-34"],
            "medal_types": ["gold", "bronze"],
        },
        {
            "selection_id": 4,
            "sport_names": ["swimming"],
            "discipline_names": ["sprint"],
        },
    ]
    expected = [
        (1, 4, 2, 1, 3, 0.5, 26.0, 3),
        (2, 2, 2, 0, 1, 0.5, 24.0, 1),
        (3, 2, 1, 1, 2, 1.0, 27.0, 3),
        (4, 0, 0, 0, 0, 0.0, None, 3),
    ]
    data_dir = write_inputs(tmp_path, medal_source=MEDALS, report_selections=selections)
    result_df = JOBS["report_cross_filter"](spark, data_dir)
    assert_result(
        result_df, "bigint bigint bigint bigint bigint double double bigint", expected
    )


def test_measures_cube_distinguishes_subtotal_from_null_sex(spark, tmp_path):
    cube_df = JOBS["measures_cube"](spark, write_inputs(tmp_path, medal_source=MEDALS))
    expected = [
        (None, None, None, True, True, True, 4, 2, 1, 1, 3, 4 / 3, 26.0),
        (None, None, None, True, True, False, 1, 0, 0, 1, 1, 1.0, None),
        (None, None, "female", True, True, False, 2, 1, 1, 0, 1, 2.0, 24.0),
        (None, None, "male", True, True, False, 1, 1, 0, 0, 1, 1.0, 30.0),
    ]
    expected_types = "string " * 3 + "boolean " * 3 + "bigint " * 5 + "double double"
    assert_result(
        cube_df.where("all_countries and all_sports"), expected_types, expected
    )


def test_team_medal_counts_per_member_in_one_ranking_and_once_in_the_other(
    spark, tmp_path
):
    rows = [
        source_row(1),
        source_row(2),
        source_row(3, 2, country=2),
        source_row(4, 2, "silver", country=3),
        MEDALS[3],
    ]
    expected = [
        ("Q31", "Country 1", 2, 0, 0, 1, 0, 0, 1, 1),
        ("Q32", "Country 2", 1, 0, 0, 1, 0, 0, 2, 1),
        ("Q33", "Country 3", 0, 1, 0, 0, 1, 0, 3, 3),
    ]
    result_df = JOBS["medal_table_ranking"](
        spark, write_inputs(tmp_path, medal_source=rows)
    )
    assert_result(result_df, "string string" + " bigint" * 8, expected)


def test_teammate_groups_are_connected_components(spark, tmp_path):
    rows = [
        source_row(1, 1),
        source_row(2, 1),
        source_row(2, 2),
        source_row(3, 2),
        source_row(4, 2, "silver"),
    ]
    rows += [source_row(athlete, 3, delegation_wikidata_id="NA") for athlete in (5, 6)]
    expected = [(f"Q1{n}", "Q11", 3, 2) for n in (1, 2, 3)] + [
        (f"Q1{n}", f"Q1{n}", 1, 1) for n in (4, 5, 6)
    ]
    result_df = JOBS["teammate_groups"](
        spark, write_inputs(tmp_path, medal_source=rows)
    )
    assert_result(result_df, "string string bigint bigint", expected)


def test_standings_apply_correction_and_ignore_stale_change(spark, tmp_path):
    feed = [
        make_change(1, source_row(2, medal="silver"), day=0),
        make_change(2, source_row(1, medal="bronze", country=2), day=1, minute=9),
        make_change(3, source_row(1), day=2, minute=5, change_type="delete"),
    ]
    expected = [(DAYS[0], "Q31", 3, 2, 1, 0)]
    expected += [
        (day, *counts)
        for day in DAYS[1:]
        for counts in [("Q31", 1, 0, 1, 0), ("Q32", 1, 0, 0, 1)]
    ]
    data_dir = write_inputs(tmp_path, medal_source=[source_row(1)] * 2, medal_feed=feed)
    assert_result(
        JOBS["daily_country_standings"](spark, data_dir),
        "date string" + " bigint" * 4,
        expected,
    )


def test_file_is_late_only_after_0210_cutoff(spark, tmp_path):
    at_cutoff = datetime(2024, 7, 27, 2, 10)
    after_cutoff = datetime(2024, 7, 29, 2, 10, 0, 1)
    notices = [
        notice(0, arrived_at=at_cutoff),
        notice(0, arrived_at=after_cutoff),
        notice(2, arrived_at=after_cutoff),
    ]
    expected = [
        ("results", DAYS[0], 1, 0, at_cutoff, "complete"),
        ("results", DAYS[1], 0, 0, None, "missing"),
        ("results", DAYS[2], 1, 1, after_cutoff, "late"),
    ]
    result_df = JOBS["stage_arrival_check"](
        spark, write_inputs(tmp_path, stage_files=notices)
    )
    assert_result(result_df, "string date bigint bigint timestamp_ntz string", expected)


def test_declared_rules(spark, tmp_path):
    rows = [
        source_row(1, lat="91"),
        source_row(1, medal="Gold", lat="90"),
        source_row(2, medal=None, lat="9,9"),
    ]
    rules = [
        ("medal", "not_null", {"severity": "warn"}, 1, "warn"),
        ("medal", "allowed", {"allowed_values": ["gold"]}, 1, "error"),
        ("medalist_wikidata_id", "prefix", {"prefix_text": "Q"}, 0, "pass"),
        ("medalist_wikidata_id", "unique", {}, 1, "error"),
        ("lat", "range", {"bounds": {"max_value": 90.0}}, 1, "error"),
        ("height", "not_null", {}, None, "invalid"),
        ("medal", "prefix", {}, None, "invalid"),
    ]
    rule_rows = [
        {"rule_id": n, "column_name": rule[0], "rule_kind": rule[1], **rule[2]}
        for n, rule in enumerate(rules)
    ]
    result_df = JOBS["check_declared_rules"](
        spark, write_inputs(tmp_path, medal_source=rows, source_rules=rule_rows)
    )
    expected = [(n, *rule[:2], *rule[3:]) for n, rule in enumerate(rules)]
    assert_result(result_df, "bigint string string bigint string", expected)


def test_region_without_parent_is_retained(spark, tmp_path):
    nuts_hierarchy = {f"nuts{level}_id": "AA111"[: level + 2] for level in range(4)}
    rows = [
        source_row(1, **nuts_hierarchy, nuts3_population="70"),
        source_row(2, nuts3_id="BB111"),
    ]
    regions_df = JOBS["dim_nuts"](spark, write_inputs(tmp_path, medal_source=rows))
    result_df = regions_df.select(
        "id_nuts3", "id_nuts2", "id_nuts1", "id_nuts0", "poblacion_nuts3"
    )
    expected = [("AA111", "AA11", "AA1", "AA", 70.0), ("BB111", None, None, None, None)]
    assert_result(result_df, "string string string string double", expected)


def test_measure_query_accepts_scalar_numeric_filter(spark):
    tables = Tables.from_source(make_dataframe(spark, MEDALS, "medal_source"))
    assert measure_query(tables, ["total_medals"], where={"edad": 24}).collect() == [
        (2,)
    ]
