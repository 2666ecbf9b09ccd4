"""Tests for which tables full, partial and quality-gated builds write, and how builds resume after a failure."""

from __future__ import annotations

from dataclasses import replace

import pytest

from podiumlake.plans.build import full_refresh, rebuild
from podiumlake.plans.gated import build_gated
from podiumlake.quality.evaluation import ChecksFailedError, raise_on_errors
from podiumlake.reports.model import read_model, refresh_model
from podiumlake.sources.table import MissingTableError
from podiumlake.warehouse.corrections import replay_quarantine
from podiumlake.warehouse.tables import MODELS, Tables, get_warehouse_table, tables_in
from tests.support import assert_same_rows, make_dataframe, source_row, stopped_before


@pytest.fixture
def source(spark):
    return make_dataframe(
        spark, [source_row(1), source_row(2, medal="silver", country=2)], "medal_source"
    )


def versions(store):
    return {name: get_warehouse_table(store, name).version().number for name in MODELS}


def tables_written_since(versions_before, store):
    return {
        name
        for name, version in versions(store).items()
        if version != versions_before[name]
    }


def test_interrupted_build_resumes_unfinished_tables_without_touching_other_target(
    source, store
):
    prod_store = replace(store, target="pro")
    with stopped_before(get_warehouse_table(prod_store, "silver_lugar")):
        full_refresh(source, prod_store, run_id="night")
    versions_before = versions(prod_store)
    assert full_refresh(source, prod_store, run_id="night")["fact_medalla"].count() == 2
    assert tables_written_since(versions_before, prod_store) == {
        "silver_lugar",
        "dim_atleta",
        "fact_medalla",
    }
    assert store.stored_tables() == []


def test_partial_rebuild_writes_only_selected_and_downstream_tables(source, store):
    full_refresh(source, store)
    versions_before = versions(store)
    assert rebuild(store, "silver_deporte") == [
        "silver_deporte",
        "dim_evento",
        "fact_medalla",
    ]
    assert tables_written_since(versions_before, store) == {
        "silver_deporte",
        "dim_evento",
        "fact_medalla",
    }


@pytest.mark.parametrize(
    ("selection", "refusal"),
    [
        ("platinum", ValueError),
        ("gold", MissingTableError),
        ("bronze", MissingTableError),
    ],
)
def test_partial_rebuild_raises_on_unknown_selection_or_missing_upstream(
    store, selection, refusal
):
    with pytest.raises(refusal):
        rebuild(store, selection)
    assert store.stored_tables() == []


def test_gated_build_continues_on_warnings_and_skips_downstream_tables_on_errors(
    spark, source, store
):
    warning_df = source.union(
        make_dataframe(spark, [source_row(3, medal="platinum")], "medal_source")
    )
    passed_build = build_gated(warning_df, store)
    assert passed_build.succeeded
    assert_same_rows(passed_build.outcomes.groupBy("status").count(), [("passed", 16)])
    assert_same_rows(
        passed_build.check_report.groupBy("status").count(), [("pass", 82), ("warn", 1)]
    )
    raise_on_errors(passed_build.check_report)

    versions_before = versions(store)
    failed_build = build_gated(
        make_dataframe(
            spark,
            [source_row(place_of_birth_wikidata_id="Q7", lat="999")],
            "medal_source",
        ),
        store,
    )
    assert not failed_build.succeeded
    assert_same_rows(
        failed_build.outcomes.where("status != 'passed'").select(
            "table_name", "status", "row_count"
        ),
        [
            ("silver_lugar", "failed", 1),
            ("dim_atleta", "skipped", None),
            ("fact_medalla", "skipped", None),
        ],
    )
    assert tables_written_since(versions_before, store) == MODELS.keys() - {
        "dim_atleta",
        "fact_medalla",
    }
    with pytest.raises(ChecksFailedError, match="coordinate_range silver_lugar"):
        raise_on_errors(store.table("quality", "build_report").read())


def test_interrupted_quarantine_replay_does_not_lose_or_duplicate_rows(spark, store):
    rows = [
        source_row(1),
        source_row(2, medal=" Gold"),
        source_row(3, medal="tin"),
        source_row(medalist_name=None),
    ]
    for name in tables_in("bronze"):
        Tables.from_source(make_dataframe(spark, rows, "medal_source")).write(
            name, store, "load"
        )
    with stopped_before(get_warehouse_table(store, "bronze_rejected")):
        replay_quarantine(store)
    assert [
        sum(row.recovered_rows for row in replay_quarantine(store).collect())
        for _ in range(2)
    ] == [1, 0]
    stored_tables = Tables.from_store(store)
    assert_same_rows(
        stored_tables["bronze_accepted"].select("medal"), [("gold",), ("gold",)]
    )
    assert_same_rows(
        stored_tables["bronze_rejected"].select("medal"), [("tin",), ("gold",)]
    )


def test_reporting_model_refreshes_atomically_and_reports_duplicate_keys(
    spark, source, store
):
    duplicate_key_df = make_dataframe(
        spark, [source_row(1), source_row(2, country_medal="Renamed")], "medal_source"
    )
    refresh_model(full_refresh(duplicate_key_df, store), store)
    with stopped_before(store.table("reporting", "dim_nuts")):
        refresh_model(full_refresh(source, store), store)
    model = read_model(store)
    assert model["fact_medalla"].where("grupo_edad = '20-24'").count() == 4
    assert [model[name].count() for name in ("athlete_calendar", "fact_calendar")] == [
        366,
        366,
    ]
    assert_same_rows(
        model["repeated_dimension_keys"], [("dim_pais", "id_pais", "Q31", None, 2)]
    )
