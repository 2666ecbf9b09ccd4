"""End-to-end CLI tests, from CSV ingestion to publishing and querying tables."""

from __future__ import annotations

import csv

import pytest

from podiumlake.cli import BAD_REQUEST, CHECKS_FAILED, main
from podiumlake.jobs import JOBS
from podiumlake.sources.schemas import SOURCE_COLUMNS
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    source_row,
    write_inputs,
)


@pytest.fixture
def run(spark, store, tmp_path_factory):
    """Provide a function that runs a command on the test store, asserts its exit code and returns its output path."""

    def run_command(*args, exit_code=0):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        assert (
            main([*args, "--store", store.root, "--output", output_path]) == exit_code
        )
        return output_path

    return run_command


@pytest.fixture
def source_csv(tmp_path):
    with open(tmp_path / "medals.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, SOURCE_COLUMNS)
        writer.writeheader()
        writer.writerows(
            [source_row(1), source_row(2, medal="silver"), source_row(3, 2, country=2)]
        )
    return file.name


def test_builds_tests_queries_and_publishes_from_csv(spark, run, source_csv):
    assert (
        spark.read.parquet(
            run("build", "--source-csv", source_csv, "--target", "pro")
        ).count()
        == 16
    )
    assert (
        spark.read.parquet(
            run("test", "--source-csv", source_csv, "--target", "pro")
        ).count()
        == 0
    )

    query_args = [
        "total_medals",
        "--by",
        "id_pais",
        "--where",
        "tipo_medalla=gold",
        "--where",
        "es_pais_conocido=true",
    ]
    assert_same_rows(
        spark.read.parquet(run("query", *query_args, "--target", "pro")),
        [("Q31", 1), ("Q32", 1)],
    )
    count_path = run(
        "sql", "select count(*) as medals from fact_medalla", "--target", "pro"
    )
    assert spark.read.parquet(count_path).collect() == [(3,)]
    assert (
        spark.read.parquet(run("run", "report_kpi_cards", "--target", "pro"))
        .first()
        .gold_medals
        == 2
    )

    run("publish", "--target", "pro")
    assert spark.table("gold_pro.fact_medalla").count() == 3
    assert (
        spark.table("bronze_pro.bronze_rejected").select("rejection_reason").collect()
        == []
    )


def test_exit_codes_for_failed_checks_and_bad_requests(run, awkward_dir):
    run("build", "--select", "gold", exit_code=BAD_REQUEST)
    run("query", "fame", exit_code=BAD_REQUEST)
    for premature_command in (["promote"], ["pages"], ["test"], ["correct", "links"]):
        run(*premature_command, exit_code=BAD_REQUEST)
    run("build", "--gated", "--data", awkward_dir, exit_code=CHECKS_FAILED)


def test_stored_correction_applies_to_next_build(spark, run, tmp_path):
    data_dir = write_inputs(
        tmp_path / "inputs", medal_source=[source_row(medal="Gold ")]
    )
    run("correct", "medals")
    assert (
        spark.read.parquet(run("run", "bronze_accepted", "--data", data_dir))
        .first()
        .medal
        == "gold"
    )


def test_loads_exports_idempotently_then_compacts_and_builds(
    spark, run, source_csv, capsys
):
    for _ in range(2):
        assert spark.read.parquet(run("load-csv", source_csv)).first()["count"] == 3
    run("compact")
    assert capsys.readouterr().out.count("/export_rows/") == 2
    build_path = run("build", "--source-exports", "--select", "bronze_rejected")
    assert spark.read.parquet(build_path).collect() == [
        ("bronze", "bronze_rejected", 0)
    ]


def test_runs_nightly_and_streaming_jobs(spark, run, store, awkward_dir):
    log_path = run(
        "nightly",
        "--data",
        awkward_dir,
        "--first-day",
        "2024-07-01",
        exit_code=CHECKS_FAILED,
    )
    assert spark.read.parquet(log_path).count() == 18
    assert_matches_reference_sql(
        store.table("gold", "dim_pais").read(), "daily_load_and_build", awkward_dir
    )
    reload_path = run("reload-day", "2024-07-27", "--data", awkward_dir)
    assert_same_rows(spark.read.parquet(reload_path).select("file_id"), [(10,), (11,)])
    hourly_quality_path = run("stream", "stream_hourly_quality", "--data", awkward_dir)
    assert_matches_reference_sql(
        spark.read.parquet(hourly_quality_path), "stream_hourly_quality", awkward_dir
    )


def test_every_job_is_listed(capsys):
    assert main(["jobs"]) == 0
    assert set(capsys.readouterr().out.split()) >= JOBS.keys()
