"""Tests that streaming jobs produce the same result regardless of batching or a failure at any write."""

from __future__ import annotations

from random import Random

import pytest

from podiumlake.jobs import JOB_GROUPS, JOBS
from podiumlake.sources.readers import read_feed, stream_feed
from podiumlake.streaming.routing import BronzeSplit
from tests.awkward import make_edge_case_inputs
from tests.support import (
    assert_matches_reference_sql,
    make_change,
    source_row,
    stopped_before,
    write_inputs,
)

# The tables that each job writes in every micro-batch.
OUTPUT_TABLES_BY_JOB = {
    "stream_bronze_split": [("bronze", "feed_accepted"), ("bronze", "feed_withdrawn")],
    "stream_hourly_quality": [
        ("quality", "feed_hours"),
        ("quality", "feed_changes_seen"),
    ],
    "stream_medal_table": [("gold", "live_medal_table"), ("silver", "medal_credits")],
    "stream_athlete_upsert": [("silver", "live_athletes")],
    "stream_fact_enrichment": [("gold", "incoming_medals")],
}


@pytest.mark.parametrize("name", OUTPUT_TABLES_BY_JOB)
def test_out_of_order_batches_with_restarts_match_reference_sql(
    spark, tmp_path, store, name
):
    inputs = make_edge_case_inputs(seed=2)
    feed = inputs.pop("medal_feed")
    Random(2).shuffle(feed)
    data_dir = write_inputs(tmp_path, **inputs, medal_feed=feed[:70])
    JOBS[name](spark, data_dir, store)

    write_inputs(tmp_path, medal_feed=feed[60:130])
    for table in OUTPUT_TABLES_BY_JOB[name]:
        with stopped_before(store.table(*table)):
            JOBS[name](spark, data_dir, store)

    write_inputs(tmp_path, medal_feed=feed[130:] + feed[:10])
    assert_matches_reference_sql(JOBS[name](spark, data_dir, store), name, data_dir)
    assert_matches_reference_sql(JOBS[name](spark, data_dir, store), name, data_dir)


@pytest.mark.parametrize("job", JOB_GROUPS["Streams"], ids=lambda job: job.__name__)
def test_stream_starts_with_empty_feed_directory(
    spark, tmp_path, empty_dir, store, job
):
    (tmp_path / "medal_feed.parquet").mkdir()
    (tmp_path / "medal_source.parquet").symlink_to(f"{empty_dir}/medal_source.parquet")
    assert job(spark, str(tmp_path), store).collect() == []


def test_stream_reads_feed_partitioned_by_load_date(spark, tmp_path, awkward_dir):
    read_feed(spark, awkward_dir).write.partitionBy("load_date").parquet(
        str(tmp_path / "medal_feed.parquet")
    )
    assert_matches_reference_sql(
        JOBS["stream_hourly_quality"](spark, str(tmp_path)),
        "stream_hourly_quality",
        awkward_dir,
    )


def test_running_stream_processes_new_files_with_adaptive_execution(
    spark, tmp_path, store
):
    aqe_settings = []

    class RecordingBronzeRouter(BronzeSplit):
        def apply(self, batch, batch_id):
            aqe_settings.append(
                batch.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )
            super().apply(batch, batch_id)

    job = RecordingBronzeRouter(store)
    data_dir = write_inputs(tmp_path, medal_feed=[make_change(1, source_row())])
    query = job.start(stream_feed(spark, data_dir), every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_inputs(
            tmp_path,
            medal_feed=[
                make_change(1, source_row()),
                make_change(2, source_row(medal="tin")),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(job.result().select("change_id", "route").collect()) == [
        (1, "accepted"),
        (2, "rejected"),
    ]
    assert job.table("rejected").read().first()["_loaded_at"] is not None
    assert aqe_settings == ["true", "true"]
