"""Tests for the data that jobs shuffle and write. All people, events and ids are synthetic."""

from __future__ import annotations

import re
from hashlib import sha512
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from podiumlake.changes.merge import MergedSource, feed_merge_source
from podiumlake.changes.releases import fact_release_diff
from podiumlake.learning.linkage import link_athletes
from podiumlake.operators.in_place import distinct_in_place, split_in_place
from podiumlake.plans import export_merge
from podiumlake.plans.corrected import warehouse_build_corrected
from podiumlake.plans.incremental import fact_incremental_refresh
from podiumlake.quality.checks import Relationship, Unique
from podiumlake.quality.evaluation import compute_key_check_metrics
from podiumlake.sources.scratch import materialize
from podiumlake.staging.landing import landing_table
from podiumlake.warehouse.tables import SOURCE, Tables
from tests.support import (
    assert_same_rows,
    make_change,
    make_dataframe,
    notice,
    settings,
    source_row,
    write_inputs,
)

# No model reads this source column, so any shuffle that includes it is shuffling full source rows.
UNUSED_COLUMN = "event_sport"


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_columns(*plans):
    """Return the input columns of each shuffle in the query plans."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans), re.MULTILINE
    )
    return [re.findall(r"(\w+)#\d+", columns) for columns in exchange_inputs]


def count_shuffles_with_column(column, *plans):
    assert get_shuffle_columns(*plans)
    return sum(column in columns for columns in get_shuffle_columns(*plans))


def assert_only_quarantine_shuffles_full_rows(plans):
    """Assert that full rows are shuffled only by the quarantine write, which filters them first."""
    (full_row_plan,) = [
        plan
        for plan in plans
        if any(UNUSED_COLUMN in columns for columns in get_shuffle_columns(plan))
    ]
    assert "isnull(medalist_wikidata_id" in full_row_plan


@pytest.fixture
def written():
    """Capture the query plan of every Parquet write during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write three source medals and a feed that updates the first and deletes the second."""
    feed = [make_change(1, source_row(1, medal="silver"))] * 2 + [
        make_change(2, source_row(2), change_type="delete")
    ]
    return write_inputs(
        tmp_path,
        medal_source=map(source_row, (1, 2, 3)),
        medal_feed=feed,
        stage_files=[notice(0)],
    )


def test_tables_use_zstd_compression(spark, store):
    files = store.table("silver", "things").replace(spark.range(9)).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


@pytest.mark.parametrize(
    ("threshold", "moves"),
    [("10m", 0), ("-1", 1)],
    ids=["bits broadcast", "bits shuffled"],
)
def test_split_in_place_selects_rows_by_position_across_files(
    spark, written, threshold, moves
):
    df = materialize(
        spark.range(500, numPartitions=3).selectExpr("id", "string(id) as payload")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        selected_df, remaining_df = split_in_place(
            df, ["id"], lambda ids_df: ids_df.repartition("id").where("id % 7 = 0")
        )
        assert (
            count_shuffles_with_column(
                "payload", get_query_plan(remaining_df), *written
            )
            == moves
        )
        assert_same_rows(selected_df, [(i, str(i)) for i in range(0, 500, 7)])
        assert_same_rows(remaining_df, [(i, str(i)) for i in range(500) if i % 7])


def test_distinct_in_place_handles_hash_collisions(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", None),
        (None, None),
        (None, None),
        ("b", "c"),
    ]
    assert_same_rows(
        distinct_in_place(make_dataframe(spark, rows, "first string, second string")),
        set(rows),
    )


def test_incremental_refresh_avoids_full_row_shuffles_and_preserves_session_conf(
    spark, data_dir, store, written
):
    original_conf = spark.conf.getAll
    fact_df = fact_incremental_refresh(spark, data_dir, store)
    assert_same_rows(
        fact_df.select("id_atleta", "tipo_medalla"),
        [("Q11", "silver"), ("Q13", "gold")],
    )
    assert_only_quarantine_shuffles_full_rows(written)
    assert count_shuffles_with_column("bucket", *written) == 0
    assert spark.conf.getAll == original_conf


def test_source_is_not_shuffled_when_changed_keys_exceed_broadcast_threshold(
    spark, tmp_path, store
):
    rows = [
        source_row(medalist_wikidata_id=sha512(bytes(i)).hexdigest())
        for i in range(4_000)
    ]
    feed = [make_change(change_id, row) for change_id, row in enumerate(rows[1_000:])]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        merged_df = feed_merge_source(
            spark, write_inputs(tmp_path, medal_source=rows, medal_feed=feed), store
        )
        assert not get_shuffle_columns(get_query_plan(merged_df))
        assert (merged_df.count(), merged_df.where("change_id is null").count()) == (
            4_000,
            1_000,
        )


def test_merged_source_is_lazy_and_isolated_from_later_changes(
    spark, data_dir, store, written
):
    feed_merge_source(spark, data_dir, store)
    written.clear()
    tables = Tables.from_merged_source(store)
    assert not written
    MergedSource(store).merge(
        make_dataframe(
            spark, [make_change(3, source_row(3), change_type="delete")], "medal_feed"
        )
    )
    assert_same_rows(
        tables[SOURCE].select("medalist_wikidata_id", "medal"),
        [("Q11", "silver"), ("Q13", "gold")],
    )


def test_checks_on_same_key_share_aggregation_and_preserve_digest_case(spark):
    digest, non_hex_key = "0a" * 16, "z" * 32
    tables = {
        "child": make_dataframe(
            spark,
            [(digest, 1), (digest.upper(), 1), (non_hex_key, 2), (non_hex_key, 2)],
            "key string, level int",
        ),
        "parent": make_dataframe(
            spark, [(digest,), (digest,), ("",), (None,)], "id string"
        ),
    }
    checks = [
        Unique(table="parent", columns=("id",)),
        Relationship(table="child", columns=("key",), parent="parent", parent_key="id"),
        Unique(table="child", columns=("key", "level")),
    ]
    metrics_df = compute_key_check_metrics(tables, checks)
    assert count_shuffles_with_column("check_no", get_query_plan(metrics_df)) == 0
    expected = [
        (0, [digest], 2, True),
        (0, [""], 1, False),
        (1, [digest], 1, False),
        (1, [digest.upper()], 1, True),
        (1, [non_hex_key], 2, True),
        (1, [""], 0, False),
        (2, [digest, "1"], 1, False),
        (2, [digest.upper(), "1"], 1, False),
        (2, [non_hex_key, "2"], 2, True),
    ]
    assert_same_rows(metrics_df, expected)


def test_fact_join_avoids_shuffling_digests_and_preserves_custom_ids(spark):
    tables = Tables.from_source(
        make_dataframe(spark, map(source_row, (1, 2, 3)), "medal_source")
    )
    medal_id_expr = expr(
        "case wikidata_id_atleta when 'Q11' then id_medalla when 'Q12' then 'by hand' end"
    )
    medals_df = materialize(
        tables["silver_medalla"].withColumn("id_medalla", medal_id_expr)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact_df = tables.replacing({"silver_medalla": medals_df})["fact_medalla"]
        assert count_shuffles_with_column("id_medalla", get_query_plan(fact_df)) == 0
        assert_same_rows(
            fact_df.select("id_medalla", "id_atleta"),
            medals_df.select("id_medalla", "wikidata_id_atleta"),
        )


def test_release_diff_avoids_full_row_shuffles(spark, data_dir, written):
    diff_df = fact_release_diff(spark, data_dir)
    plan = get_query_plan(diff_df)
    assert count_shuffles_with_column(UNUSED_COLUMN, plan, *written) == 0
    assert not any(
        {"id_medalla", "id_atleta"} <= set(columns)
        for columns in get_shuffle_columns(plan)
    )
    assert_same_rows(
        diff_df.drop("id_medalla"), [("changed", 1, 1, 1, 1), ("removed", 1, 0, 1, 0)]
    )


def test_corrected_build_ingests_each_change_once_without_shuffling_it(
    spark, data_dir, store, written
):
    assert warehouse_build_corrected(spark, data_dir, store).count() == 2
    assert_only_quarantine_shuffles_full_rows(written)
    assert_same_rows(landing_table(store).read().select("change_id"), [(1,), (2,)])


def test_export_merge_joins_only_rows_with_atypical_fact_row_counts(
    spark, tmp_path, store
):
    rows = [
        *map(source_row, range(9)),
        *map(source_row, (0, 1, 1)),
        source_row(9, medal="tin"),
    ]
    with patch.object(export_merge, "lookup", wraps=export_merge.lookup) as lookup_spy:
        merged_df = export_merge.stage_csv_merge(
            spark, write_inputs(tmp_path, medal_source=rows), store
        )
    assert max(call.args[0].count() for call in lookup_spy.call_args_list) == 4
    assert_same_rows(
        merged_df.groupBy("fact_rows").count(), [(0, 1), (1, 7), (2, 2), (3, 3)]
    )


def test_linkage_indexes_known_records_once_and_matches_without_shuffling_digests(
    spark, store, written
):
    rows = [source_row(1, event) for event in range(20)] + [
        source_row(1, 20, medalist_wikidata_id="NA")
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        links_df = link_athletes(
            Tables.from_source(make_dataframe(spark, rows, "medal_source")), store
        )
    assert not any(
        {"record_id", "rule_no"} <= set(columns)
        for columns in get_shuffle_columns(*written)
    )
    assert (
        sum(
            bool(re.search(r"Keys \[2\]: \[key#\w+, rule_no#", plan))
            for plan in written
        )
        == 1
    )
    assert_same_rows(
        links_df.select("split", "linked_id").distinct(),
        [("holdout", "Q11"), ("missing", "Q11")],
    )
