"""Properties of the plans that decide whether the jobs hold up on large and skewed data."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, lit, nullif, spark_partition_id

from podiumlake.operators.dedupe import deduplicate_by_key, latest_per_key
from podiumlake.operators.joins import lookup
from podiumlake.quality.profiling import dimension_conflicts
from podiumlake.reports.rollups import sport_hierarchy_rollup
from podiumlake.reports.selections import report_cross_filter
from podiumlake.warehouse.tables import Tables
from tests.support import settings

# No side is small enough to broadcast, and a few kilobytes already make a partition oversized.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """A third of the rows share one key."""
    return spark.range(ROWS, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "md5(string(id)) as value"
    )


@pytest.fixture
def plan_of(capsys):
    def explained(rows):
        rows.explain("formatted")
        return capsys.readouterr().out

    return explained


@pytest.mark.parametrize(
    "partitions", ["24", "2001"], ids=["exact block sizes", "summarized block sizes"]
)
def test_a_hot_key_is_split_even_if_the_dimension_was_just_grouped_by_it(
    spark, skewed, partitions
):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": partitions}
    ):
        joined = lookup(skewed, skewed.groupBy("key").count(), "key").withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = joined.toPandas().task.value_counts()
    assert rows_per_task.sum() == ROWS and rows_per_task.max() < ROWS / 10


def test_deduplication_reduces_each_task_before_the_shuffle(skewed, plan_of):
    assert "partial_min" in plan_of(deduplicate_by_key(skewed, "key"))
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(latest_per_key(skewed, "key", ["value"]))
    )


def test_a_silver_table_reads_only_its_columns_and_filters_in_the_scan(
    spark, sample_dir, plan_of
):
    plan = plan_of(Tables.open(spark, sample_dir)["silver_deporte"])
    assert (
        "ReadSchema: struct<medalist_name:string,medal:string,sport_wikidata_id:string,sport:string>"
        in plan
    )
    assert (
        "In(medal, [bronze,gold,silver])" in plan
        and "Not(EqualTo(sport_wikidata_id,NA))" in plan
    )


def test_all_four_region_levels_come_from_one_scan(spark, sample_dir, plan_of):
    assert (
        plan_of(Tables.open(spark, sample_dir)["silver_region_nuts"]).count(
            "ReadSchema"
        )
        == 1
    )


def test_conflicts_are_found_with_one_scan(spark, sample_dir, plan_of):
    conflicts = dimension_conflicts(spark, sample_dir)
    conflicts.collect()
    final_plan = plan_of(conflicts).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_the_star_forces_no_broadcast_no_single_task_and_no_python(
    spark, sample_dir, plan_of
):
    with settings(spark, LARGE_DATA_CONF):
        plan = plan_of(Tables.open(spark, sample_dir).star())
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_rows_with_a_null_key_are_dealt_over_all_tasks(spark, skewed):
    rows = skewed.withColumn("key", nullif("key", lit(0)))
    with settings(
        spark,
        LARGE_DATA_CONF
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"},
    ):
        joined = lookup(
            rows,
            spark.range(ROWS).selectExpr("id as key", "1 as found"),
            "key",
            scatter_nulls_by="value",
        )
        tasks = (
            joined.groupBy(spark_partition_id())
            .agg(count("*").alias("rows"), count("found"))
            .collect()
        )
    assert (
        max(task.rows for task in tasks) < ROWS / 20
        and sum(task[2] for task in tasks) == ROWS * 2 / 3
    )


def test_disciplines_are_reduced_before_they_are_sorted(spark, sample_dir, plan_of):
    steps = re.findall(
        r"^\(\d+\) (\w+)",
        plan_of(Tables.open(spark, sample_dir)["silver_disciplina"]),
        re.MULTILINE,
    )
    assert steps.index("HashAggregate") < steps.index("Sort")


@pytest.mark.parametrize(
    "job", [sport_hierarchy_rollup, report_cross_filter], ids=lambda job: job.__name__
)
def test_the_fact_is_scanned_in_one_step_and_never_expanded(
    spark, sample_dir, sample_store, plan_of, job
):
    plans, write = [], DataFrameWriter.parquet

    def watched(writer, path):
        plans.append(plan_of(writer._df))
        write(writer, path)

    with patch.object(DataFrameWriter, "parquet", watched):
        plans.append(plan_of(job(spark, sample_dir, sample_store)))
    (over_fact,) = [
        plan for plan in plans if re.search("ReadSchema: .*id_atleta.*id_pais", plan)
    ]
    assert "mask" not in over_fact and not any("Expand" in plan for plan in plans)
