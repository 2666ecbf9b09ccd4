"""Approximate aggregations using fixed-size sketches, for when exact results would shuffle every athlete or place."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from podiumlake.functions.dates import OPENING_DAY
from podiumlake.operators.dimensions import mentions
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse.tables import Tables

# 2 ** 14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 1_000
AGE_QUANTILES = {"p10_days": 0.1, "p50_days": 0.5, "p90_days": 0.9}

# Per-task frequent-items sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 512


def athlete_sketches(fact_df: DataFrame) -> DataFrame:
    """Compute the medal count and a HyperLogLog sketch of the athletes per country and sport."""
    # Hash the id because the sketch ignores empty strings, which are valid ids here.
    sketch = hll_sketch_agg(xxhash64("id_atleta"), SKETCH_PRECISION)
    return fact_df.groupBy("id_pais", "nombre_deporte").agg(
        count("*").alias("medals"), sketch.alias("athletes")
    )


def combine_athlete_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into estimates for every subtotal; ``sketches`` may be a union of several loads."""
    grain = get(
        lit(["country_sport", "country", "sport", "all"]), grouping_id().cast("int")
    )
    estimates = sketches.cube("id_pais", "nombre_deporte").agg(
        grain.alias("grain"),
        F.sum("medals").alias("total_medals"),
        hll_sketch_estimate(hll_union_agg("athletes")).alias("approx_athletes"),
    )
    return estimates.select(
        "grain", "id_pais", "nombre_deporte", "total_medals", "approx_athletes"
    )


def age_quantiles(tables: Tables) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of age in days, per sport and sex."""
    age_days = datediff(lit(OPENING_DAY), "fecha_nacimiento")
    quantiles = percentile_approx(
        age_days, list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        tables.fact_with_athletes()
        .where("fecha_nacimiento is not null")
        .groupBy("nombre_deporte", "sexo")
        .agg(
            count("*").alias("medals"),
            *(quantiles[index].alias(name) for index, name in enumerate(AGE_QUANTILES)),
        )
    )


def frequent_birthplaces(tables: Tables, min_share: float = 0.002) -> DataFrame:
    """Return every birthplace with at least ``min_share`` of the accepted rows, and none below half that share.

    One pass builds a frequent-items sketch per task. With m counters the error is below 3.5 / m of the row count,
    here under a quarter of ``min_share``, so a threshold at three quarters of ``min_share`` meets both guarantees.
    """
    threshold = 0.75 * min_share
    # Fewer than top_k places can reach the threshold, so the limit never drops a qualifying place.
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(4 * 3.5 / min_share)
    places = mentions(tables["bronze_accepted"], place="place_of_birth_wikidata_id")
    return (
        places.groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(place, {num_counters}) as sketch"),
            count("*").alias("rows"),
        )
        # Without a grouping key, Spark fails to combine sketches in a task that receives no sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) as sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) as (wikidata_id_lugar, approx_rows)",
            "total_rows",
        )
        .where(col("approx_rows") >= threshold * col("total_rows"))
    )


def approx_distinct_athletes(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Estimate distinct medalists by country, by sport, by both and overall, alongside exact medal counts.

    The sketches are stored as ``gold/athlete_sketches`` so that other subtotals can be computed
    later without scanning the fact table.
    """
    sketches = athlete_sketches(Tables.open(spark, data_dir, store)["fact_medalla"])
    return combine_athlete_sketches(
        store_or_scratch(spark, store)
        .table("gold", "athlete_sketches")
        .replace(sketches)
    )


def approx_age_quantiles(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Estimate quantiles of medalist age on opening day by sport and sex, without sorting the fact table."""
    return age_quantiles(Tables.open(spark, data_dir, store))


def approx_frequent_birthplaces(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Find birthplaces accounting for at least 0.2% of medals with a known birthplace, without counting every place."""
    return frequent_birthplaces(Tables.open(spark, data_dir, store))
