"""Country strength, computed as PageRank on a graph with an edge from each country to those that beat it in an event.

Each iteration runs as Spark jobs over the per-country results. Scores propagate through per-event aggregates, which
avoids a pairwise self-join regardless of how many countries share a podium.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from podiumlake.functions.cleaning import UNKNOWN_KEY
from podiumlake.functions.columns import total
from podiumlake.operators.joins import lookup
from podiumlake.sources.scratch import materialize, materialize_with_metrics
from podiumlake.sources.store import Store
from podiumlake.warehouse.medals import MEDAL_TYPES, podium_place
from podiumlake.warehouse.tables import Tables

DAMPING = 0.85

# Convergence threshold: stop when no score changes by more than this fraction of the minimum possible score.
# This also bounds each score's relative error from the fixed point.
TOLERANCE = 1e-5


def _sum_incoming_votes(results: DataFrame, output_col: str) -> DataFrame:
    """For each country, sum ``amount`` over all results it beat in the same event."""
    places = range(len(MEDAL_TYPES))
    lower_place_totals = array(
        *(total(when(col("place") > place, col("amount"))) for place in places)
    )
    event_totals = results.groupBy("event").agg(lower_place_totals.alias("below"))
    return (
        lookup(results, event_totals, "event")
        .groupBy("country")
        .agg(expr("sum(below[place])").alias(output_col))
    )


def _page_rank(results: DataFrame) -> DataFrame:
    votes = results.withColumn("amount", lit(1))
    reversed_votes = votes.withColumn("place", len(MEDAL_TYPES) - 1 - col("place"))
    degrees, counts = materialize_with_metrics(
        _sum_incoming_votes(votes, "wins").join(
            _sum_incoming_votes(reversed_votes, "losses"), "country"
        ),
        countries=count("*"),
        unbeaten=count_if(col("losses") == 0),
    )
    uniform_score = 1 / max(counts["countries"], 1)
    scores = degrees.withColumn("strength", lit(uniform_score))
    metrics = {"moved": math.inf, "unspent": counts["unbeaten"] * uniform_score}
    while metrics["moved"] > TOLERANCE * (1 - DAMPING) * uniform_score:
        contributions = scores.select(
            "country", try_divide("strength", "losses").alias("amount")
        )
        inflow = _sum_incoming_votes(
            lookup(results, contributions, "country"), "inflow"
        )
        strength = (1 - DAMPING) * uniform_score + DAMPING * (
            col("inflow") + metrics["unspent"] * uniform_score
        )
        scores, metrics = materialize_with_metrics(
            scores.join(inflow, "country").select(
                "country",
                "wins",
                "losses",
                strength.alias("strength"),
                col("strength").alias("before"),
            ),
            moved=coalesce(F.max(F.abs(col("strength") - col("before"))), lit(0.0)),
            unspent=total(when(col("losses") == 0, col("strength"))),
        )
    return scores.selectExpr(
        "country as wikidata_id_pais", "wins", "losses", "strength"
    )


def compute_podium_strength(medals: DataFrame) -> DataFrame:
    """Return wins (in-degree), losses (out-degree) and strength for each known country. Strengths sum to 1."""
    results = materialize(
        medals.where(col("wikidata_id_pais") != UNKNOWN_KEY)
        .groupBy(
            col("wikidata_id_evento").alias("event"),
            col("wikidata_id_pais").alias("country"),
        )
        .agg(F.min(podium_place("tipo")).alias("place"))
    )
    return _page_rank(results)


def country_podium_strength(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Score countries by PageRank over podium results, so wins over strong countries carry more weight.

    Only a country's best medal in each event counts, so team medals and duplicate rows add no extra weight.
    """
    return compute_podium_strength(
        Tables.open(spark, data_dir, store)["silver_medalla"]
    )
