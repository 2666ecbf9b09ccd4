"""Measures with subtotals: across country, sport and sex, and along the date and sport hierarchies.

Distinct counts are generally non-additive, so each subtotal requires a shuffle of all athletes.
They are additive across single-valued athlete attributes, such as sex and birth date, so those subtotals are summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    get,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
    when,
)

from podiumlake.functions.cleaning import UNKNOWN_KEY
from podiumlake.functions.columns import named, total
from podiumlake.operators.frames import union_all
from podiumlake.operators.joins import lookup
from podiumlake.reports.measures import fact_with_fields, measure_query, measures
from podiumlake.sources.scratch import materialize_with_metrics
from podiumlake.sources.store import Store
from podiumlake.warehouse.tables import Tables


def _grain(names: Sequence[str]) -> Column:
    """Return the grain label of a rollup row; ``names`` is ordered from finest to coarsest."""
    return get(lit(list(names)), bit_count(grouping_id())).alias("grain")


def country_sport_sex_cube(tables: Tables) -> DataFrame:
    """Compute measures for all eight grouping sets of country, sport and sex; flags distinguish subtotals from nulls."""
    counts = (
        "total_medals",
        "gold_medals",
        "silver_medals",
        "bronze_medals",
        "unique_athletes",
    )
    grouping_sets = [["id_pais", "nombre_deporte"], ["id_pais"], ["nombre_deporte"], []]
    by_sex = (
        fact_with_fields(tables, ["sexo", "edad"])
        .groupingSets(
            [[*keys, "sexo"] for keys in grouping_sets],
            "id_pais",
            "nombre_deporte",
            "sexo",
        )
        .agg(
            (grouping("id_pais") == 1).alias("all_countries"),
            (grouping("nombre_deporte") == 1).alias("all_sports"),
            *measures(*counts),
            F.sum("edad").alias("years"),
            F.count("edad").alias("dated"),
        )
    )
    return (
        by_sex.withColumn("all_sexes", explode(lit([False, True])))
        .withColumn("sexo", when(~col("all_sexes"), col("sexo")))
        .groupBy(
            "id_pais",
            "nombre_deporte",
            "sexo",
            "all_countries",
            "all_sports",
            "all_sexes",
        )
        .agg(
            *(F.sum(count).alias(count) for count in counts),
            (F.sum("total_medals") / F.sum("unique_athletes")).alias(
                "medals_per_athlete"
            ),
            try_divide(F.sum("years"), F.sum("dated")).alias("mean_age"),
        )
    )


def medals_by_birth_period(tables: Tables) -> DataFrame:
    """Count medals and athletes by day, month, quarter and year of birth, and across all known birth dates."""
    counts = ["total_medals", "gold_medals", "unique_athletes"]
    levels = ["year_no", "quarter_no", "month_no", "day_no"]
    daily_df = measure_query(
        tables, counts, by=levels, where={"fecha_nacimiento": isnotnull}
    )
    rollup_df = daily_df.rollup(*levels).agg(
        _grain(["day", "month", "quarter", "year", "all"]),
        *(F.sum(count).alias(count) for count in counts),
    )
    return rollup_df.select("grain", *levels, *counts)


def _aggregate_by_sport_level(fact_df: DataFrame, levels: list[str]) -> DataFrame:
    """Compute counts at each grain, deduplicating athletes and countries per event and then at each coarser level."""
    stack_expr = f"stack(2, id_atleta, null, null, nullif(id_pais, '{UNKNOWN_KEY}')) as (athlete, country)"
    members = fact_df.selectExpr(*levels, stack_expr).withColumn(
        "medals", expr("bigint(athlete is not null)")
    )
    level_dfs = []
    for depth, grain in zip((3, 2, 1), ("event", "discipline", "sport"), strict=True):
        members = members.groupBy(*levels[:depth], "athlete", "country").agg(
            F.sum("medals").alias("medals")
        )
        aggregates = {
            "total_medals": F.sum("medals"),
            "unique_athletes": F.count("athlete"),
        }
        aggregates |= {"unique_countries": F.count("country"), "grain": lit(grain)}
        level_dfs.append(members.groupBy(*levels[:depth]).agg(*named(aggregates)))
    return union_all(level_dfs, fill_missing=True)


def medals_by_sport_level(tables: Tables) -> DataFrame:
    """Count medals, athletes and countries by event, discipline and sport, with each group's share of its parent."""
    levels = ["nombre_deporte", "nombre_disciplina", "id_evento"]
    grain = col("grain")
    medals = col("total_medals")
    rollup_df, metrics = materialize_with_metrics(
        _aggregate_by_sport_level(tables["fact_medalla"], levels),
        all_medals=total(when(grain == "sport", medals)),
    )
    # Join the parent totals instead of using a window to avoid skew: one discipline may hold a large share of events.
    parents = rollup_df.where(grain != "event").selectExpr(
        "if(grain = 'sport', 'discipline', 'event') as grain",
        "nombre_deporte",
        "nombre_disciplina as parent_discipline",
        "total_medals as parent_medals",
    )
    children = rollup_df.withColumn(
        "parent_discipline", when(grain == "event", col("nombre_disciplina"))
    )
    share = medals / coalesce("parent_medals", lit(metrics["all_medals"]))
    return lookup(
        children,
        parents,
        ["grain", "nombre_deporte", "parent_discipline"],
        nulls_match=True,
    ).select(
        "grain",
        *levels,
        "total_medals",
        "unique_athletes",
        "unique_countries",
        share.alias("parent_share"),
    )


def measures_cube(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Precompute measures for every combination of country, sport and sex, so pivots need not scan the fact table.

    Where ``all_countries``, ``all_sports`` or ``all_sexes`` is true, the row is a subtotal over that
    column. ``unique_athletes`` is exact in every row.
    """
    return country_sport_sex_cube(Tables.open(spark, data_dir, store))


def birth_date_drilldown(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Aggregate medals along the birth date hierarchy; the levels below a row's ``grain`` are null."""
    return medals_by_birth_period(Tables.open(spark, data_dir, store))


def sport_hierarchy_rollup(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Roll up medals, athletes and known countries from event to discipline to sport.

    The levels below a row's ``grain`` are null, and ``parent_share`` is its fraction of the parent level's medals.
    """
    return medals_by_sport_level(Tables.open(spark, data_dir, store))
