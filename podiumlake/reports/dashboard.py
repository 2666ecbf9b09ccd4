"""Queries for the medal dashboard's KPI cards, charts, tables and slicers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, avg, desc

from podiumlake.operators.ranking import add_row_number, add_row_number_per_group
from podiumlake.reports.measures import COUNTRIES, measure_query
from podiumlake.sources.store import Store
from podiumlake.warehouse.tables import Tables

# Age band for birth year 0, which some tools use as a placeholder for a blank date.
BLANK_AGE_BAND = "2020-2024"

KPI_MEASURES = (
    "total_medals",
    "gold_medals",
    "silver_medals",
    "bronze_medals",
    "female_medals",
    "male_medals",
    "unique_athletes",
    "unique_sports",
    COUNTRIES,
    "female_share",
    "gold_share",
    "medals_per_athlete",
    "mean_age",
    "mean_age_blank_as_zero",
)


def kpi_cards(tables: Tables) -> DataFrame:
    """Return a single row with every KPI measure aggregated over the entire fact table."""
    return measure_query(tables, KPI_MEASURES)


def medals_by_sport(tables: Tables) -> DataFrame:
    """Count medals by sport name and number the rows by descending count."""
    sports = measure_query(tables, ["total_medals"], by=["nombre_deporte"])
    return add_row_number(
        sports, [desc("total_medals"), asc_nulls_last("nombre_deporte")], "sort_no"
    )


def medals_by_age_band(tables: Tables) -> DataFrame:
    """Count medals by five-year age band for athletes with a birth date, and number the rows by label."""
    filters = {"grupo_edad": lambda band: band != BLANK_AGE_BAND}
    bands = measure_query(tables, ["total_medals"], by=["grupo_edad"], where=filters)
    return add_row_number(bands, [asc("grupo_edad")], "sort_no")


def medal_detail(tables: Tables) -> DataFrame:
    """Return the distinct combinations of athlete, medal, sport, event and country, numbered in that sort order."""
    fields = [
        "nombre_atleta",
        "tipo_medalla",
        "nombre_deporte",
        "nombre_evento",
        "country_name",
    ]
    return add_row_number(
        measure_query(tables, [], by=fields),
        [asc_nulls_last(field) for field in fields],
        "sort_no",
    )


def athlete_medal_map(tables: Tables) -> DataFrame:
    """Count medals by athlete name, with the mean birthplace coordinates of the athletes sharing that name."""
    medal_cols = ["gold_medals", "silver_medals", "bronze_medals", "total_medals"]
    athletes = measure_query(
        tables,
        medal_cols,
        by=["id_atleta", "nombre_atleta", "lat_nacimiento", "lon_nacimiento"],
    )
    return athletes.groupBy("nombre_atleta").agg(
        *(F.sum(column).alias(column) for column in medal_cols),
        avg("lat_nacimiento").alias("mean_lat"),
        avg("lon_nacimiento").alias("mean_lon"),
    )


def country_efficiency(tables: Tables) -> DataFrame:
    """Return medalist counts, medal counts and ratios by country name, with table and chart sort positions."""
    countries = measure_query(
        tables,
        ["unique_athletes", "total_medals", "medals_per_athlete", "gold_share"],
        by=["country_name"],
    )
    for output_col, sort_col in {
        "table_sort_no": "unique_athletes",
        "chart_sort_no": "medals_per_athlete",
    }.items():
        countries = add_row_number(
            countries, [desc(sort_col), asc_nulls_last("country_name")], output_col
        )
    return countries


def slicer_lists(tables: Tables) -> DataFrame:
    """Return the distinct disciplines and athlete names in the fact table, each list numbered in ascending order."""
    items = tables["fact_medalla"].selectExpr(
        "stack(2, 'discipline', nombre_disciplina, 'athlete', nombre_atleta) as (list_name, item)"
    )
    return add_row_number_per_group(
        items.distinct(), "list_name", [asc_nulls_last("item")], "sort_no"
    )


def report_kpi_cards(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Evaluate all measures in :mod:`podiumlake.reports.measures` over the entire fact table for the KPI cards."""
    return kpi_cards(Tables.open(spark, data_dir, store))


def report_medals_by_sport(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rank sports by medal count for the overview chart; ``sort_no`` is the position of the bar."""
    return medals_by_sport(Tables.open(spark, data_dir, store))


def report_medals_by_age_band(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count medals by five-year age band. ``sort_no`` orders the labels lexicographically to match the chart."""
    return medals_by_age_band(Tables.open(spark, data_dir, store))


def report_medal_detail(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List medals with their athlete, sport, event and country; ``sort_no`` supports pagination.

    The table shows names only, so rows with identical display values are deduplicated.
    """
    return medal_detail(Tables.open(spark, data_dir, store))


def report_athlete_medal_map(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return one map point per athlete name, with medal counts by type and coordinates.

    Athletes with the same name share a point, located at the unweighted mean of their birthplaces.
    """
    return athlete_medal_map(Tables.open(spark, data_dir, store))


def report_country_efficiency(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare countries by medalists, medals, medals per athlete and share of gold.

    ``table_sort_no`` orders them by medalists and ``chart_sort_no`` by medals per athlete; both break ties by name.
    """
    return country_efficiency(Tables.open(spark, data_dir, store))


def report_slicer_lists(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the sorted ``discipline`` and ``athlete`` lists that populate the dashboard filters."""
    return slicer_lists(Tables.open(spark, data_dir, store))
