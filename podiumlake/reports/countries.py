"""Country comparison reports. Window functions run over aggregated rows, never over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, rank, when

from podiumlake.functions.cleaning import UNKNOWN_KEY
from podiumlake.functions.columns import named, total
from podiumlake.operators.dedupe import top_n_per_key
from podiumlake.operators.dimensions import deduplicate_dimension, with_fact_counts
from podiumlake.operators.joins import with_membership_flag
from podiumlake.operators.ranking import rank_descending
from podiumlake.reports.measures import measures
from podiumlake.sources.scratch import materialize_with_metrics
from podiumlake.sources.store import Store
from podiumlake.warehouse.medals import STANDINGS_COLUMNS, counts_by_type
from podiumlake.warehouse.silver import UNKNOWN_SPORT
from podiumlake.warehouse.tables import Tables


def _filter_known_countries(df: DataFrame) -> DataFrame:
    return df.where(col("id_pais") != UNKNOWN_KEY)


def medal_table(tables: Tables) -> DataFrame:
    """Rank known countries both by medals awarded and by podium places, where a team counts once."""
    medal_cols = list(STANDINGS_COLUMNS.values())
    place_aggs = counts_by_type("tipo", "places")
    attributes = {name: name for name in ["nombre", *medal_cols]}
    countries = deduplicate_dimension(
        _filter_known_countries(tables["dim_pais"]), "id_pais", **attributes
    )
    places = (
        tables["silver_medalla"]
        .selectExpr("wikidata_id_pais as id_pais", "wikidata_id_evento", "tipo")
        .distinct()
    )
    country_counts = with_fact_counts(countries, places, "id_pais", place_aggs)
    return rank_descending(
        rank_descending(country_counts, medal_cols, "medal_rank"),
        list(place_aggs),
        "place_rank",
    )


def top_athletes(tables: Tables, limit: int = 10) -> DataFrame:
    """Return each known country's top athletes, ranked by distinct events with gold, then silver, then bronze."""
    athlete_cols = ["id_atleta", "nombre_atleta"]
    medal_aggs = counts_by_type("tipo_medalla", "medals")
    medals = _filter_known_countries(tables["fact_medalla"]).select(
        "id_pais", *athlete_cols, "id_evento", "tipo_medalla"
    )
    athlete_counts = (
        medals.distinct().groupBy("id_pais", *athlete_cols).agg(*named(medal_aggs))
    )
    ranked = top_n_per_key(
        athlete_counts,
        "id_pais",
        [*map(desc, medal_aggs), asc("id_atleta")],
        limit,
        "rank_no",
    )
    return ranked.select(
        "id_pais", col("rank_no").cast("long"), *athlete_cols, *medal_aggs
    )


def birth_country_flows(tables: Tables) -> DataFrame:
    """Count medals by birth country and credited country, and flag whether the two differ."""
    facts = _filter_known_countries(tables["fact_medalla"]).where(
        "id_nuts0 is not null"
    )
    share = col("total_medals") / F.sum("total_medals").over(
        Window.partitionBy("id_pais")
    )
    flows = facts.groupBy("id_nuts0", "id_pais").agg(
        *measures("total_medals", "unique_athletes")
    )
    flows = flows.withColumn("country_share", share)
    codes = (
        tables["dim_pais"]
        .where("codigo_iso2 is not null")
        .selectExpr("id_pais", "codigo_iso2 as id_nuts0")
    )
    flagged = with_membership_flag(
        with_membership_flag(flows, codes, "id_pais", "coded"),
        codes,
        ["id_pais", "id_nuts0"],
        "home",
    )
    return flagged.select(
        *flows.columns, when(col("coded"), ~col("home")).alias("born_abroad")
    )


def sport_specialization(tables: Tables) -> DataFrame:
    """Compare each known sport's share of a known country's medals with its share across all known countries."""
    facts = _filter_known_countries(tables["fact_medalla"]).where(
        col("nombre_deporte") != UNKNOWN_SPORT
    )
    medals = col("total_medals")
    country_sport_counts, metrics = materialize_with_metrics(
        facts.groupBy("id_pais", "nombre_deporte").agg(*measures("total_medals")),
        all_medals=total(medals),
    )
    sport_window = Window.partitionBy("nombre_deporte")
    share_of_country = medals / F.sum(medals).over(Window.partitionBy("id_pais"))
    return country_sport_counts.withColumns(
        {
            "share_of_country": share_of_country,
            "share_of_sport": medals / F.sum(medals).over(sport_window),
            "specialization": share_of_country
            / (F.sum(medals).over(sport_window) / metrics["all_medals"]),
            "sport_rank": rank().over(sport_window.orderBy(medals.desc())).cast("long"),
        }
    )


def medal_table_ranking(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rank known countries by gold, then silver, then bronze; tied countries share a rank.

    ``medal_rank`` counts every medalist, which favours team sports. ``place_rank`` counts each event and
    medal type once, as in a standard medal table.
    """
    return medal_table(Tables.open(spark, data_dir, store))


def top_athletes_by_country(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List each known country's top ten medalists, numbered by ``rank_no``; ties are broken by ascending id."""
    return top_athletes(Tables.open(spark, data_dir, store))


def born_abroad_flows(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Break down each country's medalists by birth country, excluding those with no known birth region.

    ``country_share`` is a flow's share of the credited country's medals. ``born_abroad`` compares the
    birth country with the credited country's ISO alpha-2 codes, and is null if it has none.
    """
    return birth_country_flows(Tables.open(spark, data_dir, store))


def country_sport_specialization(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare each country's medal share in each sport with its overall medal share.

    A ``specialization`` of 2 means that the sport's share of the country's medals is twice its share across
    all countries. ``sport_rank`` is the country's rank within the sport by medal count.
    """
    return sport_specialization(Tables.open(spark, data_dir, store))
