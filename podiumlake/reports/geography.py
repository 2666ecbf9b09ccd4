"""Medal reports by athlete birthplace, aggregated by region and by map grid cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, posexplode, when

from podiumlake.functions.columns import floor_to_multiple, named
from podiumlake.functions.geo import is_valid_coordinate
from podiumlake.operators.joins import lookup
from podiumlake.reports.measures import measures
from podiumlake.sources.store import Store
from podiumlake.warehouse.silver import REGION_LEVELS
from podiumlake.warehouse.tables import Tables

_COUNTS = ("total_medals", "gold_medals", "unique_athletes")


def region_statistics(regions: DataFrame) -> DataFrame:
    """Return the maximum population and GDP for each ``(nivel, id_nuts)`` across its name variants."""
    return regions.groupBy("nivel", "id_nuts").agg(
        F.max("poblacion").alias("poblacion"), F.max("pib").alias("pib")
    )


def medals_by_region(tables: Tables) -> DataFrame:
    """Count medals by birth region at every NUTS level, with rates per million inhabitants and per billion of GDP."""

    def medal_rate(scale: int, denominator_col: str) -> Column:
        return when(
            col(denominator_col) > 0,
            col("total_medals") * float(scale) / col(denominator_col),
        )

    region_ids = array(*(f"id_nuts{level}" for level in REGION_LEVELS))
    counts = (
        tables["fact_medalla"]
        .select(
            "id_atleta",
            "tipo_medalla",
            posexplode(region_ids).alias("nivel", "id_nuts"),
        )
        .where("id_nuts is not null")
        .groupBy("nivel", "id_nuts")
        .agg(*measures(*_COUNTS))
    )
    # GDP is expressed in millions.
    rates = {
        "medals_per_million": medal_rate(1_000_000, "poblacion"),
        "medals_per_billion_gdp": medal_rate(1_000, "pib"),
    }
    return lookup(
        counts, region_statistics(tables["silver_region_nuts"]), ["nivel", "id_nuts"]
    ).withColumns(rates)


def medals_by_grid_cell(
    tables: Tables, cell_sizes: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Return medal counts and mean coordinates per grid cell, for each cell size in whole degrees.

    Each athlete has one birthplace, so the counts are additive and every size rolls up from one-degree cells.
    """
    lat, lon = "lat_nacimiento", "lon_nacimiento"
    base_cells = (
        tables.fact_with_athletes()
        .where(is_valid_coordinate(lat, lon))
        .groupBy(floor(lat).alias("south"), floor(lon).alias("west"))
        .agg(
            *measures(*_COUNTS),
            F.sum(lat).alias("lat_sum"),
            F.sum(lon).alias("lon_sum"),
        )
    )
    cell_edges = {
        edge: floor_to_multiple(edge, col("cell_degrees")) for edge in ("south", "west")
    }
    return (
        base_cells.withColumn("cell_degrees", explode(lit(list(cell_sizes))))
        .groupBy("cell_degrees", *named(cell_edges))
        .agg(
            *(F.sum(column).alias(column) for column in _COUNTS),
            (F.sum("lat_sum") / F.sum("total_medals")).alias("mean_lat"),
            (F.sum("lon_sum") / F.sum("total_medals")).alias("mean_lon"),
        )
    )


def region_medal_rates(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count medals by birth region and normalize by population and GDP so that regions are comparable.

    Only levels 2 and 3 have population and GDP. A rate is null if its denominator is missing or not positive.
    """
    return medals_by_region(Tables.open(spark, data_dir, store))


def birthplace_map_cells(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Aggregate medals into grid cells of 1, 4 and 16 degrees so that the map can be rendered at any scale.

    A cell is identified by its ``south`` and ``west`` edges. Medals without valid coordinates are excluded.
    """
    return medals_by_grid_cell(Tables.open(spark, data_dir, store))
