"""Suggested repairs for data quality check failures, inferred from other values in the source.

Repairs are never applied: each suggestion is for manual review and submission to the source owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
)

from podiumlake.functions.cleaning import (
    MISSING_MARKER,
    UNKNOWN_KEY,
    is_present,
    null_if_missing,
    safe_double,
)
from podiumlake.functions.geo import is_valid_coordinate
from podiumlake.operators.dedupe import most_frequent_per_key
from podiumlake.operators.joins import lookup, matching, with_membership_flag
from podiumlake.operators.reshape import unpivot_columns
from podiumlake.quality.suite import ID_PREFIX, WELL_FORMED_ID
from podiumlake.sources.scratch import materialize
from podiumlake.sources.store import Store
from podiumlake.warehouse.tables import Tables

# Source id columns used as keys in the silver tables.
ID_COLUMNS = (
    "medalist_wikidata_id",
    "delegation_wikidata_id",
    "country_medal_wikidata_id",
    "place_of_birth_wikidata_id",
    "event_wikidata_id",
    "event_part_of_wikidata_id",
    "sport_wikidata_id",
)

# Source columns that can identify a row's sport, in order of precedence.
SPORT_COLUMNS = (
    "sport_wikidata_id",
    "event_sport_wikidata_id",
    "event_part_of_sport_wikidata_id",
)

# Captures the numeric part of an id that is space-padded, lowercase, unprefixed, or at the end of a URL.
_ID_NUMBER = r"\A *+(?:[^/]*+/)*+[Qq]?(\d++) *+\z"
_POINT = r"\APoint\(([^ ]++) ([^ )]++)\)\z"


def suggest_id_repairs(accepted_df: DataFrame) -> DataFrame:
    """Return each malformed id with its row count, its normalized id, and whether that id is already in use."""
    ids = unpivot_columns(accepted_df, ID_COLUMNS).where(is_present("value"))
    id_number = nullif(regexp_extract("raw_id", _ID_NUMBER, 1), lit(""))
    # Malformed ids are rare. Materializing them gives Spark their size, which avoids shuffling the other ids.
    malformed_ids = materialize(
        ids.where(~col("value").rlike(WELL_FORMED_ID))
        .groupBy("column_name", col("value").alias("raw_id"))
        .agg(count("*").alias("row_count"))
        .withColumn("repaired_id", concat(lit(ID_PREFIX), id_number))
    )
    join_keys = ["column_name", "repaired_id"]
    existing_ids = matching(ids.toDF(*join_keys), malformed_ids, join_keys)
    return with_membership_flag(
        malformed_ids, existing_ids, join_keys, "already_in_use"
    )


def suggest_coordinate_repairs(tables: Tables) -> DataFrame:
    """Return each place that lacks valid coordinates, with the most frequent valid point in its source rows."""
    point_col = "place_of_birth_coordinates"
    lat, lon = "repaired_latitud", "repaired_longitud"
    candidates = (
        tables["bronze_accepted"]
        .select(col("place_of_birth_wikidata_id").alias("wikidata_id_lugar"), point_col)
        .withColumns(
            {
                lon: regexp_extract(point_col, _POINT, 1),
                lat: regexp_extract(point_col, _POINT, 2),
            }
        )
        .withColumns({lat: safe_double(lat), lon: safe_double(lon)})
        .where(is_valid_coordinate(lat, lon))
    )
    places = tables["silver_lugar"].select("wikidata_id_lugar", "latitud", "longitud")
    invalid_places = places.where(
        ~is_valid_coordinate("latitud", "longitud").eqNullSafe(True)
    )
    repairs = most_frequent_per_key(
        candidates, "wikidata_id_lugar", [lat, lon], "supporting_rows"
    )
    return lookup(invalid_places, repairs, "wikidata_id_lugar").fillna(
        0, ["supporting_rows"]
    )


def suggest_parent_region_repairs(regions: DataFrame) -> DataFrame:
    """Return each subnational region whose parent id differs from the one derived from its NUTS code."""
    expected_parent = left("id_nuts", length("id_nuts") - 1)
    mismatched_regions = (
        regions.where(
            (col("nivel") > 0) & ~col("id_nuts_padre").eqNullSafe(expected_parent)
        )
        .select(
            "id_nuts",
            "nivel",
            "id_nuts_padre",
            expected_parent.alias("repaired_parent"),
        )
        .distinct()
    )
    parents = regions.selectExpr("id_nuts as repaired_parent", "nivel + 1 as nivel")
    return with_membership_flag(
        mismatched_regions, parents, parents.columns, "parent_known"
    )


def suggest_sport_repairs(tables: Tables) -> DataFrame:
    """Return each event with no known sport in the star schema, with the most frequent sport in its source rows."""
    sport = coalesce(
        *(null_if_missing(column, (MISSING_MARKER, "")) for column in SPORT_COLUMNS)
    )
    candidates = (
        tables["bronze_accepted"]
        .select("event_wikidata_id", sport)
        .toDF("id_evento", "repaired_sport")
        .dropna()
    )
    unmapped_events = tables["dim_evento"].where(
        null_if_missing("id_deporte", [UNKNOWN_KEY]).isNull()
    )
    repairs = most_frequent_per_key(
        candidates, "id_evento", ["repaired_sport"], "supporting_rows"
    )
    return lookup(
        unmapped_events.select("id_evento").distinct(), repairs, "id_evento"
    ).fillna(0, ["supporting_rows"])


def entity_id_repairs(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Suggest the canonical form, ``Q`` followed by digits, for ids such as ``q42``, ``42`` or a full URL.

    ``repaired_id`` is null if no number can be extracted. If it is ``already_in_use``, one entity is
    split across two keys and its medals are counted separately.
    """
    return suggest_id_repairs(Tables.open(spark, data_dir, store)["bronze_accepted"])


def coordinate_repairs(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Suggest replacements for missing or invalid birthplace coordinates.

    The source also stores each position as ``Point(lon lat)``, and that string is often valid when the
    two numeric columns are not. A place without a valid point has 0 ``supporting_rows``.
    """
    return suggest_coordinate_repairs(Tables.open(spark, data_dir, store))


def region_parent_repairs(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Suggest a parent for regions whose medals are dropped or misattributed when rolled up.

    A region's code is its parent's code plus one character. ``parent_known`` indicates whether the
    derived code exists at the parent level.
    """
    return suggest_parent_region_repairs(
        Tables.open(spark, data_dir, store)["silver_region_nuts"]
    )


def event_sport_repairs(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Suggest a sport for events that are reported under an unknown sport.

    The star schema links events to sports only through the discipline, so an event without a discipline
    loses the sport in its source rows. An event with no sport in the source has 0 ``supporting_rows``.
    """
    return suggest_sport_repairs(Tables.open(spark, data_dir, store))
