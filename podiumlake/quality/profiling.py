"""Profile raw values and measure how cleaning and deduplication affect them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    length,
    lit,
    posexplode_outer,
    struct,
    when,
)

from podiumlake.functions.cleaning import (
    MISSING_MARKER,
    is_present,
    safe_date,
    safe_double,
)
from podiumlake.functions.columns import named, total
from podiumlake.operators.dimensions import select_and_clean
from podiumlake.operators.frames import literal_dataframe
from podiumlake.operators.joins import lookup
from podiumlake.operators.reshape import unpivot_columns
from podiumlake.sources.readers import read_source
from podiumlake.sources.store import Store
from podiumlake.warehouse.tables import Tables

# The raw columns that the silver layer casts to dates and numbers.
DATE_COLUMNS = ("date_of_birth",)
NUMBER_COLUMNS = (
    "lat",
    "lon",
    "nuts2_population",
    "nuts3_population",
    "nuts2_gdp",
    "nuts3_gdp",
)

# Each entity's id column, followed by the attributes that should be consistent across its rows.
ENTITY_COLUMNS = {
    "country": (
        "country_medal_wikidata_id",
        "country_medal",
        "country_medal_code2",
        "country_medal_code3",
        "country_medal_ioc_country_code",
    ),
    "delegation": (
        "delegation_wikidata_id",
        "delegation_name",
        "delegation_link",
        "country_medal_wikidata_id",
    ),
    "event": (
        "event_wikidata_id",
        "event_name",
        "event_link",
        "event_part_of_wikidata_id",
    ),
    "athlete": (
        "medalist_wikidata_id",
        "medalist_name",
        "date_of_birth",
        "sex_or_gender",
        "place_of_birth_wikidata_id",
    ),
    "place": ("place_of_birth_wikidata_id", "place_of_birth", "lat", "lon", "nuts3_id"),
    "region": ("nuts3_id", "nuts3_name", "nuts2_id"),
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return missing-value counts and statistics on populated values for each column of an all-string DataFrame."""
    value, count = col("value"), col("count")
    is_populated = is_present("value") & (value != "")
    # Add a zero-count null per column so that every column appears in the result even if the input is empty.
    placeholders = literal_dataframe(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        "column_name string, value string, count bigint",
    )
    value_counts = (
        unpivot_columns(df, df.columns)
        .groupBy("column_name", "value")
        .count()
        .union(placeholders)
    )
    metrics = {
        "null_rows": total(when(value.isNull(), count)),
        "na_rows": total(when(value == MISSING_MARKER, count)),
        "empty_rows": total(when(value == "", count)),
        "value_rows": total(when(is_populated, count)),
        "distinct_values": count_if(is_populated),
        "max_length": F.max(when(is_populated, length(value))),
        "top_value": F.min(when(is_populated, struct(-count, value)))["value"],
        "top_rows": F.max(when(is_populated, count).otherwise(0)),
    }
    return value_counts.groupBy("column_name").agg(*named(metrics))


def find_cast_failures(accepted_df: DataFrame) -> DataFrame:
    """Return the raw dates and numbers that are present but fail to cast, with a row count for each."""
    is_date = col("column_name").isin(*DATE_COLUMNS)
    cast_failed = when(is_date, safe_date("value").isNull()).otherwise(
        safe_double("value").isNull()
    )
    return (
        unpivot_columns(accepted_df, DATE_COLUMNS + NUMBER_COLUMNS)
        .where(is_present("value") & cast_failed)
        .groupBy("column_name", col("value").alias("raw_value"))
        .agg(F.count("*").alias("row_count"))
    )


def find_conflicting_attributes(accepted_df: DataFrame) -> DataFrame:
    """Return the attributes with conflicting values across an entity's rows; null counts as a value.

    Nearly all entities have a single combination of attribute values, and are filtered out before the
    attributes are exploded and compared individually.
    """
    column_mapping = {
        name: name for columns in ENTITY_COLUMNS.values() for name in columns
    }
    entity_structs = ", ".join(
        f"struct('{entity}' as entity, {key} as entity_id, array({', '.join(attributes)}) as attributes)"
        for entity, (key, *attributes) in ENTITY_COLUMNS.items()
    )
    entity_keys = ["entity", "entity_id"]
    variant_counts = (
        select_and_clean(accepted_df, **column_mapping)
        .selectExpr(f"inline(array({entity_structs}))")
        .where("entity_id is not null")
        .groupBy(*entity_keys, "attributes")
        .agg(F.count("*").alias("rows"))
    )
    # Both uses of variant_counts share one scan and shuffle only if column pruning and predicate pushdown alter
    # neither. Hence the sum rather than a count, the inner rather than a semi join, and the outer explode.
    conflicts = (
        variant_counts.groupBy(*entity_keys)
        .agg(expr("sum(rows) > max(rows) as disputed"))
        .where("disputed")
    )
    attribute_names = coalesce(
        *(
            when(col("entity") == name, lit(list(columns[1:])))
            for name, columns in ENTITY_COLUMNS.items()
        )
    )
    return (
        lookup(variant_counts, conflicts, entity_keys, "inner")
        .select(
            *entity_keys,
            "rows",
            posexplode_outer("attributes").alias("position", "value"),
        )
        .groupBy(
            *entity_keys, attribute_names[col("position")].alias("column_name"), "value"
        )
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*entity_keys, "column_name")
        .agg(
            F.count("*").alias("variants"),
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.max("rows")).alias("minority_rows"),
        )
        .where("variants > 1")
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column before modelling, in one scan and with exact counts.

    Each column's rows are classified as null, ``NA``, empty or populated. For populated values, the profile
    reports the distinct count, the maximum length, and the most frequent value with its row count.
    """
    return profile_columns(read_source(spark, data_dir))


def cast_loss_audit(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report the raw dates and numbers that safe casting silently converts to null.

    Returns one row per column and unparseable ``raw_value``, such as ``1999-02-30`` or ``48,5``, with the number
    of accepted rows that contain it. Values that were already missing are excluded.
    """
    return find_cast_failures(Tables.open(spark, data_dir, store)["bronze_accepted"])


def dimension_conflicts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Find the entities with conflicting source rows, which cause duplicate keys and dropped values.

    Returns one row per entity and conflicting attribute with the number of ``variants``, the entity's row count,
    and the ``minority_rows`` that differ from the most frequent variant.
    """
    return find_conflicting_attributes(
        Tables.open(spark, data_dir, store)["bronze_accepted"]
    )
