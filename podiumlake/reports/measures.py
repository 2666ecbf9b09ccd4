"""Reporting model measures, and queries that group and filter them by any field in the star schema."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
)

from podiumlake.functions.columns import named, safe_ratio
from podiumlake.functions.dates import MONTH_NAMES, age, age_band, calendar_levels
from podiumlake.operators.dimensions import deduplicate_dimension
from podiumlake.operators.joins import lookup
from podiumlake.sources.store import Store
from podiumlake.warehouse.gold import ATHLETE_ATTRIBUTES, FACT_COLUMNS
from podiumlake.warehouse.tables import Tables

# A filter is a value to match, a collection of such values, or a function that builds a predicate from the column.
Filter = str | float | date | None | Collection[Any] | Callable[[Column], Column]


def _count_matching(field: str, value: str) -> Column:
    return count_if(col(field) == value)


def count_distinct_with_null(field: str) -> Column:
    """Count distinct values, including null."""
    return count_distinct(struct(field))


# Each measure is an aggregate over fact rows.
MEASURES: dict[str, Callable[[], Column]] = {
    "total_medals": lambda: F.count("*"),
    "gold_medals": lambda: _count_matching("tipo_medalla", "gold"),
    "silver_medals": lambda: _count_matching("tipo_medalla", "silver"),
    "bronze_medals": lambda: _count_matching("tipo_medalla", "bronze"),
    "female_medals": lambda: _count_matching("sexo", "female"),
    "male_medals": lambda: _count_matching("sexo", "male"),
    "unique_athletes": lambda: count_distinct("id_atleta"),
    "unique_sports": lambda: count_distinct_with_null("nombre_deporte"),
    "female_share": lambda: safe_ratio(
        measure("female_medals"), measure("total_medals")
    ),
    "gold_share": lambda: safe_ratio(measure("gold_medals"), measure("total_medals")),
    "medals_per_athlete": lambda: safe_ratio(
        measure("total_medals"), measure("unique_athletes")
    ),
    "mean_age": lambda: avg(age("fecha_nacimiento")),
    "mean_age_blank_as_zero": lambda: avg(age("fecha_nacimiento", blank_as_zero=True)),
}
_SEX_MEASURES = {"female_medals", "male_medals", "female_share"}

# This measure counts distinct names in the country dimension. Filters propagate one way, from
# dimension to fact table, so only fields of that dimension affect it.
COUNTRIES = "countries"

# Lookup fields, as dimension -> (join key in the fact table, {field: dimension column}).
_DIMENSION_LOOKUPS = {
    "dim_pais": (
        "id_pais",
        {"country_name": "nombre"}
        | {
            name: name
            for name in ("codigo_iso2", "codigo_iso3", "codigo_coi", "es_pais_conocido")
        }
        | {
            name: name
            for name in (
                "total_medallas",
                "medallas_oro",
                "medallas_plata",
                "medallas_bronce",
            )
        },
    ),
    "dim_atleta": (
        "id_atleta",
        {"enlace_atleta": "enlace", "id_nuts3_nacimiento": "id_nuts3_nacimiento"},
    ),
    "dim_evento": (
        "id_evento",
        {name: name for name in ("enlace_evento", "id_disciplina", "id_deporte")},
    ),
    "dim_nuts": (
        "id_nuts3",
        {
            name: name
            for name in ("nombre_nuts3", "nombre_nuts2", "nombre_nuts1", "nombre_nuts0")
        }
        | {
            name: name
            for name in ("poblacion_nuts3", "pib_nuts3", "poblacion_nuts2", "pib_nuts2")
        },
    ),
}

# Fields computed from the birth date.
_AGE_FIELDS = ("edad", "grupo_edad")
_CALENDAR_FIELDS = (
    "year_no",
    "quarter_no",
    "quarter_name",
    "month_no",
    "month_name",
    "day_no",
)

FIELDS = (
    *FACT_COLUMNS,
    *ATHLETE_ATTRIBUTES,
    *(field for _, fields in _DIMENSION_LOOKUPS.values() for field in fields),
    *_AGE_FIELDS,
    *_CALENDAR_FIELDS,
)


def measure(name: str) -> Column:
    """Return the aggregate expression for a measure."""
    return MEASURES[name]()


def measures(*names: str) -> list[Column]:
    """Return the aggregate expressions for several measures, each aliased to its name."""
    return [measure(name).alias(name) for name in names]


def fact_with_fields(tables: Tables, fields: Iterable[str]) -> DataFrame:
    """Enrich the fact table with ``fields``, joining only the required dimensions.

    Fact rows are never dropped or duplicated: a duplicate dimension key resolves to each field's minimum value.
    """
    requested = set(fields)
    if unknown := requested.difference(FIELDS):
        raise ValueError(f"unknown fields: {', '.join(sorted(unknown))}")
    df = (
        tables.fact_with_athletes()
        if requested.intersection(ATHLETE_ATTRIBUTES)
        else tables["fact_medalla"]
    )
    for dimension, (join_key, columns) in _DIMENSION_LOOKUPS.items():
        if attributes := {
            field: column for field, column in columns.items() if field in requested
        }:
            df = lookup(
                df,
                deduplicate_dimension(tables[dimension], join_key, **attributes),
                join_key,
            )
    if requested.intersection(_AGE_FIELDS):
        df = df.withColumn("edad", age("fecha_nacimiento")).withColumn(
            "grupo_edad", age_band("edad")
        )
    if requested.intersection(_CALENDAR_FIELDS):
        df = df.withColumns(calendar_levels("fecha_nacimiento"))
    return df


def _apply_filters(df: DataFrame, where: Mapping[str, Filter]) -> DataFrame:
    for field, spec in where.items():
        column = col(field)
        if callable(spec):
            df = df.where(spec(column))
        else:
            values = (
                list(spec)
                if isinstance(spec, Collection) and not isinstance(spec, str)
                else [spec]
            )
            df = df.where(column.isin(values) | (column.isNull() & lit(None in values)))
    return df


def _with_country_count(
    agg_df: DataFrame, tables: Tables, by: Sequence[str], where: Mapping[str, Filter]
) -> DataFrame:
    key, columns = _DIMENSION_LOOKUPS["dim_pais"]
    countries = tables["dim_pais"].select(key, *named(columns))
    countries = _apply_filters(
        countries,
        {field: spec for field, spec in where.items() if field in countries.columns},
    )
    count = count_distinct_with_null("country_name").alias(COUNTRIES)
    if join_keys := [field for field in by if field in countries.columns]:
        return lookup(
            agg_df,
            countries.groupBy(*join_keys).agg(count),
            join_keys,
            nulls_match=True,
        ).fillna(0, [COUNTRIES])
    return agg_df.withColumn(COUNTRIES, countries.agg(count).scalar())


def _sort_key(term: str) -> Column:
    name = term.removeprefix("-")
    # Sort months in calendar order, not alphabetically.
    column = (
        array_position(lit(list(MONTH_NAMES)), col(name))
        if name == "month_name"
        else col(name)
    )
    return column.desc_nulls_last() if term.startswith("-") else column.asc_nulls_last()


def measure_query(
    tables: Tables,
    select: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Filter] | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the measures in ``select``, grouped by the fields in ``by``.

    ``where`` maps fields to their :data:`Filter`. ``order_by`` lists result columns, with a leading ``-``
    for descending order; nulls sort last. If ``select`` is empty, only the distinct groups are returned.
    """
    where = where or {}
    if unknown := set(select).difference(MEASURES, [COUNTRIES]):
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown))}")
    if not select and not by:
        raise ValueError("a query needs a measure or a field to group by")
    if missing_columns := {term.removeprefix("-") for term in order_by}.difference(
        select, by
    ):
        raise ValueError(
            f"cannot sort by columns that the result lacks: {', '.join(sorted(missing_columns))}"
        )

    fields = [*by, *where, *(["sexo"] if _SEX_MEASURES.intersection(select) else [])]
    fact_measures = [name for name in select if name != COUNTRIES] or ["total_medals"]
    agg_df = (
        _apply_filters(fact_with_fields(tables, fields), where)
        .groupBy(*by)
        .agg(*measures(*fact_measures))
    )
    if COUNTRIES in select:
        agg_df = _with_country_count(agg_df, tables, by, where)
    result = agg_df.select(*by, *select)
    return result.orderBy(*map(_sort_key, order_by)) if order_by else result


def measure_query_ad_hoc(
    spark: SparkSession, data_dir: str, store: Store | None = None, **request: Any
) -> DataFrame:
    """Run an ad hoc report query, passing ``request`` to :func:`measure_query`.

    The default query reports each known country's performance by sport, ordered by medal count descending.
    """
    request = request or {
        "select": [
            "total_medals",
            "unique_athletes",
            "gold_share",
            "female_share",
            "mean_age",
        ],
        "by": ["country_name", "nombre_deporte"],
        "where": {"es_pais_conocido": [True]},
        "order_by": ["-total_medals", "country_name", "nombre_deporte"],
    }
    return measure_query(Tables.open(spark, data_dir, store), **request)
