"""The reporting model: a self-contained copy of the star schema with ages and calendars, for dashboards to import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podiumlake.operators.dimensions import build_calendar
from podiumlake.plans.build import ensure_stored
from podiumlake.quality.reports import find_duplicate_keys
from podiumlake.reports.measures import fact_with_fields
from podiumlake.sources.releases import read_release, write_release
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse.tables import Tables, tables_in

DIMENSIONS = ("dim_pais", "dim_atleta", "dim_evento", "dim_nuts")

_LAYER = "reporting"


def athlete_calendar(tables: Tables) -> DataFrame:
    """Build a date dimension covering the full years spanned by the athletes' birth dates."""
    return build_calendar(tables["dim_atleta"], "fecha_nacimiento")


def refresh_model(gold: Tables, store: Store) -> Tables:
    """Atomically replace the reporting model and return it.

    The model's relationships require unique dimension keys; duplicates are reported in its
    ``repeated_dimension_keys`` table. :func:`read_model` never mixes tables from different refreshes.
    """
    model_tables = {
        **{name: gold[name] for name in DIMENSIONS},
        "fact_medalla": fact_with_fields(gold, ["edad", "grupo_edad"]),
        "athlete_calendar": athlete_calendar(gold),
        "fact_calendar": build_calendar(gold["fact_medalla"], "fecha_nacimiento"),
        "repeated_dimension_keys": find_duplicate_keys(gold, DIMENSIONS),
    }
    return Tables(write_release(store, _LAYER, model_tables))


def read_model(store: Store) -> Tables:
    """Read the tables from the latest completed refresh."""
    return Tables(read_release(store, _LAYER))


def bi_model_refresh(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Refresh the reporting model from the stored gold layer and return its fact table's keys and ages.

    ``edad`` is the athlete's age in the season's year and ``grupo_edad`` its five-year band; both are null
    without a birth date. Gold tables missing from the store are built first.
    """
    store = store_or_scratch(spark, store)
    model = refresh_model(
        ensure_stored(spark, data_dir, store, tables_in("gold")), store
    )
    keys = ("id_atleta", "id_pais", "id_evento", "id_nuts3")
    return model["fact_medalla"].select(
        "id_medalla", "tipo_medalla", *keys, "fecha_nacimiento", "edad", "grupo_edad"
    )


def birth_calendar(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Build a contiguous date dimension for the athletes' birth dates, with year, quarter, month and day.

    It covers full years so that a date axis can also show periods with no births.
    """
    return athlete_calendar(Tables.open(spark, data_dir, store))
