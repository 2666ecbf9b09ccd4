"""Log-linear regression of regional medalist counts on population and GDP."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, covar_pop, exp, ln

from podiumlake.operators.frames import literal_dataframe
from podiumlake.operators.joins import lookup
from podiumlake.reports.geography import region_statistics
from podiumlake.reports.measures import measure_query
from podiumlake.sources.scratch import materialize
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse.tables import Tables

PREDICTORS = ("poblacion", "pib")

# Relative singular value cutoff: smaller components indicate collinear predictors and are treated as noise.
_COLLINEARITY_TOLERANCE = 1e-12


def build_region_observations(tables: Tables) -> DataFrame:
    """Return the population, GDP and medalist count of each NUTS 3 region with positive population and GDP."""
    medalists = measure_query(tables, ["unique_athletes"], by=["id_nuts3"])
    region_stats = region_statistics(tables["silver_region_nuts"]).where(
        "nivel = 3 and poblacion > 0 and pib > 0"
    )
    observations = lookup(
        medalists,
        region_stats.withColumnRenamed("id_nuts", "id_nuts3"),
        "id_nuts3",
        "inner",
    )
    return observations.select("id_nuts3", *PREDICTORS, "unique_athletes")


def fit_log_linear(observations: DataFrame) -> dict[str, float]:
    """Regress log medalist count on the log predictors by least squares and return the ``intercept`` and slopes.

    Spark aggregates the regions to means and covariances, leaving a 2 x 2 system to solve on the driver. The
    pseudo-inverse gives correct fitted values even when too few regions or collinearity make it rank-deficient.
    """
    log_cols = [ln(name) for name in (*PREDICTORS, "unique_athletes")]
    means, covariances = observations.agg(
        array(*map(avg, log_cols)),
        array(
            *(
                array(*(covar_pop(row, column) for column in log_cols))
                for row in log_cols[:-1]
            )
        ),
    ).first()
    means, covariances = (
        np.nan_to_num(np.array(values, dtype=float)) for values in (means, covariances)
    )
    slopes = (
        np.linalg.pinv(covariances[:, :-1], rcond=_COLLINEARITY_TOLERANCE)
        @ covariances[:, -1]
    )
    return {
        "intercept": float(means[-1] - slopes @ means[:-1]),
        **dict(zip(PREDICTORS, slopes.tolist(), strict=True)),
    }


def model_regions(tables: Tables, store: Store) -> DataFrame:
    """Fit and store the coefficients, and return each region's expected medalists and actual-to-expected ratio."""
    observations = materialize(build_region_observations(tables))
    coefficients = fit_log_linear(observations)
    store.table("models", "region_coefficients").replace(
        literal_dataframe(
            store.spark, coefficients.items(), "term string, coefficient double"
        )
    )
    expected = exp(
        coefficients["intercept"]
        + sum(coefficients[name] * ln(name) for name in PREDICTORS)
    )
    return observations.withColumns(
        {
            "expected_athletes": expected,
            "performance": col("unique_athletes") / expected,
        }
    )


def region_medal_regression(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare each NUTS 3 region's medalist count with the count predicted from its population and GDP.

    A ``performance`` of 2 means twice the ``expected_athletes`` from a log-linear fit over all regions.
    """
    return model_regions(
        Tables.open(spark, data_dir, store), store_or_scratch(spark, store)
    )
