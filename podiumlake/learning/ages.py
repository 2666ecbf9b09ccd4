"""Age imputation for athletes without a valid birth date.

The model uses the median age of nested peer groups: all athletes, then by sport, sex and discipline.
Each group's median is shrunk toward its parent group's estimate, weighted by group size, to avoid
overfitting small groups. Medians are used because they minimise the absolute error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr, grouping_id, median, when

from podiumlake.functions.dates import age
from podiumlake.learning.splits import HOLDOUT, TRAIN, in_split, assign_split
from podiumlake.operators.joins import lookup
from podiumlake.quality.suite import EARLIEST_BIRTH, LATEST_BIRTH
from podiumlake.sources.scratch import materialize
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse.tables import Tables

# Grouping features in hierarchy order, mapped to their prior weight: the group size at which
# the group's median and the parent estimate are weighted equally.
PEER_FEATURES = {"nombre_deporte": 1, "sexo": 30, "nombre_disciplina": 30}


def build_athlete_features(tables: Tables) -> DataFrame:
    """Return one row per athlete in the fact table with peer features, ``known_age`` (if plausible) and ``split``."""
    is_plausible = col("fecha_nacimiento").between(EARLIEST_BIRTH, LATEST_BIRTH)
    return (
        tables.fact_with_athletes()
        .groupBy(
            "id_atleta",
            "sexo",
            when(is_plausible, age("fecha_nacimiento")).alias("known_age"),
        )
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("nombre_deporte", "nombre_disciplina")
            )
        )
        .withColumn("split", assign_split("id_atleta", "known_age"))
    )


def fit_age_model(train_df: DataFrame) -> DataFrame:
    """Compute the size and median age of each peer group; ``depth`` is its number of grouping features."""
    # Ages are small integers, so the exact median needs only a small histogram per group.
    return train_df.rollup(*PEER_FEATURES).agg(
        (len(PEER_FEATURES) - bit_count(grouping_id())).alias("depth"),
        count("*").alias("athletes"),
        median("known_age").alias("median_age"),
    )


def predict_ages(athletes: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted_age`` column, which is null only if the training set was empty."""
    df = athletes.withColumn(
        "predicted_age", model.where("depth = 0").select("median_age").scalar()
    )
    features: list[str] = []
    for feature, prior_weight in PEER_FEATURES.items():
        features.append(feature)
        weight = col("athletes") / (col("athletes") + prior_weight)
        groups = model.where(col("depth") == len(features)).select(
            *features, "median_age", weight.alias("trust")
        )
        smoothed_age = expr(
            "predicted_age + coalesce(trust * (median_age - predicted_age), 0)"
        )
        df = lookup(df, groups, features, nulls_match=True).withColumn(
            "predicted_age", smoothed_age
        )
        df = df.drop("median_age", "trust")
    return df


def impute_ages(tables: Tables, store: Store) -> DataFrame:
    """Fit the model, store it with its estimates and holdout error, and return the estimates."""
    athletes = materialize(build_athlete_features(tables))
    model = store.table("models", "age_model").replace(
        fit_age_model(athletes.where(in_split(TRAIN)))
    )
    predictions = predict_ages(athletes.where(~in_split(TRAIN)), model)
    estimates = store.table("models", "age_estimates").replace(
        predictions.select("id_atleta", "split", "known_age", "predicted_age")
    )
    store.table("models", "age_model_quality").replace(
        estimates.where(in_split(HOLDOUT)).selectExpr(
            "count(*) as held_out",
            "avg(abs(predicted_age - known_age)) as mean_absolute_error",
        )
    )
    return estimates


def age_imputation(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Impute ages for athletes without a valid birth date so that age reports can include them.

    Imputed rows have ``split`` set to ``missing``. The ``holdout`` rows have a ``known_age`` but are
    excluded from training, so they can be used to evaluate ``predicted_age``.
    """
    return impute_ages(
        Tables.open(spark, data_dir, store), store_or_scratch(spark, store)
    )
