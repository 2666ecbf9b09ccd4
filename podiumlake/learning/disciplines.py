"""Suggest missing event disciplines with a classifier trained on the names of labelled events.

The model is a decision list (Yarowsky, 1994). A name's features (the ``clue`` column) are its unigrams,
bigrams and two-word prefix. Each feature predicts its most frequent discipline with a confidence score,
and the highest-confidence feature determines the result, which makes every suggestion interpretable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, least, lit, split, struct

from podiumlake.functions.cleaning import UNKNOWN_KEY, null_if_missing
from podiumlake.learning.splits import HOLDOUT, TRAIN, in_split, assign_split
from podiumlake.operators.dedupe import top_n_per_key
from podiumlake.operators.joins import lookup
from podiumlake.sources.scratch import materialize
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse.tables import Tables

# Pseudocount of counterexamples added to every feature, which lowers the confidence of rare features.
SMOOTHING_PSEUDOCOUNT = 0.5

# Fallback feature shared by all names; it predicts the most frequent discipline.
_ANY = "any"


def get_labelled_events(events: DataFrame) -> DataFrame:
    """Return one row per event with a non-null ``name``, along with its ``known_discipline`` and ``split``."""
    discipline = null_if_missing("wikidata_id_disciplina", [UNKNOWN_KEY])
    return (
        events.groupBy("wikidata_id_evento")
        .agg(F.min("nombre").alias("name"), F.min(discipline).alias("known_discipline"))
        .where("name is not null")
        .withColumn("split", assign_split("wikidata_id_evento", "known_discipline"))
    )


def _explode_features(events: DataFrame) -> DataFrame:
    """Return one row per event and distinct name feature."""
    features_sql = """concat(
        array('opening ' || array_join(slice(words, 1, 2), ' ')),
        transform(words, word -> 'word ' || word),
        transform(words, (word, position) -> concat_ws(' ', 'pair', word, get(words, position + 1)))
    )"""
    tokenized = events.withColumn("words", split("name", " "))
    return tokenized.withColumn(
        "clue", expr(f"explode(array_distinct({features_sql}))")
    ).drop("name", "words")


def fit_decision_list(train_df: DataFrame) -> DataFrame:
    """Return the most frequent ``discipline`` and its smoothed ``confidence`` for each feature (``clue``)."""
    features = _explode_features(train_df).unionByName(
        train_df.drop("name").withColumn("clue", lit(_ANY))
    )
    label_counts = features.groupBy("clue", "known_discipline").count()
    return label_counts.groupBy("clue").agg(
        F.min(struct(-col("count"), "known_discipline"))["known_discipline"].alias(
            "discipline"
        ),
        (F.max("count") / (F.sum("count") + SMOOTHING_PSEUDOCOUNT)).alias("confidence"),
    )


def apply_decision_list(events: DataFrame, model: DataFrame) -> DataFrame:
    """Predict a ``suggested_discipline`` for each event, with the deciding feature (``clue``) and ``confidence``."""
    vote = struct((-col("confidence")).alias("doubt"), "discipline", "clue").alias(
        "vote"
    )
    votes = lookup(_explode_features(events), model.select("clue", vote), "clue")
    top_votes = top_n_per_key(
        votes, "wikidata_id_evento", [asc_nulls_last("vote")], 1, "_position"
    )
    # Use a scalar subquery for the fallback feature: joining on it would skew all events into one partition.
    predictions = top_votes.withColumn(
        "vote", least("vote", model.where(col("clue") == _ANY).select(vote).scalar())
    )
    output_exprs = (
        "vote.clue",
        "vote.discipline as suggested_discipline",
        "-vote.doubt as confidence",
    )
    return predictions.selectExpr(*events.drop("name").columns, *output_exprs)


def suggest_disciplines(events: DataFrame, store: Store) -> DataFrame:
    """Fit the model, store it with its suggestions and holdout accuracy, and return the suggestions."""
    labelled = materialize(get_labelled_events(events))
    model = store.table("models", "discipline_model").replace(
        fit_decision_list(labelled.where(in_split(TRAIN)))
    )
    suggestions = store.table("models", "discipline_suggestions").replace(
        apply_decision_list(labelled.where(~in_split(TRAIN)), model)
    )
    store.table("models", "discipline_model_quality").replace(
        suggestions.where(in_split(HOLDOUT)).selectExpr(
            "count(*) as held_out",
            "avg(int(suggested_discipline = known_discipline)) as accuracy",
        )
    )
    return suggestions.select(
        "wikidata_id_evento", "split", "known_discipline", "suggested_discipline"
    )


def event_discipline_suggestion(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Suggest a discipline for each event that lacks one, as a starting point for manual overrides.

    These events have ``split`` set to ``missing``. The ``holdout`` rows have a ``known_discipline`` but are
    excluded from training, so they can be used to evaluate the suggestions. The event table is not modified.
    """
    return suggest_disciplines(
        Tables.open(spark, data_dir, store)["silver_evento"],
        store_or_scratch(spark, store),
    )
