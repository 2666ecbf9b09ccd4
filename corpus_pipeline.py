"""Five-stage pipeline from raw documents to training tokens. Each stage consumes the previous stage's output.

A stage is a function of ``(spark, docs, sf_dir)``, where the data directory ``sf_dir`` contains ``labels`` and
``benchmark``. All stages except the last preserve the input schema. For their handling of nulls, empty text and
duplicate rows, see the corresponding operator in :mod:`podiumlake.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from podiumlake.llm.decontamination import drop_contaminated
from podiumlake.llm.jaccard_join import drop_near_duplicates
from podiumlake.llm.line_templates import drop_template_lines
from podiumlake.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    encode_with_digests,
    train_toxicity_model,
)
from podiumlake.llm.toxicity import drop_toxic
from podiumlake.sources.scratch import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs,
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip lines that match recurring templates and recompute ``n_chars`` if present. No documents are dropped."""
    cleaned = drop_template_lines(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or reordered."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
