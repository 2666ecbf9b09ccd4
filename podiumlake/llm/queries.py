"""Queries that run the operators on the full tables of a data directory, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, length, sha2, size, when

from podiumlake.llm.byte_pairs import encode_documents
from podiumlake.llm.decontamination import flag_contaminated
from podiumlake.llm.jaccard_join import compute_jaccard_classes
from podiumlake.llm.line_templates import drop_template_lines
from podiumlake.llm.neighbours import find_nearest_neighbours
from podiumlake.llm.quality import train_quality
from podiumlake.llm.suffix_dedup import remove_repeats
from podiumlake.llm.toxicity import ToxicityModel, train_toxicity
from podiumlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    sort_by_specificity,
    site_rule,
)

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"

SITE_RULES = sort_by_specificity(
    [
        site_rule(ALLOW, "com"),
        site_rule(BLOCK, "example.com", "/en/"),
        site_rule(ALLOW, "www.example.com", "/en/"),
        site_rule(BLOCK, "net", "/es/"),
        site_rule(BLOCK, "net", "/fr/"),
    ]
)
# Fallback for URLs that match no site rule: block hosts and paths that rarely contain useful training text.
WILDCARD_RULES = [
    UrlRule("spam host", "*.spam-**", BLOCK),
    UrlRule("gambling host", "*casino**", BLOCK),
    UrlRule("advertising host", "*.ads.**", BLOCK),
    UrlRule("login page", "**/wp-login.php", BLOCK),
    UrlRule("program", "*/**.exe", BLOCK),
]

# DuckDB reference implementation of :func:`url_verdicts`, used by the tests to cross-check results.
URL_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT *, CASE
        WHEN '.' || host LIKE '%.www.example.com' AND path LIKE '/en/%' THEN 'www.example.com/en/'
        WHEN '.' || host LIKE '%.example.com' AND path LIKE '/en/%' THEN 'example.com/en/'
        WHEN '.' || host LIKE '%.net' AND path[:4] IN ('/es/', '/fr/') THEN 'net' || path[:4]
        WHEN '.' || host LIKE '%.com' AND path <> '' THEN 'com/'
    END AS rule, CASE
        WHEN rule IS NOT NULL THEN NULL
        WHEN '.' || host LIKE '%.spam-%' THEN 'spam host'
        WHEN host LIKE '%casino%' THEN 'gambling host'
        WHEN '.' || host LIKE '%.ads.%' THEN 'advertising host'
        WHEN path LIKE '%/wp-login.php' THEN 'login page'
        WHEN path LIKE '%.exe' THEN 'program'
    END AS wildcard_rule
    FROM parts
)
SELECT page_id, host, path, rule,
    if(rule IN ('example.com/en/', 'net/es/', 'net/fr/') OR wildcard_rule IS NOT NULL, 'block', 'allow') AS verdict,
    wildcard_rule
FROM ruled
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% holdout split excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _predict(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the training split, using its fraction of toxic labels as the prior."""
    train_labels = (
        labels.where(~held_out())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    prior = train_labels.agg(avg("toxic")).first()[0] or 0.0
    return train_toxicity(
        documents.where(~held_out()), train_labels.where("toxic = 1"), prior
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, returning ``(doc_id, held_out, score, predicted)``."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return _predict(documents, model.score(), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, returning ``(doc_id, held_out, score, predicted)``."""
    documents = read_table(spark, data_dir, "documents")
    trusted = read_table(spark, data_dir, "labels").where(
        ~held_out() & (col("quality").cast("int") == 1)
    )
    return _predict(
        documents,
        train_quality(documents.where(~held_out()), trusted).score(),
        QUALITY_THRESHOLD,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL rules to each page, returning ``(page_id, host, path, rule, verdict, wildcard_rule)``.

    The longest matching site ``rule`` takes precedence. If none matches, a ``wildcard_rule`` may block the page.
    """
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        SITE_RULES + WILDCARD_RULES,
    )
    is_site_rule = col("rule").isin([rule.name for rule in SITE_RULES])
    site = when(is_site_rule, col("rule"))
    wildcard = when(~is_site_rule, col("rule"))
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site.alias("rule"),
        "verdict",
        wildcard.alias("wildcard_rule"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all vectors, of each vector whose id is divisible by 20.

    Returns ``(query_id, rank, vec_id, score)``.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Returns ``(doc_id, class_id, class_size, n_links)``.
    """
    return compute_jaccard_classes(read_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, returning ``(doc_id, text, dropped_lines, n_dropped)``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_template_lines(documents, dropped="dropped_lines")
    return cleaned.withColumn("n_dropped", size("dropped_lines").cast("long"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items.

    Returns ``(doc_id, contaminated, n_items, item_id, coverage, tiles)``.
    """
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def encode_with_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and add SHA-256 digests of the token ids and the decoded text.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    encoded = encode_documents(documents, path, with_decoded=True)
    return encoded.select("doc_id", "n_tokens", *digests, "shared_bytes", "token_ids")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning ``(doc_id, n_tokens, ids_sha256, decoded_sha256, shared_bytes)``."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` after removing repeats of 50 bytes or more."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
