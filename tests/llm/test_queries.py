"""Tests for the queries on sample data and for the pipeline on a synthetic corpus with one case per stage."""

from __future__ import annotations

import os
import random
from zlib import crc32

import duckdb
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from podiumlake.llm import queries
from podiumlake.llm.byte_pairs import decode_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, table
from tests.support import assert_same_rows


def _write_data_folder(spark, data_dir, rows, labels, benchmark):
    make_documents(spark, rows).withColumn(
        "n_chars", lit(0).cast("long")
    ).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0.92),
        (queries.quality_scores, "quality", 0.96),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, label, accuracy):
    labels = dict(
        queries.read_table(spark, sample_dir, "labels")
        .select("doc_id", label)
        .collect()
    )
    rows = query(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    model, flipped_model = (
        queries.train_toxicity_model(docs_df, df) for df in (labels_df, flipped_df)
    )
    assert len(model.terms) and model.weights.tolist() == flipped_model.weights.tolist()


def test_wildcard_rules_apply_only_when_no_site_rule_matches(spark, tmp_path):
    urls = [
        "http://spam-a.com/x",
        "http://spam-a.org/x",
        "http://a.net/fr/x",
        "http://a.net/de/x",
    ]
    table(spark, enumerate(urls), "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path)).select(
        "page_id", "rule", "verdict"
    )
    assert_same_rows(
        verdicts_df,
        [
            (0, "com/", "allow"),
            (1, None, "block"),
            (2, "net/fr/", "block"),
            (3, None, "allow"),
        ],
    )


def test_host_blocklist_applies_to_urls_without_a_path(spark, tmp_path):
    urls = [
        "http://spam-a.org",
        "http://mycasino.org?x",
        "http://ads.a.org#top",
        "http://a.org/casino.ads.spam-x",
    ]
    table(spark, enumerate(urls), "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path)).select(
        "page_id", "verdict"
    )
    assert_same_rows(
        verdicts_df, [(0, "block"), (1, "block"), (2, "block"), (3, "allow")]
    )


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        assert_same_rows(
            queries.url_verdicts(spark, sample_dir),
            conn.sql(queries.URL_VERDICTS_SQL).fetchall(),
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {doc_id: random_text(rng, 80) for doc_id in range(200)}
    benchmark_text = random_text(rng, 30)
    rows = [
        (doc_id, f"{text}\nPage {doc_id} of 200" if doc_id % 2 else text)
        for doc_id, text in clean_texts.items()
    ]
    # "grobnik" is a made-up toxic term for this test.
    rows += [
        (doc_id, f"{random_text(rng, 40)} grobnik {random_text(rng, 40)}")
        for doc_id in range(200, 240)
    ]
    rows += [
        (300, clean_texts[1] + " more"),
        (301, f"{random_text(rng, 50)} {benchmark_text}"),
        *EDGE_CASE_ROWS,
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(0, 240, 2)] + [
        (None, 1),
        (1, None),
    ]

    tokens_df = corpus_pipeline.run(
        spark, _write_data_folder(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    )
    decoded_df = decode_documents(
        tokens_df, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    assert_same_rows(
        decoded_df.select("doc_id", "text"),
        [*clean_texts.items(), (9001, ""), *dict.fromkeys(EDGE_CASE_ROWS[3:])],
    )


def test_stages_preserve_schema_on_empty_corpus(spark, tmp_path):
    data_dir = _write_data_folder(spark, tmp_path, [], [], [])
    docs_df = queries.read_table(spark, data_dir, "documents")
    stage_dfs = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert all(df.collect() == [] for df in stage_dfs)
