"""Remove boilerplate lines using a fixed-depth log-template tree (based on He, Zhu, Zheng and Lyu, 2017).

Lines are tokenized on whitespace, and tokens containing a digit are masked as variables up front. The tree routes
each line to a *leaf* by its token count and then its leading tokens. Within a leaf, the *support* of a token is
the number of lines that have it in the same position. A line's highest-support tokens are kept as constants and
the others become wildcards, so ``Posted by Ann in News today`` and ``Posted by Bo in Sport today`` share a
template. Unlike with an online parser, the result does not depend on row order.

Each leaf is counted in a single task, using arrays of token hashes. Skewed leaves are salted into size-bounded
shards, and Spark sums the partial counts to produce the same supports.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    element_at,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from podiumlake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    find_run_offsets,
)
from podiumlake.llm.batches import (
    Batches,
    decoded,
    repartition_and_sort,
    map_batches,
    slice_batches,
    align_batches_to_groups,
)
from podiumlake.llm.steps import materialize_and_release
from podiumlake.llm.texts import wrap_in_struct, let, text_bytes, text_key
from podiumlake.llm.words import CharacterTable, WordSplitter, is_visible
from podiumlake.operators.joins import lookup, matching
from podiumlake.sources.scratch import materialize

_LINE_SCHEMA = "text_key binary, line_no int, leaf long, tokens array<int>"
_SUPPORTED_LINE_SCHEMA = f"{_LINE_SCHEMA}, shard long, supports array<long>"
# Fixed per-line overhead, added to the token count when sizing a leaf.
_LINE_WEIGHT = 8


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for line template detection.

    A template keeps at least ``constant_percent`` of a line's tokens, and is recurring if it appears in at least
    ``min_documents`` texts. ``leaf_tokens`` limits how much of a leaf one task counts; it does not affect the result.
    """

    leading_tokens: int = 2
    constant_percent: int = 60
    min_documents: int = 10
    leaf_tokens: int = 32_768


class LineParser:
    """Tokenizes texts and routes each line to its leaf."""

    def __init__(self, leading_tokens: int) -> None:
        self._leading_tokens = leading_tokens
        self._split = WordSplitter(is_visible, ignore_case=False)
        self._digits = CharacterTable(str.isdigit, bool)

    def __call__(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
        """Return the text index, line number, leaf and token hashes of each non-blank line."""
        words = self._split(texts)
        tokens = words.hashes()
        tokens[
            np.searchsorted(
                words.starts, np.flatnonzero(self._digits(words.codes)), side="right"
            )
            - 1
        ] = 0
        line_ends = np.flatnonzero(words.codes == ord("\n"))
        offsets = np.append(0, np.searchsorted(words.starts, line_ends))
        lines = np.flatnonzero(np.diff(offsets))
        starts = offsets[lines]
        counts = np.diff(offsets)[lines]
        leaves = counts.astype(np.uint64)
        for position in range(self._leading_tokens):
            leaves = mix64(leaves + tokens[starts + np.minimum(position, counts - 1)])
        first_lines = np.searchsorted(line_ends, words.text_bounds)
        text_indices = np.searchsorted(first_lines, lines, side="right") - 1
        token_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), tokens.astype(np.int32)
        )
        return (
            text_indices,
            lines - first_lines[text_indices],
            leaves.view(np.int64),
            token_lists,
        )


def _find_skewed_leaves(documents: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return ``(leaf, shards)`` for leaves that are too large to count in a single task."""

    def compute_line_weights(batches: Batches) -> Iterator[tuple]:
        parser = LineParser(settings.leading_tokens)
        for batch in slice_batches(batches):
            _, _, leaves, tokens = parser(decoded(batch["text"]))
            yield leaves, tokens.value_lengths().to_numpy() + _LINE_WEIGHT

    weights = map_batches(
        documents.select(text_bytes()), compute_line_weights, "leaf long, weight int"
    )
    leaves = weights.groupBy("leaf").agg(
        ceil(F.sum("weight") / settings.leaf_tokens).alias("shards")
    )
    return materialize(leaves.where("shards > 1"))


def _deduplicate_batch(rows: pa.RecordBatch, *columns: str) -> pa.RecordBatch:
    """Deduplicate a batch on ``text_key`` and the given ``columns``."""
    keys = zip(
        *(rows[name].to_pylist() for name in ("text_key", *columns)), strict=True
    )
    return rows.take(
        np.fromiter({key: index for index, key in enumerate(keys)}.values(), np.int64)
    )


def _parse_lines(documents: DataFrame, settings: TemplateSettings) -> DataFrame:
    def parse_batches(batches: Batches) -> Iterator[tuple]:
        parser = LineParser(settings.leading_tokens)
        for batch in slice_batches(map(_deduplicate_batch, batches)):
            text_indices, *line_columns = parser(decoded(batch["text"]))
            yield batch["text_key"].take(text_indices), *line_columns

    return map_batches(
        documents.select(text_key(), text_bytes()), parse_batches, _LINE_SCHEMA
    )


def _token_counts(lines: pa.RecordBatch) -> np.ndarray:
    return lines["tokens"].value_lengths().to_numpy().astype(np.int64)


def _hash_cells(lines: pa.RecordBatch) -> np.ndarray:
    """Return a hash of each token's *cell*, the tuple ``(leaf, position, token)``."""
    positions = concat_ranges(
        mix64(lines["leaf"].to_numpy().view(np.uint64)).view(np.int64),
        _token_counts(lines),
    )
    return (
        mix64(positions.view(np.uint64)).view(np.int64)
        + lines["tokens"].flatten().to_numpy()
    )


def _filter_candidate_lines(
    lines: pa.RecordBatch, supports: np.ndarray, settings: TemplateSettings
) -> tuple:
    """Return the lines with enough frequent tokens to match a recurring template, with per-token supports."""
    counts = _token_counts(lines)
    frequent_counts = np.bincount(
        segment_ids(counts), supports >= settings.min_documents, len(counts)
    )
    is_candidate = 100 * frequent_counts >= settings.constant_percent * counts
    return *lines.filter(is_candidate).columns, pa.ListArray.from_arrays(
        lengths_to_offsets(counts), supports
    ).filter(is_candidate)


def _count_skewed_leaves(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Count cells per shard, sum across shards, and join the totals of frequent cells back to each shard."""

    def count_cells(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            shards = np.repeat(batch["shard"].to_numpy(), _token_counts(batch))
            cells = _hash_cells(batch)
            order = np.lexsort((cells, shards))
            offsets = find_run_offsets(shards[order], cells[order])
            yield shards[order[offsets[:-1]]], cells[order[offsets[:-1]]], np.diff(
                offsets
            )

    def apply_totals(shard: pa.Table, totals: pa.Table) -> pa.Table:
        batch = pa.concat_batches(shard.to_batches())
        supports = (
            totals["support"]
            .take(pc.index_in(_hash_cells(batch), totals["cell"].combine_chunks()))
            .fill_null(0)
        )
        return pa.table(
            list(_filter_candidate_lines(batch, supports.to_numpy(), settings)),
            [*batch.column_names, "supports"],
        )

    partial_counts = materialize(
        map_batches(lines, count_cells, "shard long, cell long, lines long")
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("lines").alias("support"))
    frequent_cells = lookup(
        partial_counts,
        totals.where(col("support") >= settings.min_documents),
        "cell",
        "inner",
    )
    return (
        lines.groupBy("shard")
        .cogroup(frequent_cells.groupBy("shard"))
        .applyInArrow(apply_totals, _SUPPORTED_LINE_SCHEMA)
    )


def _find_supported_lines(
    documents: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return candidate recurring lines with their token ``supports``. Duplicate texts count once."""

    def compute_supports(batches: Batches) -> Iterator[tuple]:
        for batch in align_batches_to_groups(
            (_deduplicate_batch(batch, "line_no") for batch in batches), "shard"
        ):
            lines = batch.drop_columns("shards")
            unskewed = lines.filter(batch["shards"].is_null())
            skewed = lines.filter(batch["shards"].is_valid())
            leaf_sizes = np.diff(find_run_offsets(unskewed["leaf"].to_numpy()))
            unskewed = unskewed.filter(
                np.repeat(leaf_sizes >= settings.min_documents, leaf_sizes)
            )
            _, cell_indices, totals = np.unique(
                _hash_cells(unskewed), return_inverse=True, return_counts=True
            )
            yield _filter_candidate_lines(unskewed, totals[cell_indices], settings)
            yield *skewed.columns, [None] * len(skewed)

    parsed_lines = lookup(
        _parse_lines(documents, settings),
        _find_skewed_leaves(documents, settings),
        "leaf",
    )
    shard_key = xxhash64("leaf", pmod(xxhash64("text_key", "line_no"), col("shards")))
    sharded = repartition_and_sort(
        parsed_lines.withColumn("shard", shard_key), "shard", "text_key", "line_no"
    )
    with_supports = materialize_and_release(
        map_batches(sharded, compute_supports, _SUPPORTED_LINE_SCHEMA)
    )
    skewed = _count_skewed_leaves(
        with_supports.where("supports is null").drop("supports"), settings
    )
    return with_supports.where("supports is not null").unionByName(skewed)


def find_recurring_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return ``(text_key, line_no, template)`` for each line (0-indexed) whose template recurs across documents."""
    num_constants = ceil(size("tokens") * settings.constant_percent / 100).cast("int")
    min_support = element_at(sort_array("supports", asc=False), num_constants)
    pattern = let(
        min_support,
        lambda cutoff: zip_with(
            "tokens", "supports", lambda token, n: when(n >= cutoff, token).otherwise(0)
        ),
    )
    lines = _find_supported_lines(documents, settings)
    line_templates = materialize(
        lines.select("text_key", "line_no", xxhash64("leaf", pattern).alias("template"))
    )
    doc_frequencies = line_templates.groupBy("template").agg(
        count_distinct("text_key").alias("texts")
    )
    return matching(
        line_templates,
        doc_frequencies.where(col("texts") >= settings.min_documents),
        "template",
    )


def drop_template_lines(
    documents: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    dropped: str | None = None,
) -> DataFrame:
    """Remove lines from ``text`` whose template recurs across documents, preserving all rows and columns.

    Exact duplicates count as one document, so neither duplicating a document nor repeating a line within it
    causes lines to be removed. Lines are split on line feeds, and blank lines are kept. A null text stays null,
    and a text with every line removed becomes empty. Ids are not used. If ``dropped`` is given, a column of that
    name holds the 0-based numbers of the removed lines.
    """
    removals = (
        find_recurring_lines(documents, settings)
        .groupBy("text_key")
        .agg(collect_list("line_no").alias("gone"))
    )
    rows = lookup(wrap_in_struct(documents, text_key()), removals, "text_key")
    remaining_lines = let(
        split("row.text", "\n"),
        lambda lines: transform(
            array_except(sequence(lit(0), size(lines) - 1), "gone"), lambda i: lines[i]
        ),
    )
    cleaned_text = when(col("gone").isNull(), col("row.text")).otherwise(
        array_join(remaining_lines, "\n")
    )
    row = col("row").withField("text", cleaned_text)
    if dropped:
        row = row.withField(dropped, sort_array(coalesce("gone", array())))
    return rows.select(row.alias("row")).select("row.*")
