"""Chat formatting with native Spark expressions: collect and sort turns, merge same-role runs, and concatenate.

A conversation is rendered as::

    <s><|role|>user<|says|>first<|more|>second<|end|><|role|>assistant<|says|>answer<|end|></s>

Consecutive turns with the same role share a block, separated by ``<|more|>``, so merging preserves every turn.
Control strings (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) in a text or role are escaped by inserting a
backslash after their first character, in addition to any already there. This is reversible and changes nothing else.

Formatting takes one shuffle, by conversation. Each conversation is one output row, so its text must fit in one task
unless it is formatted in parts; the cost is nearly linear in its length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    expr,
    flatten,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from podiumlake.llm.texts import let

OPEN, CLOSE = "<s>", "</s>"
ROLE = "<|role|>"
SAYS = "<|says|>"
MORE = "<|more|>"
END = "<|end|>"

# Matches the first character of a control string, regardless of how many backslashes follow it.
_CONTROL_START_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    """Escape the control strings in ``text``."""
    return regexp_replace(text, _CONTROL_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, _CONTROL_START_PATTERN + r"\\", "$1")


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of an array in O(log n) passes."""

    def add_shifted(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    def run_passes(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial)))), initial, add_shifted
        )

    return let(values, run_passes)


def _group_consecutive_turns(turns: Column) -> Column:
    """Group consecutive turns with the same role into ``(role, texts)`` blocks."""
    indices = sequence(lit(0), size(turns))
    bounds = F.filter(
        indices, lambda i: ~get(turns, i)["role"].eqNullSafe(get(turns, i - 1)["role"])
    )

    def build_block(start: Column, stop: Column) -> Column:
        texts = transform(sequence(start, stop - 1), lambda i: turns[i]["text"])
        return struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    return let(
        bounds,
        lambda b: zip_with(
            F.slice(b, 1, size(b) - 1), F.slice(b, 2, size(b) - 1), build_block
        ),
    )


def _pieces(blocks: Column, loss_roles: Sequence[str]) -> Column:
    """Build a ``(before, text, after, trained)`` segment per turn: its text, surrounding markers and loss flag."""

    def build_segments(block: Column) -> Column:
        def build_segment(text: Column, i: Column) -> Column:
            return struct(
                when(i == 0, concat(lit(ROLE), block["role"], lit(SAYS)))
                .otherwise(MORE)
                .alias("before"),
                text.alias("text"),
                when(i == size(block["texts"]) - 1, END).otherwise("").alias("after"),
                block["role"].isin(*loss_roles).alias("trained"),
            )

        return transform(block["texts"], build_segment)

    return flatten(transform(blocks, build_segments))


def _render_segment(piece: Column) -> Column:
    return concat(piece["before"], piece["text"], piece["after"])


def _loss_spans(pieces: Column) -> Column:
    def build_span(piece: Column, offset: Column) -> Column:
        end = len(OPEN) + offset - length(piece["after"])
        return when(
            piece["trained"],
            struct((end - length(piece["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = _prefix_sums(
        transform(pieces, lambda piece: length(_render_segment(piece)))
    )
    return F.filter(
        zip_with(pieces, end_offsets, build_span), lambda span: span.isNotNull()
    )


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int | None = None,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows into ``(conv_id, formatted, loss_spans, n_blocks)``.

    ``loss_spans`` is the loss mask: zero-based, end-exclusive ``(start, end)`` code point offsets of each text whose
    role is in ``loss_roles``, excluding markers. If ``part_turns`` is set, each range of that many turn numbers is
    formatted as a separate row, identified by a ``part`` column, so that no conversation is too large for a task.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are ordered by role, then by
    text; duplicate rows are kept. Rows with a null ``conv_id`` form a single conversation with a null id.
    Other columns are ignored, and empty input yields empty output.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    keys = ["conv_id"]
    if part_turns:
        turns = turns.withColumn("part", expr(f"turn div {part_turns:d}"))
        keys = [*keys, "part"]
    ordered = turns.groupBy(*keys).agg(sort_array(collect_list(turn)).alias("turns"))
    escaped = transform(
        "turns",
        lambda t: struct(*(escape(t[name]).alias(name) for name in ("role", "text"))),
    )
    merged = ordered.select(
        *keys, let(escaped, _group_consecutive_turns).alias("blocks")
    )
    segmented = merged.withColumns(
        {"pieces": _pieces(col("blocks"), loss_roles), "n_blocks": size("blocks")}
    )
    return segmented.select(
        *keys,
        concat(
            lit(OPEN), array_join(transform("pieces", _render_segment), ""), lit(CLOSE)
        ).alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
        "n_blocks",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of ``(role, text)`` turns."""

    def parse_block(block: Column) -> Column:
        def build_turns(role: Column) -> Column:
            texts = split(substring_index(block, SAYS, -1), re.escape(MORE))
            return transform(
                texts,
                lambda text: struct(role.alias("role"), unescape(text).alias("text")),
            )

        return let(
            unescape(substring_index(substring_index(block, SAYS, 1), ROLE, -1)),
            build_turns,
        )

    blocks = F.filter(split(formatted, re.escape(END)), lambda block: block != CLOSE)
    return flatten(transform(blocks, parse_block))


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by the loss mask."""

    # UTF-32 uses four bytes per code point, so a span can be sliced without scanning from the start of the text.
    # Each span is decoded with its preceding character, because the decoder would strip a leading U+FEFF as a BOM.
    def extract_span(utf32: Column, span: Column) -> Column:
        padded = decode(
            utf32.substr(4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)),
            "UTF-32",
        )
        return unescape(substr(padded, lit(2)))

    return let(
        encode(formatted, "UTF-32"),
        lambda utf32: transform(loss_spans, lambda s: extract_span(utf32, s)),
    )


def audit_formatting(formatted: DataFrame) -> DataFrame:
    """Parse the output of :func:`format_conversations` and compute counts and SHA-256 digests for reconciliation.

    These match those of the input rows if and only if formatting is lossless and the loss mask is aligned.
    """
    parsed = formatted.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_masked_texts(col("formatted"), col("loss_spans")), "").alias(
            "loss"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_blocks",
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_blocks",
    )
