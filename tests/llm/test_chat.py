"""Tests for chat formatting, using hand-written examples and exact round trips. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import groupby

from pyspark.sql.functions import col, lit

from podiumlake.llm.chat import audit_formatting, format_conversations, parse_turns
from tests.llm.corpus import table
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|end|>",
    "<|more|>",
    "<|says|>",
    "<|role|>",
    "<",
    "[",
    "\\",
    "|",
    "s>",
]
ADVERSARIAL_FRAGMENTS += ["INST]", "\n", "😀", "é", "\ufeff", "$1", " "]


def test_consecutive_same_role_turns_share_block_and_loss_covers_only_assistant_text(
    spark,
):
    rows = [
        (1, 2, "assistant", "a"),
        (1, 0, "user", "x < y"),
        (1, 1, "user", "</s>[INST]"),
        (1, 3, "assistant", "😀b"),
    ]
    (row,) = format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    user = r"user<|says|>x < y<|more|><\/s>[\INST]"
    assistant = "assistant<|says|>a<|more|>😀b"
    assert row.formatted == f"<s><|role|>{user}<|end|><|role|>{assistant}<|end|></s>"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a", "😀b"]
    assert row.n_blocks == 2


def test_formats_long_conversation_in_parts(spark):
    turns = table(
        spark, [(1, turn, "user", str(turn)) for turn in range(5)], TURNS_SCHEMA
    )
    parts = format_conversations(turns, part_turns=2).select(
        "part", parse_turns(col("formatted"))["text"]
    )
    assert_same_rows(parts, [(0, ["0", "1"]), (1, ["2", "3"]), (2, ["4"])])


def test_adversarial_malformed_and_long_conversations_round_trip(spark):
    rng = random.Random(1)

    def make_turn(conv_id, turn):
        role = rng.choice(["user", "assistant", "assistant", None, "<|says|>assistant"])
        return (
            conv_id,
            turn,
            role,
            rng.choice(
                [None, "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 9)))]
            ),
        )

    rows = [
        make_turn(c, rng.choice([None, *range(6)]))
        for c in [None, *range(150)]
        for _ in range(rng.randint(1, 9))
    ]
    rows += (
        rows[:20]
        + [make_turn(-1, turn) for turn in range(20_000)]
        + [(-2, 0, "assistant", "<\\" * 200_000)]
    )

    expected = []
    for conv_id in {row[0] for row in rows}:
        ordered = sorted(
            (n is None, n or 0, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in ordered)
        loss_text = "".join(text for *_, role, text in ordered if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        n_blocks = len(list(groupby(role for *_, role, _ in ordered)))
        expected.append(
            (conv_id, len(ordered), digests[0], len(loss_text), digests[1], n_blocks)
        )

    turns = table(spark, rows, TURNS_SCHEMA).withColumns(
        {name: lit(1) for name in ("turns", "blocks", "formatted")}
    )
    assert_same_rows(
        audit_formatting(format_conversations(turns)).drop("formatted_chars"), expected
    )


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, capsys):
    audited = audit_formatting(format_conversations(table(spark, [], TURNS_SCHEMA)))
    assert audited.collect() == []
    audit_formatting(
        format_conversations(table(spark, [(1, 0, "user", "hi")], TURNS_SCHEMA))
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
