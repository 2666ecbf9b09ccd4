"""Tests for chunked BPE encoding and decoding, using the tokenizers library on whole texts as the reference."""

from __future__ import annotations

import os
import random
import sys
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from podiumlake.llm.byte_pairs import (
    TOKEN_ID,
    Codec,
    split_into_chunks,
    decode_documents,
    encode_documents,
    read_tokenizer,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, table
from tests.support import assert_same_rows

# Fragments whose boundaries affect how the split pattern or the special token matches.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x85",
    "\x1c",
    "'s",
    "'ll",
    "'",
    "the",
    "é",
    "漢",
    "😀",
]
EDGE_CASE_FRAGMENTS += [
    "12",
    ".",
    "<|endoftext|>",
    "<|endof",
    "\x00",
    "\u180e",
    "\ufeff",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return Codec(*read_tokenizer(path))


def test_joined_chunks_match_reference_for_arbitrary_boundaries(codec, library):
    rng = random.Random(6)
    for _ in range(1_500):
        text = "".join(
            rng.choices(
                rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 8)), k=rng.randint(6, 80)
            )
        )
        boundaries = [
            0,
            *sorted(rng.sample(range(1, len(text)), rng.randint(1, 5))),
            len(text),
        ]
        chunks = [
            codec.encode(text[start:stop].encode())
            for start, stop in pairwise(boundaries)
        ]
        assert (
            codec.join(text.encode(), chunks).tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


def test_encoding_matches_reference_across_unicode_planes(codec, library):
    code_points = [
        code for code in range(0, sys.maxunicode, 37) if not 0xD800 <= code < 0xE000
    ]
    for start in range(0, len(code_points), 500):
        text = "".join(f"{chr(code)}'s " for code in code_points[start : start + 500])
        assert (
            codec.encode(text.encode()).tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


def test_chunk_boundaries_are_stable_across_prefixes():
    rng = random.Random(7)
    passage = random_text(rng, 5_000)
    texts = [(random_text(rng, count) + passage).encode() for count in (3, 170)]
    first, second, empty = split_into_chunks([*texts, b""])
    assert [b"".join(first), b"".join(second), empty] == [*texts, []]
    assert sum(map(len, set(first) & set(second))) > 0.85 * len(passage.encode())


def test_document_encoding_matches_reference_and_round_trips(spark, path, library):
    rng = random.Random(8)
    passage = random_text(rng, 3_000)
    texts = [
        f"{random_text(rng, rng.randint(0, 300))} {passage} {random_text(rng, 40)}"
        for _ in range(6)
    ]
    texts += [
        random_text(rng, 30_000),
        "a" * 50_000,
        "漢字" * 5_000,
        " " * 1_100_000 + "x",
    ]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=9_000))]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded = encode_documents(
        make_documents(spark, rows), path, with_decoded=True
    ).collect()
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (doc_id, len(ids), np.array(ids, TOKEN_ID).tobytes(), text or "")
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_tokens, bytes(row.token_ids), row.decoded)
            for row in encoded
        ],
        expected,
    )
    shared_bytes = {row.doc_id: row.shared_bytes for row in encoded}
    assert (
        all(shared_bytes[doc_id] > 0.7 * len(passage) for doc_id in range(6))
        and shared_bytes[6] == 0
    )


def test_decoding_matches_reference_for_arbitrary_token_ids(spark, path, library):
    rng = np.random.default_rng(9)
    sequences = [
        [],
        [50256, 60_000],
        *(rng.integers(limit, size=50).tolist() for limit in (256, 256, 50_257)),
    ]
    rows = [
        (doc_id, np.array(ids, TOKEN_ID).tobytes())
        for doc_id, ids in enumerate(sequences)
    ] + [(-1, None)]
    decoded = decode_documents(
        table(spark, rows, "doc_id long, token_ids binary"), path
    ).select("doc_id", "text")
    expected = [
        (doc_id, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(sequences)
    ]
    assert_same_rows(decoded, [*expected, (-1, "")])


def test_empty_input_returns_no_rows(spark, path):
    assert encode_documents(make_documents(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
