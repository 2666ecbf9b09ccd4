"""Byte-level BPE encoding and decoding, with chunk deduplication so that shared text is encoded only once.

Texts are split by content-defined chunking with a rolling Gear hash, so a passage produces the same chunks
regardless of its offset. Spark counts the chunk digests, encodes each shared chunk in the task of one document
that contains it, and joins the resulting tokens to all the others.

A chunk boundary may fall inside a word, where per-chunk tokens differ from those of the full text. Each boundary
is repaired by re-encoding a window around it, doubling the window until the new tokens match the old ones on both
sides up to a word start. Tokens never span a word start and are unaffected by the text beyond it, so the result
is identical to encoding the full text.

Texts are compressed and shuffled once, by document, so even a chunk found in a third of the corpus causes no skew.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    collect_set,
    count,
    make_valid_utf8,
    struct,
    xxhash64,
)

from podiumlake.llm.arrays import lengths_to_offsets, mix64
from podiumlake.llm.batches import Batches, map_batches, slice_batches
from podiumlake.llm.texts import doc_id, text_bytes
from podiumlake.operators.joins import lookup
from podiumlake.sources.scratch import materialize

TOKEN_ID = np.dtype("<u4")

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A chunk ends where the hash of the last 32 bytes has ten leading zero bits: about 1 kB past the minimum size.
_CHUNK_BOUNDARY_THRESHOLD = 1 << 22
_MIN_CHUNK, _MAX_CHUNK = 256, 8_192
# tiktoken overflows its stack on a run of about a million spaces, so longer texts use the slower tokenizers library.
_FAST_ENCODER_BYTES = 100_000
_INITIAL_WINDOW = 8


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest are numbered from U+0100."""
    printable = [
        *range(ord("!"), ord("~") + 1),
        *range(ord("¡"), ord("¬") + 1),
        *range(ord("®"), ord("ÿ") + 1),
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


def read_tokenizer(path: str) -> tuple[tiktoken.Encoding, pa.Array, str]:
    """Load the :class:`Codec` arguments from a ``tokenizers`` JSON file, which is only needed on the driver.

    The file must define a plain byte-level BPE whose token ids follow merge order.
    """
    source = Path(path).read_text(encoding="utf-8")
    config = json.loads(source)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_plain = not any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        not (is_byte_level and is_plain)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        raise ValueError(f"{path} does not hold a plain byte-level BPE tokenizer")
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(f"the ids in {path} do not follow the order of its merges")
    special = {token["content"]: token["id"] for token in added_tokens}
    byte_map = _build_byte_decoder()
    ranks = {
        bytes(map(byte_map.get, token)): rank
        for token, rank in model["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
    return (
        encoding,
        pa.array(
            encoding.decode_tokens_bytes(range(encoding.n_vocab)), pa.large_binary()
        ),
        source,
    )


def _is_continuation_byte(data: bytes, position: int) -> bool:
    return position < len(data) and data[position] & 0xC0 == 0x80


def _is_word_start(data: bytes, position: int) -> bool:
    """Return whether the byte at ``position`` is a space or line feed that follows a non-whitespace character."""
    return (
        data[position] in b" \n"
        and not data[max(position - 4, 0) : position]
        .decode(errors="ignore")[-1]
        .isspace()
    )


def _common_prefix_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the length of the longest common prefix."""
    return next(
        (n for n, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )


class Codec:
    """Encodes and decodes individual valid UTF-8 texts within a task."""

    def __init__(
        self, encoding: tiktoken.Encoding, pieces: pa.Array, source: str
    ) -> None:
        self._encoding = encoding
        self._pieces = pieces
        self._source = source
        self._special = encoding.special_tokens_set
        self._lengths = pc.binary_length(pieces).to_numpy()

    def encode(self, data: bytes) -> np.ndarray:
        """Encode a standalone text to token ids. Special token strings map to their special token ids."""
        if len(data) > _FAST_ENCODER_BYTES:
            tokenizer = tokenizers.Tokenizer.from_str(self._source)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return np.array(
                tokenizer.encode(data.decode(), add_special_tokens=False).ids, TOKEN_ID
            )
        return self._encoding.encode_to_numpy(
            data.decode(), allowed_special=self._special, disallowed_special=()
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, including special tokens. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        pieces = self._pieces.take(ids[ids < len(self._pieces)])
        return (
            str(pieces.buffers()[2][: pieces.total_values_length], "utf-8", "replace")
            if len(pieces)
            else ""
        )

    def join(self, data: bytes, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge per-chunk token ids into the ids of the full text, repairing the chunk boundaries."""
        if len(chunks) == 1:
            return chunks[0]
        ids = np.concatenate([np.empty(0, TOKEN_ID), *chunks])
        offsets = lengths_to_offsets(self._lengths.take(ids))
        parts, cursor = [], 0
        for boundary in lengths_to_offsets([len(chunk) for chunk in chunks])[
            1:-1
        ].tolist():
            if boundary > cursor:
                start, repaired_ids, stop = self._repair(
                    data, ids, offsets, cursor, boundary
                )
                parts += [ids[cursor:start], repaired_ids]
                cursor = stop
        return np.concatenate([*parts, ids[cursor:]])

    def _repair(
        self,
        data: bytes,
        ids: np.ndarray,
        offsets: np.ndarray,
        cursor: int,
        boundary: int,
    ) -> tuple[int, np.ndarray, int]:
        """Re-encode around a chunk boundary and return ``(start, new_ids, stop)`` to replace ``ids[start:stop]``."""
        radius = _INITIAL_WINDOW
        while True:
            low, high = max(boundary - radius, cursor), min(boundary + radius, len(ids))
            while _is_continuation_byte(data, offsets[low]):
                low -= 1
            while _is_continuation_byte(data, offsets[high]):
                high += 1
            new_ids = self.encode(data[offsets[low] : offsets[high]])
            n_prefix = _common_prefix_length(
                new_ids.tolist(), ids[low:boundary].tolist()
            )
            n_suffix = _common_prefix_length(
                new_ids[::-1].tolist(), ids[boundary:high][::-1].tolist()
            )
            starts = (
                i
                for i in range(low + n_prefix, low - 1, -1)
                if i == cursor or _is_word_start(data, offsets[i])
            )
            stops = (
                i
                for i in range(high - n_suffix, high + 1)
                if i == len(ids) or _is_word_start(data, offsets[i])
            )
            start = next(starts, None)
            stop = next(stops, None)
            if start is not None and stop is not None:
                return start, new_ids[start - low : len(new_ids) - (high - stop)], stop
            radius *= 2


def split_into_chunks(texts: Sequence[bytes]) -> list[list[bytes]]:
    """Split each text into content-defined chunks at character boundaries. An empty text yields no chunks."""
    data = b"".join(texts)
    hashes = (
        mix64(np.arange(1, 257, dtype=np.uint64))
        .astype(np.uint32)
        .take(np.frombuffer(data, np.uint8))
    )
    # The Gear hash shifts by one bit per byte; doubling the window covers all 32 bytes in five passes.
    for window in (1, 2, 4, 8, 16):
        hashes[window:] += hashes[:-window] << window
    boundaries = [
        *(np.flatnonzero(hashes < _CHUNK_BOUNDARY_THRESHOLD) + 1).tolist(),
        len(data) + _MIN_CHUNK,
    ]
    text_chunks = []
    for start, end in pairwise(
        lengths_to_offsets([len(text) for text in texts]).tolist()
    ):
        text_chunks.append([])
        while start < end:
            chunk_end = min(
                boundaries[bisect_left(boundaries, start + _MIN_CHUNK)],
                start + _MAX_CHUNK,
                end,
            )
            while _is_continuation_byte(data, chunk_end):
                chunk_end += 1
            text_chunks[-1].append(data[start:chunk_end])
            start = chunk_end
    return text_chunks


def _compute_chunk_digests(texts: DataFrame) -> DataFrame:
    """Return ``(holder, digest)`` for each distinct chunk of each text, where ``holder`` is the document key."""

    def hash_chunks(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            digest_sets = [
                set(map(xxhash.xxh3_128_digest, chunks))
                for chunks in split_into_chunks(batch["text"].to_pylist())
            ]
            doc_keys = np.repeat(
                batch["holder"].to_numpy(), [len(digests) for digests in digest_sets]
            )
            yield doc_keys, [digest for digests in digest_sets for digest in digests]

    return materialize(
        map_batches(texts.drop("doc_id"), hash_chunks, "holder long, digest binary")
    )


def _compress_texts(texts: DataFrame) -> DataFrame:
    def compress_batches(batches: Batches) -> Iterator[tuple]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in slice_batches(batches):
            yield batch["holder"], batch["doc_id"], [
                compress(text) for text in batch["text"].to_pylist()
            ]

    # A non-nullable join key makes the shuffle identical for the inner and outer joins, so Spark reuses the exchange.
    return map_batches(
        texts, compress_batches, "holder long not null, doc_id long, text binary"
    )


def _encode_shared_chunks(
    compressed: DataFrame, digests: DataFrame, tokenizer: Broadcast
) -> DataFrame:
    """Return ``(digest, ids)``, with the ids compressed, for each chunk that occurs in at least two rows."""

    def encode_batches(batches: Batches) -> Iterator[tuple]:
        codec = Codec(*tokenizer.value)
        compress = zstandard.ZstdCompressor(level=1).compress
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in slice_batches(batches):
            text_chunks = split_into_chunks(
                [decompress(text) for text in batch["text"].to_pylist()]
            )
            assigned_digests = set(batch["wanted"].flatten().to_pylist())
            chunk_by_digest = {
                xxhash.xxh3_128_digest(chunk): chunk
                for chunks in text_chunks
                for chunk in chunks
            }
            matched = [
                digest for digest in chunk_by_digest if digest in assigned_digests
            ]
            yield matched, [
                compress(_to_byte_planes(codec.encode(chunk_by_digest[digest])))
                for digest in matched
            ]

    shared = (
        digests.groupBy("digest")
        .agg(F.min("holder").alias("holder"), count("*").alias("n"))
        .where("n > 1")
    )
    assignments = shared.groupBy("holder").agg(collect_list("digest").alias("wanted"))
    assigned_docs = lookup(compressed, assignments, "holder", "inner").dropDuplicates(
        ["holder"]
    )
    return map_batches(assigned_docs, encode_batches, "digest binary, ids binary")


def _to_byte_planes(ids: np.ndarray) -> bytes:
    """Transpose the ids into byte planes, least significant first, for much better compression."""
    return ids.view(np.uint8).reshape(-1, TOKEN_ID.itemsize).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(TOKEN_ID.itemsize, -1)
        .T.copy()
        .view(TOKEN_ID)
        .ravel()
    )


def _broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(read_tokenizer(path))


def encode_documents(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row of ``documents`` into ``(doc_id, n_tokens, token_ids, shared_bytes)``.

    ``token_ids`` holds the ids of the full text as little-endian unsigned 32-bit integers, identical to the output
    of the ``tokenizers`` library with ``add_special_tokens=False``. ``shared_bytes`` counts the bytes of text in
    shared chunks. ``with_decoded`` also decodes the ids into a ``decoded`` column in the same pass.

    Null text is treated as empty and yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows
    and rows with a null id are encoded normally. Other columns are ignored.
    """
    tokenizer = _broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def encode_batches(batches: Batches) -> Iterator[tuple]:
        codec = Codec(*tokenizer.value)
        decompress = zstandard.ZstdDecompressor().decompress

        def encode_text(
            text: bytes, chunks: list[bytes], shared_chunks: list[dict] | None
        ) -> tuple:
            cache = {
                entry["digest"]: _from_byte_planes(decompress(entry["ids"]))
                for entry in shared_chunks or ()
            }
            reused = [cache.get(xxhash.xxh3_128_digest(chunk)) for chunk in chunks]
            ids = codec.join(
                text,
                [
                    codec.encode(c) if r is None else r
                    for c, r in zip(chunks, reused, strict=True)
                ],
            )
            shared_bytes = sum(
                len(chunk)
                for chunk, cached in zip(chunks, reused, strict=True)
                if cached is not None
            )
            return (
                len(ids),
                ids.tobytes(),
                shared_bytes,
                codec.decode(ids) if with_decoded else None,
            )

        for batch in slice_batches(batches):
            texts = [decompress(text) for text in batch["text"].to_pylist()]
            yield batch["doc_id"], *zip(
                *map(
                    encode_text,
                    texts,
                    split_into_chunks(texts),
                    batch["offered"].to_pylist(),
                )
            )

    # Tasks look up chunks by digest, so collisions on the "holder" join key are harmless.
    valid_text = (
        make_valid_utf8(text_bytes().cast("string")).cast("binary").alias("text")
    )
    texts = documents.select(
        xxhash64(doc_id(), text_bytes()).alias("holder"), doc_id(), valid_text
    )
    digests = _compute_chunk_digests(texts)
    compressed = _compress_texts(texts)
    encoded_chunks = lookup(
        digests,
        _encode_shared_chunks(compressed, digests, tokenizer),
        "digest",
        "inner",
    )
    chunks_by_doc = encoded_chunks.groupBy("holder").agg(
        collect_set(struct("digest", "ids")).alias("offered")
    )
    schema = "doc_id long, n_tokens long, token_ids binary, shared_bytes long, decoded string"
    encoded = map_batches(
        lookup(compressed, chunks_by_doc, "holder"), encode_batches, schema
    )
    return encoded if with_decoded else encoded.drop("decoded")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``text`` column by decoding ``token_ids`` with :meth:`Codec.decode`. Null ids yield an empty string."""
    tokenizer = _broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(*tokenizer.value)
        for column in columns:
            texts = [
                codec.decode(np.frombuffer(ids or b"", TOKEN_ID))
                for ids in column.to_pylist()
            ]
            yield pa.array(texts, pa.string())

    return encoded.withColumn("text", decode("token_ids"))
