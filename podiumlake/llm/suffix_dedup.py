"""Exact substring deduplication with a distributed suffix array (based on Lee et al., 2022).

Sampled splitters range-partition the suffixes into buckets of roughly equal size (see
:mod:`podiumlake.llm.suffix_order` for the ordering). Within each bucket, a multikey quicksort groups equal suffixes.
The document id is the last component of the sort key, which avoids skew: a passage found in a third of the corpus
is spread over as many buckets as it needs. Each bucket also compares its suffixes with the last suffix of the
previous bucket, to detect passages that first occurred in an earlier document.

Matches are decided on bytes, never hashes. Suffixes are shuffled in compressed blocks, one per bucket each time
the input buffer is flushed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    spark_partition_id,
    substr,
    when,
    xxhash64,
)

from podiumlake.llm.arrays import lengths_to_offsets, find_run_offsets
from podiumlake.llm.batches import (
    Batches,
    iter_groups,
    repartition_and_sort,
    map_batches,
    slice_batches,
)
from podiumlake.llm.steps import materialize_and_release
from podiumlake.llm.suffix_order import (
    TOKEN_BYTES,
    Runs,
    Splitters,
    find_anchored_runs,
    pack_key_words,
    multikey_quicksort,
    build_sort_keys,
)
from podiumlake.llm.texts import doc_id, text_bytes
from podiumlake.operators.frames import union_all
from podiumlake.operators.joins import lookup
from podiumlake.sources.scratch import materialize, materialize_with_count

_SAMPLES_PER_BUCKET = 16
# Bytes of text scanned for anchors at a time, and number of runs buffered before a flush.
_CHUNK_BYTES = 1 << 16
_MAX_BUFFERED_RUNS = 1 << 20
# Metadata fields shuffled with each run: document id, variant, offset in the text, suffix count and anchor offset.
_NUM_LABELS = 5


@dataclass(frozen=True)
class SuffixSettings:
    """Deduplication settings. ``width`` is the minimum repeat length in bytes.

    The other two settings bound memory and do not affect the result. A task sorts one bucket of about
    ``bucket_suffixes`` suffixes at a time. At most ``max_splitters`` splitters are broadcast; a corpus that needs
    more is processed in several passes, sharded by anchor hash.
    """

    width: int = 50
    bucket_suffixes: int = 1 << 21
    max_splitters: int = 1 << 20


class _TextChunk(NamedTuple):
    doc_id: int
    variant: int
    offset: int
    data: bytes


def _assign_variants(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, variant, text)`` for all rows, and for the distinct rows with a non-null id.

    The variant distinguishes texts that share an id. For unique ids it is 0, which adds no shuffle cost.
    """
    ids = documents.groupBy(doc_id()).agg((F.count("*") > 1).alias("repeated"))
    df = lookup(
        documents.select(doc_id(), text_bytes()),
        materialize(ids.where("repeated")),
        "doc_id",
    )
    columns = (
        "doc_id",
        when(col("repeated"), xxhash64("text")).otherwise(0).alias("variant"),
        "text",
    )
    # Deduplicate identical rows: their suffixes have equal sort keys, so no splitter could separate them.
    deduped = df.where("repeated").select(*columns).distinct()
    return df.select(*columns), df.where(
        "doc_id is not null and repeated is null"
    ).select(*columns).union(deduped)


def _sample_suffixes(texts: DataFrame, settings: SuffixSettings) -> DataFrame:
    """Sample suffixes at a fixed stride from a hash-based offset in each text, returning ``(anchor_hash, key)``."""
    width = settings.width
    stride = max(settings.bucket_suffixes // _SAMPLES_PER_BUCKET, 1)

    def compute_keys(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            data = b"".join(batch["text"].to_pylist())
            _, hashes = find_anchored_runs(
                data, np.arange(len(batch) + 1) * width, width
            )
            keys = build_sort_keys(
                hashes,
                np.frombuffer(data, np.uint8).reshape(-1, width),
                batch["doc_id"].to_numpy(),
            )
            yield hashes.view(np.int64), [key.tobytes() for key in keys]

    first = pmod(xxhash64("doc_id", "variant"), lit(stride))
    last = length("text") - width
    starts = texts.select(
        "doc_id",
        "text",
        explode(when(first <= last, sequence(first, last, lit(stride)))),
    )
    prefixes = starts.select(
        "doc_id", substr("text", col("col").cast("int") + 1, lit(width)).alias("text")
    )
    return map_batches(prefixes, compute_keys, "anchor_hash long, key binary")


def _select_splitter_keys(sample: DataFrame) -> bytes:
    """Select evenly spaced keys from the sorted sample and concatenate them in order."""
    numbered = sample.orderBy("key").select(
        "key", monotonically_increasing_id().alias("number")
    )
    selected = numbered.where(
        (col("number") + spark_partition_id() + 1) % _SAMPLES_PER_BUCKET == 0
    )
    return b"".join(sorted(set(selected.toArrow()["key"].to_pylist())))


def _iter_chunk_groups(batches: Batches, width: int) -> Iterator[list[_TextChunk]]:
    """Yield similarly sized groups of text chunks. Chunks of a long text overlap so that no suffix is lost."""
    group, group_bytes = [], 0
    for batch in slice_batches(batches):
        for doc, variant, text in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            for offset in range(0, len(text) - width + 1, _CHUNK_BYTES):
                group.append(
                    _TextChunk(
                        doc,
                        variant,
                        offset,
                        text[offset : offset + _CHUNK_BYTES + width - 1],
                    )
                )
                group_bytes += len(group[-1].data)
                if group_bytes >= _CHUNK_BYTES:
                    yield group
                    group, group_bytes = [], 0
    if group:
        yield group


class _RunBuffer:
    """Buffers runs and the text they reference until they are serialized for the shuffle."""

    def __init__(self, width: int) -> None:
        self._width = width
        self._data = bytearray()
        self._table = bytearray()
        self.runs = 0
        self._origins: list[tuple[int, int, int]] = []

    def add(self, chunks: list[_TextChunk], runs: Runs, buckets: np.ndarray) -> None:
        """Append ``chunks`` and their runs. Run starts are relative to the beginning of the first chunk."""
        base = len(self._data)
        bounds = lengths_to_offsets([len(chunk.data) for chunk in chunks])
        origin_idx = (
            np.searchsorted(bounds, runs.start, side="right") - 1 + len(self._origins)
        )
        self._table += (
            np.column_stack([origin_idx, runs.start + base, *runs[1:], buckets])
            .astype(np.int32)
            .tobytes()
        )
        self.runs += len(buckets)
        for chunk in chunks:
            self._origins.append(
                (chunk.doc_id, chunk.variant, chunk.offset - len(self._data))
            )
            self._data += chunk.data

    def parcels(self) -> Iterator[tuple]:
        """Yield one compressed ``(bucket, labels, data)`` block per non-empty bucket."""
        if not self.runs:
            return
        compress = zstandard.ZstdCompressor(level=3).compress
        max_run_bytes = 2 * self._width - TOKEN_BYTES
        self._data += bytes(max_run_bytes)
        windows = sliding_window_view(
            np.frombuffer(self._data, np.uint8), max_run_bytes
        )
        length_masks = np.tri(max_run_bytes + 1, max_run_bytes, -1, bool)
        table = np.frombuffer(self._table, np.int32).reshape(self.runs, -1)
        origins = np.array(self._origins)
        order = table[:, -1].argsort(kind="stable")
        for low, high in pairwise(find_run_offsets(table[order, -1])):
            origin_idx, start, count, anchor, bucket = table.take(
                order[low:high], axis=0
            ).T
            doc, variant, shift = origins.take(origin_idx, axis=0).T
            metadata = np.stack(
                [np.diff(doc, prepend=0), variant, start + shift, count, anchor]
            )
            # Group bytes by significance to produce long runs of zeros that compress well.
            byte_planes = (
                metadata.view(np.uint8).reshape(_NUM_LABELS, -1, 8).transpose(0, 2, 1)
            )
            data = windows[start][length_masks.take(count + self._width - 1, axis=0)]
            yield bucket[:1], [compress(byte_planes.tobytes())], [compress(data)]


def _unpack_runs(blocks: pa.RecordBatch) -> tuple[list[np.ndarray], list[bytes]]:
    """Deserialize the run metadata and text bytes written by :meth:`_RunBuffer.parcels`."""
    decompress = zstandard.ZstdDecompressor().decompress
    metadata = []
    for compressed in blocks["labels"].to_pylist():
        byte_planes = np.frombuffer(decompress(compressed), np.uint8).reshape(
            _NUM_LABELS, 8, -1
        )
        metadata.append(byte_planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0])
        metadata[-1][0] = np.cumsum(metadata[-1][0])
    return metadata, [decompress(data) for data in blocks["data"].to_pylist()]


def _min_doc_per_rank(ranks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Return, for each string, the minimum document id among strings of the same rank."""
    min_docs = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_docs, ranks, docs)
    return min_docs[ranks]


def _find_repeated_suffixes(
    data: bytes, runs: Runs, docs: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return ``(run index, offset in run, count)`` for a bucket's suffixes that also occur in an earlier document.

    Consecutive suffixes overlap, so sorting all of them would be mostly redundant. The sort runs in three stages.
    """
    buffer = np.frombuffer(data + bytes(2 * width + 8), np.uint8)
    lengths = runs.count + width - 1

    # Stage 1: sort whole runs. If two runs are equal, so are all their suffixes.
    ranks = multikey_quicksort(
        np.column_stack(
            [pack_key_words(buffer, runs.start, lengths), lengths.view(np.uint64)]
        )
    )
    is_duplicate_run = docs > _min_doc_per_rank(ranks, docs)
    duplicate_runs = np.flatnonzero(is_duplicate_run)

    # Stage 2: sort up to two probes per remaining run. Every suffix contains its anchor, with at least half of
    # its other bytes on one side of it.
    context = (width - TOKEN_BYTES) // 2
    left = np.flatnonzero(~is_duplicate_run & (runs.anchor >= context))
    right = np.flatnonzero(
        ~is_duplicate_run & (runs.anchor + TOKEN_BYTES + context <= lengths)
    )
    probed_runs = np.append(left, right)
    anchors = runs.start + runs.anchor
    ranks = multikey_quicksort(
        pack_key_words(
            buffer,
            np.append(anchors[left] - context, anchors[right]),
            TOKEN_BYTES + context,
        )
    )
    is_shared = np.zeros(len(ranks), bool)
    is_shared[
        ranks[docs[probed_runs] > _min_doc_per_rank(ranks, docs[probed_runs])]
    ] = True
    candidate_runs = np.unique(probed_runs[is_shared[ranks]])

    # Stage 3: sort every suffix of the runs that share a probe with another document.
    starts, run_idx = runs.take(candidate_runs).suffixes()
    run_idx = candidate_runs[run_idx]
    is_repeat = docs[run_idx] > _min_doc_per_rank(
        multikey_quicksort(pack_key_words(buffer, starts, width)), docs[run_idx]
    )
    starts = starts[is_repeat]
    run_idx = run_idx[is_repeat]
    span_bounds = find_run_offsets(starts - np.arange(len(starts)))
    starts = starts[span_bounds[:-1]]
    run_idx = run_idx[span_bounds[:-1]]
    return (
        np.append(duplicate_runs, run_idx),
        np.append(np.zeros_like(duplicate_runs), starts - runs.start[run_idx]),
        np.append(runs.count[duplicate_runs], np.diff(span_bounds)),
    )


def _find_repeats_in_shard(
    texts: DataFrame, sample: DataFrame, shard: int, num_shards: int, width: int
) -> DataFrame:
    """Return the ``(doc_id, variant, start, length)`` spans to remove for suffixes whose anchor is in ``shard``."""
    keys = texts.sparkSession.sparkContext.broadcast(
        _select_splitter_keys(sample.where(f"anchor_hash % {num_shards} = {shard}"))
    )

    def partition_runs(batches: Batches) -> Iterator[tuple]:
        splitters = Splitters(keys.value, width)
        run_buffer = _RunBuffer(width)
        for chunks in _iter_chunk_groups(batches, width):
            data = b"".join(chunk.data for chunk in chunks)
            bounds = lengths_to_offsets([len(chunk.data) for chunk in chunks])
            runs, hashes = find_anchored_runs(data, bounds, width)
            shard_run_idx = np.flatnonzero(hashes % num_shards == shard)
            docs = np.array([chunk.doc_id for chunk in chunks])
            run_buffer.add(
                chunks,
                *splitters.deal(
                    data, bounds, docs, runs.take(shard_run_idx), hashes[shard_run_idx]
                ),
            )
            if run_buffer.runs * num_shards >= _MAX_BUFFERED_RUNS:
                yield from run_buffer.parcels()
                run_buffer = _RunBuffer(width)
        yield from run_buffer.parcels()

    def find_spans(batches: Batches) -> Iterator[tuple]:
        splitters = Splitters(keys.value, width)
        for blocks in iter_groups(batches, "bucket"):
            metadata, data = _unpack_runs(blocks)
            if bucket := blocks["bucket"][0].as_py():
                # The previous bucket's last suffix sorts first, so it can mark others as repeats but is never one.
                prefix, doc = splitters.last_before(bucket)
                run, _ = find_anchored_runs(prefix, np.array([0, width]), width)
                metadata.append(np.array([[doc], [0], [0], run.count, run.anchor]))
                data.append(prefix)
            docs, variants, offsets, counts, anchors = np.concatenate(metadata, axis=1)
            runs = Runs(lengths_to_offsets(counts + width - 1)[:-1], counts, anchors)
            run_idx, offsets_in_run, repeat_counts = _find_repeated_suffixes(
                b"".join(data), runs, docs, width
            )
            yield docs[run_idx], variants[run_idx], offsets[
                run_idx
            ] + offsets_in_run, repeat_counts + width - 1

    blocks = map_batches(
        texts, partition_runs, "bucket int, labels binary, data binary"
    )
    spans = map_batches(
        repartition_and_sort(blocks, "bucket"),
        find_spans,
        "doc_id long, variant long, start int, length int",
    )
    repeats = materialize_and_release(spans, batch_bytes=4 << 20)
    keys.destroy()
    return repeats


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> Iterable[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return zip(
        np.append(starts[:1], starts[gaps + 1]).tolist(),
        np.append(max_ends[gaps], max_ends[-1:]).tolist(),
    )


def _remove_spans(batches: Batches) -> Iterator[tuple]:
    def deduplicate_text(text: bytes, repeats: pa.ListScalar) -> tuple:
        if not repeats.is_valid:
            return len(text), [], text
        starts, lengths = np.divmod(np.sort(repeats.values.to_numpy()), 1 << 32)
        spans = list(_merge_spans(starts, starts + lengths))
        span_pairs = pairwise([(0, 0), *spans, (len(text), len(text))])
        return (
            len(text),
            spans,
            b"".join(text[end:start] for (_, end), (start, _) in span_pairs),
        )

    for batch in slice_batches(batches):
        yield batch["doc_id"], *zip(
            *map(deduplicate_text, batch["text"].to_pylist(), batch["repeats"])
        )


def remove_repeats(
    documents: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Remove repeated passages from ``documents`` (``doc_id``, ``text``).

    Returns ``(doc_id, n_bytes, spans, kept)`` for every input row. Texts are processed as UTF-8 bytes. A byte is
    removed if it lies in a ``width``-byte substring that also occurs in a document with a smaller id; matching
    always uses the original input. ``spans`` lists the merged removed ranges as zero-based, half-open
    ``(start, end)`` pairs. ``kept`` is the remaining text, as binary because a removal may split a character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and each gets its
    own result. Rows with a null id are excluded from matching and keep their text. Other columns are ignored.
    """
    if settings.width < TOKEN_BYTES:
        raise ValueError(f"repeats must be at least {TOKEN_BYTES} bytes wide")
    all_rows, texts = _assign_variants(documents)
    sample, sample_size = materialize_with_count(_sample_suffixes(texts, settings))
    num_shards = max(
        math.ceil(sample_size / _SAMPLES_PER_BUCKET / settings.max_splitters), 1
    )
    repeats = union_all(
        _find_repeats_in_shard(texts, sample, shard, num_shards, settings.width)
        for shard in range(num_shards)
    )
    packed_span = shiftleft(col("start").cast("long"), 32) + col("length")
    repeats_by_text = repeats.groupBy("doc_id", "variant").agg(
        collect_set(packed_span).alias("repeats")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start:long, end:long>>, kept binary"
    return map_batches(
        lookup(all_rows, repeats_by_text, ["doc_id", "variant"]), _remove_spans, schema
    )
