"""Self-join documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

A signature is a path of MinHash values in each of several trees (Bawa, Condie and Ganesan, 2005). Each tree is a
prefix trie stored as a sorted array of paths. Two texts are candidates at depth ``d`` if they share a prefix of
length ``d`` in any tree. The join starts at full depth and verifies candidates against their actual shingles. It
then estimates the number of missed links from the similarities of those found, and shortens the prefix until the
target recall is met.

Document pairs are never materialized as rows. Exact duplicates collapse into one node. Texts that share a subtree
are packed into size-bounded blocks, with neighbours co-located. Each task compares a pair of blocks (a *tile*)
and returns only counts and a spanning forest.

Groups that span several blocks avoid an all-pairs comparison. Each block computes its *centre*: the shingles
present in a majority of its texts. Jaccard distance satisfies the triangle inequality, so all texts within half
the maximum distance of the same centre are linked to each other, regardless of block. These texts form a *core*.
Link counts within a core are derived from its size, and only texts outside it are compared with its blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substr,
    when,
    xxhash64,
)

from podiumlake.llm.arrays import (
    as_byte_strings,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from podiumlake.llm.batches import (
    Batches,
    decoded,
    iter_groups,
    repartition_and_sort,
    map_batches,
    slice_batches,
    align_batches_to_groups,
)
from podiumlake.llm.steps import materialize_and_release
from podiumlake.llm.texts import wrap_in_struct, doc_id, text_bytes, text_key
from podiumlake.llm.words import Words, WordSplitter, is_visible, window_hashes
from podiumlake.operators.components import connected_components
from podiumlake.operators.frames import union_all
from podiumlake.operators.joins import lookup
from podiumlake.sources.scratch import materialize

_LABEL_DTYPE = np.dtype(np.uint16)
# Fixed per-text overhead, added to the word count so that blocks of short texts are also bounded.
_TEXT_WEIGHT = 300
_TILES_PER_BATCH = 256


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. ``threshold`` is the minimum similarity for a link; ``block_words`` bounds per-task memory."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99999
    trees: int = 32
    depth: int = 8
    block_words: int = 250_000
    seed: int = 2

    def miss_chance(
        self, similarity: np.ndarray | float, depth: int
    ) -> np.ndarray | float:
        """Return the probability that two texts of this similarity share no length-``depth`` prefix in any tree."""
        return (1 - similarity**depth) ** self.trees

    def sufficient_depth(
        self, links_by_similarity: dict[float, int], searched: int
    ) -> int:
        """Return the longest prefix length that meets the target recall, given the links found at depth ``searched``.

        Each link is weighted by its inverse detection probability to account for missed links. One extra link is
        assumed at the threshold, so with no links the result is the worst-case depth.
        """
        similarities = np.maximum(
            [self.threshold, *links_by_similarity], self.threshold
        )
        weights = np.array([1, *links_by_similarity.values()]) / (
            1 - self.miss_chance(similarities, searched)
        )
        for depth in range(searched, 1, -1):
            if (
                np.average(self.miss_chance(similarities, depth), weights=weights)
                <= 1 - self.target_recall
            ):
                return depth
        return 1


def _compute_minhash_signatures(
    words: Words, multipliers: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of MinHash values per text. Short texts are padded to one shingle."""
    offsets = lengths_to_offsets(np.maximum(words.counts, width))
    tokens = np.ones(offsets[-1], np.uint64)
    tokens[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingles = window_hashes(tokens, offsets, width)[0].astype(np.uint32)
    starts = lengths_to_offsets(np.diff(offsets) - width + 1)[:-1]
    return np.column_stack(
        [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers]
    ).astype(_LABEL_DTYPE)


def _deduplicate_texts(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``(node, text_key, doc_id, copies, words, signature)`` per distinct text, keeping the smallest id."""

    def compute_signatures(batches: Batches) -> Iterator[tuple]:
        splitter = WordSplitter(is_visible, ignore_case=False)
        num_hashes = settings.trees * settings.depth
        multipliers = (
            np.random.default_rng(settings.seed).integers(
                1 << 32, size=num_hashes, dtype=np.uint32
            )
            | 1
        )
        for batch in slice_batches(batches):
            words = splitter([text.lower() for text in decoded(batch["text"])])
            signatures = [
                row.tobytes()
                for row in _compute_minhash_signatures(
                    words, multipliers, settings.shingle_words
                )
            ]
            yield batch["text_key"], batch["doc_id"], words.counts, signatures

    schema = "text_key binary, doc_id long, words long, signature binary"
    with_signatures = map_batches(
        documents.select(text_key(), doc_id(), text_bytes()), compute_signatures, schema
    )
    grouped = with_signatures.groupBy("text_key", "words", "signature")
    distinct_texts = grouped.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return materialize_and_release(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )


def _find_shared_subtrees(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``(node, subtree, anchor)`` for subtrees with at least two texts at the worst-case (shortest) prefix."""
    tree = col("tree")
    depth = settings.sufficient_depth({}, settings.depth)
    prefix = substr(
        "signature",
        tree * settings.depth * _LABEL_DTYPE.itemsize + 1,
        lit(depth * _LABEL_DTYPE.itemsize),
    )
    paths = texts.select(
        "node", "signature", explode(lit(list(range(settings.trees)))).alias("tree")
    )
    memberships = paths.select("node", xxhash64(tree, prefix).alias("subtree"))
    subtrees = memberships.groupBy("subtree").agg(
        F.min("node").alias("anchor"), F.count("*").alias("size")
    )
    return materialize_and_release(
        lookup(memberships, subtrees.where("size > 1").drop("size"), "subtree", "inner")
    )


def _assign_anchors(subtrees: DataFrame) -> DataFrame:
    """Return ``(node, anchor)``, where the anchor is the smallest node within two hops.

    The second hop keeps the peripheral nodes of a large group with that group.
    """
    min_anchor = F.min("anchor").alias("anchor")
    memberships = subtrees.drop("anchor")
    subtree_anchors = (
        memberships.join(subtrees.groupBy("node").agg(min_anchor), "node")
        .groupBy("subtree")
        .agg(min_anchor)
    )
    return (
        lookup(memberships, subtree_anchors, "subtree", "inner")
        .groupBy("node")
        .agg(min_anchor)
    )


def _pack_candidates(
    documents: DataFrame, texts: DataFrame, subtrees: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each node that has a candidate, with its text and its block ``number`` among its anchor's ``blocks``."""
    anchored = materialize(texts.join(_assign_anchors(subtrees), "node"))
    num_blocks = ceil(F.sum(col("words") + _TEXT_WEIGHT) / settings.block_words).alias(
        "blocks"
    )
    block_number = pmod(xxhash64("text_key"), col("blocks"))
    assignments = lookup(
        anchored, anchored.groupBy("anchor").agg(num_blocks), "anchor", "inner"
    ).withColumn("number", block_number)
    contents = documents.select(doc_id(), text_key(), text_bytes())
    candidates = lookup(
        contents, assignments, ["doc_id", "text_key"], "inner", nulls_match=True
    ).dropDuplicates(["node"])
    return candidates.drop("doc_id", "text_key").withColumn(
        "block", xxhash64("anchor", "number")
    )


def _tiles(subtrees: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return ``(block, tile, left, right)`` with one tile per pair of blocks sharing a subtree, including self-pairs.

    Pairs within a core are never generated, because each core is first joined as a single unit.
    """
    units = blocks.select(
        "node", "block", "core", coalesce("core", "block").alias("unit")
    )
    subtree_blocks = materialize(
        subtrees.join(units, "node")
        .select("subtree", "block", "core", "unit")
        .distinct()
    )
    block_unit_pairs = lookup(
        subtree_blocks.drop("unit"),
        subtree_blocks.select("subtree", "unit").distinct(),
        "subtree",
        "inner",
    )
    other_blocks = subtree_blocks.selectExpr("subtree", "unit", "block as other")
    block_pairs = lookup(
        block_unit_pairs.where("core is distinct from unit"),
        other_blocks,
        ["subtree", "unit"],
        "inner",
    )
    tile_expr = "xxhash64(least(block, other), greatest(block, other)) as tile"
    side_exprs = "block <= other as left", "block >= other as right"
    return materialize(
        block_pairs.select("block", "other")
        .distinct()
        .selectExpr("block", tile_expr, *side_exprs)
    )


class PrefixTries:
    """Prefix tries over MinHash signatures, stored as one sorted array of paths prefixed with their tree index."""

    def __init__(self, signatures: np.ndarray) -> None:
        self._count, num_trees, _ = signatures.shape
        tree_ids = np.broadcast_to(
            np.arange(num_trees, dtype=_LABEL_DTYPE)[:, None],
            (self._count, num_trees, 1),
        )
        paths = np.concatenate([tree_ids, signatures], axis=2).reshape(
            self._count * num_trees, -1
        )
        order = as_byte_strings(paths).argsort()
        self._paths = paths[order]
        self._texts = order // num_trees

    def candidates(self, other: PrefixTries, depth: int) -> np.ndarray:
        """Return a mask of the text pairs sharing a length-``depth`` prefix (rows: ``self``, columns: ``other``)."""
        prefixes = as_byte_strings(self._paths[:, : depth + 1])
        other_prefixes = as_byte_strings(other._paths[:, : depth + 1])
        starts = np.searchsorted(other_prefixes, prefixes)
        counts = np.searchsorted(other_prefixes, prefixes, side="right") - starts
        matched = np.zeros((self._count, other._count), bool)
        matched[
            np.repeat(self._texts, counts), other._texts[concat_ranges(starts, counts)]
        ] = True
        return matched


def build_shingles(text: str, width: int) -> set[tuple[str, ...]]:
    """Return the lowercase shingles of ``width`` words. A shorter or empty text yields a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(width)))) or {tuple(words)}


def _compute_jaccard_similarities(
    texts: list[str], first: np.ndarray, second: np.ndarray, width: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each text pair, using a matrix product for the intersection sizes."""
    vocabulary: dict[tuple[str, ...], int] = {}
    encoded = [
        [
            vocabulary.setdefault(shingle, len(vocabulary))
            for shingle in build_shingles(text, width)
        ]
        for text in texts
    ]
    sizes = np.array([len(shingles) for shingles in encoded])
    rows = segment_ids(sizes)
    shingles = np.concatenate(encoded)
    is_shared = np.bincount(shingles) > 1
    rows = rows[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    intersections = np.zeros(len(first))
    num_shared = int(is_shared.sum())
    chunk_size = (1 << 22) // len(texts) + 1
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(texts), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T)[first, second]
    return intersections / (sizes[first] + sizes[second] - intersections)


def _find_component_roots(
    first: np.ndarray, second: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[first] != roots[second]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[first], roots[second]),
            np.minimum(roots[first], roots[second]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _verify_tile(
    tile: pa.RecordBatch, depth: int, searched: int | None, settings: JoinSettings
) -> tuple | None:
    """Verify the candidate pairs at ``depth``, skipping those already checked at depth ``searched``.

    Return the columns described in :func:`_find_links`, or None if there are no new candidates.
    """
    tile = tile.take(tile["node"].to_numpy().argsort())
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), _LABEL_DTYPE
    ).reshape(len(tile), settings.trees, -1)
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("left", "right")
    )
    left_tries = PrefixTries(signatures[left])
    right_tries = PrefixTries(signatures[right])
    new_candidates = left_tries.candidates(right_tries, depth)
    if searched is not None:
        new_candidates &= ~left_tries.candidates(right_tries, searched)
    rows, columns = np.nonzero(
        np.triu(new_candidates, 1) if len(left) == len(tile) else new_candidates
    )
    if not len(rows):
        return None
    candidate_rows, pairs = np.unique(
        np.stack([left[rows], right[columns]]), return_inverse=True
    )
    tile = tile.take(candidate_rows)
    similarity = _compute_jaccard_similarities(
        decoded(tile["text"]), *pairs, settings.shingle_words
    )
    pairs, similarity = (
        pairs[:, similarity >= settings.threshold],
        similarity[similarity >= settings.threshold],
    )
    src, dst = pairs.ravel(), pairs[::-1].ravel()
    degrees = np.bincount(src, minlength=len(tile))
    doc_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    min_similarity = np.ones(len(tile))
    np.minimum.at(min_similarity, src, np.tile(similarity, 2))
    nodes = tile["node"].to_numpy()
    return tuple(
        column[degrees > 0]
        for column in (
            nodes,
            nodes[_find_component_roots(*pairs, len(tile))],
            degrees,
            doc_counts,
            min_similarity,
        )
    )


def _find_links(
    tiled_texts: DataFrame, depth: int, searched: int | None, settings: JoinSettings
) -> DataFrame:
    """Return link statistics for each linked node in each tile.

    ``root`` is the node's component root within the tile, ``texts`` and ``documents`` count the distinct texts
    and the documents it links to, and ``weakest`` is its minimum link similarity.
    """

    def verify_tiles(batches: Batches) -> Iterator[list]:
        results = (
            _verify_tile(tile, depth, searched, settings)
            for tile in iter_groups(batches, "tile")
        )
        while chunk := list(islice(filter(None, results), _TILES_PER_BATCH)):
            yield [np.concatenate(column) for column in zip(*chunk)]

    schema = "node long, root long, texts long, documents long, weakest double"
    return materialize_and_release(
        map_batches(repartition_and_sort(tiled_texts, "tile"), verify_tiles, schema)
    )


def _find_links_to_target_recall(
    tiled_texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    passes: list[DataFrame] = []
    links_by_similarity: Counter[float] = Counter()
    searched, depth = None, settings.depth
    while depth != searched:
        passes.append(_find_links(tiled_texts, depth, searched, settings))
        # Count all of a node's links at its minimum similarity, which errs on the side of searching further.
        links_by_similarity.update(
            dict(
                passes[-1]
                .groupBy(floor(col("weakest") * 100) / 100)
                .sum("texts")
                .collect()
            )
        )
        searched = depth
        depth = settings.sufficient_depth(links_by_similarity, depth)
    return union_all(passes)


def find_core(texts: list[str], settings: JoinSettings) -> tuple[bytes, np.ndarray]:
    """Return a digest of the texts' centre and a mask of the texts close enough to it to be pairwise linked."""
    shingle_sets = [build_shingles(text, settings.shingle_words) for text in texts]
    centre = {
        shingle
        for shingle, count in Counter(chain.from_iterable(shingle_sets)).items()
        if 2 * count > len(shingle_sets)
    }
    intersections, sizes = np.array(
        [(len(centre & shingles), len(shingles)) for shingles in shingle_sets]
    ).T
    digest = md5("\n".join(sorted(map(" ".join, centre))).encode()).digest()
    return (
        digest,
        intersections / (len(centre) + sizes - intersections)
        >= (1 + settings.threshold) / 2,
    )


def _is_connected_to(
    member_mask: np.ndarray, block: pa.RecordBatch, settings: JoinSettings
) -> np.ndarray:
    """Extend ``member_mask`` to the texts connected to a member by links within the block."""
    nodes = block["node"].to_numpy()
    all_true = pa.repeat(True, len(block))
    tile = block.append_column("left", all_true).append_column("right", all_true)
    linked_nodes, roots, *_ = _verify_tile(tile, settings.depth, None, settings) or (
        nodes[:0],
        nodes[:0],
    )
    member_roots = roots[np.isin(linked_nodes, nodes[member_mask])]
    return member_mask | np.isin(nodes, linked_nodes[np.isin(roots, member_roots)])


def _build_blocks(
    candidates: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return ``(node, copies, signature, text, block, core)``, with each block entirely in one core or in none.

    When ``count_links`` is false, a core only needs to be connected, so it also includes the texts connected to it.
    """
    payload_cols = ["node", "copies", "signature", "text"]

    def split_block(block: pa.RecordBatch) -> tuple[list[bytes | None], list[int]]:
        centre, core_mask, num_blocks = (
            None,
            np.zeros(len(block), bool),
            block["blocks"][0].as_py(),
        )
        if num_blocks > 1:
            centre, core_mask = find_core(decoded(block["text"]), settings)
            core_mask = (
                core_mask
                if count_links or core_mask.all()
                else _is_connected_to(core_mask, block, settings)
            )
        # If the non-core texts fill at most 1/n of a block, those of n adjacent blocks can be merged.
        max_pool_size = settings.block_words // int(
            (block["words"].to_numpy()[~core_mask] + _TEXT_WEIGHT).sum() or 1
        )
        pool_size = min(1 << max(max_pool_size.bit_length() - 1, 0), num_blocks)
        return [centre if is_member else None for is_member in core_mask], [
            pool_size
        ] * len(block)

    def label_cores(batches: Batches) -> Iterator[tuple]:
        for batch in align_batches_to_groups(batches, "block"):
            labels = zip(*map(split_block, iter_groups(iter([batch]), "block")))
            yield *batch.select([*payload_cols, "anchor", "number"]).columns, *(
                list(chain(*column)) for column in labels
            )

    schema = "node long, copies long, signature binary, text binary, anchor long, number long, centre binary, pool long"
    labelled = map_batches(
        repartition_and_sort(candidates, "block"), label_cores, schema
    )
    in_core = col("centre").isNotNull()
    # Core ids are negative so that they cannot collide with node ids in the link graph.
    core_id = when(in_core, xxhash64("anchor", "centre").bitwiseOR(-(1 << 63)))
    pooled_block_id = xxhash64("anchor", "pool", expr("number div pool"))
    block_id = when(in_core, xxhash64(core_id, "number")).otherwise(pooled_block_id)
    return materialize_and_release(
        labelled.select(*payload_cols, block_id.alias("block"), core_id.alias("core"))
    )


def _cluster_texts(
    documents: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return ``(text_key, doc_id, copies, component)`` per distinct text, plus ``n_links`` if ``count_links``."""
    texts = _deduplicate_texts(documents, settings)
    subtrees = _find_shared_subtrees(texts, settings)
    blocks = _build_blocks(
        _pack_candidates(documents, texts, subtrees, settings), settings, count_links
    )
    links = _find_links_to_target_recall(
        lookup(blocks.drop("core"), _tiles(subtrees, blocks), "block", "inner"),
        settings,
    )
    core_members = blocks.where("core is not null").select("node", "core", "copies")
    components = connected_components(
        links.select("node", "root").union(core_members.drop("copies"))
    )
    joined = texts.join(components, "node", "left")
    columns = ["text_key", "doc_id", "copies", "coalesce(component, node) as component"]
    if count_links:
        with_core_size = lookup(
            core_members,
            core_members.groupBy("core").agg(F.sum("copies").alias("total")),
            "core",
            "inner",
        )
        link_counts = links.select("node", "documents").union(
            with_core_size.selectExpr("node", "total - copies")
        )
        joined = joined.join(
            link_counts.groupBy("node").agg(F.sum("documents").alias("linked")),
            "node",
            "left",
        )
        columns.append("coalesce(linked, 0) + copies - 1 as n_links")
    return joined.selectExpr(*columns)


def compute_jaccard_classes(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, n_links)`` for each row of ``documents`` (``doc_id``, ``text``).

    ``n_links`` counts the other rows whose full text has a similarity of at least ``threshold``, including exact
    duplicates. A class is a connected component of the link graph, identified by its smallest ``doc_id``.

    Words are split on whitespace and lowercased. A text shorter than one shingle links only to texts with the
    same words; null, empty and blank texts are treated as equal. Every row counts as a document, including
    duplicates and rows with a null id. A class with only null ids has a null ``class_id``. Other columns are ignored.
    """
    texts = materialize(_cluster_texts(documents, settings, count_links=True))
    classes = texts.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    text_classes = lookup(texts, classes, "component", "inner").select(
        "text_key", "class_id", "class_size", "n_links"
    )
    return lookup(
        documents.select(doc_id(), text_key()), text_classes, "text_key"
    ).drop("text_key")


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each class from :func:`compute_jaccard_classes`, with all its columns.

    Null ids sort last, and ties are broken by the text digest. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    min_key = F.min(struct(col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    representatives = (
        _cluster_texts(documents, settings, count_links=False)
        .groupBy("component")
        .agg(min_key)
    )
    join_key = struct(col("first.doc_id"), col("first.text_key")).alias("identity")
    rows = wrap_in_struct(
        documents, struct(doc_id(), text_key()).alias("identity")
    ).dropDuplicates(["identity"])
    return rows.join(representatives.select(join_key), "identity").select("row.*")
