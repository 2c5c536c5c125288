"""Exact Jaccard similarity self-join on word shingles, using dual-tree traversal of signature trees.

1. Compute each shingle's document frequency. A shingle unique to one document adds to the set size but never to an
   overlap, so each set keeps only its shared shingles as *tokens*. A set with too few tokens cannot have a link.
2. Sets with the same tokens and size, such as identical texts or instances of one template, have the same links. They
   are deduplicated into one leaf with a copy count. Leaves with the same representative token form a *family*, and
   each family is hash-partitioned into trees of bounded size.
3. Start the traversal in Spark. A family's root is too wide for a bitmap, so it is stored as rows: the union of its
   leaves' rarest tokens, of which similar sets must share one (prefix filtering), with its size range. An equi-join
   on those tokens yields candidate root pairs, which are pruned by their overlap upper bound like any other node pair.
4. Traverse each candidate pair of trees (a *tile*) in a task, which returns a link count and one edge per leaf.

A very large family of near-duplicates would still take quadratic time. Its *core*, the leaves so close to a pivot that
their overlap lower bound meets the threshold, is therefore a separate family whose links are counted without traversal.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    to_list_array,
    concat_ranges,
    to_struct_array,
    reduce_lists,
    find_run_offsets,
)
from postlake.llm.signature_trees import (
    build_tree,
    build_leaf_bitmaps,
    find_similar_leaf_pairs,
)
from postlake.llm.steps import CheckpointStore, shuffles_released, unique_column_name
from postlake.llm.tallies import (
    REQUEST_SCHEMA,
    DocumentShards,
    KeyedAggregator,
    create_occurrence_counter,
)
from postlake.llm.words import NON_SPACE, Words, hash_windows
from postlake.operators.graphs import connected_components
from postlake.operators.relational import (
    broadcast_if_small,
    null_safe_join,
    top_k_per_group,
)
from postlake.scratch import materialize

# ``tokens`` are sorted rarest first, and the first ``prefix`` tokens represent the set in its family's root.
_SHINGLE_SET_SCHEMA = """doc_id long, size long, fingerprint struct<high: long, low: long>,
    prefix long, family long, typicality double, tokens array<long>"""
_TILE_LINK_SCHEMA = "leaf long, linked_copies long, joined_to long"

# Minimum cost of a leaf in tokens, so the token budget also limits the number of leaves per tree.
_MIN_LEAF_COST = 512


class _ShingleSets:
    """Shingle sets for one shard: document ``doc_ids[i]`` contains ``keys[members[bounds[i]:bounds[i + 1]]]``."""

    def __init__(self, docs: pa.Table, width: int):
        words = Words(docs["text"], NON_SPACE)
        # Zero-pad each text so that one shorter than ``width`` words still yields a single shingle.
        padded = np.zeros(len(words) + len(docs) * (width - 1), np.uint64)
        text_starts = words.bounds[:-1] + np.arange(len(docs)) * (width - 1)
        padded[concat_ranges(text_starts, words.counts)] = words.hashes()
        shingle_counts = np.maximum(
            words.counts - width + 1, np.minimum(words.counts, 1)
        )
        shingle_hashes = hash_windows(
            padded, concat_ranges(text_starts, shingle_counts), width
        )
        self.keys, key_indices = np.unique(shingle_hashes, return_inverse=True)

        self.doc_ids, doc_indices = np.unique(
            docs["doc_id"].to_numpy(), return_inverse=True
        )
        packed_pairs = np.sort(
            np.repeat(doc_indices << 32, shingle_counts) | key_indices
        )
        packed_pairs = packed_pairs[find_run_offsets(packed_pairs)[:-1]]
        self.owners = packed_pairs >> 32
        self.members = packed_pairs & 0xFFFFFFFF
        self.bounds = np.searchsorted(self.owners, np.arange(len(self.doc_ids) + 1))


def _assign_families(
    tokens: np.ndarray,
    doc_freqs: np.ndarray,
    offsets: np.ndarray,
    prefix_lengths: np.ndarray,
) -> np.ndarray:
    """Return each set's smallest token with a document frequency within a factor of two of its last prefix token's.

    Near-duplicates usually get the same token, since this excludes both rare edits and common boilerplate.
    """
    reference_freq = doc_freqs[
        np.repeat(offsets[:-1] + prefix_lengths - 1, np.diff(offsets))
    ]
    eligible = (2 * doc_freqs >= reference_freq) & (doc_freqs <= 2 * reference_freq)
    return reduce_lists(
        np.minimum, np.where(eligible, tokens, np.iinfo(np.int64).max), offsets
    )


def _label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its connected component."""
    parents = np.arange(num_nodes)
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return parents


@dataclass(frozen=True)
class _JaccardJoinTasks:
    """Executor-side steps of the join, each applied to one document shard or one pair of trees."""

    width: int
    threshold: Fraction
    holders: KeyedAggregator

    def count_shingles(self, docs: pa.Table) -> pa.Table:
        shingles = _ShingleSets(docs, self.width)
        return self.holders.ask(
            docs, shingles.keys, shingles.keys, np.bincount(shingles.members)
        )

    def describe_sets(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Return one ``_SHINGLE_SET_SCHEMA`` row per document. Unlinkable documents get no tokens and a prefix of 0."""
        shingles = _ShingleSets(docs, self.width)
        keys = shingles.keys[shingles.members]
        sizes = np.diff(shingles.bounds)
        doc_freqs = self.holders.read(responses, shingles.keys)[shingles.members]
        min_overlap = np.maximum(
            -(-sizes * self.threshold.numerator // self.threshold.denominator), 1
        )
        shared_counts = reduce_lists(np.add, doc_freqs > 1, shingles.bounds)
        prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)

        is_token = (doc_freqs > 1) & (prefix_lengths > 0)[shingles.owners]
        token_indices = np.flatnonzero(is_token)
        token_indices = token_indices[
            np.argsort(
                (shingles.owners[token_indices] << 16) | doc_freqs[token_indices],
                kind="stable",
            )
        ]
        tokens = keys[token_indices].view(np.int64)
        doc_freqs = doc_freqs[token_indices].astype(np.int64)
        offsets = lengths_to_offsets(shared_counts * (prefix_lengths > 0))
        # Unshared shingles contribute only their count to the fingerprint, except in sets that never become leaves.
        fingerprint_keys = np.where(
            is_token | (prefix_lengths == 0)[shingles.owners], keys, 1
        )
        high, low = (
            reduce_lists(np.add, hashes, shingles.bounds).view(np.int64)
            for hashes in (fingerprint_keys, mix64(fingerprint_keys))
        )
        return pa.table(
            {
                "doc_id": shingles.doc_ids,
                "size": sizes,
                "fingerprint": to_struct_array(high=high, low=low),
                "prefix": prefix_lengths,
                "family": _assign_families(tokens, doc_freqs, offsets, prefix_lengths),
                "typicality": reduce_lists(np.add, np.log(doc_freqs), offsets)
                / np.maximum(sizes, 1),
                "tokens": to_list_array(tokens, offsets),
            }
        )

    def _similar_rows(self, tile: pa.Table, sizes: np.ndarray) -> np.ndarray:
        size_order = np.argsort(sizes)
        left, right = (
            size_order[tile[side].to_numpy()[size_order]]
            for side in ("is_left", "is_right")
        )
        pair_batches = [np.empty((0, 2), np.int64)]
        if len(left) and len(right):
            lengths = pc.list_value_length(tile["tokens"]).to_numpy()
            bitmaps = build_leaf_bitmaps(
                pc.list_flatten(tile["tokens"]).to_numpy(), lengths_to_offsets(lengths)
            )
            trees = [build_tree(bitmaps[rows], sizes[rows]) for rows in (left, right)]
            pair_batches += find_similar_leaf_pairs(*trees, self.threshold)
        left_indices, right_indices = np.concatenate(pair_batches).T
        pairs = np.column_stack((left[left_indices], right[right_indices]))
        return pairs[left_indices < right_indices] if len(left) == len(tile) else pairs

    def traverse(self, tile: pa.Table) -> pa.Table:
        """Join a tile's two trees, or self-join its only tree. Return one ``_TILE_LINK_SCHEMA`` row per linked leaf."""
        leaves, sizes, copies = (
            tile[name].to_numpy() for name in ("leaf", "size", "copies")
        )
        pairs = self._similar_rows(tile, sizes)
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, pairs.ravel(), copies[pairs[:, ::-1].ravel()])
        component_ids = leaves[_label_components(pairs, len(tile))]
        has_link = link_counts > 0
        return pa.table(
            {
                "leaf": leaves[has_link],
                "linked_copies": link_counts[has_link],
                "joined_to": component_ids[has_link],
            }
        )


def _total_leaf_cost() -> Column:
    return F.sum(F.greatest("size", F.lit(_MIN_LEAF_COST)))


def _build_leaves(
    linkable_sets: DataFrame,
    threshold: Fraction,
    tree_tokens: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Deduplicate sets by fingerprint into rows with a ``leaf`` id (the minimum ``doc_id``), ``copies`` and ``family``.

    If a set is missing m of a pivot's p tokens and has e extra, two sets have overlap at least p - m - m' and union at
    most p + e + e'. Their similarity meets the threshold t whenever m + t * e <= (1 - t) * p / 2 holds for both.
    """
    families = linkable_sets.groupBy("family").agg(
        _total_leaf_cost().alias("load"),
        F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("doc_id"),
    )
    pivot_ids = checkpoints.store(
        families.filter(F.col("load") > tree_tokens).select("doc_id"), "pivots"
    )
    pivots = linkable_sets.join(broadcast_if_small(pivot_ids), "doc_id").select(
        "family", F.col("tokens").alias("pivot")
    )
    distinct_sets = linkable_sets.groupBy("fingerprint").agg(
        F.min("doc_id").alias("leaf"),
        F.count("*").alias("copies"),
        *(
            F.any_value(name).alias(name)
            for name in ("size", "prefix", "family", "tokens")
        ),
    )
    with_pivot = null_safe_join(
        distinct_sets, broadcast_if_small(pivots), ["family"], "left"
    )
    with_pivot = with_pivot.withColumn(
        "common", F.array_size(F.array_intersect("pivot", "tokens"))
    )
    num_missing = F.array_size("pivot") - F.col("common")
    num_extra = F.col("size") - F.col("common")
    distance = (
        num_missing.cast("long") * threshold.denominator
        + num_extra * threshold.numerator
    )
    max_pair_distance = F.array_size("pivot").cast("long") * (
        threshold.denominator - threshold.numerator
    )
    leaves = with_pivot.withColumn(
        "is_core", F.coalesce(2 * distance <= max_pair_distance, F.lit(False))
    )
    family = F.struct(F.col("family").alias("token"), "is_core")
    return leaves.withColumn("family", family).drop("pivot", "common", "is_core")


def _build_roots(leaves: DataFrame, tree_tokens: int) -> DataFrame:
    return leaves.groupBy("family").agg(
        F.least(F.ceil(_total_leaf_cost() / tree_tokens), F.count("*")).alias("trees"),
        F.count("*").alias("leaves"),
        F.sum("copies").alias("documents"),
        F.min("leaf").alias("first_leaf"),
    )


def _find_candidate_root_pairs(
    leaves: DataFrame, roots: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``(family, partner)`` pairs, including self-pairs, that may contain links not yet accounted for.

    The overlap of two sets is bounded by each set's ``reach``: its token count from their rarest common token onward.
    """
    prefix_tokens = F.posexplode(
        F.slice("tokens", 1, F.col("prefix").cast("int"))
    ).alias("position", "token")
    root_tokens = (
        leaves.select(
            "family",
            "size",
            F.array_size("tokens").cast("long").alias("shared"),
            prefix_tokens,
        )
        .groupBy("token", "family")
        .agg(
            F.min("size").alias("smallest"),
            F.max(F.col("shared") - F.col("position")).alias("reach"),
        )
    )
    partner_tokens = root_tokens.toDF(
        "token", "partner", "partner_smallest", "partner_reach"
    )
    overlap = F.least("reach", "partner_reach")
    union = (
        F.greatest("smallest", overlap)
        + F.greatest("partner_smallest", overlap)
        - overlap
    )
    candidates = root_tokens.join(partner_tokens, "token").filter(
        overlap * threshold.denominator >= union * threshold.numerator
    )
    resolved_roots = roots.filter((F.col("leaves") == 1) | F.col("family.is_core"))
    return (
        candidates.select("family", "partner")
        .distinct()
        .subtract(resolved_roots.select("family", "family"))
    )


def _assign_tiles(
    leaves: DataFrame, roots: DataFrame, root_pairs: DataFrame
) -> DataFrame:
    """Replicate each leaf once for every tree its own tree is joined with. The pair of trees is the ``tile`` key."""
    root_pairs = null_safe_join(root_pairs, roots.select("family", "trees"), ["family"])
    root_pairs = null_safe_join(
        root_pairs,
        roots.select("family", "trees").toDF("partner", "partner_trees"),
        ["partner"],
    )
    replicated = null_safe_join(leaves, root_pairs, ["family"])
    replicated = replicated.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("partner_trees") - 1))
    )
    own_tree = F.struct(
        "family", F.pmod(F.xxhash64("leaf"), F.col("trees")).alias("number")
    )
    partner_tree = F.struct(F.col("partner").alias("family"), "number")
    return replicated.select(
        F.struct(
            F.least(own_tree, partner_tree).alias("left"),
            F.greatest(own_tree, partner_tree).alias("right"),
        ).alias("tile"),
        (own_tree >= partner_tree).alias("is_right"),
        (own_tree <= partner_tree).alias("is_left"),
        *("leaf", "size", "copies", "tokens"),
    )


def _build_core_links(leaves: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``_TILE_LINK_SCHEMA`` rows for the links within each core, whose leaves form a clique."""
    core_leaves = null_safe_join(
        leaves.filter("family.is_core"), roots.filter("family.is_core"), ["family"]
    )
    return core_leaves.select(
        "leaf", F.col("documents") - F.col("copies"), "first_leaf"
    )


def _count_links_within_leaf(threshold: Fraction) -> Column:
    """Count a document's links to other copies in its leaf: all or none, since each pair shares the leaf's tokens."""
    overlap = F.array_size("tokens").cast("long")
    union = 2 * F.col("size") - overlap
    return F.when(
        overlap * threshold.denominator >= union * threshold.numerator,
        F.col("copies") - 1,
    ).otherwise(0)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tree_tokens: int = 2**19,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Link all pairs of documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Returns one row per ``doc_id`` with
    ``n_shingles``, ``component_id`` (the smallest id in the document's connected component) and ``n_links``.
    ``tree_tokens`` and ``shard_bytes`` control task size and never affect the result.

    A text shorter than ``shingle_words`` has one shingle. Null or blank texts have no shingles and no links. Rows with
    the same id are treated as one document with the union of their shingles, and rows with a null id are dropped.
    Extra columns are ignored. Shingles are compared by 64-bit hashes.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must lie in (0, 1]"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shards = DocumentShards(docs.filter(F.col("doc_id").isNotNull()), shard_bytes)
    tasks = _JaccardJoinTasks(
        shingle_words, exact_threshold, create_occurrence_counter(shards.count)
    )
    with CheckpointStore() as checkpoints:
        doc_freqs = tasks.holders.answer(
            shards.apply(tasks.count_shingles, REQUEST_SCHEMA)
        )
        shingle_sets = checkpoints.store(
            shards.apply(tasks.describe_sets, _SHINGLE_SET_SCHEMA, doc_freqs),
            "shingle-sets",
        )
        leaves = checkpoints.store(
            _build_leaves(
                shingle_sets.filter(F.col("prefix") > 0),
                exact_threshold,
                tree_tokens,
                checkpoints,
            ),
            "leaves",
        )
        roots = checkpoints.store(_build_roots(leaves, tree_tokens), "roots")
        tiles = _assign_tiles(
            leaves, roots, _find_candidate_root_pairs(leaves, roots, exact_threshold)
        )
        tile_links = tiles.groupBy("tile").applyInArrow(
            lambda tile: tasks.traverse(tile), _TILE_LINK_SCHEMA
        )
        links = checkpoints.store(
            tile_links.union(_build_core_links(leaves, roots)), "links"
        )

        components = connected_components(
            links.select("leaf", "joined_to").toDF("source", "target")
        )
        leaf_stats = (
            leaves.select(
                "fingerprint",
                "leaf",
                _count_links_within_leaf(exact_threshold).alias("own_copies"),
            )
            .join(
                links.groupBy("leaf").agg(
                    F.sum("linked_copies").alias("linked_copies")
                ),
                "leaf",
                "left",
            )
            .join(components.withColumnRenamed("node", "leaf"), "leaf", "left")
        )
        n_links = F.coalesce("own_copies", F.lit(0)) + F.coalesce(
            "linked_copies", F.lit(0)
        )
        result = null_safe_join(
            shingle_sets, leaf_stats, ["fingerprint"], "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(n_links > 0, F.coalesce("component", "leaf"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
            n_links.alias("n_links"),
        )
        with shuffles_released(docs.sparkSession):
            return materialize(result, "jaccard-join")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` component, preserving all columns.

    If several rows share that id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    components = jaccard_join(docs, shingle_words, threshold)
    near_duplicate_ids = components.filter(
        F.col("doc_id") != F.col("component_id")
    ).select("doc_id")
    rows_per_id = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    repeated_ids = rows_per_id.filter(F.col("count") > 1).join(
        near_duplicate_ids, "doc_id", "left_anti"
    )
    repeated_ids = materialize(repeated_ids.select("doc_id"), "repeated-ids")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        id_col = unique_column_name(docs, "listed")
        return docs.join(
            broadcast_if_small(ids.toDF(id_col)), F.col("doc_id") == F.col(id_col), how
        )

    candidates = filter_by_ids(repeated_ids, "left_semi").select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = top_k_per_group(
        candidates, ["doc_id"], [F.col("row.text").desc(), F.to_json("row")], 1
    )
    return filter_by_ids(near_duplicate_ids.union(repeated_ids), "left_anti").union(
        deduplicated.select("row.*")
    )
