"""Signature trees over a bounded number of sets, with a dual-tree traversal for finding similar pairs.

Each leaf stores one set's token bitmap and size. Each internal node stores the bitwise OR of its children's bitmaps
and their size range. The number of bits two nodes share is an upper bound on the overlap between any two sets in
their subtrees, so a node pair whose bound is too low is pruned along with all of its descendants.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from postlake.llm.arrays import offsets_to_parent_indices

_FAN_OUT = 4
# Node pairs are compared in batches of about this many 64-bit words.
_WORDS_PER_BATCH = 2**16


class TreeLevel(NamedTuple):
    """The nodes at one tree height. The children of node ``i`` start at index ``i * _FAN_OUT`` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def build_leaf_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set. Every token found in at least two sets gets its own bit, so overlaps are exact."""
    _, token_indices, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared_mask = is_shared[token_indices]
    bits = (np.cumsum(is_shared) - 1)[token_indices[shared_mask]]
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros((len(offsets) - 1) * width, np.uint64)
    np.add.at(
        bitmaps,
        offsets_to_parent_indices(offsets)[shared_mask] * width + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return bitmaps.reshape(-1, width)


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray) -> list[TreeLevel]:
    """Build the tree levels from the leaves up to the root. Adjacent leaves should be similar for effective pruning."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while len((below := levels[-1]).bitmaps) > 1:
        child_offsets = np.arange(0, len(below.bitmaps), _FAN_OUT)
        levels.append(
            TreeLevel(
                np.bitwise_or.reduceat(below.bitmaps, child_offsets),
                np.minimum.reduceat(below.smallest, child_offsets),
                np.maximum.reduceat(below.largest, child_offsets),
            )
        )
    return levels


def _may_be_similar(
    left: TreeLevel, right: TreeLevel, pairs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each node pair's Jaccard upper bound meets the threshold. The bound is exact for two leaves."""
    left_idx, right_idx = pairs.T
    common_bits = np.bitwise_count(
        left.bitmaps[left_idx] & right.bitmaps[right_idx]
    ).sum(axis=1, dtype=np.int64)
    max_overlap = np.minimum(
        common_bits, np.minimum(left.largest[left_idx], right.largest[right_idx])
    )
    min_union = (
        np.maximum(left.smallest[left_idx], max_overlap)
        + np.maximum(right.smallest[right_idx], max_overlap)
        - max_overlap
    )
    return max_overlap * threshold.denominator >= min_union * threshold.numerator


def _descend(pairs: np.ndarray, side: int, below: TreeLevel) -> np.ndarray:
    """Expand each pair into one pair per child of the node on the given side."""
    child_pairs = np.repeat(pairs, _FAN_OUT, axis=0)
    child_pairs[:, side] = (
        child_pairs[:, side] * _FAN_OUT + np.arange(len(child_pairs)) % _FAN_OUT
    )
    return child_pairs[child_pairs[:, side] < len(below.bitmaps)]


def find_similar_leaf_pairs(
    left: list[TreeLevel], right: list[TreeLevel], threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield batches of (left, right) leaf index pairs whose Jaccard similarity meets the threshold."""
    batch_size = max(1, _WORDS_PER_BATCH // left[0].bitmaps.shape[1])
    stack = [(len(left) - 1, len(right) - 1, np.zeros((1, 2), np.int64))]
    while stack:
        left_height, right_height, pairs = stack.pop()
        pairs = pairs[
            _may_be_similar(left[left_height], right[right_height], pairs, threshold)
        ]
        if left_height == right_height == 0:
            yield pairs
            continue
        if left_height >= right_height:
            left_height -= 1
            pairs = _descend(pairs, 0, left[left_height])
        else:
            right_height -= 1
            pairs = _descend(pairs, 1, right[right_height])
        stack += [
            (left_height, right_height, pairs[start : start + batch_size])
            for start in range(0, len(pairs), batch_size)
        ]
