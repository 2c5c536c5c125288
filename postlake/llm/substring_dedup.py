"""Substring deduplication: remove passages already seen in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences include every residue. For any two
positions, some shift smaller than the period therefore puts both in the cover. So two identical windows, wherever they
start, share an *anchor* at the same offset: ``window - period + 1`` words starting at a cover position in both texts.

Only anchors are hashed and counted across the corpus: three in seven positions for 13-word windows, and fewer for
longer ones. Anchors that occur more than once are extended to the full windows containing them, and the minimum
``doc_id`` is computed per window. Occurrences are never joined pairwise, so a passage that appears in millions of
documents does not cause a join explosion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import interval_mask
from postlake.llm.tallies import (
    REQUEST_SCHEMA,
    DocumentShards,
    KeyedAggregator,
    create_occurrence_counter,
)
from postlake.llm.words import (
    NON_SPACE,
    SECONDARY_HASH_BASE,
    SPANS_TYPE,
    Words,
    hash_windows,
)

_RESULT_SCHEMA = f"doc_id long, n_words long, n_removed long, removed_spans {SPANS_TYPE}, text string"
_MAX_DOC_ID = np.iinfo(np.int64).max


def build_difference_cover(period: int) -> list[int]:
    """Build a small difference cover by greedily adding the residue that covers the most new differences."""

    def count_differences(residues: list[int]) -> int:
        return len({(a - b) % period for a in residues for b in residues})

    cover = [0]
    while count_differences(cover) < period:
        cover.append(
            max(range(period), key=lambda residue: count_differences([*cover, residue]))
        )
    return sorted(cover)


def _min_per_key(
    key_indices: np.ndarray, values: np.ndarray, num_keys: int
) -> np.ndarray:
    min_values = np.full(num_keys, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(min_values, key_indices, values)
    return min_values


class _Anchors:
    """The anchors in one shard. The distinct ``keys`` are independent of row order."""

    def __init__(self, docs: pa.Table, window: int):
        self.window = window
        self.period = (window + 1) // 2
        self.words = Words(docs["text"], NON_SPACE)
        self.hashes = self.words.hashes(fold_case=False)
        positions = self.words.positions()
        remaining_words = np.repeat(self.words.counts, self.words.counts) - positions
        self.starts_window = remaining_words >= window

        anchor_width = window - self.period + 1
        in_cover = np.isin(np.arange(self.period), build_difference_cover(self.period))
        self.starts = np.flatnonzero(
            in_cover[positions % self.period] & (remaining_words >= anchor_width)
        )
        self.keys, self.key_numbers, self.counts = np.unique(
            hash_windows(self.hashes, self.starts, anchor_width),
            return_inverse=True,
            return_counts=True,
        )


class _Windows:
    """Candidate windows around a shard's repeated anchors, each identified by a key hash and a routing hash."""

    def __init__(self, docs: pa.Table, anchors: _Anchors, anchor_totals: np.ndarray):
        self.words = anchors.words
        repeated_starts = anchors.starts[anchor_totals[anchors.key_numbers] > 1]
        candidate_mask = interval_mask(
            np.maximum(repeated_starts - anchors.period + 1, 0),
            repeated_starts + 1,
            len(self.words),
        )
        self.starts = np.flatnonzero(candidate_mask & anchors.starts_window)
        self.doc_ids = (
            docs["doc_id"]
            .fill_null(_MAX_DOC_ID)
            .to_numpy()[self.words.owners()[self.starts]]
        )

        window_hashes = hash_windows(anchors.hashes, self.starts, anchors.window)
        self.keys, self.key_numbers = np.unique(window_hashes, return_inverse=True)
        routing_hashes = hash_windows(
            anchors.hashes, self.starts, anchors.window, SECONDARY_HASH_BASE
        )
        self.routes = _min_per_key(self.key_numbers, routing_hashes, len(self.keys))


@dataclass(frozen=True)
class _DedupPasses:
    """The three passes over a shard. Keys from the previous pass are recomputed, which is cheaper than disk I/O."""

    window: int
    anchor_counts: KeyedAggregator
    first_documents: KeyedAggregator

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        anchors = _Anchors(docs, self.window)
        return self.anchor_counts.ask(docs, anchors.keys, anchors.keys, anchors.counts)

    def _windows(self, docs: pa.Table, anchor_responses: pa.Table) -> _Windows:
        anchors = _Anchors(docs, self.window)
        return _Windows(
            docs, anchors, self.anchor_counts.read(anchor_responses, anchors.keys)
        )

    def extend_anchors(self, docs: pa.Table, anchor_responses: pa.Table) -> pa.Table:
        windows = self._windows(docs, anchor_responses)
        local_min_doc_ids = _min_per_key(
            windows.key_numbers, windows.doc_ids, len(windows.keys)
        )
        return self.first_documents.ask(
            docs, windows.routes, windows.keys, local_min_doc_ids
        )

    def remove_repeats(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        windows = self._windows(docs, responses.filter(pc.field("about_anchors")))
        global_min_doc_ids = self.first_documents.read(
            responses.filter(~pc.field("about_anchors")), windows.routes
        )
        duplicate_starts = windows.starts[
            global_min_doc_ids[windows.key_numbers] < windows.doc_ids
        ]
        words = windows.words
        removal_mask = interval_mask(
            duplicate_starts, duplicate_starts + self.window, len(words)
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_removed": words.sum_per_text(removal_mask),
                "removed_spans": words.spans(removal_mask),
                "text": words.without(removal_mask),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, shard_bytes: int | None = None
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and matched exactly. Duplicates are detected on the original input. Returns
    ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` and the remaining ``text`` for every row, with all other
    words and whitespace preserved.

    Null text is treated as empty, and texts shorter than a window are unchanged. Duplicates within a document are kept.
    Rows with the same id are not deduplicated against each other, and null ids sort last. Other columns are ignored.
    Windows are compared by a 64-bit hash within a bucket chosen by a second hash, giving fewer than one expected false
    positive in 10 TB.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    shards = DocumentShards(docs, shard_bytes)
    passes = _DedupPasses(
        window,
        create_occurrence_counter(shards.count),
        KeyedAggregator(shards.count, np.uint64, np.int64, np.minimum),
    )
    anchor_responses = passes.anchor_counts.answer(
        shards.apply(passes.count_anchors, REQUEST_SCHEMA)
    )
    window_responses = passes.first_documents.answer(
        shards.apply(passes.extend_anchors, REQUEST_SCHEMA, anchor_responses)
    )
    responses = anchor_responses.withColumn("about_anchors", F.lit(True)).union(
        window_responses.withColumn("about_anchors", F.lit(False))
    )
    return shards.apply(passes.remove_repeats, _RESULT_SCHEMA, responses)
