"""Detect benchmark contamination by matching training documents against a suffix automaton of the benchmark items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's *windows* are its word
n-grams of size ``window``, or the whole item if it is shorter. A document word inside a matching window is a *hit*.

The corpus is only scanned. A benchmark too large for one automaton is partitioned by size, and each additional
partition costs another scan that materializes only the hits.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.llm.arrays import KeyIndex, interval_mask, to_struct_array
from postlake.llm.steps import unique_column_name
from postlake.llm.suffix_automaton import ROOT, SuffixAutomaton
from postlake.llm.tasks import broadcast_model, make_text_udf
from postlake.llm.words import ALPHANUMERIC, SPANS_TYPE, Words
from postlake.operators.relational import (
    broadcast_if_small,
    with_column_computed_once,
    union_all,
)
from postlake.scratch import materialize

_MATCH_SCHEMA = f"n_words long, n_hit long, spans {SPANS_TYPE}, longest_match long, items array<string>, cut_text string"


class _BenchmarkMatcher:
    """Suffix automaton over benchmark items, with an index from state and window width to item ids."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"], ALPHANUMERIC)
        self._vocabulary = KeyIndex(words.hashes())
        symbols = self._vocabulary.find(words.hashes())[1].tolist()
        sequences = [symbols[start:end] for start, end in pairwise(words.bounds)]
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._window = window
        self._narrowest = int(words.counts[words.counts > 0].min(initial=window))

        self._windows: dict[int, dict[int, list[str | None]]] = {}
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            width = min(window, len(sequence))
            for state in set(automaton.window_states(sequence, width)):
                self._windows.setdefault(state, {}).setdefault(width, []).append(
                    item_id
                )
        # For each state, the nearest state on its suffix link path that has windows, or the root if there is none.
        self._first_with_windows = nearest = [ROOT] * len(automaton.link)
        for state in sorted(range(1, len(nearest)), key=automaton.length.__getitem__):
            nearest[state] = (
                state if state in self._windows else nearest[automaton.link[state]]
            )

    def _windows_ending(self, state: int, match_length: int) -> list[tuple[int, int]]:
        """Return ``(width, state)`` for each window that is a suffix of the current match."""
        windows = []
        while (state := self._first_with_windows[state]) != ROOT:
            windows += [
                (width, state)
                for width in self._windows[state]
                if width <= match_length
            ]
            state = self._automaton.link[state]
        return windows

    def _stream(self, words: Words) -> tuple[np.ndarray, list[int], list[list[str]]]:
        """Return the per-word hit mask, plus the longest match length and matched item ids for each text.

        Out-of-vocabulary words reset the automaton, so only the runs between them are scanned.
        """
        symbols = np.full(len(words), -1)
        np.put(symbols, *self._vocabulary.find(words.hashes()))
        run_starts, run_ends = words.runs(symbols >= 0)
        runs = np.column_stack((words.owners()[run_starts], run_starts, run_ends + 1))[
            run_ends + 1 - run_starts >= self._narrowest
        ]

        is_hit = np.zeros(len(words), bool)
        longest_match = [0] * len(words.counts)
        windows = [set() for _ in words.counts]
        for text_index, start, stop in runs.tolist():
            matches = self._automaton.longest_matches(symbols[start:stop].tolist())
            for end, (state, match_length) in enumerate(matches, start + 1):
                if match_length >= self._narrowest and (
                    suffix_windows := self._windows_ending(state, match_length)
                ):
                    is_hit[end - max(suffix_windows)[0] : end] = True
                    longest_match[text_index] = max(
                        longest_match[text_index], match_length
                    )
                    windows[text_index].update(suffix_windows)
        item_ids = [
            {
                item_id
                for width, state in matched
                for item_id in self._windows[state][width]
            }
            for matched in windows
        ]
        return is_hit, longest_match, [list(ids - {None}) for ids in item_ids]

    def match(self, texts: pa.Array, prior_spans: pa.Array) -> pa.Array:
        """Return a ``_MATCH_SCHEMA`` struct per text, merging other automata's spans. ``cut_text`` is null if no hits."""
        words = Words(texts, ALPHANUMERIC)
        is_hit, longest_match, item_ids = self._stream(words)
        if len(flat_spans := prior_spans.flatten()):
            text_starts = np.repeat(
                words.bounds[:-1], prior_spans.value_lengths().fill_null(0).to_numpy()
            )
            is_hit |= interval_mask(
                *(
                    text_starts + flat_spans.field(field).to_numpy()
                    for field in ("start", "end")
                ),
                len(words),
            )
        run_starts, run_ends = words.runs(is_hit)
        is_full_window = run_ends + 1 - run_starts >= self._window
        n_hit = words.sum_per_text(is_hit)
        clean_texts = words.without(
            interval_mask(
                run_starts[is_full_window], run_ends[is_full_window] + 1, len(words)
            )
        )
        return to_struct_array(
            n_words=words.counts,
            n_hit=n_hit,
            spans=words.spans(is_hit),
            longest_match=pa.array(longest_match, pa.int64()),
            items=pa.array(item_ids, pa.list_(pa.string())),
            cut_text=pc.if_else(n_hit > 0, clean_texts, None),
        )


def _match_benchmark_items(
    items: DataFrame, window: int, prior_spans: Column | None = None
) -> Column:
    matcher = broadcast_model(
        items.sparkSession, _BenchmarkMatcher(items.toArrow(), window)
    )
    match_udf = make_text_udf(
        lambda texts, spans: matcher.value.match(texts, spans), _MATCH_SCHEMA
    )
    return match_udf(F.col("text"), F.lit(prior_spans).cast(SPANS_TYPE))


def _partition_benchmark(benchmark: DataFrame, automaton_bytes: int) -> list[DataFrame]:
    """The distinct items, measured and dealt into parts that fit one automaton each."""
    items = benchmark.select(
        *(F.col(column).cast("string").alias(column) for column in ("item_id", "text"))
    )
    items = items.filter(F.col("text") != "").distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_parts = math.ceil(total_bytes / automaton_bytes)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part)
        for part in range(num_parts)
    ]


def _with_benchmark_hits(
    parts: list[DataFrame], docs: DataFrame, output_col: str, window: int
) -> DataFrame:
    """Add a struct column with each document's ``spans``, ``longest_match`` and ``items`` across ``parts``, or null."""
    if not parts:
        return docs.withColumn(
            output_col, F.lit(None).cast(StructType.fromDDL(_MATCH_SCHEMA))
        )
    join_key = F.struct(
        F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")
    )

    def find_hits(part: DataFrame) -> DataFrame:
        hits = with_column_computed_once(
            docs.select("doc_id", "text"), "found", _match_benchmark_items(part, window)
        ).filter("found.n_hit > 0")
        return materialize(
            hits.select(join_key.alias("key"), "found.*").drop("cut_text"),
            "benchmark-hits",
        )

    merged_hits = (
        union_all(map(find_hits, parts))
        .groupBy("key")
        .agg(
            F.max("longest_match").alias("longest_match"),
            *(
                F.flatten(F.collect_set(field)).alias(field)
                for field in ("items", "spans")
            ),
        )
    )
    materialized_hits = materialize(
        merged_hits.select(F.struct("*").alias(output_col)), "benchmark-hits"
    )
    return docs.join(
        broadcast_if_small(materialized_hits),
        join_key == F.col(output_col)["key"],
        "left",
    )


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "overlap",
    window: int = 13,
    max_coverage: float = 0.05,
    automaton_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Add or replace a struct column describing each document's overlap with ``benchmark(item_id, text)``.

    The fields are ``n_words``; ``n_hit``; the ``spans`` of hit words; ``longest_match``, the length of the longest run
    of words shared with one item that ends in a window; ``items``, the sorted string ids of items with a matching
    window; ``contaminated``, true if there are hits and they cover at least ``max_coverage`` of the words; and
    ``clean_text``, the text with spans of ``window`` or more words removed. Each automaton indexes about
    ``automaton_bytes`` of items and uses 100 times that much memory per Python worker; this doesn't affect the result.

    Null and empty texts have no words in either input. Each document row is evaluated independently. Duplicate item
    ids are listed once, and items with a null id produce hits but aren't listed. An empty benchmark produces no hits.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    *prior_parts, last_part = _partition_benchmark(benchmark, automaton_bytes)
    prior_col = unique_column_name(docs, f"earlier_{output_col}")
    hits = F.col(output_col)
    prior_hits = F.col(prior_col)
    threshold = Fraction(max_coverage).limit_denominator(10**6)
    matched = _with_benchmark_hits(prior_parts, docs, prior_col, window)
    matched = with_column_computed_once(
        matched,
        output_col,
        _match_benchmark_items(last_part, window, prior_hits["spans"]),
    )
    meets_threshold = (
        hits["n_hit"] * threshold.denominator >= hits["n_words"] * threshold.numerator
    )
    overlap = F.struct(
        *(hits[field].alias(field) for field in ("n_words", "n_hit", "spans")),
        F.greatest(hits["longest_match"], prior_hits["longest_match"]).alias(
            "longest_match"
        ),
        F.sort_array(
            F.array_union(hits["items"], F.coalesce(prior_hits["items"], F.array()))
        ).alias("items"),
        ((hits["n_hit"] > 0) & meets_threshold).alias("contaminated"),
        F.coalesce(hits["cut_text"], "text").alias("clean_text"),
    )
    return matched.withColumn(output_col, overlap).drop(prior_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_coverage: float = 0.05
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages of ``window`` or more words from the rest.

    The input columns are preserved. If ``n_chars`` is present, it is recomputed for modified texts. Edge cases are
    handled as in :func:`with_benchmark_overlap`.
    """
    overlap_col = unique_column_name(docs, "overlap")
    overlap = F.col(overlap_col)
    clean_docs = with_benchmark_overlap(
        docs, benchmark, overlap_col, window, max_coverage
    ).filter(~overlap["contaminated"])
    if "n_chars" in docs.columns:
        clean_length = F.when(
            overlap["clean_text"] != F.col("text"), F.length(overlap["clean_text"])
        )
        clean_docs = clean_docs.withColumn(
            "n_chars", clean_length.otherwise(F.col("n_chars"))
        )
    return clean_docs.withColumn("text", overlap["clean_text"]).drop(overlap_col)
