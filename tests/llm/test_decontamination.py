import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlake.llm.decontamination import decontaminate, with_benchmark_overlap
from postlake.llm.queries import benchmark_overlap
from postlake.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    lower_ascii,
    generate_words,
    read_table_rows,
)


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


def brute_force_contamination(rows, items, window=13):
    """Yield (doc_id, word count, matched word count, item IDs, contaminated) per row by checking every n-gram."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    widths = {len(words) for words in ngram_index}
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab", max_size=9), max_size=4), st.text("abc", max_size=20))
def test_automaton_reports_longest_match_at_each_position(sequences, stream):
    automaton = SuffixAutomaton(sequence.encode() for sequence in sequences)
    expected = [
        max(
            length
            for length in range(end + 1)
            if stream[end - length : end] in "|".join(sequences)
        )
        for end in range(1, len(stream) + 1)
    ]
    assert [
        match_length for _, match_length in automaton.longest_matches(stream.encode())
    ] == expected


@pytest.mark.parametrize(
    ("window", "automaton_bytes"),
    [(13, 10**6), (6, 900)],
    ids=["one automaton", "several"],
)
def test_hits_and_items_match_brute_force(spark, window, automaton_bytes):
    rng = random.Random(window)
    items = [
        (item_id, " ".join(generate_words(rng, rng.choice([4, 5, 12, 13, 14, 40]), 4)))
        for item_id in range(30)
    ]
    items += [
        (40, None),
        (41, "?!"),
        (42, "ONE"),
        (43, "ÉtÉ"),
        (100, items[5][1]),
        (5, "w9 w9"),
        (None, "again again"),
    ]
    texts = [
        " ".join(generate_words(rng, rng.randrange(300), rng.choice([4, 50])))
        for _ in range(60)
    ] + EDGE_CASE_TEXTS
    perturbed_passages = [
        text.upper().replace(" ", ", ")[rng.choice([0, 4]) :] for _, text in items[:30]
    ]
    texts += [f"{rng.choice(texts[:60])}\n{passage}." for passage in perturbed_passages]
    rows = [*enumerate(texts), (99, texts[99]), (None, texts[98]), (None, texts[97])]

    docs_df = make_documents_df(spark, rows)
    duplicated_items_df = make_benchmark_df(spark, items * 2)
    result_df = with_benchmark_overlap(
        docs_df, duplicated_items_df, window=window, automaton_bytes=automaton_bytes
    )
    fields = [
        f"overlap.{name}" for name in ("n_words", "n_hit", "items", "contaminated")
    ]
    assert_same_rows(
        result_df.select("doc_id", *fields),
        list(brute_force_contamination(rows, items, window)),
    )


def test_drops_documents_at_coverage_threshold_and_removes_only_long_spans_below_it(
    spark,
):
    items_df = make_benchmark_df(spark, [(1, "a b c d"), (2, "yes")])
    rows = [
        (1, "A, b c! " + "x " * 57),
        (2, "Start. A, b c d!\n" + "x " * 99 + "yes"),
        (3, "a b x c d"),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    decontaminated_df = decontaminate(docs_df, items_df, window=3)

    assert decontaminated_df.dtypes == docs_df.dtypes
    expected = [
        (2, "Start. " + "x " * 99 + "yes", 208, "mine"),
        (*rows[2], -1, "mine"),
        (4, None, -1, "mine"),
    ]
    assert_same_rows(
        decontaminated_df.select("doc_id", "text", "n_chars", "overlap"), expected
    )
    overlap = (
        with_benchmark_overlap(docs_df, items_df, window=3)
        .filter("doc_id = 2")
        .first()
        .overlap
    )
    assert (overlap.longest_match, [tuple(span) for span in overlap.spans]) == (
        4,
        [(1, 5), (104, 105)],
    )


def test_decontaminate_is_noop_for_empty_benchmark_or_corpus(spark):
    docs_df = make_documents_df(spark, [(1, "a b")])
    assert_same_rows(decontaminate(docs_df, make_benchmark_df(spark, [])), docs_df)
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_query_matches_brute_force_without_shuffle(spark, data_dir, capsys):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, matched_ids, contaminated in brute_force_contamination(docs, items)
    ]
    result_df = benchmark_overlap(spark, data_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(result_df.drop("longest_match"), expected)
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
