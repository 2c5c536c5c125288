import random

import pytest

from postlake.llm.queries import repeated_passages
from postlake.llm.queries_sql import REPEATED_PASSAGES_SQL
from postlake.llm.substring_dedup import (
    build_difference_cover,
    remove_repeated_passages,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    split_on_whitespace,
)


def brute_force_substring_dedup(rows, window):
    """Yield (doc_id, word count, removed word count, remaining text) per row by checking every sliding window."""
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, split_on_whitespace(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, words in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[start : start + window]), sort_key)
    for doc_id, sort_key, words in docs:
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_seen[tuple(words[start : start + window])] < sort_key
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize("period", range(1, 40))
def test_difference_cover_covers_all_differences_within_size_bound(period):
    cover = set(build_difference_cover(period))
    for difference in range(period):
        assert any(
            shift in cover and (shift + difference) % period in cover
            for shift in range(period)
        )
    assert len(cover) <= 2 * period**0.5


def test_keeps_passage_in_first_document_and_preserves_remaining_whitespace(spark):
    rows = [
        (7, "Start  here.\nb c\td e\n\nEnd  here"),
        (3, "a b c d e f"),
        (9, "b c d E"),
        (8, "b c d e"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(
            make_documents_df(spark, rows), window=4
        ).collect()
    }
    assert {doc_id: row.text for doc_id, row in result.items()} == {
        3: "a b c d e f",
        7: "Start  here.\nEnd  here",
        8: "",
        9: "b c d E",
    }
    assert [tuple(span) for span in result[7].removed_spans] == [(2, 6)]


@pytest.mark.parametrize("window", [1, 4, 13, 50])
def test_finds_window_length_matches_at_every_alignment(spark, window):
    rng = random.Random(window)
    texts = EDGE_CASE_TEXTS * 2
    for first_offset in range(9):
        for second_offset in range(9):
            passage = generate_words(
                rng, window - (first_offset + second_offset) % 5 // 4, 10**6
            )
            texts += [
                " ".join(
                    generate_words(rng, offset)
                    + passage
                    + generate_words(rng, offset % 3)
                )
                for offset in (first_offset, second_offset)
            ]
    boilerplate = generate_words(rng, 60)
    texts += [
        " ".join(generate_words(rng, rng.randrange(20)) + boilerplate)
        for _ in range(100)
    ]
    texts += [" ".join(generate_words(rng, 200, 3)) for _ in range(20)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[-1],
        (rows[-2][0], texts[-3]),
        (None, texts[-4]),
        *[(None, "only here " * 30)] * 2,
    ]

    result = remove_repeated_passages(
        make_documents_df(spark, rows), window, shard_bytes=20_000
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(split_on_whitespace(row.text)),
        )
        for row in result
    ]
    assert_same_rows(actual, list(brute_force_substring_dedup(rows, window)))
    assert all(
        sum(end - start for start, end in row.removed_spans) == row.n_removed
        for row in result
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_removes_nothing_from_empty_corpus_or_null_text(spark, rows):
    result = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert [tuple(row) for row in result] == [
        (doc_id, 0, 0, [], "") for doc_id, _ in rows
    ]


def test_query_matches_reference_sql_with_one_file_scan_in_final_plan(spark, data_dir):
    result_df = repeated_passages(spark, data_dir)
    assert_matches_sql(result_df, REPEATED_PASSAGES_SQL, data_dir)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
