import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from postlake.llm import signature_trees
from postlake.llm.arrays import lengths_to_offsets
from postlake.llm.jaccard_join import drop_near_duplicates, jaccard_join
from postlake.llm.queries import near_duplicate_groups
from postlake.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from postlake.llm.steps import CheckpointStore
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    lower_ascii,
    generate_words,
    split_on_whitespace,
)


def brute_force_jaccard_components(rows, shingle_size=5, threshold_pct=75):
    """Return (doc_id, shingle count, component ID, degree) per document by comparing all pairs."""
    shingles = defaultdict(set)
    for doc_id, text in rows:
        words = split_on_whitespace(lower_ascii(text))
        if doc_id is not None:
            shingles[doc_id] |= {
                " ".join(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    for left_id, left_shingles in shingles.items():
        for right_id, right_shingles in shingles.items():
            if left_id < right_id and (overlap := len(left_shingles & right_shingles)):
                if 100 * overlap >= threshold_pct * (
                    len(left_shingles) + len(right_shingles) - overlap
                ):
                    degrees.update((left_id, right_id))
                    if components[left_id] is not components[right_id]:
                        components.update(
                            dict.fromkeys(
                                merged := components[left_id] | components[right_id],
                                merged,
                            )
                        )
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def make_edge_case_corpus():
    """Build (doc_id, text) rows that stress the similarity join.

    Includes exact duplicates, a large cluster at varying edit distances, a long chain of near-duplicates,
    boilerplate, tiny vocabularies and edge-case rows.
    """
    rng = random.Random(3)
    original, chain_words, footer = (
        generate_words(rng, 120),
        generate_words(rng, 80),
        generate_words(rng, 40),
    )
    texts = [original] * 60 + [
        apply_random_edits(rng, original, rng.choice([1, 1, 1, 2, 3, 6]))
        for _ in range(200)
    ]
    texts += [chain_words := apply_random_edits(rng, chain_words, 1) for _ in range(40)]
    texts += [generate_words(rng, rng.randrange(12)) + footer for _ in range(60)]
    texts += [generate_words(rng, rng.randrange(1, 60), 3) for _ in range(100)] + [
        generate_words(rng, 100) for _ in range(50)
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    return [*rows, rows[0], (rows[70][0], texts[300]), (None, texts[0])]


@pytest.mark.parametrize(
    ("width", "percent", "tree_tokens"),
    [(5, 75, 2**19), (5, 75, 4_000), (2, 50, 20_000)],
)
def test_join_matches_brute_force_regardless_of_tree_size(
    spark, width, percent, tree_tokens
):
    rows = make_edge_case_corpus()
    result_df = jaccard_join(
        make_documents_df(spark, rows),
        width,
        percent / 100,
        tree_tokens,
        shard_bytes=40_000,
    )
    assert_same_rows(result_df, brute_force_jaccard_components(rows, width, percent))


def test_threshold_is_inclusive_and_blank_texts_never_match(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A B C D E F G h"),
        (3, "a b c d e f"),
        (4, None),
        (5, " "),
        (6, "É"),
        (7, "é"),
    ]
    expected = [
        (1, 3, 1, 1),
        (2, 4, 1, 1),
        (3, 2, 3, 0),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
        (6, 1, 6, 0),
        (7, 1, 7, 0),
    ]
    assert_same_rows(jaccard_join(make_documents_df(spark, rows)), expected)


def test_templated_documents_collapse_to_one_leaf_per_size(spark, monkeypatch):
    def render_template(prefix, doc_index, n_unique_words):
        return " ".join(
            [
                *(f"{prefix}{i}" for i in range(34)),
                *(f"{prefix}-{doc_index}-{i}" for i in range(n_unique_words)),
            ]
        )

    # Two documents from the same template match if they have at most ten non-template words combined.
    texts = [
        render_template("a", doc_index, doc_index % 12) for doc_index in range(600)
    ] + [render_template("b", i, 6) for i in range(50)]
    rows = list(enumerate(reversed(texts)))
    row_counts = {}
    original_store = CheckpointStore.store

    def store_spy(checkpoints, df, label):
        result_df = original_store(checkpoints, df, label)
        row_counts[label] = result_df.count()
        return result_df

    monkeypatch.setattr(CheckpointStore, "store", store_spy)
    assert_same_rows(
        jaccard_join(make_documents_df(spark, rows)),
        brute_force_jaccard_components(rows),
    )
    assert row_counts["leaves"] == 12


def test_traversal_prunes_nodes_with_insufficient_overlap(monkeypatch):
    token_sets = [np.arange(20) + 100 * (i // 2) for i in range(512)]
    bitmaps = signature_trees.build_leaf_bitmaps(
        np.concatenate(token_sets), lengths_to_offsets([20] * 512)
    )
    tree = signature_trees.build_tree(bitmaps, np.full(512, 20))
    pair_counts = []
    original_filter = signature_trees._may_be_similar

    def filter_spy(left, right, pairs, threshold):
        pair_counts.append(len(pairs))
        return original_filter(left, right, pairs, threshold)

    monkeypatch.setattr(signature_trees, "_may_be_similar", filter_spy)
    leaf_pairs = np.concatenate(
        list(signature_trees.find_similar_leaf_pairs(tree, tree, Fraction(3, 4)))
    )
    assert (
        len(leaf_pairs) == 1024
        and (leaf_pairs[:, 0] // 2 == leaf_pairs[:, 1] // 2).all()
    )
    assert sum(pair_counts) < 512**2 / 50


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (2, "a b c d e f g h"),
        (5, None),
        (8, None),
        (None, "x"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df,
        make_documents_df(spark, [(2, "a b c d e f g h"), (8, None), (None, "x")]),
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, data_dir), NEAR_DUPLICATE_GROUPS_SQL, data_dir
    )
