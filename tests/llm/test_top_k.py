import math
import random

import pytest
from pyspark.sql import functions as F

from postlake.llm.queries import nearest_vectors
from postlake.llm.queries_sql import NEAREST_VECTORS_SQL
from postlake.llm.top_k import top_k_search
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_df


def make_vectors_df(spark, rows, element_type="long"):
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("vector", "part", "shard", "block", "score", "rank")
    }
    return make_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).withColumns(conflicting_columns)


def brute_force_top_k(queries, candidates, k, exclude_self):
    for query_id, query in queries:
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if not (exclude_self and vec_id == query_id)
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        yield from [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]


@pytest.mark.parametrize("exclude_self", [True, False])
def test_tiled_search_with_multilevel_merge_is_exact_and_breaks_ties_by_lowest_id(
    spark, exclude_self
):
    rng = random.Random(1)
    vectors = [
        [rng.randint(-2, 2) for _ in range(rng.choice([0, 3, 4, 4]))]
        for _ in range(140)
    ] + [[2, 2, 2, 2]] * 70
    vectors[0] = [2**31 - 1, 1, 0, 2**30 + 1]
    rows = list(zip(rng.sample(range(-500, 500), len(vectors)), vectors))
    result_df = top_k_search(
        make_vectors_df(spark, rows[::5]),
        make_vectors_df(spark, rows * 2),
        3,
        exclude_self,
        tile_bytes=600,
        fan_in=3,
    )
    assert_same_rows(
        result_df, list(brute_force_top_k(rows[::5], rows, 3, exclude_self))
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [(1, [0.5, 1.0]), (2, [-1.0, 0.25]), (2, [-2.0, 0.0]), *invalid_rows],
        "float",
    )
    assert_same_rows(
        top_k_search(vectors_df, vectors_df, 5, exclude_self=True),
        [(1, 1, 2, -0.25), (2, 1, 1, -0.25)],
    )


def test_clamps_scores_to_int64_range(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**62]), (2, [-(2**62)])])
    assert_same_rows(
        top_k_search(vectors_df.filter("vec_id = 1"), vectors_df, 2),
        [(1, 1, 1, 2**63 - 1), (1, 2, 2, -(2**63))],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k_search(vectors_df, empty_df, 1).collect()
        == top_k_search(empty_df, vectors_df, 1).collect()
        == []
    )


def test_nearest_vectors_matches_reference_sql(spark, data_dir):
    assert_matches_sql(nearest_vectors(spark, data_dir), NEAREST_VECTORS_SQL, data_dir)
