"""Tests comparing the graph algorithms against reference solutions."""

import random

import numpy as np
import pytest

from postlake.operators.graphs import (
    connected_components,
    find_nearest_sources,
    compute_page_rank,
)
from postlake.operators.relational import create_local_df
from postlake.plans import networks
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows


def make_edges_df(spark, edges):
    return create_local_df(
        spark,
        {"source": "string", "target": "string"},
        ({"source": a, "target": b} for a, b in edges),
    )


def assert_valid_pagerank(ranks_df, edges) -> None:
    node_index = {
        node: i
        for i, node in enumerate(sorted({node for edge in edges for node in edge}))
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    out_degree = adjacency.sum(axis=0)
    transition = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(node_index)
    )
    expected_ranks = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition,
        np.full(len(node_index), 0.15 / len(node_index)),
    )

    actual = sorted(collect_rows(ranks_df))
    assert [(node, in_degree) for node, in_degree, _ in actual] == list(
        zip(node_index, adjacency.sum(axis=1))
    )
    assert [rank for *_, rank in actual] == pytest.approx(expected_ranks, rel=1e-3)
    assert sum(rank for *_, rank in actual) == pytest.approx(1)


def test_mention_rank_converges_within_tolerance(spark, any_dir):
    edges = fetch_sql_rows(networks.MENTION_LINKS_SQL, any_dir)
    assert_valid_pagerank(networks.subreddit_mention_rank(spark, any_dir), edges)


def test_page_rank_converges_with_hub_linking_to_closed_cycle(spark):
    edges = [(f"fan{i}", "hub") for i in range(40)] + [
        ("hub", "a"),
        ("hub", "dead end"),
        ("a", "b"),
        ("b", "a"),
    ]
    assert_valid_pagerank(compute_page_rank(make_edges_df(spark, edges)), edges)


def test_page_rank_is_unchanged_by_sharding_hubs(spark, monkeypatch):
    monkeypatch.setattr("postlake.operators.graphs._LINKS_PER_SHARD", 4)
    edges = [("hub", f"leaf{i}") for i in range(30)] + [
        (f"leaf{i}", "hub") for i in range(5)
    ]
    assert_valid_pagerank(compute_page_rank(make_edges_df(spark, edges)), edges)


def test_find_nearest_sources_traverses_long_chain_and_breaks_ties_by_lowest_source(
    spark,
):
    chain = [f"n{i}" for i in range(13)]
    edges = [
        ("b", "n0"),
        ("a", "n0"),
        *zip(chain, chain[1:]),
        ("n12", "n3"),
        ("n5", "b"),
        ("z", "n9"),
        ("apart", "n1"),
    ]
    sources_df = create_local_df(
        spark, {"node": "string"}, ({"node": node} for node in ("a", "b", "z", "alone"))
    )

    expected = [(node, 0, node) for node in ("a", "b", "z", "alone")]
    expected += [
        (node, i + 1, "a") if i < 9 else (node, i - 8, "z")
        for i, node in enumerate(chain)
    ]
    assert_same_rows(
        find_nearest_sources(make_edges_df(spark, edges), sources_df), expected
    )


def test_connected_components_handles_long_chains_and_large_star(spark):
    ordered = [f"a{i:03}" for i in range(300)]
    shuffled = [f"b{i:03}" for i in range(300)]
    random.Random(5).shuffle(shuffled)
    star = [f"c{i:03}" for i in range(300)]
    chain_edges = [*zip(ordered, ordered[1:]), *zip(shuffled, shuffled[1:])]
    edges = [*chain_edges, *((star[-1], leaf) for leaf in star), ("d", "d")]

    expected = [(node, f"{node[0]}000") for node in ordered + shuffled + star]
    assert_same_rows(connected_components(make_edges_df(spark, edges * 2)), expected)
