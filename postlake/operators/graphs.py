"""Iterative graph algorithms built from joins and aggregations over distinct ``edges(source, target)``.

Adjacency lists are never collected into a single row. Each algorithm checkpoints its state to the shared directory,
which keeps query plans short and limits recomputation after an executor failure to one pass. There is no iteration
limit: each algorithm runs to convergence regardless of graph depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.operators.relational import null_safe_join
from postlake.scratch import IterationCheckpointer, materialize

# Number of iterations between checkpoints. They reuse a single shuffle of the edges.
_STEPS_PER_PASS = 4
# Target edges per shard. To limit skew, PageRank shards a hub's outgoing edges and replicates its rank to each shard.
_LINKS_PER_SHARD = 10_000


def _shard_count() -> Column:
    return F.floor(F.col("outgoing") / _LINKS_PER_SHARD) + 1


def _build_transition_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Weight each edge by the ``share`` of its source's rank it transfers, and add a zero-weight self-loop per node.

    The self-loop keeps the node in every iteration's output and propagates its degrees and previous rank.
    """
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end", "node")
    )
    degrees = endpoints.groupBy(F.col("node").alias("source")).agg(
        F.count_if(F.col("end") == 0).alias("outgoing"),
        F.count_if(F.col("end") == 1).alias("incoming"),
    )
    with_self_loops = edges.unionByName(
        degrees.select("source", F.col("source").alias("target"))
    )
    weight = F.when(
        F.col("source") != F.col("target"), damping / F.col("outgoing")
    ).otherwise(0.0)
    shard = F.pmod(F.xxhash64("target"), _shard_count())
    return null_safe_join(with_self_loops, degrees, ["source"]).withColumns(
        {"share": weight, "shard": shard}
    )


def compute_page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its in-degree (``incoming``) and PageRank (``rank``). Input must have no self-loops.

    Teleportation and the rank of dangling nodes are distributed uniformly. Ranks sum to 1, and each has a relative
    error of at most ``tolerance``: the exact ranks are proportional to the solution of
    ``rank = teleport + transferred rank`` for any constant teleport term, and once an iteration changes no rank by
    more than e times that term, all ranks are within a relative error e of that solution.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    transitions = materialize(
        _build_transition_edges(materialize(edges, "links"), damping), "rank-transfers"
    )
    is_self_loop = F.col("source") == F.col("target")
    ranks = transitions.filter(is_self_loop).select(
        "source", F.lit(1.0).alias("rank"), "outgoing"
    )
    checkpointer = IterationCheckpointer("ranks")
    teleport = 1 - damping
    while True:
        for _ in range(_STEPS_PER_PASS):
            replicas = ranks.select(
                "source",
                "rank",
                F.explode(F.sequence(F.lit(0), _shard_count() - 1)).alias("shard"),
            )
            contributions = transitions.join(replicas, ["source", "shard"])
            ranks = contributions.groupBy("target").agg(
                (teleport + F.sum(F.col("share") * F.col("rank"))).alias("next_rank"),
                *(
                    F.max(F.when(is_self_loop, F.col(name))).alias(name)
                    for name in ("rank", "outgoing", "incoming")
                ),
            )
            ranks = ranks.toDF("source", "rank", "previous", "outgoing", "incoming")
        ranks = checkpointer.advance(ranks)
        untransferred_rank = F.col("rank") * F.when(
            F.col("outgoing") > 0, 1 - damping
        ).otherwise(1.0)
        total_rank, max_delta, next_teleport = ranks.agg(
            F.sum("rank"),
            F.max(F.abs(F.col("rank") - F.col("previous"))),
            F.avg(untransferred_rank),
        ).first()
        # Normalizing by the total can double the relative error, so use half the tolerance.
        if total_rank is None or max_delta <= teleport * tolerance / (2 + tolerance):
            return ranks.select(
                F.col("source").alias("node"),
                "incoming",
                (F.col("rank") / total_rank).alias("rank"),
            )
        # Convergence is several times faster when the teleport term exactly offsets the untransferred rank.
        teleport = next_teleport


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the distinct ``sources(node)``, with the ``hops`` from its nearest ``start``.

    This is a multi-source breadth-first search in which each pass expands the previous pass's frontier. Ties go to
    the smallest source node.
    """
    checkpointer = IterationCheckpointer("reached")
    depth = 0
    visited = checkpointer.advance(
        sources.select("node", F.lit(0).alias("hops"), F.col("node").alias("start"))
    )
    # Zero-length self-loops preserve each node across iterations. This allows inner joins, where Spark can split a
    # skewed node's edges across tasks.
    with_self_loops = edges.select(
        F.explode(F.array("source", "target")).alias("node"), "target"
    )
    transitions = materialize(
        with_self_loops.union(visited.select("node", "node")).distinct(), "moves"
    )
    route = F.struct(
        (F.col("hops") + (F.col("node") != F.col("target")).cast("int")).alias("hops"),
        "start",
    )
    while not (frontier := visited.filter(F.col("hops") == depth)).isEmpty():
        settled = visited.filter(F.col("hops") < depth)
        active_edges = null_safe_join(
            transitions,
            settled.select(F.col("node").alias("target")),
            ["target"],
            "left_anti",
        )
        for _ in range(_STEPS_PER_PASS):
            shortest = (
                null_safe_join(active_edges, frontier, ["node"])
                .groupBy("target")
                .agg(F.min(route).alias("route"))
            )
            frontier = shortest.select(F.col("target").alias("node"), "route.*")
        visited = checkpointer.advance(settled.unionByName(frontier))
        depth += _STEPS_PER_PASS
    return visited


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return null_safe_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        null_safe_join(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never grows, and each pass roughly halves the length of a chain.
    """
    checkpointer = IterationCheckpointer("components")
    edges = input_edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    edges = checkpointer.advance(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star_step(_large_star_step(edges)))
    return edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()
