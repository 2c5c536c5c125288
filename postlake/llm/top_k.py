"""Exact top-k maximum inner product search.

Queries are partitioned into blocks and candidates into shards, both of bounded size, so neither side is broadcast.
Each task multiplies one block by one shard and selects the top k per query without a full sort. The partial results
are then merged by tree aggregation, so no task handles more than a few of them per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from postlake.llm.arrays import lengths_to_offsets, to_list_array, to_struct_array
from postlake.scratch import materialize

_SCORES_PER_MATMUL = 2**21
# For integer vectors with norms below this, every partial sum of an inner product is exact as a double.
_MAX_EXACT_NORM = 2.0**26


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all of its elements are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def _to_padded_matrices(*vector_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each column to a matrix with one row per vector, zero-padded to a common width."""
    lengths_by_column = [
        pc.list_value_length(column).to_numpy() for column in vector_columns
    ]
    width = max(lengths.max() for lengths in lengths_by_column)
    matrices = []
    for column, lengths in zip(vector_columns, lengths_by_column):
        values = pc.list_flatten(column).to_numpy()
        matrices.append(np.zeros((len(column), width), values.dtype))
        matrices[-1][np.arange(width) < lengths[:, None]] = values
    return matrices


class _InnerProductScorer:
    """Computes inner products with a shard's vectors, using fast floating-point matmul when it loses no precision."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._as_doubles = vectors.astype(np.float64, copy=False)
        self._is_huge = np.linalg.norm(self._as_doubles, axis=1) >= _MAX_EXACT_NORM

    def of(self, queries: np.ndarray) -> np.ndarray:
        float_queries = queries.astype(np.float64, copy=False)
        with np.errstate(over="ignore", invalid="ignore"):
            scores = (float_queries @ self._as_doubles.T).astype(
                queries.dtype, copy=False
            )
        if queries.dtype.kind == "f":
            return np.nan_to_num(scores, copy=False)
        has_large_norm = np.linalg.norm(float_queries, axis=1) >= _MAX_EXACT_NORM
        if has_large_norm.any():
            scores[has_large_norm] = self._exactly(
                queries[has_large_norm], self._vectors
            )
        scores[:, self._is_huge] = self._exactly(queries, self._vectors[self._is_huge])
        return scores

    @staticmethod
    def _exactly(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return (queries.astype(object) @ vectors.astype(object).T).clip(
            -(2**63), 2**63 - 1
        )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    mask = scores >= kth_scores
    excess_ties = np.count_nonzero(mask, axis=1) - k
    for row in np.flatnonzero(excess_ties):
        mask[
            row, np.flatnonzero(scores[row] == kth_scores[row])[-excess_ties[row] :]
        ] = False
    return mask


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Find each query's top matches in one shard. Ids are bitwise inverted so one descending sort also breaks ties."""
    if not len(block) or not len(shard):
        return pa.table({})
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, vectors = _to_padded_matrices(block["vector"], shard["vector"])
    scorer = _InnerProductScorer(vectors)
    batch_size = max(1, _SCORES_PER_MATMUL // len(shard))
    top_k_lists = []
    for start in range(0, len(block), batch_size):
        scores = scorer.of(queries[start : start + batch_size])
        rows, columns = np.nonzero(_top_k_mask(scores, k + exclude_self))
        if exclude_self:
            non_self_mask = candidate_ids[columns] != query_ids[start + rows]
            rows = rows[non_self_mask]
            columns = columns[non_self_mask]
        hits = to_struct_array(
            score=scores[rows, columns], inverted_id=~candidate_ids[columns]
        )
        top_k_lists.append(
            to_list_array(
                hits, lengths_to_offsets(np.bincount(rows, minlength=len(scores)))
            )
        )
    return pa.table(
        {
            "query_id": query_ids,
            "node": block["shard"],
            "best": pa.concat_arrays(top_k_lists),
        }
    )


def _partition_vectors(
    df: DataFrame, element_type: str, tile_bytes: int, min_partitions: int
) -> tuple[DataFrame, int]:
    """Return one valid ``vector`` per id with its ``part``, and the number of partitions of about ``tile_bytes``."""
    vectors_df = df.filter(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding"))
    ).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast(f"array<{element_type}>").alias("vector"),
    )
    vectors_df = materialize(
        vectors_df.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )
    num_vectors, max_dim = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_partitions = max(
        math.ceil(8 * num_vectors * ((max_dim or 0) + 1) / tile_bytes), min_partitions
    )
    return (
        vectors_df.withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    tile_bytes: int = 32 * 2**20,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ranks start at 1, and ties are broken by
    the smaller id. With ``exclude_self``, a query skips the candidate with the same id. If both inputs are integer
    vectors, scores are exact longs clamped to that type's range; otherwise they are doubles.

    Rows with a null id or vector, or a null or non-finite element, are dropped. Rows are deduplicated by id, keeping
    the lexicographically greatest vector. Shorter vectors are zero-padded. A query with fewer than ``k`` candidates
    returns all of them, so the result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, num_blocks = _partition_vectors(queries, numeric_type, tile_bytes, 1)
    candidates, num_shards = _partition_vectors(
        candidates,
        numeric_type,
        tile_bytes,
        candidates.sparkSession.sparkContext.defaultParallelism,
    )

    def replicate_to_tiles(
        df: DataFrame, partition_col: str, replica_col: str, num_replicas: int
    ) -> DataFrame:
        return df.withColumnRenamed("part", partition_col).withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    tiles = (
        replicate_to_tiles(queries, "block", "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            replicate_to_tiles(candidates, "shard", "block", num_blocks).groupBy(
                "block", "shard"
            )
        )
    )
    partial_top_k_df = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k, exclude_self),
        f"query_id long, node int, best array<struct<score: {numeric_type}, inverted_id: long>>",
    )
    merge_expr = F.slice(
        F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k
    ).alias("best")
    num_nodes = num_shards
    while num_nodes > fan_in:
        partial_top_k_df = partial_top_k_df.groupBy(
            "query_id", F.floor(F.col("node") / fan_in).alias("node")
        ).agg(merge_expr)
        num_nodes = math.ceil(num_nodes / fan_in)
    ranked_df = (
        partial_top_k_df.groupBy("query_id")
        .agg(merge_expr)
        .select("query_id", F.posexplode("best").alias("position", "hit"))
    )
    return ranked_df.select(
        "query_id",
        (F.col("position") + 1).alias("rank"),
        F.bitwise_not("hit.inverted_id").alias("vec_id"),
        "hit.score",
    )
