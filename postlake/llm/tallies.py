"""Aggregate billions of hashed keys across a corpus and return the results to the documents containing them.

A row-based approach would need an aggregation and a join back to a table many times the size of the corpus. Instead,
documents are hash-partitioned into *shards*. Each shard pre-aggregates by key and sends one packed request block to
each key *bucket*. A bucket aggregates its blocks and responds in request order, so positions and document ids do not
need to be shuffled with the keys.

A bucket receives each key at most once per shard, regardless of how many documents contain it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import (
    flatten_bytes,
    to_binary_array,
    reduce_lists,
    find_run_offsets,
)
from postlake.llm.steps import select_doc_columns

REQUEST_SCHEMA = "bucket int, shard int, keys binary, values binary"
_RESPONSE_SCHEMA = "bucket int, shard int, values binary"

_ROW_BYTES = 32
_MIN_SHARD_BYTES = 4 * 2**20


class DocumentShards:
    """Documents hash-partitioned by id into similarly sized shards. All uses in a query reuse one shuffle of the text.

    The default shard size is 4 MiB of text. Above half a terabyte it grows with the square root of the corpus size,
    reaching 57 MB at 100 TB, so the data for a hot key requested by every shard never exceeds the size of one shard.
    """

    def __init__(
        self,
        docs: DataFrame,
        shard_bytes: int | None = None,
        carried: Sequence[str] = (),
    ):
        docs = select_doc_columns(docs, *carried)
        total_bytes = (
            docs.agg(
                F.sum(
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                    + _ROW_BYTES
                )
            ).first()[0]
            or 0
        )
        shard_bytes = shard_bytes or max(
            _MIN_SHARD_BYTES, math.isqrt(_ROW_BYTES * total_bytes)
        )
        self.count = max(
            math.ceil(total_bytes / shard_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        partition_hash = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
        self._docs = docs.withColumn(
            "shard", F.pmod(partition_hash, F.lit(self.count)).cast("int")
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each shard's documents, cogrouped with that shard's ``responses`` if provided."""
        shards = self._docs.groupBy("shard")
        if responses is None:
            return shards.applyInArrow(lambda docs: func(docs), schema)
        return shards.cogroup(responses.groupBy("shard")).applyInArrow(
            lambda docs, shard_responses: func(docs, shard_responses), schema
        )


@dataclass(frozen=True)
class KeyedAggregator:
    """Aggregates values by key across all shards using ``combine``, capping results at the ``value_type`` maximum.

    The upper half of a key's 64-bit *routing hash* selects its bucket. Keys only need to be unique within a bucket.
    """

    buckets: int
    key_type: type
    value_type: type
    combine: np.ufunc

    def _by_bucket(self, routing_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket_ids = (((routing_hashes >> 32) * self.buckets) >> 32).astype(np.int32)
        order = np.argsort(bucket_ids, kind="stable")
        return order, bucket_ids[order]

    def ask(
        self,
        shard: pa.Table,
        routing_hashes: np.ndarray,
        keys: np.ndarray,
        values: np.ndarray,
    ) -> pa.Table:
        """Build the ``REQUEST_SCHEMA`` rows for one shard's distinct keys."""
        order, bucket_ids = self._by_bucket(routing_hashes)
        block_offsets = find_run_offsets(bucket_ids)
        return pa.table(
            {
                "bucket": bucket_ids[block_offsets[:-1]],
                "shard": pa.repeat(shard["shard"][0], len(block_offsets) - 1),
                "keys": to_binary_array(
                    keys[order].astype(self.key_type), block_offsets
                ),
                "values": to_binary_array(self._in_range(values[order]), block_offsets),
            }
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        return requests.groupBy("bucket").applyInArrow(
            lambda blocks: self._answer_bucket(blocks), _RESPONSE_SCHEMA
        )

    def read(self, responses: pa.Table, routing_hashes: np.ndarray) -> np.ndarray:
        """Return the aggregates a shard requested. ``routing_hashes`` must match the request, in the same order."""
        aggregates = np.empty(len(routing_hashes), self.value_type)
        value_bytes, _ = flatten_bytes(responses.sort_by("bucket")["values"])
        aggregates[self._by_bucket(routing_hashes)[0]] = np.frombuffer(
            value_bytes, self.value_type
        )
        return aggregates

    def _in_range(self, values: np.ndarray) -> np.ndarray:
        return np.minimum(values, np.iinfo(self.value_type).max).astype(self.value_type)

    def _answer_bucket(self, blocks: pa.Table) -> pa.Table:
        keys = np.frombuffer(flatten_bytes(blocks["keys"])[0], self.key_type)
        value_bytes, byte_offsets = flatten_bytes(blocks["values"])
        order = np.argsort(keys)
        group_offsets = find_run_offsets(keys[order])
        values = np.frombuffer(value_bytes, self.value_type)[order].astype(np.int64)
        aggregates = np.empty(len(keys), self.value_type)
        aggregates[order] = np.repeat(
            self._in_range(reduce_lists(self.combine, values, group_offsets)),
            np.diff(group_offsets),
        )
        response_values = to_binary_array(
            aggregates, byte_offsets // aggregates.itemsize
        )
        return blocks.select(["bucket", "shard"]).append_column(
            "values", response_values
        )


def create_occurrence_counter(num_buckets: int) -> KeyedAggregator:
    """Create a counter with 32-bit keys that saturates at 65,535. Key collisions can overcount but never undercount."""
    return KeyedAggregator(num_buckets, np.uint32, np.uint16, np.add)
