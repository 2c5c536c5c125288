"""Helpers for running vectorised code in Spark tasks on bounded-size chunks of text."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.arrays import find_run_offsets

# Intermediate arrays are about 20x the size of the input text. At this chunk size they fit in the CPU caches.
_CHUNK_BYTES = 2**19


def _iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``chunk_bytes`` of text each. A single text is never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(cumulative_bytes // chunk_bytes).tolist()
        )
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that processes a text column, and any additional columns, in chunks."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunk_slices = list(_iter_chunk_slices(columns[0], _CHUNK_BYTES)) or [
            slice(0, 0)
        ]
        return pa.concat_arrays(
            [
                func(*(column[chunk_slice] for column in columns))
                for chunk_slice in chunk_slices
            ]
        )

    udf = F.arrow_udf(apply_in_chunks, return_type)
    return lambda text, *other_cols: udf(text.cast("string"), *other_cols)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` and return the resulting rows. ``df`` must have a ``text`` column."""
    return df.mapInArrow(
        lambda batches: map(func, split_batches(batches, chunk_bytes)), schema
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in _iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]
            # Otherwise Arrow retains the chunk's memory for the worker's lifetime, on top of the executor heap.
            pa.default_memory_pool().release_unused()


class _PickleWithClass:
    """Serialises an object together with its class using cloudpickle, and unpickles as the wrapped object."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker deserialises it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleWithClass(model))
