"""Checkpointing, shuffle cleanup and column helpers for long multi-step jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.scratch import materialized

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files as soon as a query ends instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


class CheckpointStore(ExitStack):
    """Keeps intermediate results in shared storage until the context exits, so they survive executor loss."""

    def store(self, df: DataFrame, label: str) -> DataFrame:
        with shuffles_released(df.sparkSession):
            return self.enter_context(materialized(df, label))


def select_doc_columns(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``passthrough_cols`` to avoid name collisions with a job's own columns."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), *passthrough_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
