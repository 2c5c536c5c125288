"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there rather than cached on executors, so the output of completed steps survives
executor loss.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postlake.sources import files

logger = logging.getLogger(__name__)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlake-"))
    return sc.getCheckpointDir()


def _generate_unique_path(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    return f"{(parent or _get_scratch_root(spark)).rstrip('/')}/postlake-{label}-{uuid.uuid4().hex}"


def allocate_output_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root for persistent output, and log it so it can be found later."""
    path = _generate_unique_path(spark, label)
    logger.info("writing %s to %s", label, path)
    return path


@contextmanager
def staging_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a staging path under ``parent`` or the scratch root. Delete it on success, else keep it for a restart."""
    path = files.qualify_path(spark, _generate_unique_path(spark, label, parent))
    yield path
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


class _TempDataset:
    """A DataFrame written to a dedicated temporary directory, which is deleted on application exit at the latest."""

    def __init__(self, rows: DataFrame, label: str):
        spark = rows.sparkSession
        path = _generate_unique_path(spark, label)
        rows.write.mode("errorifexists").parquet(path)
        self._file_system, self._own_folder = files.resolve_hadoop_path(spark, path)
        self._file_system.deleteOnExit(self._own_folder)
        self.rows = spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        self._file_system.delete(self._own_folder, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to temporary files and read it back. The files are kept until the application exits.

    Besides truncating the lineage, this gives Spark accurate size statistics for planning downstream joins.
    """
    return _TempDataset(rows, label).rows


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    temp_dataset = _TempDataset(rows, label)
    try:
        yield temp_dataset.rows
    finally:
        temp_dataset.discard()


class IterationCheckpointer:
    """Materializes the state of an iterative job, keeping only the latest checkpoint on disk."""

    def __init__(self, label: str):
        self._label = label
        self._latest: _TempDataset | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state. The DataFrame returned by the previous call can no longer be read."""
        previous, self._latest = self._latest, _TempDataset(rows, self._label)
        if previous:
            previous.discard()
        return self._latest.rows
