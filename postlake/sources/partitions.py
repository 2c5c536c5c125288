"""A partitioned Parquet dataset that streaming and batch jobs can both write to, one writer at a time.

Spark's streaming file sink keeps a manifest that ignores other writers, so it can't share a directory. Here, every
change is fully staged and recorded in a journal before it is applied. The next writer recovers any interrupted change,
and readers only need ``spark.read.parquet``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.relational import create_local_df
from postlake.schemas import ColumnTypes, to_ddl
from postlake.scratch import staging_folder
from postlake.sources import files
from postlake.sources.journal import Journal

logger = logging.getLogger(__name__)

_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


@contextmanager
def _one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily prevent Spark from packing multiple files into one scan task."""
    previous_open_cost = spark.conf.get(_OPEN_COST_KEY, None)
    spark.conf.set(_OPEN_COST_KEY, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        yield
    finally:
        if previous_open_cost is None:
            spark.conf.unset(_OPEN_COST_KEY)
        else:
            spark.conf.set(_OPEN_COST_KEY, previous_open_cost)


class PartitionedDataset:
    """A Parquet dataset with the given ``columns``, partitioned by the last column."""

    def __init__(self, spark: SparkSession, path: str, columns: ColumnTypes):
        self._spark = spark
        self._path = path
        self._columns = columns
        self._partition = list(columns)[-1]
        self._journal = Journal(spark, f"{path}/_journal")

    def exists(self) -> bool:
        """Return whether the directory has been initialized by this class."""
        return files.exists(self._spark, self._journal.path)

    def read(self) -> DataFrame:
        if (pending_change := self._journal.unfinished()) and pending_change[
            "replaces"
        ]:
            raise RuntimeError(
                f"parts of {self._path} are being replaced; if that job has stopped, start it again"
            )
        return self._rows_at(self._path)

    def prepare(self) -> None:
        """Create the directory if it is missing, and recover the latest change if it was interrupted."""
        if not self.exists():
            for name in files.list_dir(self._spark, self._path, ""):
                if name == "_spark_metadata" or not name.startswith(
                    ("_", ".", f"{self._partition}=")
                ):
                    raise ValueError(
                        f"{self._path} has another layout ({name}); copy its rows to a new folder"
                    )
            files.make_dir(self._spark, self._journal.path)
        elif pending_change := self._journal.unfinished():
            self._put_in_place(**pending_change)
            logger.warning(
                "completed an interrupted change; its folder %s is no longer needed",
                pending_change["staged"],
            )

    def add(
        self,
        name: str,
        row_provider: Callable[[int], DataFrame],
        sources: Sequence[str] = (),
        **options: object,
    ) -> None:
        """Append rows idempotently: a ``name`` already committed is skipped, even if its rows were later replaced.

        ``row_provider`` receives the change's strictly increasing sequence number. ``sources`` are recorded in the same
        commit, for :meth:`unrecorded` to check against. ``options`` are passed to the Parquet writer.
        """
        self.prepare()
        if self._journal.is_finished(name):
            return
        with staging_folder(self._spark, "added", self._journal.path) as staged:
            df = row_provider(self._journal.count() + 1).select(*self._columns)
            df.write.options(**options).partitionBy(self._partition).parquet(staged)
            if sources:
                files.write_lines(
                    self._spark,
                    f"{staged}/_sources/part-{uuid.uuid4().hex}.txt",
                    sources,
                )
            self._commit(name=name, staged=staged, replaces=False, options=options)

    def replace(self, rows: DataFrame, **options: object) -> None:
        """Overwrite only the partitions present in ``rows``, which may be read from this dataset.

        The rows are staged as final output files. Spark overwrites each existing partition with a copy of its smallest
        staged file. The remaining files are moved, so a large partition is not written twice.
        """
        self.prepare()
        name = f"replacement-{uuid.uuid4().hex}"
        with staging_folder(self._spark, "replacement", self._journal.path) as staged:
            rebalanced_df = rows.select(*self._columns).hint(
                "rebalance", self._partition
            )
            rebalanced_df.write.options(**options).partitionBy(self._partition).parquet(
                staged
            )
            existing = sorted(
                self._partitions_at(staged) & self._partitions_at(self._path)
            )
            copied = [
                files.find_smallest_part_file(self._spark, f"{staged}/{partition}")
                for partition in existing
            ]
            self._commit(
                name=name, staged=staged, replaces=True, options=options, copied=copied
            )

    def unrecorded(self, sources: Sequence[str]) -> list[str]:
        """Return the ``sources`` not yet recorded by :meth:`add`."""
        if not files.exists(self._spark, f"{self._path}/_sources"):
            return list(sources)
        candidates_df = create_local_df(
            self._spark, {"value": "string"}, ({"value": source} for source in sources)
        )
        recorded_df = self._spark.read.text(
            f"{files.escape_glob(self._path)}/_sources/part-*"
        )
        return [
            row.value
            for row in candidates_df.join(recorded_df, "value", "left_anti").collect()
        ]

    def _rows_at(self, path: str) -> DataFrame:
        return self._spark.read.schema(to_ddl(self._columns)).parquet(path)

    def _partitions_at(self, path: str) -> set[str]:
        return set(files.list_dir(self._spark, path, f"{self._partition}="))

    def _commit(self, **change: object) -> None:
        self._journal.add(**change)
        self._put_in_place(**change)

    def _put_in_place(
        self,
        name: str,
        staged: str,
        replaces: bool,
        options: dict,
        copied: list[str] | None = None,
    ) -> None:
        """Apply a staged change idempotently. A replacement without a file list is copied in full."""
        if copied is None:
            copied = [staged] if replaces else []
        # Journal the overwrite as a separate step, since repeating it would delete the files moved in afterwards.
        if copied and not self._journal.is_finished(step := f"{name}-overwrite"):
            self._overwrite(staged, copied, options)
            self._journal.mark_finished(step)
        files.move_parts(self._spark, staged, self._path, leave=set(copied))
        self._journal.mark_finished(name)

    def _overwrite(self, staged: str, paths: Sequence[str], options: dict) -> None:
        """Overwrite partitions with staged files. They are already sized, so use one task per file and no shuffle."""
        reader = self._spark.read.schema(to_ddl(self._columns)).option(
            "basePath", staged
        )
        with _one_file_per_task(self._spark):
            writer = reader.parquet(*map(files.escape_glob, paths)).write.partitionBy(
                self._partition
            )
            writer.mode("overwrite").options(
                partitionOverwriteMode="dynamic", **options
            ).parquet(self._path)
