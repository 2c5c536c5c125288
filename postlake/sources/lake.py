"""Read external Parquet files as a lake, and maintain a managed lake of compressed Parquet partitioned by load day."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake.functions.times import load_day
from postlake.operators.conform import conform_to_lake_schema
from postlake.operators.erasure import (
    get_deleted_post_keys,
    erase,
    is_erased,
    find_rows_to_erase,
    is_marked_deleted,
)
from postlake.operators.relational import broadcast_if_small, union_all
from postlake.schemas import LAKE_COLUMNS, to_ddl
from postlake.scratch import materialized
from postlake.sources import files
from postlake.sources.partitions import PartitionedDataset

COMPRESSION = "zstd"
ROWS_PER_FILE = 2_000_000

# The first UUID in a file name identifies the write. Spark's default file names put a task number before it.
_WRITE_ID_PATTERN = r"part-(?:\d+-)?([0-9a-f]{8}-[0-9a-f-]{27})"
_ROW_LIMIT_PATTERN = rf"{_WRITE_ID_PATTERN}-max([1-9]\d*)-"

# Spark's partition value for rows with a null load day.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _list_input_files(spark: SparkSession, path: str) -> list[str]:
    return spark.read.schema(to_ddl(LAKE_COLUMNS)).parquet(path).inputFiles()


def _read_by_schema(
    spark: SparkSession, path: str, uris: Sequence[str]
) -> list[DataFrame]:
    """Read the given files under ``path`` with one scan per distinct file schema, conformed to the lake schema."""
    paths = [files.uri_to_path(uri) for uri in uris]
    files_by_schema = defaultdict(list)
    with ThreadPoolExecutor(files.MAX_CONCURRENT_REQUESTS) as pool:
        for file, schema in zip(
            paths, pool.map(partial(files.parquet_schema, spark), paths)
        ):
            files_by_schema[schema].append(files.escape_glob(file))
    options = {"basePath": path} if files.is_dir(spark, path) else {}
    return [
        conform_to_lake_schema(spark.read.options(**options).parquet(*group))
        for group in files_by_schema.values()
    ]


def _read_path(spark: SparkSession, path: str) -> DataFrame:
    if (managed_lake := Lake(spark, path)).exists():
        return managed_lake.read().drop("load_day")
    try:
        return conform_to_lake_schema(
            spark.read.option("mergeSchema", "true").parquet(path)
        )
    except (AnalysisException, Py4JJavaError) as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            # The path has no data files yet.
            return spark.read.schema(to_ddl(LAKE_COLUMNS)).parquet(path)
        if "CANNOT_MERGE" not in str(exc) and "COLUMN_ALREADY_EXISTS" not in str(exc):
            raise
    return union_all(_read_by_schema(spark, path, _list_input_files(spark, path)))


def read_lake(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files, directories or globs into one DataFrame, conforming each file's types to the lake schema.

    External files need a footer scan first to infer their types. A managed :class:`Lake` skips this step.
    """
    return union_all(_read_path(spark, path) for path in paths)


def _build_write_options(max_rows_per_file: int) -> dict[str, object]:
    """Build options for one write. File names include the row limit and a write ID shared across its Spark jobs."""
    prefix = f"part-{uuid.uuid4()}-max{max_rows_per_file}"
    return {
        "compression": COMPRESSION,
        "maxRecordsPerFile": max_rows_per_file,
        "mapreduce.output.basename": prefix,
    }


def _day_partition_value() -> Column:
    return F.coalesce(F.col("load_day").cast("string"), F.lit(_NULL_DAY_PARTITION))


def _collect_day_partitions(rows: DataFrame) -> set[str]:
    return {day for (day,) in rows.select(_day_partition_value()).distinct().collect()}


class Lake:
    """A single-writer managed lake that supports streaming ingestion, backfills, compaction and erasure.

    If an operation is interrupted, the next one completes the pending change first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        self._folder = PartitionedDataset(
            spark, path, {**LAKE_COLUMNS, "load_day": "date"}
        )

    def exists(self) -> bool:
        return self._folder.exists()

    def prepare(self) -> None:
        """Create the lake if it is missing, and complete any interrupted change."""
        self._folder.prepare()

    def read(
        self, start_day: date | None = None, end_day: date | None = None
    ) -> DataFrame:
        """Read rows with their ``load_day``, scanning only partitions from ``start_day`` to ``end_day`` inclusive."""
        df = self._folder.read()
        if start_day:
            df = df.filter(F.col("load_day") >= start_day)
        if end_day:
            df = df.filter(F.col("load_day") <= end_day)
        return df

    def add(
        self,
        rows: DataFrame,
        name: str,
        sources: Sequence[str] = (),
        max_rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Append rows idempotently per ``name``. Rebalancing gives small partitions one file and splits large ones."""
        rebalanced = rows.withColumn("load_day", load_day()).hint(
            "rebalance", "load_day"
        )
        self._folder.add(
            name,
            lambda _: rebalanced,
            sources,
            **_build_write_options(max_rows_per_file),
        )

    def add_files(
        self, paths: Sequence[str], max_rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Append the files under ``paths`` that have not been ingested yet. Files are tracked by path."""
        lake_prefix = f"{files.qualify_path(self._spark, self.path)}/"
        for path in paths:
            source_prefix = f"{files.qualify_path(self._spark, path)}/"
            if lake_prefix.startswith(source_prefix) or source_prefix.startswith(
                lake_prefix
            ):
                raise ValueError(
                    f"the lake {self.path} must lie apart from its source {path}"
                )
        self.prepare()
        dfs, seen_files = [], set()
        for path in paths:
            new_files = (
                set(self._folder.unrecorded(_list_input_files(self._spark, path)))
                - seen_files
            )
            dfs += _read_by_schema(self._spark, path, sorted(new_files))
            seen_files |= new_files
        if dfs:
            self.add(
                union_all(dfs),
                f"files-{uuid.uuid4().hex}",
                sorted(seen_files),
                max_rows_per_file,
            )

    def replace_days(
        self, rows: DataFrame, max_rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Overwrite the load day partitions present in ``rows``, leaving other partitions untouched."""
        self._folder.replace(
            rows.withColumn("load_day", load_day()),
            **_build_write_options(max_rows_per_file),
        )

    def compact(self, max_rows_per_file: int = ROWS_PER_FILE) -> None:
        """Rewrite partitions that have files from multiple writes or an oversized file. The data is unchanged.

        Files are capped at ``max_rows_per_file`` rows and roughly ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
        """
        self.prepare()
        lake_df = self.read()
        if rows := self._whole_days(
            lake_df, self._untidy_days(lake_df, max_rows_per_file)
        ):
            self.replace_days(rows, max_rows_per_file)

    def erase_deleted_posts(self) -> None:
        """Erase the author and content from all observations of deleted posts, rewriting only affected partitions.

        A deletion marker that still has its title must itself be erased. The scan for markers therefore already finds
        some partitions to rewrite, and only the remaining ones are searched for other observations.
        """
        self.prepare()
        lake_df, metrics = self.read(), Observation()
        unerased_days = F.collect_set(
            F.when(~is_erased(), _day_partition_value())
        ).alias("days")
        deletion_markers = lake_df.filter(is_marked_deleted()).observe(
            metrics, unerased_days
        )
        with materialized(
            get_deleted_post_keys(deletion_markers), "deletions"
        ) as deletions:
            # Spark prunes empty stages from the plan, which makes their observed metrics unavailable.
            if deletions.isEmpty():
                return
            deleted_keys = broadcast_if_small(deletions)
            days = set(metrics.get["days"])
            candidates = lake_df.filter(
                ~_day_partition_value().isin(days) & ~is_marked_deleted()
            )
            if rows := self._whole_days(
                lake_df,
                days
                | _collect_day_partitions(find_rows_to_erase(candidates, deleted_keys)),
            ):
                self.replace_days(erase(rows, deleted_keys))

    def _untidy_days(self, lake_df: DataFrame, max_rows_per_file: int) -> set[str]:
        """Find partitions to compact from their file names, counting rows only where a file may be oversized."""
        write_ids_by_day = defaultdict(set)
        days_to_check = set()
        for uri in lake_df.inputFiles():
            day_dir, name = files.uri_to_path(uri).split("/")[-2:]
            day, id_match, limit_match = (
                day_dir.removeprefix("load_day="),
                re.match(_WRITE_ID_PATTERN, name),
                re.match(_ROW_LIMIT_PATTERN, name),
            )
            write_ids_by_day[day].add(id_match[1] if id_match else None)
            if not limit_match or int(limit_match[2]) > max_rows_per_file:
                days_to_check.add(day)
        days_to_compact = {day for day, ids in write_ids_by_day.items() if len(ids) > 1}
        if rows := self._whole_days(lake_df, days_to_check - days_to_compact):
            row_counts = rows.groupBy("load_day", "_metadata.file_name").count()
            days_to_compact |= _collect_day_partitions(
                row_counts.filter(F.col("count") > max_rows_per_file)
            )
        return days_to_compact

    @staticmethod
    def _whole_days(lake_df: DataFrame, days: set[str]) -> DataFrame | None:
        """Return all rows in the given load day partitions, or None if ``days`` is empty."""
        return lake_df.filter(_day_partition_value().isin(days)) if days else None


def compact_lake(
    spark: SparkSession,
    sources: list[str],
    target: str,
    max_rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact small source files into a few files per load day in the target lake, preserving its existing rows.

    Reruns are idempotent, and late-arriving files are merged into their partitions. Source files must be immutable;
    a :class:`Lake` rewrites its files, so compact it in place instead.
    """
    lake = Lake(spark, target)
    lake.add_files(sources, max_rows_per_file)
    lake.compact(max_rows_per_file)
