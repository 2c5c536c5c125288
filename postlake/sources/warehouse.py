"""Create, append to and overwrite catalog tables in one namespace."""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.relational import null_safe_join
from postlake.schemas import ColumnTypes, to_ddl
from postlake.sources import files
from postlake.sources.batches import BatchStore

# Plain file formats. Any other provider is assumed to be a table format with atomic writes.
_FILE_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and partitioning. The ``keys`` uniquely identify rows within a single append."""

    name: str
    columns: ColumnTypes
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A namespace, ``database`` or ``catalog.database``, whose tables are stored under one location."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        provider: str = "parquet",
    ):
        self.spark = spark
        self.namespace = namespace
        self.provider = provider
        self.location = files.qualify_path(spark, location)
        self.atomic_writes = provider not in _FILE_FORMATS

    def name_of(self, table: TableSpec) -> str:
        return _quote_identifier(*self.namespace.split("."), table.name)

    def create(self, table: TableSpec) -> None:
        """Create the namespace and table if they are missing, preserving existing data at the table's location."""
        if self.spark.catalog.tableExists(self.name_of(table)):
            existing_columns = [
                column.lower()
                for column in self.spark.table(self.name_of(table)).columns
            ]
            if sorted(existing_columns) != sorted(
                column.lower() for column in table.columns
            ):
                raise ValueError(
                    f"{self.name_of(table)} exists with other columns: {', '.join(existing_columns)}"
                )
            return
        path = f"{self.location}/{table.name}"
        path_existed = files.exists(self.spark, path)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, table.partition_by))})"
            if table.partition_by
            else ""
        )
        namespace = _quote_identifier(*self.namespace.split("."))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_literal(self.location)}"
        )
        # Pin the time zone so that timestamps in partition paths are formatted the same way in every session.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({to_ddl(table.columns)}) USING {self.provider} "
            f"OPTIONS (timeZone 'UTC') {partition_clause} LOCATION {_quote_literal(path)}"
        )
        if path_existed:
            self.find_files(table)

    def create_view(self, view: TableSpec, query: str) -> None:
        """Create a view over this namespace's tables if it is missing. Raise if a table has the same name."""
        name = self.name_of(view)
        catalog = self.spark.catalog
        if not catalog.tableExists(name):
            self.spark.sql(f"CREATE VIEW {name} AS {query}")
        elif catalog.getTable(name).tableType != "VIEW":
            raise ValueError(
                f"{name} is a plain table, so this job needs another namespace"
            )

    def find_files(self, table: TableSpec) -> None:
        """Refresh catalog metadata to pick up files and partitions written by other applications."""
        if table.partition_by and not self.atomic_writes:
            self.spark.catalog.recoverPartitions(self.name_of(table))
        self.spark.catalog.refreshTable(self.name_of(table))

    def read(self, table: TableSpec) -> DataFrame:
        return self.spark.table(self.name_of(table)).select(*table.columns)

    def append(self, table: TableSpec, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._arranged(table, rows).write.insertInto(self.name_of(table))

    def append_whole(self, table: TableSpec, rows: DataFrame) -> None:
        """Atomically append a small DataFrame to an unpartitioned table by writing a single file."""
        # With the default attempt ID, this write would also commit the completed task of a killed write.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{random.randrange(1, 2**31)}'"
        )
        coalesced_df = rows.select(*table.columns).coalesce(1)
        self.spark.sql(
            f"INSERT INTO {self.name_of(table)} WITH ({attempt_option}) BY NAME TABLE {{rows}}",
            rows=coalesced_df,
        )

    def replace(self, table: TableSpec, rows: DataFrame) -> None:
        """Overwrite the entire table, leaving no stale partitions regardless of the session's overwrite mode."""
        if self.atomic_writes:
            self._arranged(table, rows).writeTo(self.name_of(table)).overwrite(
                F.lit(True)
            )
        else:
            self._overwrite_files(table, rows, "static")

    def replace_partitions(self, table: TableSpec, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        if self.atomic_writes:
            self._arranged(table, rows).writeTo(
                self.name_of(table)
            ).overwritePartitions()
        else:
            self._overwrite_files(table, rows, "dynamic")

    def append_once(self, table: TableSpec, rows: DataFrame, journal_dir: str) -> None:
        """Append rows exactly once, even if interrupted and retried with the same rows and journal directory.

        The journal records the table's state before the append. A retry uses this baseline to detect rows already
        written, so they need no run marker. Nothing else may write to the table until a call has completed.
        """
        baseline_store = BatchStore(
            self.spark, f"{journal_dir}/{table.name}", {"value": "string"}
        )
        empty_marker = f"{journal_dir}/{table.name}.empty"
        done_marker = f"{journal_dir}/{table.name}.done"
        if files.exists(self.spark, done_marker):
            return
        self.spark.catalog.refreshTable(self.name_of(table))
        if files.exists(self.spark, empty_marker) or baseline_store.path_of(0):
            rows = self._still_missing(table, rows, baseline_store.read())
        elif self.read(table).isEmpty():
            files.write_lines(self.spark, empty_marker)
        else:
            baseline_store.write(self._contents(table), 0)
        self.append(table, rows)
        files.write_lines(self.spark, done_marker)

    def _contents(self, table: TableSpec) -> DataFrame:
        """Return a baseline for detecting later appends: the row count if writes are atomic, otherwise the file names."""
        table_df = self.spark.table(self.name_of(table))
        if self.atomic_writes:
            return table_df.agg(F.count("*").cast("string").alias("value")).filter(
                "value <> '0'"
            )
        return table_df.select(F.col("_metadata.file_name").alias("value")).distinct()

    def _still_missing(
        self, table: TableSpec, rows: DataFrame, baseline_df: DataFrame
    ) -> DataFrame:
        if self.atomic_writes:
            return (
                rows
                if self._contents(table).first() == baseline_df.first()
                else rows.limit(0)
            )
        # The table's next write commits the completed tasks of a killed write, so trigger that with an empty append.
        self.append(table, rows.limit(0))
        self.find_files(table)
        table_df = self.spark.table(self.name_of(table)).select(
            *table.keys, F.col("_metadata.file_name").alias("value")
        )
        written_keys_df = table_df.join(baseline_df, "value", "left_anti").select(
            *table.keys
        )
        return null_safe_join(rows, written_keys_df, table.keys, "left_anti")

    def _arranged(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """Match the catalog's column order, since inserts are positional, and repartition to avoid small files."""
        rows = rows.select(*self.spark.table(self.name_of(table)).columns)
        if table.keys and set(table.keys) <= set(table.partition_by):
            # With one row per partition, file creation dominates the cost, and a rebalance would leave it to one task.
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, *table.partition_by
            )
        return rows.hint("rebalance", *table.partition_by)

    def _overwrite_files(self, table: TableSpec, rows: DataFrame, mode: str) -> None:
        statement = f"INSERT OVERWRITE {self.name_of(table)} WITH (partitionOverwriteMode = '{mode}') TABLE {{rows}}"
        self.spark.sql(statement, rows=self._arranged(table, rows))
