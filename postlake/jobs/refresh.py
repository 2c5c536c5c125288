"""Nightly job that aggregates the whole lake into five statistics tables in the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.numbers import checked_int
from postlake.functions.times import utc_day, utc_midnight
from postlake.operators.relational import union_all
from postlake.operators.totals import (
    TOTAL_COLUMNS,
    compute_lake_totals,
    filter_totals_by_grain,
)
from postlake.scratch import materialized
from postlake.session import run_concurrently
from postlake.sources.batches import BatchStore
from postlake.sources.journal import Journal
from postlake.sources.lake import read_lake
from postlake.sources.versioned import MAIN_BRANCH, VersionedTable, VersionError
from postlake.sources.warehouse import TableSpec, Warehouse

logger = logging.getLogger(__name__)

# The five statistics tables. Existing dashboards depend on these names and column types.
AUTHOR_COUNTS = TableSpec(
    "most_write_user_withpartitions",
    {"user_name": "string", "count": "int"},
    ("user_name",),
)
DAY_COUNTS = TableSpec(
    "daily_message_withpartitions",
    {"date": "date", "count": "int"},
    ("date",),
    ("date",),
)
AUTHOR_DAY_COUNTS = TableSpec(
    "most_subscriber_per_day_withpartitions",
    {"date": "timestamp", "user_name": "string", "count": "int"},
    ("date", "user_name"),
    ("date",),
)
TOPIC_COUNTS = TableSpec("topic_count", {"topic": "string", "count": "int"}, ("topic",))
TOPIC_SCORES = TableSpec(
    "avg_score_per_topic", {"topic": "string", "avg_score": "double"}, ("topic",)
)
STATISTICS_TABLES = (
    AUTHOR_COUNTS,
    DAY_COUNTS,
    AUTHOR_DAY_COUNTS,
    TOPIC_COUNTS,
    TOPIC_SCORES,
)

_AUTHOR_ROLLUP_SQL = """
SELECT user_name, coalesce(try_cast(sum(count) AS INT), raise_error('count overflows int')) AS count
FROM {days} WHERE user_name IS NOT NULL GROUP BY user_name
"""


def _compute_sorted_totals(lake_df: DataFrame) -> DataFrame:
    """Compute lake totals, sorting partitions by grain so that reads of the stored totals can skip other grains."""
    return compute_lake_totals(lake_df).sortWithinPartitions("grain")


def select_table_rows(table: TableSpec, totals: DataFrame) -> DataFrame:
    """Select the totals for one statistics table and conform them to its schema."""
    df = filter_totals_by_grain(totals, table.keys)
    if table.name == AUTHOR_COUNTS.name:
        df = df.filter(F.col("user_name").isNotNull())
    if table.name == AUTHOR_DAY_COUNTS.name:
        df = df.withColumn("date", utc_midnight("date"))
    measures = {
        "count": checked_int(F.col("rows")),
        "avg_score": F.try_divide("score_sum", "scored_rows"),
    }
    return df.withColumns(measures).select(*table.columns)


def _union_tables(tables: Iterable[tuple[TableSpec, DataFrame]]) -> DataFrame:
    dfs = []
    for table, df in tables:
        if table.name == AUTHOR_COUNTS.name:
            # Empty partition values are read back as null. This table has no null authors, so restore the empty string.
            df = df.fillna({"user_name": ""})
        if table.name == AUTHOR_DAY_COUNTS.name:
            df = df.withColumn("date", utc_day("date"))
        dfs.append(df.withColumn("table_name", F.lit(table.name)))
    return union_all(dfs).select(
        "table_name", "date", "user_name", "topic", "count", "avg_score"
    )


class _RefreshRunner:
    """Resumable runner for a nightly job. Each run stages its totals before writing them to the tables.

    This keeps the five tables consistent even if the lake grows before a restart. ``write_tables`` receives the
    totals, run id, branch and a dedicated directory, and must be idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        write_tables: Callable[[DataFrame, str, str, str], None],
    ):
        self._spark = warehouse.spark
        self._path = f"{warehouse.location}/{name}"
        self._fill = write_tables
        self._journal = Journal(self._spark, f"{self._path}/journal")

    def run(
        self, lake_df: DataFrame, run_id: str | None, branch: str = MAIN_BRANCH
    ) -> None:
        """Resume any unfinished run, then execute the requested run unless it has already completed.

        ``run_id`` defaults to the unfinished run's id if it is on the same branch, and otherwise to today's UTC date.
        """
        if unfinished_run := self._journal.unfinished():
            self._finish(**unfinished_run)
            if unfinished_run["branch"] == branch and run_id in (
                None,
                unfinished_run["run_id"],
            ):
                return
        run_id = run_id or datetime.now(timezone.utc).date().isoformat()
        name = f"run-{quote(run_id, safe='')}+{quote(branch, safe='')}"
        if self._journal.is_finished(name):
            logger.warning(
                "run %s has already appended its statistics, and appends nothing again",
                run_id,
            )
            return
        self._totals(name).write(_compute_sorted_totals(lake_df), 0)
        self._journal.add(name=name, run_id=run_id, branch=branch)
        self._finish(name, run_id, branch)

    def _totals(self, name: str) -> BatchStore:
        return BatchStore(self._spark, f"{self._path}/{name}/totals", TOTAL_COLUMNS)

    def _finish(self, name: str, run_id: str, branch: str) -> None:
        self._fill(
            self._totals(name).read(), run_id, branch, f"{self._path}/{name}/appends"
        )
        self._journal.mark_finished(name)


class StatisticsTables:
    """Manages the five statistics tables in a warehouse, creating any that do not exist.

    ``partition_authors`` partitions the author table by author, which is only suitable when author cardinality is low.
    ``authors_as_view`` instead defines it as a view over the daily author counts, so it never needs to be written.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        partition_authors: bool = False,
        authors_as_view: bool = False,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        author_table = (
            replace(AUTHOR_COUNTS, partition_by=("user_name",))
            if partition_authors
            else AUTHOR_COUNTS
        )
        self.tables = tuple(
            author_table if table is AUTHOR_COUNTS else table
            for table in STATISTICS_TABLES
        )
        self._written = [
            table
            for table in self.tables
            if not (authors_as_view and table is author_table)
        ]
        for table in self._written:
            warehouse.create(table)
        if authors_as_view:
            warehouse.create_view(
                author_table,
                _AUTHOR_ROLLUP_SQL.format(days=warehouse.name_of(AUTHOR_DAY_COUNTS)),
            )

    def append(self, lake_df: DataFrame, run_id: str | None = None) -> None:
        """Append statistics for the whole lake, once per ``run_id``."""

        def write_tables(
            totals: DataFrame, _run_id: str, _branch: str, journal_path: str
        ) -> None:
            self._for_each_table(
                lambda table: self._warehouse.append_once(
                    table, select_table_rows(table, totals), journal_path
                )
            )

        _RefreshRunner(self._warehouse, "refresh_runs", write_tables).run(
            lake_df, run_id
        )

    def replace(self, totals: DataFrame, keep_other_days: bool = False) -> None:
        """Overwrite the tables with ``totals``. ``keep_other_days`` preserves date partitions not in ``totals``."""

        def overwrite_table(table: TableSpec) -> None:
            if keep_other_days and "date" in table.partition_by:
                self._warehouse.replace_partitions(
                    table, select_table_rows(table, totals)
                )
            else:
                self._warehouse.replace(table, select_table_rows(table, totals))

        self._for_each_table(overwrite_table)

    def read(self) -> DataFrame:
        """Return the union of all five tables with a ``table_name`` column. Missing columns are filled with null."""
        return _union_tables(
            (table, self._warehouse.read(table)) for table in self.tables
        )

    def _for_each_table(self, write_table: Callable[[TableSpec], None]) -> None:
        run_concurrently(
            self._spark, [partial(write_table, table) for table in self._written]
        )


def refresh_statistics(
    warehouse: Warehouse,
    lake_paths: Sequence[str],
    run_id: str | None = None,
    partition_authors: bool = False,
) -> StatisticsTables:
    """Append full-history totals to the five tables. Restarting a run does not append duplicates.

    Without a ``run_id``, resume the unfinished run (even one from an earlier day), or else use today's UTC date.
    """
    tables = StatisticsTables(warehouse, partition_authors)
    tables.append(read_lake(warehouse.spark, *lake_paths), run_id)
    return tables


def rebuild_statistics(
    warehouse: Warehouse, lake_paths: Sequence[str], partition_authors: bool = False
) -> StatisticsTables:
    """Recompute and overwrite the five tables, keeping one row per key even after repeated or interrupted runs."""
    tables = StatisticsTables(warehouse, partition_authors)
    with materialized(
        _compute_sorted_totals(read_lake(warehouse.spark, *lake_paths)), "totals"
    ) as totals:
        tables.replace(totals)
    return tables


def refresh_versioned(
    warehouse: Warehouse,
    lake_paths: Sequence[str],
    run_id: str | None = None,
    branch: str = MAIN_BRANCH,
) -> None:
    """Append statistics to a branch of the five versioned tables, creating one snapshot per table.

    On main, each snapshot is tagged with the run id to preserve the report. The log records each snapshot's run id,
    so a restart skips tables that were already written. Nothing is written unless all five tables have the branch.
    """
    tables = [(table, VersionedTable(warehouse, table)) for table in STATISTICS_TABLES]
    for table, versioned_table in tables:
        if branch != MAIN_BRANCH and versioned_table.kind_of(branch) != "branch":
            raise VersionError(f"{table.name} has no branch {branch!r}")
    runner = _RefreshRunner(
        warehouse, "versioned_runs", partial(_append_to_versioned_tables, tables)
    )
    runner.run(read_lake(warehouse.spark, *lake_paths), run_id, branch)


def _append_to_versioned_tables(
    tables: list[tuple[TableSpec, VersionedTable]],
    totals: DataFrame,
    run_id: str,
    branch: str,
    _journal_path: str,
) -> None:
    def append(table: TableSpec, versioned_table: VersionedTable) -> None:
        run_log_df = versioned_table.log().filter(
            (F.col("run_id") == run_id) & (F.col("ref_name") == branch)
        )
        # By the time an interrupted run resumes, its branch may have been dropped or its id used as a ref name.
        if run_log_df.isEmpty() and (
            branch == MAIN_BRANCH or versioned_table.kind_of(branch) == "branch"
        ):
            tag = (
                run_id
                if branch == MAIN_BRANCH and versioned_table.kind_of(run_id) is None
                else None
            )
            versioned_table.append(
                select_table_rows(table, totals), branch, tag, run_id
            )

    run_concurrently(totals.sparkSession, [partial(append, *pair) for pair in tables])


def create_statistics_branch(warehouse: Warehouse, branch: str) -> None:
    """Create a branch from the head of main in each of the five versioned tables, unless it already exists."""

    def create_if_missing(table: TableSpec) -> None:
        versioned_table = VersionedTable(warehouse, table)
        if versioned_table.kind_of(branch) != "branch":
            versioned_table.create_branch(branch)

    run_concurrently(
        warehouse.spark,
        [partial(create_if_missing, table) for table in STATISTICS_TABLES],
    )


def read_versioned(warehouse: Warehouse, name: str = MAIN_BRANCH) -> DataFrame:
    """Read the five versioned tables at a branch or tag, with the same schema as :meth:`StatisticsTables.read`."""
    return _union_tables(
        (table, VersionedTable(warehouse, table).read(name))
        for table in STATISTICS_TABLES
    )
