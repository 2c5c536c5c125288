"""Tables written in numbered batches, each committed atomically and idempotently.

Tables are plain Parquet directories with a single writer. Files are never overwritten, so a restarted job sees
exactly the same state as its interrupted batch did.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.operators.relational import null_safe_join, create_local_df
from postlake.schemas import ColumnTypes, to_ddl
from postlake.scratch import materialized
from postlake.sources import files
from postlake.sources.journal import Journal

# Days are bucketed modulo this value (about 11 years), which bounds the partition count for any input.
_MAX_DAY_PARTITIONS = 4096


class BatchStore:
    """Stores each write attempt in its own subdirectory. The one with a ``_SUCCESS`` marker is the committed batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._path = path
        self._columns = columns
        self._format = file_format

    def paths(self, prefix: str = "batch-") -> dict[int, str]:
        """Return the directory of each committed batch, ordered by batch ID."""
        attempts = sorted(
            (int(name.split("-")[1]), name)
            for name in files.list_dir(self._spark, self._path, prefix)
        )
        attempt_dirs = (
            (batch_id, f"{self._path}/{name}") for batch_id, name in attempts
        )
        return {
            batch_id: path
            for batch_id, path in attempt_dirs
            if files.exists(self._spark, f"{path}/_SUCCESS")
        }

    def path_of(self, batch_id: int) -> str | None:
        """Return a batch's directory, or None if the batch is not committed."""
        return self.paths(f"batch-{batch_id:010d}-").get(batch_id)

    def write(self, rows: DataFrame, batch_id: int) -> str | None:
        """Write a batch and return its directory, or return None if it is already committed."""
        if self.path_of(batch_id):
            return None
        path = f"{self._path}/batch-{batch_id:010d}-{uuid.uuid4().hex}"
        writer = rows.select(*self._columns).write.format(self._format)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    def read(self, paths: Iterable[str] | None = None) -> DataFrame:
        """Read the given batch directories, or all committed batches by default."""
        input_paths = list(self.paths().values() if paths is None else paths)
        if not input_paths:
            return create_local_df(self._spark, self._columns)
        return (
            self._spark.read.format(self._format)
            .schema(to_ddl(self._columns))
            .load(input_paths)
        )


class _CompactionGeneration(NamedTuple):
    """A keyed table's state between compactions: the base day partitions and the delta batches written since."""

    first_batch: int
    days: dict[int, str]
    changes: BatchStore

    def changes_before(self, batch_id: float) -> list[str]:
        return [
            path
            for delta_id, path in self.changes.paths().items()
            if delta_id < batch_id
        ]


class KeyedTable:
    """A merge-on-read table with one current row per null-safe key. Batches write only changed rows; last write wins.

    Base data is partitioned by ``day``, a date derived from the keys, so a lookup scans only matching partitions and
    recent deltas. Every ``fold_every`` batches, the deltas are compacted into the affected partitions; others are
    neither read nor written. Superseded files are retained for active readers until the next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        keys: Sequence[str],
        day: Column,
        fold_every: int = 24,
    ):
        self._spark, self._path = spark, path
        self._stored = {
            **columns,
            "_day": "int",
            "_batch": "bigint",
            "_removed": "boolean",
        }
        self._columns = list(columns)
        self._keys = list(keys)
        self._fold_every = fold_every
        self._day = F.pmod(
            F.coalesce(F.unix_date(day), F.lit(0)), F.lit(_MAX_DAY_PARTITIONS)
        )
        self._folds = Journal(spark, f"{path}/folds")
        self._own_folders: set[str] = set()

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch."""
        generation = self._period()
        return max(generation.changes.paths(), default=generation.first_batch - 1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed. Batches are written in order, so any later commit implies it is."""
        return batch_id < self.next_batch()

    def read(self) -> DataFrame:
        generation = self._period()
        return self._current_rows(
            generation,
            list(generation.days.values()),
            generation.changes_before(math.inf),
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        delta_store = self._period(batch_id).changes
        return self._visible(delta_store.read([delta_store.path_of(batch_id)]))

    def lookup(
        self,
        keys_df: DataFrame,
        before: float = math.inf,
        keys: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the current rows matching ``keys_df``, optionally as they were prior to batch ``before``.

        ``keys`` restricts the join to a subset of the key columns, which must be enough to derive the day partition.
        """
        generation = self._period(before)
        keys = keys or self._keys
        paths = generation.changes_before(before)
        if not paths and not generation.days:
            return self._visible(generation.changes.read([]))
        days = [day for (day,) in keys_df.select(self._day).distinct().collect()]
        stored = generation.changes.read(
            paths + [generation.days[day] for day in days if day in generation.days]
        )
        matched = null_safe_join(
            stored.filter(F.col("_day").isin(days)),
            keys_df.select(*keys).distinct(),
            keys,
            "left_semi",
        )
        return self._visible(
            self._latest_writes(matched)
            if len(paths) + bool(generation.days) > 1
            else matched
        )

    def load(self, rows: DataFrame) -> None:
        """Bulk load batch 0 directly into the day partitions. Does nothing if any batch is already committed."""
        if not self.has(0):
            self._write_days(rows, 1, kept={})

    def upsert(
        self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``rows``. Idempotent per batch ID."""
        if self.has(batch_id):
            return
        if len((generation := self._period()).changes.paths()) >= self._fold_every:
            self._fold(generation, batch_id)
        self._own_folders.add(
            self._period().changes.write(
                self._stored_form(rows, batch_id, removed), batch_id
            )
        )

    def merge(
        self,
        rows: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``merge_fn(rows, existing rows with matching keys)``. Idempotent per batch ID."""
        if self.has(batch_id):
            return
        # The lookup re-evaluates the input, so materialize it first unless the table has no batches yet.
        with (
            materialized(rows, "batch") if self.has(0) else nullcontext(rows)
        ) as incoming:
            self.upsert(merge_fn(incoming, self.lookup(incoming, batch_id)), batch_id)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the non-key columns to each key's running totals. Idempotent per batch ID."""
        sums = [
            F.sum(name).alias(name) for name in self._columns if name not in self._keys
        ]
        self.merge(
            rows,
            batch_id,
            lambda new, stored: new.unionByName(stored).groupBy(*self._keys).agg(*sums),
        )

    def expired_paths(self) -> list[str]:
        """List superseded directories from earlier runs for a retention job to delete. A run deletes only its own."""
        generations = [
            self._period_after(compaction_id)
            for compaction_id in range(self._folds.count() + 1)
        ]
        old_paths = set().union(*map(self._folders, generations[:-2]))
        retained_paths = set().union(*map(self._folders, generations[-2:]))
        return sorted(
            path
            for path in old_paths - retained_paths
            if files.exists(self._spark, path)
        )

    def _period_after(self, compaction_id: int) -> _CompactionGeneration:
        entry = (
            self._folds.entry(compaction_id)
            if compaction_id
            else {"first_batch": 0, "days": {}}
        )
        day_paths = {
            int(day): f"{self._path}/{relative_path}"
            for day, relative_path in entry["days"].items()
        }
        delta_store = BatchStore(
            self._spark, f"{self._path}/changes/{compaction_id}", self._stored
        )
        return _CompactionGeneration(entry["first_batch"], day_paths, delta_store)

    def _period(self, batch_id: float = math.inf) -> _CompactionGeneration:
        """Return the compaction generation containing a batch, or the latest generation by default."""
        generations = map(self._period_after, range(self._folds.count(), -1, -1))
        return next(
            generation
            for generation in generations
            if generation.first_batch <= batch_id
        )

    @staticmethod
    def _folders(generation: _CompactionGeneration) -> set[str]:
        return {*generation.days.values(), *generation.changes.paths().values()}

    def _fold(self, generation: _CompactionGeneration, next_batch_id: int) -> None:
        delta_paths = generation.changes_before(next_batch_id)
        changed = {
            day
            for (day,) in generation.changes.read(delta_paths)
            .select("_day")
            .distinct()
            .collect()
        }
        rows = self._current_rows(
            generation,
            [path for day, path in generation.days.items() if day in changed],
            delta_paths,
        )
        expired = self._own_folders - self._folders(generation)
        self._write_days(
            rows,
            next_batch_id,
            kept={
                day: path for day, path in generation.days.items() if day not in changed
            },
        )
        for path in expired:
            file_system, hadoop_path = files.resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
        self._own_folders -= expired

    def _write_days(
        self, rows: DataFrame, next_batch_id: int, kept: dict[int, str]
    ) -> None:
        """Write ``rows`` as day partitions and commit a new generation that also includes the ``kept`` partitions."""
        path = f"{self._path}/days/before-{next_batch_id:010d}-{uuid.uuid4().hex}"
        output_df = self._stored_form(rows, next_batch_id - 1).withColumn(
            "day_number", F.col("_day")
        )
        output_df.hint("rebalance", "day_number").write.partitionBy(
            "day_number"
        ).parquet(path)
        partition_names = files.list_dir(self._spark, path, "day_number=")
        written = {
            int(name.split("=")[1]): f"{path}/{name}" for name in partition_names
        }
        relative_paths = {
            day: day_path.removeprefix(f"{self._path}/")
            for day, day_path in (kept | written).items()
        }
        self._folds.add(first_batch=next_batch_id, days=relative_paths)
        self._own_folders.update(written.values())

    def _stored_form(
        self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> DataFrame:
        rows = rows.select(*self._columns, F.lit(False).alias("_removed"))
        if removed is not None:
            rows = rows.unionByName(
                removed.select(*self._keys, F.lit(True).alias("_removed")), True
            )
        rows = rows.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        return rows.withColumn("_day", self._day).sortWithinPartitions("_day")

    def _visible(self, stored: DataFrame) -> DataFrame:
        return stored.filter("NOT _removed").select(*self._columns)

    def _current_rows(
        self,
        generation: _CompactionGeneration,
        day_paths: list[str],
        delta_paths: list[str],
    ) -> DataFrame:
        """Apply deltas to the much larger base data, which is not shuffled as long as the deltas can be broadcast."""
        base_paths, update_paths = (
            (day_paths, delta_paths)
            if day_paths
            else (delta_paths[:1], delta_paths[1:])
        )
        snapshot = generation.changes.read(base_paths)
        if update_paths:
            updates = generation.changes.read(update_paths)
            unchanged = null_safe_join(
                snapshot, updates.select(*self._keys), self._keys, "left_anti"
            )
            snapshot = unchanged.unionByName(self._latest_writes(updates))
        return self._visible(snapshot)

    def _latest_writes(self, stored: DataFrame) -> DataFrame:
        # A key has at most two rows per live directory, so the window partitions stay small.
        latest_first = Window.partitionBy(*self._keys).orderBy(
            F.desc("_batch"), "_removed"
        )
        return (
            stored.withColumn("_age", F.row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )


class DeduplicatedLog(KeyedTable):
    """An append-only keyed table that keeps the first row per key, so reads need no shuffle."""

    def append_new(self, rows: DataFrame, batch_id: int) -> None:
        """Append rows whose keys are not in any earlier batch. ``rows`` must already be unique by key."""
        self.merge(
            rows,
            batch_id,
            lambda new, stored: null_safe_join(
                new, stored.select(*self._keys), self._keys, "left_anti"
            ),
        )

    def _current_rows(
        self,
        generation: _CompactionGeneration,
        day_paths: list[str],
        delta_paths: list[str],
    ) -> DataFrame:
        return self._visible(generation.changes.read(day_paths + delta_paths))

    def _latest_writes(self, stored: DataFrame) -> DataFrame:
        return stored
