"""Branches, tags and time travel for an ordinary partitioned table.

Each append is written to its own partition, a *segment*, and then committed to a statement log. Uncommitted rows are
invisible to readers, and branches and tags are zero-copy. Only one writer at a time is supported.

Main and each branch append to their own snapshot chain (``line``), and a branch forks from a *base* snapshot of main.
The log therefore stores a version's lineage as two ranges: its own chain up to its head, and main's up to its base.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators.relational import create_local_df
from postlake.sources.warehouse import TableSpec, Warehouse

MAIN_BRANCH = "main"

# Returns the rows to append for the given snapshot IDs, with a ``snapshot_id`` column.
RowProvider = Callable[[list[int]], DataFrame]

_CREATE_VERBS = ("create_branch", "create_tag")
_LOCATION_COLUMNS = {"line": "string", "snapshot_id": "bigint", "segment": "string"}
_LOG_COLUMNS = {
    "statement_id": "bigint",
    "issued_at": "timestamp",
    "verb": "string",
    "ref_name": "string",
    "run_id": "string",
    "refusal": "string",
    "kind": "string",
    "head_id": "bigint",
    "line": "string",
    "base_id": "bigint",
    "visible_rows": "bigint",
    "parent_id": "bigint",
    "segment": "string",
    "added_records": "bigint",
}


class VersionError(LookupError):
    """Raised when a statement is rejected or a version doesn't exist."""


@dataclass
class Statement:
    """An ``append``, ``create_branch``, ``create_tag`` or ``drop_branch``. An append's ID becomes its snapshot ID."""

    statement_id: int
    issued_at: datetime
    verb: str
    ref_name: str | None
    run_id: str | None = None


@dataclass
class StatementOutcome(Statement):
    """A logged statement with its rejection reason (if any), the resulting ref state, and append metadata."""

    refusal: str | None = None
    kind: str | None = None
    head_id: int | None = None
    line: str | None = None
    base_id: int | None = None
    visible_rows: int | None = None
    parent_id: int | None = None
    segment: str | None = None
    added_records: int | None = None


class _Ref(NamedTuple):
    kind: str
    head_id: int | None
    line: str = MAIN_BRANCH
    base_id: int | None = None


def build_statements(
    steps: Iterable[tuple[str, str]], first_id: int, run_id: str | None = None
) -> list[Statement]:
    """Build statements from ``(verb, ref_name)`` pairs, with consecutive IDs and the current timestamp."""
    now = datetime.now(timezone.utc)
    return [
        Statement(statement_id, now, verb, name, run_id)
        for statement_id, (verb, name) in enumerate(steps, first_id)
    ]


def _get_rejection_reason(statement: Statement, ref: _Ref | None) -> str | None:
    if statement.verb not in ("append", "drop_branch", *_CREATE_VERBS):
        return f"unknown verb {statement.verb!r}"
    if statement.ref_name is None:
        return "no name given"
    if statement.verb in _CREATE_VERBS:
        return f"{statement.ref_name!r} is already a {ref.kind}" if ref else None
    if ref is None:
        return f"there is no branch {statement.ref_name!r}"
    if ref.kind == "tag":
        return f"{statement.ref_name!r} is a tag, and tags never change"
    if statement.verb == "drop_branch" and statement.ref_name == MAIN_BRANCH:
        return "main can't be dropped"
    return None


def _apply_statement(statement: Statement, refs: dict[str, _Ref]) -> StatementOutcome:
    """Apply a statement to ``refs`` in place and return its outcome."""
    name = statement.ref_name
    outcome = StatementOutcome(
        **asdict(statement), refusal=_get_rejection_reason(statement, refs.get(name))
    )
    if outcome.refusal is None:
        if statement.verb == "append":
            # Segment names are never reused, even when the same append is retried.
            outcome.parent_id, outcome.segment = refs[name].head_id, uuid.uuid4().hex
            refs[name] = refs[name]._replace(head_id=statement.statement_id)
        elif statement.verb == "drop_branch":
            del refs[name]
        elif statement.verb == "create_tag":
            refs[name] = refs[MAIN_BRANCH]._replace(kind="tag")
        else:
            refs[name] = refs[MAIN_BRANCH]._replace(
                line=f"branch-{statement.statement_id}",
                base_id=refs[MAIN_BRANCH].head_id,
            )
    if name in refs:
        outcome.kind, outcome.head_id, outcome.line, outcome.base_id = refs[name]
    return outcome


class _TableState(NamedTuple):
    """State needed to apply statements: the refs they use, the row count at each head, and the last logged ID."""

    refs: dict[str, _Ref]
    visible_rows: dict[int | None, int]
    last_id: int | None


class VersionedTable:
    """A versioned table, created with an empty ``main`` branch if it doesn't exist.

    ``<name>`` is a view of main for plain SQL. Data is stored in ``<name>_segments`` and the log in ``<name>_log``.
    """

    def __init__(self, warehouse: Warehouse, table: TableSpec):
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._columns = list(table.columns)
        columns = {**table.columns, **_LOCATION_COLUMNS}
        partition_by = (*_LOCATION_COLUMNS, *table.partition_by)
        self._table = TableSpec(
            f"{table.name}_segments", columns, table.keys, partition_by
        )
        self._log = TableSpec(f"{table.name}_log", _LOG_COLUMNS)
        warehouse.create(self._table)
        warehouse.create(self._log)
        warehouse.create_view(
            table,
            f"SELECT {', '.join(f'`{name}`' for name in table.columns)} FROM {warehouse.name_of(self._table)} "
            f"WHERE line = '{MAIN_BRANCH}' AND segment IN (SELECT segment FROM {warehouse.name_of(self._log)})",
        )
        self._commits_seen = len(warehouse.read(self._log).inputFiles())

    def append(
        self,
        df: DataFrame,
        branch: str = MAIN_BRANCH,
        tag: str | None = None,
        run_id: str | None = None,
    ) -> int:
        """Append rows to a branch and return the new snapshot ID.

        ``tag`` tags main in the same commit. ``run_id`` is logged so that a job can find its commit after a restart.
        """
        steps = (
            [("append", branch)]
            if tag is None
            else [("append", branch), ("create_tag", tag)]
        )
        return self._issue(
            steps, lambda ids: df.withColumn("snapshot_id", F.lit(ids[0])), run_id
        )[0].head_id

    def create_branch(self, name: str) -> None:
        """Create a branch at main's head."""
        self._issue([("create_branch", name)])

    def create_tag(self, name: str) -> None:
        """Create an immutable tag at main's head."""
        self._issue([("create_tag", name)])

    def drop_branch(self, name: str) -> None:
        """Drop a branch, freeing its name. Its snapshots can still be read by ID."""
        self._issue([("drop_branch", name)])

    def apply(
        self, statements: Iterable[Statement], row_provider: RowProvider | None = None
    ) -> list[StatementOutcome]:
        """Atomically commit statements with increasing IDs, logging rejections and skipping those already logged.

        ``row_provider`` is called once for all accepted appends, so that a single job writes them all.
        """
        statements = list(statements)
        return self._apply(
            statements,
            self._state(statement.ref_name for statement in statements),
            row_provider,
        )

    def kind_of(self, name: str) -> str | None:
        """Return the ref's type, ``branch`` or ``tag``, or None if it doesn't exist."""
        ref = self._state([name]).refs.get(name)
        return ref and ref.kind

    def read(self, version: str | int = MAIN_BRANCH) -> DataFrame:
        """Read a branch or tag by name, or a snapshot by ID. Partitions outside that version are pruned."""
        if isinstance(version, str):
            resolved = self._state([version]).refs.get(version)
        else:
            resolved = (
                self._appends()
                .filter(F.col("head_id") == version)
                .select("head_id", "line", "base_id")
                .first()
            )
        if resolved is None:
            raise VersionError(f"there is no branch, tag or snapshot {version!r}")
        is_own, is_inherited = (
            (F.col("line") == line) & (F.col("snapshot_id") <= last_id)
            for line, last_id in (
                (resolved.line, resolved.head_id),
                (MAIN_BRANCH, resolved.base_id),
            )
        )
        data_df = self._warehouse.read(self._table).filter(is_own | is_inherited)
        return data_df.join(
            self._warehouse.read(self._log), "segment", "left_semi"
        ).select(*self._columns)

    def read_names(self, kind: str | None = None) -> DataFrame:
        """Read every active ``branch`` or ``tag`` (both by default) in one scan, labeling rows with ``ref_name``."""
        refs_df = self._latest_per_name().filter(
            F.col("kind").isin([kind] if kind else ["branch", "tag"])
        )
        return self._rows_of(refs_df, "ref_name")

    def read_snapshots(self) -> DataFrame:
        """Read the table as of every snapshot in one scan, labeling rows with ``snapshot_id``."""
        return self._rows_of(
            self._appends().withColumn("snapshot_id", F.col("head_id")), "snapshot_id"
        )

    def diff(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return the distinct rows whose counts differ between main and each given ref (all refs by default)."""
        refs = self._state(names or ()).refs
        if unknown_refs := [name for name in names or () if name not in refs]:
            raise VersionError(f"there is no branch or tag {unknown_refs[0]!r}")
        main_cols = {
            field: F.lit(value).cast(_LOG_COLUMNS[field])
            for field, value in refs[MAIN_BRANCH]._asdict().items()
        }
        differs_from_main = F.col("kind").isNotNull() & ~F.col("head_id").eqNullSafe(
            main_cols["head_id"]
        )
        refs_df = self._latest_per_name().filter(differs_from_main)
        if names is not None:
            refs_df = refs_df.filter(F.col("ref_name").isin(list(names)))
        versions_df = refs_df.withColumn("is_own", F.lit(True)).union(
            refs_df.withColumns({**main_cols, "is_own": F.lit(False)})
        )
        counts_df = (
            self._rows_of(versions_df, "ref_name", "is_own")
            .groupBy("ref_name", *self._columns)
            .agg(
                F.count_if("is_own").alias("copies_on_ref"),
                F.count_if(~F.col("is_own")).alias("copies_on_main"),
            )
        )
        return counts_df.filter(F.col("copies_on_ref") != F.col("copies_on_main"))

    def log(self) -> DataFrame:
        """Return all logged statements, including other writers', with the columns of :class:`StatementOutcome`."""
        self._warehouse.find_files(self._log)
        log_df = self._spark.table(self._warehouse.name_of(self._log))
        if (commit_count := len(log_df.inputFiles())) != self._commits_seen:
            self._warehouse.find_files(self._table)
            self._commits_seen = commit_count
        return log_df

    def snapshots(self) -> DataFrame:
        """Return all snapshots, including those of dropped branches, with their parent IDs and record counts."""
        return self._appends().select(
            F.col("head_id").alias("snapshot_id"),
            F.col("issued_at").alias("committed_at"),
            "parent_id",
            F.col("ref_name").alias("branch"),
            F.col("verb").alias("operation"),
            "added_records",
            F.col("visible_rows").alias("total_records"),
        )

    def history(self) -> DataFrame:
        """Return when each snapshot became main's head. Main is append-only, so all are ancestors of its current head."""
        main_df = self.snapshots().filter(F.col("branch") == MAIN_BRANCH)
        made_current_at = F.col("committed_at").alias("made_current_at")
        return main_df.select(
            "snapshot_id",
            made_current_at,
            "parent_id",
            F.lit(True).alias("is_current_ancestor"),
        )

    def _appends(self) -> DataFrame:
        return self.log().filter(F.col("segment").isNotNull())

    def _latest_per_name(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return the latest state of each ref. If ``names`` is given, all other refs are grouped under a null name."""
        group_key = (
            F.col("ref_name")
            if names is None
            else F.when(F.col("ref_name").isin(*names), F.col("ref_name"))
        )
        latest = F.max(F.struct("statement_id", *_Ref._fields, "visible_rows")).alias(
            "latest"
        )
        return (
            self.log()
            .groupBy(group_key.alias("ref_name"))
            .agg(latest)
            .select("ref_name", "latest.*")
        )

    def _state(self, names: Iterable[str]) -> _TableState:
        rows = self._latest_per_name({MAIN_BRANCH, *names}).collect()
        active_rows = [row for row in rows if row.ref_name is not None and row.kind]
        refs = {
            row.ref_name: _Ref(*(row[field] for field in _Ref._fields))
            for row in active_rows
        }
        return _TableState(
            {MAIN_BRANCH: _Ref("branch", None)} | refs,
            {None: 0} | {row.head_id: row.visible_rows for row in active_rows},
            max((row.statement_id for row in rows), default=None),
        )

    def _rows_of(self, versions_df: DataFrame, *label_cols: str) -> DataFrame:
        """Read the versions identified by ``line``, ``head_id`` and ``base_id``, including their label columns."""
        ranges = F.array(
            F.struct("line", F.col("head_id").alias("last_id")),
            F.struct(
                F.lit(MAIN_BRANCH).alias("line"), F.col("base_id").alias("last_id")
            ),
        )
        segments_df = self._appends().select("line", "head_id", "segment")
        candidates_df = versions_df.select(*label_cols, F.inline(ranges)).join(
            segments_df, "line"
        )
        lineage_df = candidates_df.filter(F.col("head_id") <= F.col("last_id")).select(
            *label_cols, "segment"
        )
        data_df = self._warehouse.read(self._table).select(*self._columns, "segment")
        return data_df.join(lineage_df, "segment").select(*label_cols, *self._columns)

    def _issue(
        self,
        steps: list[tuple[str, str]],
        row_provider: RowProvider | None = None,
        run_id: str | None = None,
    ) -> list[StatementOutcome]:
        """Commit ``(verb, ref_name)`` pairs as the next statements, or raise without writing if any is rejected."""
        state = self._state(name for _, name in steps)
        statements = build_statements(steps, (state.last_id or 0) + 1, run_id)
        refs = dict(state.refs)
        for statement in statements:
            if rejection_reason := _apply_statement(statement, refs).refusal:
                raise VersionError(rejection_reason)
        return self._apply(statements, state, row_provider)

    def _apply(
        self,
        statements: list[Statement],
        state: _TableState,
        row_provider: RowProvider | None,
    ) -> list[StatementOutcome]:
        pending = (
            statement
            for statement in statements
            if state.last_id is None or statement.statement_id > state.last_id
        )
        outcomes = [_apply_statement(statement, state.refs) for statement in pending]
        appends = [outcome for outcome in outcomes if outcome.segment]
        segment_row_counts = (
            self._write_segments(appends, row_provider) if appends else {}
        )
        for outcome in outcomes:
            if outcome.segment:
                outcome.added_records = segment_row_counts.get(outcome.segment, 0)
                state.visible_rows[outcome.head_id] = (
                    state.visible_rows[outcome.parent_id] + outcome.added_records
                )
            if outcome.kind:
                outcome.visible_rows = state.visible_rows[outcome.head_id]
        if outcomes:
            self._warehouse.append_whole(
                self._log,
                create_local_df(self._spark, _LOG_COLUMNS, map(asdict, outcomes)),
            )
            self._commits_seen += 1
        return outcomes

    def _write_segments(
        self, appends: list[StatementOutcome], row_provider: RowProvider
    ) -> dict[str, int]:
        """Write each snapshot's rows to its segment and return the row count per segment."""
        ids, lines, segments = (
            [getattr(outcome, field) for outcome in appends]
            for field in ("head_id", "line", "segment")
        )
        line = F.map_from_arrays(F.lit(ids), F.lit(lines))[F.col("snapshot_id")]
        segment = F.map_from_arrays(F.lit(ids), F.lit(segments))[F.col("snapshot_id")]
        self._warehouse.append(
            self._table,
            row_provider(ids).withColumns({"line": line, "segment": segment}),
        )
        written_df = self._warehouse.read(self._table).filter(
            F.col("segment").isin(segments)
        )
        return dict(written_df.groupBy("segment").count().collect())
