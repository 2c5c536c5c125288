"""Jobs that release reports and replay queued statements on versioned tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postlake.functions.numbers import checked_int
from postlake.functions.times import load_day
from postlake.operators.relational import with_column_computed_once
from postlake.operators.rollups import count_by_load_day
from postlake.scratch import materialized
from postlake.sources.versioned import (
    MAIN_BRANCH,
    Statement,
    VersionedTable,
    build_statements,
)
from postlake.sources.warehouse import TableSpec

logger = logging.getLogger(__name__)

# Target table for queued statements: row counts by load date and author.
AUTHOR_DAYS = TableSpec(
    "author_days", {"date": "date", "user_name": "string", "count": "int"}
)

_EPOCH = datetime.fromtimestamp(0, timezone.utc)


def _compute_daily_counts(lake_df: DataFrame) -> DataFrame:
    return count_by_load_day(lake_df).withColumn("count", checked_int(F.col("count")))


def release_report(
    table: VersionedTable, lake_df: DataFrame, branch: str, tag: str
) -> None:
    """Initialize a new daily counts table with a tagged report and a working branch.

    The lake's counts are appended to main, then to a new branch. Main is then tagged and receives one more append,
    which is not visible from the branch or the tag. All steps commit atomically, and a second call is a no-op.
    """
    steps = [
        ("append", MAIN_BRANCH),
        ("create_branch", branch),
        ("append", branch),
        ("create_tag", tag),
        ("append", MAIN_BRANCH),
    ]
    table.apply(
        build_statements(steps, 1),
        lambda ids: _compute_daily_counts(lake_df).withColumn(
            "snapshot_id", F.explode(F.lit(ids))
        ),
    )


def _batch_statements(statements_df: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    sorted_rows = (
        statements_df.withColumn("issued_at", F.unix_micros("issued_at"))
        .orderBy("statement_id")
        .toLocalIterator()
    )
    while batch := list(islice(sorted_rows, batch_size)):
        yield batch


def _build_append_rows(
    counts: DataFrame, group: list[Row], accepted_ids: list[int]
) -> DataFrame:
    """Explode each row of ``counts`` into one row per accepted append whose date range includes it."""
    appends = [
        statement for statement in group if statement.statement_id in accepted_ids
    ]
    snapshot_ids = (
        F.when(
            F.col("date").between(append.from_day, append.to_day), append.statement_id
        )
        for append in appends
    )
    return counts.withColumn(
        "snapshot_id", F.explode(F.array_compact(F.array(*snapshot_ids)))
    )


def replay_statements(
    table: VersionedTable,
    statements_df: DataFrame,
    lake_df: DataFrame,
    per_commit: int = 200,
) -> None:
    """Apply statements in id order. Each append adds the lake's counts by date and author for its date range.

    A statement's validity depends on all earlier ones, so they are read and validated sequentially in batches of
    ``per_commit``. The lake is aggregated once for the requested dates. Committed statements are skipped on restart.
    """
    min_day, max_day = statements_df.agg(
        F.min(F.unix_date("from_day")), F.max(F.unix_date("to_day"))
    ).first()
    in_range_df = with_column_computed_once(lake_df, "date", load_day()).filter(
        F.unix_date("date").between(min_day, max_day)
    )
    aggregated_df = in_range_df.groupBy("date", "user_name").agg(
        checked_int(F.count("*")).alias("count")
    )
    with materialized(aggregated_df, "author-days") as counts:
        for batch in _batch_statements(statements_df, per_commit):
            statements = (
                Statement(
                    row.statement_id,
                    _EPOCH + timedelta(microseconds=row.issued_at),
                    row.verb,
                    row.ref_name,
                )
                for row in batch
            )
            for outcome in table.apply(
                statements, partial(_build_append_rows, counts, batch)
            ):
                if outcome.refusal:
                    logger.info(
                        "statement %d was refused: %s",
                        outcome.statement_id,
                        outcome.refusal,
                    )
