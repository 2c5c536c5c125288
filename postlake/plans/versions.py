"""Plans for versioned tables: the tagged report and the table built by replaying ``version_statements``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.jobs.refresh import DAY_COUNTS
from postlake.jobs.versioning import AUTHOR_DAYS, release_report, replay_statements
from postlake.operators.relational import union_all
from postlake.plans.common import LAKE_CTE, create_scratch_warehouse
from postlake.sources.datasets import post_lake, read_table
from postlake.sources.versioned import VersionedTable

# Development branch and release tag for the report.
REPORT_BRANCH = "development"
REPORT_TAG = "22_OCT_REPORT"


def report_versioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the daily counts report in a new table, then read main, the branch, the tag and the first snapshot."""
    warehouse = create_scratch_warehouse(spark)
    release_report(
        VersionedTable(warehouse, DAY_COUNTS),
        post_lake(spark, data_dir),
        REPORT_BRANCH,
        REPORT_TAG,
    )
    table = VersionedTable(warehouse, DAY_COUNTS)
    first_snapshot_df = table.read(
        table.snapshots().agg(F.min("snapshot_id")).first()[0]
    )
    ref_rows_df = table.read_names().withColumnRenamed("ref_name", "version_name")
    return union_all(
        [
            ref_rows_df,
            first_snapshot_df.withColumn("version_name", F.lit("first_snapshot")),
        ]
    )


REPORT_VERSIONS_SQL = f"""
WITH {LAKE_CTE}, counts AS (SELECT load_day AS date, count(*)::INT AS count FROM lake GROUP BY ALL)
SELECT unnest(['main', 'main', '{REPORT_BRANCH}', '{REPORT_BRANCH}', '{REPORT_TAG}', 'first_snapshot']) AS version_name,
    date, count
FROM counts
"""


def _replay_statements(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Replay all statements into a new table, then reopen it so that all state is read from storage."""
    warehouse = create_scratch_warehouse(spark)
    statements_df = read_table(spark, data_dir, "version_statements")
    replay_statements(
        VersionedTable(warehouse, AUTHOR_DAYS),
        statements_df,
        post_lake(spark, data_dir),
    )
    return VersionedTable(warehouse, AUTHOR_DAYS)


# ``states`` tracks each ref's state after each of its statements; ``visible`` holds the rows visible in each snapshot.
_VERSIONS_CTE = f"""RECURSIVE {LAKE_CTE}, statements AS (
    SELECT * REPLACE (issued_at AT TIME ZONE 'UTC' AS issued_at),
        row_number() OVER (PARTITION BY ref_name ORDER BY statement_id) AS turn,
        max(statement_id) FILTER (verb = 'append' AND ref_name = 'main') OVER (ORDER BY statement_id) AS main_head
    FROM version_statements
), states(ref_name, turn, statement_id, applied, kind, head_id, parent_id) AS (
    SELECT DISTINCT ref_name, 0::BIGINT, NULL::BIGINT, false, CASE ref_name WHEN 'main' THEN 'branch' END,
        NULL::BIGINT, NULL::BIGINT
    FROM statements
    UNION ALL
    SELECT ref_name, turn, statement_id, accepted,
        CASE WHEN NOT accepted THEN kind WHEN verb = 'create_tag' THEN 'tag'
            WHEN verb <> 'drop_branch' THEN 'branch' END,
        CASE WHEN NOT accepted THEN head_id WHEN verb = 'append' THEN statement_id
            WHEN verb <> 'drop_branch' THEN main_head END,
        head_id
    FROM (
        SELECT s.*, kind, head_id, coalesce(CASE
            WHEN verb = 'append' THEN kind = 'branch'
            WHEN verb IN ('create_branch', 'create_tag') THEN kind IS NULL AND s.ref_name IS NOT NULL
            WHEN verb = 'drop_branch' THEN kind = 'branch' AND s.ref_name <> 'main'
        END, false) AS accepted
        FROM states JOIN statements s ON s.ref_name IS NOT DISTINCT FROM states.ref_name AND s.turn = states.turn + 1
    )
), refs AS (
    SELECT * FROM states QUALIFY turn = max(turn) OVER (PARTITION BY ref_name) AND kind IS NOT NULL
), snapshots AS (
    SELECT statement_id AS snapshot_id, issued_at, parent_id, s.ref_name AS branch, from_day, to_day
    FROM states JOIN statements s USING (statement_id) WHERE applied AND verb = 'append'
), ancestry(snapshot_id, ancestor_id) AS (
    SELECT snapshot_id, snapshot_id FROM snapshots
    UNION ALL
    SELECT a.snapshot_id, parent_id
    FROM ancestry a JOIN snapshots s ON s.snapshot_id = ancestor_id WHERE parent_id IS NOT NULL
), added AS (
    SELECT snapshot_id AS ancestor_id, load_day AS date, user_name, count(*)::INT AS count
    FROM snapshots JOIN lake ON load_day BETWEEN from_day AND to_day GROUP BY ALL
), visible AS (SELECT * FROM ancestry JOIN added USING (ancestor_id))"""


def version_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each statement was applied, with its ref's resulting head snapshot and row count."""
    log_df = _replay_statements(spark, data_dir).log()
    return log_df.select(
        "statement_id",
        F.col("refusal").isNull().alias("applied"),
        "head_id",
        "visible_rows",
    )


STATEMENT_OUTCOMES_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT statement_id, applied, head_id,
    CASE WHEN kind IS NOT NULL THEN (SELECT count(*) FROM visible WHERE snapshot_id = head_id) END AS visible_rows
FROM states WHERE turn > 0
"""


def branch_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every active branch, sorted by date in descending order."""
    return (
        _replay_statements(spark, data_dir)
        .read_names("branch")
        .orderBy(F.desc("date"), "user_name", "ref_name")
    )


BRANCH_ROWS_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT ref_name, date, user_name, count FROM refs JOIN visible ON snapshot_id = head_id WHERE kind = 'branch'
ORDER BY date DESC
"""


def tag_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows on main as of each tag's creation."""
    return _replay_statements(spark, data_dir).read_names("tag")


TAG_ROWS_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT ref_name, date, user_name, count FROM refs JOIN visible ON snapshot_id = head_id WHERE kind = 'tag'
"""


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows as of every snapshot (time travel), including snapshots of dropped branches."""
    return _replay_statements(spark, data_dir).read_snapshots()


SNAPSHOT_ROWS_SQL = (
    f"WITH {_VERSIONS_CTE} SELECT snapshot_id, date, user_name, count FROM visible"
)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of main, showing when each snapshot became its head."""
    return _replay_statements(spark, data_dir).history()


MAIN_HISTORY_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT snapshot_id, issued_at AS made_current_at, parent_id, snapshot_id IN (
    SELECT ancestor_id FROM ancestry JOIN refs ON snapshot_id = head_id WHERE ref_name = 'main'
) AS is_current_ancestor
FROM snapshots WHERE branch = 'main'
"""


def table_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots on all branches with their parent IDs and record counts."""
    return _replay_statements(spark, data_dir).snapshots()


SNAPSHOT_LIST_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT snapshot_id, issued_at AS committed_at, parent_id, branch, 'append' AS operation,
    count(*) FILTER (ancestor_id = snapshot_id) AS added_records, count(ancestor_id) AS total_records
FROM snapshots LEFT JOIN visible USING (snapshot_id) GROUP BY ALL
"""


def branch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level diff of each branch and tag against main."""
    return _replay_statements(spark, data_dir).diff()


DIFFERENCES_FROM_MAIN_SQL = f"""
WITH {_VERSIONS_CTE}, sides AS (
    SELECT ref_name, head_id, true AS own FROM refs
    UNION ALL
    SELECT ref_name, (SELECT head_id FROM refs WHERE ref_name = 'main'), false FROM refs
)
SELECT ref_name, date, user_name, count,
    count(*) FILTER (own) AS copies_on_ref, count(*) FILTER (NOT own) AS copies_on_main
FROM sides JOIN visible ON snapshot_id = head_id GROUP BY ALL HAVING copies_on_ref <> copies_on_main
"""
