"""Tests for versioned table branches, tags and time travel."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from postlake.jobs.refresh import DAY_COUNTS
from postlake.jobs.versioning import AUTHOR_DAYS, release_report, replay_statements
from postlake.plans import versions
from postlake.sources.datasets import post_lake, read_table
from postlake.sources.versioned import VersionedTable, VersionError
from postlake.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import stopping
from tests.tables import make_df


def load(spark, count: int):
    return spark.range(1).select(
        F.lit(date(2024, 10, count)).alias("date"), F.lit(count).alias("count")
    )


def counts(table: VersionedTable, version) -> list[int]:
    return sorted(row["count"] for row in table.read(version).collect())


def get_snapshot_ids(table: VersionedTable) -> list[int]:
    return sorted(row.snapshot_id for row in table.snapshots().collect())


@pytest.fixture
def table(spark, open_warehouse) -> VersionedTable:
    """Return a table with counts 1 and 3 on main, 1 and 2 on a branch, and a tag on the first snapshot."""
    table = VersionedTable(open_warehouse(), DAY_COUNTS)
    table.append(load(spark, 1))
    table.create_branch("development")
    table.append(load(spark, 2), "development")
    table.create_tag("22_OCT")
    table.append(load(spark, 3))
    return table


def test_all_versions_are_readable_after_restart(table, open_warehouse):
    reopened = VersionedTable(open_warehouse(), DAY_COUNTS)
    first_id, branch_head_id, main_head_id = get_snapshot_ids(reopened)

    expected = {
        "main": [1, 3],
        "development": [1, 2],
        "22_OCT": [1],
        first_id: [1],
        branch_head_id: [1, 2],
        main_head_id: [1, 3],
    }
    assert {version: counts(reopened, version) for version in expected} == expected
    assert_same_rows(
        reopened.history().select("snapshot_id", "parent_id"),
        [(first_id, None), (main_head_id, first_id)],
    )
    snapshots_df = reopened.snapshots().select(
        "branch", "added_records", "total_records"
    )
    assert_same_rows(
        snapshots_df, [("main", 1, 1), ("development", 1, 2), ("main", 1, 2)]
    )


def test_reader_sees_commits_made_after_opening_table(spark, table, open_warehouse):
    reader = VersionedTable(open_warehouse(), DAY_COUNTS)
    assert counts(reader, "main") == [1, 3]
    table.append(load(spark, 4))
    assert counts(reader, "main") == [1, 3, 4]


def test_dropping_and_recreating_branch_preserves_data_files(tmp_path, table):
    data_files = set(tmp_path.rglob("date=*/*.parquet"))
    assert len(data_files) == 3
    table.drop_branch("development")
    with pytest.raises(VersionError):
        table.read("development")
    assert counts(table, get_snapshot_ids(table)[1]) == [1, 2]

    table.create_branch("development")
    assert counts(table, "development") == [1, 3]
    assert set(tmp_path.rglob("date=*/*.parquet")) == data_files


def test_invalid_operations_raise_descriptive_errors_without_committing(spark, table):
    invalid_operations = {
        "already a branch": lambda: table.create_tag("development"),
        "already a tag": lambda: table.create_branch("22_OCT"),
        "tags never change": lambda: table.append(load(spark, 9), "22_OCT"),
        "no branch 'Main'": lambda: table.append(load(spark, 9), "Main"),
        "can't be dropped": lambda: table.drop_branch("main"),
        "no name": lambda: table.create_tag(None),
        "snapshot '23_OCT'": lambda: table.read("23_OCT"),
        "snapshot 99": lambda: table.read(99),
        "or tag 'gone'": lambda: table.diff(["gone"]),
    }
    for expected_message, operation in invalid_operations.items():
        with pytest.raises(VersionError, match=expected_message):
            operation()
    assert table.log().count() == 5


def test_uncommitted_append_is_not_visible(spark, table, open_warehouse):
    with stopping(Warehouse, "append_whole"):
        table.append(load(spark, 8))
    assert counts(table, "main") == [1, 3]

    reopened = VersionedTable(open_warehouse(), DAY_COUNTS)
    reopened.append(load(spark, 9))
    assert counts(reopened, "main") == [1, 3, 9]


def test_sql_query_by_table_name_reads_only_committed_rows_on_main(
    spark, table, open_warehouse
):
    warehouse = open_warehouse()
    reopened = VersionedTable(warehouse, DAY_COUNTS)
    query = f"SELECT * FROM {warehouse.name_of(DAY_COUNTS)}"
    with stopping(Warehouse, "append_whole"):
        reopened.append(load(spark, 8))
    assert_same_rows(
        spark.sql(query), [(date(2024, 10, count), count) for count in (1, 3)]
    )
    reopened.append(load(spark, 9))
    assert_same_rows(spark.sql(query).select("count"), [(1,), (3,), (9,)])


def test_lineage_is_joined_from_persisted_log(table, capsys):
    table.read_snapshots().explain()
    table.diff().explain()
    assert "LocalTableScan" not in capsys.readouterr().out


def test_version_read_scans_only_its_own_segments(tmp_path, table):
    # Corrupt the branch's data file so that any attempt to read it fails.
    (branch_file,) = (tmp_path / "warehouse").rglob("date=2024-10-02/*.parquet")
    branch_file.write_text("not Parquet")
    assert counts(table, "main") == [1, 3]


def test_release_report_is_idempotent(spark, open_warehouse):
    lake_df = make_df(spark, "post_lake", [{"etl_date": "2024-10-22"}, {}])
    for _ in range(2):
        table = VersionedTable(open_warehouse(), DAY_COUNTS)
        release_report(table, lake_df, "development", "report")
    assert (
        table.history().count(),
        table.snapshots().count(),
        table.read("report").count(),
    ) == (2, 3, 2)


def test_resumed_replay_applies_each_statement_exactly_once(
    spark, awkward_dir, open_warehouse
):
    statements_df = read_table(spark, awkward_dir, "version_statements")
    lake_df = post_lake(spark, awkward_dir)
    with stopping(Warehouse, "append_whole", call=2):
        replay_statements(
            VersionedTable(open_warehouse(), AUTHOR_DAYS),
            statements_df,
            lake_df,
            per_commit=15,
        )
    table = VersionedTable(open_warehouse(), AUTHOR_DAYS)
    replay_statements(table, statements_df, lake_df, per_commit=20)

    assert table.log().count() == statements_df.count()
    snapshot_rows_df = table.read_snapshots()
    assert_matches_sql(snapshot_rows_df, versions.SNAPSHOT_ROWS_SQL, awkward_dir)


def test_branch_read_sorts_by_date_descending(spark, data_dir):
    dates = [row.date for row in versions.branch_read(spark, data_dir).collect()]
    assert dates and dates == sorted(dates, reverse=True)
