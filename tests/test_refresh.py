"""Tests for the five statistics tables, including idempotent writes and crash recovery."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postlake.jobs import route
from postlake.jobs.refresh import (
    AUTHOR_COUNTS,
    AUTHOR_DAY_COUNTS,
    DAY_COUNTS,
    TOPIC_COUNTS,
    TOPIC_SCORES,
    StatisticsTables,
    read_versioned,
    rebuild_statistics,
    refresh_statistics,
    refresh_versioned,
)
from postlake.operators import rollups
from postlake.sources.batches import BatchStore
from postlake.sources.lake import read_lake
from postlake.sources.warehouse import TableSpec, Warehouse
from postlake.streaming.loaders import SearchLoader
from tests.compare import assert_same_rows, collect_rows
from tests.stops import delete_last_checkpoint_commit, stopping
from tests.tables import make_hit, land_file, make_listing, make_response

POST_RECORDS = [
    dict(zip(("user_name", "topic", "score", "etl_date"), row))
    for row in [
        ("ada", "cars", 10, "2024-10-21 08:00:00"),
        ("ada", "cars", 5, "2024-10-22T01:30:00+03:00"),
        ("bo", "cars", None, "2024-10-22 00:00:00"),
        (None, "travel", -2, "2024-10-22 23:59:59"),
        ("ada", None, 4, "n/a"),
        ("bo", "food", None, None),
    ]
]
MONDAY = date(2024, 10, 21)
TUESDAY = date(2024, 10, 22)
AUTHOR_DAYS = [
    (MONDAY, "ada", 2),
    (TUESDAY, "bo", 1),
    (TUESDAY, None, 1),
    (None, "ada", 1),
    (None, "bo", 1),
]
TOPIC_STATS = [("cars", 3, 7.5), ("travel", 1, -2.0), ("food", 1, None), (None, 1, 4.0)]
STORED_AGGREGATE_ROWS = [
    *(
        (AUTHOR_COUNTS.name, None, author, None, count, None)
        for author, count in [("ada", 3), ("bo", 2)]
    ),
    *((DAY_COUNTS.name, day, None, None, 2, None) for day in (MONDAY, TUESDAY, None)),
    *(
        (AUTHOR_DAY_COUNTS.name, day, author, None, count, None)
        for day, author, count in AUTHOR_DAYS
    ),
    *(
        (TOPIC_COUNTS.name, None, None, topic, count, None)
        for topic, count, _ in TOPIC_STATS
    ),
    *(
        (TOPIC_SCORES.name, None, None, topic, None, score)
        for topic, _, score in TOPIC_STATS
    ),
]


@pytest.fixture
def lake(tmp_path) -> list[str]:
    return [land_file(tmp_path / "lake", "post_lake", POST_RECORDS)]


def test_authors_are_sorted_by_post_count_descending(spark, tmp_path, lake):
    land_file(
        tmp_path / "lake",
        "post_lake",
        [{"user_name": name} for name in ["", "", "Zed", "Zed", "cy"]],
    )
    expected = [("ada", 3), ("", 2), ("Zed", 2), ("bo", 2), ("cy", 1)]
    assert (
        collect_rows(rollups.count_posts_per_user(read_lake(spark, *lake))) == expected
    )
    assert collect_rows(rollups.top_users(read_lake(spark, *lake), 3)) == [
        (1, "ada", 3),
        (2, "", 2),
        (3, "Zed", 2),
    ]


def test_tables_have_expected_schemas_and_partition_columns(
    spark, open_warehouse, lake
):
    warehouse = open_warehouse()
    stats_tables = refresh_statistics(warehouse, lake, "monday")

    assert_same_rows(stats_tables.read(), STORED_AGGREGATE_ROWS)
    for table in stats_tables.tables:
        columns = spark.catalog.listColumns(warehouse.name_of(table))
        assert {column.name: column.dataType for column in columns} == table.columns
        assert {column.name for column in columns if column.isPartition} == {
            "date"
        } & set(table.columns)
    expected_timestamps = [
        (datetime(2024, 10, 21),),
        (datetime(2024, 10, 22),),
        (None,),
    ]
    assert_same_rows(
        warehouse.read(AUTHOR_DAY_COUNTS).select("date").distinct(), expected_timestamps
    )


def test_existing_tables_resolve_columns_by_name_and_reject_schema_mismatch(
    spark, open_warehouse, lake
):
    warehouse = open_warehouse()
    warehouse.create(TableSpec(TOPIC_COUNTS.name, {"count": "int", "TOPIC": "string"}))
    assert_same_rows(
        refresh_statistics(warehouse, lake, "monday").read(), STORED_AGGREGATE_ROWS
    )
    with pytest.raises(ValueError, match="exists with other columns"):
        warehouse.create(TableSpec(TOPIC_COUNTS.name, {"topic": "string"}))


def test_refresh_is_idempotent_per_run_and_preserves_existing_files(
    tmp_path, open_warehouse, lake
):
    refresh_statistics(open_warehouse(), lake, "2024/10/22 01:00")
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "warehouse").rglob("*.parquet")
    }
    refresh_statistics(open_warehouse(), lake, "2024/10/22 01:00")

    assert_same_rows(
        refresh_statistics(open_warehouse(), lake, "next").read(),
        STORED_AGGREGATE_ROWS * 2,
    )
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before a table is written", "just after"]
)
def test_retried_run_does_not_duplicate_rows_after_new_data_arrives(
    tmp_path, open_warehouse, lake, after
):
    with stopping(Warehouse, "append", call=3, after=after):
        refresh_statistics(open_warehouse(), lake, "monday")
    land_file(tmp_path / "lake", "post_lake", POST_RECORDS)
    assert_same_rows(
        refresh_statistics(open_warehouse(), lake, "monday").read(),
        STORED_AGGREGATE_ROWS,
    )


def test_partial_writes_are_recovered_before_next_run(
    open_warehouse, lake, monkeypatch
):
    refresh_statistics(open_warehouse(), lake, "sunday")
    original_append = Warehouse.append

    def append_one_row_then_fail(warehouse, table, df):
        original_append(warehouse, table, df.limit(1))
        raise OSError("disk gone")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(Warehouse, "append", append_one_row_then_fail)
        refresh_statistics(open_warehouse(), lake, "monday")
    assert_same_rows(
        refresh_statistics(open_warehouse(), lake, "tuesday").read(),
        STORED_AGGREGATE_ROWS * 3,
    )


def test_committed_task_output_from_aborted_write_is_not_duplicated(
    spark, tmp_path, open_warehouse
):
    warehouse = open_warehouse()
    journal_path = str(tmp_path / "journal")
    warehouse.create(TOPIC_COUNTS)
    df = spark.range(4).select(
        F.col("id").cast("string").alias("topic"), F.lit(1).alias("count")
    )
    with stopping(Warehouse, "append"):
        warehouse.append_once(TOPIC_COUNTS, df, journal_path)
    df.filter("topic < '2'").write.parquet(str(tmp_path / "task"))
    shutil.copytree(
        tmp_path / "task",
        tmp_path / "warehouse/topic_count/_temporary/0/task_202410220100_0001_m_000000",
    )

    warehouse.append_once(TOPIC_COUNTS, df, journal_path)
    assert_same_rows(warehouse.read(TOPIC_COUNTS), df)


@pytest.mark.parametrize("after", [False, True])
def test_committed_atomic_append_is_detected_by_row_count(
    spark, tmp_path, open_warehouse, after
):
    warehouse = open_warehouse()
    journal_path = str(tmp_path / "journal")
    warehouse.atomic_writes = True
    warehouse.create(TOPIC_COUNTS)
    df = spark.range(1).select(F.lit(1).alias("count"), F.lit("cars").alias("topic"))
    with stopping(Warehouse, "append", after=after):
        warehouse.append_once(TOPIC_COUNTS, df, journal_path)
    warehouse.append_once(TOPIC_COUNTS, df, journal_path)
    assert_same_rows(warehouse.read(TOPIC_COUNTS), [("cars", 1)])


def test_partitioning_by_author_preserves_edge_case_names(tmp_path, open_warehouse):
    names = ["", "007", "7", "a/b", "Ada", "ada ", "[deleted]"]
    lake_paths = [
        land_file(
            tmp_path / "lake",
            "post_lake",
            [{"user_name": name} for name in [*names, None]],
        )
    ]
    refresh_statistics(open_warehouse(), lake_paths, "monday", partition_authors=True)

    df = StatisticsTables(open_warehouse(), partition_authors=True).read()
    assert len(
        list(Path(tmp_path, "warehouse", AUTHOR_COUNTS.name).glob("user_name=*"))
    ) == len(names)
    assert_same_rows(
        df.filter(F.col("table_name") == AUTHOR_COUNTS.name).select("user_name"),
        [(n,) for n in names],
    )


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_rebuild_removes_stale_partitions_after_crash(
    tmp_path, open_warehouse, lake, set_conf, session_mode
):
    set_conf({"spark.sql.sources.partitionOverwriteMode": session_mode})
    stale_lake_paths = [
        land_file(
            tmp_path / "other",
            "post_lake",
            [{"user_name": "gone", "etl_date": "2020-01-01"}],
        )
    ]
    rebuild_statistics(open_warehouse(), stale_lake_paths)
    with stopping(Warehouse, "replace", call=2):
        rebuild_statistics(open_warehouse(), lake)
    rebuild_statistics(open_warehouse(), lake)
    assert_same_rows(StatisticsTables(open_warehouse()).read(), STORED_AGGREGATE_ROWS)


def test_versioned_refresh_creates_one_tagged_snapshot_per_run_despite_crash(
    tmp_path, open_warehouse, lake
):
    refresh_versioned(open_warehouse(), lake, "sunday")
    with stopping(Warehouse, "append", call=2, after=True):
        refresh_versioned(open_warehouse(), lake, "monday")
    land_file(tmp_path / "lake", "post_lake", POST_RECORDS)
    warehouse = open_warehouse()
    refresh_versioned(warehouse, lake, "monday")

    assert_same_rows(read_versioned(warehouse, "sunday"), STORED_AGGREGATE_ROWS)
    assert_same_rows(read_versioned(warehouse), STORED_AGGREGATE_ROWS * 2)


def test_pipeline_recovers_from_crash_in_every_stage(spark, tmp_path, open_warehouse):
    body = make_listing(
        make_hit(author="ada", score=4),
        make_hit(author="ada", score="2"),
        make_hit(title=None),
    )
    responses_dir = land_file(
        tmp_path / "saved",
        "search_responses",
        [make_response(1, body), make_response(2, "")],
    )
    root = str(tmp_path / "route")
    with stopping(route, "publish_responses", after=True):
        route.run_pipeline(responses_dir, root, open_warehouse(), "monday")
    delete_last_checkpoint_commit(root)
    for owner, method in [(BatchStore, "write"), (Warehouse, "append")]:
        with stopping(owner, method, after=True):
            route.run_pipeline(responses_dir, root, open_warehouse(), "monday")
    delete_last_checkpoint_commit(root)

    stats_df = route.run_pipeline(
        responses_dir, root, open_warehouse(), "monday"
    ).read()
    assert_same_rows(
        stats_df.select("count", "avg_score"), [(2, None)] * 4 + [(None, 3.0)]
    )
    assert SearchLoader(spark, f"{root}/search").read().count() == 1
