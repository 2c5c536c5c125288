"""Tests for reading mixed-schema Parquet files and for lake consistency across all write paths."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postlake.functions.times import load_day
from postlake.jobs.refresh import TOPIC_COUNTS, refresh_statistics
from postlake.operators.relational import BROADCAST_LIMIT_KEY
from postlake.schemas import DELETED_AUTHOR, LAKE_COLUMNS
from postlake.sources import files
from postlake.sources.journal import Journal
from postlake.sources.lake import Lake, compact_lake, read_lake
from postlake.sources.partitions import PartitionedDataset
from postlake.sources.topics import read_message_stream
from postlake.streaming.loaders import LakeLoader
from tests.compare import assert_same_rows
from tests.scans import count_scanned_rows
from tests.stops import delete_last_checkpoint_commit, stopping
from tests.tables import START, START_SECONDS, make_df, land_file, make_message


def test_read_lake_matches_columns_case_insensitively_and_casts_types(spark, tmp_path):
    legacy_table = pa.table(
        {"TOPIC": ["a"], "TS": [1729555200.75], "SCORE": ["7"], "NSFW": [True]}
    )
    typed_table = pa.table(
        {"ts": [START], "etl_date": [START], "topic": [12], "score": [3]}
    )
    pq.write_table(legacy_table, tmp_path / "old.parquet")
    pq.write_table(typed_table, tmp_path / "typed.parquet")
    lake_df = read_lake(spark, str(tmp_path / "old*"), str(tmp_path / "typed.parquet"))

    assert lake_df.dtypes == list(LAKE_COLUMNS.items())
    expected = [
        ("a", "1729555200", 7.0, None),
        ("12", str(START_SECONDS), 3.0, "2024-11-02 22:00:00"),
    ]
    assert_same_rows(lake_df.select("topic", "ts", "score", "etl_date"), expected)


def test_read_lake_merges_schemas_across_files(spark, tmp_path):
    pq.write_table(pa.table({"topic": ["a"]}), tmp_path / "1.parquet")
    pq.write_table(pa.table({"topic": ["b"], "wls": [6]}), tmp_path / "2.parquet")
    assert_same_rows(
        read_lake(spark, str(tmp_path)).select("topic", "wls"),
        [("a", None), ("b", 6.0)],
    )


@pytest.mark.parametrize("pattern", ["", "/*.parquet"])
def test_read_lake_handles_conflicting_column_types_under_one_path(
    spark, tmp_path, open_warehouse, pattern
):
    land_file(
        tmp_path / "mixed files",
        "post_lake",
        [{"topic": "boats", "ts": "5", "score": 1}],
    )
    path = (
        land_file(
            tmp_path / "mixed files",
            "early_lake",
            [{"topic": "boats", "ts": 6.5, "score": 2}],
        )
        + pattern
    )
    assert_same_rows(
        read_lake(spark, path).select("ts", "score"), [("5", 1.0), ("6", 2.0)]
    )

    warehouse = open_warehouse()
    refresh_statistics(warehouse, [path])
    assert_same_rows(warehouse.read(TOPIC_COUNTS), [("boats", 2)])


def test_read_lake_skips_footer_reads_for_managed_lake(spark, tmp_path):
    Lake(spark, str(tmp_path)).add(
        make_df(spark, "post_lake", [{"etl_date": "2024-10-22"}]), "first"
    )
    # Corrupt the file so that any attempt to read it fails.
    next(tmp_path.glob("load_day=*/*.parquet")).write_text("not Parquet")
    assert read_lake(spark, str(tmp_path)).dtypes == list(LAKE_COLUMNS.items())


@pytest.fixture
def hourly_batches(tmp_path) -> str:
    for hour in range(12):
        load_times = [
            f"2024-10-22 {hour:02}:00:00",
            f"2024-10-22 {hour:02}:00:00",
            "2024-10-22T01:00:00+03:00",
            "n/a",
        ]
        land_file(
            tmp_path / "lake",
            "post_lake",
            [{"etl_date": load_time, "title": ""} for load_time in load_times],
        )
    return str(tmp_path / "lake")


def rows_per_file(lake_dir: Path) -> dict[str, list[int]]:
    return {
        partition_dir.name: sorted(
            pq.read_metadata(file).num_rows for file in partition_dir.glob("*.parquet")
        )
        for partition_dir in lake_dir.glob("load_day=*")
    }


def test_compaction_is_idempotent_and_writes_one_compressed_file_per_partition(
    spark, tmp_path, hourly_batches
):
    target = tmp_path / "compacted"
    target.mkdir()
    (target / "_notes").touch()
    for _ in range(2):
        compact_lake(spark, [hourly_batches], str(target))

    assert sorted(rows_per_file(target).values()) == [[12], [12], [24]]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in target.rglob("*.parquet")
    } == {"ZSTD"}
    assert (target / "_notes").exists()
    assert_same_rows(read_lake(spark, str(target)), read_lake(spark, hourly_batches))


def test_compaction_respects_max_rows_per_file_and_read_prunes_partitions(
    spark, tmp_path, hourly_batches
):
    target = tmp_path / "compacted"
    compact_lake(spark, [hourly_batches], str(target), max_rows_per_file=10)
    assert rows_per_file(target)["load_day=2024-10-22"] == [4, 10, 10]

    # Corrupt another partition so that the read fails unless it is pruned.
    for file in target.glob("load_day=2024-10-22/*.parquet"):
        file.write_text("not Parquet")
    assert (
        len(
            Lake(spark, str(target))
            .read(date(2024, 10, 21), date(2024, 10, 21))
            .collect()
        )
        == 12
    )


@pytest.mark.parametrize("target", ["lake", "lake/inside", "."])
def test_compaction_rejects_overlapping_source_and_target(
    spark, tmp_path, hourly_batches, target
):
    with pytest.raises(ValueError, match="must lie apart"):
        compact_lake(spark, [hourly_batches], str(tmp_path / target))


def test_compacting_late_file_does_not_drop_or_duplicate_rows(
    spark, tmp_path, hourly_batches
):
    target = tmp_path / "compacted"
    compact_lake(spark, [hourly_batches], str(target))
    late_path = land_file(tmp_path / "late", "early_lake", [{"etl_date": "2024-10-22"}])
    with stopping(files, "move_parts"):
        compact_lake(spark, [late_path], str(target))
    compact_lake(spark, [late_path, hourly_batches], str(target))

    assert sorted(rows_per_file(target).values()) == [[12], [12], [25]]
    assert_same_rows(
        read_lake(spark, str(target)), read_lake(spark, hourly_batches, late_path)
    )


def test_stream_and_backfill_can_write_to_same_lake(spark, tmp_path, open_warehouse):
    loader = LakeLoader(spark, str(tmp_path / "job"))

    def ingest_messages(*messages: dict) -> None:
        loader.run(
            read_message_stream(
                spark,
                land_file(tmp_path / "messages", "topic_messages", list(messages)),
            )
        )

    ingest_messages(make_message(1, "replaced"), make_message(2, "kept", minutes=180))
    unaffected_files = set(Path(loader.lake.path).glob("load_day=2024-11-03/*"))
    loader.lake.replace_days(
        make_df(
            spark, "post_lake", [{"topic": "backfilled", "etl_date": "2024-11-02"}] * 2
        )
    )
    delete_last_checkpoint_commit(loader.root)
    ingest_messages(make_message(3, "later"))

    warehouse = open_warehouse()
    refresh_statistics(warehouse, [loader.lake.path])
    assert_same_rows(
        warehouse.read(TOPIC_COUNTS), [("kept", 1), ("backfilled", 2), ("later", 1)]
    )
    assert unaffected_files and all(file.exists() for file in unaffected_files)


def make_topic_records(topic: str, *load_times: str | None) -> list[dict]:
    return [{"topic": topic, "etl_date": load_time} for load_time in load_times]


def test_compaction_scans_only_rewritten_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    repeated_rows = make_topic_records("boats", "2024-10-02", None)
    lake.compact()
    lake.add(
        make_df(
            spark,
            "post_lake",
            make_topic_records("boats", "2024-10-01") * 50 + repeated_rows,
        ),
        "first",
    )
    lake.add(make_df(spark, "post_lake", repeated_rows), "second")

    # The four rows in the two-file partitions are scanned twice: once to stage and once to overwrite.
    assert count_scanned_rows(spark, lake.compact) == 8
    assert sorted(rows_per_file(tmp_path).values()) == [[2], [2], [50]]
    assert count_scanned_rows(spark, lake.compact) == 0


@pytest.mark.parametrize("earlier_limit", [None, 0, 4])
def test_compaction_splits_only_files_over_row_limit(spark, tmp_path, earlier_limit):
    lake = Lake(spark, str(tmp_path / "lake"))
    df = make_df(
        spark,
        "post_lake",
        make_topic_records("boats", "2024-10-01", None) * 4
        + make_topic_records("boats", "2024-10-02") * 3,
    )
    if earlier_limit is None:
        df.withColumn("load_day", load_day()).coalesce(1).write.partitionBy(
            "load_day"
        ).parquet(lake.path)
    else:
        lake.add(df, "first", max_rows_per_file=earlier_limit)
    small_partition_files = set(Path(lake.path).glob("load_day=2024-10-02/*"))
    lake.compact(max_rows_per_file=3)

    assert sorted(rows_per_file(Path(lake.path)).values()) == [[1, 3], [1, 3], [3]]
    assert set(Path(lake.path).glob("load_day=2024-10-02/*")) == small_partition_files


def test_backfill_rereads_only_smallest_file_of_overwritten_partition(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.add(
        make_df(
            spark, "post_lake", make_topic_records("old", "2024-10-01", "2024-10-02")
        ),
        "first",
    )
    rows = make_topic_records("new", "2024-10-02", "2024-10-03", "n/a", None) * 7
    backfill_df = spark.read.parquet(
        land_file(tmp_path / "corrected", "post_lake", rows)
    )
    assert (
        count_scanned_rows(
            spark, lambda: lake.replace_days(backfill_df, max_rows_per_file=3)
        )
        == len(rows) + 1
    )

    files_after_backfill = set(Path(lake.path).rglob("*.parquet"))
    lake.replace_days(make_df(spark, "post_lake", []))
    lake.compact()
    assert set(Path(lake.path).rglob("*.parquet")) == files_after_backfill
    assert_same_rows(
        read_lake(spark, lake.path),
        make_df(spark, "post_lake", make_topic_records("old", "2024-10-01") + rows),
    )


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize(
    "owner, method", [(PartitionedDataset, "_overwrite"), (files, "move_parts")]
)
def test_next_writer_recovers_interrupted_backfill(
    spark, tmp_path, owner, method, after
):
    lake = Lake(spark, str(tmp_path))
    lake.add(
        make_df(
            spark,
            "post_lake",
            make_topic_records("old", "2024-10-01", "2024-10-02", None),
        ),
        "first",
    )
    rows = make_topic_records("new", "2024-10-02", "2024-10-03", "n/a") * 5
    with stopping(owner, method, after=after):
        lake.replace_days(make_df(spark, "post_lake", rows), max_rows_per_file=2)
    if (method, after) == ("move_parts", False):
        # Simulate a partial move of each partition's staged files.
        for partition_dir in tmp_path.glob("_journal/*/load_day=*"):
            file = max(
                partition_dir.glob("*.parquet"),
                key=lambda path: (pq.read_metadata(path).num_rows, path.name),
            )
            (tmp_path / partition_dir.name).mkdir(exist_ok=True)
            file.rename(tmp_path / partition_dir.name / file.name)
    with pytest.raises(RuntimeError, match="being replaced"):
        lake.read()
    lake.prepare()

    assert_same_rows(
        read_lake(spark, lake.path),
        make_df(spark, "post_lake", make_topic_records("old", "2024-10-01") + rows),
    )


def test_prepare_recovers_overwrite_from_unpartitioned_staging_data(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    staging_path = str(tmp_path / "staged")
    lake.add(
        make_df(spark, "post_lake", make_topic_records("old", "2024-10-01", None)),
        "first",
    )
    lake.read().replace("old", "new").write.parquet(staging_path)
    Journal(spark, f"{lake.path}/_journal").add(
        name="replacement", staged=staging_path, replaces=True, options={}
    )
    lake.prepare()
    assert_same_rows(
        lake.read().select("topic", "load_day"),
        [("new", date(2024, 10, 1)), ("new", None)],
    )


def test_partition_overwrite_produces_same_file_sizes_as_initial_write(
    spark, tmp_path, hourly_batches, set_conf
):
    set_conf(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.files.minPartitionNum": "2",
        }
    )
    lake = Lake(spark, str(tmp_path / "days [1]"))
    original_conf = spark.conf.getAll
    df = read_lake(spark, *map(str, Path(hourly_batches).iterdir()))
    lake.replace_days(df)
    initial_row_counts = rows_per_file(Path(lake.path))
    lake.replace_days(df)

    assert (
        len(initial_row_counts["load_day=2024-10-22"]) > 2
        and rows_per_file(Path(lake.path)) == initial_row_counts
    )
    assert spark.conf.getAll == original_conf


def test_erasure_recovers_from_interrupted_partition_swap_without_data_loss(
    spark, tmp_path
):
    deleted = "[deleted]"
    records = [
        (1, "a", "ada", "secret"),
        (1, "b", "bo", "[removed]"),
        (1, "", "cy", "stays"),
    ]
    records += [(2, "a", deleted, deleted), (2, "", deleted, deleted)]
    rows = [
        {
            "etl_date": f"2024-10-0{day}",
            "url": url,
            "user_name": name,
            "title": text,
            "text": text,
        }
        for day, url, name, text in records
    ]
    lake = Lake(spark, str(tmp_path))
    lake.add(make_df(spark, "post_lake", rows * 2), "first")
    unaffected_files = set(tmp_path.glob("load_day=2024-10-02/*"))
    with stopping(Journal, "add", after=True):
        lake.erase_deleted_posts()
    shutil.rmtree(tmp_path / "load_day=2024-10-01")
    with pytest.raises(RuntimeError, match="being replaced"):
        read_lake(spark, lake.path)
    lake.erase_deleted_posts()
    files_after_erasure = set(tmp_path.rglob("*.parquet"))
    lake.erase_deleted_posts()

    expected = [
        (url, deleted, deleted, deleted) if url == "a" else (url, name, text, text)
        for _, url, name, text in records
    ]
    assert_same_rows(
        lake.read().select("url", "user_name", "title", "text"), expected * 2
    )
    assert files_after_erasure == set(tmp_path.rglob("*.parquet")) and all(
        file.exists() for file in unaffected_files
    )
    assert not any(
        "secret" in pq.ParquetFile(file).read()["text"].to_pylist()
        for file in files_after_erasure
    )


DELETION_NOTICE_FIELDS = dict.fromkeys(("user_name", "text"), DELETED_AUTHOR)
REDACTED_FIELDS = {**DELETION_NOTICE_FIELDS, "title": DELETED_AUTHOR}


def test_erasure_skips_lookup_scan_for_partitions_with_new_deletion_notices(
    spark, tmp_path
):
    rows = make_topic_records("boats", "2024-10-01", None) * 50
    rows += [
        {"etl_date": day, "url": "a", "title": "oars", **DELETION_NOTICE_FIELDS}
        for day in ("2024-10-01", None)
    ]
    lake = Lake(spark, str(tmp_path))
    lake.add(make_df(spark, "post_lake", rows), "first")
    # Expect three scans: find the deletion notices, stage the partitions, and overwrite them.
    assert count_scanned_rows(spark, lake.erase_deleted_posts) // len(rows) == 3


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_erasure_rewrites_only_affected_partitions(
    spark, tmp_path, set_conf, broadcast_limit
):
    set_conf(
        {
            BROADCAST_LIMIT_KEY: broadcast_limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows_to_redact = [
        {"etl_date": "2024-10-01", "url": "a", **DELETION_NOTICE_FIELDS},
        {
            "etl_date": "2024-10-02",
            "url": "a",
            "user_name": "ada",
            "title": DELETED_AUTHOR,
        },
        {"etl_date": "n/a", "url": "b", "ts": "1"},
    ]
    unaffected_rows = [
        {"etl_date": "2024-10-03", "url": "b", "ts": "1", **REDACTED_FIELDS},
        {"etl_date": "2024-10-03", "url": "a", "ts": "", "text": "another post"},
        {
            "etl_date": "2024-10-03",
            "url": "",
            "title": "oars",
            **DELETION_NOTICE_FIELDS,
        },
        {"etl_date": "2024-10-03", "title": "oars", **DELETION_NOTICE_FIELDS},
    ]
    lake = Lake(spark, str(tmp_path))
    lake.add(
        make_df(spark, "post_lake", (rows_to_redact + unaffected_rows) * 2), "first"
    )
    unaffected_files = set(tmp_path.glob("load_day=2024-10-03/*"))
    lake.erase_deleted_posts()

    expected = [{**row, **REDACTED_FIELDS} for row in rows_to_redact] + unaffected_rows
    assert_same_rows(
        read_lake(spark, lake.path), make_df(spark, "post_lake", expected * 2)
    )
    assert set(tmp_path.glob("load_day=2024-10-03/*")) == unaffected_files


@pytest.mark.parametrize("rows", [[], [{}, {"etl_date": "2024-10-01", "url": "a"}]])
def test_erasure_is_noop_without_deletion_notices(spark, tmp_path, rows):
    lake = Lake(spark, str(tmp_path))
    lake.add(make_df(spark, "post_lake", rows), "first")
    paths_before = set(tmp_path.rglob("*"))
    lake.erase_deleted_posts()
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("foreign", ["_spark_metadata", "hour=1"])
def test_write_rejects_incompatible_directory_layout(spark, tmp_path, foreign):
    (tmp_path / foreign).mkdir()
    with pytest.raises(ValueError, match="another layout"):
        Lake(spark, str(tmp_path)).replace_days(make_df(spark, "post_lake", [{}]))


def test_journal_tracks_entry_count_and_unfinished_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for i in range(10):
        assert (journal.count(), journal.unfinished()) == (i, None)
        journal.add(name=f"a/{i}")
        assert journal.unfinished() == {"name": f"a/{i}"}
        journal.mark_finished(f"a/{i}")
