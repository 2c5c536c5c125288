"""Streaming consumers produce the same result regardless of message batching or where the job fails."""

import json
import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postlake.jobs.refresh import AUTHOR_COUNTS, DAY_COUNTS, rebuild_statistics
from postlake.plans import live
from postlake.schemas import POST_KEY
from postlake.sources.batches import BatchStore, KeyedTable
from postlake.sources.datasets import post_lake, read_table, get_table_path
from postlake.sources.topics import read_message_stream
from postlake.sources.warehouse import Warehouse
from postlake.streaming.activity import (
    DailyStatistics,
    IncrementalStatistics,
    SlidingActivity,
)
from postlake.streaming.loaders import LakeLoader, SearchLoader
from postlake.streaming.posts import (
    CurrentPosts,
    RepeatRemoval,
    RisingPosts,
    SearchAlerts,
)
from postlake.streaming.sessions import AuthorSessions
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.stops import delete_last_checkpoint_commit, stopping, unreadable
from tests.tables import START_SECONDS, make_df, land_file, make_message


def make_shuffled_batches(data_dir: str) -> list[list[dict]]:
    messages = pq.read_table(get_table_path(data_dir, "topic_messages")).to_pylist()
    random.Random(7).shuffle(messages)
    return [messages[start::3] for start in range(3)]


def consume_with_failures(
    spark, base_dir: Path, consumer_factory, batches: list[list[dict]]
):
    """Consume three batches, deleting the first's checkpoint commit and failing the second after its first write."""

    def run_consumer(batch: list[dict] | None = None):
        if batch is not None:
            land_file(base_dir / "messages", "topic_messages", batch)
        return consumer_factory(spark, str(base_dir / "job")).run(
            read_message_stream(spark, str(base_dir / "messages"))
        )

    run_consumer(batches[0])
    delete_last_checkpoint_commit(base_dir / "job")
    run_consumer()
    with stopping(BatchStore, "write", after=True):
        run_consumer(batches[1])
    return run_consumer(batches[2])


@pytest.mark.parametrize(
    ("consumer", "sql"),
    [
        (SearchLoader, live.CURRENT_DOCUMENTS_SQL),
        (DailyStatistics, live.DAILY_MESSAGES_SQL),
        (SlidingActivity, live.SLIDING_WINDOWS_SQL),
        (AuthorSessions, live.AUTHOR_SESSIONS_SQL),
        (RisingPosts, live.RISING_POSTS_SQL),
    ],
    ids=["search", "daily", "sliding", "sessions", "rising"],
)
def test_results_are_independent_of_batching_and_failures(
    spark, tmp_path, awkward_dir, consumer, sql
):
    assert_matches_sql(
        consume_with_failures(
            spark, tmp_path, consumer, make_shuffled_batches(awkward_dir)
        ),
        sql,
        awkward_dir,
    )


def test_search_alerts_are_emitted_exactly_once(spark, tmp_path, awkward_dir):
    searches_df = read_table(spark, awkward_dir, "saved_searches")
    batches = make_shuffled_batches(awkward_dir)
    alerts_df = consume_with_failures(
        spark,
        tmp_path,
        lambda session, root: SearchAlerts(session, root, searches_df),
        batches,
    )
    assert_matches_sql(alerts_df, live.SEARCH_ALERTS_SQL, awkward_dir)


def test_deduplicator_emits_each_post_exactly_once(spark, tmp_path, awkward_dir):
    batches = make_shuffled_batches(awkward_dir)
    deduplicated_df = consume_with_failures(spark, tmp_path, RepeatRemoval, batches)

    assert_same_rows(
        deduplicated_df.select(*POST_KEY),
        [row[:4] for row in fetch_sql_rows(live.FIRST_MESSAGES_SQL, awkward_dir)],
    )
    values_by_offset = {
        row["msg_offset"]: row["msg_value"] for batch in batches for row in batch
    }
    for row in deduplicated_df.collect():
        payload = json.loads(values_by_offset[row.msg_offset])
        assert (row.url, row.title, row.score) == (
            payload.get("URL"),
            payload.get("TITLE"),
            payload.get("SCORE"),
        )


def test_lake_loader_writes_exactly_once_and_stores_rejects(spark, tmp_path):
    loader = LakeLoader(spark, str(tmp_path / "job"))
    messages_dir = tmp_path / "messages"
    # The truncated JSON payload is synthetic.
    land_file(
        messages_dir,
        "topic_messages",
        [
            make_message(1, score=1),
            make_message(2, score=1),
            {**make_message(3), "msg_value": '{"TS'},
        ],
    )
    loader.run(read_message_stream(spark, str(messages_dir)))
    delete_last_checkpoint_commit(loader.root)
    land_file(messages_dir, "topic_messages", [make_message(4, minutes=-3000, score=2)])
    for _ in range(2):
        lake_df = loader.run(read_message_stream(spark, str(messages_dir)))

    assert_same_rows(lake_df.select("score"), [(1.0,), (1.0,), (2.0,)])
    partitions = {
        partition_dir.name
        for partition_dir in Path(loader.lake.path).glob("load_day=*")
    }
    assert partitions == {"load_day=2024-10-31", "load_day=2024-11-02"}
    assert_same_rows(
        loader.rejects().select("topic", "msg_offset", "msg_value"),
        [("boats", 3, '{"TS')],
    )


def test_search_loader_stores_rejects(spark, tmp_path):
    loader = SearchLoader(spark, str(tmp_path / "job"))
    messages_dir = land_file(
        tmp_path / "messages",
        "topic_messages",
        [make_message(1), {**make_message(2), "msg_value": "[]"}],
    )
    assert loader.run(read_message_stream(spark, messages_dir)).count() == 1
    assert_same_rows(
        loader.rejects().select("topic", "msg_offset", "msg_value"),
        [("boats", 2, "[]")],
    )


def test_running_consumer_ingests_new_files_and_stops_cleanly_on_failure(
    spark, tmp_path
):
    messages_dir = land_file(
        tmp_path / "messages", "topic_messages", [make_message(1, url="first")]
    )

    class FailingSearchLoader(SearchLoader):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("disk gone")
            land_file(
                tmp_path / "messages", "topic_messages", [make_message(2, url="second")]
            )

    loader = FailingSearchLoader(spark, str(tmp_path / "job"))
    with pytest.raises(StreamingQueryException, match="disk gone"):
        loader.run(read_message_stream(spark, messages_dir), every="1 second")
    assert_same_rows(loader.read().select("url"), [("first",), ("second",)])
    assert not spark.streams.active


def apply_batches(spark, consumer, *batches: list[dict]) -> None:
    for batch_id, batch in enumerate(batches):
        consumer.apply(make_df(spark, "topic_messages", batch), batch_id)


def test_bulk_files_contain_only_documents_changed_by_batch(spark, tmp_path):
    loader = SearchLoader(spark, str(tmp_path))
    first_batch = [
        make_message(5, url="a", title="kept"),
        make_message(6, url="b", title="replaced"),
    ]
    apply_batches(
        spark,
        loader,
        first_batch,
        [make_message(1, url="a", title="late"), make_message(7, url="b")],
    )

    second_batch_dir = Path(loader.bulk_files.path_of(1))
    lines = [
        line
        for file in second_batch_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    action, document = map(json.loads, lines)
    assert (action["index"]["version"], document["url"], document["title"]) == (
        7,
        "b",
        None,
    )
    assert_same_rows(loader.read().select("url", "title"), [("a", "kept"), ("b", None)])


def test_late_story_merges_two_sessions(spark, tmp_path):
    sessions = AuthorSessions(spark, str(tmp_path))
    first_batch = [
        make_message(i, user_name="ada", ts=START_SECONDS + seconds)
        for i, seconds in enumerate([-9000, 0, 3600, 5401])
    ]
    apply_batches(spark, sessions, first_batch)
    assert sessions.read().count() == 4

    apply_batches(
        spark,
        sessions,
        first_batch,
        [make_message(9, "knots", user_name="ada", ts=START_SECONDS + 1800)],
    )
    assert collect_rows(
        sessions.read().orderBy("first_at").select("stories", "topics")
    ) == [(1, 1), (3, 2), (1, 1)]


def test_rising_post_is_removed_when_score_gain_slows(spark, tmp_path):
    rising_posts = RisingPosts(spark, str(tmp_path))
    first_batch = [
        make_message(1, minutes=0, score=0),
        make_message(2, minutes=60, score=5),
    ]
    apply_batches(spark, rising_posts, first_batch)
    assert_same_rows(rising_posts.read().select("gain_per_hour"), [(5.0,)])

    apply_batches(
        spark, rising_posts, first_batch, [make_message(3, minutes=120, score=9)]
    )
    assert rising_posts.read().count() == 0


def test_late_message_is_counted_without_overwriting_newer_state(spark, tmp_path):
    posts = CurrentPosts(spark, str(tmp_path))
    lake_rows = [
        {
            "topic": "boats",
            "url": url,
            "ts": "5",
            "score": 7,
            "etl_date": "2024-11-02 23:00:00",
        }
        for url in "abc"
    ]
    first_batch = [
        make_message(1, url="a", ts=5.5, score=1),
        make_message(2, minutes=90, url="b", ts=5, score=2),
    ]
    second_batch = [
        make_message(3, minutes=70, url="b", ts=5, score=3),
        make_message(4, url="d"),
    ]
    with pytest.raises(ValueError, match="needs the lake"):
        apply_batches(spark, posts, first_batch)
    for _ in range(2):
        posts.load_lake(make_df(spark, "post_lake", lake_rows))
        apply_batches(spark, posts, first_batch, second_batch)

    expected = [
        ("a", 7.0, 2, "both"),
        ("b", 2.0, 3, "both"),
        ("c", 7.0, 1, "lake"),
        ("d", None, 1, "messages"),
    ]
    assert_same_rows(
        posts.read().select("url", "score", "sightings", "origin"), expected
    )


def test_incremental_statistics_match_full_rebuild(
    spark, tmp_path, awkward_dir, open_warehouse
):
    def make_consumer(session, root):
        return IncrementalStatistics(session, root, open_warehouse())

    make_consumer(spark, str(tmp_path / "job")).load_lake(post_lake(spark, awkward_dir))
    unaffected_files = set(
        (tmp_path / "warehouse" / DAY_COUNTS.name / "date=2024-11-15").iterdir()
    )
    incremental_df = consume_with_failures(
        spark, tmp_path, make_consumer, make_shuffled_batches(awkward_dir)
    )

    loader = LakeLoader(spark, str(tmp_path / "landed"))
    loader.run(read_message_stream(spark, str(tmp_path / "messages")))
    lake_paths = [get_table_path(awkward_dir, "post_lake"), loader.lake.path]
    assert_same_rows(
        incremental_df,
        rebuild_statistics(
            Warehouse(spark, "recount", str(tmp_path / "recount")), lake_paths
        ).read(),
    )
    assert all(file.exists() for file in unaffected_files)


def test_keyed_table_matches_reference_dict_across_compaction_and_expiry(
    spark, tmp_path
):
    columns = {"day": "date", "name": "string", "value": "bigint"}
    table = KeyedTable(
        spark, str(tmp_path), columns, ["day", "name"], F.col("day"), fold_every=2
    )
    keys = [
        (day, name)
        for day in (None, date(1970, 1, 1), date(2024, 1, 1))
        for name in (None, "", "a")
    ]
    rng, expected = random.Random(3), {}

    def to_df(rows):
        return spark.createDataFrame(rows, "day date, name string, value bigint")

    for batch_id in range(7):
        delete_keys, upsert_keys, lookup_keys = (rng.sample(keys, 3) for _ in range(3))
        expected_lookup = [
            (*key, expected[key]) for key in lookup_keys if key in expected
        ]
        table.upsert(
            to_df([(*key, batch_id) for key in upsert_keys]),
            batch_id,
            removed=to_df([(*key, 0) for key in delete_keys]),
        )
        table.upsert(to_df([(*key, -1) for key in keys]), batch_id)
        for path in table.expired_paths():
            shutil.rmtree(path)

        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        } | dict.fromkeys(upsert_keys, batch_id)
        assert_same_rows(
            table.lookup(to_df([(*key, 0) for key in lookup_keys]), before=batch_id),
            expected_lookup,
        )
        assert_same_rows(
            table.read(), [(*key, value) for key, value in expected.items()]
        )
    assert len(list(tmp_path.glob("changes/*/batch-*"))) <= 4
    assert len(list(tmp_path.glob("days/*/day_number=*"))) <= 6


def test_compaction_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark,
            str(tmp_path),
            {"day": "date", "value": "int"},
            ["day"],
            F.col("day"),
            fold_every=1,
        )

    def make_daily_df(value: int, *days: int):
        return spark.createDataFrame(
            [(date(1970, 1, day), value) for day in days], "day date, value int"
        )

    open_table().load(make_daily_df(0, 2, 3))
    (unaffected_file,) = tmp_path.glob("days/*/day_number=1/*.parquet")
    with unreadable(unaffected_file):
        for batch_id in (1, 2, 3):
            assert (
                open_table().lookup(make_daily_df(0, 3)).first().value == batch_id - 1
            )
            open_table().upsert(make_daily_df(batch_id, 3), batch_id)

    assert list(tmp_path.glob("days/*/day_number=1/*.parquet")) == [unaffected_file]
    assert len(open_table().expired_paths()) == 2
    for path in open_table().expired_paths():
        shutil.rmtree(path)
    assert_same_rows(
        open_table().read(), [(date(1970, 1, 2), 0), (date(1970, 1, 3), 3)]
    )


def test_session_batch_reads_only_its_partitions_when_session_spans_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable.__init__, "__defaults__", (1,))
    sessions = AuthorSessions(spark, str(tmp_path))
    midnight = 10 * 86_400
    batches = [
        [make_message(i, user_name="ada", ts=midnight + seconds)]
        for i, seconds in enumerate([-1, 0, 1800])
    ]
    apply_batches(spark, sessions, *batches[:2])
    posts_file, partial_sessions_file = tmp_path.glob("*/days/*/day_number=9/*.parquet")
    with unreadable(posts_file), unreadable(partial_sessions_file):
        sessions.apply(make_df(spark, "topic_messages", batches[2]), 2)
    assert_same_rows(sessions.read().select("stories"), [(3,)])


def test_statistics_batch_skips_author_totals_for_other_days(
    spark, tmp_path, open_warehouse
):
    warehouse = open_warehouse()
    statistics = IncrementalStatistics(spark, str(tmp_path / "job"), warehouse)
    statistics.load_lake(
        make_df(
            spark,
            "post_lake",
            [{"user_name": name, "etl_date": "1970-01-02"} for name in "ab"],
        )
    )
    (earlier_totals_file,) = tmp_path.glob("job/totals/days/*/day_number=1/*.parquet")
    with unreadable(earlier_totals_file):
        apply_batches(spark, statistics, [make_message(1, user_name="a")])

    assert not (tmp_path / "warehouse" / AUTHOR_COUNTS.name).exists()
    assert_same_rows(warehouse.read(AUTHOR_COUNTS), [("a", 2), ("b", 1)])


@pytest.mark.parametrize("consumer", [SlidingActivity, AuthorSessions])
def test_out_of_range_creation_timestamps_are_rejected(spark, tmp_path, consumer):
    job = consumer(spark, str(tmp_path))
    apply_batches(
        spark,
        job,
        [
            make_message(i, user_name="ada", ts=ts)
            for i, ts in enumerate([5, None, 1e15, -1e300])
        ],
    )
    assert_same_rows(job.rejects().select("msg_offset"), [(2,), (3,)])


def test_batch_without_success_marker_is_ignored(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), {"id": "bigint"})
    store.write(spark.range(5), 0)
    Path(store.paths()[0], "_SUCCESS").unlink()
    assert store.read().count() == 0

    store.write(spark.range(2), 0)
    assert store.read().count() == 2
