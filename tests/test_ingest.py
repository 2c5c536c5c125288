"""Tests for fetching and publishing. Tokens, URLs and malformed response bodies are synthetic."""

import io
import json
import re
import urllib.error
import urllib.parse
import urllib.request
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postlake.operators.listings import explode_hits, get_rejected_records
from postlake.operators.messages import decode_messages, audit_message_schema
from postlake.operators.polls import build_poll_requests
from postlake.plans import collection
from postlake.schemas import HIT_FIELDS, POST_FIELDS
from postlake.sources.search_service import SearchService, http_get, save_responses
from postlake.sources.topics import (
    REJECTED_CHANNEL,
    KafkaTopics,
    TopicFolder,
    from_kafka,
    to_kafka,
)
from postlake.streaming.ingest import publish_responses, responses_to_records
from postlake.streaming.posts import SearchAlerts
from tests.compare import assert_same_rows
from tests.stops import delete_last_checkpoint_commit, stopping
from tests.tables import (
    START,
    make_df,
    make_hit,
    land_file,
    make_listing,
    make_response,
)


@pytest.fixture
def topics(spark, tmp_path) -> TopicFolder:
    return TopicFolder(spark, str(tmp_path / "topics"))


def make_runs_df(spark, *keyword_lists: str):
    rows = [
        {"run_id": i, "started_at": START, "keywords": keywords}
        for i, keywords in enumerate(keyword_lists, 1)
    ]
    return make_df(spark, "poll_runs", rows)


def test_message_has_exactly_13_fields_including_nulls(tmp_path, topics):
    text_fields = {"title": "First\ncar", "selftext": "see /r/cars"}
    body = make_listing(
        make_hit(**text_fields, created=1729555200.0, score="10", url="x/r/y", id="q")
    )
    publish_responses(
        land_file(tmp_path / "saved", "search_responses", [make_response(1, body)]),
        topics,
    )

    (message,) = topics.read().collect()
    payload = json.loads(message.msg_value)
    assert message.msg_key == "data"
    assert list(payload) == [name.upper() for name in POST_FIELDS]
    cleaned_fields = {"TITLE": "First car", "TEXT": "see /cars"}
    expected_non_null = {
        **cleaned_fields,
        "TS": 1729555200.0,
        "VOTE_RATIO": 0.5,
        "SCORE": 10.0,
        "URL": "x/r/y",
    }
    assert {
        name: value for name, value in payload.items() if value is not None
    } == expected_non_null


def test_encode_decode_round_trip_is_lossless(spark, any_dir):
    columns = ["response_id", "position", "topic", *POST_FIELDS]
    decoded_df = decode_messages(collection.message_encode(spark, any_dir))
    assert_same_rows(
        decoded_df.select(*columns),
        collection.post_format(spark, any_dir).select(*columns),
    )


def test_rejects_retain_payload_and_do_not_block_valid_records(tmp_path, topics):
    invalid_hit = make_hit(score="hidden", extra={"kept": True})
    bodies = [
        "<html>",
        make_listing(make_hit(), invalid_hit, make_hit()),
        make_listing(),
        None,
    ]
    responses = [make_response(i, body) for i, body in enumerate(bodies, 1)]
    publish_responses(
        land_file(tmp_path / "saved", "search_responses", responses), topics
    )

    assert_same_rows(topics.read().select("response_id", "position"), [(2, 0), (2, 2)])
    rejects = {
        (row.response_id, row.position, row.reason): row.payload
        for row in topics.rejects().collect()
    }
    assert json.loads(rejects.pop((2, 1, "score"))) == invalid_hit
    assert rejects == {(1, None, "no_listing"): "<html>", (4, None, "no_listing"): None}


def test_each_keyword_maps_to_distinct_channel(tmp_path, topics):
    keywords = [
        "boats",
        "Boats",
        " boats",
        "",
        "007",
        "../x",
        "é" * 300,
        REJECTED_CHANNEL,
    ]
    responses = [
        make_response(i, make_listing(make_hit()), keyword)
        for i, keyword in enumerate(keywords)
    ]
    publish_responses(
        land_file(tmp_path / "saved", "search_responses", responses), topics
    )

    assert_same_rows(
        topics.read().select("topic"), [(keyword,) for keyword in keywords]
    )
    assert len(
        {path.name.lower() for path in Path(topics.path).glob("messages/channel=*")}
    ) == len(keywords)


@pytest.mark.parametrize(
    ("with_runs", "keywords", "published"),
    [(True, None, "a"), (True, "b,c", "bc"), (False, "c", "c"), (False, None, "abc")],
)
def test_explicit_keywords_override_run_keywords(
    spark, tmp_path, topics, with_runs, keywords, published
):
    responses_dir = land_file(
        tmp_path / "saved",
        "search_responses",
        [make_response(i, make_listing(make_hit()), t) for i, t in enumerate("abc")],
    )
    publish_responses(
        responses_dir,
        topics,
        make_runs_df(spark, "a,a") if with_runs else None,
        keywords,
    )
    assert_same_rows(topics.read().select("topic"), [(topic,) for topic in published])


def test_publish_is_idempotent_across_restarts(tmp_path, topics):
    responses_dir = land_file(
        tmp_path / "saved",
        "search_responses",
        [make_response(1, make_listing(make_hit())), make_response(2, "")],
    )
    publish_responses(responses_dir, topics)
    delete_last_checkpoint_commit(topics.path)
    land_file(
        tmp_path / "saved",
        "search_responses",
        [make_response(3, make_listing(make_hit()), "new topic")],
    )
    publish_responses(responses_dir, topics)
    publish_responses(responses_dir, topics)

    assert_same_rows(topics.read().select("response_id"), [(1,), (3,)])
    assert topics.rejects().count() == 1


def test_filtered_out_responses_are_published_once_when_later_requested(
    tmp_path, topics
):
    responses_dir = land_file(
        tmp_path / "saved",
        "search_responses",
        [make_response(i, make_listing(make_hit()), t) for i, t in enumerate("abcd")],
    )
    publish_responses(responses_dir, topics, keywords="a")
    with stopping(TopicFolder, "publish", after=True):
        publish_responses(responses_dir, topics, keywords="a,b")
    delete_last_checkpoint_commit(topics.path)
    publish_responses(responses_dir, topics, keywords="a,b,c")
    assert_same_rows(topics.read().select("topic"), [("a",), ("b",), ("c",)])


def test_late_arriving_run_loses_no_responses(spark, tmp_path, topics):
    responses_dir = land_file(
        tmp_path / "saved",
        "search_responses",
        [make_response(i, make_listing(make_hit()), run_id=i) for i in (1, 2)],
    )
    publish_responses(responses_dir, topics, make_runs_df(spark, "boats"))
    publish_responses(responses_dir, topics, make_runs_df(spark, "boats", "boats"))
    assert_same_rows(topics.read().select("response_id"), [(1,), (2,)])


def test_offsets_are_unique_and_increase_in_arrival_order(spark, tmp_path, topics):
    tied_responses = [
        make_response(2, make_listing(make_hit(title="sail"), make_hit())),
        make_response(1, make_listing(make_hit(title="oar"))),
    ]
    publish_responses(
        land_file(tmp_path / "saved", "search_responses", tied_responses), topics
    )
    late_response = make_response(
        0, make_listing(make_hit()), fetched_at=START - timedelta(days=1)
    )
    publish_responses(
        land_file(tmp_path / "saved", "search_responses", [late_response]), topics
    )

    by_offset = {
        row.msg_offset: (row.response_id, row.position)
        for row in topics.read().collect()
    }
    assert [by_offset[offset] for offset in sorted(by_offset)] == [
        (1, 0),
        (2, 0),
        (2, 1),
        (0, 0),
    ]
    searches_df = make_df(
        spark,
        "saved_searches",
        [{"search_id": 1, "terms": "oar sail", "match_mode": "all"}],
    )
    assert (
        SearchAlerts(spark, str(tmp_path / "alerts"), searches_df)
        .run(topics.stream())
        .count()
        == 0
    )


def test_invalid_child_is_isolated_and_spoofed_end_marker_is_rejected(spark):
    duplicate_key_body = make_listing(
        make_hit(title="good", extra={"k": 1, "twice": 2}, wls="high"), 7
    ).replace("twice", "k")
    bodies = [
        duplicate_key_body,
        make_listing(make_hit()) + '],"seal":0} junk',
        make_listing(json.dumps(make_hit())),
    ]
    responses_df = make_df(
        spark,
        "search_responses",
        [make_response(i, body) for i, body in enumerate(bodies)],
    )

    rejects_df = get_rejected_records(responses_df).select(
        "response_id", "position", "reason"
    )
    assert_same_rows(
        rejects_df, [(0, 1, "title"), (1, None, "no_listing"), (2, 0, "title")]
    )
    hits_df = explode_hits(responses_df)
    assert set(HIT_FIELDS) <= set(hits_df.columns)
    assert_same_rows(
        hits_df.select("response_id", "title", "score"),
        [(0, "good", "1"), (0, None, None), (2, None, None)],
    )


def test_schema_audit_inspects_only_top_level_fields(spark):
    payload = r'{"TITLE":"t","X":{"k":1,"k":2},"a\"b":"1","n":-1e3,"q":"{","e":"","f":false,"l":[],"z":null}'
    messages_df = make_df(
        spark, "topic_messages", [{"topic": "boats", "msg_value": payload}]
    )
    string_fields = dict.fromkeys(["TITLE", 'a"b', "q", "e"], "string")
    expected = {
        **string_fields,
        "X": "object",
        "n": "number",
        "f": "boolean",
        "l": "array",
        "z": "null",
    }
    assert_same_rows(
        audit_message_schema(messages_df)
        .filter("kind <> 'missing'")
        .select("member", "kind"),
        list(expected.items()),
    )


def test_write_failure_fails_run_and_next_run_recovers(tmp_path, topics):
    responses_dir = land_file(
        tmp_path / "saved",
        "search_responses",
        [make_response(i, make_listing(make_hit()), t) for i, t in enumerate("ab")],
    )
    blocking_file = Path(topics.path, "messages", "channel=b")
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    with pytest.raises(StreamingQueryException):
        publish_responses(responses_dir, topics)
    assert topics.read().count() == 0

    blocking_file.unlink()
    publish_responses(responses_dir, topics)
    assert_same_rows(topics.read().select("topic"), [("a",), ("b",)])


def test_records_round_trip_through_kafka_format(spark):
    responses = [
        make_response(1, make_listing(make_hit()), "boats"),
        make_response(2, make_listing(make_hit(title="é")), " Odd one"),
    ]
    records_df = responses_to_records(make_df(spark, "search_responses", responses))
    produced_df = to_kafka(records_df, 3, prefix="posts.")
    consumed_df = produced_df.withColumns(
        {"offset": F.lit(7), "partition": F.lit(0), "timestamp": F.current_timestamp()}
    )

    assert all(
        row.topic.replace(".", "").replace("_", "").isalnum()
        for row in produced_df.collect()
    )
    columns = ["topic", "published_at", "msg_key", "msg_value"]
    assert_same_rows(
        from_kafka(consumed_df).select(*columns), records_df.select(*columns)
    )


def test_hot_topic_uses_all_kafka_partitions_and_each_post_maps_to_one(spark):
    responses = [
        make_response(
            score, make_listing(*(make_hit(url=str(i), score=score) for i in range(40)))
        )
        for score in (1, 2)
    ]
    kafka_rows = to_kafka(
        responses_to_records(make_df(spark, "search_responses", responses)),
        partitions=4,
    ).collect()
    assert {(row.key, row.partition) for row in kafka_rows} == {
        ("data", partition) for partition in range(4)
    }
    assert (
        len({(json.loads(row.value)["URL"], row.partition) for row in kafka_rows}) == 40
    )


def test_kafka_subscription_matches_all_keywords_and_excludes_rejects(spark):
    responses = [
        make_response(i, make_listing(make_hit(), None), topic)
        for i, topic in enumerate(["boats", "лодки", "", REJECTED_CHANNEL])
    ]
    kafka_rows = to_kafka(
        responses_to_records(make_df(spark, "search_responses", responses)), 1
    ).collect()
    pattern = KafkaTopics(spark, "broker.example:9092", "unused").pattern
    assert (
        sorted(row.key for row in kafka_rows if re.fullmatch(pattern, row.topic))
        == ["data"] * 4
    )


def test_each_keyword_is_fetched_once_and_saved_for_every_run(spark, tmp_path):
    request_log = tmp_path / "calls"
    responses_dir = str(tmp_path / "saved")

    def fake_transport(url, headers, timeout):
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        with request_log.open("a") as log:
            log.write(json.dumps([query, headers["Authorization"]]) + "\n")
        return (None, None) if query["q"] == "r/slow" else (200, query["q"])

    service = SearchService(
        "https://forum.example/search",
        "made-up",
        pause=0,
        attempts=1,
        transport=fake_transport,
    )
    for keyword_lists in (["a&b,slow,a&b", "a&b"], ["a&b,slow,a&b", "a&b", "é"]):
        save_responses(
            build_poll_requests(make_runs_df(spark, *keyword_lists)),
            service,
            responses_dir,
        )

    requests = sorted(map(json.loads, request_log.read_text().splitlines()), key=str)
    assert requests == [
        [{"q": q, "limit": "100", "sort": "new"}, "Bearer made-up"]
        for q in ("r/a&b", "r/slow", "r/é")
    ]
    responses_df = spark.read.parquet(responses_dir)
    expected = [
        (1, "a&b", 200, "r/a&b"),
        (1, "slow", None, None),
        (2, "a&b", 200, "r/a&b"),
        (3, "é", 200, "r/é"),
    ]
    assert_same_rows(
        responses_df.select("run_id", "topic", "http_status", "body"), expected
    )
    assert responses_df.select("response_id").distinct().count() == 4


def test_leftover_task_output_from_killed_fetch_is_not_committed(spark, tmp_path):
    responses_dir = tmp_path / "saved"
    land_file(
        responses_dir / "_temporary/0/task_202410220100_0001_m_000000",
        "search_responses",
        [make_response(1, "", "boats")],
    )
    service = SearchService(
        "https://forum.example/search",
        "made-up",
        pause=0,
        transport=lambda *_: (200, "new"),
    )
    save_responses(
        build_poll_requests(make_runs_df(spark, "boats")), service, str(responses_dir)
    )
    assert_same_rows(spark.read.parquet(str(responses_dir)).select("body"), [("new",)])


@pytest.mark.parametrize(
    ("statuses", "final"),
    [([429, None, 200], 200), ([401], 401), ([503, 503, 503], 503)],
)
def test_retries_only_transient_failures(statuses, final):
    pending_statuses = list(statuses)

    def fake_transport(url, headers, timeout):
        return pending_statuses.pop(0), ""

    service = SearchService(
        "https://forum.example/search", "made-up", pause=0, transport=fake_transport
    )
    assert service.newest("boats") == (final, "")
    assert not pending_statuses
    assert "made-up" not in repr(service)


def test_http_get_returns_errors_and_timeouts_without_raising(monkeypatch):
    errors = [
        urllib.error.HTTPError(
            "https://forum.example", 429, "", {}, io.BytesIO(b"slow down")
        ),
        TimeoutError(),
    ]

    def fake_urlopen(request, timeout):
        assert request.unredirected_hdrs == {"Authorization": "Bearer made-up"}
        raise errors.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    responses = [
        http_get("https://forum.example", {"Authorization": "Bearer made-up"}, 1)
        for _ in range(2)
    ]
    assert responses == [(429, "slow down"), (None, None)]
