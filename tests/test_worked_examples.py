"""Tests for non-trivial operators, using examples small enough to verify by hand."""

import math
from datetime import date, datetime, timedelta

from postlake.operators import (
    audience,
    deliveries,
    messages,
    polls,
    posts,
    rollups,
    search,
    topics,
    vocabulary,
)
from tests.compare import assert_same_rows
from tests.tables import (
    START,
    make_df,
    make_hit,
    make_listing,
    make_message,
    make_response,
)


def october_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 10, day, hour)


def make_lake_df(spark, columns: str, rows):
    return make_df(
        spark, "post_lake", [dict(zip(columns.split(), row)) for row in rows]
    )


def make_saved_search_df(spark, terms: str):
    return make_df(spark, "saved_searches", [{"search_id": 1, "terms": terms}])


def test_reverted_text_creates_revision_but_unchanged_text_does_not(spark):
    observations = [
        (1, 5, "A"),
        (1, 6, "A"),
        (2, 0, "A"),
        (4, 1, "A"),
        (4, 2, "A"),
        (4, 2, "B"),
        (5, 3, "B"),
        (9, 0, "A"),
    ]
    lake_df = make_lake_df(
        spark,
        "etl_date title text",
        [
            (str(october_datetime(day, hour)), "", text)
            for day, hour, text in observations
        ],
    )

    expected = [
        (1, "A", october_datetime(1, 5), october_datetime(4, 2)),
        (2, "B", october_datetime(4, 2), october_datetime(9)),
        (3, "A", october_datetime(9), None),
    ]
    assert_same_rows(
        posts.build_post_revisions(lake_df).select(
            "revision", "text", "valid_from", "valid_to"
        ),
        expected,
    )


def test_score_trajectory_uses_max_score_per_timestamp(spark):
    observations = [(0, 1), (0, 2), (1, 9), (2, 9), (4, 8), (5, None)]
    lake_df = make_lake_df(
        spark,
        "etl_date score",
        [(str(october_datetime(1, hour)), score) for hour, score in observations],
    )

    expected = (
        4,
        october_datetime(1),
        2.0,
        october_datetime(1, 4),
        8.0,
        october_datetime(1, 1),
        9.0,
        1.5,
    )
    assert_same_rows(
        posts.compute_score_trajectories(lake_df), [(None, None, None, None, *expected)]
    )


def test_lag_percentiles_are_exact_across_buckets(spark):
    lags = [-70_000, -1, *range(65_530, 65_545), 86_400, 86_401, 900_000]
    load_ts = 1729555200
    lake_df = make_lake_df(
        spark, "etl_date ts", [("2024-10-22", str(load_ts - lag)) for lag in lags]
    )
    assert_same_rows(
        topics.compute_load_lag(lake_df), [(None, 20, lags[9], lags[18], 900_000, 2)]
    )


def test_count_equal_to_threshold_is_not_a_spike(spark):
    # Hourly counts of 0 and 2 have a mean of 1 and a standard deviation of 1, so the threshold is 4.
    hourly_counts = {"on": [0, 2, 4], "above": [0, 2, 5]}
    rows = [
        (topic, str(hour * 3600 + second))
        for topic, counts in hourly_counts.items()
        for hour, count in enumerate(counts)
        for second in range(count)
    ]
    spikes_df = topics.detect_volume_spikes(
        make_lake_df(spark, "topic ts", rows), baseline_hours=2, min_posts=3
    )
    assert_same_rows(spikes_df, [("above", datetime(1970, 1, 1, 2), 5, 1.0, 1.0)])


def test_subscriber_growth_forward_fills_missing_days(spark):
    observations = [
        (october_datetime(1, 1), 50),
        (october_datetime(1, 2), 10),
        (october_datetime(3), 14),
    ]
    lake_df = make_lake_df(
        spark,
        "subreddit etl_date subreddit_subscriber_count",
        [("a", str(loaded_at), count) for loaded_at, count in observations],
    )

    expected = [(1, True, 10, None), (2, False, 10, 0), (3, True, 14, 4)]
    assert_same_rows(
        audience.subscriber_growth(lake_df),
        [("a", date(2024, 10, day), *rest) for day, *rest in expected],
    )


def test_phrase_matches_can_overlap_but_cannot_span_title_and_text(spark):
    lake_df = make_lake_df(
        spark,
        "url title text",
        [("overlapping", "Row, row", "row row row"), ("split", "we row", "row on")],
    )
    matches_df = search.phrase_search(lake_df, make_saved_search_df(spark, "row ROW"))
    assert_same_rows(matches_df.select("url", "occurrences"), [("overlapping", 3)])


def test_bm25_corpus_statistics_include_empty_posts(spark):
    lake_df = make_lake_df(
        spark,
        "url text",
        [("hit", "oar oar sail mast"), ("miss", "rope knot"), ("empty", None)],
    )
    expected_relevance = math.log(1 + 2.5 / 1.5) * 2 / (2 + 1.2 * (0.25 + 0.75 * 4 / 2))
    ranked_df = search.ranked_search(lake_df, make_saved_search_df(spark, "oar"))
    assert_same_rows(
        ranked_df.select("rank", "url", "relevance"), [(1, "hit", expected_relevance)]
    )


def test_coverage_gap_is_measured_from_newest_hit_across_previous_pages(spark):
    pages = [(100, 500), (1, 300), (100, 500), (100, 800), (99, 900)]
    responses = [
        make_response(
            response_id,
            make_listing(*[make_hit(created=created)] * page_size),
            fetched_at=START + timedelta(hours=response_id // 2),
        )
        for response_id, (page_size, created) in enumerate(pages)
    ]
    runs_df = make_df(spark, "poll_runs", [{"run_id": 1, "collector_id": 7}])
    gaps_df = polls.find_coverage_gaps(
        runs_df, make_df(spark, "search_responses", responses)
    )
    assert_same_rows(gaps_df.select("response_id", "gap_seconds"), [(3, 300)])


def test_mention_matches_all_keywords_by_prefix(spark):
    runs_df = make_df(
        spark, "poll_runs", [{"run_id": 1, "keywords": "boats,Boatsheds,,sheds,knots"}]
    )
    responses_df = make_df(
        spark,
        "search_responses",
        [
            make_response(
                1, make_listing(make_hit(title="R/BOATSHEDS!", subreddit="Knots"))
            )
        ],
    )
    matches_df = polls.match_topics(runs_df, responses_df).select(
        "topic", "by_subreddit", "by_mention"
    )
    assert_same_rows(
        matches_df,
        [("boats", False, True), ("Boatsheds", False, True), ("knots", True, False)],
    )


def test_trending_word_lift_uses_seven_day_lookback(spark):
    text_counts = [(0, "oar", 2), (1, "oar", 1), (8, "Oar oar sail", 3), (8, "mast", 2)]
    rows = [
        (str(day * 86_400), f"{text}{i}", text)
        for day, text, count in text_counts
        for i in range(count)
    ]
    expected = [
        (date(1970, 1, 9), 1, "sail", 3, 0, 3.0),
        (date(1970, 1, 9), 2, "oar", 3, 1, 21 / 8),
    ]
    assert_same_rows(
        vocabulary.find_trending_words(make_lake_df(spark, "ts url text", rows * 2)),
        expected,
    )


def test_significant_word_is_more_frequent_in_topic_than_overall(spark):
    text_counts = [
        ("boats", "oar the", 3),
        ("boats", "the", 1),
        ("knots", "the oar", 1),
        ("knots", "the", 3),
    ]
    text_counts.append((None, "oar", 5))
    lake_df = make_lake_df(
        spark,
        "topic url title",
        [
            (topic, f"{text}{i}", text)
            for topic, text, count in text_counts
            for i in range(count)
        ],
    )
    assert_same_rows(
        vocabulary.find_significant_words(lake_df),
        [("boats", 1, "oar", 3, (3 / 4 - 1 / 2) * (3 / 4) / (1 / 2))],
    )


def test_retention_cohorts_start_on_monday(spark):
    monday_ts, week_seconds = 4 * 86_400, 7 * 86_400
    observations = [
        ("ada", monday_ts),
        ("ada", monday_ts + 2 * week_seconds),
        ("bo", monday_ts + week_seconds - 1),
        ("cy", monday_ts + week_seconds),
    ]
    lake_df = make_lake_df(
        spark,
        "user_name ts",
        [(name, str(ts)) for name, ts in [*observations, ("[deleted]", 0), (None, 0)]],
    )
    expected = [
        (date(1970, 1, 5), 0, 2, 1.0),
        (date(1970, 1, 5), 2, 1, 0.5),
        (date(1970, 1, 12), 0, 1, 1.0),
    ]
    assert_same_rows(audience.author_retention(lake_df), expected)


def test_activity_cube_distinguishes_null_group_from_subtotal(spark):
    observations = [
        ("a", "ada", 1),
        ("a", "ada", None),
        (None, "bo", 4),
        (None, None, 7),
    ]
    lake_df = make_lake_df(spark, "topic user_name score", observations)
    cube_df = rollups.build_activity_cube(lake_df)
    by_topic_df = cube_df.filter("NOT by_date AND NOT by_type").drop(
        "by_date", "by_type", "date", "subreddit_type"
    )
    assert_same_rows(
        by_topic_df,
        [(True, "a", 2, 1, 1.0), (True, None, 2, 1, 5.5), (False, None, 4, 2, 4.0)],
    )
    assert cube_df.count() == 12


def test_quality_report_counts_row_under_each_failed_check(spark):
    valid_row = ("2024-10-22", "5", "ada", 0, 1.0)
    invalid_row = ("2024-02-30", "12345678901", "[deleted]", None, 87.0)
    lake_df = make_lake_df(
        spark,
        "etl_date ts user_name score vote_ratio",
        [valid_row, invalid_row, invalid_row, (None, "5", "", 1, None)],
    )
    assert_same_rows(
        rollups.build_quality_report(lake_df), [(None, 4, 3, 2, 3, 2, 2, 1)]
    )


def test_poll_health_deduplicates_requests_and_ignores_unmatched_responses(spark):
    runs = [
        {"run_id": 1, "keywords": "a,a,b"},
        {"run_id": 2, "keywords": "b", "keyword_override": "a"},
    ]
    runs = make_df(spark, "poll_runs", [{**run, "started_at": START} for run in runs])
    response_specs = [
        (1, "a", make_listing(*[make_hit()] * 100)),
        (1, "a", make_listing()),
        (2, "a", "<html>"),
        (2, "b", make_listing(make_hit())),
    ]
    responses = [
        make_response(response_id, body, topic, run_id)
        for response_id, (run_id, topic, body) in enumerate(response_specs)
    ]
    responses_df = make_df(spark, "search_responses", responses)
    expected = [
        ("a", START.date(), 2, 0, 3, 1, 1, 1, 100),
        ("b", START.date(), 1, 1, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(polls.compute_poll_health(runs, responses_df), expected)


def test_schema_audit_distinguishes_null_from_missing_field(spark):
    message_rows = [
        make_message(1, score=1),
        make_message(2, "knots", 60, score=2.5),
        make_message(3, score=None),
        make_message(4),
    ]
    audit_df = messages.audit_message_schema(
        make_df(
            spark,
            "topic_messages",
            [*message_rows, {**make_message(5), "msg_value": "[]"}],
        )
    )
    start_time = START.replace(tzinfo=None)
    single_occurrence_rows = [
        (*field_and_type, 1, 1, start_time, start_time)
        for field_and_type in [
            ("SCORE", "null"),
            ("SCORE", "missing"),
            (None, "unreadable"),
        ]
    ]
    expected = [
        ("SCORE", "number", 2, 2, start_time, start_time + timedelta(hours=1)),
        *single_occurrence_rows,
    ]
    assert_same_rows(audit_df.filter("member IS NULL OR member = 'SCORE'"), expected)


def test_largest_subreddit_breaks_ties_by_name_ascending(spark):
    observations = [("b", 9), ("Z", 9), ("a", 3), (None, 99), ("c", None)]
    lake_df = make_lake_df(
        spark,
        "etl_date subreddit subreddit_subscriber_count",
        [("2024-10-22", *row) for row in observations],
    )
    assert_same_rows(
        rollups.get_largest_subreddit_per_day(lake_df),
        [(date(2024, 10, 22), None, "Z", 9)],
    )


def test_hit_timeline_matches_posts_on_latest_text(spark):
    observations = [
        ("a", 1, "oar", 1),
        ("a", 2, "edited", 2),
        ("b", 1, "", 1),
        ("b", 2, "Oar", 6),
        ("c", 1, "oar", None),
    ]
    rows = [
        (url, str(october_datetime(day)), text, score, "5", "ada")
        for url, day, text, score in observations
    ]
    lake_df = make_lake_df(spark, "url etl_date text score ts user_name", rows)
    timeline_df = search.build_hit_timeline(lake_df, make_saved_search_df(spark, "oar"))
    assert_same_rows(timeline_df, [(1, None, date(1970, 1, 1), 2, 1, 6.0)])


def test_newest_posts_are_ordered_by_numeric_timestamp_then_url(spark):
    observations = [
        ("z", "9"),
        (None, "10"),
        ("b", "10"),
        ("b", "10"),
        ("B", "010"),
        ("x", "soon"),
    ]
    newest_df = posts.get_newest_posts_per_topic(
        make_lake_df(spark, "topic url ts", [("boats", *row) for row in observations]),
        k=3,
    )
    assert_same_rows(newest_df.select("rank", "url"), [(1, "B"), (2, "b"), (3, None)])


def test_delivery_delay_uses_running_max_timestamp_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    message_rows = [
        make_message(10**exponent, minutes=minutes)
        for exponent, minutes in enumerate([0, 130, 70, 69.5, 0, 130])
    ]
    audit_df = deliveries.audit_deliveries(
        make_df(spark, "topic_messages", [*message_rows, make_message(5, "knots")])
    )
    saturday = date(2024, 11, 2)
    sunday = date(2024, 11, 3)
    expected = [
        ("boats", saturday, 4, 1, 3, 2, 7800.0),
        ("boats", sunday, 2, 1, 0, 0, 0.0),
    ]
    assert_same_rows(audit_df, [*expected, ("knots", saturday, 1, 0, 0, 0, 0.0)])


def test_load_outage_lists_files_that_first_loaded_affected_posts(spark):
    observations = [
        ("a", 0, 1, "f1"),
        ("b", 1, 4, "f2"),
        ("b", 1, 4, None),
        ("b", 1, 6, "f3"),
    ]
    observations += [("c", 2, 4, "f2"), ("d", 3, 4, "f2")]
    rows = [
        (url, str(created_hour * 3600), f"1970-01-01 0{load_hour}:30:00", filename)
        for url, created_hour, load_hour, filename in observations
    ]
    lake_df = make_lake_df(
        spark, "url ts etl_date filename", [*rows, ("e", "0", "1970-01-02", "f4")]
    )

    def from_epoch_hours(hours: float) -> datetime:
        return datetime(1970, 1, 1) + timedelta(hours=hours)

    expected = [
        (from_epoch_hours(2), from_epoch_hours(4), 2, "f2", 2, from_epoch_hours(4.5)),
        (from_epoch_hours(2), from_epoch_hours(4), 2, None, 1, from_epoch_hours(4.5)),
        (from_epoch_hours(5), from_epoch_hours(6), 1, None, 0, None),
    ]
    assert_same_rows(deliveries.find_load_outages(lake_df), expected)
