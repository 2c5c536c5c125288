"""Check each SQL-expressible plan against its reference query on the sample and edge-case datasets."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from postlake.plans import (
    collection,
    landing,
    live,
    networks,
    posts,
    search,
    statistics,
    trends,
    versions,
)
from tests.compare import assert_matches_sql

SQL_BY_PLAN = {
    collection.topic_list: collection.TOPIC_LIST_SQL,
    collection.listing_explode: collection.RAW_HITS_SQL,
    collection.text_clean: collection.CLEANED_WORDINGS_SQL,
    collection.post_format: collection.FLAT_POSTS_SQL,
    collection.topic_publish: collection.DELIVERY_REPORT_SQL,
    collection.hourly_ingest: collection.PUBLISHED_MESSAGES_SQL,
    collection.listing_rejects: collection.LISTING_REJECTS_SQL,
    collection.topic_match: collection.TOPIC_MATCH_SQL,
    collection.poll_health: collection.POLL_HEALTH_SQL,
    collection.poll_coverage_gaps: collection.COVERAGE_GAPS_SQL,
    landing.stream_to_lake: landing.LANDED_ROWS_SQL,
    landing.lake_write: landing.BACKFILLED_LAKE_SQL,
    landing.message_decode: landing.DECODED_MESSAGES_SQL,
    landing.message_schema_audit: landing.SCHEMA_AUDIT_SQL,
    landing.lake_conform: landing.CONFORMED_LAKE_SQL,
    landing.lake_compaction: landing.LAKE_BY_DAY_SQL,
    landing.lake_quality_report: landing.QUALITY_REPORT_SQL,
    landing.deleted_post_erasure: landing.ERASED_LAKE_SQL,
    landing.message_delivery_audit: landing.DELIVERY_FAULTS_SQL,
    landing.load_outages: landing.OUTAGES_SQL,
    statistics.posts_per_user: statistics.POSTS_PER_USER_SQL,
    statistics.posts_per_day: statistics.POSTS_PER_DAY_SQL,
    statistics.posts_per_user_day: statistics.POSTS_PER_USER_DAY_SQL,
    statistics.posts_per_topic: statistics.POSTS_PER_TOPIC_SQL,
    statistics.avg_score_per_topic: statistics.AVG_SCORE_PER_TOPIC_SQL,
    statistics.top_users: statistics.TOP_USERS_SQL,
    statistics.top_user_per_day: statistics.TOP_USER_PER_DAY_SQL,
    statistics.largest_subreddit_per_day: statistics.LARGEST_SUBREDDIT_SQL,
    statistics.activity_subtotals: statistics.ACTIVITY_SUBTOTALS_SQL,
    statistics.daily_refresh: statistics.LAKE_STATISTICS_SQL,
    statistics.daily_refresh_versioned: statistics.LAKE_STATISTICS_SQL,
    statistics.listings_to_statistics: statistics.LISTING_STATISTICS_SQL,
    versions.report_versioning: versions.REPORT_VERSIONS_SQL,
    versions.version_replay: versions.STATEMENT_OUTCOMES_SQL,
    versions.branch_read: versions.BRANCH_ROWS_SQL,
    versions.tag_read: versions.TAG_ROWS_SQL,
    versions.snapshot_read: versions.SNAPSHOT_ROWS_SQL,
    versions.table_history: versions.MAIN_HISTORY_SQL,
    versions.table_snapshots: versions.SNAPSHOT_LIST_SQL,
    versions.branch_diff: versions.DIFFERENCES_FROM_MAIN_SQL,
    search.search_export: search.EXPORTED_DOCUMENTS_SQL,
    search.keyword_search: search.KEYWORD_MATCHES_SQL,
    search.phrase_search: search.PHRASE_OCCURRENCES_SQL,
    search.ranked_search: search.MOST_RELEVANT_POSTS_SQL,
    search.word_index: search.POSTINGS_SQL,
    search.indexed_search: search.KEYWORD_MATCHES_SQL,
    search.search_hit_timeline: search.HIT_TIMELINE_SQL,
    search.trending_words: search.TRENDING_WORDS_SQL,
    search.topic_signature_words: search.SIGNATURE_WORDS_SQL,
    search.approx_frequent_words: search.FREQUENT_WORDS_SQL,
    posts.latest_posts: posts.LATEST_POSTS_SQL,
    posts.newest_per_topic: posts.NEWEST_PER_TOPIC_SQL,
    posts.top_posts_per_topic_day: posts.TOP_POSTS_SQL,
    posts.distinct_post_statistics: posts.DISTINCT_POST_STATISTICS_SQL,
    posts.score_trajectories: posts.SCORE_TRAJECTORIES_SQL,
    posts.post_revisions: posts.POST_REVISIONS_SQL,
    trends.load_lag: trends.LOAD_LAG_SQL,
    trends.topic_subreddit_mix: trends.SUBREDDIT_MIX_SQL,
    trends.topic_overlap: trends.TOPIC_OVERLAP_SQL,
    trends.topic_volume_spikes: trends.VOLUME_SPIKES_SQL,
    trends.subscriber_growth: trends.SUBSCRIBER_SERIES_SQL,
    trends.author_retention: trends.AUTHOR_RETENTION_SQL,
    networks.subreddit_discovery: networks.NEAREST_TOPICS_SQL,
    networks.link_sharing_groups: networks.AUTHOR_GROUPS_SQL,
    live.stream_to_search: live.CURRENT_DOCUMENTS_SQL,
    live.stream_repeat_removal: live.FIRST_MESSAGES_SQL,
    live.stream_daily_statistics: live.DAILY_MESSAGES_SQL,
    live.stream_sliding_activity: live.SLIDING_WINDOWS_SQL,
    live.stream_search_alerts: live.SEARCH_ALERTS_SQL,
    live.stream_author_sessions: live.AUTHOR_SESSIONS_SQL,
    live.stream_rising_posts: live.RISING_POSTS_SQL,
}


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def comparisons(spark, request) -> Iterator[dict[Callable, Future]]:
    """Check the selected plans against one dataset concurrently, since a single check leaves most cores idle."""
    dataset_dir = request.getfixturevalue(request.param)

    def check_plan(plan: Callable) -> None:
        assert_matches_sql(plan(spark, dataset_dir), SQL_BY_PLAN[plan], dataset_dir)

    selected_plans = [
        item.callspec.params["plan"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        plan: pool.submit(check_plan, plan) for plan in dict.fromkeys(selected_plans)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(comparisons, plan):
    comparisons[plan].result()
