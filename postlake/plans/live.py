"""Streaming plans that update results incrementally. Each plan consumes all messages into a new directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.plans.common import MESSAGES_CTE, POST_KEY_SQL, POST_WORDS_SQL, TERMS_CTE
from postlake.scratch import allocate_output_dir
from postlake.sources.datasets import read_table, topic_messages
from postlake.streaming.activity import DailyStatistics, SlidingActivity
from postlake.streaming.loaders import SearchLoader
from postlake.streaming.posts import RepeatRemoval, RisingPosts, SearchAlerts
from postlake.streaming.sessions import AuthorSessions


def stream_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest search document for each post."""
    return SearchLoader(spark, allocate_output_dir(spark, "search")).run(
        topic_messages(spark, data_dir)
    )


CURRENT_DOCUMENTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT {POST_KEY_SQL}, sha256(to_json([topic, url, user_name, ts::VARCHAR])::VARCHAR) AS doc_id,
    msg_offset, title, text, subreddit, score, nsfw
FROM messages QUALIFY row_number() OVER (PARTITION BY {POST_KEY_SQL} ORDER BY msg_offset DESC) = 1
"""


def stream_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages from repeated polls, keeping one per post."""
    return RepeatRemoval(spark, allocate_output_dir(spark, "first-arrivals")).run(
        topic_messages(spark, data_dir)
    )


FIRST_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT {POST_KEY_SQL}, msg_offset, title, score
FROM messages QUALIFY row_number() OVER (PARTITION BY {POST_KEY_SQL} ORDER BY msg_offset) = 1
"""


def stream_daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message count and mean score per topic and day."""
    return DailyStatistics(spark, allocate_output_dir(spark, "daily")).run(
        topic_messages(spark, data_dir)
    )


DAILY_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, published_at::DATE AS date, count(*) AS count, avg(score) AS avg_score FROM messages GROUP BY ALL
"""


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new posts and NSFW posts per topic in six-hour sliding windows over creation time."""
    return SlidingActivity(spark, allocate_output_dir(spark, "activity")).run(
        topic_messages(spark, data_dir)
    )


SLIDING_WINDOWS_SQL = f"""
WITH {MESSAGES_CTE}, posts AS (
    SELECT {POST_KEY_SQL}, bool_or(nsfw) AS nsfw, unnest(range(6)) AS hours_back
    FROM messages WHERE ts IS NOT NULL GROUP BY {POST_KEY_SQL}
)
SELECT topic, date_trunc('hour', make_timestamp(ts * 1000000)) - to_hours(hours_back) AS window_start,
    window_start + INTERVAL 6 HOUR AS window_end, count(*) AS posts, count(*) FILTER (nsfw) AS nsfw_posts
FROM posts GROUP BY topic, window_start
"""


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per saved search and matching incoming post."""
    alerts = SearchAlerts(
        spark,
        allocate_output_dir(spark, "alerts"),
        read_table(spark, data_dir, "saved_searches"),
    )
    return alerts.run(topic_messages(spark, data_dir))


SEARCH_ALERTS_SQL = f"""
WITH {MESSAGES_CTE}, {TERMS_CTE}
SELECT DISTINCT search_id, {POST_KEY_SQL}
FROM (SELECT *, unnest({POST_WORDS_SQL}) AS word FROM messages) JOIN terms USING (word)
GROUP BY search_id, {POST_KEY_SQL}, msg_offset HAVING count(DISTINCT word) >= min(needs)
"""


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts, starting a new session after a gap of more than 30 minutes."""
    return AuthorSessions(spark, allocate_output_dir(spark, "sessions")).run(
        topic_messages(spark, data_dir)
    )


AUTHOR_SESSIONS_SQL = f"""
WITH {MESSAGES_CTE}, gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts) > 1800 AS after_pause
    FROM messages WHERE ts IS NOT NULL AND user_name <> '[deleted]'
), numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_name ORDER BY ts) AS session FROM gaps)
SELECT user_name, make_timestamp(min(ts) * 1000000) AS first_at, make_timestamp(max(ts) * 1000000) AS last_at,
    count(DISTINCT (url, ts)) AS stories, count(DISTINCT topic) AS topics
FROM numbered GROUP BY user_name, session
"""


def stream_rising_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose score rose by at least five points per hour between their two latest observations."""
    return RisingPosts(spark, allocate_output_dir(spark, "rising")).run(
        topic_messages(spark, data_dir)
    )


RISING_POSTS_SQL = f"""
WITH {MESSAGES_CTE}, readings AS (
    SELECT {POST_KEY_SQL}, published_at AS seen_at, max(score) AS score FROM messages WHERE score IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT *, lag(seen_at) OVER in_order AS previous_at, lag(score) OVER in_order AS previous_score
    FROM readings WINDOW in_order AS (PARTITION BY {POST_KEY_SQL} ORDER BY seen_at) QUALIFY lead(seen_at) OVER in_order IS NULL
)
SELECT *, (score - previous_score) * 3.6e9 / (epoch_us(seen_at) - epoch_us(previous_at)) AS gain_per_hour
FROM pairs WHERE gain_per_hour >= 5
"""
