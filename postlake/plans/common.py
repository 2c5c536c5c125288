"""Shared helpers for plans: a scratch warehouse and common table expressions for the reference SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from postlake.scratch import allocate_output_dir
from postlake.sources.warehouse import Warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with a unique namespace and directory."""
    return Warehouse(
        spark, f"postlake_{uuid.uuid4().hex}", allocate_output_dir(spark, "warehouse")
    )


def tokenize_sql(text: str) -> str:
    """Build SQL that tokenizes a text expression into a list of lowercase words."""
    return rf"list_transform(regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{Nd}}]+'), lambda w: lower(w))"


def statistics_tables_sql(relation: str) -> str:
    """Build SQL for the five statistics tables from a relation with load_day, user_name, topic and score columns."""
    return f"""
SELECT 'most_write_user_withpartitions' AS table_name, NULL::DATE AS date, user_name, NULL::VARCHAR AS topic,
    count(*)::INT AS count, NULL::DOUBLE AS avg_score
FROM {relation} WHERE user_name IS NOT NULL GROUP BY user_name
UNION ALL
SELECT 'daily_message_withpartitions', load_day, NULL, NULL, count(*)::INT, NULL FROM {relation} GROUP BY load_day
UNION ALL
SELECT 'most_subscriber_per_day_withpartitions', load_day, user_name, NULL, count(*)::INT, NULL
FROM {relation} GROUP BY load_day, user_name
UNION ALL
SELECT 'topic_count', NULL, NULL, topic, count(*)::INT, NULL FROM {relation} GROUP BY topic
UNION ALL
SELECT 'avg_score_per_topic', NULL, NULL, topic, NULL, avg(score) FROM {relation} GROUP BY topic
"""


POST_KEY_SQL = "topic, url, user_name, ts"
POST_WORDS_SQL = tokenize_sql("concat_ws(' ', title, text)")
DECIMAL_PATTERN_SQL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

# Lake rows with parsed load time, load day, creation time and creation day.
LAKE_CTE = r"""lake AS (
    SELECT post_lake.*,
        CASE WHEN regexp_full_match(
            etl_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *'
        ) THEN
            TRY_CAST(regexp_replace(trim(etl_date), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(TRY_CAST(nullif(regexp_extract(etl_date, '([+-]\d\d:\d\d) *$', 1), '').ltrim('+') || ':00'
                AS INTERVAL), INTERVAL 0 SECOND)
        END AS loaded_at,
        loaded_at::DATE AS load_day,
        CASE WHEN regexp_full_match(ts, '[0-9]{1,10}') THEN TRY_CAST(ts AS BIGINT) END AS created,
        make_timestamp(created * 1000000)::DATE AS created_day
    FROM post_lake
)"""

# The latest observation of each post.
LATEST_CTE = f"""{LAKE_CTE}, latest AS (
    SELECT * FROM lake
    QUALIFY row_number() OVER (
        PARTITION BY {POST_KEY_SQL} ORDER BY loaded_at DESC, score DESC, title DESC, text DESC, vote_ratio DESC, subreddit DESC
    ) = 1
)"""

# Messages whose value is a JSON object, with its fields parsed into columns.
MESSAGES_CTE = """objects AS MATERIALIZED (
    SELECT topic, msg_offset, published_at AT TIME ZONE 'UTC' AS published_at, msg_value AS v FROM topic_messages
    WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END
), messages AS (
    SELECT topic, msg_offset, published_at,
        floor((v ->> 'TS')::DOUBLE)::BIGINT AS ts, (v ->> 'TS_UTC')::DOUBLE AS ts_utc,
        v ->> 'TITLE' AS title, v ->> 'TEXT' AS text, (v ->> 'NSFW')::BOOLEAN AS nsfw,
        (v ->> 'VOTE_RATIO')::DOUBLE AS vote_ratio, (v ->> 'SCORE')::DOUBLE AS score,
        v ->> 'URL' AS url, v ->> 'USER_NAME' AS user_name, (v ->> 'WLS')::BIGINT AS wls,
        v ->> 'SUBREDDIT' AS subreddit, v ->> 'SUBREDDIT_TYPE' AS subreddit_type,
        TRY_CAST(v ->> 'SUBREDDIT_SUBSCRIBER_COUNT' AS BIGINT) AS subreddit_subscriber_count
    FROM objects
)"""

# Each response with its children (null if it has no listing), and each child with its first validation failure.
HITS_CTE = f"""listings AS MATERIALIZED (
    SELECT response_id, run_id, topic, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.data.children') = 'ARRAY'
            THEN json_extract(body, '$.data.children[*]') END END AS children
    FROM search_responses
), hits AS MATERIALIZED (
    SELECT *, CASE
        WHEN (hit ->> 'title') IS NULL THEN 'title'
        WHEN (hit ->> 'selftext') IS NULL THEN 'selftext'
        WHEN NOT regexp_full_match(coalesce(hit ->> 'upvote_ratio', ''), {DECIMAL_PATTERN_SQL}) THEN 'upvote_ratio'
        WHEN NOT regexp_full_match(coalesce(hit ->> 'score', ''), {DECIMAL_PATTERN_SQL}) THEN 'score'
    END AS reason
    FROM (
        SELECT * EXCLUDE children, (generate_subscripts(children, 1) - 1)::INT AS position,
            json_extract(unnest(children), '$.data') AS hit
        FROM listings
    )
)"""

# Each run's distinct keywords.
REQUESTS_CTE = """requests AS (
    SELECT DISTINCT run_id, (started_at AT TIME ZONE 'UTC')::DATE AS date,
        unnest(string_split(coalesce(keyword_override, keywords), ',')) AS topic
    FROM poll_runs
)"""

# Each saved search's distinct terms, and the number required for a match.
TERMS_CTE = f"""terms AS (
    SELECT search_id, unnest(found) AS word, CASE WHEN match_mode = 'all' THEN len(found) ELSE 1 END AS needs
    FROM (SELECT *, list_distinct({tokenize_sql("terms")}) AS found FROM saved_searches)
)"""
