"""Post ingestion queries: keyword lists, saved search responses and the hourly publishing job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import listings, polls
from postlake.operators.messages import decode_messages
from postlake.plans.common import HITS_CTE, REQUESTS_CTE
from postlake.schemas import POST_FIELDS
from postlake.scratch import allocate_output_dir
from postlake.sources.datasets import read_table, get_table_path
from postlake.sources.topics import REJECTED_CHANNEL, TopicFolder
from postlake.streaming.ingest import publish_responses, responses_to_records


def _read_runs_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "poll_runs"), read_table(
        spark, data_dir, "search_responses"
    )


def topic_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's search requests, using its keyword override if set and its keyword list otherwise."""
    return polls.explode_run_topics(read_table(spark, data_dir, "poll_runs"))


TOPIC_LIST_SQL = """
SELECT *, 'r/' || topic AS search_term
FROM (
    SELECT run_id, (generate_subscripts(pieces, 1) - 1)::INT AS position, unnest(pieces) AS topic
    FROM (SELECT run_id, string_split(coalesce(keyword_override, keywords), ',') AS pieces FROM poll_runs)
)
"""


def listing_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode saved listings into one raw row per hit. Score and ratio stay strings because they may be non-numeric."""
    return listings.explode_hits(read_table(spark, data_dir, "search_responses"))


def _number_or_text_sql(field: str) -> str:
    """Build SQL to extract a JSON field as text, matching Spark's exponent formatting (1e-7 becomes 1.0E-7)."""
    number_sql = rf"regexp_replace(upper(hit ->> '{field}'), '^(-?\d)E', '\1.0E')"
    return f"if(json_type(hit, '$.{field}') = 'DOUBLE', {number_sql}, hit ->> '{field}') AS {field}"


RAW_HITS_SQL = f"""
WITH {HITS_CTE}
SELECT response_id, position, topic, fetched_at, (hit ->> 'created')::DOUBLE AS created,
    (hit ->> 'created_utc')::DOUBLE AS created_utc, hit ->> 'title' AS title, hit ->> 'selftext' AS selftext,
    (hit ->> 'over_18')::BOOLEAN AS over_18, {_number_or_text_sql("upvote_ratio")}, {_number_or_text_sql("score")},
    hit ->> 'url' AS url, hit ->> 'author' AS author,
    (hit ->> 'wls')::INT AS wls, hit ->> 'subreddit' AS subreddit, hit ->> 'subreddit_type' AS subreddit_type,
    (hit ->> 'subreddit_subscribers')::BIGINT AS subreddit_subscribers
FROM hits
"""


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's cleaned title and text, with the number of characters removed."""
    return listings.extract_cleaned_text(
        read_table(spark, data_dir, "search_responses")
    )


_CLEANED_SQL = """replace(replace(hit ->> 'title', chr(10), ' '), '/r', '') AS title,
    replace(replace(hit ->> 'selftext', chr(10), ' '), '/r', '') AS text"""

CLEANED_WORDINGS_SQL = f"""
WITH {HITS_CTE}
SELECT response_id, position, {_CLEANED_SQL},
    2 * len(regexp_extract_all(concat_ws(' ', hit ->> 'title', hit ->> 'selftext'), '/r'))::INT AS deleted
FROM hits
"""


def post_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid hits, cleaned and flattened to the 13 post fields."""
    return listings.get_valid_posts(read_table(spark, data_dir, "search_responses"))


_POST_FIELDS_SQL = f"""(hit ->> 'created')::DOUBLE AS ts, (hit ->> 'created_utc')::DOUBLE AS ts_utc, {_CLEANED_SQL},
    (hit ->> 'over_18')::BOOLEAN AS nsfw, (hit ->> 'upvote_ratio')::DOUBLE AS vote_ratio,
    (hit ->> 'score')::DOUBLE AS score, hit ->> 'url' AS url, hit ->> 'author' AS user_name,
    (hit ->> 'wls')::INT AS wls, hit ->> 'subreddit' AS subreddit, hit ->> 'subreddit_type' AS subreddit_type,
    (hit ->> 'subreddit_subscribers')::BIGINT AS subreddit_subscriber_count"""

FLAT_POSTS_SQL = f"""
WITH {HITS_CTE} SELECT response_id, position, topic, fetched_at, {_POST_FIELDS_SQL} FROM hits WHERE reason IS NULL
"""


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel, key and JSON value for each valid hit as a dry run of publishing."""
    records = responses_to_records(read_table(spark, data_dir, "search_responses"))
    return records.filter(F.col("channel") != REJECTED_CHANNEL).drop("post_hash")


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all saved responses regardless of run, and count delivered and rejected records per topic."""
    topics = TopicFolder(spark, allocate_output_dir(spark, "topics"))
    publish_responses(get_table_path(data_dir, "search_responses"), topics)
    return topics.delivery_report()


DELIVERY_REPORT_SQL = f"""
WITH {HITS_CTE}
SELECT topic, count(*) - count(reason) AS delivered, count(reason) AS rejected
FROM (SELECT topic, reason FROM hits UNION ALL SELECT topic, 'no_listing' FROM listings WHERE children IS NULL)
GROUP BY topic
"""


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hits from responses matching their run's requests to new topics, and read the messages back."""
    topics = TopicFolder(spark, allocate_output_dir(spark, "topics"))
    publish_responses(
        get_table_path(data_dir, "search_responses"),
        topics,
        read_table(spark, data_dir, "poll_runs"),
    )
    published = decode_messages(topics.read()).withColumn(
        "wls", F.col("wls").cast("int")
    )
    return published.select("response_id", "position", "topic", "msg_key", *POST_FIELDS)


PUBLISHED_MESSAGES_SQL = f"""
WITH {HITS_CTE}, {REQUESTS_CTE}
SELECT response_id, position, topic, 'data' AS msg_key, {_POST_FIELDS_SQL}
FROM hits SEMI JOIN requests USING (run_id, topic)
WHERE reason IS NULL
"""


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid response bodies and hits to a new quarantine directory, and return them with rejection reasons."""
    quarantine_dir = allocate_output_dir(spark, "quarantine")
    rejected = listings.get_rejected_records(
        read_table(spark, data_dir, "search_responses")
    )
    rejected.hint("rebalance").write.parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir).select(
        "response_id", "position", "topic", "reason"
    )


LISTING_REJECTS_SQL = f"""
WITH {HITS_CTE}
SELECT response_id, position, topic, reason FROM hits WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, NULL, topic, 'no_listing' FROM listings WHERE children IS NULL
"""


def topic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fetched hit against all tracked keywords, by subreddit name or by mention."""
    return polls.match_topics(*_read_runs_and_responses(spark, data_dir))


TOPIC_MATCH_SQL = f"""
WITH {HITS_CTE}, {REQUESTS_CTE}, lowered AS MATERIALIZED (
    SELECT response_id, position, hit ->> 'url' AS url, lower(coalesce(hit ->> 'subreddit', '')) AS subreddit,
        lower(coalesce(hit ->> 'title', '')) AS title, lower(coalesce(hit ->> 'selftext', '')) AS text
    FROM hits
), topics AS (SELECT DISTINCT topic, lower(topic) AS name, 'r/' || lower(topic) AS term FROM requests WHERE topic <> '')
SELECT response_id, position, topic, url, subreddit = name AS by_subreddit,
    contains(title, term) OR contains(text, term) AS by_mention
FROM lowered JOIN topics ON subreddit = name OR contains(title, term) OR contains(text, term)
"""


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unanswered, failed, empty and full-page polls per keyword and day."""
    return polls.compute_poll_health(*_read_runs_and_responses(spark, data_dir))


POLL_HEALTH_SQL = f"""
WITH {HITS_CTE}, {REQUESTS_CTE}
SELECT topic, date, count(DISTINCT run_id) AS requests, count(*) FILTER (response_id IS NULL) AS unanswered,
    count(response_id) AS responses, count(response_id) FILTER (children IS NULL) AS failed,
    count(*) FILTER (len(children) = 0) AS empty_pages, count(*) FILTER (len(children) >= 100) AS full_pages,
    coalesce(sum(len(children)), 0)::BIGINT AS hits
FROM requests LEFT JOIN listings USING (run_id, topic)
GROUP BY topic, date
"""


def poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where a topic's post volume exceeded the page size, so a collector may have missed posts."""
    return polls.find_coverage_gaps(*_read_runs_and_responses(spark, data_dir))


COVERAGE_GAPS_SQL = f"""
WITH {HITS_CTE}, pages AS (
    SELECT response_id, collector_id, topic, fetched_at, count(*) AS size,
        floor(min((hit ->> 'created')::DOUBLE))::BIGINT AS oldest,
        floor(max((hit ->> 'created')::DOUBLE))::BIGINT AS newest
    FROM hits JOIN poll_runs USING (run_id) GROUP BY ALL
), compared AS (
    SELECT *, max(newest) OVER (
        PARTITION BY collector_id, topic ORDER BY fetched_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS seen
    FROM pages
)
SELECT response_id, collector_id, topic, make_timestamp(seen * 1000000) AS gap_start,
    make_timestamp(oldest * 1000000) AS gap_end, oldest - seen AS gap_seconds
FROM compared WHERE size >= 100 AND oldest > seen
"""
