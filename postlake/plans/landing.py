"""Plans for message ingestion and data lake maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import deliveries
from postlake.operators.erasure import is_marked_deleted
from postlake.operators.messages import (
    decode_messages,
    messages_to_lake_rows,
    audit_message_schema,
)
from postlake.operators.rollups import build_quality_report
from postlake.plans.common import (
    DECIMAL_PATTERN_SQL,
    LAKE_CTE,
    MESSAGES_CTE,
    POST_KEY_SQL,
)
from postlake.schemas import LAKE_COLUMNS, POST_FIELDS
from postlake.scratch import allocate_output_dir
from postlake.sources.datasets import (
    post_lake,
    read_table,
    get_table_path,
    topic_messages,
)
from postlake.sources.lake import Lake, compact_lake, read_lake
from postlake.streaming.loaders import LakeLoader


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each parseable message into all 13 post fields, including the two that the lake omits."""
    decoded_df = decode_messages(read_table(spark, data_dir, "topic_messages"))
    return decoded_df.select("topic", "msg_offset", "published_at", *POST_FIELDS)


DECODED_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT messages.* REPLACE ((v ->> 'TS')::DOUBLE AS ts) FROM messages JOIN objects USING (topic, msg_offset)
"""


def stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a new compressed lake and return its rows."""
    return LakeLoader(spark, allocate_output_dir(spark, "lake")).run(
        topic_messages(spark, data_dir)
    )


LANDED_ROWS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT 'topic_messages.parquet' AS filename, score::FLOAT AS score, subreddit,
    strftime(published_at, '%Y-%m-%d %H:%M:%S') AS etl_date, title, text, subreddit_type,
    TRY_CAST(subreddit_subscriber_count AS INT) AS subreddit_subscriber_count, url, ts::VARCHAR AS ts,
    vote_ratio::FLOAT AS vote_ratio, topic, user_name, wls::FLOAT AS wls
FROM messages
"""


def _build_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark, allocate_output_dir(spark, "lake"))
    lake.add_files([get_table_path(data_dir, "post_lake")])
    return lake


def lake_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the lake backfilled from archived messages, fully overwriting each affected load day."""
    messages_df = read_table(spark, data_dir, "topic_messages").withColumn(
        "source", F.col("_metadata.file_name")
    )
    lake = _build_lake(spark, data_dir)
    lake.replace_days(messages_to_lake_rows(messages_df))
    return lake.read().drop("load_day")


BACKFILLED_LAKE_SQL = f"""
WITH {LAKE_CTE}, landed AS ({LANDED_ROWS_SQL})
SELECT * FROM landed
UNION ALL
SELECT {", ".join(LAKE_COLUMNS)} FROM lake WHERE NOT EXISTS (FROM landed WHERE landed.etl_date::DATE = load_day)
"""


def message_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit messages for schema drift, reporting each field's JSON types and any missing expected fields."""
    return audit_message_schema(read_table(spark, data_dir, "topic_messages"))


SCHEMA_AUDIT_SQL = f"""
WITH {MESSAGES_CTE}, named AS (
    SELECT *, unnest(list_distinct(json_keys(v) || {[name.upper() for name in POST_FIELDS]})) AS member FROM objects
), kinds AS (
    SELECT topic, published_at, member,
        CASE coalesce(json_type(v, '/' || replace(replace(member, '~', '~0'), '/', '~1')), 'missing')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' WHEN 'missing' THEN 'missing' ELSE 'number' END AS kind
    FROM named
    UNION ALL
    SELECT topic, published_at AT TIME ZONE 'UTC', NULL, 'unreadable'
    FROM topic_messages ANTI JOIN objects USING (topic, msg_offset)
)
SELECT member, kind, count(*) AS messages, count(DISTINCT topic) AS topics, min(published_at) AS first_at,
    max(published_at) AS last_at
FROM kinds GROUP BY ALL
"""


def lake_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current and legacy lake files as one table, casting legacy column types to the lake schema."""
    return read_lake(
        spark,
        get_table_path(data_dir, "post_lake"),
        get_table_path(data_dir, "early_lake"),
    )


CONFORMED_LAKE_SQL = f"""
SELECT * FROM post_lake
UNION ALL
SELECT filename, score::FLOAT, subreddit, etl_date, title, text, subreddit_type,
    TRY_CAST(subreddit_subscriber_count AS INT), url, floor(ts)::BIGINT::VARCHAR,
    CASE WHEN regexp_full_match(vote_ratio, {DECIMAL_PATTERN_SQL}) THEN TRY_CAST(vote_ratio AS FLOAT) END,
    topic, user_name, NULL
FROM early_lake
"""


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into a new directory with a few compressed files per load day and return its rows."""
    output_dir = allocate_output_dir(spark, "compacted")
    compact_lake(spark, [get_table_path(data_dir, "post_lake")], output_dir)
    return Lake(spark, output_dir).read()


LAKE_BY_DAY_SQL = (
    f"WITH {LAKE_CTE} SELECT {', '.join(LAKE_COLUMNS)}, load_day FROM lake"
)


def lake_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per topic with data quality issues that would distort the statistics."""
    return build_quality_report(post_lake(spark, data_dir))


QUALITY_REPORT_SQL = f"""
WITH {LAKE_CTE}
SELECT topic, count(*) AS total_rows, count(*) - count(loaded_at) AS bad_etl_date, count(*) - count(created) AS bad_ts,
    count(*) FILTER (coalesce(user_name, '') IN ('', '[deleted]')) AS no_author, count(*) - count(score) AS no_score,
    count(*) FILTER (vote_ratio < 0 OR vote_ratio > 1) AS bad_ratio,
    count(*) - count(DISTINCT ({", ".join(LAKE_COLUMNS)})) AS extra_copies
FROM lake GROUP BY topic
"""


def deleted_post_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact posts observed as deleted in a copy of the lake and return all rows with an ``erased`` flag."""
    lake = _build_lake(spark, data_dir)
    lake.erase_deleted_posts()
    return lake.read().select(*LAKE_COLUMNS, is_marked_deleted().alias("erased"))


ERASED_LAKE_SQL = """
SELECT * REPLACE (
    if(erased, '[deleted]', user_name) AS user_name, if(erased, '[deleted]', title) AS title,
    if(erased, '[deleted]', text) AS text
)
FROM (
    SELECT *, EXISTS (
        FROM post_lake notice WHERE notice.user_name = '[deleted]' AND notice.text = '[deleted]' AND notice.url <> ''
            AND notice.url = seen.url AND notice.ts IS NOT DISTINCT FROM seen.ts
    ) AS erased
    FROM post_lake seen
)
"""


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and out-of-order message counts and the maximum delay per topic and day."""
    return deliveries.audit_deliveries(read_table(spark, data_dir, "topic_messages"))


DELIVERY_FAULTS_SQL = """
SELECT topic, (published_at AT TIME ZONE 'UTC')::DATE AS date,
    count(*) AS messages, count(*) FILTER (copy > 1) AS resent,
    count(*) FILTER (delay > 0) AS out_of_order, count(*) FILTER (delay > 3600) AS overdue,
    max(delay) AS max_delay_seconds
FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, published_at, msg_value ORDER BY msg_offset) AS copy,
        (max(epoch_us(published_at)) OVER (PARTITION BY topic ORDER BY msg_offset) - epoch_us(published_at)) / 1e6
            AS delay
    FROM topic_messages
)
GROUP BY ALL
"""


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion outages (consecutive hours with no loads) and the files containing their late-arriving posts."""
    return deliveries.find_load_outages(post_lake(spark, data_dir))


OUTAGES_SQL = f"""
WITH {LAKE_CTE}, timed AS (SELECT * FROM lake WHERE loaded_at IS NOT NULL AND length(trim(etl_date)) > 10), outages AS (
    SELECT hour + INTERVAL 1 HOUR AS outage_start, lead(hour) OVER (ORDER BY hour) AS outage_end
    FROM (SELECT DISTINCT date_trunc('hour', loaded_at) AS hour FROM timed) QUALIFY outage_end > outage_start
), arrivals AS (
    SELECT DISTINCT {POST_KEY_SQL}, filename, loaded_at, date_trunc('hour', make_timestamp((created + 3600) * 1000000)) AS due
    FROM timed QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY {POST_KEY_SQL})
)
SELECT outage_start, outage_end, date_diff('hour', outage_start, outage_end) AS hours, filename,
    count(due) AS late_posts, min(loaded_at) AS landed_at
FROM outages LEFT JOIN arrivals ON due >= outage_start AND due < outage_end AND loaded_at >= outage_end
GROUP BY ALL
"""
