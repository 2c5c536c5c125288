"""Schemas for each pipeline stage, as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# Natural key of a post. Observations have no ID, so they are matched on these columns with null-safe equality.
POST_KEY = ("topic", "url", "user_name", "ts")

# Placeholder author name that the forum shows for all deleted accounts.
DELETED_AUTHOR = "[deleted]"

# One row per hourly collector run. Keywords are comma-separated; a non-null override replaces them.
RUN_COLUMNS = {
    "run_id": "bigint",
    "collector_id": "bigint",
    "started_at": "timestamp",
    "keywords": "string",
    "keyword_override": "string",
}

# One row per stored search API response.
RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "run_id": "bigint",
    "topic": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

# Maximum number of hits the search API returns per request.
PAGE_SIZE = 100

# Fields of a hit in a listing. The API sometimes quotes the score and ratio, so both are read as strings.
HIT_FIELDS = {
    "created": "double",
    "created_utc": "double",
    "title": "string",
    "selftext": "string",
    "over_18": "boolean",
    "upvote_ratio": "string",
    "score": "string",
    "url": "string",
    "author": "string",
    "wls": "int",
    "subreddit": "string",
    "subreddit_type": "string",
    "subreddit_subscribers": "bigint",
}

# Fields of a published post, in message order. The JSON payload uses uppercase field names.
POST_FIELDS = {
    "ts": "double",
    "ts_utc": "double",
    "title": "string",
    "text": "string",
    "nsfw": "boolean",
    "vote_ratio": "double",
    "score": "double",
    "url": "string",
    "user_name": "string",
    "wls": "bigint",
    "subreddit": "string",
    "subreddit_type": "string",
    "subreddit_subscriber_count": "bigint",
}

# One row per topic message, as read by consumers.
MESSAGE_COLUMNS = {
    "msg_offset": "bigint",
    "topic": "string",
    "published_at": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}

# One row per post observation in the lake.
LAKE_COLUMNS = {
    "filename": "string",
    "score": "float",
    "subreddit": "string",
    "etl_date": "string",
    "title": "string",
    "text": "string",
    "subreddit_type": "string",
    "subreddit_subscriber_count": "int",
    "url": "string",
    "ts": "string",
    "vote_ratio": "float",
    "topic": "string",
    "user_name": "string",
    "wls": "float",
}

# An analyst's saved search: the raw terms, and whether a post must match ``all`` or ``any`` of them.
SEARCH_COLUMNS = {"search_id": "bigint", "terms": "string", "match_mode": "string"}

# One row per statement against a versioned table. An append specifies the inclusive range of load days to count.
STATEMENT_COLUMNS = {
    "statement_id": "bigint",
    "issued_at": "timestamp",
    "verb": "string",
    "ref_name": "string",
    "from_day": "date",
    "to_day": "date",
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format columns as a DDL schema string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
