"""Parse, validate and flatten the search service's nested listings into cleaned posts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.numbers import is_decimal
from postlake.functions.text import clean_text
from postlake.operators.json_objects import (
    parse_json_strict,
    parse_json_object,
    prefix_json_strings,
    with_parsed_object,
)
from postlake.operators.relational import with_column_computed_once
from postlake.schemas import HIT_FIELDS, to_ddl

# Columns that trace a search hit back to its source response.
_LINEAGE_COLUMNS = ("response_id", "position", "topic", "fetched_at")
_NO_LISTING = "no_listing"


def _parse_children(
    body: Column, child_type: str, otherwise: Column | None = None
) -> Column:
    fallback = (
        None
        if otherwise is None
        else F.struct(F.struct(otherwise.alias("children")).alias("data"))
    )
    return parse_json_strict(
        body, f"struct<data: struct<children: array<{child_type}>>>", fallback
    )["data"]["children"]


def _extract_raw_children() -> Column:
    """Return the raw JSON of each child in the response body, or null if the body is not a listing."""
    body = F.col("body")
    raw_children = _parse_children(body, "string")
    # Parsing unquotes string children, which only matters if the string encodes an object with a "data" field.
    requoted = F.zip_with(
        raw_children,
        F.from_json(
            prefix_json_strings(body), "sdata struct<schildren: array<string>>"
        )["sdata"]["schildren"],
        lambda child, prefixed: F.when(
            prefixed.startswith("s"), F.to_json(child.cast("variant"))
        ).otherwise(child),
    )
    return F.when(body.contains(r"\"data\""), requoted).otherwise(raw_children)


def _build_child_schema(fields: Iterable[str]) -> str:
    return f"data struct<{to_ddl({name: HIT_FIELDS[name] for name in fields})}>"


def with_children(
    responses: DataFrame, fields: Iterable[str] = HIT_FIELDS
) -> DataFrame:
    """Add ``children``: the body's hits with only ``fields`` parsed, or null if the body is not a listing.

    If the body can't be parsed as a whole, each child is parsed separately so a malformed one doesn't affect the rest.
    """
    child_schema = _build_child_schema(fields)
    fallback = F.transform(
        _extract_raw_children(), lambda child: parse_json_object(child, child_schema)
    )
    return with_column_computed_once(
        responses,
        "children",
        _parse_children(F.col("body"), f"struct<{child_schema}>", fallback)["data"],
    )


def explode_hits(responses: DataFrame, fields: Iterable[str] = HIT_FIELDS) -> DataFrame:
    """Return one row per hit with its zero-based position, without validating or cleaning it."""
    hits = with_children(responses, fields).select(
        "*", F.posexplode("children").alias("position", "hit")
    )
    return hits.select(*_LINEAGE_COLUMNS, "hit.*")


def extract_cleaned_text(responses: DataFrame) -> DataFrame:
    """Return each hit's cleaned title and text, with a count of removed characters to help detect corrupted links."""
    hits = explode_hits(responses, ["title", "selftext"])
    title = clean_text("title")
    text = clean_text("selftext")
    num_removed = F.length(F.concat_ws("", "title", "selftext")) - F.length(
        F.concat_ws("", title, text)
    )
    return hits.select(
        "response_id",
        "position",
        title.alias("title"),
        text.alias("text"),
        num_removed.alias("deleted"),
    )


def _find_invalid_field(hit: Column) -> Column:
    return (
        F.when(hit["title"].isNull(), "title")
        .when(hit["selftext"].isNull(), "selftext")
        .when(~is_decimal(hit["upvote_ratio"]), "upvote_ratio")
        .when(~is_decimal(hit["score"]), "score")
    )


def validate_listings(responses: DataFrame) -> DataFrame:
    """Validate responses, returning one row per hit and one row with a null position per non-listing body.

    Rows with a null ``reason`` are valid posts, ready to publish from the 13 post fields. For rejected rows,
    ``reason`` is ``no_listing`` or the first invalid field, and ``payload`` is the raw JSON of the body or hit.
    """
    listings = with_column_computed_once(responses, "children", _extract_raw_children())
    is_listing = F.col("children").isNotNull().alias("is_listing")
    entries = F.posexplode(F.coalesce("children", F.array("body"))).alias(
        "index", "as_sent"
    )
    children = listings.select(
        "response_id", "topic", "fetched_at", is_listing, entries
    )

    hit = F.col("child.data")
    reject_reason = F.when(F.col("is_listing"), _find_invalid_field(hit)).otherwise(
        _NO_LISTING
    )
    return (
        with_parsed_object(
            children, "child", "as_sent", _build_child_schema(HIT_FIELDS)
        )
        .withColumn("reason", reject_reason)
        .select(
            "response_id",
            F.when(F.col("is_listing"), F.col("index")).alias("position"),
            "topic",
            "fetched_at",
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("as_sent")).alias("payload"),
            hit["created"].alias("ts"),
            hit["created_utc"].alias("ts_utc"),
            clean_text(hit["title"]).alias("title"),
            clean_text(hit["selftext"]).alias("text"),
            hit["over_18"].alias("nsfw"),
            hit["upvote_ratio"].try_cast("double").alias("vote_ratio"),
            hit["score"].try_cast("double").alias("score"),
            hit["url"].alias("url"),
            hit["author"].alias("user_name"),
            hit["wls"].alias("wls"),
            hit["subreddit"].alias("subreddit"),
            hit["subreddit_type"].alias("subreddit_type"),
            hit["subreddit_subscribers"].alias("subreddit_subscriber_count"),
        )
    )


def get_valid_posts(responses: DataFrame) -> DataFrame:
    """Return the hits that pass :func:`validate_listings`, flattened and cleaned."""
    return (
        validate_listings(responses)
        .filter(F.col("reason").isNull())
        .drop("reason", "payload")
    )


def get_rejected_records(responses: DataFrame) -> DataFrame:
    """Return the bodies and hits that fail :func:`validate_listings`, with their rejection reason and payload."""
    return (
        validate_listings(responses)
        .filter(F.col("reason").isNotNull())
        .select(*_LINEAGE_COLUMNS, "reason", "payload")
    )
