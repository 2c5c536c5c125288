"""Serialize and deserialize posts as JSON messages. Everything except the audit supports both batch and streaming."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.numbers import whole_seconds
from postlake.functions.times import format_utc_timestamp
from postlake.operators.conform import conform_to_lake_schema
from postlake.operators.json_objects import infer_field_types, with_parsed_object
from postlake.operators.relational import with_column_computed_once
from postlake.schemas import POST_FIELDS, to_ddl

# The key of every published message.
MESSAGE_KEY = "data"


def to_json_with_nulls(*cols: Column | str) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def serialize_post() -> Column:
    """Serialize a row's 13 post fields as a JSON message value."""
    return to_json_with_nulls(
        *(F.col(name).alias(name.upper()) for name in POST_FIELDS)
    )


def with_parsed_post(
    messages: DataFrame, fields: Iterable[str] = POST_FIELDS
) -> DataFrame:
    """Add ``post``: the parsed message value, or null if malformed. This is a no-op if the column already exists."""
    if "post" in messages.columns:
        return messages
    return with_parsed_object(
        messages,
        "post",
        "msg_value",
        to_ddl({name.upper(): POST_FIELDS[name] for name in fields}),
    )


def decode_messages(
    messages: DataFrame, fields: Iterable[str] = POST_FIELDS
) -> DataFrame:
    """Keep messages whose value is a JSON object and replace the value with ``fields``. Missing fields are null."""
    fields = list(fields)
    valid_messages = with_parsed_post(messages, fields).filter(
        F.col("post").isNotNull()
    )
    return valid_messages.withColumns(
        {name: F.col("post")[name.upper()] for name in fields}
    ).drop("post", "msg_value")


def get_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that :func:`decode_messages` drops, unchanged."""
    return (
        with_parsed_post(messages, ["nsfw"]).filter(F.col("post").isNull()).drop("post")
    )


def messages_to_observations(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Decode the post key and any ``extra_fields`` from each message, converting ``ts`` to whole seconds."""
    decoded = decode_messages(messages, ["url", "user_name", "ts", *extra_fields])
    return decoded.withColumn("ts", whole_seconds(F.col("ts")))


def messages_to_lake_rows(messages: DataFrame) -> DataFrame:
    """Convert valid messages to lake rows, using ``source`` as the file name and the publish time as the load time."""
    load_metadata = {
        "filename": F.col("source"),
        "etl_date": format_utc_timestamp("published_at"),
    }
    enriched = decode_messages(messages).withColumns(load_metadata)
    return conform_to_lake_schema(enriched)


def audit_message_schema(messages: DataFrame) -> DataFrame:
    """Return the message count, topic count and first and last publish times per top-level field and JSON type.

    Expected fields that are absent have the kind ``missing``. Values that aren't JSON objects have the kind
    ``unreadable`` and a null ``member``.
    """
    missing_names = F.array_except(
        F.lit([name.upper() for name in POST_FIELDS]), "members.member"
    )
    missing_fields = F.transform(
        missing_names,
        lambda name: F.struct(name.alias("member"), F.lit("missing").alias("kind")),
    )
    field_types = with_column_computed_once(
        messages, "members", infer_field_types(F.col("msg_value"))
    )
    field_types = field_types.select(
        "topic", "published_at", F.inline_outer(F.concat("members", missing_fields))
    )
    return field_types.groupBy(
        "member", F.coalesce("kind", F.lit("unreadable")).alias("kind")
    ).agg(
        F.count("*").alias("messages"),
        F.count_distinct("topic").alias("topics"),
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
    )
