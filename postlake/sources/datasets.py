"""Readers for a directory of exported tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake import schemas
from postlake.sources.lake import read_lake
from postlake.sources.topics import read_message_stream

# Tables with a fixed schema. Column types vary across lake files, so those are conformed on read instead.
TABLE_COLUMNS = {
    "poll_runs": schemas.RUN_COLUMNS,
    "search_responses": schemas.RESPONSE_COLUMNS,
    "topic_messages": schemas.MESSAGE_COLUMNS,
    "saved_searches": schemas.SEARCH_COLUMNS,
    "version_statements": schemas.STATEMENT_COLUMNS,
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(TABLE_COLUMNS[name])).parquet(
        get_table_path(data_dir, name)
    )


def post_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``post_lake`` table, conformed to the lake schema."""
    return read_lake(spark, get_table_path(data_dir, "post_lake"))


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``topic_messages`` table as a streaming DataFrame."""
    return read_message_stream(spark, get_table_path(data_dir, "topic_messages"))
