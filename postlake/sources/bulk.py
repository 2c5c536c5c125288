"""Read and write bulk indexing files: NDJSON with an action line before each search document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.identity import post_id
from postlake.operators.messages import to_json_with_nulls
from postlake.operators.posts import get_latest_observations
from postlake.schemas import LAKE_COLUMNS, POST_KEY, ColumnTypes, to_ddl

DEFAULT_INDEX = "posts"

_ACTION_PREFIX = '{"index":{"_index":'


def to_bulk_lines(
    documents: DataFrame,
    fields: Sequence[str],
    index: str,
    version_col: str | None = None,
) -> DataFrame:
    """Serialize each document's action and source lines into one ``value``, so they are never split across files.

    With ``version_col``, the search engine ignores stale documents, so files can be loaded in any order.
    """
    metadata = [F.lit(index).alias("_index"), F.col("doc_id").alias("_id")]
    if version_col:
        metadata += [
            F.col(version_col).alias("version"),
            F.lit("external_gte").alias("version_type"),
        ]
    action = F.to_json(F.struct(F.struct(*metadata).alias("index")))
    return documents.select(
        F.concat(action, F.lit("\n"), to_json_with_nulls(*fields)).alias("value")
    )


def export_posts(
    lake: DataFrame,
    path: str,
    index: str = DEFAULT_INDEX,
    documents_per_file: int = 50_000,
) -> None:
    """Write each post's latest observation to a new directory of bulk files. Document IDs depend only on the post."""
    extra_cols = [
        name
        for name in LAKE_COLUMNS
        if name not in (*POST_KEY, "score", "title", "text")
    ]
    documents = get_latest_observations(lake, *extra_cols).withColumn(
        "doc_id", post_id()
    )
    to_bulk_lines(documents, list(LAKE_COLUMNS), index).write.option(
        "maxRecordsPerFile", documents_per_file
    ).text(path)


def read_bulk(
    spark: SparkSession, paths: str | list[str], fields: ColumnTypes = LAKE_COLUMNS
) -> DataFrame:
    """Read bulk files into one row per document, with ``index_name``, ``doc_id`` and the document's fields.

    Records are delimited by the start of each action line, which keeps action/document pairs together without
    relying on row order. The delimiter cannot occur inside a document because JSON escapes newlines.
    """
    record = F.col("value")
    full_record = F.when(record.startswith(_ACTION_PREFIX), record).otherwise(
        F.concat(F.lit(_ACTION_PREFIX), record)
    )
    lines = spark.read.text(paths, lineSep="\n" + _ACTION_PREFIX).select(
        F.split(full_record, "\n").alias("lines")
    )
    options = {"mode": "FAILFAST"}
    parsed = lines.select(
        F.from_json(
            F.get("lines", 0), "index struct<_index: string, _id: string>", options
        )["index"].alias("action"),
        F.from_json(F.get("lines", 1), to_ddl(fields), options).alias("document"),
    )
    return parsed.select(
        F.col("action._index").alias("index_name"),
        F.col("action._id").alias("doc_id"),
        "document.*",
    )
