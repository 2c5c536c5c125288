"""Fetch listings from the forum's search service on the executors."""

from __future__ import annotations

import http.client
import random
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlake.functions.text import COMMUNITY_PREFIX
from postlake.operators.relational import null_safe_join
from postlake.schemas import PAGE_SIZE, RESPONSE_COLUMNS, to_ddl
from postlake.scratch import materialize
from postlake.sources import files

# This is the only Python code that runs on executors. Pickle it by value so they don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTTP status and response body. Both are None if no response was received.
SearchResponse = tuple[int | None, str | None]

_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> SearchResponse:
    """Send one GET request. The headers contain a token, so they are not forwarded on redirects."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class SearchService:
    """A search API client, rate-limited to ``connections`` requests every ``pause`` seconds."""

    url: str
    token: str = field(repr=False)
    user_agent: str = "postlake"
    connections: int = 4
    pause: float = 1.0
    attempts: int = 3
    timeout: float = 30.0
    transport: Callable[[str, Mapping[str, str], float], SearchResponse] = http_get

    def newest(self, topic: str) -> SearchResponse:
        """Fetch one page of a keyword's newest hits, retrying transient failures with exponential backoff."""
        query = urllib.parse.urlencode(
            {"q": COMMUNITY_PREFIX + topic, "limit": PAGE_SIZE, "sort": "new"}
        )
        headers = {
            "Authorization": f"Bearer {self.token}",
            "User-Agent": self.user_agent,
        }
        status = body = None
        for attempt in range(self.attempts):
            time.sleep(self.pause * 2**attempt)
            status, body = self.transport(f"{self.url}?{query}", headers, self.timeout)
            if status not in _RETRYABLE_STATUSES:
                break
        return status, body


def fetch_listings(topics_df: DataFrame, service: SearchService) -> DataFrame:
    """Fetch the search response for each distinct ``topic``. Failed requests also produce a row.

    The responses are materialized eagerly, so reusing them or losing an executor later doesn't repeat any requests.
    """
    columns = {
        name: RESPONSE_COLUMNS[name]
        for name in ("topic", "fetched_at", "http_status", "body")
    }
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for topic in batch.column("topic").to_pylist():
                status, body = service.newest(topic)
                yield pa.record_batch(
                    [[topic], [datetime.now(timezone.utc)], [status], [body]],
                    schema=arrow_schema,
                )

    distinct_topics_df = (
        topics_df.select("topic").distinct().repartition(service.connections, "topic")
    )
    return materialize(
        distinct_topics_df.mapInArrow(fetch_partition, schema), "listings"
    )


def save_responses(requests_df: DataFrame, service: SearchService, path: str) -> None:
    """Fetch and append responses for the ``(run_id, topic)`` requests that have none saved at ``path``.

    Runs that request the same keyword share one HTTP request.
    """
    spark = requests_df.sparkSession
    requests_df = requests_df.select("run_id", "topic")
    if files.exists(spark, path):
        saved_df = spark.read.schema(to_ddl(RESPONSE_COLUMNS)).parquet(path)
        requests_df = requests_df.join(
            saved_df.select("run_id", "topic").distinct(),
            ["run_id", "topic"],
            "left_anti",
        )
    responses_df = null_safe_join(
        requests_df, fetch_listings(requests_df, service), ["topic"]
    )
    responses_df = responses_df.withColumn(
        "response_id", F.shiftrightunsigned(F.xxhash64("run_id", "topic"), 1)
    )
    # With the default attempt ID, this write would also commit the completed tasks of a killed write.
    writer = responses_df.select(*RESPONSE_COLUMNS).write.mode("append")
    writer.option(
        "mapreduce.job.application.attempt.id", random.randrange(1, 2**31)
    ).parquet(path)
