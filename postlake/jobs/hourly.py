"""Hourly job that fetches and publishes the latest search results for each keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlake.operators.polls import build_poll_requests
from postlake.sources.search_service import SearchService, save_responses
from postlake.sources.topics import KafkaTopics, TopicFolder
from postlake.streaming.ingest import publish_responses


def fetch_and_publish(
    runs_df: DataFrame,
    service: SearchService,
    responses_path: str,
    topics: TopicFolder | KafkaTopics,
    override_keywords: str | None = None,
) -> None:
    """Fetch results for the runs' keywords (or ``override_keywords``), then publish all unpublished saved responses.

    Responses are saved first, so retrying after an interruption does not duplicate requests or messages.
    """
    save_responses(
        build_poll_requests(runs_df, override_keywords), service, responses_path
    )
    publish_responses(responses_path, topics)
