"""End-to-end pipeline: publish saved responses to topics, load the lake and search documents, refresh statistics."""

from __future__ import annotations

from functools import partial

from postlake.jobs.refresh import StatisticsTables, refresh_statistics
from postlake.session import run_concurrently
from postlake.sources.topics import TopicFolder
from postlake.sources.warehouse import Warehouse
from postlake.streaming.ingest import publish_responses
from postlake.streaming.loaders import LakeLoader, SearchLoader


def run_pipeline(
    responses_path: str, root: str, warehouse: Warehouse, run_id: str | None = None
) -> StatisticsTables:
    """Ingest new responses into the topics, lake and search documents under ``root``, then refresh the statistics.

    Each stage checkpoints its own progress, so an interrupted run can be retried with the same ``run_id`` without
    data loss or duplicates.
    """
    spark = warehouse.spark
    topics = TopicFolder(spark, f"{root}/topics")
    publish_responses(responses_path, topics)
    lake_loader = LakeLoader(spark, f"{root}/lake")
    search_loader = SearchLoader(spark, f"{root}/search", keep_rejects=False)
    run_concurrently(
        spark,
        [
            partial(consumer.run, topics.stream())
            for consumer in (lake_loader, search_loader)
        ],
    )
    return refresh_statistics(warehouse, [lake_loader.lake.path], run_id)
