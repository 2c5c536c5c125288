"""Helpers for measuring how many rows a Spark job scans."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of input records across its stages."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    scala_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_context.listenerBus().waitUntilEmpty()
    job_ids = scala_context.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        scala_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
