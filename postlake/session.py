"""Helpers for building a Spark session and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    # The jobs rely on adaptive query execution (AQE) to handle skewed joins and size output files.
    "spark.sql.adaptive.enabled": "true",
    # A single batch or iteration can overflow the default codegen cache, evicting classes that the next one reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The time zone affects how timestamps are displayed, but not the results.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "postlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the library defaults, which override the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_object_store_settings(endpoint: str) -> dict[str, str]:
    """Return ``s3a://`` settings for an S3-compatible store. Credentials come from Hadoop's credential providers."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def build_catalog_settings(
    name: str, implementation: str, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return settings that register a catalog plugin, so a warehouse namespace can be ``<name>.<database>``."""
    prefix = f"spark.sql.catalog.{name}"
    return {
        prefix: implementation,
        **{f"{prefix}.{key}": value for key, value in (options or {}).items()},
    }


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent actions concurrently in the caller's job group. Once all finish, raise the first error if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
