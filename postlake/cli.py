"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from postlake.jobs.hourly import fetch_and_publish
from postlake.jobs.refresh import (
    STATISTICS_TABLES,
    create_statistics_branch,
    rebuild_statistics,
    refresh_statistics,
    refresh_versioned,
)
from postlake.jobs.route import run_pipeline
from postlake.operators.polls import create_hourly_run, build_poll_requests
from postlake.plans import (
    collection,
    landing,
    live,
    networks,
    posts,
    predictions,
    search,
    statistics,
    trends,
    versions,
)
from postlake.session import build_session
from postlake.sources.bulk import DEFAULT_INDEX, export_posts
from postlake.sources.lake import ROWS_PER_FILE, Lake, compact_lake, read_lake
from postlake.sources.search_service import SearchService, save_responses
from postlake.sources.topics import KafkaTopics, TopicFolder, read_message_stream
from postlake.sources.versioned import MAIN_BRANCH, VersionedTable
from postlake.sources.warehouse import Warehouse
from postlake.sources.word_index import DEFAULT_BUCKETS, WordIndex
from postlake.streaming.activity import (
    DailyStatistics,
    IncrementalStatistics,
    SlidingActivity,
)
from postlake.streaming.ingest import publish_responses
from postlake.streaming.loaders import LakeLoader, SearchLoader
from postlake.streaming.posts import (
    CurrentPosts,
    RepeatRemoval,
    RisingPosts,
    SearchAlerts,
)
from postlake.streaming.runtime import Consumer
from postlake.streaming.sessions import AuthorSessions

QUERY_REGISTRY: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        collection,
        landing,
        statistics,
        versions,
        search,
        posts,
        trends,
        networks,
        live,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

CONSUMERS: dict[str, type[Consumer]] = {
    "lake": LakeLoader,
    "search": SearchLoader,
    "first-arrivals": RepeatRemoval,
    "daily": DailyStatistics,
    "activity": SlidingActivity,
    "sessions": AuthorSessions,
    "rising": RisingPosts,
    "alerts": SearchAlerts,
    "current-posts": CurrentPosts,
    "statistics": IncrementalStatistics,
}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_key_value_arg(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_lake_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", nargs="+", required=True, help="files, folders or globs of Parquet"
    )


def _add_responses_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--responses", required=True, help="folder of saved search responses"
    )


def _add_run_id_arg(parser: ArgumentParser) -> None:
    help_text = "a run appends once per id (default: that of an unfinished run, or else today's UTC date)"
    parser.add_argument("--run-id", help=help_text)


def _add_warehouse_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--namespace", required=True, help="database, or catalog.database"
    )
    parser.add_argument(
        "--location", required=True, help="folder of the namespace's tables"
    )
    parser.add_argument(
        "--provider", default="parquet", help="format of new tables (default: parquet)"
    )


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, args.location, args.provider)


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the result as Parquet")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)


def _fetch_options(parser: ArgumentParser) -> None:
    _add_responses_arg(parser)
    parser.add_argument("--url", required=True, help="address of the search endpoint")
    parser.add_argument(
        "--token-file", required=True, help="local file that holds the access token"
    )
    parser.add_argument(
        "--connections", type=int, default=4, help="requests under way at once"
    )
    keyword_group = parser.add_mutually_exclusive_group(required=True)
    keyword_group.add_argument("--keywords", help="keywords separated by commas")
    keyword_group.add_argument("--runs", help="table of poll runs and their keywords")


def _create_search_service(args: Namespace) -> SearchService:
    return SearchService(
        args.url,
        Path(args.token_file).read_text().strip(),
        connections=args.connections,
    )


def _runs(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.runs)
        if args.runs
        else create_hourly_run(spark, args.keywords, datetime.now(timezone.utc))
    )


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch and save the latest search results for given keywords (once per hour) or pending poll run keywords."""
    save_responses(
        build_poll_requests(_runs(spark, args)),
        _create_search_service(args),
        args.responses,
    )


def _add_topic_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topics",
        required=True,
        help="folder of the topics, or with --kafka of the job's progress",
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    parser.add_argument(
        "--kafka-partitions",
        type=int,
        help="partitions of each Kafka topic; needed with --kafka",
    )


def _topics(spark: SparkSession, args: Namespace) -> TopicFolder | KafkaTopics:
    if args.kafka:
        return KafkaTopics(spark, args.kafka, args.topics, args.kafka_partitions)
    return TopicFolder(spark, args.topics)


def _publish_options(parser: ArgumentParser) -> None:
    _add_responses_arg(parser)
    _add_topic_args(parser)
    parser.add_argument(
        "--runs",
        help="table of poll runs; responses to other keywords than their run's are held",
    )
    parser.add_argument(
        "--keywords",
        help="publish only these keywords, separated by commas, and hold the rest",
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish search results from newly saved responses to their topics."""
    runs_df = spark.read.parquet(args.runs) if args.runs else None
    publish_responses(args.responses, _topics(spark, args), runs_df, args.keywords)


def _hourly_options(parser: ArgumentParser) -> None:
    _fetch_options(parser)
    _add_topic_args(parser)
    parser.add_argument(
        "--override", help="keywords, separated by commas, to take this time instead"
    )


def _hourly(spark: SparkSession, args: Namespace) -> None:
    """Fetch and publish the latest search results for the configured keywords or a one-off override."""
    fetch_and_publish(
        _runs(spark, args),
        _create_search_service(args),
        args.responses,
        _topics(spark, args),
        args.override,
    )


def _consume_options(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="consumer", required=True)
    for name, consumer_cls in CONSUMERS.items():
        subparser = subparsers.add_parser(
            name, help=consumer_cls.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--root", required=True, help="folder of the job's results and checkpoints"
        )
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--topics", help="folder that 'publish' writes to")
        source_group.add_argument(
            "--archive", help="Parquet file or folder of archived messages"
        )
        source_group.add_argument(
            "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
        )
        subparser.add_argument(
            "--every", help="keep running at an interval such as '5 minutes'"
        )
        _add_key_value_arg(
            subparser, "--option", "option of the source, such as maxBytesPerTrigger"
        )
        if consumer_cls is SearchAlerts:
            subparser.add_argument(
                "--searches", required=True, help="table of saved searches"
            )
        if consumer_cls in (CurrentPosts, IncrementalStatistics):
            _add_lake_args(subparser)
        if consumer_cls is IncrementalStatistics:
            _add_warehouse_args(subparser)


def _messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.archive:
        return read_message_stream(spark, args.archive, **dict(args.option))
    topics = (
        KafkaTopics(spark, args.kafka, args.root)
        if args.kafka
        else TopicFolder(spark, args.topics)
    )
    return topics.stream(**dict(args.option))


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming consumer on the topics, resuming from its last checkpoint."""
    consumer_cls = CONSUMERS[args.consumer]
    if consumer_cls is SearchAlerts:
        consumer = SearchAlerts(spark, args.root, spark.read.parquet(args.searches))
    elif consumer_cls is IncrementalStatistics:
        consumer = IncrementalStatistics(spark, args.root, _warehouse(spark, args))
    else:
        consumer = consumer_cls(spark, args.root)
    if isinstance(consumer, (CurrentPosts, IncrementalStatistics)):
        consumer.load_lake(read_lake(spark, *args.lake))
    consumer.run(_messages(spark, args), args.every)


def _refresh_options(parser: ArgumentParser) -> None:
    _add_lake_args(parser)
    _add_warehouse_args(parser)
    _add_run_id_arg(parser)
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--replace",
        action="store_true",
        help="replace the tables' rows instead of appending",
    )
    mode_group.add_argument(
        "--versioned",
        action="store_true",
        help="append to versioned tables and tag the run",
    )
    parser.add_argument(
        "--branch", help="with --versioned, the branch to append to (default: main)"
    )
    parser.add_argument(
        "--partition-authors",
        action="store_true",
        help="partition a new author table by author",
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Compute the five statistics over the whole lake and append to or overwrite their tables."""
    if args.branch is not None and not args.versioned:
        raise SystemExit("--branch needs --versioned")
    if args.replace:
        rebuild_statistics(_warehouse(spark, args), args.lake, args.partition_authors)
    elif args.versioned:
        refresh_versioned(
            _warehouse(spark, args),
            args.lake,
            args.run_id,
            MAIN_BRANCH if args.branch is None else args.branch,
        )
    else:
        refresh_statistics(
            _warehouse(spark, args), args.lake, args.run_id, args.partition_authors
        )


_VERSION_ACTIONS: dict[str, Callable[[VersionedTable, str], DataFrame | None]] = {
    "read": VersionedTable.read,
    "read-snapshot": lambda table, snapshot_id: table.read(int(snapshot_id)),
    "diff": lambda table, name: table.diff([name]),
    "history": lambda table, _: table.history().orderBy("snapshot_id"),
    "snapshots": lambda table, _: table.snapshots().orderBy("snapshot_id"),
    "create-branch": VersionedTable.create_branch,
    "create-tag": VersionedTable.create_tag,
    "drop-branch": VersionedTable.drop_branch,
}


def _versions_options(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=[table.name for table in STATISTICS_TABLES])
    parser.add_argument("action", choices=list(_VERSION_ACTIONS))
    parser.add_argument(
        "name",
        nargs="?",
        default=MAIN_BRANCH,
        help="branch, tag or snapshot id (default: main)",
    )
    _add_warehouse_args(parser)
    _add_output_args(parser)


def _versions(spark: SparkSession, args: Namespace) -> None:
    """Read, diff, branch or tag a table written by 'refresh --versioned'."""
    table = next(table for table in STATISTICS_TABLES if table.name == args.table)
    result_df = _VERSION_ACTIONS[args.action](
        VersionedTable(_warehouse(spark, args), table), args.name
    )
    if result_df is not None:
        _write_or_show(result_df, args)


def _branch_options(parser: ArgumentParser) -> None:
    parser.add_argument("name", help="name of the branch")
    _add_warehouse_args(parser)


def _branch(spark: SparkSession, args: Namespace) -> None:
    """Create a branch in all five versioned tables for use with 'refresh --versioned --branch'."""
    create_statistics_branch(_warehouse(spark, args), args.name)


def _route_options(parser: ArgumentParser) -> None:
    _add_responses_arg(parser)
    _add_warehouse_args(parser)
    _add_run_id_arg(parser)
    parser.add_argument(
        "--root",
        required=True,
        help="folder of the topics, the lake and the search documents",
    )


def _route(spark: SparkSession, args: Namespace) -> None:
    """Process new responses end to end, updating the lake, search documents and statistics."""
    run_pipeline(args.responses, args.root, _warehouse(spark, args), args.run_id)


def _compact_options(parser: ArgumentParser) -> None:
    _add_lake_args(parser)
    parser.add_argument(
        "--output",
        help="lake to gather the files in (default: compact each lake where it is)",
    )
    parser.add_argument("--max-rows-per-file", type=int, default=ROWS_PER_FILE)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the lake into a few compressed files per load date."""
    if args.output:
        compact_lake(spark, args.lake, args.output, args.max_rows_per_file)
    else:
        for path in args.lake:
            Lake(spark, path).compact(args.max_rows_per_file)


def _add_own_lake(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, help="folder of a lake that this library wrote"
    )


def _backfill_options(parser: ArgumentParser) -> None:
    _add_own_lake(parser)
    parser.add_argument(
        "--files",
        nargs="+",
        required=True,
        help="Parquet with all rows of the days to replace",
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a lake by overwriting entire load dates with rows from the given files."""
    Lake(spark, args.lake).replace_days(read_lake(spark, *args.files))


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the author and content of every post in a lake that was observed as deleted."""
    Lake(spark, args.lake).erase_deleted_posts()


def _export_options(parser: ArgumentParser) -> None:
    _add_lake_args(parser)
    parser.add_argument("--output", required=True, help="new folder for the bulk files")
    parser.add_argument(
        "--index", default=DEFAULT_INDEX, help="name of the search index"
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export one search document per post as bulk indexing files."""
    export_posts(read_lake(spark, *args.lake), args.output, args.index)


def _index_options(parser: ArgumentParser) -> None:
    _add_lake_args(parser)
    parser.add_argument("--output", required=True, help="new folder for the index")
    parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="folders that words are spread over",
    )


def _index(spark: SparkSession, args: Namespace) -> None:
    """Build the inverted index from words to posts."""
    WordIndex.build(read_lake(spark, *args.lake), args.output, args.buckets)


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=sorted(QUERY_REGISTRY),
        metavar="NAME",
        help=f"one of: {', '.join(sorted(QUERY_REGISTRY))}",
    )
    parser.add_argument("data_dir", help="folder of <table>.parquet files")
    _add_output_args(parser)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables, then show the first rows or write the full result."""
    _write_or_show(QUERY_REGISTRY[args.name](spark, args.data_dir), args)


_COMMANDS = {
    "fetch": (_fetch_options, _fetch),
    "publish": (_publish_options, _publish),
    "hourly": (_hourly_options, _hourly),
    "consume": (_consume_options, _consume),
    "refresh": (_refresh_options, _refresh),
    "versions": (_versions_options, _versions),
    "branch": (_branch_options, _branch),
    "route": (_route_options, _route),
    "compact": (_compact_options, _compact),
    "backfill": (_backfill_options, _backfill),
    "erase": (_add_own_lake, _erase),
    "export": (_export_options, _export),
    "index": (_index_options, _index),
    "query": (_query_options, _query),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="postlake", description="Collect, store, search and analyse forum posts."
    )
    _add_key_value_arg(parser, "--conf", "Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (add_args, job) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        add_args(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("postlake").setLevel(logging.INFO)
    args.job(build_session(f"postlake {args.command}", dict(args.conf)), args)
