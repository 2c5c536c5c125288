"""End-to-end CLI tests, from saved responses to statistics tables."""

import uuid
from functools import partial

import pytest

from postlake import cli
from postlake.cli import QUERY_REGISTRY, build_parser
from postlake.session import build_catalog_settings, build_object_store_settings
from postlake.sources.search_service import SearchService
from postlake.sources.topics import TopicFolder
from postlake.sources.versioned import VersionError
from postlake.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.stops import stopping
from tests.tables import make_hit, land_file, make_listing, make_message, make_response


def run(spark, *argv) -> None:
    args = build_parser().parse_args(map(str, argv))
    args.job(spark, args)


def test_pipeline_runs_from_responses_to_statistics(spark, tmp_path):
    responses = [
        make_response(1, make_listing(make_hit(author="ada"), make_hit(author="bo"))),
        make_response(2, make_listing(make_hit()), "unwanted"),
    ]
    responses_dir = land_file(tmp_path / "saved", "search_responses", responses)
    namespace = f"cli_{uuid.uuid4().hex}"

    run(
        spark,
        "publish",
        "--responses",
        responses_dir,
        "--topics",
        tmp_path / "topics",
        "--keywords",
        "boats",
    )
    rate_limit_args = ["--option", "maxFilesPerTrigger=1"]
    run(
        spark,
        "consume",
        "lake",
        "--topics",
        tmp_path / "topics",
        "--root",
        tmp_path / "lake",
        *rate_limit_args,
    )
    run(
        spark,
        "compact",
        "--lake",
        tmp_path / "lake/posts",
        "--output",
        tmp_path / "compacted",
    )
    run(
        spark,
        "refresh",
        "--lake",
        tmp_path / "compacted",
        "--namespace",
        namespace,
        "--location",
        tmp_path / "tables",
    )
    assert_same_rows(spark.table(f"{namespace}.topic_count"), [("boats", 2)])


def test_fetch_authenticates_with_token_file(spark, tmp_path, monkeypatch):
    # The URL and token are fake, and the stub transport makes no network calls.
    monkeypatch.setattr(
        cli,
        "SearchService",
        partial(SearchService, pause=0, transport=lambda *args: (200, str(args))),
    )
    (tmp_path / "token").write_text("made-up\n")
    service_args = [
        "--url",
        "https://forum.example/search",
        "--token-file",
        tmp_path / "token",
    ]
    run(
        spark,
        "fetch",
        *service_args,
        "--keywords",
        "boats,knots",
        "--responses",
        tmp_path / "saved",
    )

    responses = spark.read.parquet(str(tmp_path / "saved")).collect()
    assert sorted(row.topic for row in responses if "'Bearer made-up'" in row.body) == [
        "boats",
        "knots",
    ]


def test_hourly_job_fetches_and_publishes_each_keyword_once(
    spark, tmp_path, monkeypatch
):
    # The URL and token are fake, and the stub transport makes no network calls.
    stub_response = (200, make_listing(make_hit()))
    monkeypatch.setattr(
        cli,
        "SearchService",
        partial(SearchService, pause=0, transport=lambda *_: stub_response),
    )
    (tmp_path / "token").write_text("made-up")
    runs_dir = land_file(
        tmp_path / "runs", "poll_runs", [{"run_id": 1, "keywords": "boats,knots"}]
    )
    hourly_args = [
        "--url",
        "https://forum.example/search",
        "--token-file",
        tmp_path / "token",
        "--runs",
        runs_dir,
    ]
    hourly_args += ["--responses", tmp_path / "saved", "--topics", tmp_path / "topics"]
    topics = TopicFolder(spark, str(tmp_path / "topics"))

    run(spark, "hourly", *hourly_args, "--override", "sails,boats")
    assert_same_rows(topics.read().select("topic"), [("boats",), ("sails",)])
    run(spark, "hourly", *hourly_args)
    assert_same_rows(
        topics.read().select("topic"), [("boats",), ("knots",), ("sails",)]
    )


def test_refresh_restarted_on_later_day_appends_no_duplicates(spark, tmp_path):
    namespace = f"cli_{uuid.uuid4().hex}"
    lake_dir = land_file(tmp_path / "lake", "post_lake", [{"topic": "boats"}])
    refresh_args = [
        "refresh",
        "--lake",
        lake_dir,
        "--namespace",
        namespace,
        "--location",
        tmp_path / "tables",
    ]
    with stopping(Warehouse, "append", after=True):
        run(spark, *refresh_args, "--run-id", "2024-10-22")
    run(spark, *refresh_args)
    assert_same_rows(spark.table(f"{namespace}.topic_count"), [("boats", 1)])


def test_branch_refresh_leaves_catalog_tables_unchanged(spark, tmp_path, capsys):
    namespace = f"cli_{uuid.uuid4().hex}"
    lake_dir = land_file(tmp_path / "lake", "post_lake", [{"topic": "boats"}])
    warehouse_args = ["--namespace", namespace, "--location", tmp_path / "tables"]
    refresh_args = [
        "refresh",
        "--lake",
        lake_dir,
        "--versioned",
        "--run-id",
        "monday",
        *warehouse_args,
    ]
    run(spark, *refresh_args)
    paths_before = set(tmp_path.rglob("*"))
    for invalid_branch in ("trial", "monday"):
        with pytest.raises(VersionError, match="has no branch"):
            run(spark, *refresh_args, "--branch", invalid_branch)
    assert set(tmp_path.rglob("*")) == paths_before

    run(spark, "branch", "trial", *warehouse_args)
    run(spark, *refresh_args, "--branch", "trial")
    assert_same_rows(
        spark.sql(f"SELECT * FROM {namespace}.topic_count"), [("boats", 1)]
    )
    run(spark, "versions", "topic_count", "read", "trial", *warehouse_args)
    assert capsys.readouterr().out.count("|boats|    1|") == 2


def test_backfill_erase_and_compact_update_lake_in_place(spark, tmp_path):
    observations = [
        {"url": "a", "user_name": "ada"},
        {"url": "a", "user_name": "[deleted]", "text": "[deleted]"},
    ]
    run(
        spark,
        "backfill",
        "--lake",
        tmp_path / "lake",
        "--files",
        land_file(tmp_path / "old", "post_lake", observations),
    )
    run(spark, "erase", "--lake", tmp_path / "lake")
    run(spark, "compact", "--lake", tmp_path / "lake")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "lake")).select("user_name"),
        [("[deleted]",)] * 2,
    )


def test_versioned_tables_can_be_branched_and_read(spark, tmp_path, capsys):
    warehouse_args = [
        "--namespace",
        f"cli_{uuid.uuid4().hex}",
        "--location",
        tmp_path / "tables",
    ]
    lake_dir = land_file(tmp_path / "lake", "post_lake", [{"topic": "boats"}])
    run(spark, "refresh", "--lake", lake_dir, "--versioned", *warehouse_args)
    run(spark, "versions", "topic_count", "create-branch", "trial", *warehouse_args)

    for action in (["read", "trial"], ["read-snapshot", 1]):
        run(spark, "versions", "topic_count", *action, *warehouse_args)
        assert "|boats|    1|" in capsys.readouterr().out


@pytest.mark.parametrize("consumer", ["alerts", "current-posts", "statistics"])
def test_consumers_receive_additional_inputs(spark, tmp_path, consumer):
    lake_args = [
        "--lake",
        land_file(tmp_path / "lake", "post_lake", [{"topic": "boats"}]),
    ]
    extra_args = {
        "alerts": [
            "--searches",
            land_file(
                tmp_path / "searches",
                "saved_searches",
                [{"search_id": 1, "terms": "oar"}],
            ),
        ],
        "current-posts": lake_args,
        "statistics": [
            *lake_args,
            "--namespace",
            f"cli_{uuid.uuid4().hex}",
            "--location",
            tmp_path / "tables",
        ],
    }
    archive_dir = land_file(
        tmp_path / "messages", "topic_messages", [make_message(1, title="oar")]
    )
    run(
        spark,
        "consume",
        consumer,
        "--archive",
        archive_dir,
        "--root",
        tmp_path / "job",
        *extra_args[consumer],
    )
    assert (
        spark.read.parquet(str(max(tmp_path.glob("job/*/changes/*/batch-*")))).count()
        > 0
    )


def test_runs_query_by_name(spark, data_dir, tmp_path):
    run(spark, "query", "top_users", data_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERY_REGISTRY.values())


@pytest.mark.parametrize(
    "arguments",
    [
        "query nothing here",
        "consume alerts --root a --topics b",
        "--conf no-value query top_users a",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())


def test_storage_and_catalog_settings_are_configurable():
    assert (
        build_object_store_settings("https://store.example")[
            "spark.hadoop.fs.s3a.endpoint"
        ]
        == "https://store.example"
    )
    assert build_catalog_settings(
        "lake", "example.Catalog", {"uri": "https://catalog.example"}
    ) == {
        "spark.sql.catalog.lake": "example.Catalog",
        "spark.sql.catalog.lake.uri": "https://catalog.example",
    }
