"""Check Spark's physical plans for the optimizations that keep jobs fast on large and skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from postlake.operators import topics
from postlake.operators.relational import (
    BROADCAST_LIMIT_KEY,
    null_safe_join,
    top_k_per_group,
)
from postlake.plans import collection, posts, search, statistics, trends
from postlake.scratch import IterationCheckpointer, allocate_output_dir
from postlake.sources import files
from postlake.sources.topics import TopicFolder
from postlake.streaming.ingest import publish_responses
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import make_df, make_hit, land_file, make_listing, make_response

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_KEY: "0",
}
PARTITION_SIZE_CONF_KEYS = [
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
]


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.rsplit("\n+- == Initial Plan ==", 1)[0]


@pytest.mark.parametrize(
    ("plan", "columns"),
    [
        (statistics.posts_per_user, "user_name:string"),
        (statistics.posts_per_day, "etl_date:string"),
        (statistics.avg_score_per_topic, "score:float,topic:string"),
        (statistics.top_user_per_day, "etl_date:string,user_name:string"),
        (
            trends.topic_subreddit_mix,
            "subreddit:string,url:string,ts:string,topic:string,user_name:string",
        ),
        (
            search.trending_words,
            "title:string,text:string,url:string,ts:string,topic:string,user_name:string",
        ),
        (
            posts.post_revisions,
            "etl_date:string,title:string,text:string,url:string,ts:string,topic:string,user_name:string",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_lake_is_scanned_once_with_column_pruning(
    spark, data_dir, capsys, plan, columns
):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", get_final_plan(plan(spark, data_dir), capsys)
    ) == [columns]


def test_keyword_search_shuffles_posts_once_without_shuffling_words(
    spark, data_dir, set_conf, capsys
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(search.keyword_search(spark, data_dir), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_response_body_is_parsed_in_single_plan_node(spark, data_dir, capsys):
    plan_lines = get_final_plan(
        collection.topic_match(spark, data_dir), capsys
    ).splitlines()
    assert sum("from_json(" in line for line in plan_lines) == 1


def test_quantiles_do_not_coalesce_lake_scan(spark, data_dir, capsys):
    assert not re.search(
        r"Coalesce \d",
        get_final_plan(statistics.approx_score_quantiles(spark, data_dir), capsys),
    )


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (collection.topic_match, collection.TOPIC_MATCH_SQL),
        (search.keyword_search, search.KEYWORD_MATCHES_SQL),
        (search.phrase_search, search.PHRASE_OCCURRENCES_SQL),
        (search.ranked_search, search.MOST_RELEVANT_POSTS_SQL),
    ],
    ids=["topics", "keywords", "phrases", "ranked"],
)
def test_plans_use_equi_joins_when_broadcast_is_disabled(
    spark, awkward_dir, set_conf, capsys, plan, sql
):
    set_conf(NO_BROADCAST_CONF)
    result_df = plan(spark, awkward_dir)
    assert not re.search("Broadcast|Cartesian", get_final_plan(result_df, capsys))
    assert_matches_sql(result_df, sql, awkward_dir)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about a third of the rows have key 0."""
    return spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    )


def test_joining_back_aggregates_splits_skewed_partition(skewed, set_conf, capsys):
    set_conf(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    assert "skew=true" in get_final_plan(
        null_safe_join(skewed, skewed.groupBy("key").count(), ["key"]), capsys
    )


def test_skewed_topic_is_published_by_multiple_tasks(spark, tmp_path, set_conf):
    set_conf(dict.fromkeys(PARTITION_SIZE_CONF_KEYS, "4k"))
    for batch in range(6):
        response = make_response(
            batch,
            make_listing(*(make_hit(url=f"{batch}/{i}") for i in range(300))),
            "busy",
        )
        responses_dir = land_file(tmp_path / "saved", "search_responses", [response])
    publish_responses(responses_dir, TopicFolder(spark, str(tmp_path / "topics")))
    assert len(list(tmp_path.glob("topics/messages/channel=busy/*.parquet"))) > 1

    set_conf(dict.fromkeys(PARTITION_SIZE_CONF_KEYS, "64m"))
    publish_responses(responses_dir, TopicFolder(spark, str(tmp_path / "gathered")))
    assert len(list(tmp_path.glob("gathered/messages/channel=busy/*.parquet"))) == 1


def test_top_k_applies_group_limit_before_shuffle(skewed, capsys):
    plan = get_final_plan(top_k_per_group(skewed, ["key"], [F.desc("id")], 5), capsys)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_salted_top_k_is_exact_for_large_k(skewed):
    ranked_df = top_k_per_group(skewed, ["key"], [F.asc("id")], 2000).filter("key = 0")
    hot_key_ids = [i for i in range(90_000) if i % 3 == 0 or i % 500 == 0]
    assert_same_rows(
        ranked_df.select("rank", "id"), list(enumerate(hot_key_ids[:2000], 1))
    )


def test_topic_overlap_counts_all_pairs_for_url_shared_by_many_topics(spark):
    lake_df = make_df(
        spark,
        "post_lake",
        [{"topic": f"t{i}", "url": "everywhere"} for i in range(300)],
    )
    assert_same_rows(
        topics.compute_topic_overlap(lake_df).groupBy("shared", "jaccard").count(),
        [(1, 1.0, 300 * 299 // 2)],
    )


def make_stub_session(master: str, checkpoint_dir: str | None):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_output_dir_on_cluster_requires_shared_checkpoint_dir():
    assert allocate_output_dir(
        make_stub_session("yarn", "hdfs:///shared/"), "links"
    ).startswith("hdfs:///shared/postlake-links-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_output_dir(make_stub_session("yarn", None), "links")


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer("test")
    first_df = checkpointer.advance(spark.range(3))
    first_checkpoint_files = first_df.inputFiles()
    assert checkpointer.advance(first_df.filter("id > 0")).count() == 2
    assert not any(files.exists(spark, path) for path in first_checkpoint_files)
