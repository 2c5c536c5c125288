"""Tests for the bulk export files and the inverted word index."""

import json
import re
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlake.operators.relational import BROADCAST_LIMIT_KEY
from postlake.plans import search
from postlake.schemas import LAKE_COLUMNS
from postlake.sources.bulk import export_posts, read_bulk
from postlake.sources.datasets import post_lake, read_table
from postlake.sources.word_index import WordIndex, compute_term_frequencies
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.scans import count_scanned_rows
from tests.tables import make_df, land_file


def test_bulk_export_writes_action_document_pairs_with_deterministic_ids(
    spark, tmp_path, awkward_dir
):
    export_posts(
        post_lake(spark, awkward_dir), str(tmp_path / "first"), documents_per_file=7
    )
    export_posts(post_lake(spark, awkward_dir).repartition(5), str(tmp_path / "second"))

    ids = []
    for file in (tmp_path / "first").glob("part-*"):
        lines = [json.loads(line) for line in file.read_bytes().splitlines()]
        assert len(lines) % 2 == 0 and len(lines) <= 14
        assert all(list(document) == list(LAKE_COLUMNS) for document in lines[1::2])
        ids += [
            (action["index"]["_index"], action["index"]["_id"]) for action in lines[::2]
        ]
    assert_same_rows(
        read_bulk(spark, str(tmp_path / "second")).select("index_name", "doc_id"), ids
    )


def test_bulk_read_preserves_action_document_pairs_across_input_splits(
    spark, awkward_dir, set_conf
):
    documents_df = search.search_export(spark, awkward_dir)
    set_conf({"spark.sql.files.maxPartitionBytes": "701"})
    assert_matches_sql(documents_df, search.EXPORTED_DOCUMENTS_SQL, awkward_dir)


@pytest.fixture
def index(spark, tmp_path, awkward_dir) -> WordIndex:
    WordIndex.build(post_lake(spark, awkward_dir), str(tmp_path), buckets=5)
    return WordIndex(spark, str(tmp_path))


def test_word_lookup_reads_only_one_bucket(spark, tmp_path, index):
    expected = collect_rows(index.read().filter(F.col("word") == "café"))
    bucket = (
        spark.read.parquet(str(tmp_path / "postings"))
        .filter(F.col("word") == "café")
        .first()
        .bucket
    )
    # Corrupt the other buckets so that the lookup fails unless they are pruned.
    for file in tmp_path.glob(f"postings/bucket=[!{bucket}]/*.parquet"):
        file.write_text("not Parquet")

    assert expected
    assert_same_rows(index.lookup("CAFÉ"), expected)


def test_index_search_matches_reference_sql(spark, awkward_dir, index):
    matches_df = index.search(read_table(spark, awkward_dir, "saved_searches"))
    assert_matches_sql(matches_df, search.KEYWORD_MATCHES_SQL, awkward_dir)


def test_index_search_pushes_down_word_filter(spark, index, capsys, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    index.search(
        make_df(spark, "saved_searches", [{"search_id": 1, "terms": "Oar sail"}])
    ).explain()
    assert re.search(
        r"PushedFilters: \[In\(word, \[(oar,sail|sail,oar)\]", capsys.readouterr().out
    )


def test_bucket_files_are_range_partitioned_by_word(
    spark, tmp_path, awkward_dir, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    WordIndex.build(post_lake(spark, awkward_dir), str(tmp_path), buckets=1)
    part_files = sorted(tmp_path.glob("postings/*/*.parquet"))
    words = [
        word
        for file in part_files
        for word in pq.ParquetFile(file).read()["word"].to_pylist()
    ]
    assert len(part_files) > 1 and words == sorted(words)


def test_term_frequencies_are_counted_separately_for_title_and_text(spark, tmp_path):
    posts = [
        {"url": "both", "title": "Oar, oars; OAR", "text": "sail oar " * 5000},
        {"url": "title", "title": "sail"},
        {"url": "text", "title": "?", "text": "7"},
        {"url": "wordless", "title": "", "text": "..."},
        {"url": "null"},
    ]
    postings_df = WordIndex.build(
        make_df(spark, "post_lake", posts), str(tmp_path)
    ).read()
    assert_same_rows(
        postings_df.select("url", "word", "in_title", "in_text", "posts_with_word"),
        [
            ("both", "oar", 2, 5000, 1),
            ("both", "oars", 1, 0, 1),
            ("both", "sail", 0, 5000, 2),
            ("title", "sail", 1, 0, 2),
            ("text", "7", 0, 1, 1),
        ],
    )


COMMON_WORDS = " ".join(f"w{i}" for i in range(100))


def make_lake_with_large_postings(spark, num_posts: int):
    """Create posts that share the same 100 words, with URLs padded so that each posting is about 1 KB."""
    rows = [{"url": str(i).zfill(1000), "text": COMMON_WORDS} for i in range(num_posts)]
    return make_df(spark, "post_lake", rows)


def test_index_build_scans_lake_once_without_rereading_postings(spark, tmp_path):
    posts = [{"url": str(i), "text": COMMON_WORDS} for i in range(50)]
    rows = posts * 3
    lake_df = spark.read.parquet(land_file(tmp_path / "lake", "post_lake", rows))
    assert count_scanned_rows(
        spark, lambda: WordIndex.build(lake_df, str(tmp_path / "index"))
    ) == len(rows) + 2 * len(posts)


def test_term_frequencies_sort_title_and_text_once_without_rescanning_words(
    spark, awkward_dir, capsys
):
    compute_term_frequencies(post_lake(spark, awkward_dir)).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("sort_array("),
        plan.count("slice("),
        plan.count("Generate "),
    ) == (2, 0, 1)


def test_document_frequency_counts_each_post_once_with_duplicates_and_null_keys(
    spark, tmp_path
):
    posts = [
        {"title": "oar", "text": "Oar oar"},
        {"url": "", "text": "oar ΟΔΟΣ"},
        {"url": "wordless"},
    ]
    WordIndex.build(make_df(spark, "post_lake", posts * 2), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "words")), [("oar", 2), ("οδος", 1)]
    )


@pytest.mark.parametrize("posts", [[], [{}, {"url": "a", "title": "", "text": "..."}]])
def test_index_is_empty_when_lake_has_no_words(spark, tmp_path, posts):
    word_index = WordIndex.build(make_df(spark, "post_lake", posts), str(tmp_path))
    assert word_index.read().collect() == []
    assert (
        word_index.search(
            make_df(spark, "saved_searches", [{"search_id": 1, "terms": "oar"}])
        ).collect()
        == []
    )


def measure_peak_task_memory(spark, action) -> int:
    """Run an action and return the highest per-task peak execution memory (sorts, aggregations, joins) in bytes."""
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
    task_lists = [
        scala_context.statusStore().taskList(stage_id, 0, 1000)
        for stage_id in stage_ids
    ]
    return max(
        tasks.apply(i).taskMetrics().get().peakExecutionMemory()
        for tasks in task_lists
        for i in range(tasks.size())
    )


def test_index_build_and_search_keep_task_memory_bounded_as_lake_grows(
    spark, tmp_path, set_conf
):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.postlake.indexTaskBytes": str(8 * 2**20),
        }
    )
    searches_df = make_df(
        spark,
        "saved_searches",
        [{"search_id": 1, "terms": COMMON_WORDS, "match_mode": "all"}],
    )

    def measure_build_and_search_memory(num_posts: int) -> tuple[int, int]:
        path, matches = str(tmp_path / str(num_posts)), []
        build_peak = measure_peak_task_memory(
            spark,
            lambda: WordIndex.build(
                make_lake_with_large_postings(spark, num_posts), path, buckets=1
            ),
        )
        search_peak = measure_peak_task_memory(
            spark,
            lambda: matches.extend(
                WordIndex(spark, path).search(searches_df).collect()
            ),
        )
        assert [match.matched_words for match in matches] == [100] * num_posts
        return build_peak, search_peak

    set_conf(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}
    )
    for small_peak, large_peak in zip(
        measure_build_and_search_memory(200), measure_build_and_search_memory(2000)
    ):
        assert large_peak < 1.25 * small_peak


def test_index_read_does_not_buffer_postings_when_vocabulary_exceeds_broadcast_limit(
    spark, tmp_path, set_conf
):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_LIMIT_KEY: "0",
        }
    )

    def measure_read_memory(num_posts: int) -> int:
        word_index = WordIndex.build(
            make_lake_with_large_postings(spark, num_posts),
            str(tmp_path / str(num_posts)),
            buckets=1,
        )
        copy_path = str(tmp_path / f"copy-{num_posts}")
        read_peak = measure_peak_task_memory(
            spark, lambda: word_index.read().write.parquet(copy_path)
        )
        assert_same_rows(
            spark.read.parquet(copy_path).groupBy("posts_with_word").count(),
            [(num_posts, 100 * num_posts)],
        )
        return read_peak

    assert measure_read_memory(2000) <= measure_read_memory(200)
