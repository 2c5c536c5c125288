import random

import corpus_pipeline
from postlake.llm import queries
from postlake.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm import test_decontamination, test_jaccard_join
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_df,
    read_table_rows,
)


def run_stages(spark, docs_df, data_dir):
    """Return the input and each stage's output, asserting that all but the last stage preserve the schema."""
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert outputs[-1].dtypes == docs_df.dtypes
        outputs.append(materialize(stage(spark, outputs[-1], data_dir), "stage"))
    return outputs


def ids(docs_df):
    return sorted((row.doc_id for row in docs_df.select("doc_id").collect()), key=str)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    _, filtered_df, deduped_df, decontaminated_df, mixed_df, tokens_df = run_stages(
        spark, queries.read(spark, data_dir, "documents"), data_dir
    )

    assert ids(filtered_df) == ids(
        queries.quality_scores(spark, data_dir).filter("predicted = 1")
    )
    components = test_jaccard_join.brute_force_jaccard_components(
        filtered_df.select("doc_id", "text").collect()
    )
    assert ids(deduped_df) == sorted(
        {component_id for _, _, component_id, _ in components}, key=str
    )
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    overlap_before = list(
        test_decontamination.brute_force_contamination(
            deduped_df.select("doc_id", "text").collect(), items
        )
    )
    overlap_after = list(
        test_decontamination.brute_force_contamination(
            decontaminated_df.select("doc_id", "text").collect(), items
        )
    )
    assert ids(decontaminated_df) == sorted(
        (doc_id for doc_id, *_, contaminated in overlap_before if not contaminated),
        key=str,
    )
    assert not any(n_hit for _, _, n_hit, *_ in overlap_after)
    assert decontaminated_df.exceptAll(deduped_df).count() == sum(
        n_hit > 0 and not contaminated
        for _, _, n_hit, _, contaminated in overlap_before
    )
    assert (
        mixed_df.exceptAll(decontaminated_df).isEmpty()
        and decontaminated_df.count() / 2 < mixed_df.count() < decontaminated_df.count()
    )
    assert ids(tokens_df) == ids(mixed_df)
    assert_same_rows(corpus_pipeline.run(spark, data_dir), tokens_df)


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, data_dir):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        text for (text,) in read_table_rows(data_dir, "documents", "text")[:20]
    ]
    rows = [
        (
            rng.choice([None, *[doc_id] * 5]),
            text,
            rng.choice([None, "en"]),
            rng.choice([None, "web"]),
            None,
        )
        for doc_id, text in enumerate(texts)
    ]
    docs_df = make_df(
        spark,
        rows * 2,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df = docs_df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in [*CONFLICTING_COLUMN_NAMES, "score", "copy", "odd.name"]
        ),
    )
    for name, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, materialize(docs_df.limit(0), "nothing"), data_dir).collect()
            == []
        )
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.collect() and (
            name == "token_ids" or result_df.dtypes == docs_df.dtypes
        )
