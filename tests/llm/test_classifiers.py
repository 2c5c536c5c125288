"""Tests for the quality rules and toxicity models. All toxic and low-quality texts here are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlake.llm.fitting import bounded_sample, fit_logistic, sigmoid
from postlake.llm.quality import (
    STATISTICS,
    RuleEnsemble,
    fit_quality_rules,
    evaluate_rule,
    text_statistics,
)
from postlake.llm.queries import quality_scores, toxicity_scores
from postlake.llm.toxicity import fit_toxicity_model
from postlake.operators.relational import BROADCAST_LIMIT_KEY
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_words,
    read_table_rows,
)

QUERIES = [(toxicity_scores, "toxic", 4, 2), (quality_scores, "quality", 5, 0)]


def train_model(spark, fit, examples, **fit_kwargs):
    """Fit a model on (text, label) pairs, adding null, unmatched and duplicate rows that training must ignore."""
    docs = [
        *((doc_id, text) for doc_id, (text, _) in enumerate(examples)),
        (None, "no id"),
        (-1, "no label"),
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)] * 2 + [
        (None, 1),
        (-1, None),
        (-2, 1),
    ]
    return fit(
        make_documents_df(spark, docs),
        make_df(spark, labels, "doc_id long, label int"),
        **fit_kwargs,
    )


def values(spark, column_fn, texts):
    result_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", column_fn(F.col("text"))
    )
    return [value for _, value in sorted(result_df.collect())]


def score_texts(spark, model, texts, column="score"):
    """Score each text with a quality or toxicity model, preserving input order."""
    if isinstance(model, RuleEnsemble):
        return values(spark, model.score, texts)
    return [
        row[column]
        for row in sorted(
            model.score(make_documents_df(spark, list(enumerate(texts)))).collect()
        )
    ]


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"), QUERIES, ids=["toxicity", "quality"]
)
def test_held_out_f1_exceeds_threshold(spark, data_dir, query, label, folds, fold):
    larger_dir = data_dir.replace("sf0.01", "sf0.1")
    rows = query(spark, larger_dir).collect()
    labels = dict(read_table_rows(larger_dir, "labels", "doc_id", label))

    assert sorted(row[:1] for row in rows) == sorted(
        read_table_rows(larger_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    min_correct = min(confusion[0, 0], confusion[1, 1])
    assert (
        2 * min_correct / (2 * min_correct + confusion[0, 1] + confusion[1, 0]) > 0.93
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"), QUERIES, ids=["toxicity", "quality"]
)
def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, label, folds, fold
):
    ids, labels = zip(*read_table_rows(data_dir, "labels", "doc_id", label))
    flipped = [
        value ^ (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, value in zip(ids, labels)
    ]
    pq.write_table(
        pa.table({"doc_id": ids, label: flipped}), tmp_path / "labels.parquet"
    )
    texts_only = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts_only, tmp_path / "documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, data_dir))


def test_log_ratios_match_kneser_ney_models_with_shared_base_distribution(spark):
    rng = random.Random(4)
    examples = [(" ".join(generate_words(rng, 30, 60)), 0) for _ in range(150)]
    examples += [
        (
            " ".join(
                [
                    *generate_words(rng, 9, 60),
                    "utter",
                    "nitwit",
                    *generate_words(rng, 9, 60),
                ]
            ),
            1,
        )
        for _ in range(30)
    ]
    model = train_model(spark, fit_toxicity_model, examples)

    bigrams = [Counter(), Counter()]
    for text, label in examples:
        bigrams[label].update(pairwise(["", *text.split()]))

    def bigram_prob(class_id, context, word):
        pooled_counts, class_counts = (
            Counter(last for _, last in counts)
            for counts in (bigrams[0] + bigrams[1], bigrams[class_id])
        )
        base_prob = (
            max(pooled_counts[word] - 0.75, 0)
            + 0.75 * len(pooled_counts) / (len(pooled_counts) + 1)
        ) / pooled_counts.total()
        unigram_prob = (
            max(class_counts[word] - 0.75, 0) + 0.75 * len(class_counts) * base_prob
        ) / class_counts.total()
        next_counts = [
            count for (first, _), count in bigrams[class_id].items() if first == context
        ]
        return (
            (
                max(bigrams[class_id][context, word] - 0.75, 0)
                + 0.75 * len(next_counts) * unigram_prob
            )
            / sum(next_counts)
            if next_counts
            else unigram_prob
        )

    def log_ratio(context, word):
        return math.log(bigram_prob(1, context, word) / bigram_prob(0, context, word))

    vocabulary = {word for text, _ in examples for word in text.split()} | {"unseen"}
    assert sum(bigram_prob(1, "w1", word) for word in vocabulary) == pytest.approx(1)
    expected = [
        log_ratio("unseen", "nitwit") / 2,
        (log_ratio("unseen", "utter") + log_ratio("utter", "nitwit")) / 4,
        0,
    ]
    texts = ["unseen NITWIT", "unseen, utter nitwit! unseen", "w1 w2 unseen"]
    assert score_texts(spark, model, texts, "log_likelihood_ratio") == pytest.approx(
        expected
    )


def test_benign_words_in_heavily_duplicated_toxic_text_score_low(spark):
    rng = random.Random(5)
    examples = [(" ".join(generate_words(rng, 40)), 0) for _ in range(300)] + [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    examples += [
        (" ".join([*generate_words(rng, 20), "nitwit", *generate_words(rng, 20)]), 1)
        for _ in range(30)
    ]
    model = train_model(
        spark, fit_toxicity_model, examples + [("lovely tulip garden nitwit", 1)] * 100
    )

    benign_score, toxic_score, *edge_case_scores = score_texts(
        spark, model, ["lovely tulip garden", "w1 " * 30 + "nitwit", *EDGE_CASE_TEXTS]
    )
    assert toxic_score > 0.9 and max(benign_score, *edge_case_scores) < 0.05


def test_rare_toxic_word_variants_are_pooled_by_stem(spark):
    rng = random.Random(7)
    examples = [
        (
            " ".join(
                [*generate_words(rng, 20), "nitwitness", *generate_words(rng, 20)]
            ),
            0,
        )
        for _ in range(300)
    ]
    examples += [
        (
            " ".join(
                [*generate_words(rng, 20), f"nitwit{suffix}", *generate_words(rng, 20)]
            ),
            1,
        )
        for suffix in range(30)
    ]
    model = train_model(spark, fit_toxicity_model, examples)

    texts = ["w1 " * 30 + word for word in ("Nitwittery", "nitwitness", "nitwhat")]
    unseen_variant_score, *benign_scores = score_texts(spark, model, texts)
    assert unseen_variant_score > 0.9 and max(benign_scores) < 0.3


def test_sort_merge_join_fallback_matches_broadcast_scores(spark, set_conf, capsys):
    rng = random.Random(8)
    insults = [*["utter nitwit"] * 30, *(f"blockhead{suffix}" for suffix in range(30))]
    examples = [(" ".join(generate_words(rng, 40)), 0) for _ in range(300)] + [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    examples += [
        (" ".join([*generate_words(rng, 20), insult, *generate_words(rng, 20)]), 1)
        for insult in insults
    ]
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(text for text, _ in examples),
            *[(None, "Blockheads!"), (-1, "nitwit")] * 2,
        ],
    )
    expected = train_model(spark, fit_toxicity_model, examples).score(docs_df).collect()

    set_conf({BROADCAST_LIMIT_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = train_model(
        spark, fit_toxicity_model, examples, broadcast_entries=1
    ).score(docs_df)
    assert (
        len(expected) == docs_df.count()
        and sum(row.score > 0.5 for row in expected) == len(insults) + 4
    )
    assert_same_rows(result_df, expected)
    result_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_statistics_are_computed_over_full_text(spark):
    actual, null_text_stats = values(
        spark, text_statistics, ["Go go GO go!\nA1 #b, longword.", None]
    )
    expected = [
        7,
        23 / 7,
        9,
        3.5,
        6 / 7,
        4 / 18,
        1 / 29,
        1 / 29,
        2 / 7,
        1 / 7,
        2 / 7,
        0,
        2 / 7,
        2 / 7,
    ]
    assert actual.asDict() == pytest.approx(dict(zip(STATISTICS, expected)))
    assert set(null_text_stats) == {0}


def test_small_rule_ensemble_classifies_quality_and_spark_scores_match_numpy(spark):
    rng = random.Random(6)
    formatters = [" ".join, " ".join, " $$$ ".join]
    formatters += [
        lambda words: " ".join(words).upper(),
        lambda words: " ".join(words[:1] * 50),
    ]
    examples = [
        (formatters[i % 5](generate_words(rng, rng.randint(20, 200))), int(i % 5 < 2))
        for i in range(700)
    ]
    model = train_model(spark, fit_quality_rules, examples[:500], max_rows=400)
    texts, labels = zip(*examples[500:])

    scores = values(spark, model.score, [*texts, *EDGE_CASE_TEXTS])
    assert [int(score >= 0.5) for score in scores[:200]] == list(labels)
    assert 0 < len(model.weights) <= 12 and " if " in str(model)
    statistics = dict(
        zip(
            STATISTICS,
            np.array(values(spark, text_statistics, [*texts, *EDGE_CASE_TEXTS])).T,
        )
    )
    logits = model.intercept + sum(
        weight * evaluate_rule(rule, statistics)
        for rule, weight in model.weights.items()
    )
    assert scores == pytest.approx(sigmoid(logits))


@pytest.mark.parametrize(
    ("fit", "label", "expected"),
    [
        (fit_quality_rules, None, 0.5),
        (fit_quality_rules, 0, 0),
        (fit_toxicity_model, None, 0),
        (fit_toxicity_model, 1, 1),
    ],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, fit, label, expected):
    model = train_model(spark, fit, [(f"text {i}", label) for i in range(30)])
    assert score_texts(spark, model, ["text 1", None]) == pytest.approx(
        [expected] * 2, abs=0.05
    )
    assert score_texts(spark, model, []) == []


def test_lasso_fit_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 60)) < 0.3
    labels = (rng.random(2000) < sigmoid(features[:, :3] @ [3, -2, 1] - 0.5)).astype(
        int
    )
    intercept, weights = fit_logistic(features, labels, lasso=25.0)

    gradient = (sigmoid(features @ weights + intercept) - labels) @ features
    assert gradient[weights != 0] == pytest.approx(
        -25 * np.sign(weights[weights != 0]), abs=0.1
    )
    assert np.abs(gradient[weights == 0]).max() <= 25
    assert np.sign(weights[:3]).tolist() == [1, -1, 1] and np.count_nonzero(weights) < 6


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(
            spark.range(0, 5000, 1, n_partitions).toDF("doc_id"), 100
        ).collect()
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 100
