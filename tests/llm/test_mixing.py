import numpy as np
import pytest
from pyspark.sql import functions as F

from postlake.llm.mixing import Margin, fit_mixture, rake, tokens_and_topic
from postlake.llm.queries import fit_balanced_mixture, source_mixture
from postlake.operators.relational import BROADCAST_LIMIT_KEY
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

TARGETS = {
    "source": {"0": 0.2, "1": 0.5},
    "lang": {"0": 0.6, "1": 0.4},
    "topic": {"0": 0.1, "1": 0.3, "2": 0.6},
}


@pytest.fixture
def corpus(spark):
    """Build a corpus skewed toward source 0 (mostly one language), with many tiny sources and null sources."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 0 WHEN id % 10 < 8 THEN 1 WHEN id % 10 < 9 THEN id END AS source",
        "int(id % 7 < if(source = 0, 1, 4)) AS lang",
        "id % 3 AS topic",
        "nullif(id % 101, 100) AS tokens",
        "'mine' AS copy",
    )


def shares(pdf, group_col, weight_col):
    totals = pdf.groupby(
        pdf[group_col].astype("string").str.removesuffix(".0"), dropna=False
    )[weight_col].sum()
    return totals / totals.sum()


def test_raking_matches_margins_and_preserves_odds_ratio():
    groups = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    tokens = np.array([400.0, 100, 100, 100])
    _, allocated_tokens, _ = rake(
        groups, tokens, [np.array([30.0, 30]), np.array([30.0, 30])], max_rate=1
    )
    assert allocated_tokens == pytest.approx([20, 10, 10, 20], abs=0.01)


@pytest.mark.parametrize(
    ("budget", "max_rate"),
    [(None, 1), (1_200_000, 4)],
    ids=["without repeats", "with repeats"],
)
def test_sample_matches_all_target_margins(corpus, budget, max_rate):
    margins = [Margin(F.col(name), targets) for name, targets in TARGETS.items()]
    mixture = fit_mixture(corpus, margins, F.col("tokens"), budget, max_rate)
    sample_df = mixture.sample(corpus)
    sample_pdf = sample_df.toPandas()

    assert sample_df.dtypes == corpus.dtypes and set(sample_pdf["copy"]) == {"mine"}
    assert mixture.gap <= 1e-4 and sample_pdf.doc_id.value_counts().max() == max_rate
    assert (
        sample_pdf.tokens.sum() == pytest.approx(budget or mixture.tokens, rel=0.02)
        and mixture.tokens > 400_000
    )
    for name, targets in TARGETS.items():
        assert shares(sample_pdf, name, "tokens")[
            list(targets)
        ].to_dict() == pytest.approx(targets, abs=0.015)
    assert_same_rows(
        mixture.sample(corpus.repartition(3)).select("doc_id"),
        sample_df.select("doc_id"),
    )


def test_conflicting_targets_are_reported(corpus):
    margins = [Margin(F.col("lang"), {"0": 0.9}), Margin(F.col("lang"), {"0": 0.5})]
    assert fit_mixture(corpus, margins, F.col("tokens")).gap == pytest.approx(
        0.4, abs=0.01
    )
    with pytest.raises(ValueError, match="more than 1"):
        Margin(F.col("lang"), {"0": 0.9, "1": 0.2})


def test_absent_value_share_is_redistributed_and_unlisted_values_get_only_remainder(
    corpus,
):
    mixture = fit_mixture(
        corpus, [Margin(F.col("source"), {"1": 0.5, "absent": 0.5})], F.col("tokens")
    )
    assert_same_rows(mixture.sample(corpus).groupBy("source").count(), [(1, 6000)])


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], EDGE_CASE_TEXTS * 2],
    ids=["no rows", "no tokens", "odd texts"],
)
def test_keeps_all_rows_when_no_rebalancing_is_needed(spark, texts):
    docs_df = make_documents_df(spark, [(None, text) for text in texts]).withColumn(
        "source", F.lit(None).cast("string")
    )
    mixture = fit_mixture(
        docs_df, [Margin(F.col("source"))], tokens_and_topic(F.col("text"))["n_tokens"]
    )
    assert_same_rows(mixture.sample(docs_df), docs_df)


def test_query_probabilities_apply_temperature_scaling_to_all_margins(spark, data_dir):
    result_pdf = source_mixture(spark, data_dir).toPandas()
    result_pdf["expected"] = result_pdf.n_tokens * result_pdf.probability
    assert len(result_pdf) == 1000 and result_pdf.probability.between(0, 1).all()
    assert result_pdf.selected.mean() == pytest.approx(
        result_pdf.probability.mean(), abs=0.05
    )
    for name in ("source", "lang", "topic"):
        scaled_shares = shares(result_pdf, name, "n_tokens") ** 0.7
        targets = (scaled_shares / scaled_shares.sum()).to_dict()
        assert shares(result_pdf, name, "expected").to_dict() == pytest.approx(
            targets, abs=1e-3
        )


def test_many_small_sources_and_rare_language_are_upweighted(spark, tmp_path):
    spark.range(3750).selectExpr(
        "id AS doc_id",
        "'a b c' AS text",
        "if(id < 1250, 'hot', string(id % 250)) AS source",
        "if(id < 5 OR id >= 3740, 'rare', 'usual') AS lang",
    ).write.parquet(str(tmp_path / "documents.parquet"))
    result_pdf = source_mixture(spark, str(tmp_path)).toPandas()
    result_pdf["expected"] = result_pdf.n_tokens * result_pdf.probability
    for name in ("source", "lang"):
        scaled_shares = shares(result_pdf, name, "n_tokens") ** 0.7
        targets = (scaled_shares / scaled_shares.sum()).to_dict()
        assert shares(result_pdf, name, "expected").to_dict() == pytest.approx(
            targets, rel=0.01
        )

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    sample_pdf = (
        fit_balanced_mixture(docs_df, tokens_and_topic(F.col("text")))
        .sample(docs_df)
        .toPandas()
    )
    assert sorted(sample_pdf.doc_id) == sorted(result_pdf.doc_id[result_pdf.selected])
    assert (sample_pdf.source == "hot").mean() == pytest.approx(0.105, abs=0.02)


def test_distributed_fit_matches_local_sampling_rates(corpus, set_conf):
    margins = [Margin(F.col("topic"), {"0": 0.4}), Margin(F.col("source"))]
    tokens = F.col("tokens")
    local_fit = fit_mixture(corpus, margins, tokens)
    expected = dict(
        local_fit.with_rates(corpus, "rate").select("doc_id", "rate").collect()
    )

    set_conf({BROADCAST_LIMIT_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    distributed_fit = fit_mixture(corpus, margins, tokens, local_cells=0)
    rates = (
        distributed_fit.with_rates(corpus, "rate").select("doc_id", "rate").collect()
    )
    assert len(rates) == 30_000 and dict(rates) == pytest.approx(expected)
    assert distributed_fit.gap <= 1e-4 and (
        distributed_fit.tokens,
        distributed_fit.gap,
    ) == pytest.approx((local_fit.tokens, local_fit.gap))
