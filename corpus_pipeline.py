"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last returns the retained documents with their input columns.
All stages treat null text as empty and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import queries
from postlake.llm.decontamination import decontaminate
from postlake.llm.jaccard_join import drop_near_duplicates
from postlake.llm.mixing import tokens_and_topic
from postlake.scratch import IterationCheckpointer


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with quality rules learned from the labelled documents. A row's score depends only on its own text."""
    return docs.filter(
        queries.quality_rules(spark, sf_dir).score(F.col("text"))
        >= queries.DECISION_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Rows with no words or no id never match."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text and remove benchmark passages from the rest."""
    return decontaminate(docs, queries.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample, without repeats, towards flatter shares of sources, languages and topics. Null is a value of its own."""
    return queries.fit_balanced_mixture(docs, tokens_and_topic(F.col("text"))).sample(
        docs
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows into a new token store, log its path, and return each row's position, length and checksum."""
    return queries.store_and_list_tokens(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet in the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("corpus")
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
