"""Queries that apply each operator to a full table in a data directory, as functions of ``(spark, data_dir)``.

When an operator's output is large, the query returns counts and digests instead, so runs are easy to compare.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlake.llm import chat
from postlake.llm.decontamination import with_benchmark_overlap
from postlake.llm.jaccard_join import jaccard_join
from postlake.llm.licenses import fit_license_model, scan_licenses
from postlake.llm.mixing import (
    Margin,
    Mixture,
    sample_copy_count,
    fit_mixture,
    tokens_and_topic,
)
from postlake.llm.quality import RuleEnsemble, fit_quality_rules
from postlake.llm.steps import shuffles_released
from postlake.llm.substring_dedup import remove_repeated_passages
from postlake.llm.token_store import read_token_store, write_token_store
from postlake.llm.top_k import is_valid_vector, top_k_search
from postlake.llm.toxicity import fit_toxicity_model
from postlake.operators.relational import broadcast_if_small, null_safe_join
from postlake.scratch import materialize, allocate_output_dir
from postlake.sources.datasets import get_table_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3

_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each vector whose id is divisible by 50.

    Components are quantised to units of 1/256, and self-matches are excluded.
    """
    valid_embeddings = read(spark, data_dir, "embeddings").where(
        is_valid_vector(F.col("embedding"))
    )
    vectors = valid_embeddings.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    )
    return top_k_search(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5, exclude_self=True
    )


def _is_held_out(label: str) -> Column:
    """Flag held-out documents (25% for toxicity, 20% for quality), whose labels must not be used for training."""
    n_folds, held_out_fold = {"toxic": (4, 2), "quality": (5, 0)}[label]
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
        == held_out_fold
    )


def _read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return (
        read(spark, data_dir, "labels")
        .where(~_is_held_out(label))
        .select("doc_id", F.col(label).alias("label"))
    )


def _predict_labels(docs: DataFrame, label: str, score: Column) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out(label).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _predict_labels(model.score(docs), "toxic", F.col("score"))


def quality_rules(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit a rule ensemble on the data directory's quality labels, excluding the held-out set."""
    return fit_quality_rules(
        read(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "quality"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label and held-out flag."""
    score = quality_rules(spark, data_dir).score(F.col("text"))
    return _predict_labels(read(spark, data_dir, "documents"), "quality", score)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    docs = with_benchmark_overlap(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return docs.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
        "overlap.longest_match",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families, comma-separated, and all its notices as JSON."""
    docs = read(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("notices").alias("n_notices"),
        "needs_review",
        F.to_json("notices").alias("notices"),
    )


def fit_balanced_mixture(docs: DataFrame, profile: Column) -> Mixture:
    """The largest sample without repeats in which topics, languages and sources have flattened shares of the tokens."""
    margins = [Margin(profile["topic"]), Margin(F.col("lang")), Margin(F.col("source"))]
    return fit_mixture(docs, margins, profile["n_tokens"])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cell, token count, sampling probability and ``selected`` flag in the balanced mixture."""
    docs = read(spark, data_dir, "documents").withColumn(
        "profile", tokens_and_topic(F.col("text"))
    )
    docs_with_rates = fit_balanced_mixture(docs, F.col("profile")).with_rates(
        docs, "probability"
    )
    return docs_with_rates.select(
        *(
            "doc_id",
            "source",
            "lang",
            "profile.topic",
            "profile.n_tokens",
            "probability",
        ),
        (sample_copy_count(F.col("probability")) > 0).alias("selected"),
    )


def _parse_rendered_parts(rendered: DataFrame) -> DataFrame:
    """Extract each rendered part's turns, as newline-delimited role and text, and the text in its loss spans."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return rendered.withColumn("turns", chat.parse_turns(F.col("text"))).select(
        F.col("conv_id").cast("long"),
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("spoken"),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update(part["spoken"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 4096)):
        yield pa.record_batch(list(map(list, zip(*rows))), _CONVERSATION_DIGEST_SCHEMA)


def compute_conversation_digests(rendered: DataFrame) -> DataFrame:
    """Parse rendered conversations and return counts and SHA-256 digests of each one's turns and loss text.

    Single-part conversations are hashed without shuffling their text. Per-part digests can't be merged, so multi-part
    conversations are reread, and the parts of each are streamed in order through a single task.
    """
    part_digests = _parse_rendered_parts(rendered).select(
        "conv_id",
        "n_turns",
        F.sha2("spoken", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    with shuffles_released(rendered.sparkSession):
        part_digests = materialize(part_digests, "part-digests")
    multipart_ids = broadcast_if_small(
        part_digests.groupBy("conv_id")
        .count()
        .where(F.col("count") > 1)
        .select("conv_id")
    )
    multipart_rows = null_safe_join(
        rendered, multipart_ids, ["conv_id"], "left_semi"
    ).repartition("conv_id")
    parts = _parse_rendered_parts(
        multipart_rows.sortWithinPartitions("conv_id", "part")
    )
    multipart_digests = parts.mapInArrow(
        _digest_sorted_parts, from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA)
    )
    return null_safe_join(part_digests, multipart_ids, ["conv_id"], "left_anti").union(
        multipart_digests
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, near-duplicate group (Jaccard threshold 0.75) and link count."""
    return jaccard_join(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 13-grams, and return each document's removed word count and a digest of the rest."""
    cleaned = remove_repeated_passages(read(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s\s+|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().astype("<u4")
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(batch["ids"].offsets.to_numpy())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def store_and_list_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to a new token store in the shared directory, then read it back and list its contents.

    Returns each document's ``start``, ``n_tokens`` and ``ids_crc32``, a checksum of the ids as little-endian 32-bit
    integers. The tokenizer is loaded from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    path = allocate_output_dir(docs.sparkSession, "token-store")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_store(docs, path, tokenizer_path, EOS_TOKEN_ID)
    stored_tokens = read_token_store(spark, path)
    return stored_tokens.mapInArrow(
        _with_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into ORC files, and read back each document's offset, length and checksum."""
    return store_and_list_tokens(read(spark, data_dir, "documents"))
