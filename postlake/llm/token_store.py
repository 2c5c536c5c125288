"""Read and write token ids as ORC files sorted by ascending ``doc_id``.

A store is a directory with two ORC tables. ``ids`` has one row per document, with token ids stored as run-length
encoded integers. Each stripe can be read by a separate task, and the row index and Bloom filter on ``doc_id`` let
readers skip files, stripes and row groups. ``manifest`` has one row per file with that file's global token offset. It
is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlake.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    to_binary_array,
)
from postlake.llm.steps import select_doc_columns, shuffles_released
from postlake.llm.tasks import split_batches, broadcast_model
from postlake.llm.words import NON_SPACE, Words
from postlake.operators.relational import broadcast_if_small

# ``offset`` is the document's token offset within its file.
_TOKEN_IDS_SCHEMA = "doc_id long, file int, offset long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = "file int, file_start long, file_tokens long, documents long, first_doc_id long, last_doc_id long"

_CHUNK_BYTES = 2 * 2**20
# Per-worker cache limit for words and their token ids (about 700,000 words). Uncached words are encoded once per chunk.
_WORD_CACHE_BYTES = 24 * 2**20
_SLOT_BITS = 22
_WORDS_PER_CALL = 256
# A whitespace-sensitive tokenizer produces different ids for this text as a whole than word by word.
_WHITESPACE_PROBE = " It's  two words,\tthen\n\nmore: 12 34 (and the)\r\nend . "

# Letters that never combine with each other under Unicode composition, and the most common trailing punctuation.
_LOWERCASE_LETTERS = string.ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(0xDF, 0x100)))
)
_PUNCTUATION = ".,;:!?"


class _WordCache:
    """Direct-mapped cache from words to token ids. On a hash slot collision, the existing entry is kept."""

    def __init__(self):
        # Unused slots point to this empty-word sentinel.
        self._entries = pa.record_batch({"word": [""], "ids": [b""]})

    @cached_property
    def _entry_numbers(self) -> np.ndarray:
        return np.zeros(2**_SLOT_BITS, np.int32)

    @staticmethod
    def _slots(words: pa.Array) -> np.ndarray:
        parts = Words(words, NON_SPACE)
        return (
            parts.sum_per_text(parts.hashes(fold_case=False)) >> (64 - _SLOT_BITS)
        ).view(np.int64)

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return a cache-hit mask for ``words`` and the matching cache entries."""
        candidates = self._entries.take(self._entry_numbers[self._slots(words)])
        is_cached = pc.equal(candidates["word"], words)
        return np.asarray(is_cached), candidates.filter(is_cached)

    def add(self, encoded_batches: list[pa.RecordBatch]) -> None:
        if encoded_batches and self._entries.nbytes < _WORD_CACHE_BYTES:
            new_entries = pa.concat_batches(encoded_batches)
            slots = self._slots(new_entries["word"])
            insert_indices = np.flatnonzero(self._entry_numbers[slots] == 0)
            self._entry_numbers[slots[insert_indices]] = len(self._entries) + np.arange(
                len(insert_indices)
            )
            self._entries = pa.concat_batches(
                [self._entries, new_entries.take(insert_indices)]
            )


class _SimpleWordEncoder:
    """Fast path for simple words: lowercase Latin letters or A-Z, with at most one trailing punctuation mark.

    ``applies`` is true if the tokenizer lowercases such a word and pre-tokenizes it as one piece, with the punctuation
    as another. These words are then passed directly to the model, and ``Word,`` and ``word`` share one encoding call.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._spelling = {
            ord(char): "".join(self._pieces(char))
            for char in _LOWERCASE_LETTERS + _PUNCTUATION
        }
        letters = _LOWERCASE_LETTERS + string.ascii_uppercase
        probe_words = [
            *letters,
            "".join(first + second for first in letters for second in letters),
        ]
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.applies = not any(
            set(token.content.lower()) <= set(letters + _PUNCTUATION)
            for token in added_tokens
        ) and all(
            self._pieces(word + punctuation)
            == f"{word.lower()} {punctuation}".translate(self._spelling).split()
            for word in probe_words
            for punctuation in ("", *_PUNCTUATION)
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    @staticmethod
    def split(words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split simple words into lowercase text and punctuation. Other words pass through with empty punctuation."""
        is_simple = pc.match_substring_regex(
            words, f"^[A-Z{_LOWERCASE_LETTERS}]+[{_PUNCTUATION}]?$"
        )
        normalized = pc.if_else(
            is_simple, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        has_punctuation = pc.less(pc.binary_length(normalized), pc.binary_length(words))
        return normalized, pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(words, -1), ""
        )

    def are_bare(self, words: pa.Array) -> np.ndarray:
        return (
            np.asarray(pc.match_substring_regex(words, f"^[{_LOWERCASE_LETTERS}]+$"))
            & self.applies
        )

    def encode(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words containing only lowercase letters, returning each word with its token ids."""
        pieces = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spelling)
            .split(" ")
        )
        tokens = list(map(self._tokenizer.model.tokenize, pieces))
        ids = np.array(
            [token.id for word_tokens in tokens for token in word_tokens], np.int32
        )
        return pa.record_batch(
            {
                "word": words,
                "ids": to_binary_array(ids, lengths_to_offsets(list(map(len, tokens)))),
            }
        )


def _encode_in_batches(
    encode: Callable[[pa.Array], pa.RecordBatch], words: pa.Array
) -> list[pa.RecordBatch]:
    return [
        encode(words[start : start + _WORDS_PER_CALL])
        for start in range(0, len(words), _WORDS_PER_CALL)
    ]


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens, truncating or padding.

    If the tokenizer splits on whitespace and discards it, each distinct word is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordCache()
        full_text_ids = self._encode_whole([_WHITESPACE_PROBE])[0]
        per_word_ids = self._encode_whole(_WHITESPACE_PROBE.split())[0]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_whitespace_token = any(
            token.content.split() != [token.content] for token in added_tokens
        )
        self._by_word = (
            np.array_equal(full_text_ids, per_word_ids) and not has_whitespace_token
        )
        self._plain = _SimpleWordEncoder(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        return (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_whole(texts.to_pylist())
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        id_bytes, byte_offsets = flatten_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            np.frombuffer(id_bytes, np.int32),
            byte_offsets[words.offsets.to_numpy()] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word."""
        if not self._plain.applies:
            return self._recall(words)
        dict_encoded = pa.concat_arrays(self._plain.split(words)).dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids for distinct words, encoding only the cache misses."""
        is_cached, cached_entries = self._memory.find(distinct_words)
        miss_indices = np.flatnonzero(~is_cached)
        use_fast_path = self._plain.are_bare(distinct_words.take(miss_indices))
        encoded_batches = _encode_in_batches(
            self._plain.encode, distinct_words.take(miss_indices[use_fast_path])
        )
        encoded_batches += _encode_in_batches(
            self._encode_words, distinct_words.take(miss_indices[~use_fast_path])
        )
        self._memory.add(encoded_batches)
        input_indices = np.concatenate(
            (
                np.flatnonzero(is_cached),
                miss_indices[use_fast_path],
                miss_indices[~use_fast_path],
            )
        )
        return pa.concat_batches([cached_entries, *encoded_batches])["ids"].take(
            np.argsort(input_indices, kind="stable")
        )

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words in a single tokenizer call, using token offsets to map the ids back to each word."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        separator_positions = (
            lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1) - 1
        )
        ids = to_binary_array(
            np.array(encoding.ids, np.int32),
            np.searchsorted(token_starts, separator_positions),
        )
        return pa.record_batch({"word": words, "ids": ids})


def _encode_file(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Encode one partition's sorted documents into the rows of one output file."""
    file_id = TaskContext.get().partitionId()
    tokens_written = 0
    for chunk in split_batches(batches, _CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "file": np.full(len(chunk), file_id, np.int32),
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
        )
        tokens_written += len(ids)


def _build_manifest(tokens_df: DataFrame) -> DataFrame:
    file_stats_df = tokens_df.groupBy("file").agg(
        F.sum("n_tokens").alias("file_tokens"),
        F.count("*").alias("documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    # This unpartitioned window is the only single-task step, and it processes just one row per file.
    return file_stats_df.withColumn(
        "file_start",
        F.sum("file_tokens").over(Window.orderBy("file")) - F.col("file_tokens"),
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each full text, append ``end_id``, and write a new store. Fails if the store already exists.

    ``tokenizer_path`` points to a ``tokenizers`` JSON definition, which is read only on the driver. The session's
    shuffle partition count determines the number of output files.

    Null or empty text is encoded as just ``end_id``, and invalid UTF-8 is replaced with U+FFFD. All rows are stored,
    including duplicates: rows with the same id are ordered by a hash of their text, and null ids sort last. Empty
    input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = broadcast_model(
        spark, TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    texts_df = select_doc_columns(docs).withColumn("tie_break", F.xxhash64("text"))
    sort_keys = [F.col("doc_id").asc_nulls_last(), "tie_break"]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    cleaned_df = sorted_df.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    encoded_df = cleaned_df.mapInArrow(
        lambda batches: _encode_file(batches, encoder.value, end_id), _TOKEN_IDS_SCHEMA
    )
    options = {
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.create.index": "true",
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with shuffles_released(spark):
        encoded_df.write.mode("errorifexists").options(**options).orc(f"{path}/ids")
    _build_manifest(spark.read.schema(_TOKEN_IDS_SCHEMA).orc(f"{path}/ids")).write.mode(
        "errorifexists"
    ).orc(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which uses its metadata to skip non-matching data.
    """
    file_offsets_df = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .orc(f"{path}/manifest")
        .select("file", "file_start")
    )
    tokens_df = (
        spark.read.schema(_TOKEN_IDS_SCHEMA)
        .orc(f"{path}/ids")
        .join(broadcast_if_small(file_offsets_df), "file")
    )
    return tokens_df.select(
        "doc_id",
        (F.col("file_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )
