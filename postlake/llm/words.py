"""Vectorized tokenization and word hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from postlake.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    to_list_array,
    offsets_to_parent_indices,
    to_binary_array,
    concat_ranges,
    to_struct_array,
    reduce_lists,
)

# Two tokenization rules, as lookup tables of the UTF-8 bytes allowed in a word. Neither splits non-ASCII characters.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# A span is a half-open range of zero-based word indices within a text.
SPANS_TYPE = "array<struct<start: long, end: long>>"

# Two unrelated odd multipliers, for two independent hashes of the same words.
PRIMARY_HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD1342543DE82EF95

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of tokenized texts, stored as a flat buffer with offsets.

    ``data`` holds the concatenated bytes and ``text_bounds`` the byte offset of each text. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes):
        buffer, self.text_bounds = flatten_bytes(texts)
        self.data = buffer.to_pybytes()
        in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word > continues_word[:-1])
        self.ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return offsets_to_parent_indices(self.bounds)

    def positions(self) -> np.ndarray:
        """Return each word's index within its text."""
        return concat_ranges(np.zeros_like(self.counts), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return reduce_lists(np.add, values, self.bounds)

    def hashes(
        self, fold_case: bool = True, first_bytes: int | None = None
    ) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its ``first_bytes`` prefix. Case folding affects A to Z only."""
        padded = (self.data.lower() if fold_case else self.data) + bytes(8)
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        if first_bytes is not None:
            lengths = np.minimum(lengths, first_bytes)
        head_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head_blocks + lengths.view(np.uint64) * PRIMARY_HASH_BASE)

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += reduce_lists(
            np.add,
            mix64(tail_blocks + byte_offsets.view(np.uint64) * SECONDARY_HASH_BASE),
            lengths_to_offsets(tail_counts),
        )
        return hashes

    def neighbours(self, values: np.ndarray, step: int, fill_value: int) -> np.ndarray:
        """Return the value of the next (``step`` 1) or previous (-1) word, or ``fill_value`` at a text boundary."""
        shifted = np.roll(values, -step)
        edges = self.bounds[:-1] if step < 0 else self.bounds[1:] - 1
        shifted[edges[self.counts > 0]] = fill_value
        return shifted

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each maximal run of masked words. Runs never cross texts."""
        run_starts = np.flatnonzero(mask > self.neighbours(mask, -1, False))
        return run_starts, np.flatnonzero(mask > self.neighbours(mask, 1, False))

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of masked words as ``SPANS_TYPE``."""
        first_words, last_words = self.runs(mask)
        span_bounds = np.searchsorted(first_words, self.bounds)
        text_start = self.bounds[offsets_to_parent_indices(span_bounds)]
        return to_list_array(
            to_struct_array(
                start=first_words - text_start, end=last_words + 1 - text_start
            ),
            span_bounds,
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with masked words and their trailing separators removed. All other bytes are preserved."""
        first_words, last_words = self.runs(mask)
        span_bounds = np.searchsorted(first_words, self.bounds)
        next_word_start = np.append(self.starts, len(self.data))[last_words + 1]
        text_end = self.text_bounds[offsets_to_parent_indices(span_bounds) + 1]
        removed_ranges = np.column_stack(
            (self.starts[first_words], np.minimum(next_word_start, text_end))
        )
        segment_lengths = np.diff(
            removed_ranges.ravel(), prepend=0, append=len(self.data)
        )
        retained_bytes = np.frombuffer(self.data, np.uint8)[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        return to_binary_array(
            retained_bytes,
            self.text_bounds - lengths_to_offsets(segment_lengths[1::2])[span_bounds],
        ).view(pa.string())


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, base: int = PRIMARY_HASH_BASE
) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for the window of ``width`` words at each start index."""
    combined = hashes[starts]
    for offset in range(1, width):
        combined *= base
        combined += hashes[offset:][starts]
    return mix64(combined)
