"""Shared NumPy and Arrow helpers. Ragged lists are stored as one flat array of values plus ``offsets``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``. Empty lists reduce to zero, and booleans are treated as integers."""
    result_type = np.int64 if values.dtype == bool else values.dtype
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), result_type)
    non_empty = np.flatnonzero(np.diff(offsets))
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=result_type)
    return result


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return pa.py_buffer(b""), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, so Spark can transfer it without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from columns of equal length."""
    return pa.record_batch(fields).to_struct_array()


class KeyIndex:
    """Lookup index over sorted, distinct 64-bit ``keys``. A hash prefilter rejects most misses cheaply."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        bits = min(len(self.keys).bit_length() + 6, 24)
        self._shift = 64 - bits
        self._may_hold = np.zeros(2**bits, bool)
        self._may_hold[self._slots(self.keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * 0x9E3779B97F4A7C15) >> self._shift).view(
            np.int64
        )

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching keys in ``queries`` and their corresponding indices in ``keys``."""
        candidates = np.flatnonzero(self._may_hold[self._slots(queries)])
        key_indices = np.minimum(
            np.searchsorted(self.keys, queries[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == queries[candidates]
        return candidates[is_match], key_indices[is_match]
