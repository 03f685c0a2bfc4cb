"""NumPy and Arrow helpers for executor-side code. *Offsets* delimit consecutive slices, as in Arrow list arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Standard odd multiplier for Fibonacci hashing: 2 ** 64 divided by the golden ratio.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_slice_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the slice that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_slices(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each slice with ``ufunc``, returning zero for empty slices."""
    non_empty = np.diff(offsets) > 0
    reduced = np.zeros(len(non_empty), values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return reduced


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class SortedTable(NamedTuple):
    """Lookup table from hashes to values, stored as two parallel arrays and queried by binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "SortedTable":
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def get(self, lookup_keys: np.ndarray, default: float | np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(lookup_keys), default, self.values.dtype)
        indices = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        return np.where(
            self.keys[indices] == lookup_keys, self.values[indices], default
        )
