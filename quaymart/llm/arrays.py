"""Helpers for ragged NumPy and Arrow arrays, stored as flat values plus offsets marking row boundaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the odd integer nearest to 2**64 divided by the golden ratio, and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` of all rows."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes, in order of first occurrence."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code. ``codes`` must come from ``factorize``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_bytes(values: pa.Array) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of each binary value, reading all of it in 8-byte chunks."""
    data, offsets = flat_bytes(values)
    lengths = np.diff(offsets)
    chunk_counts = lengths // 8 + 1
    row_indices = parent_indices(chunk_counts)
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    remaining = (lengths[row_indices] - chunk_offsets).astype(np.uint64)
    masks = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
    mixed = mix64(
        (
            uint64_view[offsets[row_indices] + chunk_offsets]
            & masks[np.minimum(remaining, 8)]
        )
        + remaining * GOLDEN_GAMMA
    )
    return np.add.reduceat(mixed, counts_to_offsets(chunk_counts)[:-1])
