"""NumPy helpers for hashing, binary search and conversion to and from Arrow."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values using the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int, starts: np.ndarray) -> np.ndarray:
    """Hash each window ``hashes[start : start + width]``, in linear time regardless of width."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO_INVERSE))
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    )


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sum(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each consecutive segment, with lengths from ``counts``."""
    return np.diff(offsets_of(values)[offsets_of(counts)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a membership mask for ``targets`` and each match's index in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(targets), bool), np.zeros(0, np.intp)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    found = sorted_values[indices] == targets
    return found, indices[found]


def to_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow list array, with list lengths from ``counts``."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(counts), pa.int32()), values)


def to_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Encode each segment of ``values`` as raw bytes, which Spark transfers faster than lists."""
    offsets = pa.array(offsets_of(counts) * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, data])


def from_binary(array: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Decode :func:`to_binary` output, or the bytes of non-null strings, into values and counts."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, np.diff(bounds) // values.itemsize


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
