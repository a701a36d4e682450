"""NumPy helpers for ragged arrays, stored as a flat values array plus row offsets (``bounds``)."""

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash (the SplitMix64 finalizer) to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_with_salt(values: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Hash each value with a small integer salt, such as its position or a seed."""
    return mix64(values + np.atleast_1d(salts).astype(np.uint64) * _GOLDEN_GAMMA)


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = values[:n_windows].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN_GAMMA
        hashes += values[offset : offset + n_windows]
    return mix64(hashes)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row start offsets, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every row."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive elements that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct_in_rows(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row, returning the new values and bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, bounds)


def find_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in the ascending array ``sorted_values``, or -1 if absent."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance and each value's index among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row's raw bytes into an Arrow binary array, which Spark treats as opaque."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and bounds. Nulls become empty rows."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
