"""NumPy helpers for ragged arrays, stored as a flat array of values plus `offsets` marking the row boundaries."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_GAMMA + second)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of `size` positions, true within any window of `length` at `starts`. Starts must be distinct."""
    deltas = np.zeros(size + length, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:size], dtype=np.int32) > 0


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as binary. Spark transfers binary much faster than arrays, which it copies element by element."""
    values = np.ascontiguousarray(values)
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets. The values array is read-only."""
    array = to_contiguous_array(column).cast(pa.large_binary())
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
