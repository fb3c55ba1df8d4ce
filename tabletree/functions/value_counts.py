"""Distinct value counts and range histograms for a block of rows.

This module is pickled by value for the executors, so it imports nothing from the package.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_SCHEMA = "slot int, range_no bigint, low double, high double, n bigint"
# Doubles span fewer than 2,200 powers of two, so the number of ranges per column is bounded regardless of row count.
_RANGES_PER_OCTAVE = 128
_MIN_EXPONENT = -1100
_SUBRANGES_PER_RANGE = 256


def distinct_values(
    cells: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values, their counts, and each non-null cell's index into those values."""
    encoded = cells.drop_null().combine_chunks().dictionary_encode()
    values = encoded.dictionary.to_numpy() + 0.0
    codes = encoded.indices.to_numpy()
    order = values.argsort()
    ranks = np.empty(len(values), np.min_scalar_type(len(values)))
    ranks[order] = np.arange(len(values))
    counts = np.bincount(codes).astype(np.min_scalar_type(len(codes)))
    return values.take(order), counts.take(order), ranks.take(codes)


def count_ranges(
    slot: int, values: np.ndarray, counts: np.ndarray, parent_ranges: tuple | None
) -> pa.RecordBatch:
    """Bin sorted values into log-scale ranges, or equal-width subranges of `parent_ranges` (starts, ends) if given."""
    if parent_ranges is None:
        exponents = np.log(np.abs(values) + (values == 0)) / math.log(2) - _MIN_EXPONENT
        range_ids = (np.sign(values) * exponents * _RANGES_PER_OCTAVE).astype(np.int64)
    else:
        starts, ends = parent_ranges
        parent_ids = ends.searchsorted(values)
        in_range = np.append(starts, np.inf).take(parent_ids) <= values
        values = values[in_range]
        counts = counts[in_range]
        parent_ids = parent_ids[in_range]
        subrange_offsets = (
            (values - starts[parent_ids])
            / (ends - starts)[parent_ids]
            * _SUBRANGES_PER_RANGE
        )
        range_ids = parent_ids * (_SUBRANGES_PER_RANGE + 1) + subrange_offsets.astype(
            np.int64
        )
    start_indices = np.flatnonzero(np.diff(range_ids, prepend=range_ids[:1] - 1))
    ranges = {
        "slot": np.full(len(start_indices), slot, np.int32),
        "range_no": range_ids.take(start_indices),
        "low": values.take(start_indices),
        "high": np.maximum.reduceat(values, start_indices),
        "n": np.add.reduceat(counts.astype(np.int64), start_indices),
    }
    return pa.record_batch(ranges)
