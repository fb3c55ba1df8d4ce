"""Binning of numeric columns using an adaptive histogram of all their values.

The histogram counts values in ranges of equal relative width and subdivides any range that is too coarse.
Unlike a sample or a quantile sketch, it never misses rare values and does not depend on how rows are partitioned.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletree.functions.columns import finite_sql_by_column
from tabletree.functions.packed import (
    PACKED_SCHEMA,
    coalesce_batches,
    serialize_batches,
    deserialize_batches,
)
from tabletree.functions.value_counts import RANGE_SCHEMA, count_ranges, distinct_values
from tabletree.sources.storage import scratch_scope
from tabletree.sources.tables import checkpoint

_MAX_COUNT_CELLS = 2_000_000


class ValueRanges(NamedTuple):
    """A histogram of disjoint ranges in ascending order, with the minimum, maximum and row count of each."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    def rows_per_bin(self, bins: int) -> float:
        """Return the target bin size. A frequent value cannot be split, so it takes up at most one bin."""
        top_counts = np.sort(self.counts[self.lows == self.highs])[::-1][: bins - 1]
        remaining_rows = self.counts.sum() - np.append(0, top_counts.cumsum())
        return (remaining_rows / (bins - np.arange(len(remaining_rows)))).min()

    def crowded(self, bins: int) -> np.ndarray:
        """Return a mask of the multi-value ranges that may need splitting across bins. At most `bins` ranges match."""
        return (self.lows < self.highs) & (
            (len(self.counts) <= bins) | (self.counts > self.rows_per_bin(bins))
        )

    def edges(self, bins: int) -> list[float]:
        """Return one or more edges, midway between ranges, that form at most `bins` roughly equal-frequency bins."""
        if len(self.counts) < 2:
            return [0.0]
        cut_indices = np.arange(len(self.counts) - 1)
        if len(self.counts) > bins:
            cumulative_bins = (
                np.minimum(self.counts / self.rows_per_bin(bins), 1).cumsum().round(9)
            )
            cut_indices = np.intersect1d(
                cut_indices, cumulative_bins.searchsorted(np.arange(1, bins))
            )
        lower = self.highs[cut_indices]
        upper = self.lows[cut_indices + 1]
        midpoints = lower / 2 + upper / 2
        return np.where(midpoints < upper, midpoints, lower).tolist()


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Compute `ValueRanges.edges` for each column's finite values.

    A column with at most `bins` distinct values gets one bin per value.
    """
    if not columns:
        return {}
    rows_per_block = _MAX_COUNT_CELLS // len(columns)

    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = coalesce_batches(batches, rows_per_block)
        return serialize_batches(
            enumerate(
                [distinct_values(array)[:2] for array in block.columns]
                for block in blocks
            )
        )

    finite_exprs = finite_sql_by_column(df, columns)
    values_df = df.selectExpr(
        *(f"{finite_exprs[name]} AS value_{slot}" for slot, name in enumerate(columns))
    )
    with scratch_scope(df.sparkSession):
        return compute_bin_edges_from_counts(
            checkpoint(values_df.mapInArrow(count_values, PACKED_SCHEMA)), columns, bins
        )


def compute_bin_edges_from_counts(
    blocks_df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Compute the same edges as `compute_bin_edges` from blocks with per-column value counts serialized in `data`."""
    if not columns:
        return {}
    summary = _summarize_ranges(blocks_df, [None] * len(columns))
    while True:
        summary = summary.sort_by([("slot", "ascending"), ("low", "ascending")])
        slots, *stats = (
            summary[name].to_numpy() for name in ("slot", "low", "high", "n")
        )
        histograms = [
            ValueRanges(*(stat[slots == slot] for stat in stats))
            for slot in range(len(columns))
        ]
        split_masks = [hist.crowded(bins) for hist in histograms]
        if not any(map(np.any, split_masks)):
            return {name: hist.edges(bins) for name, hist in zip(columns, histograms)}
        ranges_to_split = [
            (hist.lows[mask], hist.highs[mask])
            for hist, mask in zip(histograms, split_masks)
        ]
        summary = pa.concat_tables(
            [
                summary.filter(~np.concatenate(split_masks)),
                _summarize_ranges(blocks_df, ranges_to_split),
            ]
        )


def _summarize_ranges(
    blocks_df: DataFrame, ranges_to_split: Sequence[tuple | None]
) -> pa.Table:
    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in deserialize_batches(batches):
            yield pa.concat_batches(
                [
                    count_ranges(slot, *value_counts, ranges_to_split[slot])
                    for slot, value_counts in enumerate(block)
                ]
            )

    agg_exprs = (
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("n").alias("n"),
    )
    ranges_df = (
        blocks_df.select("data")
        .mapInArrow(build_histograms, RANGE_SCHEMA)
        .groupBy("slot", "range_no")
        .agg(*agg_exprs)
    )
    return ranges_df.drop("range_no").toArrow()
