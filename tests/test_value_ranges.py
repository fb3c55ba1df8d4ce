"""The cost of computing bin edges."""

import numpy as np

from tabletree.operators.value_ranges import compute_bin_edges


def test_table_is_scanned_once_despite_repeated_range_splitting(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    values = 10**12 + np.arange(1_000)
    edges = compute_bin_edges(
        spark.range(10**12, 10**12 + 1_000).mapInArrow(count_scanned_rows, "id bigint"),
        ["id"],
        4,
    )["id"]
    assert n_read.value == 1_000
    assert np.abs(np.bincount(np.searchsorted(edges, values)) - 250).max() <= 4
