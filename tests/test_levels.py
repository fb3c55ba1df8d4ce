"""Reuse of node computations across trees and load balancing across tasks."""

import numpy as np
from pyspark.sql.functions import explode, spark_partition_id

from tabletree.functions.packed import serialize_batches, deserialize
from tabletree.trees import levels
from tabletree.trees.histograms import HistogramLayout, StoppingCriteria
from tabletree.trees.levels import (
    Node,
    build_small_subtrees,
    pack_rows,
    split_large_nodes,
)


def test_subtree_rows_are_balanced_across_tasks(spark):
    node_sizes = [100, 400, 200, 400, 100, 400, 200, 200, 400]
    weights_sql = ", ".join(f"bigint(id < {size})" for size in node_sizes)
    df = spark.range(400).selectExpr(
        "id % 2 AS class_no",
        f"array({weights_sql}) AS part_rows",
        "id % 3 + 1 AS bin_0",
    )
    small_nodes = [
        Node((((n,), ()),), 1, size, [StoppingCriteria(n, 1, 1, 0.0)], "entropy", {})
        for n, size in enumerate(node_sizes)
    ]
    nodes_df = build_small_subtrees(
        pack_rows(df, 100), HistogramLayout(2, 5, {}), small_nodes, n_tasks=6
    )
    task_counts_df = nodes_df.filter("is_top").select(
        spark_partition_id().alias("task"), explode("counts").alias("n")
    )
    assert [
        n_rows for _, n_rows in task_counts_df.groupBy("task").sum("n").collect()
    ] == [400] * 6


def test_folds_with_same_split_path_count_each_row_once(monkeypatch):
    rng = np.random.default_rng(0)
    layout = HistogramLayout(2, 10, {})
    bins = rng.integers(1, 9, (3, 1_000))
    classes = rng.integers(0, 2, 1_000)
    folds = rng.integers(0, 5, 1_000)
    row_indices = np.flatnonzero(bins[0] > 4)
    expected = [
        [
            layout.count(bins, classes, mask, row_indices)
            for mask in (folds != n, folds == n)
        ]
        for n in range(5)
    ]
    paths = [((tuple({*range(5)} - {n}), (n,)), ((0, (4,)), 1)) for n in range(5)]
    original_count = HistogramLayout.count
    n_counted = []

    def spy_count(self, bins, classes, weights, rows):
        n_counted.append(np.count_nonzero(weights[rows]))
        return original_count(self, bins, classes, weights, rows)

    monkeypatch.setattr(HistogramLayout, "count", spy_count)
    blocks = serialize_batches([(0, (bins, classes, folds == np.arange(5)[:, None]))])
    (partial_histograms,) = levels._compute_partial_histograms(
        layout,
        [Node(path, 3, len(row_indices), [], "entropy") for path in paths],
        blocks,
    )
    assert np.array_equal(
        [
            deserialize(data)[0]
            for data in partial_histograms.sort_by("key")["data"].to_pylist()
        ],
        expected,
    )
    assert sum(n_counted) == len(row_indices)


def test_small_node_threshold_uses_unweighted_row_count(spark):
    df = spark.range(64).selectExpr(
        "int(id % 3 = 0) AS class_no", "array(1000L) AS part_rows", "id + 1 AS bin_0"
    )
    root = Node((((0,), ()),), 1, 64, [StoppingCriteria(0, 3, 1, 0.0)], "entropy")
    upper_nodes, small_nodes = split_large_nodes(
        pack_rows(df, 100), HistogramLayout(2, 66, {}), [root], task_rows=100
    )
    assert sorted(upper_nodes) == [(0, 1), (0, 2), (0, 3)] and small_nodes
