"""Level-wise training of multiple binned trees in shared passes over one table (Panda et al., 2009).

Each level of large nodes is one job: tasks build partial histograms, which are shuffled by node, summed and searched
for splits. Only the selected splits are collected to the driver. The rows of each small node are then shuffled to one
task, which builds its subtree. Trees on the same rows share a node and its computation until their splits diverge.
Trees on overlapping data parts, such as folds, likewise share the routing and counting of each part.

Holdout rows are routed with the training rows but do not affect split selection. A node's `n_gained` is how many more
of them it classifies correctly than its parent would, so summing it down to any depth scores the tree truncated there.

This module and everything it imports from the package are pickled by value for the executors.
"""

import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tabletree.functions.packed import (
    PACKED_SCHEMA,
    iter_key_groups,
    downcast_integers,
    repartition_by_load,
    coalesce_batches,
    lists_to_matrix,
    serialize_batches,
    route_rows_by_path,
    deserialize,
    deserialize_batches,
)
from tabletree.trees.histograms import (
    HistogramLayout,
    StoppingCriteria,
    best_tests,
    get_class_totals,
    get_majority_class,
    find_gap_midpoints,
    prune,
    compute_holdout_gain,
    get_child_class_totals,
    still_growing,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAINED_NODE_SCHEMA = "tree int, node_no bigint, slot int, left_bins array<int>, counts array<bigint>, n_gained bigint, is_top boolean"
_TRAINED_NODE_ARROW_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node_no": pa.int64(),
        "slot": pa.int32(),
        "left_bins": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
        "n_gained": pa.int64(),
        "is_top": pa.bool_(),
    }
)
_TRAINED_NODE_COLUMNS = _TRAINED_NODE_ARROW_SCHEMA.names
# A task flushes its buffered histograms once they exceed this size.
_MAX_BUFFER_BYTES = 64 * 2**20
# Total histogram size of the nodes that a task searches for splits in one batch.
_SEARCH_BATCH_BYTES = 2 * 2**20


class Node(NamedTuple):
    """A node shared by `trees` and trained on at most `n_rows` stored rows, each of which may be weighted.

    The first element of `path` holds the trees' training and holdout parts.
    """

    path: tuple
    node_no: int
    n_rows: int
    trees: Sequence[StoppingCriteria]
    impurity: str
    middles: Mapping | None = None


def pack_rows(rows: DataFrame, block_rows: int) -> DataFrame:
    """Pack rows into serialized blocks. Expects the class column, the array of weights per part, then the bin columns."""

    def to_block(table: pa.Table) -> tuple:
        labels, part_weights, *bin_cols = table.columns
        bin_arrays = [downcast_integers(bin_col.to_numpy()) for bin_col in bin_cols]
        return (
            np.stack(bin_arrays),
            downcast_integers(labels.to_numpy()),
            downcast_integers(lists_to_matrix(part_weights)),
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return serialize_batches(
            enumerate(map(to_block, coalesce_batches(batches, block_rows)))
        )

    return rows.mapInArrow(pack_partition, PACKED_SCHEMA)


def split_large_nodes(
    blocks: DataFrame, layout: HistogramLayout, frontier: list[Node], task_rows: int
) -> tuple[dict, list[Node]]:
    """Split the roots in `frontier`, then every node with more than `task_rows` rows.

    Returns (test, class counts, `n_gained`) keyed by tree and node number, and the small nodes that still need subtrees.
    """
    parallelism, upper_nodes, small_nodes = (
        blocks.sparkSession.sparkContext.defaultParallelism,
        {},
        [],
    )
    while frontier:
        partial_histograms = blocks.mapInArrow(
            partial(_compute_partial_histograms, layout, frontier), PACKED_SCHEMA
        )
        by_node = partial_histograms.repartition(
            min(parallelism, len(frontier)), "key"
        ).groupBy("key")
        split_results, children = (
            by_node.applyInArrow(_make_split_finder(layout, frontier), PACKED_SCHEMA),
            [],
        )
        for node_idx, payload in sorted(split_results.collect()):
            node, (counts, n_stored, n_correct, midpoints, splits) = frontier[
                node_idx
            ], deserialize(payload)
            if node.node_no == 1:
                upper_nodes |= {
                    (tree.tree, 1): (None, counts, n_correct) for tree in node.trees
                }
            for test, tree_ids, *child_totals in splits:
                trees = [tree for tree in node.trees if tree.tree in tree_ids]
                upper_nodes |= {
                    (tree_id, node.node_no): (
                        test,
                        *upper_nodes[tree_id, node.node_no][1:],
                    )
                    for tree_id in tree_ids
                }
                for side, (child_counts, holdout_counts) in enumerate(
                    zip(*child_totals)
                ):
                    node_no, path = 2 * node.node_no + side, (*node.path, (test, side))
                    upper_nodes |= {
                        (tree_id, node_no): (
                            None,
                            child_counts,
                            compute_holdout_gain(holdout_counts, child_counts, counts),
                        )
                        for tree_id in tree_ids
                    }
                    if active_trees := still_growing(trees, node_no, child_counts):
                        children.append(
                            Node(
                                path,
                                node_no,
                                min(sum(child_counts), n_stored),
                                active_trees,
                                node.impurity,
                                midpoints,
                            )
                        )
        small_nodes += [node for node in children if node.n_rows <= task_rows]
        frontier = [node for node in children if node.n_rows > task_rows]
    return upper_nodes, small_nodes


def build_small_subtrees(
    blocks: DataFrame,
    layout: HistogramLayout,
    small_nodes: Sequence[Node],
    n_tasks: int,
) -> DataFrame:
    """Build the pruned subtrees of `small_nodes`, in `TRAINED_NODE_SCHEMA`. `is_top` marks the subtree roots."""

    def build_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node_idx, chunks in iter_key_groups(batches):
            node = small_nodes[node_idx]
            arrays = [
                np.concatenate(array_chunks, axis=-1) for array_chunks in zip(*chunks)
            ]
            records = to_node_records(
                _grow_subtrees(layout, node, arrays), node.node_no
            )
            yield pa.RecordBatch.from_pylist(list(records), _TRAINED_NODE_ARROW_SCHEMA)

    node_chunks = blocks.mapInArrow(
        lambda batches: serialize_batches(
            _iter_node_rows(layout, small_nodes, batches)
        ),
        PACKED_SCHEMA,
    )
    return repartition_by_load(
        node_chunks, [node.n_rows for node in small_nodes], n_tasks
    ).mapInArrow(build_subtrees, TRAINED_NODE_SCHEMA)


def to_node_records(
    nodes: Mapping[tuple[int, int], tuple], root_no: int = 1
) -> Iterator[dict]:
    """Convert (test, class counts, gain) entries keyed by tree and node number to `TRAINED_NODE_SCHEMA` records."""
    for (tree_id, node_no), (test, *stats) in nodes.items():
        yield dict(
            zip(
                _TRAINED_NODE_COLUMNS,
                (tree_id, node_no, *(test or (None, None)), *stats, node_no == root_no),
            )
        )


def _group_nodes_by_route(nodes: Sequence[Node]) -> dict[tuple, list[int]]:
    """Group node indices by *route*: the node's path without its training and holdout part filter."""
    routes = {}
    for node_idx, node in enumerate(nodes):
        routes.setdefault(((), *node.path[1:]), []).append(node_idx)
    return routes


def _iter_route_rows(
    layout: HistogramLayout, routes: Sequence[tuple], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield (route index, bins, labels, parts-to-weights function, row indices) for each block and route."""

    def route_block(
        bins: np.ndarray, labels: np.ndarray, part_weights: np.ndarray
    ) -> Iterator[tuple]:
        get_weights = cache(
            lambda parts: downcast_integers(part_weights[list(parts)].sum(axis=0))
        )
        for route_idx, rows in route_rows_by_path(
            routes, lambda _: np.arange(len(labels)), partial(layout.goes_right, bins)
        ):
            yield route_idx, bins, labels, get_weights, rows

    for block in deserialize_batches(batches):
        yield from route_block(*block)


def _iter_node_rows(
    layout: HistogramLayout, nodes: Sequence[Node], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the node index and its rows' bins, labels, training weights and holdout weights for each block and node."""
    routes, node_indices_by_route = zip(*_group_nodes_by_route(nodes).items())
    for route_idx, bins, labels, get_weights, rows in _iter_route_rows(
        layout, routes, batches
    ):
        shared_arrays = bins.take(rows, axis=1), labels.take(rows)
        for node_idx in node_indices_by_route[route_idx]:
            node_weights = [
                get_weights(parts).take(rows) for parts in nodes[node_idx].path[0]
            ]
            if (has_weight := np.logical_or(*node_weights)).all():
                yield node_idx, [*shared_arrays, *node_weights]
            elif has_weight.any():
                yield node_idx, [
                    array.compress(has_weight, axis=-1)
                    for array in (*shared_arrays, *node_weights)
                ]


def _group_equivalent_parts(nodes: Iterable[Node]) -> list[tuple[int, ...]]:
    """Group the parts used by `nodes` so that every node trains on, holds out or ignores each group as a whole."""
    part_sets = [parts for node in nodes for parts in node.path[0]]
    groups = {}
    for part in sorted(set().union(*part_sets)):
        groups.setdefault(tuple(part in parts for parts in part_sets), []).append(part)
    return list(map(tuple, groups.values()))


def _compute_partial_histograms(
    layout: HistogramLayout, nodes: Sequence[Node], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's partial training and holdout histograms, with the number of stored rows on its route."""
    routes, node_indices_by_route = zip(*_group_nodes_by_route(nodes).items())
    part_groups = [
        _group_equivalent_parts(nodes[node_idx] for node_idx in node_indices)
        for node_indices in node_indices_by_route
    ]
    max_groups = max(map(len, part_groups))
    buffer = {}
    n_stored = Counter()

    def flush_buffer() -> Iterator[tuple]:
        while buffer:
            route_idx, counts = buffer.popitem()
            n_rows = n_stored.pop(route_idx)
            for node_idx in node_indices_by_route[route_idx]:
                group_masks = (
                    [group[0] in parts for group in part_groups[route_idx]]
                    for parts in nodes[node_idx].path[0]
                )
                yield node_idx, (
                    downcast_integers(
                        np.stack([counts[mask].sum(axis=0) for mask in group_masks])
                    ),
                    n_rows,
                )

    for route_idx, bins, labels, get_weights, rows in _iter_route_rows(
        layout, routes, batches
    ):
        counts = np.stack(
            [
                layout.count(bins, labels, get_weights(group), rows)
                for group in part_groups[route_idx]
            ]
        )
        buffer[route_idx] = counts + buffer.get(route_idx, 0)
        n_stored[route_idx] += len(rows)
        if len(buffer) * counts[0].nbytes * max_groups > _MAX_BUFFER_BYTES:
            yield from serialize_batches(flush_buffer())
    yield from serialize_batches(flush_buffer())


def _make_split_finder(
    layout: HistogramLayout, nodes: Sequence[Node]
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that merges a node's partial histograms and finds its counts, root gap midpoints and splits."""

    def find_splits(partial_histograms: pa.Table) -> pa.Table:
        node_idx = partial_histograms["key"][0].as_py()
        merged_histograms = 0
        n_stored = 0
        for partial_histogram, n_rows in deserialize_batches([partial_histograms]):
            merged_histograms = merged_histograms + partial_histogram.astype(float)
            n_stored = n_stored + n_rows
        histogram, holdout_histogram = merged_histograms
        node = nodes[node_idx]
        counts = get_class_totals(histogram)
        midpoints = (
            find_gap_midpoints(histogram) if node.middles is None else node.middles
        )
        active_trees = still_growing(node.trees, node.node_no, counts)
        best_splits = (
            best_tests([histogram], layout, node.impurity, midpoints, [active_trees])[0]
            if active_trees
            else {}
        )
        splits = [
            (
                test,
                [tree.tree for tree in split_trees],
                child_totals,
                get_child_class_totals(holdout_histogram, layout, *test),
            )
            for test, (split_trees, child_totals) in best_splits.items()
        ]
        n_correct = get_class_totals(holdout_histogram)[get_majority_class(counts)]
        return pa.Table.from_batches(
            serialize_batches(
                [(node_idx, (counts, n_stored, n_correct, midpoints, splits))]
            )
        )

    return find_splits


def _grow_subtrees(
    layout: HistogramLayout, root: Node, arrays: Sequence[np.ndarray]
) -> dict[tuple[int, int], tuple]:
    """Grow and prune the subtrees under `root` in memory.

    Uses histogram subtraction: only the smaller child is counted, and its sibling is derived from the parent.
    """
    bins, labels, weights, holdout_weights = arrays
    rows = np.arange(len(labels))
    build_histogram = layout.counter(bins, labels, weights)
    histogram = build_histogram(rows)
    counts = get_class_totals(histogram)
    nodes = {(tree.tree, root.node_no): (None, counts, 0) for tree in root.trees}
    pending = [(histogram, root.trees, root.node_no, rows, counts, 0)]
    batch_size = max(_SEARCH_BATCH_BYTES // histogram.nbytes, 1)

    def iter_splits() -> Iterator[tuple]:
        while batch := pending[-batch_size:]:
            del pending[-batch_size:]
            histograms, trees_by_node, *_ = zip(*batch)
            for node, best_splits in zip(
                batch,
                best_tests(
                    histograms, layout, root.impurity, root.middles, trees_by_node
                ),
            ):
                yield from (
                    (node, test, *split_info)
                    for test, split_info in best_splits.items()
                )

    for (
        (histogram, _, node_no, rows, counts, n_gained),
        test,
        split_trees,
        child_totals,
    ) in iter_splits():
        nodes |= {
            (tree.tree, node_no): (test, counts, n_gained) for tree in split_trees
        }
        active_trees = [
            still_growing(split_trees, 2 * node_no + side, child_counts)
            for side, child_counts in enumerate(child_totals)
        ]
        prediction_differs = [
            get_majority_class(child_counts) != get_majority_class(counts)
            for child_counts in child_totals
        ]
        child_rows = smaller_histogram = None
        if any(active_trees) or any(prediction_differs):
            right_mask = layout.goes_right(bins, rows, *test)
            child_rows = rows.compress(~right_mask), rows.compress(right_mask)
        for side, child_counts in enumerate(child_totals):
            child_no, holdout_gain = 2 * node_no + side, 0
            if prediction_differs[side]:
                holdout_counts = np.bincount(
                    labels.take(child_rows[side]),
                    holdout_weights.take(child_rows[side]),
                    layout.n_classes,
                )
                holdout_gain = compute_holdout_gain(
                    holdout_counts, child_counts, counts
                )
            nodes |= {
                (tree.tree, child_no): (None, child_counts, holdout_gain)
                for tree in split_trees
            }
            if active_trees[side]:
                smaller_side = int(len(child_rows[1]) < len(child_rows[0]))
                smaller_histogram = (
                    build_histogram(child_rows[smaller_side])
                    if smaller_histogram is None
                    else smaller_histogram
                )
                child_histogram = (
                    smaller_histogram
                    if side == smaller_side
                    else histogram - smaller_histogram
                )
                pending.append(
                    (
                        child_histogram,
                        active_trees[side],
                        child_no,
                        child_rows[side],
                        child_counts,
                        holdout_gain,
                    )
                )
    prune(nodes)
    return nodes
