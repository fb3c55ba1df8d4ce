"""Executor-side logic for binned trees: build (class, feature, bin) histograms and find the best splits.

A split *test* is a feature index (slot) and a tuple of bins: the left categories for a categorical feature, or the
last left bin otherwise. This module is pickled by value for the executors, so it imports nothing from the package.
"""

import math
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# For multiclass targets, search all subsets of up to this many categories. Above that, sort them and split in order.
_MAX_EXHAUSTIVE_CATEGORIES = 5
# Count bin indices in chunks of this size so that they stay in the CPU cache.
_MAX_COUNT_CELLS = 200_000
_FLOAT32_EPSILON = 2.0**-23


class HistogramLayout(NamedTuple):
    """Histogram dimensions. Bin indices are below `width`; `categories` maps categorical slots to their cardinality."""

    n_classes: int
    width: int
    categories: dict[int, int]

    def count(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Build the histogram of `rows`: their total weight per class, feature and bin."""
        rows = rows.compress(weights.take(rows) > 0)
        class_offsets = labels.take(rows).astype(np.intp) * self.width
        row_weights = weights.take(rows).astype(float)
        counts = [
            np.bincount(
                class_offsets + slot_bins.take(rows),
                row_weights,
                self.n_classes * self.width,
            )
            for slot_bins in bins
        ]
        return np.stack(
            [slot_counts.reshape(self.n_classes, self.width) for slot_counts in counts],
            axis=1,
        )

    def counter(
        self, bins: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a version of `count` optimised for many non-contiguous subsets of the same rows.

        Each row's flat histogram indices are precomputed and stored contiguously.
        """
        n_slots = len(bins)
        cells_per_class = len(bins) * self.width
        n_cells = self.n_classes * cells_per_class
        chunk_size = max(_MAX_COUNT_CELLS, self.n_classes * cells_per_class) // n_slots
        cell_indices = bins.T.astype(np.min_scalar_type(n_cells), order="C")
        cell_indices += np.arange(
            0, cells_per_class, self.width, dtype=cell_indices.dtype
        )
        cell_indices += labels.astype(cell_indices.dtype)[:, None] * cells_per_class

        def count_chunk(rows: np.ndarray) -> np.ndarray:
            cell_weights = weights.take(rows).astype(float).repeat(n_slots)
            return np.bincount(
                cell_indices.take(rows, axis=0).ravel(), cell_weights, n_cells
            )

        def build_histogram(rows: np.ndarray) -> np.ndarray:
            counts = count_chunk(rows[:chunk_size])
            for start in range(chunk_size, len(rows), chunk_size):
                counts += count_chunk(rows[start : start + chunk_size])
            return counts.reshape(self.n_classes, n_slots, self.width)

        return build_histogram

    def tries_subsets(self, slot: int) -> bool:
        """Return whether a categorical slot uses exhaustive subset search."""
        return (
            self.n_classes > 2 and self.categories[slot] <= _MAX_EXHAUSTIVE_CATEGORIES
        )

    def goes_right(
        self, bins: np.ndarray, rows: np.ndarray, slot: int, left: tuple[int, ...]
    ) -> np.ndarray:
        """Return a boolean mask of the `rows` that a split routes to the right child."""
        if slot not in self.categories:
            return bins[slot].take(rows) > left[0]
        is_right_bin = np.ones(self.width, bool)
        is_right_bin[list(left)] = False
        return is_right_bin.take(bins[slot].take(rows))


class StoppingCriteria(NamedTuple):
    """Limits that determine when the nodes of one `tree` stop splitting."""

    tree: int
    max_depth: int
    min_rows: int
    min_gain: float


def still_growing(
    trees: Sequence[StoppingCriteria], node_no: int, counts: Sequence[int]
) -> list[StoppingCriteria]:
    """Return the trees in which a node with these class counts can have a split that might survive pruning.

    A leaf that predicts a minority class has at least as many rows of that class as of the majority class. If there
    are too few minority rows for such a leaf to reach `min_rows`, all descendant leaves would predict the same class.
    """
    n_rows, (runner_up_count, majority_count) = sum(counts), sorted([0, *counts])[-2:]
    max_leaf_rows = min(n_rows // 2, n_rows - majority_count + runner_up_count)
    return [
        tree
        for tree in trees
        if tree.min_rows <= max_leaf_rows and node_no < 2**tree.max_depth
    ]


def get_class_totals(histogram: np.ndarray) -> list[int]:
    """Return the row count for each class."""
    return histogram[:, 0].sum(axis=1).astype(np.int64).tolist()


def find_gap_midpoints(histogram: np.ndarray) -> dict[tuple[int, int], int]:
    """Map each non-empty (slot, bin) followed by empty bins to the midpoint between it and the next non-empty bin."""
    slots, bins = (indices.tolist() for indices in histogram.sum(axis=0).nonzero())
    adjacent_bins = zip(slots, bins, slots[1:], bins[1:])
    return {
        (slot, low): (low + high) // 2
        for slot, low, next_slot, high in adjacent_bins
        if slot == next_slot and high > low + 1
    }


def _compute_impurity(counts: np.ndarray, kind: str) -> np.ndarray:
    """Compute Gini impurity or entropy from counts whose first axis is the class."""
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    if kind == "gini":
        return np.subtract.reduce(probs * probs, initial=1.0)
    return np.subtract.reduce(
        probs * (np.log(probs + (counts == 0)) / math.log(2)), initial=0.0
    )


def _gains(left: np.ndarray, totals: np.ndarray, impurity: str) -> np.ndarray:
    """Compute each split's impurity gain from its `left` class counts and its node's class `totals`."""
    n_rows = totals.sum(axis=0)
    n_left = left.sum(axis=0)
    gains = _compute_impurity(totals, impurity) - n_left / n_rows * _compute_impurity(
        left, impurity
    )
    return gains - (n_rows - n_left) / n_rows * _compute_impurity(
        totals - left, impurity
    )


def _rough_impurity(counts: np.ndarray, kind: str) -> np.ndarray:
    """Cheaply approximate `_compute_impurity` times the row count, using float32 and natural logarithms."""
    counts = counts.astype(np.float32)
    n_rows = counts.sum(axis=0)
    if kind == "gini":
        return n_rows - (counts * counts).sum(axis=0) / n_rows
    counts *= np.log(np.maximum(counts, 1))
    return n_rows * np.log(n_rows) - counts.sum(axis=0)


def _find_candidate_splits(
    histograms: Sequence[np.ndarray],
    layout: HistogramLayout,
    impurity: str,
    min_rows: int,
) -> tuple:
    """Find the splits that leave at least `min_rows` in each child, for a batch of nodes.

    Returns the class totals per node, a flat array of all non-empty bins, and each (node, slot) offset into that array,
    followed by each split's node, slot, split point (a subset bitmask or the last left index) and left class counts.
    """
    n_nodes = len(histograms)
    n_slots = histograms[0].shape[1]
    flat_histograms = [
        histogram.reshape(layout.n_classes, -1) for histogram in histograms
    ]
    nonempty_cells = [(hist.sum(axis=0) > 0).nonzero()[0] for hist in flat_histograms]
    counts = np.concatenate(
        [
            hist.take(cells, axis=1)
            for hist, cells in zip(flat_histograms, nonempty_cells)
        ],
        axis=1,
    ).astype(np.int64)
    nodes, (slots, bins) = np.arange(n_nodes).repeat(
        [*map(len, nonempty_cells)]
    ), divmod(np.concatenate(nonempty_cells), layout.width)
    offsets = (nodes * n_slots + slots).searchsorted(np.arange(n_nodes * n_slots))
    first_slot_indices = np.flatnonzero(slots == 0)
    totals = np.add.reduceat(
        counts.take(first_slot_indices, axis=1),
        first_slot_indices.searchsorted(offsets[::n_slots]),
        axis=1,
    )

    candidates = []
    is_ordered = np.ones(n_slots, bool)
    is_categorical = np.zeros(n_slots, bool)
    for slot in filter(layout.tries_subsets, layout.categories):
        n_values, is_ordered[slot] = layout.categories[slot], False
        subsets = np.arange(1, 2 ** (n_values - 1))
        category_counts = np.stack(
            [histogram[:, slot, 1 : n_values + 1] for histogram in histograms], axis=1
        ).astype(np.int64)
        left = (
            category_counts @ (subsets >> np.arange(n_values)[:, None] & 1)
        ).reshape(layout.n_classes, -1)
        node_indices = np.arange(n_nodes).repeat(len(subsets))
        candidates.append(
            (
                node_indices,
                np.full(len(node_indices), slot),
                np.tile(subsets, n_nodes),
                left,
                True,
            )
        )

    is_categorical[list(layout.categories)] = True
    category_indices = np.flatnonzero((is_categorical & is_ordered).take(slots))
    sort_keys = (
        counts[1].take(category_indices)
        if layout.n_classes == 2
        else _compute_impurity(counts.take(category_indices, axis=1), impurity)
    )
    order = category_indices.take(
        np.lexsort(
            (
                sort_keys,
                nodes.take(category_indices) * n_slots + slots.take(category_indices),
            )
        )
    )
    counts[:, category_indices], bins[category_indices] = counts.take(
        order, axis=1
    ), bins.take(order)
    # Subtract the previous slot's totals so that a single cumulative sum resets at each slot boundary.
    counts[:, offsets[1:]] -= totals.repeat(n_slots, axis=1)[:, :-1]
    candidates.append(
        (
            nodes,
            slots,
            np.arange(len(bins)),
            counts.cumsum(axis=1, out=counts),
            is_ordered.take(slots),
        )
    )

    valid_splits, n_rows = [], totals.sum(axis=0)
    for node_indices, slots, split_points, left, is_eligible in candidates:
        n_left = left.sum(axis=0)
        valid_indices = np.flatnonzero(
            is_eligible
            & (np.minimum(n_left, n_rows.take(node_indices) - n_left) >= min_rows)
        )
        valid_splits.append(
            [
                array.take(valid_indices, axis=-1)
                for array in (node_indices, slots, split_points, left)
            ]
        )
    return (
        totals,
        bins,
        offsets.reshape(n_nodes, n_slots),
        *(np.concatenate(arrays, axis=-1) for arrays in zip(*valid_splits)),
    )


def best_tests(
    histograms: Sequence[np.ndarray],
    layout: HistogramLayout,
    impurity: str,
    midpoints: dict,
    trees_by_node: Sequence[Sequence[StoppingCriteria]],
) -> list[dict[tuple, tuple[list[StoppingCriteria], list[list[int]]]]]:
    """Return each node's highest-gain split tests, mapped to the trees that select them and the child class totals.

    As in MLlib, categories are sorted by their second-class count for binary targets and by impurity otherwise, and
    ties go to the earlier feature and then to the earlier split point. Approximate impurities only discard splits that
    are worse than the best by more than the rounding error; the remaining splits are ranked by exact gain.
    """
    all_trees = set().union(*trees_by_node)
    best_splits = [{} for _ in histograms]
    min_rows = min(tree.min_rows for tree in all_trees)
    totals, bins, offsets, nodes, slots, split_points, left = _find_candidate_splits(
        histograms, layout, impurity, min_rows
    )
    right = totals.take(nodes, axis=1) - left
    n_rows = totals.sum(axis=0)
    approx_impurity = _rough_impurity(left, impurity) + _rough_impurity(right, impurity)
    tolerances = (
        4 * (layout.n_classes + 16) * _FLOAT32_EPSILON * n_rows * (np.log(n_rows) + 1)
    )
    smaller_child_rows = np.minimum(left.sum(axis=0), right.sum(axis=0))
    for tree in sorted(all_trees):
        candidates = np.flatnonzero(
            (smaller_child_rows >= tree.min_rows)
            & np.array([tree in trees for trees in trees_by_node]).take(nodes)
        )
        min_impurity = np.full(len(histograms), np.inf, approx_impurity.dtype)
        np.minimum.at(
            min_impurity, nodes.take(candidates), approx_impurity.take(candidates)
        )
        candidates = candidates[
            approx_impurity.take(candidates)
            <= (min_impurity + tolerances).take(nodes.take(candidates))
        ]
        gains = _gains(left[:, candidates], totals[:, nodes[candidates]], impurity)
        order = np.lexsort(
            (split_points[candidates], slots[candidates], -gains, nodes[candidates])
        )
        best = order[np.unique(nodes[candidates[order]], return_index=True)[1]]
        best = candidates[best[(gains[best] > 0) & (gains[best] >= tree.min_gain)]]
        for node, slot, split_point, *child_totals in zip(
            *(
                array[best].tolist()
                for array in (nodes, slots, split_points, left.T, right.T)
            )
        ):
            if slot not in layout.categories:
                left_bins = [
                    midpoints.get(
                        (slot, bins.item(split_point)), bins.item(split_point)
                    )
                ]
            elif layout.tries_subsets(slot):
                left_bins = [
                    value + 1
                    for value in range(layout.categories[slot])
                    if split_point >> value & 1
                ]
            else:
                left_bins = sorted(bins[offsets[node, slot] : split_point + 1].tolist())
            best_splits[node].setdefault((slot, tuple(left_bins)), ([], child_totals))[
                0
            ].append(tree)
    return best_splits


def get_child_class_totals(
    histogram: np.ndarray, layout: HistogramLayout, slot: int, left: tuple[int, ...]
) -> list[list[int]]:
    """Return the class counts of a split's left and right children."""
    left_counts = histogram[
        :, slot, list(left) if slot in layout.categories else slice(left[0] + 1)
    ].sum(axis=1)
    return np.array(
        [left_counts, histogram[:, slot].sum(axis=1) - left_counts], np.int64
    ).tolist()


def get_majority_class(counts: list[int]) -> int:
    """Return the index of the most frequent class. Ties go to the first class."""
    return counts.index(max(counts))


def compute_holdout_gain(
    held_out: Sequence[int], counts: list[int], parent_counts: list[int]
) -> int:
    """Return how many more holdout rows a node classifies correctly than its parent, given `held_out` class counts."""
    return int(
        held_out[get_majority_class(counts)]
        - held_out[get_majority_class(parent_counts)]
    )


def prune(nodes: dict[tuple[int, int], tuple]) -> None:
    """Collapse, in place, every split whose children are both leaves that predict the same class.

    `nodes` maps (tree, node number) to (test, counts, gain).
    """
    for tree, node_no in sorted(
        (key for key, (test, *_) in nodes.items() if test), reverse=True
    ):
        children = [nodes.get((tree, 2 * node_no + side)) for side in (0, 1)]
        leaf_predictions = [
            get_majority_class(child[1]) for child in children if child and not child[0]
        ]
        if len(leaf_predictions) == 2 and leaf_predictions[0] == leaf_predictions[1]:
            del nodes[tree, 2 * node_no], nodes[tree, 2 * node_no + 1]
            nodes[tree, node_no] = None, *nodes[tree, node_no][1:]
