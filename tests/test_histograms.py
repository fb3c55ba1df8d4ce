"""Compare optimized histogram counting and split search with brute-force baselines."""

import numpy as np
import pytest

from tabletree.trees import histograms, levels
from tabletree.trees.histograms import HistogramLayout, StoppingCriteria, best_tests


def generate_binned_rows(seed, n_rows, n_classes, max_weight):
    """Return random bins, classes and weights. The last two features copy and mirror the first to force tied gains."""
    rng = np.random.default_rng(seed)
    bins = np.stack(
        [rng.integers(1, n_bins + 1, n_rows, np.uint8) for n_bins in (70, 4, 12)]
    )
    classes = np.where(
        rng.random(n_rows) < seed % 3 / 2, bins[0] // 20, rng.integers(0, 60, n_rows)
    )
    bins = np.vstack([bins, bins[0], 71 - bins[0]])
    return (
        bins,
        (classes % n_classes).astype(np.uint8),
        rng.integers(0, max_weight + 1, n_rows),
    )


@pytest.mark.parametrize("impurity", ["entropy", "gini"])
@pytest.mark.parametrize("n_classes", [2, 15])
@pytest.mark.parametrize("most_weight", [1, 10**9])
def test_prefiltered_split_search_matches_exhaustive_search(
    monkeypatch, impurity, n_classes, most_weight
):
    layout = HistogramLayout(n_classes, 72, {1: 4, 2: 12})
    criteria = [StoppingCriteria(0, 9, 1, 0.0), StoppingCriteria(1, 9, 40, 0.01)]
    node_histograms = [
        layout.count(
            *generate_binned_rows(seed, 300, n_classes, most_weight), np.arange(300)
        )
        for seed in range(200)
    ]
    original_gains = histograms._gains
    n_evaluated = [0]

    def spy_gains(left, *args):
        n_evaluated[-1] += left.shape[1]
        return original_gains(left, *args)

    def find_splits(batch):
        return best_tests(batch, layout, impurity, {}, [criteria] * len(batch))

    monkeypatch.setattr(histograms, "_gains", spy_gains)
    optimized_splits = find_splits(node_histograms)
    n_evaluated.append(0)
    monkeypatch.setattr(
        histograms, "_rough_impurity", lambda counts, _: np.zeros(counts.shape[1])
    )
    assert optimized_splits == [
        find_splits([histogram])[0] for histogram in node_histograms
    ]
    assert n_evaluated[0] < n_evaluated[1] / 20


def test_histogram_of_noncontiguous_rows_matches_block_count():
    layout = HistogramLayout(15, 72, {})
    arrays = generate_binned_rows(1, 200_000, 15, 3)
    row_indices = np.arange(0, 200_000, 2)
    assert np.array_equal(
        layout.counter(*arrays)(row_indices), layout.count(*arrays, row_indices)
    )


@pytest.mark.parametrize("n_classes", [2, 4])
def test_split_search_skips_nodes_that_would_be_pruned(monkeypatch, n_classes):
    bins, classes, weights = generate_binned_rows(0, 4_000, n_classes, 2)
    classes[np.random.default_rng(1).random(4_000) > (bins[0] / 70) ** 4] = 0
    root = levels.Node(
        (),
        1,
        4_000,
        [StoppingCriteria(n, 20, min_rows, 0.0) for n, min_rows in enumerate((9, 30))],
        "entropy",
        {},
    )
    n_searched = []

    def spy_best_tests(nodes, *args):
        n_searched[-1] += len(nodes)
        return best_tests(nodes, *args)

    def grow_subtrees():
        n_searched.append(0)
        return levels._grow_subtrees(
            HistogramLayout(n_classes, 72, {1: 4, 2: 12}),
            root,
            (bins, classes, weights, 2 - weights),
        )

    def naive_still_growing(trees, node_no, counts):
        return [
            tree
            for tree in trees
            if node_no < 2**20 and max(counts) < sum(counts) >= 2 * tree.min_rows
        ]

    monkeypatch.setattr(levels, "best_tests", spy_best_tests)
    nodes = grow_subtrees()
    monkeypatch.setattr(levels, "still_growing", naive_still_growing)
    assert nodes == grow_subtrees() and len(nodes) > 50
    assert n_searched[0] < 0.9 * n_searched[1]
