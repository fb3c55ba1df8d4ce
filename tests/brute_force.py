"""Brute-force reference implementations of the tree algorithms, operating on lists of dicts."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

from tabletree.operators.roles import ColumnRoles
from tabletree.trees.settings import TreeParams

UNPRUNED = TreeParams(max_depth=30, min_rows=1, impurity="gini", min_gain=-math.inf)


def impurity(labels: Sequence[str], criterion: str = "entropy") -> float:
    proportions = [n / len(labels) for n in Counter(labels).values()]
    return (
        -sum(p * math.log2(p) for p in proportions)
        if criterion == "entropy"
        else 1 - sum(p * p for p in proportions)
    )


def compute_split_gain(
    left: Sequence[str], right: Sequence[str], criterion: str = "entropy"
) -> float:
    parent = [*left, *right]
    return impurity(parent, criterion) - sum(
        len(child) * impurity(child, criterion) for child in (left, right)
    ) / len(parent)


def grow_reference_tree(
    rows: list[dict], roles: ColumnRoles, params: TreeParams, node_no: int = 1
) -> Iterator[dict]:
    """Yield the nodes of a tree built by exhaustive search over every threshold of every numeric feature."""
    prediction, n_correct = min(
        Counter(row[roles.target] for row in rows).items(), key=lambda e: (-e[1], e[0])
    )
    node = {
        "node_no": node_no,
        "prediction": prediction,
        "n_rows": len(rows),
        "n_correct": n_correct,
    }
    candidates = []
    for feature in (
        roles.numeric
        if n_correct < len(rows) and node_no < 2**params.max_depth
        else []
    ):
        for low, high in pairwise(sorted({row[feature] for row in rows})):
            left = [row[roles.target] for row in rows if row[feature] <= low]
            right = [row[roles.target] for row in rows if row[feature] > low]
            if min(len(left), len(right)) >= params.min_rows:
                candidates.append(
                    (
                        compute_split_gain(left, right, params.impurity),
                        feature,
                        low / 2 + high / 2,
                    )
                )
    if not candidates or max(candidates)[0] <= params.min_gain:
        yield node | {"feature": None, "threshold": None}
        return
    best_gain = max(candidates)[0]
    _, feature, threshold = next(
        candidate for candidate in candidates if candidate[0] >= best_gain - 1e-12
    )
    yield node | {"feature": feature, "threshold": threshold}
    yield from grow_reference_tree(
        [row for row in rows if row[feature] <= threshold], roles, params, 2 * node_no
    )
    yield from grow_reference_tree(
        [row for row in rows if row[feature] > threshold],
        roles,
        params,
        2 * node_no + 1,
    )


def path(row: dict, nodes: dict[int, dict]) -> list[dict]:
    """Return the nodes on the decision path of a row with no missing values."""
    visited = [nodes[1]]
    while (node := visited[-1])["feature"] is not None:
        value = row[node["feature"]]
        goes_left = (
            str(value) in node["left_values"]
            if node["threshold"] is None
            else value <= node["threshold"]
        )
        visited.append(nodes[2 * node["node_no"] + (not goes_left)])
    return visited


def assign_stratified_folds(rows: list[dict], target: str, n_folds: int) -> list[int]:
    """Return each row's fold. Per-class fold quotas are allocated round-robin, then filled in row order."""
    class_counts, quotas, offset = Counter(row[target] for row in rows), {}, 0
    for label, count in class_counts.items():
        quotas[label] = iter(sorted(i % n_folds for i in range(offset, offset + count)))
        offset += count
    return [next(quotas[row[target]]) for row in rows]


def assert_tree_matches_data(
    nodes: list[dict], rows: list[dict], target: str, params: TreeParams
) -> None:
    """Assert that the tree respects `params` and that its node counts match those from routing `rows` through it."""
    nodes_by_number = {node["node_no"]: node for node in nodes}
    labels_by_node = {node_no: [] for node_no in nodes_by_number}
    for row in rows:
        for node in path(row, nodes_by_number):
            labels_by_node[node["node_no"]].append(str(row[target]))
    for node_no, node in nodes_by_number.items():
        counts = Counter(labels_by_node[node_no])
        assert node["n_rows"] == counts.total()
        assert node["n_correct"] == counts[node["prediction"]] == max(counts.values())
        assert node_no == 1 or node["n_rows"] >= params.min_rows
        if node["feature"] is not None:
            assert node_no < 2**params.max_depth
            assert (
                compute_split_gain(
                    labels_by_node[2 * node_no], labels_by_node[2 * node_no + 1]
                )
                > 0
            )
