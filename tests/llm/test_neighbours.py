"""Tests for nearest neighbour search over learned partitions, validated against brute force."""

import numpy as np
import pytest

from tabletree.llm import neighbours
from tabletree.llm.router import MAX_IMBALANCE, l2_normalize, partition_graph
from tabletree.sources.tables import create_small_df

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, np.nan],
    [-np.inf, 1.0],
    [1.0, 1.0, 1.0],
]


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))[rng.integers(30, size=n_rows)]
    points = centres + 0.4 * rng.normal(size=centres.shape)
    return (points * rng.uniform(0.8, 1.2, (n_rows, 1))).astype(np.float32)


def table(spark, rows):
    records = (
        {"vec_id": vec_id, "embedding": vector, "part": "mine", "score": "mine"}
        for vec_id, vector in rows
    )
    return create_small_df(
        spark, records, "vec_id long, embedding array<float>, part string, score string"
    )


def find_exact_neighbours(vectors, query_id):
    scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
    ranked_ids = [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(ranked_ids[:20], 1)
    ]


def test_search_achieves_reported_recall_with_few_probes(spark):
    vectors = make_clustered_vectors(4_000)
    vectors_df = table(spark, enumerate(vectors))
    index = neighbours.build_index(vectors_df, sample_rows=2_000)
    actual = neighbours.search_with_recall(
        index, vectors_df.filter("vec_id % 20 = 0")
    ).collect()
    exact_neighbours = (
        entry
        for query_id in range(0, 4_000, 20)
        for entry in find_exact_neighbours(vectors, query_id)
    )
    ground_truth = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in exact_neighbours
    }
    recall = len(
        ground_truth & {(row.query_id, row.vec_id, row.score) for row in actual}
    ) / len(ground_truth)
    assert len(actual) == len(ground_truth) and index.rows.count() == 4_000
    assert recall == pytest.approx(actual[0].measured_recall) and recall >= 0.95
    assert actual[0].probes <= index.router.parts / 3


def test_duplicate_vectors_span_cells_and_ties_break_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VALUES", 16 * 25)
    vectors = make_clustered_vectors(600)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors))
    index = neighbours.build_index(vectors_df)
    result_df = neighbours.search(
        index, vectors_df.filter("vec_id % 20 = 0"), probes=index.router.parts
    )
    expected = [
        entry
        for query_id in range(0, 600, 20)
        for entry in find_exact_neighbours(vectors, query_id)
    ]
    assert sorted(result_df.collect()) == expected


def test_search_probes_more_partitions_when_too_few_candidates(spark):
    vectors_df = table(spark, enumerate(make_clustered_vectors(128)))
    result_df = neighbours.search(
        neighbours.build_index(vectors_df, parts=4),
        vectors_df.filter("vec_id = 0"),
        probes=1,
        count=100,
    )
    assert result_df.count() == 100


def test_ignores_invalid_rows_and_removes_duplicates(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (1, [2.0, 1.0]), (2, [-1.0, 0.0])]
    vectors_df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, 10)]
    )
    result_df = neighbours.search_with_recall(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert sorted(row[:4] for row in result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, -1.0),
    ]


def test_empty_index_returns_no_results(spark):
    assert neighbours.search_with_recall(
        neighbours.build_index(table(spark, [])), table(spark, [(0, [1.0])])
    ).isEmpty()


def test_graph_partitions_are_balanced_with_small_edge_cut():
    points = l2_normalize(make_clustered_vectors(1_000))
    graph = np.argsort(-points @ points.T)[:, :10]
    labels = partition_graph(points, graph, 8, np.random.default_rng(0))
    assert np.bincount(labels).max() <= np.ceil((1 + MAX_IMBALANCE) * 125)
    assert (labels[graph] == labels[:, None]).mean() > 0.9
