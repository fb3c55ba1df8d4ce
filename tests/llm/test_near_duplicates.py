"""Tests for the prefix-tree similarity join, validated against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tabletree.llm import near_duplicates
from tabletree.llm.arrays import sizes_to_offsets
from tabletree.llm.components import connected_components
from tabletree.llm.set_trie import OrderedSets
from tabletree.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_documents_df,
    mutate_text,
    generate_text,
    split_into_words,
)

SEQUENTIAL_WORDS = [f"n{number}" for number in range(200)]
TEXTS = [
    *(
        mutate_text(generate_text(base_seed, 120), seed, seed % 4)
        for base_seed in range(3)
        for seed in range(20)
    ),
    *(f"{generate_text(7, 30)} {generate_text(seed, 60)}" for seed in range(10, 20)),
    # Sliding windows where only neighbours match, then templated texts that differ only in their serial numbers.
    *(" ".join(SEQUENTIAL_WORDS[start : start + 100]) for start in range(0, 40, 4)),
    *(f"{generate_text(8, 100)} serial{number}" for number in range(5)),
    *(f"{generate_text(9, 32)} a{number} b{number} c{number}" for number in range(3)),
    generate_text(9, 32),
    # These two share nine of ten shingles, so their Jaccard similarity is exactly at the threshold.
    "a b c d e f g h i j k",
    "A B C D E F G H I J K L",
    "two words",
    "TWO\nwords",
    "É",
    "é",
    generate_text(20, 30_000),
    mutate_text(generate_text(20, 30_000), 1, 20),
]
ROWS = [
    *zip(random.Random(0).sample(range(500), len(TEXTS)), TEXTS),
    (None, TEXTS[0]),
    *EDGE_CASE_ROWS,
]


def find_duplicates_brute_force(rows, shingle_size, min_similarity):
    shingle_sets = []
    for words in (split_into_words(text, lower=True) for _, text in rows):
        starts = range(max(len(words) - shingle_size, 0) + bool(words))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    threshold = Fraction(str(min_similarity))
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and a is not b and len(a & b) >= threshold * len(a | b)
        ]
        for a in shingle_sets
    ]
    for row_index, (doc_id, _) in enumerate(rows):
        component = [row_index]
        for member in component:
            component += [
                neighbour
                for neighbour in adjacency[member]
                if neighbour not in component
            ]
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, len(shingle_sets[row_index]), min(ids, default=None), len(
            adjacency[row_index]
        )


@pytest.fixture
def tiny_tiles(monkeypatch, tiny_blocks):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 3)


def test_similarity_groups_and_edge_counts_match_brute_force(spark):
    result_df = near_duplicates.similarity_groups(
        make_documents_df(spark, ROWS), 3, 0.9
    )
    assert to_sorted_rows(result_df.collect()) == to_sorted_rows(
        find_duplicates_brute_force(ROWS, 3, 0.9)
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(
    spark, tiny_tiles
):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated = near_duplicates.keep_one_per_group(docs_df).collect()
    component_ids = {
        component for _, _, component, _ in find_duplicates_brute_force(ROWS, 5, 0.8)
    }
    assert to_sorted_rows([row.doc_id] for row in deduplicated) == to_sorted_rows(
        [component_id] for component_id in component_ids
    )
    assert (
        all(row in docs_df.collect() for row in deduplicated[:1])
        and list(deduplicated[0].asDict()) == docs_df.columns
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicates.similarity_groups(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_trie_finds_all_similar_pairs(threshold):
    rng = random.Random(0)
    sets = [set(rng.sample(range(0, 180, 20), rng.randint(1, 8))) for _ in range(150)]
    sizes = np.array([*map(len, sets)])
    ordered_sets = OrderedSets(
        np.concatenate([*map(sorted, sets)]), sizes_to_offsets(sizes), sizes
    )
    actual = ordered_sets.similar(
        ordered_sets.trie(range(100)), np.arange(150), threshold
    )
    pairs = ((i, j) for i in range(100) for j in range(150))
    expected = {
        (i, j)
        for i, j in pairs
        if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])
    }
    assert {(i, j) for i, matches in actual for j in matches} == expected


def test_long_path_forms_one_connected_component(spark):
    path = random.Random(0).sample(range(10, 50), 40)
    edges = (
        {"node": node, "peer": peer}
        for node, peer in [*zip(path, path[1:]), (2, 1), (3, 3)]
    )
    result_df = connected_components(
        create_small_df(spark, edges, "node long, peer long")
    )
    assert dict(result_df.collect()) == dict.fromkeys(path, 10) | {1: 1, 2: 1}
