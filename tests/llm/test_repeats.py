"""Tests for passage deduplication against a brute-force sliding-window reference."""

import pytest

from tabletree.llm.repeats import find_repeats, longest_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_documents_df,
    mutate_text,
    generate_text,
    split_into_words,
)

PASSAGE = generate_text(1, 60)
ROWS = [
    (7, f"{generate_text(2, 30)}\n{PASSAGE}\n{generate_text(3, 5)}"),
    (3, f"{PASSAGE} {generate_text(4, 40)}"),
    (3, f"{PASSAGE} {generate_text(4, 40)}"),
    (5, mutate_text(PASSAGE, 1, 2)),
    (6, " ".join(PASSAGE.split()[:19])),
    (8, "\t".join(PASSAGE.split()[10:30])),
    (9, "again " * 50),
    (10, PASSAGE.upper()),
    (11, generate_text(5, 40_000, vocabulary=4)),
    (None, PASSAGE),
    *EDGE_CASE_ROWS,
]


def deduplicate_brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = split_into_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


@pytest.mark.parametrize("window", [1, 7, 20, 40])
def test_removes_words_in_previously_seen_windows(spark, tiny_blocks, window):
    actual = find_repeats(make_documents_df(spark, ROWS), window).collect()
    assert to_sorted_rows(
        (*row[:3], split_into_words(row.kept_text)) for row in actual
    ) == to_sorted_rows(deduplicate_brute_force(ROWS, window))


def test_preserves_columns_and_line_breaks(spark):
    rows = [
        (1, f" {PASSAGE} "),
        (2, f"first line\n{PASSAGE}\nlast\n\nlines"),
        (3, PASSAGE),
        (4, None),
        (5, ""),
    ]
    actual_df = remove_repeats(make_documents_df(spark, rows)).orderBy("doc_id")
    expected_df = make_documents_df(
        spark, [rows[0], (2, "first line\nlast\n\nlines"), *rows[3:]]
    )
    assert (
        actual_df.columns == expected_df.columns
        and actual_df.drop("n_chars").collect() == expected_df.drop("n_chars").collect()
    )


def test_window_size_doubles_until_no_candidates_remain(spark):
    words = [f"word{i}" for i in range(100)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:45])),
        (3, " ".join(words[50:62])),
        (4, "alone"),
        (5, None),
    ]
    assert dict(longest_repeats(make_documents_df(spark, rows)).collect()) == {
        1: 40,
        2: 40,
        3: 10,
        4: 0,
        5: 0,
    }


@pytest.mark.parametrize("rows", [[], [(1, " ".join(map(str, range(50))))]])
def test_corpus_without_repeats_is_unchanged(spark, rows):
    assert (
        to_sorted_rows(
            find_repeats(make_documents_df(spark, rows))
            .select("doc_id", "kept_text")
            .collect()
        )
        == rows
    )
