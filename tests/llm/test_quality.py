"""Tests for the quality rule ledger. The low-quality texts are synthetic."""

from collections import Counter

import pytest

from tabletree.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_documents_df,
    generate_text,
    split_into_words,
)

WORDS = [
    f"{word}{suffix}"
    for word, suffix in zip(generate_text(1, 120).split(), "abcdefghijklm" * 10)
]
LINES = [" ".join(WORDS[start : start + 6]) for start in range(0, 120, 6)]
FAILING_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:30] * 2),
    "symbols": "$$ ".join(WORDS),
    "few_letters": " 1 ".join(WORDS),
    "shouting": " ".join(WORDS).upper(),
    "word_length": " ".join(word * 5 for word in WORDS),
    "repeated_lines": "\nsubscribe-to-our-newsletter-today\n".join(LINES),
    "bullet_list": "\n".join(f"- {line}" for line in LINES),
    "teasers": "...\n".join(LINES),
    "broken_encoding": "� ".join(WORDS),
}
ROWS = [
    *enumerate(
        [
            *FAILING_TEXTS.values(),
            "\n".join(LINES),
            " ".join(WORDS[:50]),
            "$$ ".join(WORDS).upper(),
        ]
    )
]


def expected_quality_metrics(text):
    words = split_into_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map("#*$%&|<>".count, text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture
def ledger(spark, output):
    return quality.build_ledger(make_documents_df(spark, ROWS), output)


def test_document_metrics_match_reference_implementation(spark):
    rows = [
        *ROWS,
        *EDGE_CASE_ROWS,
        (50, "a a a a"),
        (51, "x\n x\nx\n\n\n \n "),
        (52, generate_text(2, 600_000)),
    ]
    actual = quality.build_ledger(make_documents_df(spark, rows)).collect()
    assert to_sorted_rows(row[:6] for row in actual) == to_sorted_rows(
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in rows
    )
    assert {row.failed_rules for row in actual if not row.n_words} == {
        quality.RULE_BITS["too_short"]
    }


def test_each_rule_sets_its_own_bit(ledger):
    bits = quality.RULE_BITS
    expected = [*map(bits.get, FAILING_TEXTS), 0, 0, bits["symbols"] | bits["shouting"]]
    assert [row.failed_rules for row in ledger.orderBy("doc_id").collect()] == expected


def test_policy_applied_to_ledger_matches_document_filter(spark, ledger):
    docs_df = make_documents_df(spark, ROWS)
    for policy, expected_count in (
        (quality.BASIC_POLICY, 11),
        (quality.CURRENT_POLICY, 2),
    ):
        passing_ids = {row.doc_id for row in ledger.filter(policy.keeps()).collect()}
        assert len(passing_ids) == expected_count
        expected = to_sorted_rows(
            row for row in docs_df.collect() if row.doc_id in passing_ids
        )
        assert (
            to_sorted_rows(quality.keep_passing(docs_df, policy).collect()) == expected
        )


def test_ablation_counts_documents_rejected_by_single_rule(ledger):
    report = {
        (row.version, row.rule): row[2:]
        for row in quality.compute_rule_ablations(ledger).collect()
    }
    assert report["v2", "shouting"] == (2, 2, 1, 120)
    assert report["v1", "too_short"] == (11, 1, 1, 49) and len(report) == 12


def test_empty_input_produces_empty_ledger_and_zero_ablation_counts(spark):
    ledger_df = quality.build_ledger(make_documents_df(spark, []))
    assert ledger_df.isEmpty() and {
        row[2:] for row in quality.compute_rule_ablations(ledger_df).collect()
    } == {(0, 0, 0, 0)}
