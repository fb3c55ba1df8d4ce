"""Tests for the Bloom filter language model, validated against exact n-gram counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tabletree.llm import language_model
from tabletree.llm.bloom import LEVEL_STARTS, CountFilter, build_shard
from tabletree.llm.language_model import (
    SMOOTHING_COUNT,
    INTERPOLATION_WEIGHT,
    score_texts,
    train_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_documents_df,
    generate_text,
    split_into_words,
)

PHRASES = [generate_text(seed, 6) for seed in range(40)]
TRAINING_ROWS = [
    *(
        (seed, " ".join(random.Random(seed).choices(PHRASES, k=30)))
        for seed in range(40)
    ),
    *EDGE_CASE_ROWS,
]
FLUENT_TEXT = " ".join(PHRASES)
SCORING_ROWS = [
    (100, FLUENT_TEXT.upper()),
    (101, " ".join(sorted(FLUENT_TEXT.split()))),
    (102, generate_text(99, 50_000)),
    *TRAINING_ROWS[30:],
]


def tokenize_with_eos(text):
    return [*split_into_words(text, lower=True), None]


def compute_exact_score(text, order):
    """Compute the model's score using exact n-gram counts instead of the Bloom filter."""

    def extract_ngrams(text):
        padded = [0] * order + tokenize_with_eos(text)
        return [
            [tuple(padded[end - n : end]) for n in range(1, order + 1)]
            for end in range(order, len(padded) + 1)
        ]

    counts = Counter(
        ngram
        for _, train_text in TRAINING_ROWS
        for ngrams in extract_ngrams(train_text)
        for ngram in ngrams
    )
    token_counts = Counter(
        token
        for _, train_text in TRAINING_ROWS
        for token in tokenize_with_eos(train_text)
    )
    score = 0
    total = token_counts.total() + (len(token_counts) + 1) / 2
    for unigram, *higher_order_ngrams in extract_ngrams(text)[1:]:
        probability = (counts[unigram] + 0.5) / total
        for ngram in higher_order_ngrams:
            weight = INTERPOLATION_WEIGHT / (counts[ngram[:-1]] + SMOOTHING_COUNT)
            probability = (
                weight * counts[ngram] + (1 - weight * counts[ngram[:-1]]) * probability
            )
        score += math.log10(probability)
    return score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_approximate_exact_model_with_and_without_broadcast(
    spark, monkeypatch, tiny_blocks, order
):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 5_000)
    model = train_model(make_documents_df(spark, TRAINING_ROWS), order)
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in tokenize_with_eos(text)
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    actual = score_texts(make_documents_df(spark, SCORING_ROWS), model).collect()
    by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(SCORING_ROWS)
    for doc_id, text in SCORING_ROWS:
        assert by_id[doc_id][1:3] == (
            len(tokenize_with_eos(text)),
            sum(token in counts for token in tokenize_with_eos(text)),
        )
        assert by_id[doc_id].base_score == pytest.approx(compute_exact_score(text, 1))
        assert by_id[doc_id].score == pytest.approx(
            compute_exact_score(text, order), rel=0.05, abs=0.3
        )
    assert order == 1 or by_id[100].score > by_id[100].base_score > by_id[101].score

    monkeypatch.setattr(language_model, "BROADCAST_BYTES", 0)
    assert to_sorted_rows(
        score_texts(make_documents_df(spark, SCORING_ROWS), model).collect()
    ) == to_sorted_rows(actual)


@pytest.mark.parametrize("broadcast_bytes", [language_model.BROADCAST_BYTES, 0])
def test_training_and_scoring_handle_empty_input(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", broadcast_bytes)
    model = train_model(make_documents_df(spark, []))
    assert to_sorted_rows(
        score_texts(make_documents_df(spark, [(1, "some words")]), model).collect()
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert score_texts(make_documents_df(spark, []), model).isEmpty()


def test_filter_never_underestimates_and_rarely_overestimates_counts():
    keys = np.arange(50_000, dtype=np.uint32)
    counts = np.random.default_rng(0).zipf(1.5, 50_000)
    bits = build_shard(keys, counts)
    levels = CountFilter(bits, np.array([0, len(bits)])).levels(
        np.arange(100_000, dtype=np.uint64)
    )
    errors = levels - np.searchsorted(
        LEVEL_STARTS, np.append(counts, np.zeros(50_000)), "right"
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.012
        and (errors > 1).mean() < 0.0005
    )
