"""Tests for toxicity scoring. The insults and threats are synthetic and do not target anyone."""

import random

from tabletree.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tabletree.llm.transducers import Arc, Transducer
from tabletree.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

TOXIC_TEXTS = [
    "You are an IDIOT!",
    "what an idiot",
    "I will hurt you",
    "It was not late. Idiot.",
    "you are not clever, idiot",
    'she wrote "hello" you moron',
    f"{generate_text(1, 500_000)} idiot",
]
NON_TOXIC_TEXTS = [
    "You aren’t an idiot.",
    "He called me an idiot.",
    'The word "idiot" is Greek.',
    "I will never hurt you",
    "this will kill the process",
    "falls hurt you",
    "an idiotic idiom",
]


def scores(spark, texts, *model):
    return (
        score_toxicity(make_documents_df(spark, enumerate(texts)), *model)
        .orderBy("doc_id")
        .collect()
    )


def make_labels_df(spark, pairs):
    return create_small_df(
        spark,
        ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs),
        "doc_id long, toxic int",
    )


def test_scoring_uses_clause_context(spark):
    results = scores(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS)
    assert [row.score >= 0.5 for row in results] == [True] * len(TOXIC_TEXTS) + [
        False
    ] * len(NON_TOXIC_TEXTS)
    assert results[0].score > results[1].score


def test_reports_most_toxic_clause(spark):
    (result,) = scores(spark, ["Fine day. Not stupid\nYou stupid moron! Bye."])
    assert (result.n_clauses, result.worst_clause) == (2, "you stupid moron !")


def test_learns_toxic_terms_in_unknown_language_from_labels(spark):
    def make_text(seed):
        inflected = f"grok{random.Random(seed).choice('aeiou')}{seed % 50}x"
        insults = [inflected, "blarg"][: seed % 3] if seed % 4 == 0 else []
        return " ".join(
            [generate_text(seed, 30), *insults, generate_text(-seed - 1, 30)]
        )

    texts = [make_text(seed) for seed in range(600)]
    true_labels = [int("grok" in text) for text in texts]
    labels_df = make_labels_df(
        spark,
        [
            *enumerate(true_labels[:400]),
            (4, 1),
            (None, 1),
            (9_000, 0),
            (9_001, None),
            (77_777, 1),
        ],
    )
    model = train_toxicity(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), labels_df
    )
    assert [
        int(row.score >= 0.5) for row in scores(spark, texts[400:], model)
    ] == true_labels[400:]
    assert [
        row.score >= 0.5 for row in scores(spark, ["you idiot", "not grokesh"], model)
    ] == [True, False]


def test_edge_case_rows_get_non_toxic_baseline_score(spark):
    results = score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert len(results) == len(EDGE_CASE_ROWS) and {row[1:] for row in results} == {
        (results[0].score, 0, None)
    }
    assert 0 < results[0].score < 0.5


def test_training_falls_back_to_prior_when_a_class_is_missing(spark):
    assert (
        train_toxicity(
            make_documents_df(spark, [(1, "fine")]), make_labels_df(spark, [(1, 0)])
        )
        == ToxicityModel()
    )
    assert (
        train_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
        == ToxicityModel()
    )
    assert scores(spark, []) == []


def test_transducer_composition_matches_sequential_application():
    first = Transducer.build(
        0, lambda state, symbol: Arc((state + symbol) % 3, state, 1 + symbol), range(3)
    )
    second = Transducer.build(
        0, lambda state, symbol: Arc(symbol, state * symbol % 3, 0.5**state), range(3)
    )
    symbols = random.Random(0).choices(range(3), k=100)
    arc_pairs = zip(
        first.path(symbols), second.path(arc.output for arc in first.path(symbols))
    )
    assert [arc[1:] for arc in first.then(second).path(symbols)] == [
        (b.output, a.weight * b.weight) for a, b in arc_pairs
    ]
