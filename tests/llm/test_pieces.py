"""Tests for SentencePiece encoding: parity with the reference library and round-trip decoding."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from tabletree.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from tabletree.llm.queries import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_documents_df,
    generate_text,
)

FRAGMENTS = [
    " ",
    " ",
    "   ",
    " " * 20,
    "\n",
    *"the inter national aaa é 中 𝔘 12 == <s> <0x41>".split(),
]
SENTENCE = (
    "The international committee reconsidered its extraordinary recommendations. " * 20
)
ROWS = [
    *(
        (seed, "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 30)))
        for seed in range(200)
    ),
    (300, generate_text(1, 80_000)),
    (301, generate_text(2, 500).replace(" ", "")),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark, get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model").removeprefix("file:")
    )


def test_token_ids_match_sentencepiece_without_dropout(spark, model, library):
    actual_df = encode_pieces(make_documents_df(spark, ROWS), model, dropout=0).select(
        "doc_id", "ids"
    )
    assert to_sorted_rows(actual_df.collect()) == to_sorted_rows(
        (doc_id, library.encode(text or "")) for doc_id, text in ROWS
    )


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encoding_with_dropout_round_trips(spark, model, library, dropout):
    texts = dict([*ROWS, (400, "▁a ▁ b▁")])
    encoded_df = encode_pieces(make_documents_df(spark, texts.items()), model, dropout)
    for row in encoded_df.withColumn("decoded", decode_pieces("ids", model)).collect():
        assert row.lossless and row.decoded == (
            texts[row.doc_id] or ""
        ) == library.decode(row.ids)


def test_segmentation_depends_on_seed_and_doc_id_and_gets_finer_with_dropout(
    spark, model
):
    def encode(dropout, seed):
        rows = encode_pieces(
            make_documents_df(spark, [(1, SENTENCE), (2, SENTENCE)]),
            model,
            dropout,
            seed,
        ).collect()
        return [tuple(row.ids) for row in rows]

    assert len({*encode(0.1, 1), *encode(0.1, 1), *encode(0.1, 2)}) == 4
    no_dropout_len, low_dropout_len, high_dropout_len, full_dropout_len = (
        len(encode(dropout, 1)[0]) for dropout in (0, 0.1, 0.5, 1)
    )
    assert (
        no_dropout_len
        < low_dropout_len
        < high_dropout_len
        < full_dropout_len
        == len(SENTENCE) + 1
    )


def test_encoding_is_independent_of_batching_and_merge_agenda_type(
    spark, model, monkeypatch
):
    docs_df = make_documents_df(spark, [*ROWS[:200], (400, SENTENCE)])
    expected = to_sorted_rows(encode_pieces(docs_df, model, 0.3).collect())
    monkeypatch.setattr("tabletree.llm.merge_agenda.LOCKSTEP_WIDTHS", (2,))
    assert (
        to_sorted_rows(encode_pieces(docs_df.repartition(7), model, 0.3).collect())
        == expected
    )


def test_handles_invalid_token_ids_and_empty_input(spark, model):
    ids_df = spark.sql(
        "SELECT explode(array(NULL, array(), array(1, 264, NULL, -1, 99999, 2), array(258))) AS ids"
    )
    assert [row[0] for row in ids_df.select(decode_pieces("ids", model)).collect()] == [
        None,
        "",
        "a",
        "�",
    ]
    assert encode_pieces(make_documents_df(spark, []), model).isEmpty()
