"""Tests for sequence packing, validated against the tokenizer's output and the lower bound on sequence count."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabletree.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tabletree.llm.packing_plan import plan_sequences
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
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    *"'s ' a Word é 中 12 ! <|endoftext|>".split(),
]
ROWS = [
    *(
        (seed, "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 40)))
        for seed in range(400)
    ),
    (500, generate_text(1, 30_000)),
    (501, " a" * 63),
    (502, " a" * 127),
    *EDGE_CASE_ROWS,
]


def expected_chunks(tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(
        get_tokenizer_path(tokenizer_name).removeprefix("file:")
    )
    for doc_id, text in ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunk_token_ids_match_tokenizer_output(spark, monkeypatch, name):
    monkeypatch.setattr("tabletree.llm.packing._SLICE_BYTES", 1_000)
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, ROWS), get_tokenizer_path(name), capacity=64
    )
    assert to_sorted_rows(chunks_df.collect()) == to_sorted_rows(
        expected_chunks(name, 64)
    )


def test_empty_table_produces_no_sequences(spark):
    assert pack_chunks(
        tokenize_and_chunk(
            make_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        )
    ).isEmpty()


def test_exact_fit_uses_fewer_sequences_than_best_fit_decreasing():
    # Best-fit decreasing needs 11 sequences for this input.
    plan = plan_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100)
    assert [
        (sorted(pattern.elements()), n_sequences) for pattern, n_sequences in plan
    ] == [([23, 26, 51], 6), ([23, 23, 27, 27], 3)]


@pytest.mark.parametrize("seed", range(30))
def test_plan_packs_every_chunk_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 100, 2048])
    max_count = rng.choice([1, 3, 10**12])
    counts = {
        rng.randint(1, capacity): rng.randint(1, max_count)
        for _ in range(rng.choice([2, 20, 900]))
    }
    plan = plan_sequences(counts, capacity)
    packed_counts = Counter()
    for pattern, n_sequences in plan:
        assert 0 < sum(pattern.elements()) <= capacity
        packed_counts += {
            length: count * n_sequences for length, count in pattern.items()
        }
    assert packed_counts == counts and len(plan) <= 4 * len(counts)


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_sequences({9: 1}, 8)
