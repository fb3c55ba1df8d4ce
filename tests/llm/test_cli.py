"""Tests for the corpus CLI, including models saved by one command and loaded by another."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabletree.llm import saved_models
from tabletree.llm.cli import COMMANDS, JOBS
from tabletree.llm.language_model import score_texts, train_model
from tabletree.llm.neighbours import build_index
from tabletree.sources.tables import save_table, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_documents_df,
    generate_text,
)

TEXTS = [(seed, generate_text(seed, 60)) for seed in range(6)]


def run(command):
    return COMMANDS.run(command.split())


def test_every_job_prints_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            COMMANDS.parser().parse_args([job, "--help"])
        assert (
            exc_info.value.code == 0
            and f"tabletree.llm {job}" in capsys.readouterr().out
        )


def test_pipeline_converts_pages_to_training_sequences(spark, tmp_path):
    texts = [text for _, text in TEXTS]
    bodies = [*texts, texts[0].upper(), "too short"]
    pages = (
        {"page_id": page_id, "html": f"<nav>menu</nav><p>{body}"}
        for page_id, body in enumerate(bodies)
    )
    save_table(
        create_small_df(spark, pages, "page_id long, url string, html string"),
        f"{tmp_path}/pages",
    )
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    run(f"extract --pages {tmp_path}/pages --result {tmp_path}/docs")
    run(f"filter --docs {tmp_path}/docs --result {tmp_path}/kept")
    run(
        f"pack --docs {tmp_path}/kept --tokenizer {tokenizer_path} --capacity 512 --result {tmp_path}/sequences"
    )

    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    chunks = [
        chunk
        for row in sequences
        for chunk in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    decoded = Tokenizer.from_file(tokenizer_path).decode_batch(
        [chunk[:-1].tolist() for chunk in chunks]
    )
    assert sorted(decoded) == sorted(texts) and all(
        len(row.ids) <= 4 * 512 for row in sequences
    )
    with pytest.raises(ValueError, match="policy"):
        run(f"filter --docs {tmp_path}/docs --policy v0")


def test_saved_toxicity_model_scores_another_corpus(spark, tmp_path, output):
    # "blarg" is a made-up placeholder for a toxic term.
    texts = [
        (seed, generate_text(seed, 20) + " blarg" * (seed % 4 == 0))
        for seed in range(200)
    ]
    labels = ({"doc_id": seed, "toxic": int("blarg" in text)} for seed, text in texts)
    save_table(make_documents_df(spark, texts), f"{tmp_path}/docs")
    save_table(
        create_small_df(spark, labels, "doc_id long, toxic int"), f"{tmp_path}/labels"
    )
    save_table(
        make_documents_df(spark, enumerate(["you blarg", "not a blarg", None])),
        f"{tmp_path}/new",
    )
    run(
        f"train-toxicity --docs {tmp_path}/docs --labels {tmp_path}/labels --output {output}"
    )
    run(
        f"score-toxicity --docs {tmp_path}/new --model {output} --result {tmp_path}/scores"
    )
    assert [
        row.doc_id
        for row in spark.read.parquet(f"{tmp_path}/scores").collect()
        if row.score >= 0.5
    ] == [0]
    with pytest.raises(ValueError, match="does not hold a LanguageModel"):
        saved_models.load_language_model(spark, output)


@pytest.mark.parametrize("training", [TEXTS, []], ids=["some", "none"])
def test_saved_language_model_matches_original_scores(
    spark, tmp_path, output, training
):
    train_df = save_table(make_documents_df(spark, training), f"{tmp_path}/docs")
    scoring_df = save_table(
        make_documents_df(spark, [*TEXTS[:2], *EDGE_CASE_ROWS]), f"{tmp_path}/new"
    )
    run(f"train-language --docs {tmp_path}/docs --order 3 --output {output}")
    run(
        f"score-language --docs {tmp_path}/new --model {output} --result {tmp_path}/scores"
    )
    expected = score_texts(scoring_df, train_model(train_df, 3)).collect()
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/scores").collect()
    ) == to_sorted_rows(expected)


def test_saved_index_preserves_routing_and_finds_nearest_neighbour(
    spark, tmp_path, output
):
    def save_vectors(name, vectors, first_id):
        records = (
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors, first_id)
        )
        return save_table(
            create_small_df(spark, records, "vec_id long, embedding array<double>"),
            f"{tmp_path}/{name}",
        )

    vectors, queries = np.split(np.random.default_rng(0).normal(size=(310, 8)), [300])
    original = build_index(save_vectors("vectors", vectors, 0))
    save_vectors("queries", queries, 300)
    run(f"index --vectors {tmp_path}/vectors --output {output}")
    assert (
        saved_models.load_index(spark, output).router.route(vectors, 4)
        == original.router.route(vectors, 4)
    ).all()

    run(
        f"search --index {output} --queries {tmp_path}/queries --recall 1 --count 1 --result {tmp_path}/found"
    )
    actual = (
        spark.read.parquet(f"{tmp_path}/found").select("query_id", "vec_id").collect()
    )
    assert to_sorted_rows(actual) == to_sorted_rows(
        enumerate((queries @ vectors.T).argmax(axis=1).tolist(), 300)
    )
