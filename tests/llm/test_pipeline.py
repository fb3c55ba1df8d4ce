"""Tests for each stage of the corpus pipeline. The password in the test data is fake."""

from functools import partial

import corpus_pipeline
from tabletree.sources.tables import materialize_result, table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    generate_text,
)

PASSAGE = generate_text(0, 60)
ROWS = [
    (1, generate_text(1, 300)),
    (1, generate_text(1, 300)),
    (2, mutate_text(generate_text(1, 300), 1, 2)),
    (3, f"{generate_text(3, 100)} one\n{PASSAGE}"),
    (4, f"{generate_text(4, 100)} two\n{PASSAGE}"),
    (5, f"{generate_text(5, 80)} password=made-up-for-a-test"),
    (6, generate_text(6, 100).upper()),
    (None, generate_text(7, 3_000)),
    *EDGE_CASE_ROWS,
]
EXPECTED_CLEANED_TEXTS = {
    1: generate_text(1, 300),
    3: f"{generate_text(3, 100)} one\n{PASSAGE}",
    4: f"{generate_text(4, 100)} two",
    5: f"{generate_text(5, 80)} password=[REDACTED]",
    None: generate_text(7, 3_000),
}


def test_each_stage_processes_previous_stage_output(spark):
    docs_df = make_documents_df(spark, ROWS)
    expected_dtypes, row_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_result(spark, partial(stage, spark, docs_df, ""))
        row_counts.append(docs_df.count())
        assert docs_df.dtypes == expected_dtypes
    assert row_counts == [7, 5, 5, 5]
    assert {
        row.doc_id: row.text
        for row in docs_df.filter("n_chars = length(text)").collect()
    } == EXPECTED_CLEANED_TEXTS
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, "").collect()
    } == set(EXPECTED_CLEANED_TEXTS)


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    row_counts = [
        stage(spark, make_documents_df(spark, EDGE_CASE_ROWS), "").count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [
        0,
        len(EDGE_CASE_ROWS) - 1,
        len(EDGE_CASE_ROWS),
        len(EDGE_CASE_ROWS),
        len(EDGE_CASE_ROWS),
    ]


def test_empty_input_produces_empty_output(spark, output):
    make_documents_df(spark, []).write.parquet(table_path(output, "documents"))
    assert corpus_pipeline.run(spark, output).isEmpty()
