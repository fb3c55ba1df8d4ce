"""End-to-end tests for the corpus queries on full tables."""

import html
import re

import pytest

from tabletree.llm import queries, queries_sql
from tabletree.sources.tables import read_table
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


def select_scalar(df, expression):
    return df.selectExpr(expression).first()[0]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), SQL_BY_QUERY[query], tables)


def test_main_text_matches_article_element(spark, tables):
    for page in (
        queries.page_main_text(spark, tables)
        .join(read_table(spark, tables, "pages"), "page_id")
        .collect()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        assert page.text.split("\n") == [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]
        assert page.n_chars == len(page.text)


def test_toxicity_model_is_accurate_on_holdout_set(spark, tables):
    scored_df = queries.document_toxicity(spark, tables).join(
        read_table(spark, tables, "labels"), "doc_id"
    )
    assert (
        select_scalar(scored_df.filter("held_out"), "avg(int(predicted = toxic))")
        >= 0.93
    )


def test_quality_policy_agrees_with_labels(spark, tables):
    verdicts_df = queries.quality_verdicts(spark, tables).join(
        read_table(spark, tables, "labels"), "doc_id"
    )
    assert (
        select_scalar(
            verdicts_df.filter("NOT base_failed"), "avg(int(int(kept) = quality))"
        )
        >= 0.99
    )


def test_language_model_outperforms_unigram_baseline_on_holdout_set(spark, tables):
    assert select_scalar(
        queries.language_model_scores(spark, tables).filter("held_out"),
        "sum(score) > sum(base_score)",
    )


def test_packed_sequences_are_nearly_full(spark, tables):
    assert (
        select_scalar(
            queries.packed_pieces(spark, tables),
            "sum(length) / count(DISTINCT sequence_id) / 2048",
        )
        >= 0.99
    )


def test_every_query_vector_gets_twenty_neighbours(spark, tables):
    n_queries = (
        read_table(spark, tables, "embeddings").filter("vec_id % 20 = 0").count()
    )
    assert (
        queries.nearest_neighbours(spark, tables)
        .filter("measured_recall >= 0.9")
        .count()
        == 20 * n_queries
    )


def test_encoding_with_dropout_is_lossless(spark, tables):
    assert select_scalar(queries.dropout_pieces(spark, tables), "bool_and(lossless)")
