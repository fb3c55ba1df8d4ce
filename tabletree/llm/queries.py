"""Queries that run each corpus operator on its full input table, read from a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_replace, sha2, size, trim

from tabletree.llm import quality
from tabletree.llm.language_model import score_texts, train_model
from tabletree.llm.main_text import extract_main_text
from tabletree.llm.near_duplicates import similarity_groups
from tabletree.llm.neighbours import build_index, search_with_recall
from tabletree.llm.packing import tokenize_and_chunk, pack_chunks
from tabletree.llm.pieces import encode_pieces, load_piece_model
from tabletree.llm.repeats import find_repeats
from tabletree.llm.toxicity import score_toxicity, train_toxicity
from tabletree.sources.tables import read_table

FOLDS = 5


def get_tokenizer_path(filename: str) -> str:
    """Return the URI of a file in the directory set by the TOKENIZER_DIR environment variable on the driver."""
    return (
        f"file:{os.path.abspath(os.path.join(os.environ['TOKENIZER_DIR'], filename))}"
    )


def _in_fold(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page, removing site templates and boilerplate."""
    extracted_df = extract_main_text(read_table(spark, tables, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_words"
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% `held_out` fold."""
    docs = read_table(spark, tables, "documents")
    held_out = _in_fold(0).alias("held_out")
    model = train_toxicity(docs, read_table(spark, tables, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted, "n_clauses", "worst_clause"
    )


def sequence_layout(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each document chunk's position in a training sequence, with its token ids replaced by a checksum."""
    chunks_df = tokenize_and_chunk(docs, tokenizer_path)
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the layout of all documents packed into 2048-token sequences."""
    return sequence_layout(
        read_table(spark, tables, "documents"), get_tokenizer_path("byte_bpe_50k.json")
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's log10 probability with a model trained without the 20% `held_out` fold."""
    docs = read_table(spark, tables, "documents")
    held_out = _in_fold(1).alias("held_out")
    model = train_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scored_df = score_texts(docs, model)
    return scored_df.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics and its results under the basic and current policies."""
    ledger = quality.build_ledger(read_table(spark, tables, "documents"))
    policy_flags = (~quality.BASIC_POLICY.keeps()).alias(
        "base_failed"
    ), quality.CURRENT_POLICY.keeps().alias("kept")
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return ledger.select("doc_id", *metric_columns, *policy_flags, "failed_rules")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words in previously seen 20-word passages, and hash the remaining words."""
    deduplicated_df = find_repeats(read_table(spark, tables, "documents"))
    normalized_text = trim(regexp_replace("kept_text", r" \s+|[\x09-\x0D]\s*", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return similarity_groups(
        read_table(spark, tables, "documents"), shingle_words=3, similarity=0.9
    )


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding among all other embeddings."""
    vectors = read_table(spark, tables, "embeddings")
    return search_with_recall(build_index(vectors), vectors.filter("vec_id % 20 = 0"))


def dropout_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize each document with BPE-dropout and report whether the ids decode to the exact original text."""
    model = load_piece_model(spark, get_tokenizer_path("piece_bpe_32k.model"))
    encoded_df = encode_pieces(read_table(spark, tables, "documents"), model)
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_pieces"), "ids", "lossless"
    )
