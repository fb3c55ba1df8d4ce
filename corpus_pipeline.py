"""Corpus preprocessing pipeline, from raw documents to the training sequence layout.

Each stage reads the full output of the previous stage, and its result is materialized before the next one starts.
The cheap quality filter runs first, document-level deduplication precedes passage-level deduplication, and secrets
are redacted last, once the text is in its final form.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabletree.llm.near_duplicates import keep_one_per_group
from tabletree.llm.quality import keep_passing
from tabletree.llm.queries import sequence_layout, get_tokenizer_path
from tabletree.llm.repeats import remove_repeats
from tabletree.llm.secret_scan import redact_secrets
from tabletree.sources.tables import materialize_result, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy. Null and empty texts are dropped as too short."""
    return keep_passing(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of their 5-word shingles, keeping the smallest id in each group.

    Duplicate rows are reduced to one copy. Texts without words never match and are all retained.
    """
    return keep_one_per_group(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 20 words or more.

    A document is dropped if all its words are removed. Null and empty texts pass through unchanged.
    """
    return _refresh_char_counts(remove_repeats(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and random tokens with a placeholder. No rows are dropped, and null texts stay null."""
    return _refresh_char_counts(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences with as few splits as possible. Null text yields only the end token."""
    return sequence_layout(docs, get_tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the rewritten text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
