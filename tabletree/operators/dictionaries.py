"""Dictionary encoding of categorical columns.

A dictionary is a table of `column_name`, `category`, `n_rows` and `category_index`. Unlike a fitted
`StringIndexer` it stays distributed, so it supports columns of any cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    equal_null,
    inline,
    isnotnull,
    lit,
    struct,
)

from tabletree.functions.columns import as_text, add_columns_in_batches
from tabletree.operators.joins import lookup_join, estimate_table_bytes
from tabletree.operators.ordering import with_rank
from tabletree.sources.tables import checkpoint

DICTIONARY_KEY = ["column_name", "category"]


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to one row per non-null value, with the `keep` columns, `column_name` and `category`."""
    structs = [
        struct(lit(name).alias("column_name"), as_text(name).alias("category"))
        for name in columns
    ]
    return df.select(*keep, inline(array(*structs))).filter(isnotnull("category"))


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows` per `column_name` and `category` for all columns in one aggregation."""
    return (
        unpivot_categories(df, columns)
        .groupBy(*DICTIONARY_KEY)
        .agg(count("*").alias("n_rows"))
    )


def index_categories(counts: DataFrame, by_frequency: bool = True) -> DataFrame:
    """Add a zero-based `category_index` per column, by descending `n_rows` if `by_frequency`, then UTF-8 byte order."""
    order_by = [desc("n_rows"), "category"] if by_frequency else ["category"]
    ranked_df = with_rank(
        checkpoint(counts), "category_index", ["column_name"], order_by
    )
    return ranked_df.withColumn("category_index", col("category_index").cast("int"))


def fit_dictionary(
    df: DataFrame, columns: Sequence[str], by_frequency: bool = True
) -> DataFrame:
    """Build the dictionary for `columns`. Nulls are skipped per column, without dropping the whole row."""
    return index_categories(count_categories(df, columns), by_frequency)


def merge_counts(dictionary: DataFrame, counts: DataFrame) -> DataFrame:
    """Merge new counts into the dictionary and reindex it. Equivalent to refitting on the old and new rows."""
    combined_df = dictionary.select(*DICTIONARY_KEY, "n_rows").unionByName(counts)
    return index_categories(
        combined_df.groupBy(*DICTIONARY_KEY).agg(F.sum("n_rows").alias("n_rows"))
    )


def diff_indexes(old: DataFrame, merged: DataFrame) -> DataFrame:
    """Return each merged entry's old and added counts, its old and new indexes, and whether its index `moved`."""
    before_df = old.select(
        *DICTIONARY_KEY,
        col("n_rows").alias("n_old"),
        col("category_index").alias("old_index"),
    )
    joined_df = merged.withColumnRenamed("category_index", "new_index").join(
        before_df, DICTIONARY_KEY, "left"
    )
    return joined_df.fillna(0, ["n_old"]).select(
        *DICTIONARY_KEY,
        "n_old",
        (col("n_rows") - col("n_old")).alias("n_new"),
        "old_index",
        "new_index",
        (~equal_null("old_index", "new_index")).alias("moved"),
    )


def indexed_column_name(name: str) -> str:
    """Return the name of the index column for column `name`."""
    return f"{name}_indexed"


def with_category_indexes(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_indexed` for each column: its index as a double, or null for a null or unseen value."""
    if not columns:
        return df
    n_bytes = estimate_table_bytes(dictionary)
    lookup_df = dictionary.select(
        col("column_name").alias("_column"),
        col("category").alias("_category"),
        col("category_index").cast("double").alias("_index"),
    )
    # Use the same lookup table in every join so that Spark builds it once and reuses the exchange.
    for name in columns:
        keyed_df = add_columns_in_batches(
            df, lit(name).alias("_column"), as_text(name).alias("_category")
        )
        joined_df = lookup_join(
            keyed_df, lookup_df, ["_column", "_category"], n_bytes=n_bytes
        )
        df = joined_df.drop("_column", "_category").withColumnRenamed(
            "_index", indexed_column_name(name)
        )
    return df


def find_unseen_categories(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return `n_rows` for each `column_name` and `category` that occurs in `df` but not in the dictionary."""
    return count_categories(df, columns).join(dictionary, DICTIONARY_KEY, "left_anti")
