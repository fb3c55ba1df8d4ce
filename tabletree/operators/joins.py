"""Joins between a large table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

BROADCAST_BYTES = 64 * 2**20
SALT_BUCKETS = 16
_ROW_OVERHEAD_BYTES = 64


def estimate_row_bytes() -> Column:
    """Estimate each row's memory footprint in a hash table, erring on the high side."""
    return octet_length(struct("*").cast("string")).cast("long") + _ROW_OVERHEAD_BYTES


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the size of `df` in bytes. This triggers a job, so `df` should be materialized or cheap to compute."""
    return (
        df.select(estimate_row_bytes().alias("n_bytes"))
        .agg(F.sum("n_bytes"))
        .first()[0]
        or 0
    )


def is_broadcastable(n_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure `df` and add a broadcast hint if it is small. Use for joins whose other side has no hot keys."""
    return broadcast(df) if is_broadcastable(estimate_table_bytes(df)) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    n_bytes: int | None = None,
) -> DataFrame:
    """Left or inner join `df` to `lookup_df`, whose size is measured unless `n_bytes` gives an upper bound.

    A small lookup table is broadcast. A large one uses a salted sort-merge join: a hot key is spread over
    `SALT_BUCKETS` partitions, which AQE splits further, and rows with a null key are spread over all partitions.
    """
    if is_broadcastable(
        estimate_table_bytes(lookup_df) if n_bytes is None else n_bytes
    ):
        return df.join(broadcast(lookup_df), list(on), how)
    row_hash = xxhash64("*")
    has_key = least(lit(True), *map(isnotnull, on))
    salted_df = df.withColumn(
        "_salt", when(has_key, pmod(row_hash, lit(SALT_BUCKETS))).otherwise(row_hash)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1).cast("long")))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
