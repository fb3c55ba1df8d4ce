"""Per-key reductions that use partial aggregation before the shuffle to avoid skew from hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest `order_by` values for each key. Also supports streaming DataFrames."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return latest_df.select(*key_cols, "_row.*")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same columns."""
    return reduce(DataFrame.unionByName, tables)


def compute_fingerprint(df: DataFrame) -> tuple[int, str]:
    """Return the row count and an order-independent checksum of the rows."""
    sizes, checksum = get_partition_sizes_and_checksum(df)
    return sum(sizes), checksum


def get_partition_sizes_and_checksum(df: DataFrame) -> tuple[list[int], str]:
    """Compute the result of `get_partition_sizes` and the `compute_fingerprint` checksum in a single pass."""
    hashes_df = df.select(
        spark_partition_id().alias("partition"), xxhash64("*").alias("hash")
    )
    # Sum the 32-bit halves separately so that the totals fit in 64 bits. This is far cheaper than a decimal sum.
    half_sums = F.sum(shiftright("hash", 32)), F.sum(col("hash").bitwiseAND(2**32 - 1))
    partition_stats = (
        hashes_df.groupBy("partition")
        .agg(count("*"), *half_sums)
        .drop("partition")
        .collect()
    )
    checksum = (
        sum((high << 32) + low for _, high, low in partition_stats)
        if partition_stats
        else None
    )
    return [n_rows for n_rows, _, _ in partition_stats], str(checksum)


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()]


def estimate_skew(partition_sizes: Sequence[int], n_cores: int) -> float:
    """Estimate the slowdown factor of a pass over these partitions relative to evenly balanced ones."""
    return (
        sum(sorted(partition_sizes, reverse=True)[::n_cores])
        * n_cores
        / max(sum(partition_sizes), 1)
    )
