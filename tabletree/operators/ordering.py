"""Row positions and running sums that avoid processing a whole table or a very large group in a single task.

Both range-partition the rows, compute within each partition, and add offsets from the preceding partitions. The
partitions are checkpointed because Spark resamples the range boundaries each time a plan runs.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tabletree.functions.draws import DEFAULT_SEED, uniform
from tabletree.operators.joins import lookup_join
from tabletree.sources.tables import checkpoint, materialize

WINDOW_ROWS = 1_000_000
# Spark numbers output files with five digits, so their names sort correctly only up to this many partitions.
MAX_RANGES = 100_000


def row_index_in_partition() -> Column:
    """Return a row's zero-based index in its partition: the lower 33 bits of `monotonically_increasing_id`."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort rows so that the partitions, and files written from them, are globally ordered."""
    if int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_RANGES:
        return rows.repartitionByRange(MAX_RANGES, *order_by).sortWithinPartitions(
            *order_by
        )
    return rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def with_position(
    rows: DataFrame, order_by: Sequence[str | Column]
) -> tuple[DataFrame, int]:
    """Return the sorted rows with a consecutive zero-based `row_pos`, and the row count. Requires a total order."""
    position_exprs = {
        "_range": spark_partition_id(),
        "row_pos": row_index_in_partition(),
    }
    ranged_df = checkpoint(
        range_partition_and_sort(rows, order_by).withColumns(position_exprs)
    )
    sizes = dict(ranged_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    partition_offset = get(from_json(lit(str(offsets)), "array<bigint>"), "_range")
    return (
        ranged_df.withColumn("row_pos", partition_offset + col("row_pos")).drop(
            "_range"
        ),
        offsets[-1],
    )


def shuffle_rows(
    rows: DataFrame, key_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> tuple[DataFrame, int]:
    """Apply `with_position` in a random order that depends only on the seed and the row keys."""
    df, n_rows = with_position(
        rows.withColumn("_draw", uniform(key_cols, "shuffle", seed)),
        ["_draw", *key_cols],
    )
    return df.drop("_draw"), n_rows


def with_row_ids(rows: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique surrogate key, materialized so that it stays stable across jobs."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()))


def with_running_sums(
    rows: DataFrame,
    sum_cols: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    max_cols: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """For each column c in `sum_cols`, add `c_before`, its sum over the group's preceding rows, and `c_total`.

    For each column in `max_cols`, `c_before` is its maximum over the preceding rows. Requires a total order
    within each group. A plain window is used if no group exceeds `WINDOW_ROWS`; the largest group size is computed
    unless `largest_group` gives an upper bound.
    """
    if largest_group is None:
        largest_group = (
            rows.groupBy(*group_by).count().agg(F.max("count")).first()[0] or 0
        )
    if largest_group <= WINDOW_ROWS:
        return _with_window_sums(rows, sum_cols, max_cols, group_by, order_by)

    ranged_df = checkpoint(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    ranged_df = ranged_df.withColumn("_group", struct(*group_by))
    segment_key = ["_group", "_range"]
    segments_df = ranged_df.groupBy(*segment_key).agg(
        lit(1).alias("_pieces"),
        *[F.sum(name).alias(name) for name in sum_cols],
        *[F.max(name).alias(name) for name in max_cols],
    )
    carry_df = _with_window_sums(
        segments_df, [*sum_cols, "_pieces"], max_cols, ["_group"], ["_range"]
    )
    # Only groups that span a partition boundary need carry-over values, and each partition has at most two of them.
    carry_df = checkpoint(
        carry_df.filter("_pieces_total > 1").select(
            *segment_key, struct("*").alias("_carried")
        )
    )

    merged_exprs = {
        f"{name}_before": greatest(f"{name}_before", f"_carried.{name}_before")
        for name in max_cols
    }
    for name in sum_cols:
        merged_exprs[f"{name}_before"] = expr(
            f"{name}_before + coalesce(_carried.{name}_before, 0)"
        )
        merged_exprs[f"{name}_total"] = coalesce(
            f"_carried.{name}_total", f"{name}_total"
        )
    local_sums_df = _with_window_sums(
        ranged_df, sum_cols, max_cols, segment_key, order_by
    )
    return (
        lookup_join(local_sums_df, carry_df, segment_key)
        .withColumns(merged_exprs)
        .drop(*segment_key, "_carried")
    )


def _with_window_sums(
    rows: DataFrame,
    sum_cols: Sequence[str],
    max_cols: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        f"{name}_before": F.max(name).over(preceding_window) for name in max_cols
    }
    for name in sum_cols:
        window_exprs[f"{name}_before"] = zeroifnull(F.sum(name).over(preceding_window))
        window_exprs[f"{name}_total"] = F.sum(name).over(full_window)
    return rows.withColumns(window_exprs)


def with_rank(
    rows: DataFrame,
    name: str,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add a zero-based row number per group as column `name`. Scales to any group size, but reads `rows` twice."""
    ranked_df = with_running_sums(
        rows.withColumn("_one", lit(1)), ["_one"], group_by, order_by
    )
    return ranked_df.withColumnRenamed("_one_before", name).drop("_one", "_one_total")
