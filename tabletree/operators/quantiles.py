"""Medians, quantile cut points and distinct counts for multiple numeric columns."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from tabletree.functions.columns import finite_array
from tabletree.functions.constants import constant_array
from tabletree.functions.draws import DEFAULT_SEED
from tabletree.operators.ordering import with_running_sums
from tabletree.sources.tables import create_small_df

# Quantile sketches have a relative rank error of at most 1/SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000
# 2^15 HyperLogLog registers count distinct values with a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# Half-width of the search band for exact quantiles, in standard deviations of a sampled rank.
BAND_DEVIATIONS = 6


def _explode_values(rows: DataFrame, values: Column) -> DataFrame:
    """Explode the array `values` into (`slot`, `value`) rows, dropping nulls."""
    return rows.select(posexplode(values).alias("slot", "value")).filter(
        isnotnull("value")
    )


def _limit_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count relative to the core count, since one task merges all sketches for a column."""
    return rows.coalesce(4 * rows.sparkSession.sparkContext.defaultParallelism)


def exact_order_statistics(
    rows: DataFrame, values: Column, quantile: float
) -> dict[int, Row]:
    """Compute exact order statistics for each index of the numeric array `values` without a global sort.

    Each index with n > 0 non-null values maps to a row with `n_values`, `at` (the value at zero-based rank
    floor(quantile * n)) and `before` (the value at the preceding rank). Either value is None if its rank is
    out of bounds.

    A sample gives a narrow search band that should contain the quantile. The second pass scans every row but
    shuffles only the distinct values inside the band, plus one count for each side. If the quantile falls
    outside the band, the search is retried without bounds, so the result never depends on the sample.
    """
    n_rows = rows.count()
    n_sampled = min(n_rows, 4 * n_rows ** (2 / 3))
    if not n_sampled:
        return {}
    margin = BAND_DEVIATIONS / (2 * math.sqrt(n_sampled)) + 1 / SKETCH_ACCURACY
    bounds = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
    sample_df = _explode_values(
        _limit_partitions(rows.sample(n_sampled / n_rows, DEFAULT_SEED)), values
    )
    bands = dict(
        sample_df.groupBy("slot")
        .agg(percentile_approx("value", bounds, SKETCH_ACCURACY))
        .collect()
    )

    values_df = _explode_values(rows, values)
    stats = _search_bands(values_df, bands, quantile, n_rows)
    missed_slots = {slot for slot, row in stats.items() if row.missed}
    if missed_slots:
        stats |= _search_bands(
            values_df.filter(col("slot").isin(*missed_slots)), {}, quantile, n_rows
        )
    return stats


def _search_bands(
    values_df: DataFrame, bands: dict[int, list], quantile: float, n_rows: int
) -> dict[int, Row]:
    bounds = [
        bands.get(slot, [None, None]) for slot in range(max(bands, default=0) + 1)
    ]
    low, high = (
        get(constant_array(bound, dict(values_df.dtypes)["value"]), "slot")
        for bound in zip(*bounds)
    )
    side = when(col("value") < low, -1).when(col("value") > high, 1).otherwise(0)
    counts_df = (
        values_df.withColumn("side", side)
        .groupBy("slot", "side", when(col("side") == 0, col("value")).alias("value"))
        .agg(count("*").alias("n"))
    )
    cumulative_df = with_running_sums(
        counts_df, ["n"], ["slot"], ["side", "value"], largest_group=n_rows
    )

    ratio = Fraction(quantile).limit_denominator()
    rank_offset = expr(
        f"n_total * {ratio.numerator} div {ratio.denominator} - n_before"
    )
    contains_rank = rank_offset.between(0, col("n") - 1)
    contains_prev_rank = rank_offset.between(1, col("n"))
    stats_df = cumulative_df.groupBy("slot").agg(
        F.sum("n").alias("n_values"),
        F.max(when(contains_rank, col("value"))).alias("at"),
        F.max(when(contains_prev_rank, col("value"))).alias("before"),
        bool_or((contains_rank | contains_prev_rank) & (col("side") != 0)).alias(
            "missed"
        ),
    )
    return {row.slot: row for row in stats_df.collect()}


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and exact median of each feature's finite values, averaging the middle two for even counts."""
    medians = [{"feature": name, "n_values": 0} for name in columns]
    for slot, stats in exact_order_statistics(
        rows, finite_array(rows, columns), 0.5
    ).items():
        median = (
            stats.at
            if stats.n_values % 2
            else float((Fraction(stats.before) + Fraction(stats.at)) / 2)
        )
        medians[slot] |= {"n_values": stats.n_values, "median_value": median}
    return create_small_df(
        rows.sparkSession,
        medians,
        "feature string, n_values bigint, median_value double",
    )


def _aggregate_sketches(
    rows: DataFrame, columns: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Count each feature's finite values and aggregate them with `agg_fn`, keeping features that have none."""
    features = ({"slot": slot, "feature": name} for slot, name in enumerate(columns))
    values_df = _explode_values(_limit_partitions(rows), finite_array(rows, columns))
    stats_df = values_df.groupBy("slot").agg(
        count("*").alias("n_values"), agg_fn(col("value"))
    )
    joined_df = create_small_df(
        rows.sparkSession, features, "slot int, feature string"
    ).join(stats_df, "slot", "left")
    return joined_df.drop("slot").fillna(0, ["n_values"])


def approximate_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate `exact_medians` in a single pass, returning a `median_value` close to the middle rank."""
    return _aggregate_sketches(
        rows,
        columns,
        lambda v: percentile_approx(v, 0.5, SKETCH_ACCURACY).alias("median_value"),
    )


def compute_quantile_cut_points(
    rows: DataFrame, columns: Sequence[str], bins: int
) -> DataFrame:
    """Return each feature's approximate `cut_no` / `bins` quantile as `cut_value`, for `cut_no` from 1 to bins - 1."""
    quantiles = [cut_no / bins for cut_no in range(1, bins)]
    cuts_df = _aggregate_sketches(
        rows,
        columns,
        lambda v: percentile_approx(v, quantiles, SKETCH_ACCURACY).alias("cuts"),
    )
    exploded_df = cuts_df.select(
        "feature", "n_values", posexplode("cuts").alias("place", "cut_value")
    )
    return exploded_df.select(
        "feature", (col("place") + 1).alias("cut_no"), "n_values", "cut_value"
    )


def estimate_distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count (`n_values`) and approximate distinct count (`n_distinct`) of each feature's finite values."""

    def estimate_cardinality(value: Column) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        sketch = hll_sketch_agg(xxhash64(value + 0.0), DISTINCT_SKETCH_BITS)
        return hll_sketch_estimate(sketch).alias("n_distinct")

    return _aggregate_sketches(rows, columns, estimate_cardinality).fillna(
        0, ["n_distinct"]
    )
