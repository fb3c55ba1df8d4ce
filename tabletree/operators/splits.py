"""Holdout splits and cross-validation folds. All are disjoint, exhaustive and reproducible on any cluster."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from tabletree.functions.columns import (
    column,
    projection_barrier,
    sum_where,
    add_columns_in_batches,
)
from tabletree.functions.draws import DEFAULT_SEED, fast_uniform, uniform
from tabletree.operators.joins import lookup_join, estimate_table_bytes
from tabletree.operators.ordering import with_position
from tabletree.operators.quantiles import exact_order_statistics
from tabletree.operators.sampling import validate_scale_factors
from tabletree.sources.tables import checkpoint

TRAIN, TEST = "train", "test"
# Default training fractions for random and ordered splits, and the default number of folds.
RANDOM_TRAIN_FRACTION = 0.7
ORDERED_TRAIN_FRACTION = 0.8
DEFAULT_NUM_FOLDS = 5


def _subset_label(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(TEST)


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets according to the `subset` column."""
    return df.filter(col("subset") == TRAIN), df.filter(col("subset") == TEST)


def split_randomly(
    df: DataFrame,
    key_cols: Sequence[str],
    train_fraction: float = RANDOM_TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `subset`, assigning each row to training with probability `train_fraction`, regardless of other rows."""
    return df.withColumn(
        "subset", _subset_label(uniform(key_cols, "split", seed) < train_fraction)
    )


def split_in_order(
    df: DataFrame, order_by: str, train_fraction: float = ORDERED_TRAIN_FRACTION
) -> DataFrame:
    """Add `subset`, assigning the first floor(train_fraction * n) rows by a unique numeric column to training.

    Only the cutoff value is computed, so the rows themselves are neither sorted nor shuffled.
    """
    cutoff = exact_order_statistics(df, array(column(order_by)), train_fraction).get(0)
    is_train = (
        lit(True)
        if cutoff is None or cutoff.at is None
        else column(order_by) < cutoff.at
    )
    return df.withColumn("subset", _subset_label(is_train))


def is_in_first_fraction(n_rows: int, fraction: float) -> Column:
    """Return a predicate matching the first floor(fraction * n_rows) rows by `row_pos`."""
    return col("row_pos") < int(Fraction(fraction).limit_denominator() * n_rows)


def assign_random_fold(
    key_cols: Sequence[str], n_folds: int = DEFAULT_NUM_FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Return a random zero-based fold index for each row, independent of its train/test assignment."""
    return floor(uniform(key_cols, "fold", seed) * n_folds).cast("int")


def find_empty_folds(df: DataFrame, n_folds: int = DEFAULT_NUM_FOLDS) -> list[int]:
    """Return the fold indices that do not appear in the `fold` column."""
    return sorted(
        set(range(n_folds))
        - {row.fold for row in df.select("fold").distinct().collect()}
    )


def with_stratified_folds(
    df: DataFrame, target: str, order_by: str, n_folds: int = DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Add a stratified `fold` to the labelled rows, splitting each class into contiguous ranges by `order_by`.

    Range sizes come from a round-robin allocation over the rows sorted by class, with classes in order of
    first appearance. Fold sizes therefore differ by at most one, both overall and within each class.
    """
    labelled_df = add_columns_in_batches(
        df.filter(column(target).isNotNull()), column(target).alias("_class")
    )
    classes_df = checkpoint(
        labelled_df.groupBy("_class").agg(F.min(column(order_by)).alias("_first"))
    )
    n_bytes = estimate_table_bytes(classes_df)
    indexed_df, _ = with_position(
        lookup_join(labelled_df, classes_df, ["_class"], n_bytes=n_bytes).drop(
            "_class"
        ),
        ["_first", column(order_by)],
    )
    class_ranges_df = indexed_df.groupBy("_first").agg(
        F.min("row_pos").alias("_start"), count("*").alias("_size")
    )

    def round_robin_count_sql(n_rows: str, k: int) -> str:
        """Build SQL counting how many of the first `n_rows` rows round-robin assigns to the first `k` folds."""
        return f"(({n_rows}) div {n_folds} * {k} + least(({n_rows}) % {n_folds}, {k}))"

    fold_sql = " + ".join(
        f"int(row_pos - _start >= {round_robin_count_sql('_start + _size', k)} - {round_robin_count_sql('_start', k)})"
        for k in range(1, n_folds + 1)
    )
    joined_df = lookup_join(
        indexed_df, class_ranges_df, ["_first"], n_bytes=2 * n_bytes
    )
    return joined_df.withColumn("fold", expr(fold_sql)).drop(
        "_first", "_start", "_size", "row_pos"
    )


def measure_replication_leakage(
    df: DataFrame,
    key_cols: Sequence[str],
    scales: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the split sizes and the number of test rows with a copy in training, per `scale_factor`.

    Uses the same split as a sweep. Each row computes its copies' assignments, so none are materialized or shuffled.
    """
    validate_scale_factors(scales)

    def is_train(copy_no: Column) -> Column:
        return (
            fast_uniform([*map(column, key_cols), copy_no], "split", seed)
            < RANDOM_TRAIN_FRACTION
        )

    flags_df = df.select(
        projection_barrier(
            transform(sequence(lit(1), lit(max(scales))), is_train).alias("trains")
        )
    )
    counts_df = flags_df.selectExpr(
        *[
            f"size(array_remove(slice(trains, 1, {n}), false)) AS train_{n}"
            for n in set(scales)
        ]
    )
    counts_df = counts_df.withColumns(
        {f"test_{scale}": scale - col(f"train_{scale}") for scale in scales}
    )
    agg_exprs = [
        struct(
            lit(scale).alias("scale_factor"),
            (count("*") * scale).alias("n_rows"),
            zeroifnull(F.sum(f"train_{scale}")).alias("n_train"),
            zeroifnull(F.sum(f"test_{scale}")).alias("n_test"),
            sum_where(col(f"train_{scale}") > 0, f"test_{scale}").alias("n_test_seen"),
        )
        for scale in scales
    ]
    return counts_df.agg(array(*agg_exprs).alias("totals")).select(inline("totals"))
