"""Jobs that fit a series of trees on progressively larger training sets of real data."""

from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, lit

from tabletree.concurrency import parallel_map
from tabletree.functions.columns import column, utc_date, add_columns_in_batches
from tabletree.functions.draws import DEFAULT_SEED, uniform
from tabletree.operators.cleaning import usable_rows
from tabletree.operators.roles import ColumnRoles
from tabletree.operators.sampling import DOUBLING_SCALES, validate_scale_factors
from tabletree.operators.splits import split_randomly, get_train_test
from tabletree.sources.storage import (
    exists,
    make_folder,
    new_scratch_path,
    scratch_result,
    scratch_scope,
)
from tabletree.sources.tables import materialize, save_table, create_small_df
from tabletree.trees.binned import FitSpec, bin_rows, binned_table, fits_at_once
from tabletree.trees.binning import EncodedRows
from tabletree.trees.evaluation import accuracy
from tabletree.trees.scoring import traverse_tree
from tabletree.trees.settings import DEFAULT_NUM_BINS, TreeParams

_METRICS_SCHEMA = "n_train bigint, n_test bigint, accuracy double"


def learning_curve(
    rows: DataFrame,
    roles: ColumnRoles,
    scales: Sequence[int] = DOUBLING_SCALES,
    setting: TreeParams = TreeParams(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a learning curve: fit trees on nested samples and measure their accuracy on the same test set.

    The largest scale uses all training rows; smaller scales use a proportional sample. The rows are binned only once.
    """
    spark, scales = rows.sparkSession, sorted(set(scales))
    validate_scale_factors(scales)
    train_df, test_df = get_train_test(
        split_randomly(usable_rows(rows, roles), roles.split_key, seed=seed)
    )
    train_with_rand_df = add_columns_in_batches(
        train_df, uniform(roles.key, "sample", seed).alias("_draw")
    )
    first_sample_index = sum(
        (col("_draw") >= scale / scales[-1]).cast("int") for scale in scales
    )

    with scratch_scope(spark), binned_table(
        train_with_rand_df, roles, part=first_sample_index, n_parts=len(scales)
    ) as table:
        forest_df = table.fit_forest(
            [
                FitSpec(setting, range(sample_index + 1))
                for sample_index in range(len(scales))
            ]
        )
        forest_df = materialize(
            forest_df.withColumn("scale_factor", get(lit(scales), "tree"))
        )
        scored_df = traverse_tree(
            test_df.withColumn("scale_factor", explode(lit(scales))),
            forest_df,
            roles,
            by="scale_factor",
        )
        scores_by_scale = {
            score.scale_factor: score
            for score in accuracy(scored_df, roles.target, ["scale_factor"]).collect()
        }

    n_test = (
        scores_by_scale[scales[-1]].n_scored if scores_by_scale else test_df.count()
    )
    curve_points = (
        {
            "scale_factor": scale,
            "n_train": n_train,
            "n_test": n_test,
            "accuracy": (
                scores_by_scale[scale].accuracy if scale in scores_by_scale else None
            ),
        }
        for scale, n_train in zip(scales, accumulate(table.part_sizes))
    )
    return create_small_df(spark, curve_points, f"scale_factor int, {_METRICS_SCHEMA}")


def retrain_daily(
    rows: DataFrame,
    output: str,
    roles: ColumnRoles,
    time_column: str,
    setting: TreeParams = TreeParams(),
) -> DataFrame:
    """Run walk-forward validation: for each UTC `date` after the first, train on all earlier dates and test on it.

    Each date adds a model to `<output>/models` and then a partition to the metrics table `<output>/trace`, which
    is returned. Dates with an existing partition are skipped, so the job can run incrementally. The input is read
    once, into a copy partitioned by date. Each date is encoded once and reused by all later fits.
    """
    spark = rows.sparkSession
    valid_df = usable_rows(rows.filter(column(time_column).isNotNull()), roles)
    projected_df = valid_df.select(
        *map(column, roles.columns), utc_date(time_column).alias("_date")
    ).hint("rebalance", "_date")
    make_folder(spark, f"{output}/trace")
    with scratch_scope(spark):
        partitioned_df = save_table(
            projected_df, new_scratch_path(spark, "dated"), ["_date"]
        )
        daily_counts = dict(partitioned_df.groupBy("_date").count().collect())
        days = sorted(daily_counts)
        pending_days = [
            day for day in days[1:] if not exists(spark, f"{output}/trace/date={day}")
        ]
        parallelism = fits_at_once(spark, sum(daily_counts.values()))

        def encode_day(day: date) -> EncodedRows:
            return EncodedRows.read(
                partitioned_df.filter(col("_date") == day), roles, DEFAULT_NUM_BINS
            )

        train_days = days[: days.index(pending_days[-1])] if pending_days else []
        encoded_days = parallel_map(
            spark,
            encode_day,
            train_days,
            fits_at_once(spark, max(daily_counts.values(), default=0)),
        )

        def train_and_evaluate(day: date) -> None:
            train_rows = EncodedRows.union(
                encoded_days[: days.index(day)],
                partitioned_df.filter(col("_date") < day),
            )
            with scratch_result(spark, lambda: bin_rows(train_rows)) as table:
                model = table.fit_model(setting)
            model.save(f"{output}/models/date={day}")
            score = accuracy(
                model.score(partitioned_df.filter(col("_date") == day)), roles.target
            ).first()
            n_train = sum(
                n_rows
                for partition_day, n_rows in daily_counts.items()
                if partition_day < day
            )
            metrics = {
                "n_train": n_train,
                "n_test": score.n_scored,
                "accuracy": score.accuracy,
            }
            save_table(
                create_small_df(spark, [metrics], _METRICS_SCHEMA),
                f"{output}/trace/date={day}",
            )

        parallel_map(spark, train_and_evaluate, pending_days, parallelism)
    metrics_df = spark.read.schema(f"{_METRICS_SCHEMA}, date date").parquet(
        f"{output}/trace"
    )
    return metrics_df.select("date", "n_train", "n_test", "accuracy")
