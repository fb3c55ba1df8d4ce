"""Jobs that evaluate the untuned baseline and compare it with the tuned tree.

Both read CSV files, keep every labelled record by imputing missing values with medians, and split by row order.
"""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletree.datasets import Dataset
from tabletree.functions.draws import DEFAULT_SEED
from tabletree.operators.profiling import (
    ALL_FEATURES,
    find_max_abs_values,
    count_missing_values,
)
from tabletree.operators.roles import ColumnRoles
from tabletree.operators.splits import split_in_order, get_train_test
from tabletree.plans.ingest import load_records, read_source_lines
from tabletree.plans.runs import timed_test, tune_and_test
from tabletree.sources.storage import write_json
from tabletree.sources.tables import create_small_df
from tabletree.trees.settings import ParamGrid
from tabletree.trees.unpruned import (
    cross_validate_unpruned,
    fill_features,
    fit_unpruned_tree,
)

_TIMING_SCHEMA = "training_time_seconds double, evaluation_time_seconds double"

log = logging.getLogger(__name__)


def _load_labelled_records(
    spark: SparkSession, source: str, output: str, dataset: Dataset
) -> DataFrame:
    lines_df = read_source_lines(spark, source, dataset.layout)
    return load_records(
        lines_df,
        dataset.layout,
        output,
        dataset.model_fields,
        required=ColumnRoles(dataset.roles.target),
    )


def _impute_and_split(
    records_df: DataFrame, dataset: Dataset
) -> tuple[DataFrame, ColumnRoles]:
    imputed_df, roles, _ = fill_features(records_df, dataset.line_roles)
    return split_in_order(imputed_df, "line_id"), roles


def _fit_and_evaluate_unpruned(split_df: DataFrame, roles: ColumnRoles) -> dict:
    train_df, test_df = get_train_test(split_df)
    start_time = time.perf_counter()
    model = fit_unpruned_tree(train_df, roles)
    training_seconds = time.perf_counter() - start_time
    return {
        "n_train": train_df.count(),
        "training_time_seconds": training_seconds,
    } | timed_test(model, test_df)


def run_baseline(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: Dataset,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the unpruned tree on the first 80% of the records, and save its metrics as `<output>/metrics.json`.

    `holdout_accuracy` is that tree's on the other 20%. `cv_accuracy` cross-validates the same kind of tree
    within those 20%. The evaluation time covers both. The seed is only recorded: ties between splits are
    broken by rule, so nothing here is random.
    """
    records_df = _load_labelled_records(spark, source, output, dataset)
    missing_counts = dict(
        count_missing_values(records_df, dataset.roles.numeric)
        .select("feature", "n_missing")
        .collect()
    )
    split_df, roles = _impute_and_split(records_df, dataset)
    train_df, test_df = get_train_test(split_df)
    max_abs = (
        find_max_abs_values(train_df, dataset.roles.numeric, "line_id")
        .agg(F.max("max_abs"))
        .first()[0]
    )
    log.info(
        "filled %d cells; the largest training magnitude is %s",
        missing_counts[ALL_FEATURES],
        max_abs,
    )

    metrics = _fit_and_evaluate_unpruned(split_df, roles)
    start_time = time.perf_counter()
    cv_result = cross_validate_unpruned(test_df, roles, "line_id").first()
    metrics["evaluation_time_seconds"] += time.perf_counter() - start_time
    metrics |= {
        "holdout_accuracy": metrics.pop("accuracy"),
        "cv_accuracy": cv_result and cv_result.mean_accuracy,
        "n_classes": records_df.select(roles.target).distinct().count(),
        "n_missing": missing_counts.pop(ALL_FEATURES),
        "missing_by_feature": missing_counts,
        "largest_training_magnitude": max_abs,
        "seed": seed,
    }
    write_json(spark, f"{output}/metrics.json", metrics)
    counts_schema = "n_train bigint, n_test bigint, n_classes int, n_missing bigint"
    return create_small_df(
        spark,
        [metrics],
        f"{counts_schema}, holdout_accuracy double, cv_accuracy double, {_TIMING_SCHEMA}",
    )


def compare_with_baseline(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: Dataset,
    nodes: int | None = None,
    skip_untuned: bool = False,
    grid: ParamGrid = ParamGrid(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Time and test the tuned and the untuned tree on the same split, into `<output>/methods.json`."""
    split_df, roles = _impute_and_split(
        _load_labelled_records(spark, source, output, dataset), dataset
    )
    metrics_by_method = {"tuned": tune_and_test(split_df, roles, grid, seed)[1]}
    if not skip_untuned:
        metrics_by_method["untuned"] = _fit_and_evaluate_unpruned(split_df, roles)
    report = {
        name: {**metrics, "number_of_nodes": nodes}
        for name, metrics in metrics_by_method.items()
    }
    write_json(spark, f"{output}/methods.json", report)
    return create_small_df(
        spark,
        (
            {"method_name": name, **metrics}
            for name, metrics in metrics_by_method.items()
        ),
        f"method_name string, n_train bigint, n_test bigint, n_correct bigint, accuracy double, {_TIMING_SCHEMA}",
    )
