"""Command-line interface: `python -m tabletree <job> --option value ...`.

Each job is a library function. Its parameters become the CLI options and its docstring becomes the help text.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabletree.commands import CommandLine
from tabletree.datasets import DATASETS, Dataset
from tabletree.operators import profiling, run_reports
from tabletree.operators.ordering import with_row_ids
from tabletree.operators.roles import ColumnRoles, describe_roles
from tabletree.plans import (
    baseline,
    experiments,
    ingest,
    preparation,
    retraining,
    scoring,
    subsets,
    traces,
    training,
)
from tabletree.sources.csv_files import export_csv
from tabletree.sources.storage import read_json
from tabletree.sources.text_files import measure_files
from tabletree.streaming import jobs as streams
from tabletree.trees import evaluation
from tabletree.trees.exact import rank_features
from tabletree.trees.id3 import fit_id3_tree
from tabletree.trees.model import TreeModel
from tabletree.trees.settings import ParamGrid, TreeParams

JOBS: dict[str, Callable[..., Any]] = {
    # CSV files
    "describe-csv": ingest.describe_csv,
    "infer-schema": ingest.infer_schema,
    "validate": ingest.validate_files,
    "measure": measure_files,
    "ingest": ingest.ingest_files,
    "ingest-unknown": ingest.ingest_unknown_files,
    "shuffle": subsets.shuffle_and_halve,
    "export": export_csv,
    # Data validation and preparation
    "preview": profiling.preview,
    "add-row-ids": with_row_ids,
    "roles": describe_roles,
    "profile": preparation.profile_table,
    "check-domain": preparation.check_domain,
    "impute": preparation.impute,
    "impute-from-training": preparation.impute_from_training,
    "fit-dictionary": preparation.save_dictionary,
    "merge-dictionary": preparation.merge_dictionary,
    "encode-labels": preparation.encode_labels,
    "prepare": preparation.prepare_features,
    "encode-files": preparation.encode_new_files,
    "sample": subsets.write_sample,
    "split-randomly": subsets.write_random_split,
    "split-in-order": subsets.write_ordered_split,
    "assign-folds": subsets.assign_random_folds,
    "replicate": subsets.grow_table,
    # Training
    "train": training.train_tree,
    "train-exact": training.train_exact_tree,
    "train-unpruned": training.train_unpruned_tree,
    "train-id3": fit_id3_tree,
    "train-and-predict": training.train_and_predict_rest,
    "search": training.search_settings,
    "tune": training.tune_and_predict,
    "rank-features": rank_features,
    "learning-curve": retraining.learning_curve,
    "retrain-daily": retraining.retrain_daily,
    # Scoring
    "score": scoring.score_table,
    "score-files": scoring.score_new_files,
    "confusion": evaluation.confusion_matrix,
    "accuracy-by-depth": evaluation.accuracy_by_depth,
    "importance": evaluation.feature_importance,
    "refresh-probabilities": scoring.refresh_probabilities,
    # Benchmarks
    "trial": experiments.trial_run,
    "train-full": experiments.train_on_everything,
    "sweep-cores": experiments.sweep_per_core,
    "sweep-nodes": experiments.sweep_per_node,
    "compare-nodes": experiments.compare_node_counts,
    "find-capacity": experiments.find_largest_size,
    "baseline": baseline.run_baseline,
    "compare-methods": baseline.compare_with_baseline,
    # Traces and reports
    "load-traces": traces.load_trace_files,
    "export-traces": traces.export_traces,
    "append-history": traces.append_to_history,
    "upsert-steps": traces.upsert_steps,
    "plan-restarts": traces.plan_restarts,
    "report-scaling": traces.report_scaling,
    "report-methods": traces.report_methods,
    "report-speedup": run_reports.node_speedups,
    "report-exponents": run_reports.scaling_exponents,
    "report-accuracy": run_reports.accuracy_by_size,
    "audit-runs": run_reports.audit_runs,
    # Streaming
    "stream-ingest": streams.ingest_arrivals,
    "stream-score": streams.score_arrivals,
    "stream-accuracy": streams.track_accuracy,
    "stream-senders": streams.track_senders,
    "stream-gaps": streams.track_gaps,
    "stream-categories": streams.track_categories,
    "stream-traces": streams.merge_trace_files,
    "stream-runs": streams.track_runs,
    "stream-retune": streams.score_and_retune,
}

_HELP = {
    "source": "the input folder or table",
    "output": "the folder to write to",
    "store": "the folder that keeps every version",
    "rows": "a Parquet table",
    "saves": "the Parquet table of the metrics that runs saved",
    "runs": "the Parquet table of submitted runs",
    "code_book": "a Parquet table of column_name and code",
    "catalog": "a Parquet table with the nodes of many models",
    "model": "the folder of a saved model",
    "dataset": f"{', '.join(DATASETS)} or a dataset.json written by describe-csv",
    "roles": f"{', '.join(DATASETS)} or a JSON file with target, numeric, categorical and key",
    "table": "the folder of the stored table",
    "target": "the column to predict",
    "drop": "columns that must not reach a model",
    "time_column": "the timestamp that says when a row happened",
    "cores": "the number of cores that the sample is sized for",
    "seed": "fixes every random draw",
    "step_seconds": "how long tuning may take at one size",
    "strict": "fail on a missing or unseen value",
    "order_by": "the unique column that orders the rows",
    "scales": "how many copies of the base sample each step trains on",
    "full_dataset": "take all records as the base instead of a sample",
    "run_id": "the run's folder name; give it again to continue a stopped run",
    "nodes": "the number of nodes in the cluster that the job is submitted to",
    "interval": 'the time between batches, such as "1 minute"',
}


def _load_dataset(spark: SparkSession, name: str) -> Dataset:
    return (
        DATASETS[name]
        if name in DATASETS
        else Dataset.from_dict(read_json(spark, name))
    )


def _load_roles(spark: SparkSession, name: str) -> ColumnRoles:
    return (
        DATASETS[name].roles
        if name in DATASETS
        else ColumnRoles.from_dict(read_json(spark, name))
    )


COMMANDS = CommandLine(
    program="tabletree",
    description="Decision-tree jobs for large tables on Apache Spark.",
    jobs=JOBS,
    helps=_HELP,
    loaders={
        DataFrame: lambda spark, path: spark.read.parquet(path),
        TreeModel: TreeModel.load,
        Dataset: _load_dataset,
        ColumnRoles: _load_roles,
    },
    settings=(ParamGrid, TreeParams),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job. Cluster configuration comes from `spark-submit`."""
    if isinstance(result := COMMANDS.run(argv), TreeModel):
        result.nodes.orderBy("node_no").show(truncate=60)
