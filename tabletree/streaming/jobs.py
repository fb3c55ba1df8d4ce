"""Streaming jobs that watch source folders for new files.

With a trigger `interval`, such as "1 minute", a job runs until stopped. Otherwise it processes all available
data and terminates. When restarted with the same output, it resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabletree.datasets import BENIGN_CLASS, Dataset
from tabletree.sources.traces import SAVE_SCHEMA
from tabletree.sources.versions import UpsertTable, VersionStore
from tabletree.streaming import lines, monitoring, traces
from tabletree.streaming.batches import start_upserts
from tabletree.streaming.refresh import RefreshingScorer
from tabletree.streaming.sources import (
    read_line_stream,
    read_table_stream,
    read_trace_stream,
)
from tabletree.trees.model import TreeModel
from tabletree.trees.settings import ParamGrid


def _read_dataset_stream(
    spark: SparkSession, source: str, dataset: Dataset
) -> DataFrame:
    return read_table_stream(spark, source, dataset.table_schema)


def ingest_arrivals(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: Dataset,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest incoming CSV files into a typed table, quarantining malformed lines."""
    return lines.start_ingest(
        read_line_stream(spark, source, dataset.layout), output, dataset, interval
    )


def score_arrivals(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: Dataset,
    model: TreeModel,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse, clean and score records from incoming CSV files."""
    return lines.start_line_scoring(
        read_line_stream(spark, source, dataset.layout),
        output,
        dataset,
        model,
        interval,
    )


def track_accuracy(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: Dataset,
    model: TreeModel,
    time_column: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track a model's hourly accuracy on incoming Parquet rows to detect when it needs retraining."""
    hourly_accuracy_df = monitoring.compute_hourly_accuracy(
        _read_dataset_stream(spark, source, dataset), model, time_column
    )
    return start_upserts(
        hourly_accuracy_df, UpsertTable(spark, output, ["hour_start"]), interval
    )


def track_senders(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: Dataset,
    model: TreeModel,
    sender_column: str,
    time_column: str,
    harmless: str = BENIGN_CLASS,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the number of predicted attacks per sender in incoming Parquet rows."""
    flag_counts_df = monitoring.count_flags_by_source(
        _read_dataset_stream(spark, source, dataset),
        model,
        sender_column,
        time_column,
        harmless,
    )
    return start_upserts(
        flag_counts_df, UpsertTable(spark, output, [sender_column]), interval
    )


def track_gaps(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: Dataset,
    time_column: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each numeric feature's daily missing-value count and maximum absolute value in incoming Parquet rows."""
    missing_counts_df = monitoring.count_daily_missing_values(
        _read_dataset_stream(spark, source, dataset), dataset.roles.numeric, time_column
    )
    return start_upserts(
        missing_counts_df, UpsertTable(spark, output, ["date", "feature"]), interval
    )


def track_categories(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: Dataset,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the complete category dictionaries after each batch of incoming Parquet rows."""
    return monitoring.start_dictionary_updates(
        _read_dataset_stream(spark, source, dataset),
        VersionStore(spark, output),
        dataset.roles,
        interval,
    )


def merge_trace_files(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest record per job and step from the trace snapshots saved in `<source>/<job id>`."""
    return traces.start_trace_merge(read_trace_stream(spark, source), output, interval)


def track_runs(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track the progress of each running sweep from incoming Parquet files of step metrics."""
    return traces.start_run_progress(
        read_table_stream(spark, source, SAVE_SCHEMA), output, interval
    )


def score_and_retune(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: Dataset,
    model: TreeModel,
    grid: ParamGrid = ParamGrid(),
    interval: str = "1 minute",
) -> StreamingQuery:
    """Continuously score incoming Parquet rows, starting with `model`, while a second query retunes the tree."""
    scorer = RefreshingScorer(spark, output, dataset.roles)
    if 0 not in scorer.models:
        scorer.publish(model)
    scorer.start_tuning(grid=grid, interval=interval)
    return scorer.start_scoring(_read_dataset_stream(spark, source, dataset), interval)
