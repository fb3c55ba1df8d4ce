"""Streaming jobs run as backfills: each replays a stored table in micro-batches and returns the final result."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabletree.datasets import CENSUS, FLOWS, BENIGN_CLASS
from tabletree.operators.cleaning import fit_medians
from tabletree.queries.inputs import load_flow_tree, read_flows, get_line_table_path
from tabletree.sources.csv_lines import LINE_SCHEMA
from tabletree.sources.storage import new_scratch_path
from tabletree.sources.tables import table_path
from tabletree.sources.traces import SAVE_SCHEMA, TRACE_FILE_SCHEMA
from tabletree.sources.versions import UpsertTable, VersionStore
from tabletree.streaming import lines, monitoring, traces
from tabletree.streaming.batches import start_upserts
from tabletree.streaming.refresh import RefreshingScorer
from tabletree.streaming.sources import replay_table


def _read_flow_stream(spark: SparkSession, tables: str) -> DataFrame:
    return replay_table(spark, table_path(tables, "net_flows"), FLOWS.table_schema)


def _run_streaming_aggregate(agg_df: DataFrame, *key_columns: str) -> DataFrame:
    table = UpsertTable(
        agg_df.sparkSession,
        new_scratch_path(agg_df.sparkSession, "monitor"),
        key_columns,
    )
    start_upserts(agg_df, table).awaitTermination()
    return table.read()


def stream_census_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest a stream of CSV lines and return the typed census records."""
    stream_df = replay_table(spark, get_line_table_path(tables, CENSUS), LINE_SCHEMA)
    output_path = new_scratch_path(spark, "census")
    lines.start_ingest(stream_df, output_path, CENSUS).awaitTermination()
    return lines.read_results(spark, output_path)


def stream_flow_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Score a stream of raw flow lines, imputing missing values with the stored flows' medians."""
    medians = fit_medians(read_flows(spark, tables), FLOWS.roles.numeric)
    model = replace(load_flow_tree(spark, tables), medians=medians).save(
        new_scratch_path(spark, "model")
    )
    stream_df = replay_table(spark, get_line_table_path(tables, FLOWS), LINE_SCHEMA)
    output_path = new_scratch_path(spark, "predictions")
    lines.start_line_scoring(stream_df, output_path, FLOWS, model).awaitTermination()
    return lines.read_results(spark, output_path).select(
        "line_id", "n_filled", "node_no", "predicted", "attack"
    )


def stream_hourly_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the saved tree's hourly accuracy on a stream of labelled flows."""
    hourly_df = monitoring.compute_hourly_accuracy(
        _read_flow_stream(spark, tables), load_flow_tree(spark, tables), "flow_start"
    )
    return _run_streaming_aggregate(hourly_df, "hour_start")


def stream_source_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the saved tree's predicted attacks by source address."""
    stream_df = _read_flow_stream(spark, tables)
    model = load_flow_tree(spark, tables)
    flag_counts_df = monitoring.count_flags_by_source(
        stream_df, model, "ipv4_src_addr", "flow_start", BENIGN_CLASS
    )
    return _run_streaming_aggregate(flag_counts_df, "ipv4_src_addr").withColumnRenamed(
        "n_rows", "n_flows"
    )


def stream_missing_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily missing value count and maximum absolute value of each flow feature."""
    missing_counts_df = monitoring.count_daily_missing_values(
        _read_flow_stream(spark, tables), FLOWS.roles.numeric, "flow_start"
    )
    return _run_streaming_aggregate(
        missing_counts_df, "date", "feature"
    ).withColumnRenamed("date", "flow_date")


def stream_category_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Update the category dictionaries from a stream of census records and return the latest published version."""
    records_df = replay_table(
        spark, table_path(tables, "census_records"), CENSUS.table_schema
    )
    version_store = VersionStore(spark, new_scratch_path(spark, "dictionaries"))
    monitoring.start_dictionary_updates(
        records_df, version_store, CENSUS.roles
    ).awaitTermination()
    return spark.read.parquet(version_store.folders()[-1]).withColumnRenamed(
        "first_id", "first_record_id"
    )


def stream_trace_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge a stream of overlapping trace snapshots and return the latest record per job and step."""
    output_path = new_scratch_path(spark, "jobs")
    trace_files_df = replay_table(
        spark, table_path(tables, "trace_files"), TRACE_FILE_SCHEMA
    )
    traces.start_trace_merge(trace_files_df, output_path).awaitTermination()
    return traces.get_job_steps_table(spark, output_path).read()


def stream_run_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sweep's progress and growth in training time from a stream of step metrics."""
    output_path = new_scratch_path(spark, "progress")
    step_metrics_df = replay_table(spark, table_path(tables, "run_steps"), SAVE_SCHEMA)
    traces.start_run_progress(step_metrics_df, output_path).awaitTermination()
    return traces.get_progress_table(spark, output_path).read()


def stream_model_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Score the flows in six batches and return each prediction with the model version that produced it.

    Version 0 is the saved tree; each later version is tuned on earlier batches while subsequent ones are scored.
    """
    scorer = RefreshingScorer(spark, new_scratch_path(spark, "refresh"), FLOWS.roles)
    scorer.publish(load_flow_tree(spark, tables))
    predictions_df = scorer.backfill(
        read_flows(spark, tables), order_by="flow_id", waves=6
    )
    return predictions_df.select(
        "flow_id", "model_version", "predicted", "confidence", "attack"
    )
