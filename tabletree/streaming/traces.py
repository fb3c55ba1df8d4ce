"""Streaming upserts of metrics from running experiments, with support for out-of-order arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabletree.operators.run_reports import run_progress
from tabletree.plans.traces import current_steps
from tabletree.sources.tables import checkpoint
from tabletree.sources.traces import METRICS, parse_traces
from tabletree.sources.versions import UpsertTable, VersionStore
from tabletree.streaming.batches import start_batch_writer


def get_job_steps_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table maintained by `start_trace_merge`, with the latest record for each job and step."""
    return UpsertTable(
        spark,
        f"{output_dir}/steps",
        key=["job_id", "step"],
        newest=["saved_at", "file_id"],
    )


def start_trace_merge(
    files_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert overlapping trace snapshots from a stream of `file_id`, `job_id`, `file_name`, `saved_at` and `body`.

    Files with a null `job_id` are skipped, and unreadable files are recorded in `<output_dir>/unreadable`.
    """
    spark = files_df.sparkSession
    steps_table = get_job_steps_table(spark, output_dir)
    unreadable_store = VersionStore(spark, f"{output_dir}/unreadable")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(batch_df)
        if batch_id not in unreadable_store:
            with unreadable_store.adding(batch_id) as staging_path:
                parsed_df.filter("NOT readable").select(
                    "file_id", "job_id", "file_name"
                ).write.parquet(staging_path)
        updates_df = parsed_df.filter("step IS NOT NULL").select(
            *steps_table.key, "file_id", "saved_at", *METRICS
        )
        steps_table.upsert(updates_df, batch_id)

    return start_batch_writer(
        parse_traces(files_df.filter("job_id IS NOT NULL")),
        steps_table.versions,
        upsert_batch,
        interval,
    )


def get_progress_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table maintained by `start_run_progress`, with one row per run."""
    return UpsertTable(spark, f"{output_dir}/runs", key=["run_id"])


def start_run_progress(
    updates_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates each run's progress.

    A rerun step retracts its earlier metrics, which a running aggregate cannot handle. Steps are therefore upserted
    into `<output_dir>/steps`, and the runs affected by each micro-batch are re-aggregated from that table.
    """
    spark = updates_df.sparkSession
    steps_table = current_steps(spark, f"{output_dir}/steps")
    progress_table = get_progress_table(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in steps_table.versions:
            steps_table.upsert(batch_df, batch_id)
        progress_table.upsert(
            run_progress(steps_table.read(only=batch_df.select("run_id").distinct())),
            batch_id,
        )

    return start_batch_writer(
        updates_df, progress_table.versions, upsert_batch, interval
    )
