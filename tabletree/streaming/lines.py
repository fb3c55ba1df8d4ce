"""Streaming ingestion and scoring of raw CSV lines (`file_name`, `line` and optionally `line_id`).

Each job appends to a single table, partitioned by `outcome` into results and quarantined lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabletree.datasets import Dataset
from tabletree.operators.cleaning import impute_missing
from tabletree.plans.ingest import LOADED, QUARANTINED, classify_lines
from tabletree.sources.storage import save_or_validate_arguments, read_json
from tabletree.sources.versions import VersionStore
from tabletree.streaming.batches import start_batch_writer
from tabletree.trees.model import TreeModel
from tabletree.trees.scoring import traverse_tree


def _start_append_stream(
    lines_df: DataFrame, table_path: str, interval: str | None
) -> StreamingQuery:
    version_store = VersionStore(lines_df.sparkSession, f"{table_path}/batches")
    save_or_validate_arguments(
        lines_df.sparkSession,
        table_path,
        {"schema": lines_df.schema.toNullable().jsonValue()},
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with version_store.adding(batch_id) as staging_path:
            batch_df.write.parquet(staging_path, partitionBy="outcome")

    return start_batch_writer(lines_df, version_store, append_batch, interval)


def start_ingest(
    lines_df: DataFrame, table_path: str, dataset: Dataset, interval: str | None = None
) -> StreamingQuery:
    """Append typed records to the table at `table_path`, quarantining malformed lines."""
    return _start_append_stream(
        classify_lines(lines_df, dataset.layout, dataset.model_fields),
        table_path,
        interval,
    )


def start_line_scoring(
    lines_df: DataFrame,
    table_path: str,
    dataset: Dataset,
    model: TreeModel,
    interval: str | None = None,
) -> StreamingQuery:
    """Impute missing values with the model's medians, and append predictions to the table at `table_path`.

    Malformed lines are always quarantined, even if the model has no root node and so produces no predictions.
    """
    parsed_df = classify_lines(lines_df, dataset.layout, dataset.model_fields)
    imputed_df = impute_missing(parsed_df, model.roles.numeric, model.medians)
    scored_df = traverse_tree(imputed_df, model.nodes, model.roles, keep_all=True).drop(
        *model.roles.features
    )
    return _start_append_stream(
        scored_df.filter(isnotnull("node_no") | (col("outcome") != LOADED)),
        table_path,
        interval,
    )


def _read_lines(spark: SparkSession, table_path: str, outcome: str) -> DataFrame:
    schema = StructType.fromJson(
        read_json(spark, f"{table_path}/arguments.json")["schema"]
    )
    return (
        spark.read.schema(schema)
        .parquet(f"{table_path}/batches")
        .filter(col("outcome") == outcome)
    )


def read_results(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the records or predictions that a job has appended so far."""
    return _read_lines(spark, table_path, LOADED).drop(
        "line", "reason", "outcome", "version"
    )


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the lines that a job has quarantined so far, with the rejection reason."""
    quarantined_df = _read_lines(spark, table_path, QUARANTINED)
    return quarantined_df.select(
        *[
            name
            for name in ("line_id", "file_name", "line", "reason")
            if name in quarantined_df.columns
        ]
    )
