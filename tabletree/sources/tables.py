"""Parquet table I/O, plus materialization and checkpointing that truncate lineage and tolerate executor loss."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabletree.functions.columns import quoted
from tabletree.sources.storage import (
    publishing,
    scratch_checkpoint,
    new_scratch_path,
    scratch_scope,
)


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*map(quoted, rows.columns))
    )


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish `rows` as a Parquet table at `path`, replacing any existing table, and read it back."""
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path, partitionBy=list(partition_by))
    return _read_back(rows, path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a Parquet table and read it back. `path` must be new and have no other readers."""
    rows.write.parquet(path)
    return _read_back(rows, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a large intermediate result as Parquet in the shared scratch folder to avoid recomputing it."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate data used to produce it."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return write_table(compute(), path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared scratch folder, preserving partitioning and row order."""
    return scratch_checkpoint(rows)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as metrics. Missing fields are null and extra fields are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits to use all cores. Large scans and streams are unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() * 2 > parallelism:
        return rows
    return rows.repartition(parallelism)
