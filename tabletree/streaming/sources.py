"""Streaming sources: input directories monitored for new files, and stored tables replayed for a backfill.

Files must appear atomically, so write them elsewhere or with a `_` name prefix, and then move them into place.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tabletree.sources.csv_lines import CsvLayout
from tabletree.sources.storage import list_input_files, new_scratch_path
from tabletree.sources.text_files import relative_file_name

FILES_PER_BATCH = 1_000
# By default Spark skips files over a week older than the latest one, and a moved file keeps its old timestamp.
_MAX_FILE_AGE = "3650000d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    )


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from the Parquet files arriving under `input_dir`."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(schema).parquet(input_dir)
    )


def read_line_stream(
    spark: SparkSession,
    input_dir: str,
    layout: CsvLayout,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream raw lines from the CSV files arriving under `input_dir`, as `file_name` and `line`."""
    if layout.matched_by_name:
        raise ValueError(
            "a stream needs files that all have the same columns in the same order"
        )
    lines_df = _create_stream_reader(spark, files_per_batch).text(
        input_dir, lineSep=layout.line_end
    )
    return lines_df.select(
        relative_file_name(spark, input_dir, "_metadata.file_path"),
        col("value").alias("line"),
    )


def read_trace_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files arriving under `input_dir` as `file_id`, `job_id`, `file_name`, `saved_at` and `body`.

    Each job writes to a subdirectory named after its ID; other files have a null `job_id`. `file_id` is a hash of the
    file name, used as a tie-breaker between files with the same timestamp.
    """
    files_df = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(input_dir)
    )
    return files_df.select(
        "*", relative_file_name(spark, input_dir, "_metadata.file_path")
    ).select(
        xxhash64("file_name").alias("file_id"),
        substring_index("file_name", "/", 1).try_cast("bigint").alias("job_id"),
        "file_name",
        col("modificationTime").alias("saved_at"),
        col("content").cast("string").alias("body"),
    )


def replay_table(
    spark: SparkSession, path: str, schema: StructType | str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored Parquet table as a stream of approximately `n_batches` micro-batches.

    Files are read in place. A table with too few files is first repartitioned into a scratch copy.
    """
    df = spark.read.schema(schema).parquet(path)
    n_files = list_input_files(df).count()
    if n_files < n_batches:
        files_per_batch = max(
            spark.sparkContext.defaultParallelism // 2, df.rdd.getNumPartitions(), 1
        )
        n_files = n_batches * files_per_batch
        path = new_scratch_path(spark, "replay")
        df.repartition(n_files).write.parquet(path)
    options = {
        "maxFilesPerTrigger": math.ceil(n_files / n_batches),
        "maxFileAge": _MAX_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)
