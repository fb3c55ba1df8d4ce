"""Read folders of text files as DataFrames with one row per line or per file.

A file's name is its path relative to the folder. A file may also be stored as ordered part files in a partition
`file_name=<escaped name>`, so that no single task has to write a very large file; its parts form one logical file.
"""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tabletree.operators.joins import lookup_join
from tabletree.operators.ordering import with_running_sums
from tabletree.sources.storage import (
    list_input_files,
    is_folder,
    publishing,
    get_qualified_uri,
)
from tabletree.sources.tables import materialize

_PARTITION_PATH_PATTERN = r"^file_name=([^/]*)/[^/]*$"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_INPUT_SPLIT_COLUMNS = ("file_name", "part", "split_start")


def _create_recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def relative_file_name(spark: SparkSession, root: str, uri_column: str) -> Column:
    """Convert `uri_column` to a file name relative to `root`. Raise `FileNotFoundError` if `root` does not exist."""
    depth = urlsplit(get_qualified_uri(spark, root)).path.rstrip("/").count("/")
    if not is_folder(spark, root):
        depth -= 1
    relative_path = _percent_decode(
        regexp_replace(uri_column, rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", "")
    )
    partition_value = regexp_extract(relative_path, _PARTITION_PATH_PATTERN, 1)
    file_name = (
        when(partition_value == "", relative_path)
        .when(partition_value == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(_percent_decode(partition_value))
    )
    return file_name.alias("file_name")


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return _create_recursive_reader(spark).format("binaryFile").load(path)


def get_listed_files(scan_df: DataFrame, path: str) -> DataFrame:
    """Return the `file_name` of every file listed by a scan of `path`, including empty files that the scan skips."""
    return (
        list_input_files(scan_df)
        .select(relative_file_name(scan_df.sparkSession, path, "uri"))
        .distinct()
    )


def get_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_name` and `n_bytes` for non-empty files from metadata, excluding marker and checksum files."""
    file_name = relative_file_name(spark, path, "_metadata.file_path")
    part_sizes_df = _read_binary_files(spark, path).select(file_name, "length")
    return part_sizes_df.groupBy("file_name").agg(F.sum("length").alias("n_bytes"))


def measure_files(spark: SparkSession, source: str) -> DataFrame:
    """Return one row with the `n_files`, `n_lines`, `n_bytes` and `largest_file_bytes` of a stored dataset."""
    size_stats_df = get_file_sizes(spark, source).agg(
        count("*").alias("n_files"),
        zeroifnull(F.sum("n_bytes")).alias("n_bytes"),
        zeroifnull(F.max("n_bytes")).alias("largest_file_bytes"),
    )
    n_lines = read_lines(spark, source).agg(count("*")).scalar()
    return size_stats_df.select(
        "n_files", n_lines.alias("n_lines"), "n_bytes", "largest_file_bytes"
    )


def read_lines(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Read every line under `path` as a row of `file_name` and `line`."""
    file_name = relative_file_name(spark, path, "_metadata.file_path")
    return (
        _create_recursive_reader(spark)
        .text(path, lineSep=line_end)
        .select(file_name, col("value").alias("line"))
    )


def read_ordered_lines(
    spark: SparkSession, path: str, line_end: str = "\n"
) -> DataFrame:
    """Read lines like `read_lines`, adding a `line_id` that sorts by file name, then position in the file.

    `line_id` is a struct of the line's position in this scan. Once the raw or parsed lines are materialized,
    `with_line_numbers` converts it to a number that is independent of Spark's input splits.
    """
    scan_df = _create_recursive_reader(spark).text(path, lineSep=line_end)
    lines_df = scan_df.select(
        relative_file_name(spark, path, "_metadata.file_path"),
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("scan_id"),
        col("value").alias("line"),
    )
    return lines_df.select(
        struct(*_INPUT_SPLIT_COLUMNS, "scan_id").alias("line_id"), "file_name", "line"
    )


def with_line_numbers(materialized_df: DataFrame) -> DataFrame:
    """Convert a struct `line_id` to a zero-based line number. Numeric IDs are unchanged.

    The input must be materialized and contain every line from `read_ordered_lines`.
    """
    if not isinstance(materialized_df.schema["line_id"].dataType, StructType):
        return materialized_df
    keyed_df = materialized_df.withColumn(
        "_split", col("line_id").dropFields("scan_id")
    )
    split_stats_df = keyed_df.groupBy("_split").agg(
        F.min("line_id.scan_id").alias("first"), count("*").alias("n")
    )
    cumulative_df = with_running_sums(
        materialize(split_stats_df).withColumn("all", lit(0)),
        ["n"],
        ["all"],
        ["_split"],
    )
    offsets_df = cumulative_df.selectExpr("_split", "n_before - first AS _shift")
    numbered_df = lookup_join(keyed_df, offsets_df, ["_split"]).withColumn(
        "line_id", expr("line_id.scan_id + _shift")
    )
    return numbered_df.drop("_split", "_shift")


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write the `line` column as text part files, partitioned by `file_name` and ordered by `line_id`."""
    sort_columns = ["file_name", "line_id"]
    sorted_df = lines_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    with publishing(lines_df.sparkSession, folder) as staging_path:
        sorted_df.select("file_name", "line").write.partitionBy("file_name").text(
            staging_path, "none", "\n"
        )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `file_name` and UTF-8 `body` of every file under `path`. Empty files have a null body.

    Spark skips empty files when scanning. An anti join on file names finds them without shuffling file contents.
    """
    file_name = relative_file_name(spark, path, "_metadata.file_path")
    contents_df = _read_binary_files(spark, path).select(
        file_name, col("content").cast("string").alias("body")
    )
    empty_files_df = get_listed_files(contents_df, path).join(
        contents_df.select("file_name"), "file_name", "left_anti"
    )
    return contents_df.unionByName(empty_files_df, allowMissingColumns=True)
