"""Helpers that read the queries' input tables and unpack the raw files archived in some of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit, split

from tabletree.datasets import CENSUS, FLOWS, Dataset
from tabletree.sources.named_files import write_whole_files
from tabletree.sources.storage import new_scratch_path
from tabletree.sources.tables import read_table, ensure_min_partitions, table_path
from tabletree.sources.text_files import write_lines
from tabletree.trees.model import TreeModel

_LINE_TABLES = {FLOWS.name: "flow_lines", CENSUS.name: "census_lines"}


def read_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Read the typed network flows."""
    return read_table(spark, tables, "net_flows")


def read_census(spark: SparkSession, tables: str) -> DataFrame:
    """Read the typed census records."""
    return read_table(spark, tables, "census_records")


def load_flow_tree(
    spark: SparkSession, tables: str, model_name: str = "flows_main"
) -> TreeModel:
    """Load a saved attack classifier by name."""
    return TreeModel.from_catalog(
        read_table(spark, tables, "tree_nodes"), model_name, FLOWS.roles
    )


def get_line_table_path(tables: str, dataset: Dataset) -> str:
    """Return the path of the table that holds a dataset's raw CSV lines."""
    return table_path(tables, _LINE_TABLES[dataset.name])


def unpack_csv_files(spark: SparkSession, tables: str, dataset: Dataset) -> str:
    """Unpack a dataset's lines, unchanged, into a directory of CSV files."""
    return unpack_lines(spark, tables, _LINE_TABLES[dataset.name])


def unpack_lines(spark: SparkSession, tables: str, table_name: str) -> str:
    """Unpack the lines in `table_name`, unchanged, into a directory of their original files."""
    output_path = new_scratch_path(spark, table_name)
    write_lines(read_table(spark, tables, table_name), output_path)
    return output_path


def unpack_trace_files(spark: SparkSession, tables: str) -> str:
    """Unpack the trace file contents, unchanged, into a directory of `<file_id>_<job_id>.json` files."""
    output_path = new_scratch_path(spark, "trace-files")
    file_name = concat(concat_ws("_", "file_id", "job_id"), lit(".json"))
    write_whole_files(
        ensure_min_partitions(
            read_table(spark, tables, "trace_files").withColumn("file_name", file_name)
        ),
        output_path,
    )
    return output_path


def with_trace_ids(df: DataFrame) -> DataFrame:
    """Replace a `file_name` from `unpack_trace_files` with the `file_id` and `job_id` parsed from it."""
    name_parts = split("file_name", "[_.]")
    file_id = name_parts[0].cast("long").alias("file_id")
    job_id = name_parts[1].try_cast("long").alias("job_id")
    return df.select(file_id, job_id, "*").drop("file_name")
