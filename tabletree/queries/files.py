"""Queries that ingest, validate, measure, shuffle and export CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from tabletree.concurrency import parallel_map
from tabletree.datasets import CENSUS, FLOWS, Dataset
from tabletree.functions.columns import column
from tabletree.operators.grouping import union_all
from tabletree.plans import ingest
from tabletree.plans.subsets import shuffle_and_halve
from tabletree.queries.inputs import read_census, unpack_csv_files, get_line_table_path
from tabletree.sources.csv_files import export_csv
from tabletree.sources.csv_lines import parse_field
from tabletree.sources.storage import new_scratch_path
from tabletree.sources.tables import table_path
from tabletree.sources.text_files import measure_files


def _union_dataset_reports(
    spark: SparkSession, build_report: Callable[[Dataset], DataFrame]
) -> DataFrame:
    """Build the flow and census reports in parallel and union them, tagging each row with its `dataset`."""

    def build_tagged_report(dataset: Dataset) -> DataFrame:
        return build_report(dataset).select(lit(dataset.name).alias("dataset"), "*")

    return union_all(
        parallel_map(spark, build_tagged_report, (FLOWS, CENSUS), at_once=2)
    )


def flow_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the flow files into a typed table, dropping columns that must not be used as model input."""
    return ingest.ingest_files(
        spark,
        unpack_csv_files(spark, tables, FLOWS),
        new_scratch_path(spark, "flows"),
        FLOWS,
    )


def census_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the census files, delimited by a comma and a space, into a typed table."""
    return ingest.ingest_files(
        spark,
        unpack_csv_files(spark, tables, CENSUS),
        new_scratch_path(spark, "census"),
        CENSUS,
    )


def capture_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest quoted, dirty CSV files of unknown schema, returning one array per type, ordered by column name."""
    output_path = new_scratch_path(spark, "capture")
    records_df = ingest.ingest_unknown_files(
        spark, table_path(tables, "capture_lines"), output_path
    )
    layout = ingest.load_layout(spark, output_path)
    column_names = [name for _, name in sorted(zip(layout.header, layout.types))]
    array_cols = [
        array(
            *(column(name) for name in column_names if layout.types[name] == data_type)
        )
        .cast(f"array<{data_type}>")
        .alias(alias)
        for alias, data_type in (
            ("integers", "bigint"),
            ("doubles", "double"),
            ("texts", "string"),
        )
    ]
    return records_df.select("line_id", "file_name", *array_cols)


def csv_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each CSV column's type and count the values that force type widening."""

    def infer_dataset_schema(dataset: Dataset) -> DataFrame:
        return ingest.infer_schema(
            spark,
            get_line_table_path(tables, dataset),
            new_scratch_path(spark, "schema"),
            dataset,
        )

    return _union_dataset_reports(spark, infer_dataset_schema)


def csv_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count each CSV file's lines by validation status, as a check before a long training run."""

    def validate_dataset(dataset: Dataset) -> DataFrame:
        return ingest.validate_files(
            spark,
            get_line_table_path(tables, dataset),
            new_scratch_path(spark, "validation"),
            dataset,
        )

    return _union_dataset_reports(spark, validate_dataset)


def dataset_size(spark: SparkSession, tables: str) -> DataFrame:
    """Count each dataset's files, lines and stored bytes, which determine an experiment's sampling fraction."""
    return _union_dataset_reports(
        spark,
        lambda dataset: measure_files(spark, unpack_csv_files(spark, tables, dataset)),
    )


def census_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the census records to sorted CSV files and read them back."""
    return export_csv(
        read_census(spark, tables),
        new_scratch_path(spark, "export"),
        order_by=CENSUS.roles.key,
    )


def flow_shuffle_halve_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return each flow record's position in the shuffled files, and whether it is in the first half."""
    shuffled_df = shuffle_and_halve(
        spark,
        get_line_table_path(tables, FLOWS),
        new_scratch_path(spark, "shuffle"),
        FLOWS,
    )
    parsed_cols = [
        parse_field(FLOWS.layout, name)
        for name in ("ipv4_src_addr", "in_bytes", "attack")
    ]
    return shuffled_df.select("line_id", "row_pos", "in_half", *parsed_cols)
