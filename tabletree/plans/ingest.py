"""Ingestion of raw CSV lines into typed tables.

Every line is loaded, skipped (headers and blank lines) or quarantined with a reason. A single pass writes all
three to one table partitioned by `outcome`.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, octet_length, posexplode, when

from tabletree.datasets import Dataset
from tabletree.functions.columns import column, quoted, add_columns_in_batches
from tabletree.operators.cleaning import unusable_reason
from tabletree.operators.joins import lookup_join
from tabletree.operators.roles import RESERVED_NAMES, ColumnRoles
from tabletree.sources import csv_lines
from tabletree.sources.csv_lines import RECORD, CsvLayout
from tabletree.sources.storage import read_json, write_json
from tabletree.sources.tables import checkpoint, save_table, ensure_min_partitions
from tabletree.sources.text_files import (
    get_file_sizes,
    get_listed_files,
    read_lines,
    read_ordered_lines,
    with_line_numbers,
)
from tabletree.sources.versions import VersionStore

LOADED = "loaded"
SKIPPED = "skipped"
QUARANTINED = "quarantined"
# Marks manifest rows, which record the files included in a load rather than input lines.
_LISTED = "listed"
# A column is numeric if at least this percentage of its values are numbers.
NUMERIC_PERCENT = 95


def _is_line_table(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def read_source_lines(spark: SparkSession, source: str, layout: CsvLayout) -> DataFrame:
    """Read `line_id`, `file_name` and `line` from a CSV directory or a `.parquet` table of lines.

    `line_id` is the sort key. For a CSV directory, it becomes numeric only after `load_records` writes the lines.
    """
    if _is_line_table(source):
        return spark.read.parquet(source)
    return read_ordered_lines(spark, source, layout.line_end)


def source_bytes(spark: SparkSession, source: str) -> int:
    """Return the size in bytes of a CSV directory, or the equivalent raw text size of a table of lines."""
    if _is_line_table(source):
        return (
            spark.read.parquet(source).agg(F.sum(octet_length("line") + 1)).first()[0]
            or 0
        )
    return get_file_sizes(spark, source).agg(F.sum("n_bytes")).first()[0] or 0


def classify_lines(
    lines_df: DataFrame,
    layout: CsvLayout,
    fields: Sequence[str],
    required: ColumnRoles | None = None,
) -> DataFrame:
    """Add each line's `outcome`, quarantine `reason` and parsed `fields`.

    A well-formed record is also quarantined if it lacks a usable value for one of the `required` roles. The raw
    text of loaded lines is set to null unless `fields` includes `line`.
    """
    parsed_df = csv_lines.parse_lines(ensure_min_partitions(lines_df), layout)
    is_record = col("status") == RECORD
    reason = col("reason")
    if required is not None:
        reason = when(is_record, unusable_reason(parsed_df, required)).otherwise(reason)
    parsed_df = add_columns_in_batches(parsed_df, reason.alias("_reason"))
    outcome = (
        when(isnotnull("_reason"), QUARANTINED)
        .when(is_record, LOADED)
        .otherwise(SKIPPED)
    )
    if "line" not in fields:
        parsed_df = parsed_df.withColumn("line", when(outcome != LOADED, col("line")))
    output_cols = dict.fromkeys([*lines_df.columns, *fields])
    return parsed_df.select(
        *map(column, output_cols),
        col("_reason").alias("reason"),
        outcome.alias("outcome"),
    )


def load_records(
    lines_df: DataFrame,
    layout: CsvLayout,
    output: str,
    fields: Sequence[str],
    required: ColumnRoles | None = None,
) -> DataFrame:
    """Write the `classify_lines` result to `<output>/lines` and return the loaded records' `line_id` and `fields`."""
    saved_df = save_table(
        classify_lines(lines_df, layout, fields, required),
        f"{output}/lines",
        ["outcome"],
    )
    return (
        with_line_numbers(saved_df)
        .filter(col("outcome") == LOADED)
        .select("line_id", *map(column, fields))
    )


def _model_schema(dataset: Dataset) -> str:
    return ", ".join(
        f"{quoted(name)} {dataset.layout.types[name]}" for name in dataset.model_fields
    )


def read_loaded_records(
    lines_df: DataFrame, dataset: Dataset, output: str
) -> DataFrame:
    """Read the `line_id`, features and target that `load_records` previously wrote to `output` for `lines_df`."""
    schema = f"line_id {dict(lines_df.dtypes)['line_id']}, {_model_schema(dataset)}, outcome string"
    saved_df = lines_df.sparkSession.read.schema(schema).parquet(f"{output}/lines")
    return with_line_numbers(saved_df).filter(col("outcome") == LOADED).drop("outcome")


def ingest_files(
    spark: SparkSession, source: str, table: str, dataset: Dataset
) -> DataFrame:
    """Load a CSV directory into a typed table of features and target, and return the table's rows.

    Each load is committed atomically. Reloading a file with the same name replaces its rows.
    """
    raw_df = read_ordered_lines(spark, source, dataset.layout.line_end)
    lines_df = classify_lines(raw_df, dataset.layout, dataset.model_fields).drop(
        "line_id"
    )
    manifest_df = get_listed_files(raw_df, source).withColumn("outcome", lit(_LISTED))
    with VersionStore(spark, table).adding() as staging_path:
        lines_df.unionByName(manifest_df, allowMissingColumns=True).write.parquet(
            staging_path, partitionBy="outcome"
        )
    return read_ingested(spark, table, dataset)


def read_ingested(
    spark: SparkSession, table: str, dataset: Dataset, outcome: str = LOADED
) -> DataFrame:
    """Read the records from each file's latest load, or its skipped or quarantined lines with their reasons."""
    loads_df = spark.read.schema(
        f"file_name string, line string, reason string, {_model_schema(dataset)}, version bigint, outcome string"
    ).parquet(table)
    current_df = loads_df.filter(col("outcome") == outcome)
    if len(VersionStore(spark, table).numbers()) > 1:
        loads_by_file = loads_df.filter(col("outcome") == _LISTED).groupBy("file_name")
        current_df = lookup_join(
            current_df,
            loads_by_file.agg(F.max("version").alias("version")),
            ["file_name", "version"],
            "inner",
        )
    return current_df.select(
        "file_name",
        *map(column, dataset.model_fields if outcome == LOADED else ["line", "reason"]),
    )


def validate_files(
    spark: SparkSession, source: str, output: str, dataset: Dataset
) -> DataFrame:
    """Count each CSV file's lines by status, and write rejected lines unchanged with their rejection reasons."""
    lines_df = classify_lines(
        read_source_lines(spark, source, dataset.layout), dataset.layout, ["status"]
    )
    return csv_lines.count_statuses(
        save_table(lines_df, f"{output}/lines", ["outcome"])
    )


def infer_schema(
    spark: SparkSession, source: str, output: str, dataset: Dataset
) -> DataFrame:
    """Infer each CSV column's type from all its values, and save the result as `<output>/layout.json`."""
    layout = dataset.layout
    lines_df = read_source_lines(spark, source, layout)
    field_types_df = checkpoint(
        csv_lines.infer_field_types(ensure_min_partitions(lines_df), layout)
    )
    inferred_types = dict(field_types_df.select("field_no", "inferred_type").collect())
    header = csv_lines.find_first_header(lines_df, layout) or layout.header
    types = {name: inferred_types.get(pos, "string") for pos, name in enumerate(header)}
    write_json(
        spark,
        f"{output}/layout.json",
        {**asdict(layout), "types": types, "header": header},
    )
    return field_types_df


def load_layout(spark: SparkSession, output: str) -> CsvLayout:
    """Read the layout that `infer_schema` or `ingest_unknown_files` saved in `output`, for reuse in later loads."""
    return CsvLayout.from_dict(read_json(spark, f"{output}/layout.json"))


def infer_layout(
    spark: SparkSession, source: str, separator: str = ","
) -> tuple[CsvLayout, dict[str, Row]]:
    """Infer the layout of dirty, possibly quoted CSV files, and return it with each column's value counts by type.

    Each file must start with a header. A column is numeric if at least `NUMERIC_PERCENT` percent of its values
    are numbers, so a few malformed values get their records quarantined instead of making the column a string.
    Names that are reserved or collide case-insensitively with an earlier column get the suffix `_field`.
    """
    first_row = None if _is_line_table(source) else read_lines(spark, source).first()
    layout = CsvLayout(
        {},
        (),
        separator,
        "\r\n" if first_row and first_row.line.endswith("\r") else "\n",
        quoted=True,
    )
    lines_df = ensure_min_partitions(read_source_lines(spark, source, layout))
    headers_df = checkpoint(
        csv_lines.extract_file_headers(lines_df, separator).select("header").distinct()
    )
    positions_df = (
        headers_df.select(posexplode("header").alias("place", "name"))
        .groupBy("name")
        .agg(F.min("place"))
    )
    header = tuple(
        name for _, name in sorted((pos, name) for name, pos in positions_df.collect())
    )
    if not header:
        raise ValueError(f"no file in {source} starts with a header")

    names = _column_names(header)
    layout = replace(
        layout,
        types=dict.fromkeys(names, "string"),
        header=header,
        matched_by_name=headers_df.count() > 1,
    )
    column_stats = {
        names[stats.field_no]: stats
        for stats in csv_lines.infer_field_types(lines_df, layout).collect()
    }
    types = {name: _infer_dominant_type(stats) for name, stats in column_stats.items()}
    return replace(layout, types={**layout.types, **types}), column_stats


def _column_names(header: Sequence[str]) -> list[str]:
    names, used_names = [], set(RESERVED_NAMES)
    for name in header:
        while name.lower() in used_names:
            name += "_field"
        names.append(name)
        used_names.add(name.lower())
    return names


def _infer_dominant_type(stats: Row) -> str:
    n_numeric = stats.n_int + stats.n_bigint + stats.n_double
    if not n_numeric or 100 * n_numeric < NUMERIC_PERCENT * (n_numeric + stats.n_text):
        return "string"
    return "double" if stats.n_double else "bigint"


def ingest_unknown_files(
    spark: SparkSession, source: str, output: str, separator: str = ","
) -> DataFrame:
    """Load CSV files without a declared schema, and return `line_id`, `file_name` and one column per CSV column.

    The layout from `infer_layout` is saved as `<output>/layout.json`. In `<output>/lines`, repeated headers and
    blank lines are marked as skipped, and malformed lines are quarantined unchanged with a reason.
    """
    layout, _ = infer_layout(spark, source, separator)
    write_json(spark, f"{output}/layout.json", asdict(layout))
    return load_records(
        read_source_lines(spark, source, layout),
        layout,
        output,
        ["file_name", *layout.types],
    )


def describe_csv(
    spark: SparkSession,
    source: str,
    output: str,
    target: str,
    drop: Sequence[str] = (),
    categorical: Sequence[str] = (),
    separator: str = ",",
) -> Dataset:
    """Build a `Dataset` that any job can run on from CSV files with headers, using `infer_layout`.

    String columns and those in `categorical` become categorical features, and the rest numeric. Dropped or mostly
    empty columns are excluded unless listed in `categorical`. The result is saved as `<output>/dataset.json`.
    """
    layout, column_stats = infer_layout(spark, source, separator)
    column_map = dict(zip(layout.header, layout.types))
    if missing_cols := [
        name for name in (target, *categorical) if name not in column_map
    ]:
        raise ValueError(f"the files have no columns named {missing_cols}")

    def is_mostly_populated(stats: Row | None) -> bool:
        return (
            bool(stats)
            and stats.n_empty
            < stats.n_int + stats.n_bigint + stats.n_double + stats.n_text
        )

    feature_cols = [
        name
        for raw_name, name in column_map.items()
        if raw_name not in (target, *drop)
        and is_mostly_populated(column_stats.get(name))
    ]
    categorical_cols = tuple(
        dict.fromkeys(
            [
                *map(column_map.get, categorical),
                *(n for n in feature_cols if layout.types[n] == "string"),
            ]
        )
    )
    roles = ColumnRoles(
        column_map[target],
        tuple(name for name in feature_cols if name not in categorical_cols),
        categorical_cols,
    )
    dataset = Dataset(posixpath.basename(source.rstrip("/")), layout, roles)
    write_json(spark, f"{output}/dataset.json", asdict(dataset))
    return dataset
