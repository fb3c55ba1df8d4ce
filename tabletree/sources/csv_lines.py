"""Strict parsing of raw CSV lines.

Spark's CSV reader treats each file's first line as its header and accepts values such as " 7" or "1d" as
numbers. Raw captures contain missing headers, repeated headers and malformed lines, so this module classifies
each line independently to avoid dropping or partially parsing any of them.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    split_part,
    struct,
    substring,
    transform,
    trim,
    when,
)

from tabletree.functions.columns import quoted, add_columns_in_batches
from tabletree.functions.constants import constant_array
from tabletree.operators.joins import lookup_join
from tabletree.sources.tables import materialize

LINE_SCHEMA = "line_id bigint, file_name string, line string"
RECORD = "record"
HEADER = "header"
BLANK = "blank"
WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"

# Patterns for valid numeric literals.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DOUBLE_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|-inf|NaN"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class CsvLayout:
    """A CSV schema and dialect. `types` maps each column name to `string`, `int`, `bigint` or `double`.

    If `quoted`, fields may be enclosed in double quotes, with embedded quotes doubled. If `matched_by_name`, columns
    may vary between files: each file declares its columns in its first line, and missing columns are null.
    """

    types: Mapping[str, str]
    header: tuple[str, ...]
    separator: str = ","
    line_end: str = "\n"
    quoted: bool = False
    matched_by_name: bool = False

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Self:
        """Create a layout from its JSON representation."""
        return cls(**{**config, "header": tuple(config["header"])})

    @property
    def header_line(self) -> str:
        """The header formatted as a CSV line."""
        names = (
            ('"' + name.replace('"', '""') + '"' for name in self.header)
            if self.quoted
            else self.header
        )
        return self.separator.join(names)


def _cast_field_sql(field_sql: str, data_type: str) -> str:
    """Build SQL that casts `field_sql` to `data_type`, returning null if it is empty, invalid or overflows."""
    if data_type == "string":
        return f"CASE WHEN {field_sql} != '' THEN {field_sql} END"
    pattern = DOUBLE_PATTERN if data_type == "double" else INTEGER_PATTERN
    return rf"CASE WHEN {field_sql} RLIKE r'\A(?:{pattern})\z' THEN try_cast({field_sql} AS {data_type}) END"


def _split_fields(line: Column, separator: str, is_quoted: bool) -> Column:
    """Split a line into field values. Return null if `is_quoted` and the line contains a stray quote."""
    sep_pattern = re.escape(separator)
    if not is_quoted:
        return split(line, sep_pattern)
    terminated = concat(line, lit(separator))
    field_pattern = f'({_QUOTED_FIELD}|(?:(?!{sep_pattern})[^"])*+){sep_pattern}'

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substring(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    values = transform(regexp_extract_all(terminated, lit(field_pattern)), unquote)
    return when(~line.contains('"'), split(line, sep_pattern)).when(
        terminated.rlike(rf"\A(?:{field_pattern})++\z"), values
    )


def extract_file_headers(lines_df: DataFrame, separator: str) -> DataFrame:
    """Return `file_name` and `header` for files whose first line is well-formed, with no empty or duplicate names."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        _split_fields(min_by("line", "line_id"), separator, True).alias("header")
    )
    return first_lines_df.filter(
        "NOT array_contains(header, '') AND header = array_distinct(header)"
    )


def _with_fields(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add `_fields` in the layout's column order, an `_is_header` flag, and any structural error as `_flaw`."""
    split_df = add_columns_in_batches(
        lines_df,
        _split_fields(col("line"), layout.separator, layout.quoted).alias("_fields"),
    )
    fields = col("_fields")
    field_count = size("_fields")
    header = constant_array(layout.header)
    if layout.matched_by_name:
        indices = transform(
            header, lambda name: array_position("header", name).cast("int") - 1
        )
        file_metadata = struct("header", indices.alias("places")).alias("_file")
        files_df = extract_file_headers(lines_df, layout.separator).select(
            "file_name", file_metadata
        )
        split_df = lookup_join(split_df, materialize(files_df), ["file_name"])
        fields = transform("_file.places", lambda index: get("_fields", index))
        header = col("_file.header")
    structure_error = (
        when(header.isNull(), "its file has no header")
        .when(isnull("_fields"), "a stray quote")
        .when(
            field_count != size(header),
            concat(field_count, lit(" fields instead of "), size(header)),
        )
    )
    is_header = (
        col("_fields") == header
        if layout.quoted
        else get("_fields", 0) == get(header, 0)
    )
    annotated_df = add_columns_in_batches(
        split_df,
        fields.alias("_ordered"),
        is_header.alias("_is_header"),
        structure_error.alias("_flaw"),
    )
    return annotated_df.drop("_fields", "_file").withColumnRenamed(
        "_ordered", "_fields"
    )


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the `line` column into typed fields, adding a `status` and, for malformed lines, a `reason`.

    The status is the first match among blank, header, wrong_width, bad_value and record. The typed
    fields are meaningful for records only. When columns are matched by name, `lines_df` requires a `line_id`, and
    each record's `line` is rewritten in the layout's column order.
    """
    field_exprs = {
        name: f"get(_fields, {index})" for index, name in enumerate(layout.types)
    }
    typed_columns = [
        expr(f"{_cast_field_sql(field_exprs[name], data_type)} AS {quoted(name)}")
        for name, data_type in layout.types.items()
    ]
    invalid_field_cases = " ".join(
        f"WHEN {quoted(name)} IS NULL AND {field_sql} != '' THEN {index}"
        for index, (name, field_sql) in enumerate(field_exprs.items())
    )
    typed_df = add_columns_in_batches(_with_fields(lines_df, layout), *typed_columns)
    validated_df = add_columns_in_batches(
        typed_df, expr(f"CASE {invalid_field_cases} END AS _bad_place")
    )

    status = (
        when((trim("line") == "") & isnotnull("_flaw"), BLANK)
        .when(col("_is_header"), HEADER)
        .when(isnotnull("_flaw"), WRONG_WIDTH)
        .when(isnotnull("_bad_place"), BAD_VALUE)
        .otherwise(RECORD)
    )
    value_error = get(
        constant_array(f"invalid {name}" for name in field_exprs), "_bad_place"
    )
    reason = when(col("status") == WRONG_WIDTH, col("_flaw")).when(
        col("status") == BAD_VALUE, value_error
    )
    parsed_df = add_columns_in_batches(validated_df, status.alias("status")).withColumn(
        "reason", reason
    )
    if layout.matched_by_name:
        quoted_fields = expr(
            """transform(_fields, text -> concat('"', replace(text, '"', '""'), '"'))"""
        )
        normalized_line = when(
            col("status") == RECORD, array_join(quoted_fields, layout.separator, "")
        )
        parsed_df = parsed_df.withColumn("line", coalesce(normalized_line, "line"))
    return parsed_df.drop("_fields", "_is_header", "_flaw", "_bad_place")


def parse_records(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the lines and return only valid records, with their typed fields."""
    return (
        parse_lines(lines_df, layout)
        .filter(col("status") == RECORD)
        .drop("status", "reason")
    )


def parse_field(layout: CsvLayout, name: str) -> Column:
    """Extract one typed field from a `line` that is known to be a valid, unquoted record."""
    raw_value = split_part(
        "line", lit(layout.separator), lit(list(layout.types).index(name) + 1)
    )
    return nullif(raw_value, lit("")).cast(layout.types[name]).alias(name)


def count_statuses(parsed_df: DataFrame) -> DataFrame:
    """Count lines by status for each `file_name`, and flag whether the file starts with a header."""
    count_columns = {
        BLANK: "n_blank",
        HEADER: "n_header",
        WRONG_WIDTH: "n_wrong_width",
        BAD_VALUE: "n_bad_value",
        RECORD: "n_records",
    }
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *[
            count_if(col("status") == status).alias(name)
            for status, name in count_columns.items()
        ],
        min_by(col("status") == HEADER, "line_id").alias("starts_with_header"),
    )


def infer_field_types(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Count values by type for each `field_no`, and infer the narrowest type that fits all of them.

    Only the layout's field count, separator and header are used. Lines with a different field count are excluded.
    """
    well_formed_df = _with_fields(lines_df, layout).filter(
        "_flaw IS NULL AND NOT _is_header"
    )
    count_columns = {
        "int": "n_int",
        "bigint": "n_bigint",
        "double": "n_double",
        "string": "n_text",
    }
    narrowest_type_cases = " ".join(
        f"WHEN {_cast_field_sql('text', data_type)} IS NOT NULL THEN '{data_type}'"
        for data_type in count_columns
    )
    value_types_df = well_formed_df.select(
        posexplode("_fields").alias("field_no", "text")
    ).select("field_no", expr(f"CASE {narrowest_type_cases} END").alias("kind"))
    counts_df = value_types_df.groupBy("field_no").agg(
        count_if(isnull("kind")).alias("n_empty"),
        *[
            count_if(col("kind") == data_type).alias(name)
            for data_type, name in count_columns.items()
        ],
    )
    types_widest_first = [
        when(col(name) > 0, data_type)
        for data_type, name in reversed(count_columns.items())
    ]
    return counts_df.withColumn(
        "inferred_type", coalesce(*types_widest_first, lit("string"))
    )


def find_first_header(lines_df: DataFrame, layout: CsvLayout) -> list[str] | None:
    """Return the column names from the first header with the layout's field count, or None if there is none."""
    candidates_df = _with_fields(
        lines_df.filter(col("line").startswith(layout.header[0])), layout
    )
    headers_df = candidates_df.filter("_flaw IS NULL AND _is_header")
    return headers_df.agg(min_by("_fields", "line_id")).first()[0]
