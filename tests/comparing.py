"""Helpers for comparing Spark results with expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `tables_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, optionally selecting only `columns`."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_nulls_first_key,
    )


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that `df` has the query's columns and rows, ignoring row order and floating-point rounding."""
    expected = run_sql(sql, tables_dir)
    assert df.columns == expected.column_names
    assert expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(df), to_sorted_tuples(expected), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _nulls_first_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 3, [*map(_nulls_first_key, value)]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0,) if value is None else (1, value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
