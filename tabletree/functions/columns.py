"""Column expression helpers.

Expressions applied to every feature of a wide table are built as SQL strings, which take a single JVM call
instead of one call per operator.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    inline,
    length,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
COLUMNS_PER_PROJECTION = 9


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so hyphens, dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def get_float_columns(df: DataFrame) -> set[str]:
    """Return the names of float and double columns, which can contain NaN or infinity."""
    return {name for name, dtype in df.dtypes if dtype in ("float", "double")}


def is_finite_sql(name: str) -> str:
    """Return a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs(double({quoted(name)})) < double('inf')"


def finite_sql(name: str) -> str:
    """Return the `finite` expression as a SQL string."""
    return f"CASE WHEN {is_finite_sql(name)} THEN double({quoted(name)}) END"


def finite(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return expr(finite_sql(name))


def finite_sql_by_column(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Map each column name to its `finite_sql` expression, or to a plain cast for non-floating-point columns."""
    float_cols = get_float_columns(df)
    return {
        name: finite_sql(name) if name in float_cols else f"double({quoted(name)})"
        for name in names
    }


def finite_array(df: DataFrame, names: Sequence[str]) -> Column:
    """Combine columns into an array of doubles, replacing NaN and infinite values with null."""
    return expr(
        f"CAST(array({', '.join(finite_sql_by_column(df, names).values())}) AS array<double>)"
    )


def as_text(name: str) -> Column:
    """Cast a column to string, the common type for comparing categories and class labels."""
    return expr(f"string({quoted(name)})")


def projection_barrier(*columns: Column) -> Column:
    """Wrap the named `columns` in a single-row generator for `select`, so they are evaluated only once.

    Catalyst inlines projected expressions into downstream filters regardless of cost, but it cannot inline
    a generator. A generator also starts a new method in the generated code.
    """
    return inline(array(struct(*columns)))


def add_columns_in_batches(df: DataFrame, *columns: Column) -> DataFrame:
    """Add the named `columns` in small batches, each wrapped in a `projection_barrier`.

    The JVM does not JIT-compile methods larger than 8,000 bytes, and a single projection over all the
    columns of a wide table exceeds that limit.
    """
    for batch in batched(columns, COLUMNS_PER_PROJECTION):
        df = df.select("*", projection_barrier(*batch))
    return df


def floor_log2(value: Column) -> Column:
    """Compute floor(log2(value)) for a positive integer, without rounding error."""
    return length(F.bin(value)) - 1


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(column(name)) / SECONDS_PER_DAY).cast("int")
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by ascending UTF-8 byte order."""
    return min_by(column(value_col), struct(-column(count_col), column(value_col)))


def sum_where(condition: Column, count_col: str) -> Column:
    """Sum `count_col` over the rows matching `condition`, returning 0 if none match."""
    return coalesce(F.sum(when(condition, column(count_col))), lit(0))
