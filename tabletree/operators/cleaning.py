"""Validation, filtering and imputation of null, NaN and infinite values in model input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, expr, get

from tabletree.functions.columns import (
    column,
    finite_sql_by_column,
    get_float_columns,
    is_finite_sql,
    quoted,
)
from tabletree.functions.constants import constant_array
from tabletree.operators.quantiles import exact_medians
from tabletree.operators.roles import ColumnRoles, get_numeric_columns

UNUSABLE_ROW_MESSAGE = "a training row has a null, NaN or infinite value; drop such rows or fill their gaps first"


def _build_validity_predicates(rows: DataFrame, roles: ColumnRoles) -> dict[str, str]:
    """Build a SQL validity predicate for the target and each feature. These can be pushed down to Parquet scans."""
    predicates = {
        name: f"{quoted(name)} IS NOT NULL" for name in (roles.target, *roles.features)
    }
    for name in get_float_columns(rows).intersection(roles.numeric):
        predicates[name] += f" AND {is_finite_sql(name)}"
    return predicates


def is_usable(rows: DataFrame, roles: ColumnRoles) -> Column:
    """Return whether a row's target and features are all non-null and its numeric features are finite."""
    return expr(" AND ".join(_build_validity_predicates(rows, roles).values()))


def unusable_reason(rows: DataFrame, roles: ColumnRoles) -> Column:
    """Return the reason a row is invalid for training, naming its first invalid column, or null for a valid row."""
    predicates = _build_validity_predicates(rows, roles)
    when_clauses = " ".join(
        f"WHEN NOT ({predicate}) THEN {i}"
        for i, predicate in enumerate(predicates.values())
    )
    return get(
        constant_array(f"no usable {name}" for name in predicates),
        expr(f"CASE {when_clauses} END"),
    )


def usable_rows(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the rows that are valid for training without imputation."""
    return rows.filter(is_usable(rows, roles.checked(rows)))


def fail_on_unusable(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Add a lazy assertion that fails any job that reads an invalid row."""
    return rows.filter(
        assert_true(is_usable(rows, roles.checked(rows)), UNUSABLE_ROW_MESSAGE).isNull()
    )


def filter_labelled_rows(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the rows with a non-null target."""
    return rows.filter(column(roles.target).isNotNull())


def select_numeric_features(
    rows: DataFrame, key_cols: Sequence[str], drop: Sequence[str] = ()
) -> DataFrame:
    """Select the key columns, plus all other numeric columns not in `drop` as doubles that are finite or null."""
    exprs = finite_sql_by_column(rows, get_numeric_columns(rows, [*key_cols, *drop]))
    return rows.selectExpr(
        *map(quoted, key_cols),
        *[f"{sql} AS {quoted(name)}" for name, sql in exprs.items()],
    )


def fit_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column that has at least one finite value."""
    return {
        row.feature: row.median_value
        for row in exact_medians(rows, columns).collect()
        if row.n_values
    }


def impute_missing(
    rows: DataFrame, columns: Sequence[str], medians: Mapping[str, float]
) -> DataFrame:
    """Cast `columns` to double and impute null or non-finite values with the median, or null if there is none.

    Adds `n_filled`, the number of values imputed with a median in each row.
    """
    exprs = finite_sql_by_column(rows, columns)
    imputable_cols = [name for name in columns if name in medians]
    n_filled = " + ".join(
        ["0", *(f"int({exprs[name]} IS NULL)" for name in imputable_cols)]
    )
    exprs |= {
        name: f"coalesce({exprs[name]}, double('{medians[name]!r}'))"
        for name in imputable_cols
    }
    return rows.withColumns(
        {name: expr(sql) for name, sql in {**exprs, "n_filled": n_filled}.items()}
    )
