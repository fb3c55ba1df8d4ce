"""Data profiling before training. Each report covers all its columns in a single scan."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tabletree.functions.columns import (
    as_text,
    column,
    most_frequent,
    finite_sql,
    quoted,
    sum_where,
)
from tabletree.operators.cleaning import is_usable
from tabletree.operators.joins import lookup_join
from tabletree.operators.roles import ColumnRoles
from tabletree.sources.tables import checkpoint

ALL_FEATURES = "(all)"

log = logging.getLogger(__name__)


def preview(rows: DataFrame, order_by: Sequence[str] = (), n: int = 5) -> DataFrame:
    """Log the schema and return the first `n` rows."""
    log.info("columns: %s", ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes))
    return (rows.orderBy(*order_by) if order_by else rows).limit(n)


def _explode_feature_stats(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the per-column structs in `figures`, emitting each under both its feature name and "(all)"."""
    stats_df = summary_df.select(
        explode(map_from_arrays(lit(list(columns)), "figures"))
    )
    return stats_df.select(
        explode(array("key", lit(ALL_FEATURES))).alias("feature"), "value.*"
    )


def count_missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per `feature`, and for all together: its cells, and how many are null, NaN or infinite."""
    agg_exprs = [
        expr(
            f"struct(count(*) AS n_cells, count(*) - count({value}) AS n_null,"
            f" count_if(isnan({value})) AS n_nan, count_if(abs({value}) = double('inf')) AS n_infinite)"
        )
        for value in (f"double({quoted(name)})" for name in columns)
    ]
    stats_df = _explode_feature_stats(
        rows.agg(array(*agg_exprs).alias("figures")), columns
    )
    counts_df = stats_df.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in stats_df.columns[1:]]
    )
    n_missing = col("n_null") + col("n_nan") + col("n_infinite")
    return counts_df.withColumns({"n_missing": n_missing, "any_missing": n_missing > 0})


def find_max_abs_values(
    rows: DataFrame, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Return the largest finite absolute value (`max_abs`) and its lowest row ID, per `feature` and overall."""
    agg_exprs = [
        expr(
            f"min(struct(-abs({value}) AS negated, {quoted(id_col)} AS id)) FILTER (WHERE {value} IS NOT NULL)"
        )
        for value in map(finite_sql, columns)
    ]
    stats_df = _explode_feature_stats(
        rows.agg(array(*agg_exprs).alias("figures")), columns
    )
    max_entry = F.min(when(isnotnull("negated"), struct("negated", "id")))
    return stats_df.groupBy("feature").agg(
        F.abs(max_entry.negated).alias("max_abs"), max_entry.id.alias(id_col)
    )


def profile_classes(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return each class's row count, proportion, count of rows needing no cleaning, and majority class flag."""
    target = column(roles.target)
    class_counts_df = checkpoint(
        rows.filter(target.isNotNull())
        .groupBy(target)
        .agg(
            count("*").alias("n_rows"),
            count_if(is_usable(rows, roles)).alias("n_complete"),
        )
    )
    return class_counts_df.select(
        target,
        "n_rows",
        (col("n_rows") / class_counts_df.agg(F.sum("n_rows")).scalar()).alias(
            "class_share"
        ),
        "n_complete",
        (
            target
            == class_counts_df.agg(most_frequent(roles.target, "n_rows")).scalar()
        ).alias("is_majority"),
    )


def summarize_dataset(
    rows: DataFrame, roles: ColumnRoles, unknown_marker: str
) -> DataFrame:
    """Return the class distribution of `all` labelled rows and of those whose features are all `known`.

    `n_duplicate` counts duplicates beyond the first occurrence, and `n_conflicting` counts rows whose features
    also occur with another class. Rows are deduplicated first, so each window partition has one row per class.
    """
    features = [column(name) for name in roles.features]
    target = column(roles.target)
    distinct_df = (
        rows.filter(target.isNotNull())
        .groupBy(*features, target)
        .agg(count("*").alias("_copies"))
    )
    is_known = is_usable(rows, roles) & ~lit(unknown_marker).isin(
        *map(as_text, roles.categorical)
    )
    flagged_df = distinct_df.select(
        target,
        "_copies",
        (count("*").over(Window.partitionBy(*features)) > 1).alias("_conflicting"),
        when(is_known, lit(["all", "known"]))
        .otherwise(lit(["all"]))
        .alias("_populations"),
    )
    counts_df = (
        flagged_df.withColumn("population", explode("_populations"))
        .groupBy("population", target)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.sum(col("_copies") - 1).alias("n_duplicate"),
            sum_where(col("_conflicting"), "_copies").alias("n_conflicting"),
        )
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("population"))
    return counts_df.select(
        "population",
        target,
        "n_rows",
        share.alias("class_share"),
        "n_duplicate",
        "n_conflicting",
    )


def find_domain_violations(
    rows: DataFrame,
    roles: ColumnRoles,
    codebook_df: DataFrame,
    lower_bounds: Mapping[str, float],
    unknown_marker: str,
) -> DataFrame:
    """Return one row per invalid value, with the row's key, `column_name`, `problem` and `cell_text`.

    A value is `missing` if null, `unknown` if it equals `unknown_marker`, `unlisted` if it is a category absent
    from `codebook_df` (`column_name`, `code`), and `out_of_range` if it is at or below its column's lower bound.
    """
    cell_structs = [
        struct(
            lit(name).alias("column_name"),
            as_text(name).alias("cell_text"),
            lit(name not in roles.numeric).alias("is_coded"),
            (
                column(name) <= lower_bounds[name]
                if name in lower_bounds
                else lit(False)
            ).alias("is_low"),
        )
        for name in (*roles.features, roles.target)
    ]
    codes_df = codebook_df.select(
        "column_name", col("code").alias("cell_text"), lit(True).alias("is_listed")
    )
    violation_type = (
        when(isnull("cell_text"), "missing")
        .when(col("cell_text") == unknown_marker, "unknown")
        .when(col("is_coded") & isnull("is_listed"), "unlisted")
        .when(col("is_low"), "out_of_range")
    )
    joined_df = lookup_join(
        rows.select(*roles.key, inline(array(*cell_structs))),
        codes_df,
        ["column_name", "cell_text"],
    )
    violations_df = joined_df.select(
        *roles.key, "column_name", violation_type.alias("problem"), "cell_text"
    )
    return violations_df.filter(isnotnull("problem"))
