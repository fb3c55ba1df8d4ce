"""Feature vector assembly: categorical feature indexes followed by numeric features."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from tabletree.functions.columns import column, finite, finite_sql, quoted
from tabletree.operators.dictionaries import indexed_column_name, with_category_indexes
from tabletree.operators.roles import ColumnRoles

OK, MISSING, UNSEEN = "ok", "missing", "unseen"


def _any_null(exprs: Sequence[str]) -> Column:
    return expr(" OR ".join(["false", *(f"{sql} IS NULL" for sql in exprs)]))


def with_features(
    df: DataFrame, roles: ColumnRoles, dictionary: DataFrame
) -> DataFrame:
    """Add the unscaled `features` array and the encoding `outcome` for each row.

    The outcome is `missing` if any feature is null or non-finite, otherwise `unseen` if any category is not
    in the dictionary, otherwise `ok`. `features` is null unless the outcome is `ok`.
    """
    index_cols = [indexed_column_name(name) for name in roles.categorical]
    outcome = (
        when(
            _any_null(
                [*map(quoted, roles.categorical), *map(finite_sql, roles.numeric)]
            ),
            MISSING,
        )
        .when(_any_null([quoted(name) for name in index_cols]), UNSEEN)
        .otherwise(OK)
    )
    features = when(
        col("outcome") == OK,
        array(*map(column, index_cols), *map(finite, roles.numeric)),
    )
    indexed_df = with_category_indexes(df, dictionary, roles.categorical)
    return indexed_df.withColumn("outcome", outcome).withColumn("features", features)


def as_ml_vector(
    features: Column, feature_names: Sequence[str], n_categories: Mapping[str, int]
) -> Column:
    """Convert a feature array to the MLlib vector `features`, marking the features in `n_categories` as nominal."""
    attributes = {"nominal": [], "numeric": []}
    for index, name in enumerate(feature_names):
        if name in n_categories:
            attributes["nominal"].append(
                {"idx": index, "name": name, "num_vals": n_categories[name]}
            )
        else:
            attributes["numeric"].append({"idx": index, "name": name})
    non_empty_attributes = {
        attr_type: entries for attr_type, entries in attributes.items() if entries
    }
    metadata = {
        "ml_attr": {"attrs": non_empty_attributes, "num_attrs": len(feature_names)}
    }
    return array_to_vector(features).alias("features", metadata=metadata)


def as_ml_label(index: Column, n_classes: int) -> Column:
    """Convert a class index to the MLlib `label` column, with metadata that saves MLlib a pass to count classes."""
    return index.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )
