"""Conversion of nodes with binned splits to the saved model format, without collecting them into Python."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    get,
    sort_array,
    struct,
    transform,
)

from tabletree.functions.constants import constant_array
from tabletree.trees.binning import Binning
from tabletree.trees.model import derive_prediction_columns


def decode_nodes(
    nodes: DataFrame, binning: Binning, category_bins: DataFrame | None
) -> DataFrame:
    """Decode nodes in `levels.TRAINED_NODE_SCHEMA` back to the original feature and class values, per `tree`.

    `category_bins` holds the `bin` that each `tree` assigned to each `category` of each high-cardinality `feature`.
    """
    features = binning.roles.features
    slot = col("slot")
    left_bins = col("left_bins")
    last_left_bin = get(left_bins, 0)

    def get_feature_values(values_by_feature: dict, element_type: str) -> Column:
        return get(
            constant_array(
                map(values_by_feature.get, features), f"array<{element_type}>"
            ),
            slot,
        )

    def to_class_count(n_rows: Column, class_idx: Column) -> Column:
        class_name = get(constant_array(binning.classes), class_idx)
        return struct(class_name.alias("class"), n_rows.cast("long").alias("n_rows"))

    def is_left_category(_: Column, category_idx: Column) -> Column:
        return array_contains(left_bins, category_idx + 1)

    decoded = nodes.select(
        "tree",
        "node_no",
        get(constant_array(features), slot).alias("feature"),
        get(get_feature_values(binning.edges, "double"), last_left_bin - 1).alias(
            "threshold"
        ),
        F.filter(
            get_feature_values(binning.categories, "string"), is_left_category
        ).alias("left_values"),
        F.filter(
            transform("counts", to_class_count), lambda entry: entry.n_rows > 0
        ).alias("class_counts"),
        last_left_bin.alias("last_left_bin"),
    )
    if category_bins is not None:
        left_categories = decoded.join(category_bins, ["tree", "feature"]).filter(
            "bin <= last_left_bin"
        )
        left_values_by_node = left_categories.groupBy("tree", "node_no").agg(
            sort_array(collect_list("category")).alias("listed")
        )
        decoded = decoded.join(left_values_by_node, ["tree", "node_no"], "left")
        decoded = decoded.withColumn("left_values", coalesce("listed", "left_values"))
    return decoded.select(
        "tree",
        "node_no",
        "feature",
        "threshold",
        "left_values",
        *derive_prediction_columns(),
    )
