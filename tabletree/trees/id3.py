"""Multiway ID3 trees (Quinlan, 1986) on categorical features, implemented with grouped aggregations.

Duplicate rows are pre-aggregated into weighted rows once. Each level then sums the weights per node, feature,
value and class, so both the features and the target can have high cardinality.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    get,
    lit,
    posexplode,
    when,
)

from tabletree.functions.columns import as_text, column, most_frequent
from tabletree.functions.impurity import GAIN_TOLERANCE, MIN_GAIN, grouped_entropy
from tabletree.operators.grouping import union_all
from tabletree.operators.joins import lookup_join, estimate_table_bytes
from tabletree.operators.roles import ColumnRoles
from tabletree.sources.tables import checkpoint

_BRANCH_KEY = ["node", "slot", "value"]


def fit_id3_tree(
    rows: DataFrame, roles: ColumnRoles, max_depth: int = 5, min_rows: int = 100
) -> DataFrame:
    """Fit a tree on the rows with no nulls in the target or categorical features, and return its nodes.

    A node shallower than `max_depth` with at least `min_rows` rows gets one child per value of the feature with the
    highest information gain. Each node is identified by `node_depth` and `first_id`, its minimum row ID,
    and has `parent_id`, `branch_value`, `feature`, `n_rows` and `prediction`.
    """
    if max_depth < 1:
        raise ValueError(f"the depth must be at least 1, not {max_depth}")
    id_col = roles.checked(rows).row_id
    value_cols = [f"value_{slot}" for slot in range(len(roles.categorical))]
    training_rows = rows.select(
        column(id_col), as_text(roles.target), *map(as_text, roles.categorical)
    )
    weighted_rows = checkpoint(
        training_rows.toDF("id", "class", *value_cols)
        .dropna()
        .groupBy("class", *value_cols)
        .agg(count("*").alias("n_rows"), F.min("id").alias("first_id"))
        .select("class", array(*value_cols).alias("values"), "n_rows", "first_id")
    )
    root = checkpoint(_summarise_groups(weighted_rows, []).filter("n_rows > 0"))
    weighted_rows = weighted_rows.withColumn("node", root.select("first_id").scalar())

    levels = []
    for depth in range(1, max_depth + 1):
        branches = checkpoint(_find_best_branches(weighted_rows, min_rows))
        levels.append(branches.withColumn("node_depth", lit(depth)))
        n_bytes = estimate_table_bytes(branches)
        if not n_bytes or depth == max_depth:
            break
        weighted_rows = checkpoint(
            _route_to_children(
                weighted_rows, branches.filter(col("n_rows") >= min_rows), n_bytes
            )
        )

    children = union_all(levels)
    nodes = children.unionByName(
        root.withColumn("node_depth", lit(0)), allowMissingColumns=True
    )
    split_features = children.select(
        (col("node_depth") - 1).alias("node_depth"),
        col("node").alias("first_id"),
        get(lit(list(roles.categorical)), "slot").alias("feature"),
    )
    return nodes.join(
        split_features.distinct(), ["node_depth", "first_id"], "left"
    ).select(
        "node_depth",
        "first_id",
        col("node").alias("parent_id"),
        col("value").alias("branch_value"),
        "feature",
        "n_rows",
        "prediction",
    )


def _summarise_groups(weighted_rows: DataFrame, by: list[str]) -> DataFrame:
    """Compute `n_rows`, `first_id`, `prediction` (majority class) and `bits` (row count times entropy) per group."""
    agg_exprs = [F.sum("n_rows").alias("n_rows"), F.min("first_id").alias("first_id")]
    class_counts = weighted_rows.groupBy(*by, "class").agg(*agg_exprs)
    return class_counts.groupBy(*by).agg(
        *agg_exprs,
        most_frequent("class", "n_rows").alias("prediction"),
        grouped_entropy("n_rows").alias("bits"),
    )


def _find_best_branches(weighted_rows: DataFrame, min_rows: int) -> DataFrame:
    """Select the best feature for each splittable node and return a summary of each resulting child."""
    # Slot -1 is a constant dummy feature, so it gives the node's statistics before splitting.
    exploded = weighted_rows.select(
        "*", posexplode(array_prepend("values", "")).alias("place", "value")
    )
    branches = checkpoint(
        _summarise_groups(exploded.withColumn("slot", col("place") - 1), _BRANCH_KEY)
    )
    entropies = branches.groupBy("node", "slot").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("bits") / F.sum("n_rows")).alias("entropy"),
    )
    node_window = Window.partitionBy("node")
    parent_entropy = F.max(when(col("slot") < 0, col("entropy"))).over(node_window)
    best_slots = (
        entropies.withColumns(
            {"undivided": parent_entropy, "least": F.min("entropy").over(node_window)}
        )
        .filter(
            (col("n_rows") >= min_rows) & (col("undivided") - col("least") > MIN_GAIN)
        )
        .filter(col("entropy") <= col("least") + GAIN_TOLERANCE)
        .groupBy("node")
        .agg(F.min("slot").alias("slot"))
    )
    return branches.join(best_slots, ["node", "slot"], "left_semi")


def _route_to_children(
    weighted_rows: DataFrame, branches: DataFrame, n_bytes: int
) -> DataFrame:
    """Assign rows to the child nodes in `branches`. Unmatched rows have reached a leaf and are dropped."""
    rows_with_slot = lookup_join(
        weighted_rows,
        branches.select("node", "slot").distinct(),
        ["node"],
        "inner",
        n_bytes,
    )
    children = branches.select(*_BRANCH_KEY, col("first_id").alias("child"))
    routed_rows = lookup_join(
        rows_with_slot.withColumn("value", get("values", "slot")),
        children,
        _BRANCH_KEY,
        "inner",
        n_bytes,
    )
    return routed_rows.select(
        "class", "values", "n_rows", "first_id", col("child").alias("node")
    )
