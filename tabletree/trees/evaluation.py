"""Evaluation metrics and feature importance for trees on labelled data.

Scored rows are first aggregated into counts per node and class. Downstream steps work on a table whose
size depends on the number of nodes and classes, not on the number of input rows.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from tabletree.functions.columns import as_text, most_frequent, quoted, sum_where
from tabletree.functions.constants import constant_array
from tabletree.functions.impurity import grouped_entropy
from tabletree.operators.cleaning import filter_labelled_rows
from tabletree.operators.grouping import union_all
from tabletree.operators.roles import ColumnRoles
from tabletree.sources.tables import checkpoint, create_small_df
from tabletree.trees.model import (
    TreeModel,
    collect_class_counts,
    derive_prediction_columns,
    with_class_distribution,
)
from tabletree.trees.scoring import ancestor_at_depth, node_depth, traverse_tree

MODELS_PER_PASS = 64
GAIN_TOLERANCE_BITS = 1e-6
_IMPORTANCE_SCHEMA = (
    "feature string, n_splits bigint, total_gain double, importance double"
)


def accuracy(scored: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_scored`, `n_correct` and `accuracy` for the `predicted` column, overall or per group."""
    counts = scored.groupBy(*by).agg(
        count("*").alias("n_scored"),
        count_if(col("predicted") == as_text(target)).alias("n_correct"),
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_scored"))


def count_by_terminal_node(
    scored: DataFrame, target: str, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Return `n_rows` per terminal node (`node_no`, where traversal ended) and `actual` class."""
    n_rows = count("*") if weight is None else F.sum(weight)
    return scored.groupBy(*by, "node_no", as_text(target).alias("actual")).agg(
        n_rows.alias("n_rows")
    )


def compute_scores_by_depth(
    terminal_counts: DataFrame,
    nodes: DataFrame,
    depths: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_scored`, `n_at_depth` and `n_correct` for the tree truncated at each `max_depth`.

    `terminal_counts` is the output of `count_by_terminal_node`.
    """
    depth = col("max_depth")
    truncated_counts = (
        terminal_counts.withColumn("max_depth", explode(lit(sorted(set(depths)))))
        .groupBy(*by, "max_depth", ancestor_at_depth(depth).alias("node_no"), "actual")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(nodes.select(*by, "node_no", "prediction"), [*by, "node_no"])
    )
    return truncated_counts.groupBy(*by, "max_depth").agg(
        F.sum("n_rows").alias("n_scored"),
        sum_where(node_depth() == depth, "n_rows").alias("n_at_depth"),
        sum_where(col("prediction") == col("actual"), "n_rows").alias("n_correct"),
    )


def _score_and_count(
    model: TreeModel, rows: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return count_by_terminal_node(
        model.score(filter_labelled_rows(rows, model.roles)), model.roles.target, by
    )


def accuracy_by_depth(model: TreeModel, rows: DataFrame, max_depth: int) -> DataFrame:
    """Compute the accuracy of the tree truncated at each depth from 0 to `max_depth`, in a single scoring pass."""
    depths = create_small_df(
        rows.sparkSession,
        ({"max_depth": depth} for depth in range(max_depth + 1)),
        "max_depth int",
    )
    scores = compute_scores_by_depth(
        _score_and_count(model, rows), model.nodes, range(max_depth + 1)
    )
    all_depth_scores = depths.join(scores, "max_depth", "left").fillna(0)
    return all_depth_scores.withColumn("accuracy", try_divide("n_correct", "n_scored"))


def confusion_matrix(model: TreeModel, rows: DataFrame) -> DataFrame:
    """Count rows per actual and predicted class. On the diagonal, the two share columns are recall and precision."""
    target = model.roles.target
    scored = model.score(filter_labelled_rows(rows, model.roles))
    pair_counts = scored.groupBy(as_text(target).alias("actual"), "predicted").agg(
        count("*").alias("n_rows")
    )
    share_cols = {
        f"share_of_{col_name}": col("n_rows")
        / F.sum("n_rows").over(Window.partitionBy(col_name))
        for col_name in ("actual", "predicted")
    }
    return pair_counts.withColumns(share_cols).withColumnRenamed("actual", target)


def class_counts(model: TreeModel, rows: DataFrame) -> DataFrame:
    """Count labelled rows per `actual` class at every node on their decision path, flagging leaves with `is_leaf`."""
    path_counts = _score_and_count(model, rows, ["reached_leaf"]).withColumn(
        "depth", explode(sequence(lit(0), node_depth()))
    )
    is_leaf = col("reached_leaf") & (col("depth") == node_depth())
    return path_counts.groupBy(
        ancestor_at_depth(col("depth")).alias("node_no"),
        is_leaf.alias("is_leaf"),
        "actual",
    ).agg(F.sum("n_rows").alias("n_rows"))


def compute_leaf_probabilities(class_counts: DataFrame) -> DataFrame:
    """Compute `probability` and `is_predicted` per leaf and class from the output of `class_counts`."""
    leaf_window = Window.partitionBy("node_no")
    return class_counts.filter("is_leaf").select(
        "node_no",
        "actual",
        "n_rows",
        (col("n_rows") / F.sum("n_rows").over(leaf_window)).alias("probability"),
        (col("actual") == most_frequent("actual", "n_rows").over(leaf_window)).alias(
            "is_predicted"
        ),
    )


def _collect_counts_by_node(class_counts: DataFrame) -> DataFrame:
    return class_counts.groupBy("node_no").agg(collect_class_counts("actual", "n_rows"))


def with_class_probabilities(scored: DataFrame, class_counts: DataFrame) -> DataFrame:
    """Apply `with_class_distribution` for a tree that was saved without class counts.

    `class_counts` is the output of `class_counts` on a reference dataset.
    """
    return with_class_distribution(
        scored, checkpoint(_collect_counts_by_node(class_counts))
    )


def refresh_node_predictions(nodes: DataFrame, class_counts: DataFrame) -> DataFrame:
    """Recompute predictions from the output of `class_counts`, leaving the splits unchanged.

    A node that no row reached keeps its previous prediction and confidence.
    """
    previous_nodes = nodes.selectExpr(
        "node_no",
        "feature",
        "threshold",
        "left_values",
        "(prediction, confidence) AS earlier",
    )
    updated_nodes = previous_nodes.join(
        _collect_counts_by_node(class_counts).select(
            "node_no", *derive_prediction_columns()
        ),
        "node_no",
        "left",
    )
    coalesced_cols = {
        name: coalesce(name, f"earlier.{name}") for name in ("prediction", "confidence")
    }
    return (
        updated_nodes.withColumns(coalesced_cols)
        .drop("earlier")
        .fillna(0, ["n_rows", "n_correct"])
    )


def feature_importance(model: TreeModel, rows: DataFrame) -> DataFrame:
    """Compute the split count, total information gain in bits and normalised importance of each `feature`."""
    # Count each child's rows twice at the parent: once for their own side, and once for the parent total (side 0).
    side_entropies = (
        class_counts(model, rows)
        .filter("node_no > 1")
        .selectExpr(
            "shiftright(node_no, 1) AS node_no",
            "explode(array(0, node_no)) AS side",
            "actual",
            "n_rows",
        )
        .groupBy("node_no", "side", "actual")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy("node_no", "side")
        .agg(grouped_entropy("n_rows").alias("bits"))
    )
    gains = side_entropies.groupBy("node_no").agg(
        expr("sum(if(side = 0, bits, -bits)) AS gain")
    )
    feature_gains = (
        model.nodes.join(
            gains.filter(col("gain") >= GAIN_TOLERANCE_BITS), "node_no", "left"
        )
        .filter(col("feature").isin(*model.roles.features))
        .groupBy("feature")
        .agg(
            count("*").alias("n_splits"), zeroifnull(F.sum("gain")).alias("total_gain")
        )
    )
    feature_stats = {
        name: {"feature": name, "n_splits": 0, "total_gain": 0.0}
        for name in model.roles.features
    }
    feature_stats |= {row.feature: row.asDict() for row in feature_gains.collect()}
    overall_gain = sum(stats["total_gain"] for stats in feature_stats.values()) or 1.0
    records = (
        {**stats, "importance": stats["total_gain"] / overall_gain}
        for stats in feature_stats.values()
    )
    return create_small_df(rows.sparkSession, records, _IMPORTANCE_SCHEMA)


def compare_models(
    catalog: DataFrame, dataset: str, rows: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Score all catalog models for a dataset in batches, and report accuracy against the majority-class baseline."""
    roots = catalog.filter((col("node_no") == 1) & (col("dataset") == dataset)).select(
        "model_name", "dataset"
    )

    def compute_class_accuracy(model_names: Sequence[str]) -> DataFrame:
        rows_per_model = filter_labelled_rows(rows, roles).withColumn(
            "model_name", explode(constant_array(model_names))
        )
        scored = traverse_tree(
            rows_per_model,
            catalog.filter(col("model_name").isin(list(model_names))),
            roles,
            by="model_name",
        )
        return accuracy(scored, roles.target, ["model_name", quoted(roles.target)])

    model_batches = [
        *batched((root.model_name for root in roots.collect()), MODELS_PER_PASS)
    ] or [()]
    totals = (
        union_all(map(compute_class_accuracy, model_batches))
        .groupBy("model_name")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            F.sum("n_correct").alias("n_correct"),
            (F.sum("n_correct") / F.sum("n_scored")).alias("accuracy"),
            (F.max("n_scored") / F.sum("n_scored")).alias("majority_accuracy"),
        )
    )
    return roots.join(totals, "model_name", "left").fillna(0, ["n_scored", "n_correct"])
