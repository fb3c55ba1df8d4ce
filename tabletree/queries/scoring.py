"""Queries that score current data with the trees saved in the `tree_nodes` and `unpruned_nodes` tables."""

from pyspark.sql import DataFrame, SparkSession

from tabletree.datasets import CENSUS, FLOWS
from tabletree.operators.cleaning import usable_rows
from tabletree.operators.splits import split_randomly, get_train_test
from tabletree.plans.scoring import refresh_probabilities, score_table
from tabletree.queries.inputs import read_census, load_flow_tree, read_flows
from tabletree.sources.storage import new_scratch_path
from tabletree.sources.tables import read_table, table_path
from tabletree.trees import evaluation
from tabletree.trees.model import TreeModel


def flow_batch_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Score every flow, including those with missing feature values or no label."""
    catalog_path = table_path(tables, "tree_nodes")
    source_path = table_path(tables, "net_flows")
    return score_table(
        spark,
        catalog_path,
        "flows_main",
        source_path,
        new_scratch_path(spark, "scores"),
        FLOWS.roles,
    )


def census_batch_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Score every census record with a tree that has both numeric and categorical splits."""
    catalog_path = table_path(tables, "tree_nodes")
    source_path = table_path(tables, "census_records")
    return score_table(
        spark,
        catalog_path,
        "census_main",
        source_path,
        new_scratch_path(spark, "scores"),
        CENSUS.roles,
    )


def saved_model_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each saved tree's accuracy on the current labelled data with the majority-class baseline."""
    catalog_df = read_table(spark, tables, "tree_nodes")
    flow_accuracy_df = evaluation.compare_models(
        catalog_df, FLOWS.name, read_flows(spark, tables), FLOWS.roles
    )
    return flow_accuracy_df.union(
        evaluation.compare_models(
            catalog_df, CENSUS.name, read_census(spark, tables), CENSUS.roles
        )
    )


def flow_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the saved tree's confusion matrix over the attack classes, with recall and precision."""
    return evaluation.confusion_matrix(
        load_flow_tree(spark, tables), read_flows(spark, tables)
    )


def flow_leaf_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute the saved tree's per-leaf class probabilities from the current flows."""
    return refresh_probabilities(
        read_flows(spark, tables),
        new_scratch_path(spark, "models"),
        load_flow_tree(spark, tables),
    )


def flow_class_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Return attack class probabilities for each held-out flow, so that alerts can use their own thresholds.

    The probabilities are the training set's class proportions at the last node the flow reaches in the saved tree.
    """
    model = load_flow_tree(spark, tables)
    train_df, test_df = get_train_test(
        split_randomly(read_flows(spark, tables), FLOWS.roles.key)
    )
    scored_df = evaluation.with_class_probabilities(
        model.score(test_df), evaluation.class_counts(model, train_df)
    )
    return scored_df.select(
        "flow_id", "node_no", "classes", "class_rows", "probabilities"
    )


def flow_large_tree_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Return each flow's class probabilities from the large unpruned tree, using only its stored class counts."""
    model = TreeModel.from_counts(
        read_table(spark, tables, "unpruned_nodes"), FLOWS.roles
    )
    scored_df = model.score_all_classes(read_flows(spark, tables))
    return scored_df.select(
        "flow_id", "node_no", "predicted", "classes", "probabilities"
    )


def flow_accuracy_by_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the deep saved tree's accuracy when truncated at each depth, to choose a depth without refitting."""
    return evaluation.accuracy_by_depth(
        load_flow_tree(spark, tables, "flows_deep"), read_flows(spark, tables), 20
    )


def flow_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the saved tree's feature importances from the information gain of its splits on valid flows."""
    return evaluation.feature_importance(
        load_flow_tree(spark, tables),
        usable_rows(read_flows(spark, tables), FLOWS.roles),
    )
