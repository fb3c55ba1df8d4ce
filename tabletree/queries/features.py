"""Queries that clean and encode flows and census records into model input."""

from pyspark.sql import DataFrame, SparkSession

from tabletree.datasets import CENSUS, FLOW_DROPPED_COLUMNS, FLOWS
from tabletree.operators.cleaning import select_numeric_features, usable_rows
from tabletree.plans import preparation
from tabletree.queries.inputs import read_census, read_flows, get_line_table_path
from tabletree.sources.storage import new_scratch_path


def flow_numeric_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Cast the flow features to doubles, replacing invalid values with null."""
    return select_numeric_features(
        read_flows(spark, tables), FLOWS.roles.key, drop=FLOW_DROPPED_COLUMNS
    )


def flow_impute_median(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing flow features with medians computed over the whole table."""
    flows_df = read_flows(spark, tables).select(*FLOWS.roles.columns)
    return preparation.impute(flows_df, new_scratch_path(spark, "imputed"), FLOWS.roles)


def flow_impute_train_median(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing features in the training and test flows with the training set medians."""
    flows_df = read_flows(spark, tables).select("flow_id", *FLOWS.roles.numeric)
    imputed_df = preparation.impute_from_training(
        flows_df, new_scratch_path(spark, "imputed"), FLOWS.roles, "flow_id"
    )
    return imputed_df.select("flow_id", "subset", *FLOWS.roles.numeric, "n_filled")


def census_category_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Fit frequency-ordered dictionaries for the categorical census features and `income`."""
    return preparation.save_dictionary(
        read_census(spark, tables),
        new_scratch_path(spark, "dictionaries"),
        CENSUS.roles,
    )


def flow_label_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Label-encode each flow's `attack` as its index in the sorted class names."""
    flows_df = read_flows(spark, tables).select("flow_id", "attack")
    return preparation.encode_labels(
        flows_df, new_scratch_path(spark, "labels"), FLOWS.roles
    )


def census_prepare_features(spark: SparkSession, tables: str) -> DataFrame:
    """Encode the complete census records as feature vectors with an indexed `income` label."""
    return preparation.prepare_features(
        read_census(spark, tables), new_scratch_path(spark, "features"), CENSUS.roles
    )


def flow_prepare_features(spark: SparkSession, tables: str) -> DataFrame:
    """Encode the valid flows as feature vectors with an indexed `attack` label."""
    return preparation.prepare_features(
        read_flows(spark, tables), new_scratch_path(spark, "features"), FLOWS.roles
    )


def census_encode_new_files(spark: SparkSession, tables: str) -> DataFrame:
    """Encode new census records with the training dictionaries, flagging those with missing or unseen values."""
    store_path = new_scratch_path(spark, "dictionaries")
    output_path = new_scratch_path(spark, "encoded")
    preparation.save_dictionary(
        usable_rows(read_census(spark, tables), CENSUS.roles), store_path, CENSUS.roles
    )
    return preparation.encode_new_files(
        spark, get_line_table_path(tables, CENSUS), output_path, CENSUS, store_path
    )


def census_dictionary_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge a new batch of census records into the saved dictionaries and report index changes."""
    store_path = new_scratch_path(spark, "dictionaries")
    preparation.save_dictionary(read_census(spark, tables), store_path, CENSUS.roles)
    return preparation.merge_dictionary(
        spark, get_line_table_path(tables, CENSUS), store_path, CENSUS
    )
