"""Sampling, train/test split, fold assignment and replication queries for the flow and census tables."""

from pyspark.sql import DataFrame, SparkSession

from tabletree.datasets import CENSUS, FLOWS
from tabletree.operators import splits
from tabletree.operators.ordering import with_position
from tabletree.operators.sampling import get_core_budget_bytes, get_node_budget_bytes
from tabletree.plans import subsets
from tabletree.queries.inputs import read_census, read_flows, get_line_table_path
from tabletree.sources.storage import new_scratch_path


def flow_sample_fraction(spark: SparkSession, tables: str) -> DataFrame:
    """Return a deterministic 10% sample of the flows."""
    sample_df = subsets.write_sample(
        read_flows(spark, tables), new_scratch_path(spark, "sample"), FLOWS.roles, 0.1
    )
    return sample_df.select("flow_id", "ipv4_src_addr", "in_bytes", "attack")


def census_sample_per_core(spark: SparkSession, tables: str) -> DataFrame:
    """Return the census base samples for machines with 1, 2, 3 and 7 cores."""
    byte_budgets = {cores: get_core_budget_bytes(cores) for cores in (1, 2, 3, 7)}
    output_path = new_scratch_path(spark, "samples")
    samples_df = subsets.write_base_samples(
        spark,
        get_line_table_path(tables, CENSUS),
        output_path,
        CENSUS,
        byte_budgets,
        "cores",
    )
    return samples_df.select(
        "cores", "line_id", "base_bytes", "sample_fraction", "income"
    )


def flow_sample_per_node(spark: SparkSession, tables: str) -> DataFrame:
    """Return the flow base samples for clusters with 2, 3 and 4 nodes."""
    byte_budgets = {nodes: get_node_budget_bytes(nodes) for nodes in (2, 3, 4)}
    output_path = new_scratch_path(spark, "samples")
    samples_df = subsets.write_base_samples(
        spark,
        get_line_table_path(tables, FLOWS),
        output_path,
        FLOWS,
        byte_budgets,
        "nodes",
    )
    return samples_df.select(
        "nodes", "line_id", "base_bytes", "sample_fraction", "attack"
    )


def flow_holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each flow to the training or test set using a deterministic 70/30 split."""
    split_df = subsets.write_random_split(
        read_flows(spark, tables), new_scratch_path(spark, "split"), FLOWS.roles
    )
    return split_df.select("flow_id", "subset", "attack")


def flow_ordered_split(spark: SparkSession, tables: str) -> DataFrame:
    """Return each flow's row position and subset, assigning exactly the first 80% to the training set."""
    split_df = subsets.write_ordered_split(
        read_flows(spark, tables), new_scratch_path(spark, "split"), "flow_id"
    )
    indexed_df, _ = with_position(
        split_df.select("flow_id", "subset", "attack"), ["flow_id"]
    )
    return indexed_df.select("flow_id", "row_pos", "subset", "attack")


def census_random_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each census training record to a random cross-validation fold."""
    return subsets.assign_random_folds(read_census(spark, tables), CENSUS.roles).select(
        "record_id", "fold", "income"
    )


def flow_stratified_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each labelled flow to one of five stratified folds, without randomizing row order."""
    labels_df = read_flows(spark, tables).select("flow_id", "attack")
    return splits.with_stratified_folds(labels_df, "attack", order_by="flow_id")


def census_replicate(spark: SparkSession, tables: str) -> DataFrame:
    """Return eight copies of each census record."""
    return subsets.grow_table(read_census(spark, tables), 8).select(
        "record_id", "copy_no", *CENSUS.layout.types
    )


def census_replicated_split(spark: SparkSession, tables: str) -> DataFrame:
    """Count replicated census test rows that have a duplicate in the training set. This leakage inflates accuracy."""
    return splits.measure_replication_leakage(
        read_census(spark, tables), CENSUS.roles.key, scales=(1, 2, 4, 8, 32)
    )
