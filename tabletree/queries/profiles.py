"""Data profiling queries for the flow and census tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabletree.datasets import CENSUS, FLOW_DROPPED_COLUMNS, FLOWS
from tabletree.operators import profiling, quantiles
from tabletree.operators.grouping import union_all
from tabletree.operators.roles import describe_roles, infer_roles
from tabletree.plans.preparation import check_domain
from tabletree.queries.inputs import read_census, read_flows
from tabletree.sources.storage import new_scratch_path
from tabletree.sources.tables import read_table
from tabletree.trees.settings import DEFAULT_NUM_BINS


def column_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each column's role and feature index. Flow roles are inferred by exclusion; census roles are declared."""
    flows_df = read_flows(spark, tables)
    flow_roles = infer_roles(
        flows_df, FLOWS.roles.target, drop=FLOW_DROPPED_COLUMNS, key=FLOWS.roles.key
    )
    roles_by_dataset = {
        FLOWS.name: describe_roles(flows_df, flow_roles),
        CENSUS.name: describe_roles(read_census(spark, tables), CENSUS.roles),
    }
    return union_all(
        roles_df.select(lit(name).alias("dataset"), "*")
        for name, roles_df in roles_by_dataset.items()
    )


def census_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five census records."""
    return profiling.preview(read_census(spark, tables), order_by=CENSUS.roles.key)


def flow_missing_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count null, NaN and infinite values per flow feature and overall."""
    return profiling.count_missing_values(
        read_flows(spark, tables), FLOWS.roles.numeric
    )


def flow_column_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact median of each flow feature."""
    return quantiles.exact_medians(read_flows(spark, tables), FLOWS.roles.numeric)


def flow_column_medians_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the approximate median of each flow feature in a single pass."""
    return quantiles.approximate_medians(read_flows(spark, tables), FLOWS.roles.numeric)


def flow_max_abs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the maximum absolute value per flow feature and overall, to detect extreme outliers."""
    return profiling.find_max_abs_values(
        read_flows(spark, tables), FLOWS.roles.numeric, "flow_id"
    )


def flow_feature_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct count of each flow feature, to show where binning is coarse."""
    return quantiles.estimate_distinct_counts(
        read_flows(spark, tables), FLOWS.roles.numeric
    )


def flow_feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the cut points that divide each flow feature into 70 equal-frequency bins."""
    return quantiles.compute_quantile_cut_points(
        read_flows(spark, tables), FLOWS.roles.numeric, DEFAULT_NUM_BINS
    )


def flow_class_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the attack class distribution. The majority class's share is the baseline accuracy."""
    return profiling.profile_classes(read_flows(spark, tables), FLOWS.roles)


def census_dataset_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize census class proportions with and without unknown values, and count duplicate and conflicting records."""
    return profiling.summarize_dataset(
        read_census(spark, tables), CENSUS.roles, CENSUS.unknown
    )


def census_domain_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return every census value that is missing, unknown, not in the codebook or out of range."""
    codebook_df = read_table(spark, tables, "census_codes")
    output_path = new_scratch_path(spark, "domain")
    return check_domain(read_census(spark, tables), output_path, CENSUS, codebook_df)
