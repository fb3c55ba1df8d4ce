"""Tests that compare each exact-result query with independent reference SQL on tables with edge-case rows."""

import pytest

from tabletree.queries import (
    features,
    features_sql,
    files,
    files_sql,
    profiles,
    profiles_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    subsets,
    subsets_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    files.flow_shuffle_halve_job: files_sql.SHUFFLED_FLOWS,
    files.flow_csv_ingest: files_sql.FLOW_RECORDS,
    files.census_csv_ingest: files_sql.CENSUS_RECORDS,
    files.capture_csv_ingest: files_sql.CAPTURE_RECORDS,
    files.csv_schema_inference: files_sql.INFERRED_TYPES,
    files.csv_validation_report: files_sql.LINES_BY_STATUS,
    files.dataset_size: files_sql.DATASET_SIZES,
    files.census_csv_export: files_sql.EXPORTED_CENSUS,
    profiles.census_preview: profiles_sql.FIRST_RECORDS,
    profiles.flow_missing_counts: profiles_sql.MISSING_COUNTS,
    profiles.flow_column_medians: profiles_sql.MEDIANS,
    profiles.flow_max_abs: profiles_sql.LARGEST_MAGNITUDES,
    profiles.flow_class_profile: profiles_sql.CLASS_PROFILE,
    profiles.census_dataset_summary: profiles_sql.CENSUS_SUMMARY,
    profiles.census_domain_check: profiles_sql.DOMAIN_VIOLATIONS,
    features.flow_numeric_matrix: features_sql.NUMERIC_MATRIX,
    features.flow_impute_median: features_sql.IMPUTED_FLOWS,
    features.flow_impute_train_median: features_sql.IMPUTED_FROM_TRAINING,
    features.census_category_dictionary: features_sql.CENSUS_DICTIONARY,
    features.flow_label_encode: features_sql.ATTACK_CODES,
    features.census_prepare_features: features_sql.CENSUS_FEATURES,
    features.flow_prepare_features: features_sql.FLOW_FEATURE_VECTORS,
    features.census_encode_new_files: features_sql.ENCODED_NEW_RECORDS,
    features.census_dictionary_merge: features_sql.CATEGORY_INDEX_CHANGES,
    subsets.flow_sample_fraction: subsets_sql.FLOW_SAMPLE,
    subsets.census_sample_per_core: subsets_sql.SAMPLES_PER_CORE,
    subsets.flow_sample_per_node: subsets_sql.SAMPLES_PER_NODE,
    subsets.flow_holdout_split: subsets_sql.HOLDOUT_SPLIT,
    subsets.flow_ordered_split: subsets_sql.ORDERED_SPLIT,
    subsets.census_random_folds: subsets_sql.RANDOM_FOLDS,
    subsets.flow_stratified_folds: subsets_sql.STRATIFIED_FOLDS,
    subsets.census_replicate: subsets_sql.CENSUS_REPLICATED_8X,
    scoring.flow_batch_scoring: scoring_sql.FLOW_PREDICTIONS,
    scoring.census_batch_scoring: scoring_sql.CENSUS_PREDICTIONS,
    scoring.saved_model_accuracy: scoring_sql.MODEL_ACCURACIES,
    scoring.flow_confusion_matrix: scoring_sql.CONFUSION_MATRIX,
    scoring.flow_leaf_probabilities: scoring_sql.LEAF_PROBABILITIES,
    scoring.flow_class_probabilities: scoring_sql.CLASS_PROBABILITIES,
    scoring.flow_large_tree_scoring: scoring_sql.LARGE_TREE_PROBABILITIES,
    scoring.flow_accuracy_by_depth: scoring_sql.ACCURACY_BY_DEPTH,
    scoring.flow_feature_importance: scoring_sql.FEATURE_IMPORTANCE,
    streams.stream_census_ingest: streams_sql.INGESTED_CENSUS,
    streams.stream_flow_scoring: streams_sql.SCORED_LINES,
    streams.stream_hourly_accuracy: streams_sql.HOURLY_ACCURACY,
    streams.stream_source_predictions: streams_sql.FLAGS_BY_SOURCE,
    streams.stream_missing_counts: streams_sql.DAILY_MISSING_COUNTS,
    streams.stream_category_dictionary: streams_sql.FINAL_DICTIONARY,
    streams.stream_trace_merge: streams_sql.MERGED_TRACES,
    streams.stream_run_progress: streams_sql.RUN_PROGRESS,
}
SIZE_DEPENDENT_QUERIES = [
    features.census_prepare_features,
    subsets.flow_stratified_folds,
    scoring.census_batch_scoring,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, odd_tables, query):
    assert_matches_sql(query(spark, odd_tables), SQL_BY_QUERY[query], odd_tables)
