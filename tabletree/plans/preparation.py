"""Jobs that validate, clean and encode a table for training, and save the fitted medians and dictionaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, xxhash64

from tabletree.datasets import Dataset
from tabletree.functions.columns import column
from tabletree.operators import dictionaries, profiling
from tabletree.operators.cleaning import (
    impute_missing,
    fit_medians,
    unusable_reason,
    usable_rows,
)
from tabletree.operators.features import OK, as_ml_label, as_ml_vector, with_features
from tabletree.operators.joins import lookup_join
from tabletree.operators.quantiles import estimate_distinct_counts, exact_medians
from tabletree.operators.roles import ColumnRoles
from tabletree.operators.splits import split_in_order, get_train_test
from tabletree.plans.ingest import load_records, read_source_lines
from tabletree.sources.csv_lines import parse_records
from tabletree.sources.storage import read_json, write_json
from tabletree.sources.tables import (
    checkpoint,
    save_table,
    create_small_df,
    ensure_min_partitions,
)
from tabletree.sources.versions import VersionStore


def quarantine_invalid_rows(
    rows: DataFrame, roles: ColumnRoles, output: str
) -> DataFrame:
    """Write invalid training rows and their rejection reason to `<output>/quarantine`; return the valid rows."""
    flagged_df = rows.withColumn("reason", unusable_reason(rows, roles.checked(rows)))
    save_table(flagged_df.filter(isnotnull("reason")), f"{output}/quarantine")
    return usable_rows(rows, roles)


def profile_table(rows: DataFrame, output: str, roles: ColumnRoles) -> DataFrame:
    """Compute each numeric feature's missing count, median, estimated distinct count and maximum absolute value.

    The profile is written to `<output>/features` and returned. The class distribution is written to `<output>/classes`.
    """
    numeric_cols = roles.checked(rows).numeric
    save_table(profiling.profile_classes(rows, roles), f"{output}/classes")
    profile_df = (
        profiling.count_missing_values(rows, numeric_cols)
        .join(exact_medians(rows, numeric_cols).drop("n_values"), "feature")
        .join(estimate_distinct_counts(rows, numeric_cols).drop("n_values"), "feature")
        .join(
            profiling.find_max_abs_values(rows, numeric_cols, roles.row_id), "feature"
        )
    )
    return save_table(profile_df, f"{output}/features")


def check_domain(
    rows: DataFrame, output: str, dataset: Dataset, code_book: DataFrame
) -> DataFrame:
    """Write domain violations to `<output>/findings`, and their counts by column and problem to `<output>/counts`."""
    violations_df = profiling.find_domain_violations(
        rows, dataset.roles, code_book, dataset.floors, dataset.unknown
    )
    findings_df = save_table(violations_df, f"{output}/findings")
    save_table(
        findings_df.groupBy("column_name", "problem").agg(count("*").alias("n_cells")),
        f"{output}/counts",
    )
    return findings_df


def impute(
    rows: DataFrame,
    output: str,
    roles: ColumnRoles,
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """Impute missing numeric features with exact medians, fitted on `learn_from` if given, otherwise on `rows`.

    The medians are saved to `<output>/medians.json` and read back for imputation. The result is written to
    `<output>/cleaned`.
    """
    spark = rows.sparkSession
    medians_path = f"{output}/medians.json"
    write_json(
        spark,
        medians_path,
        fit_medians(rows if learn_from is None else learn_from, roles.numeric),
    )
    return save_table(
        impute_missing(rows, roles.numeric, read_json(spark, medians_path)),
        f"{output}/cleaned",
    )


def impute_from_training(
    rows: DataFrame, output: str, roles: ColumnRoles, order_by: str
) -> DataFrame:
    """Make an ordered train/test split and `impute` both subsets with medians fitted on the training set only."""
    split_df = split_in_order(rows, order_by)
    return impute(split_df, output, roles, learn_from=get_train_test(split_df)[0])


def save_dictionary(rows: DataFrame, store: str, roles: ColumnRoles) -> DataFrame:
    """Fit dictionaries for the categorical features and the target, and save them as a new version in `store`."""
    empty_files_df = create_small_df(
        rows.sparkSession, [], "file_name string, n_lines bigint, checksum decimal(38)"
    )
    return _publish_dictionary(
        dictionaries.fit_dictionary(rows, roles.coded), empty_files_df, store
    )


def _publish_dictionary(
    dictionary_df: DataFrame, merged_files_df: DataFrame, store: str
) -> DataFrame:
    with VersionStore(dictionary_df.sparkSession, store).adding() as staging_path:
        dictionary_df.write.parquet(f"{staging_path}/dictionary")
        merged_files_df.write.parquet(f"{staging_path}/merged_files")
    return load_dictionary(dictionary_df.sparkSession, store)


def load_dictionary(
    spark: SparkSession, store: str, version: int | None = None
) -> DataFrame:
    """Load the latest dictionaries from `store`, or a specific `version`, such as the one a model was trained with."""
    version_store = VersionStore(spark, store)
    version_path = (
        version_store.folders()[-1]
        if version is None
        else version_store.folder(version)
    )
    return spark.read.parquet(f"{version_path}/dictionary")


def merge_dictionary(
    spark: SparkSession, source: str, store: str, dataset: Dataset
) -> DataFrame:
    """Merge category counts from new CSV files into the dictionaries in `store`, and report index changes.

    The result is saved as a new version. Previously merged files, matched by name, line count and checksum, are skipped.
    """
    current_df = load_dictionary(spark, store)
    merged_files_df = spark.read.parquet(
        f"{VersionStore(spark, store).folders()[-1]}/merged_files"
    )
    lines_df = read_source_lines(spark, source, dataset.layout)
    fingerprint_aggs = count("*").alias("n_lines"), F.sum(
        xxhash64("line").cast("decimal(38)")
    ).alias("checksum")
    new_files_df = checkpoint(
        lines_df.groupBy("file_name")
        .agg(*fingerprint_aggs)
        .join(merged_files_df, merged_files_df.columns, "anti")
    )
    if new_files_df.isEmpty():
        return dictionaries.diff_indexes(current_df, current_df)
    new_lines_df = lookup_join(
        ensure_min_partitions(lines_df),
        new_files_df.select("file_name"),
        ["file_name"],
        "inner",
    )
    records_df = parse_records(new_lines_df, dataset.layout)
    merged_df = dictionaries.merge_counts(
        current_df, dictionaries.count_categories(records_df, dataset.roles.coded)
    )
    return dictionaries.diff_indexes(
        current_df,
        _publish_dictionary(merged_df, merged_files_df.union(new_files_df), store),
    )


def encode_labels(rows: DataFrame, output: str, roles: ColumnRoles) -> DataFrame:
    """Label-encode the target as `<target>_code`, indexing classes in byte order. Save them to `<output>/classes`."""
    target = roles.target
    classes_df = save_table(
        dictionaries.fit_dictionary(rows, [target], by_frequency=False),
        f"{output}/classes",
    )
    indexed_df = dictionaries.with_category_indexes(rows, classes_df, [target])
    index_col = dictionaries.indexed_column_name(target)
    return indexed_df.withColumn(f"{target}_code", column(index_col).cast("long")).drop(
        index_col
    )


def prepare_features(rows: DataFrame, output: str, roles: ColumnRoles) -> DataFrame:
    """Write the valid rows as model input to `<output>/prepared`: key, `features`, target and target index.

    Also writes `quarantine`, `dictionaries` and `slots.json` under `output`. `slots.json` lists the feature in
    each vector slot and whether it is an unordered categorical.
    """
    valid_df = quarantine_invalid_rows(rows, roles, output)
    dictionary_df = save_dictionary(valid_df, f"{output}/dictionaries", roles)
    slots = [
        {"feature": name, "unordered": name in roles.categorical}
        for name in roles.features
    ]
    write_json(rows.sparkSession, f"{output}/slots.json", slots)
    encoded_df = dictionaries.with_category_indexes(
        with_features(valid_df, roles, dictionary_df), dictionary_df, [roles.target]
    )
    output_cols = [
        *roles.key,
        "features",
        roles.target,
        dictionaries.indexed_column_name(roles.target),
    ]
    return save_table(
        encoded_df.select(*map(column, output_cols)), f"{output}/prepared"
    )


def read_for_mllib(spark: SparkSession, output: str, target: str) -> DataFrame:
    """Read the output of `prepare_features` as the `features` vector and `label` that MLlib estimators expect."""
    cardinalities = dict(
        load_dictionary(spark, f"{output}/dictionaries")
        .groupBy("column_name")
        .count()
        .collect()
    )
    feature_names = [
        slot["feature"] for slot in read_json(spark, f"{output}/slots.json")
    ]
    label = as_ml_label(
        column(dictionaries.indexed_column_name(target)), cardinalities.get(target, 0)
    )
    return spark.read.parquet(f"{output}/prepared").select(
        as_ml_vector(col("features"), feature_names, cardinalities), label
    )


def encode_new_files(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: Dataset,
    store: str,
    strict: bool = False,
) -> DataFrame:
    """Encode CSV records with the saved dictionaries in `store`, returning `line_id`, `outcome` and `features`.

    Unseen categories are counted by column in `<output>/unseen`. In strict mode, a record with a missing or
    unseen value fails the job before any encoded output is written.
    """
    roles = dataset.line_roles
    dictionary_df = load_dictionary(spark, store)
    records_df = load_records(
        read_source_lines(spark, source, dataset.layout),
        dataset.layout,
        output,
        roles.features,
    )
    save_table(
        dictionaries.find_unseen_categories(
            records_df, dictionary_df, roles.categorical
        ),
        f"{output}/unseen",
    )
    encoded_df = with_features(records_df, roles, dictionary_df).select(
        "line_id", "outcome", "features"
    )
    if strict and (invalid_row := encoded_df.filter(col("outcome") != OK).first()):
        raise ValueError(
            f"line {invalid_row.line_id} has a value that is {invalid_row.outcome}"
        )
    return save_table(encoded_df, f"{output}/encoded")
