"""Artifacts that the preparation jobs save alongside their results."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tabletree.datasets import Dataset
from tabletree.operators.roles import ColumnRoles
from tabletree.plans import preparation
from tabletree.sources.csv_lines import CsvLayout
from tabletree.sources.storage import read_json
from tabletree.sources.versions import VersionStore
from tests.comparing import to_sorted_tuples
from tests.samples import write_file

ROLES = ColumnRoles("kind", numeric=("size",), categorical=("colour",), key=("id",))
FRUIT = Dataset(
    "fruit",
    CsvLayout(
        {"size": "double", "colour": "string", "kind": "string"},
        header=("size", "colour", "kind"),
    ),
    ROLES,
    table_only={"id": "bigint"},
)


@pytest.fixture
def rows(spark):
    values = [
        (1.0, "c", "x"),
        (2.0, "c", "x"),
        (4.0, "b", "y"),
        (9.0, "b", "y"),
        (20.0, "a", "y"),
        (None, None, "x"),
    ]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(values)], FRUIT.table_schema
    )


def test_mllib_treats_prepared_categorical_features_as_unordered(spark, rows, output):
    prepared_df = preparation.prepare_features(rows, output, ROLES)
    assert [
        features[0] for _, features in to_sorted_tuples(prepared_df, "id", "features")
    ] == [1, 1, 0, 0, 2]
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/quarantine"), "id", "reason"
    ) == [(5, "no usable colour")]
    tree = DecisionTreeClassifier().fit(
        preparation.read_for_mllib(spark, output, "kind")
    )
    assert "feature 0 in {0.0,2.0}" in tree.toDebugString


def test_imputation_medians_are_fit_on_training_rows_only(spark, rows, output):
    imputed_df = preparation.impute_from_training(rows, output, ROLES, "id")
    assert read_json(spark, f"{output}/medians.json") == {"size": 3.0}
    assert to_sorted_tuples(
        imputed_df.filter("subset = 'test'"), "size", "n_filled"
    ) == [(3.0, 1), (20.0, 0)]


def test_dictionary_merge_is_idempotent(spark, rows, tmp_path, output):
    initial_dictionary = to_sorted_tuples(
        preparation.save_dictionary(rows, output, ROLES)
    )
    input_dir = write_file(tmp_path / "wave/1.csv", ["1,a,y", "1,a,y", "1,d,y"])
    index_changes_df = preparation.merge_dictionary(
        spark, input_dir, output, FRUIT
    ).filter("column_name = 'colour'")
    expected = [("a", 2, 0), ("b", 0, 1), ("c", 1, 2), ("d", None, 3)]
    assert (
        to_sorted_tuples(index_changes_df, "category", "old_index", "new_index")
        == expected
    )
    assert (
        preparation.merge_dictionary(spark, input_dir, output, FRUIT)
        .filter("moved OR n_new > 0")
        .isEmpty()
    )
    assert VersionStore(spark, output).numbers() == [0, 1]
    assert (
        to_sorted_tuples(preparation.load_dictionary(spark, output, version=0))
        == initial_dictionary
    )


def test_dictionary_merge_includes_different_file_with_same_name(
    spark, rows, tmp_path, output
):
    preparation.save_dictionary(rows, output, ROLES)
    preparation.merge_dictionary(
        spark, write_file(tmp_path / "first/part-0.csv", ["1,a,y"]), output, FRUIT
    )
    index_changes_df = preparation.merge_dictionary(
        spark, write_file(tmp_path / "second/part-0.csv", ["1,d,y"]), output, FRUIT
    )
    assert to_sorted_tuples(
        index_changes_df.filter("n_new > 0"), "category", "n_old", "n_new"
    ) == [("d", 0, 1), ("y", 4, 1)]


def test_unseen_values_are_reported_and_fail_strict_encoding(
    spark, rows, tmp_path, output
):
    dictionary_dir = str(tmp_path / "store")
    input_dir = write_file(tmp_path / "wave/1.csv", ["1,a,", "1,d,y", "1,d,y"])
    preparation.save_dictionary(rows, dictionary_dir, ROLES)
    with pytest.raises(ValueError, match="unseen"):
        preparation.encode_new_files(
            spark, input_dir, output, FRUIT, dictionary_dir, strict=True
        )
    assert to_sorted_tuples(spark.read.parquet(f"{output}/unseen")) == [
        ("colour", "d", 2)
    ]


def test_profile_summarizes_each_numeric_feature(rows, output):
    profile_df = preparation.profile_table(rows, output, ROLES)
    assert to_sorted_tuples(
        profile_df, "feature", "n_missing", "median_value", "n_distinct", "max_abs"
    ) == [("size", 1, 4, 5, 20)]
