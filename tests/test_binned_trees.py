"""Tests for binned tree training and tuning against plain MLlib and brute-force counts."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler

from tabletree.operators.roles import ColumnRoles
from tabletree.operators.value_ranges import compute_bin_edges
from tabletree.sources.tables import create_small_df
from tabletree.trees import binned
from tabletree.trees.binned import (
    FitSpec,
    binned_table,
    fit_binned_tree,
    compute_partitions_per_fit,
)
from tabletree.trees.model import TreeModel
from tabletree.trees.settings import TreeParams
from tests import brute_force
from tests.comparing import to_sorted_tuples
from tests.samples import POINT_ROLES, POINT_SCHEMA, generate_points


def edges_of(spark, bins, **columns):
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_small_df(
        spark, (dict(zip(columns, row)) for row in zip(*columns.values())), schema
    )
    return compute_bin_edges(df, list(columns), bins)


def compute_accuracy(model, df):
    return (
        model.score(df)
        .selectExpr(f"avg(int(predicted = string({model.roles.target})))")
        .first()[0]
    )


def test_low_cardinality_values_get_separate_bins_even_when_adjacent(spark):
    low = np.nextafter(1.0, 2.0)
    columns = {
        "x": [5.0, 1.0, 1.0, 2.0],
        "close": [low, low, np.nextafter(low, 2.0), None],
        "zeros": [0.0, -0.0] * 2,
    }
    assert edges_of(spark, 70, **columns) == {
        "x": [1.5, 3.5],
        "close": [low],
        "zeros": [0.0],
    }


@pytest.mark.parametrize("offset", [0, 1e12])
def test_frequent_value_gets_one_bin_and_remaining_bins_are_balanced(spark, offset):
    values = offset + np.concatenate([np.zeros(10_000), np.arange(1.0, 91.0)])
    assert np.bincount(
        np.searchsorted(edges_of(spark, 10, x=values)["x"], values)
    ).tolist() == [10_000, *[10] * 9]


@pytest.mark.parametrize("n_classes", [2, 7])
def test_learns_label_from_high_cardinality_categorical_feature(spark, n_classes):
    df = spark.range(60_000).selectExpr(
        "string(id % 200) AS town", f"pmod(hash(id % 200), {n_classes}) AS kind"
    )
    assert (
        compute_accuracy(
            fit_binned_tree(df, ColumnRoles("kind", categorical=("town",))), df
        )
        >= 0.99
    )


def test_isolates_rare_classes_in_three_million_rows(spark):
    # Four rare classes of 120 rows each. Noise features keep rows distinct, so most reach MLlib after deduplication.
    label_expr = "if(id % 750000 < 120, id DIV 750000 + 1, 0)"
    noise_exprs = [
        f"pmod(hash(id, {seed}), 60) AS {name}" for seed, name in enumerate("abc")
    ]
    df = spark.range(3_000_000).selectExpr(
        f"{label_expr} AS x", f"{label_expr} AS kind", *noise_exprs
    )
    model = fit_binned_tree(
        df, ColumnRoles("kind", ("a", "b", "c", "x")), TreeParams(max_depth=4)
    )
    leaves = to_sorted_tuples(
        model.nodes.filter("feature IS NULL"), "prediction", "n_correct"
    )
    assert leaves == [("0", 2_999_520), ("1", 120), ("2", 120), ("3", 120), ("4", 120)]


def test_fits_six_hundred_classes(spark):
    df = spark.range(3_000).selectExpr(
        "id % 30 AS x", "id % 600 DIV 30 AS y", "id % 600 AS kind"
    )
    assert (
        compute_accuracy(
            fit_binned_tree(
                df, ColumnRoles("kind", ("x", "y")), TreeParams(12, min_rows=1)
            ),
            df,
        )
        == 1
    )


def test_single_fit_on_large_data_uses_one_partition_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        compute_partitions_per_fit(spark, 1_000_000)
        == cores
        <= 3 * compute_partitions_per_fit(spark, 1_000_000, n_fits=3)
    )


def test_tree_is_independent_of_partition_count(spark, monkeypatch):
    feature_exprs = [
        f"pmod(hash(id, {seed}), 100000) AS {name}" for seed, name in enumerate("xyz")
    ]
    df = spark.range(40_000).selectExpr(
        "id",
        *feature_exprs,
        "string((x + y + pmod(hash(id), 50000)) DIV 60000) AS kind",
    )
    expected = to_sorted_tuples(
        fit_binned_tree(df, POINT_ROLES, TreeParams(5)).nodes.drop("class_counts")
    )
    monkeypatch.setattr("tabletree.trees.binned.MAX_PARTITION_ROWS", 6_000)
    model = fit_binned_tree(df.repartition(5), POINT_ROLES, TreeParams(5))
    assert to_sorted_tuples(model.nodes.drop("class_counts")) == expected


def test_loaded_model_matches_mllib_probabilities_without_training_data(spark, output):
    df = create_small_df(spark, generate_points(1_500, noise=0.3), POINT_SCHEMA)
    roles = replace(POINT_ROLES, numeric=("x", "y"))
    fit_binned_tree(df, roles, TreeParams(3, min_rows=15)).save(output)
    scored_rows = (
        TreeModel.load(spark, output).score_all_classes(df).orderBy("id").collect()
    )

    label_indexer = StringIndexer(
        inputCol="kind", outputCol="label", stringOrderType="alphabetAsc"
    )
    classifier = DecisionTreeClassifier(
        impurity="entropy", maxBins=70, maxDepth=3, minInstancesPerNode=15
    )
    mllib_model = Pipeline(
        stages=[
            label_indexer,
            VectorAssembler(inputCols=["x", "y"], outputCol="features"),
            classifier,
        ]
    ).fit(df)
    for actual_row, mllib_row in zip(
        scored_rows, mllib_model.transform(df).orderBy("id").collect(), strict=True
    ):
        expected = {
            label: probability
            for label, probability in zip(
                mllib_model.stages[0].labels, mllib_row.probability
            )
            if probability
        }
        assert dict(zip(actual_row.classes, actual_row.probabilities)) == pytest.approx(
            expected
        )


def test_supports_more_categories_than_bins_and_special_characters_in_column_names(
    spark,
):
    rows = [
        {
            "id": n,
            "home.town": f"town {n % 7 if n % 3 else n}",
            "hours-per-week": n % 50,
            "label": int(n % 7 < 3),
        }
        for n in range(600)
    ]
    roles = ColumnRoles("label", ("hours-per-week",), ("home.town",), ("id",))
    params = TreeParams(4, min_rows=20)
    df = create_small_df(
        spark, rows, "id int, `home.town` string, `hours-per-week` int, label int"
    )
    nodes = (
        fit_binned_tree(df, roles, params, bins=10)
        .nodes.toArrow()
        .sort_by("node_no")
        .to_pylist()
    )
    brute_force.assert_tree_matches_data(nodes, rows, "label", params)
    assert nodes[0]["feature"] == "home.town"


@pytest.mark.parametrize("n_rows", [0, 1, 12])
def test_tiny_input_produces_root_only_or_empty_tree(spark, n_rows):
    roles = ColumnRoles("kind", ("x",), ("y",), ("id",))
    model = fit_binned_tree(
        create_small_df(spark, generate_points(n_rows), POINT_SCHEMA), roles
    )
    assert to_sorted_tuples(model.nodes, "node_no", "n_rows") == [(1, n_rows)][:n_rows]


def test_fit_raises_on_missing_values(spark):
    df = create_small_df(
        spark,
        [
            *generate_points(20),
            {"id": -1, "x": 1, "y": float("nan"), "z": 0, "kind": "low"},
        ],
        POINT_SCHEMA,
    )
    with pytest.raises(Exception, match="null, NaN or infinite"):
        fit_binned_tree(df, POINT_ROLES)


@pytest.mark.parametrize("n_classes", [2, 4])
def test_forest_matches_individual_fits_regardless_of_task_row_threshold(
    spark, monkeypatch, n_classes
):
    feature_exprs = [
        f"pmod(hash(id, {n}), {n}) AS {name}"
        for name, n in {"x": 200, "few": 4, "many": 12}.items()
    ]
    label_expr = (
        f"(x DIV 70 + few % 2 + many DIV 5 + int(id % 7 = 0)) % {n_classes} AS kind"
    )
    df = spark.range(2_000).selectExpr(*feature_exprs, label_expr)
    roles = ColumnRoles("kind", ("x",), ("few", "many"))
    fits = [FitSpec(TreeParams(5, min_rows), [0]) for min_rows in (5, 300)]
    with binned_table(df, roles) as table:
        individual_trees = [
            table.fit_model(fit.setting).nodes.toArrow().sort_by("node_no").to_pylist()
            for fit in fits
        ]
        monkeypatch.setattr("tabletree.trees.binned.TASK_ROWS", 250)
        forest_nodes = table.fit_forest(fits).toArrow().sort_by("node_no").to_pylist()
    for tree_id, nodes in enumerate(individual_trees):
        brute_force.assert_tree_matches_data(
            nodes, df.toArrow().to_pylist(), "kind", fits[tree_id].setting
        )
        assert [node for node in forest_nodes if node["tree"] == tree_id] == [
            {"tree": tree_id, **node} for node in nodes
        ]


@pytest.mark.parametrize(
    "fields", [{"max_depth": 31}, {"min_rows": 0}, {"impurity": "variance"}]
)
def test_rejects_invalid_tree_params(fields):
    with pytest.raises(ValueError):
        TreeParams(**fields)


@pytest.mark.parametrize("bins", [70, 10])
def test_holdout_scores_during_training_match_fitted_tree_at_each_depth(
    spark, monkeypatch, bins
):
    monkeypatch.setattr("tabletree.trees.binned.TASK_ROWS", 200)
    rows = generate_points(900, noise=0.5)
    roles = ColumnRoles("kind", ("y", "z"), ("x",))
    params = TreeParams(7, min_rows=3)
    df = create_small_df(spark, rows, POINT_SCHEMA)
    with binned_table(df, roles, bins, df.id % 2, n_parts=2) as table:
        nodes = {
            node["node_no"]: node
            for node in table.fit_forest([FitSpec(params, [0])]).toArrow().to_pylist()
        }
        correct_counts = table.count_correct(
            [FitSpec(params, [0], held_out=[1])], range(8)
        )
    paths = [
        (row["kind"], brute_force.path(row, nodes)) for row in rows if row["id"] % 2
    ]
    assert correct_counts == {
        (0, depth): sum(
            path[: depth + 1][-1]["prediction"] == label for label, path in paths
        )
        for depth in range(8)
    }


def test_high_cardinality_feature_groups_are_reused_across_leaf_sizes(
    spark, monkeypatch
):
    df = spark.range(3_000).selectExpr(
        "string(int(sqrt(id))) AS town", "pmod(hash(id DIV 25), 3) AS kind"
    )
    fits = [FitSpec(TreeParams(3, n), [0]) for n in (2, 20, 400)]
    original_group_by_class = binned.group_by_class
    calls = []

    def spy_group_by_class(*args):
        calls.append(args)
        return original_group_by_class(*args)

    with binned_table(df, ColumnRoles("kind", categorical=("town",)), bins=10) as table:
        expected = to_sorted_tuples(
            table.fit_model(fits[2].setting).nodes.drop("class_counts")
        )
        monkeypatch.setattr(binned, "group_by_class", spy_group_by_class)
        assert (
            to_sorted_tuples(
                table.fit_forest(fits).filter("tree = 2").drop("tree", "class_counts")
            )
            == expected
        )
    assert len(calls) == 2
