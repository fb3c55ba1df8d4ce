"""Scoring rows with saved decision tree models."""

from dataclasses import replace

from tabletree.operators.roles import ColumnRoles
from tabletree.plans.scoring import refresh_probabilities, score_table
from tabletree.sources.tables import save_table, create_small_df
from tabletree.trees.model import NODE_SCHEMA, TreeModel
from tests.comparing import to_sorted_tuples

ROLES = ColumnRoles(
    "kind", numeric=("size", "unused"), categorical=("colour",), key=("id",)
)
SCHEMA = "id int, size double, unused int, colour string, kind string"
NODES = [
    {
        "node_no": 1,
        "feature": "size",
        "threshold": 5.0,
        "prediction": "any",
        "confidence": 0.5,
    },
    {
        "node_no": 2,
        "feature": "colour",
        "left_values": ["red", ""],
        "prediction": "small",
        "confidence": 0.6,
    },
    {
        "node_no": 3,
        "feature": "size",
        "threshold": 9.0,
        "prediction": "large",
        "confidence": 0.7,
    },
    {"node_no": 4, "prediction": "berry", "confidence": 1.0},
    {"node_no": 5, "prediction": "pea", "confidence": 0.9},
    {"node_no": 6, "prediction": "apple", "confidence": 0.8},
]
# Each case is (size, colour, node where traversal should end).
ROUTING_CASES = [
    (5.0, "red", 4),
    (1.0, "", 4),
    (1.0, "Red", 5),
    (1.0, None, 2),
    (7.0, None, 6),
    (10.0, "red", 3),
    (None, "red", 1),
    (float("nan"), "red", 1),
    (float("-inf"), "red", 1),
]


def make_fruit_df(spark):
    rows = (
        {"id": n, "size": size, "colour": colour, "kind": "pea"}
        for n, (size, colour, _) in enumerate(ROUTING_CASES)
    )
    return create_small_df(spark, rows, SCHEMA)


def model(spark, nodes=NODES):
    return TreeModel(create_small_df(spark, nodes, NODE_SCHEMA), ROLES)


def test_scoring_without_root_node_returns_no_rows(spark):
    assert model(spark, NODES[1:]).score(make_fruit_df(spark)).isEmpty()


def test_loaded_model_imputes_missing_values_with_saved_medians(spark, output):
    replace(model(spark), medians={"size": 7.5}).save(output)
    scored_df = TreeModel.load(spark, output).score(
        make_fruit_df(spark).filter("id >= 6")
    )
    assert to_sorted_tuples(scored_df, "predicted", "n_filled") == [("apple", 1)] * 3


def test_scoring_prunes_unused_columns_and_does_not_shuffle(spark, output, capsys):
    model(spark).score(save_table(make_fruit_df(spark), output)).select(
        "id", "predicted"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<id:int,size:double,colour:string>" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_rerun_overwrites_only_selected_model_predictions_and_reports_missing_features(
    spark, tmp_path, output
):
    catalog_dir = str(tmp_path / "catalog")
    input_dir = str(tmp_path / "rows")
    save_table(
        model(spark).nodes.selectExpr(
            "*", "explode(array('first', 'second')) AS model_name"
        ),
        catalog_dir,
    )
    save_table(make_fruit_df(spark), input_dir)
    score_table(spark, catalog_dir, "first", input_dir, output, ROLES)
    second_scored_df = score_table(
        spark, catalog_dir, "second", input_dir, output, ROLES
    )

    save_table(make_fruit_df(spark).filter("id = 0").drop("colour"), input_dir)
    assert to_sorted_tuples(
        score_table(spark, catalog_dir, "first", input_dir, output, ROLES),
        "id",
        "node_no",
    ) == [(0, 2)]
    assert to_sorted_tuples(spark.read.parquet(f"{output}/first/absent_features")) == [
        ("colour", 1)
    ]
    assert second_scored_df.count() == len(ROUTING_CASES)


def test_refresh_saves_new_model_version_with_updated_predictions(spark, output):
    model(spark).save(f"{output}/version=0")
    refresh_probabilities(make_fruit_df(spark).filter("id = 0"), output, model(spark))
    old_nodes_df, new_nodes_df = (
        TreeModel.load(spark, f"{output}/version={n}").nodes.filter("node_no IN (4, 6)")
        for n in (0, 1)
    )
    assert to_sorted_tuples(old_nodes_df, "node_no", "prediction") == [
        (4, "berry"),
        (6, "apple"),
    ]
    assert to_sorted_tuples(new_nodes_df, "node_no", "prediction") == [
        (4, "pea"),
        (6, "apple"),
    ]


def test_deep_tree_plan_batches_levels_and_omits_unused_split_types(spark, capsys):
    split_nodes = [
        {"node_no": 2 ** (depth + 1) - 1, "feature": "size", "threshold": depth + 0.5}
        for depth in range(20)
    ]
    leaves = [
        {"node_no": 2 * node["node_no"], "prediction": str(depth)}
        for depth, node in enumerate(split_nodes)
    ]
    df = spark.range(20).selectExpr("id", "double(id) AS size")
    scored_df = model(spark, split_nodes + leaves).score(df).filter("reached_leaf")
    scored_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Generate explode") == 4 and "array_contains" not in plan
    assert to_sorted_tuples(scored_df, "id", "predicted") == [
        (n, str(n)) for n in range(20)
    ]
