"""The fitted tree model and its storage format.

The root is node 1. Node n routes a row to node 2n if its value for the node's `feature` is at most `threshold`
(numeric) or in `left_values` (categorical), and otherwise to node 2n + 1. A leaf has no feature. Every
node has a `prediction`, its majority training class, and that class's proportion as `confidence`. A fitted node
also has the `class_counts` of its training rows, sorted by class in byte order.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
)

from tabletree.operators.cleaning import impute_missing
from tabletree.operators.joins import lookup_join
from tabletree.operators.roles import ColumnRoles
from tabletree.sources.storage import exists, publishing, read_json, write_json
from tabletree.trees.scoring import traverse_tree

CLASS_COUNTS_FIELD = "class_counts array<struct<class string, n_rows bigint>>"
NODE_SCHEMA = (
    "node_no bigint, feature string, threshold double, left_values array<string>,"
    f" prediction string, confidence double, n_rows bigint, n_correct bigint, {CLASS_COUNTS_FIELD}"
)


def collect_class_counts(class_col: str, count_col: str) -> Column:
    """Return an aggregate expression that collects one row per class into a sorted `class_counts` array."""
    entry = struct(col(class_col).alias("class"), col(count_col).alias("n_rows"))
    return sort_array(collect_list(entry)).alias("class_counts")


def derive_prediction_columns() -> list[Column]:
    """Derive `prediction` and the later `NODE_SCHEMA` columns from `class_counts`. Ties go to the first class."""
    counts = col("class_counts.n_rows")
    n_rows = aggregate(counts, lit(0).cast("long"), lambda total, n: total + n)
    n_correct = array_max(counts)
    prediction = get(
        "class_counts.class", array_position(counts, n_correct).cast("int") - 1
    )
    columns = {
        "prediction": prediction,
        "confidence": try_divide(n_correct, n_rows),
        "n_rows": n_rows,
    }
    columns |= {"n_correct": n_correct, "class_counts": col("class_counts")}
    return [expr.alias(name) for name, expr in columns.items()]


def with_class_distribution(scored: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the class distribution of each scored row's terminal node, from the nodes' `class_counts`.

    `classes` lists the node's classes in byte order, and `class_rows` and `probabilities` hold the corresponding
    counts and proportions. All three are null for a node without counts.
    """
    distributions = nodes.select("node_no", *derive_prediction_columns()).selectExpr(
        "node_no",
        "class_counts.class AS classes",
        "class_counts.n_rows AS class_rows",
        "transform(class_counts.n_rows, n -> try_divide(n, n_rows)) AS probabilities",
    )
    return lookup_join(scored, distributions, ["node_no"])


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree and the metadata required for scoring.

    `medians` are used to impute missing values before scoring. `dictionary` lists the categories seen in training;
    scoring does not need it, since nodes store categories as strings.
    """

    nodes: DataFrame
    roles: ColumnRoles
    medians: Mapping[str, float] = field(default_factory=dict)
    dictionary: DataFrame | None = None

    @classmethod
    def from_catalog(
        cls, catalog: DataFrame, model_name: str, roles: ColumnRoles
    ) -> Self:
        """Select one model by `model_name` from a catalog table that holds the nodes of multiple models."""
        return cls(
            catalog.filter(col("model_name") == model_name).drop(
                "model_name", "dataset"
            ),
            roles,
        )

    @classmethod
    def from_counts(cls, nodes: DataFrame, roles: ColumnRoles) -> Self:
        """Build a model with numeric splits, deriving predictions from unordered (class, count) pairs in `class_counts`."""
        pairs = col("class_counts").cast(
            CLASS_COUNTS_FIELD.removeprefix("class_counts ")
        )
        counts = sort_array(
            F.filter(pairs, lambda pair: pair["class"].isNotNull() & (pair.n_rows > 0))
        )
        split_cols = (
            "node_no",
            "feature",
            "threshold",
            lit(None).cast("array<string>").alias("left_values"),
        )
        return cls(
            nodes.withColumn("class_counts", counts).select(
                *split_cols, *derive_prediction_columns()
            ),
            roles,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written to `path` by `save`."""
        metadata = read_json(spark, f"{path}/model.json")
        dictionary = (
            spark.read.parquet(f"{path}/dictionary")
            if exists(spark, f"{path}/dictionary")
            else None
        )
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes")
        return cls(
            nodes,
            ColumnRoles.from_dict(metadata["roles"]),
            metadata["medians"],
            dictionary,
        )

    def save(self, path: str) -> Self:
        """Publish the model to the directory `path` and return the reloaded model."""
        spark = self.nodes.sparkSession
        with publishing(spark, path) as staging_dir:
            self.write(staging_dir)
        return self.load(spark, path)

    def write(self, staging_dir: str) -> None:
        """Write the model's files to a staging directory that the caller publishes."""
        self.nodes.write.parquet(f"{staging_dir}/nodes")
        if self.dictionary is not None:
            self.dictionary.write.parquet(f"{staging_dir}/dictionary")
        metadata = {"roles": asdict(self.roles), "medians": dict(self.medians)}
        write_json(self.nodes.sparkSession, f"{staging_dir}/model.json", metadata)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `node_no`, `predicted`, `confidence` and `reached_leaf` to a batch or streaming DataFrame."""
        imputed = (
            impute_missing(rows, self.roles.numeric, self.medians)
            if self.medians
            else rows
        )
        return traverse_tree(imputed, self.nodes, self.roles)

    def score_all_classes(self, rows: DataFrame) -> DataFrame:
        """Score rows and add class distributions. No training data is needed, since a fitted tree stores its counts."""
        return with_class_distribution(self.score(rows), self.nodes)

    def absent_features(self, rows: DataFrame) -> DataFrame:
        """Return each split `feature` that is unavailable in `rows`, with the number of nodes using it as `n_nodes`."""
        available_features = [
            name for name in self.roles.features if name in rows.columns
        ]
        affected_nodes = self.nodes.filter(
            isnotnull("feature") & ~col("feature").isin(available_features)
        )
        return affected_nodes.groupBy("feature").agg(count("*").alias("n_nodes"))
