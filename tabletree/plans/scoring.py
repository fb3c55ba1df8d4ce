"""Jobs that apply saved tree models to current data."""

import logging
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabletree.datasets import Dataset
from tabletree.functions.columns import column
from tabletree.operators.features import OK, with_features
from tabletree.operators.roles import ColumnRoles
from tabletree.plans.ingest import load_records, read_source_lines
from tabletree.sources.tables import checkpoint, save_table
from tabletree.sources.versions import VersionStore
from tabletree.trees.evaluation import (
    class_counts,
    compute_leaf_probabilities,
    refresh_node_predictions,
)
from tabletree.trees.model import TreeModel

log = logging.getLogger(__name__)


def score_table(
    spark: SparkSession,
    catalog: str,
    model_name: str,
    source: str,
    output: str,
    roles: ColumnRoles,
) -> DataFrame:
    """Score a Parquet table with a model from `catalog`, and write the result to `<output>/<model>/predictions`.

    A rerun overwrites only that model's predictions. Split features missing from the table are listed in
    `<output>/<model>/absent_features`; traversal stops at nodes that split on them.
    """
    source_df = spark.read.parquet(source)
    output_path = f"{output}/{quote(model_name, safe='')}"
    model = TreeModel.from_catalog(spark.read.parquet(catalog), model_name, roles)
    if not save_table(
        model.absent_features(source_df), f"{output_path}/absent_features"
    ).isEmpty():
        log.warning(
            "%s lacks features of %s; see %s/absent_features",
            source,
            model_name,
            output_path,
        )
    scored_df = model.score(source_df).select(
        *map(column, roles.key), "node_no", "predicted", "confidence", "reached_leaf"
    )
    return save_table(scored_df, f"{output_path}/predictions")


def score_new_files(
    spark: SparkSession, model: TreeModel, source: str, output: str, dataset: Dataset
) -> DataFrame:
    """Score CSV records with a model saved by a training job, and write the result to `<output>/predictions`.

    A record is `scorable` if it has no missing features or unseen categories or, for a model saved without
    dictionaries, if it reaches a leaf. All other records get a null prediction.
    """
    records_df = load_records(
        read_source_lines(spark, source, dataset.layout),
        dataset.layout,
        output,
        dataset.model_fields,
    )
    scored_df = model.score(records_df)
    is_scorable = col("reached_leaf")
    if model.dictionary is not None:
        scored_df = with_features(scored_df, model.roles, model.dictionary)
        is_scorable = col("outcome") == OK
    predictions_df = scored_df.select(
        "line_id",
        column(model.roles.target),
        is_scorable.alias("scorable"),
        when(is_scorable, col("predicted")).alias("predicted"),
    )
    return save_table(predictions_df, f"{output}/predictions")


def refresh_probabilities(rows: DataFrame, store: str, model: TreeModel) -> DataFrame:
    """Recompute a tree's class counts on current labelled rows, and return each leaf's class probabilities.

    The tree with updated predictions is saved as a new version in `store`; the input model is not modified.
    """
    class_counts_df = checkpoint(class_counts(model, rows))
    with VersionStore(rows.sparkSession, store).adding() as staging_path:
        replace(
            model, nodes=refresh_node_predictions(model.nodes, class_counts_df)
        ).write(staging_path)
    return compute_leaf_probabilities(class_counts_df).withColumnRenamed(
        "actual", model.roles.target
    )
