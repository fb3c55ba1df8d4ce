"""Streaming aggregations that monitor typed input rows and the tree model that scores them.

No watermark is set, so late data is always counted. State is one small row per key, and rows are
partially aggregated before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    get,
    isnull,
    posexplode,
    size,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tabletree.functions.columns import column, finite_array, utc_date
from tabletree.functions.constants import constant_array
from tabletree.operators.cleaning import filter_labelled_rows
from tabletree.operators.dictionaries import (
    DICTIONARY_KEY,
    unpivot_categories,
    index_categories,
)
from tabletree.operators.roles import ColumnRoles
from tabletree.sources.versions import VersionStore
from tabletree.streaming.batches import start_batch_writer
from tabletree.trees.evaluation import accuracy
from tabletree.trees.model import TreeModel


def compute_hourly_accuracy(
    df: DataFrame, model: TreeModel, time_column: str
) -> DataFrame:
    """Compute model accuracy on labelled rows per `hour_start`. A drop indicates that the model needs retraining."""
    scored_df = model.score(
        filter_labelled_rows(df.filter(column(time_column).isNotNull()), model.roles)
    )
    windowed_df = scored_df.withColumn(
        "hour_start", window(column(time_column), "1 hour").start
    )
    return accuracy(windowed_df, model.roles.target, ["hour_start"])


def count_flags_by_source(
    df: DataFrame,
    model: TreeModel,
    source_column: str,
    time_column: str,
    benign_class: str,
) -> DataFrame:
    """Compute the row count per source, plus the count, distinct class count and time range of flagged rows.

    A row is flagged if its predicted class is not `benign_class`.
    """
    is_flagged = col("predicted") != benign_class
    return (
        model.score(df.filter(column(source_column).isNotNull()))
        .groupBy(column(source_column))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_flagged).alias("n_flagged"),
            size(collect_set(when(is_flagged, col("predicted")))).alias("n_kinds"),
            F.min(when(is_flagged, column(time_column))).alias("first_flagged"),
            F.max(when(is_flagged, column(time_column))).alias("last_flagged"),
        )
    )


def count_daily_missing_values(
    df: DataFrame, columns: Sequence[str], time_column: str
) -> DataFrame:
    """Compute the row count, missing-value count and maximum finite absolute value per UTC `date` and `feature`."""
    unpivoted_df = df.filter(column(time_column).isNotNull()).select(
        utc_date(time_column).alias("date"),
        posexplode(finite_array(df, columns)).alias("slot", "value"),
    )
    counts_df = unpivoted_df.groupBy("date", "slot").agg(
        count("*").alias("n_rows"),
        count_if(isnull("value")).alias("n_missing"),
        F.max(F.abs("value")).alias("max_abs"),
    )
    feature = get(constant_array(columns), "slot").alias("feature")
    return counts_df.select("date", feature, "n_rows", "n_missing", "max_abs")


def start_dictionary_updates(
    df: DataFrame,
    version_store: VersionStore,
    roles: ColumnRoles,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the complete dictionaries after each batch, with each category's minimum row ID as `first_id`."""
    unpivoted_df = unpivot_categories(df, roles.coded, keep=[roles.row_id])
    counts_df = unpivoted_df.groupBy(*DICTIONARY_KEY).agg(
        count("*").alias("n_rows"), F.min(roles.row_id).alias("first_id")
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with version_store.adding(batch_id) as staging_path:
            index_categories(batch_df).write.parquet(staging_path)

    return start_batch_writer(
        counts_df, version_store, publish_batch, interval, mode="complete"
    )
