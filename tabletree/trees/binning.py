"""Feature binning, computed once and shared by all trees fitted on a table."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched
from typing import Self

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from tabletree.concurrency import run_concurrently
from tabletree.functions.columns import (
    COLUMNS_PER_PROJECTION,
    as_text,
    most_frequent,
    projection_barrier,
    quoted,
    add_columns_in_batches,
)
from tabletree.functions.constants import position_in_values
from tabletree.functions.packed import BLOCK_CELLS
from tabletree.operators.cleaning import UNUSABLE_ROW_MESSAGE
from tabletree.operators.grouping import union_all
from tabletree.operators.ordering import with_running_sums
from tabletree.operators.roles import ColumnRoles
from tabletree.operators.value_ranges import compute_bin_edges_from_counts
from tabletree.sources.tables import checkpoint
from tabletree.trees.coded_blocks import bin_blocks, code_blocks

CLASS_NO = "class_no"
# Class proportions computed from fewer rows than this would leak those rows' labels to the tree.
MIN_RELIABLE_ROWS = 10
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_NO_BYTE_LIMIT = 2**31 - 1


def rows_per_block(roles: ColumnRoles, n_parts: int) -> int:
    """Return the number of rows per block of features and weights."""
    return math.ceil(BLOCK_CELLS / (len(roles.features) + n_parts))


@contextmanager
def _limit_arrow_batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, unless the session sets an explicit byte limit.

    With a byte limit, Spark measures every column after every row. That is wasted on batches that are coalesced anyway.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES_KEY, _NO_BYTE_LIMIT)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)


@dataclass(frozen=True)
class EncodedRows:
    """Usable `rows` stored as dictionary-encoded `blocks` for fitting `bins`. `part` ranges from 0 to `n_parts` - 1."""

    rows: DataFrame
    roles: ColumnRoles
    bins: int
    part: Column
    n_parts: int
    blocks: DataFrame

    @classmethod
    def read(
        cls,
        rows: DataFrame,
        roles: ColumnRoles,
        bins: int,
        part: Column | None = None,
        n_parts: int = 1,
    ) -> Self:
        """Encode and checkpoint the blocks in a single pass, failing on any unusable row."""
        part = lit(0) if part is None else part
        string_columns = [roles.target, *roles.checked(rows).categorical]
        columns = [
            part,
            *map(as_text, string_columns),
            *(expr(f"double({quoted(name)})") for name in roles.numeric),
        ]
        projected_df = rows.select(*columns).toDF(
            *(f"cell_{column_index}" for column_index in range(len(columns)))
        )
        blocks = code_blocks(
            projected_df,
            len(string_columns),
            n_parts,
            bins + 1,
            rows_per_block(roles, n_parts),
            UNUSABLE_ROW_MESSAGE,
        )
        with _limit_arrow_batches_by_rows(rows.sparkSession):
            return cls(rows, roles, bins, part, n_parts, checkpoint(blocks))

    @classmethod
    def union(cls, tables: Sequence[Self], rows: DataFrame) -> Self:
        """Union tables encoded with the same settings, without rescanning them. `rows` is the union of their rows."""
        n_tasks = max(rows.sparkSession.sparkContext.defaultParallelism, len(tables))
        return replace(
            tables[0],
            rows=rows,
            blocks=union_all(table.blocks for table in tables).coalesce(n_tasks),
        )

    def part_sizes(self) -> list[int]:
        """Return the row count of each part."""
        return list(
            self.blocks.selectExpr(
                *map("zeroifnull(sum(part_sizes[{}]))".format, range(self.n_parts))
            ).first()
        )

    def listed_values(self) -> dict[str, list[str]]:
        """Return all classes and the first `bins` + 1 distinct values of each categorical feature, in byte order."""
        dictionaries_df = self.blocks.selectExpr("posexplode(listed) AS (place, texts)")
        distinct_df = dictionaries_df.selectExpr(
            "place", "explode(texts) AS category"
        ).distinct()
        selected_df = distinct_df.filter("place = 0")
        if self.roles.categorical:
            # Spark applies a rank limit in each partition before the shuffle, so no task gets a whole dictionary.
            rank = row_number().over(Window.partitionBy("place").orderBy("category"))
            ranked_df = distinct_df.filter("place > 0").withColumn("rank", rank)
            selected_df = selected_df.union(
                ranked_df.filter(col("rank") <= self.bins + 1).drop("rank")
            )
        names = [self.roles.target, *self.roles.categorical]
        values_by_column = {name: [] for name in names}
        for column_index, category in sorted(selected_df.collect()):
            values_by_column[names[column_index]].append(category)
        return values_by_column


@dataclass(frozen=True)
class Binning:
    """Mapping from feature values to 1-based bin indices.

    Numeric bin b ends at `edges[b - 1]`. A feature with at most `bins` `categories` gets one bin per category. Features
    of higher cardinality are *wide*: they stay as strings, and each fit bins them on its labels with `group_by_class`.
    """

    roles: ColumnRoles
    bins: int
    classes: Sequence[str]
    categories: Mapping[str, Sequence[str]]
    edges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, encoded: EncodedRows) -> Self:
        """Fit the bins on all rows, independently of their labels."""
        roles = encoded.roles
        bins = encoded.bins
        counts_df = encoded.blocks.selectExpr("value_counts AS data")
        jobs = [
            encoded.listed_values,
            lambda: compute_bin_edges_from_counts(counts_df, roles.numeric, bins),
        ]
        values_by_column, edges = run_concurrently(counts_df.sparkSession, *jobs)
        categories = {
            name: values_by_column[name]
            for name in roles.categorical
            if len(values_by_column[name]) <= bins
        }
        return cls(roles, bins, values_by_column[roles.target], categories, edges)

    @cached_property
    def slots(self) -> dict[str, str]:
        """Mapping from each feature name to its output column name in `encode`."""
        return {name: f"bin_{slot}" for slot, name in enumerate(self.roles.features)}

    @cached_property
    def wide(self) -> list[str]:
        """High-cardinality categorical features, which have more distinct values than bins."""
        return [name for name in self.roles.categorical if name not in self.categories]

    def encode_blocks(
        self,
        blocks: DataFrame,
        n_parts: int,
        block_rows: int,
        n_shards: int | None = None,
    ) -> DataFrame:
        """Apply `bin_blocks` to dictionary-encoded blocks. Wide features are not supported."""
        roles = self.roles
        index_maps = [{label: class_no for class_no, label in enumerate(self.classes)}]
        index_maps += [
            {
                category: bin_no
                for bin_no, category in enumerate(self.categories[name], 1)
            }
            for name in roles.categorical
        ]
        feature_indices = list(
            map(
                [roles.target, *roles.categorical, *roles.numeric].index, roles.features
            )
        )
        edges = [self.edges[name] for name in roles.numeric]
        return bin_blocks(
            blocks, index_maps, edges, feature_indices, n_parts, block_rows, n_shards
        )

    def encode(self, rows: DataFrame, *keep: Column) -> DataFrame:
        """Encode usable rows as `class_no` and the `slots` columns, passing through the `keep` columns."""
        roles, slots = self.roles, self.slots
        categorical_columns = [as_text(name).alias(slots[name]) for name in self.wide]
        categorical_columns += [
            position_in_values(as_text(name), values).alias(slots[name])
            for name, values in self.categories.items()
        ]
        numeric_by_slot = {slots[name]: name for name in roles.numeric}
        encoded_df = rows.select(
            *keep,
            *[
                expr(f"double({quoted(name)}) AS value_{slot}")
                for slot, name in numeric_by_slot.items()
            ],
            projection_barrier(
                (position_in_values(as_text(roles.target), self.classes) - 1).alias(
                    CLASS_NO
                ),
                *categorical_columns,
            ),
        )
        for slot_batch in batched(numeric_by_slot, COLUMNS_PER_PROJECTION):
            # Bucketizer buckets include their lower bound, whereas these bins include their upper bound.
            splits = [
                [
                    -np.inf,
                    *np.nextafter(self.edges[numeric_by_slot[slot]], np.inf),
                    np.inf,
                ]
                for slot in slot_batch
            ]
            input_columns = [f"value_{slot}" for slot in slot_batch]
            output_columns = [f"bucket_{slot}" for slot in slot_batch]
            encoded_df = Bucketizer(
                splitsArray=splits, inputCols=input_columns, outputCols=output_columns
            ).transform(encoded_df)
            bin_columns = [
                expr(f"int(bucket_{slot}) + 1 AS {slot}") for slot in slot_batch
            ]
            encoded_df = add_columns_in_batches(encoded_df, *bin_columns).drop(
                *input_columns, *output_columns
            )
        return encoded_df


def group_by_class(cells: DataFrame, bins: int, min_rows: int) -> DataFrame:
    """Assign a `bin` below `bins` to each `feature` and `category` in `cells`, using its `class_no` and `weight`.

    Categories are sorted by their majority class and its proportion, then split into bins, so a threshold on the bin
    separates categories of different classes. Rare categories are excluded unless `min_rows` allows a leaf that
    small; the last bin is reserved for rare and unseen categories.
    """
    counts_df = cells.groupBy("feature", "category", CLASS_NO).agg(
        F.sum("weight").alias("n")
    )
    category_stats_df = counts_df.groupBy("feature", "category").agg(
        most_frequent(CLASS_NO, "n").alias(CLASS_NO),
        (F.max("n") / F.sum("n")).alias("share"),
        F.sum("n").alias("n"),
    )
    # Alternate the sort direction so adjacent classes meet at similar purity. With two classes this sorts by class ratio.
    signed_purity = expr(f"if({CLASS_NO} % 2 = 0, -share, share)").alias("leaning")
    frequent_df = checkpoint(
        category_stats_df.filter(col("n") >= min(MIN_RELIABLE_ROWS, min_rows)).select(
            "*", signed_purity
        )
    )
    cumulative_df = with_running_sums(
        frequent_df, ["n"], ["feature", CLASS_NO], ["leaning", "category"]
    )
    # Give every class the same number of bins, so a minority class is not absorbed into a more frequent class's bin.
    position_exprs = "n_before / n_total AS place", "int(n_before = 0) AS opens"
    cumulative_df = cumulative_df.selectExpr(
        "feature", "category", CLASS_NO, *position_exprs
    )
    ranked_df = with_running_sums(
        cumulative_df, ["opens"], ["feature"], [CLASS_NO, "place"]
    )
    bins_per_class_expr = f"if(opens_total < {bins}, {bins - 1} DIV opens_total, {bins - 1} / opens_total)"
    bin_expr = (
        f"int((opens_before + opens - 1 + place) * {bins_per_class_expr}) + 1 AS bin"
    )
    return checkpoint(ranked_df.selectExpr("feature", "category", bin_expr))
