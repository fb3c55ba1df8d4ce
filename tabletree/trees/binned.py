"""Depth-limited trees on binned features, with MLlib's split logic and shared data passes (see `levels`).

Rows with identical bins are first deduplicated into one weighted row. This produces the same tree, but the cost
of each pass scales with the distinct row count instead of the total. There is no sampling and all sums are over
integers, so the result is independent of partitioning.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, zeroifnull

from tabletree.concurrency import parallel_map, run_concurrently
from tabletree.operators.dictionaries import unpivot_categories
from tabletree.operators.grouping import union_all
from tabletree.operators.joins import lookup_join
from tabletree.operators.roles import ColumnRoles
from tabletree.sources.storage import new_scratch_path, scratch_result, scratch_scope
from tabletree.sources.tables import (
    checkpoint,
    materialize,
    materialize_result,
    create_small_df,
    write_table,
)
from tabletree.trees.binning import (
    CLASS_NO,
    MIN_RELIABLE_ROWS,
    Binning,
    EncodedRows,
    group_by_class,
    rows_per_block,
)
from tabletree.trees.histograms import HistogramLayout, StoppingCriteria, prune
from tabletree.trees.levels import (
    TRAINED_NODE_SCHEMA,
    Node,
    build_small_subtrees,
    to_node_records,
    pack_rows,
    split_large_nodes,
)
from tabletree.trees.model import NODE_SCHEMA, TreeModel
from tabletree.trees.saved_nodes import decode_nodes
from tabletree.trees.scoring import node_depth
from tabletree.trees.settings import DEFAULT_NUM_BINS, TreeParams

MAX_CONCURRENT_FITS = 16
MAX_PARTITION_ROWS = 3_000_000
# Per-row memory budget for each concurrent fit, covering deduplication, joins and shuffles.
_BYTES_PER_ROW = 300
# A histogram is built and shuffled per partition and node. Below this row count, that overhead exceeds the scan cost.
MIN_PARTITION_ROWS = 40_000
# Limits on bin indices (one byte each) and rows for building a subtree in a single task: about 150 MB in total.
MAX_CELLS_PER_TASK = 20_000_000
TASK_ROWS = 1_500_000


class FitSpec(NamedTuple):
    """Specification of one tree: its hyperparameters (`setting`), training `parts` and `held_out` validation parts."""

    setting: TreeParams
    parts: Sequence[int]
    held_out: Sequence[int] = ()


def compute_partitions_per_fit(
    spark: SparkSession, n_rows: int, n_fits: int = 1
) -> int:
    """Return a partition count at which `n_fits` concurrent fits use all cores and each partition fits in memory."""
    cores_per_fit = math.ceil(spark.sparkContext.defaultParallelism / n_fits)
    return max(
        1,
        min(cores_per_fit, n_rows // MIN_PARTITION_ROWS),
        math.ceil(n_rows / MAX_PARTITION_ROWS),
    )


def fits_at_once(spark: SparkSession, n_rows: int) -> int:
    """Return the number of concurrent fits on `n_rows` rows that cluster memory allows."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    row_capacity = (
        sum(executor.totalOnHeapStorageMemory() for executor in executors)
        // _BYTES_PER_ROW
    )
    return max(1, min(MAX_CONCURRENT_FITS, row_capacity // max(n_rows, 1)))


@dataclass(frozen=True)
class BinnedTable:
    """Binned training data split into numbered parts, such as folds, for fitting on any subset of parts.

    `rows` holds `n_merged` rows, each with the encoded features and `part_rows`, its original row count per part.
    Rows are packed into blocks unless a feature is wide (high-cardinality). `part_sizes` counts the original rows.
    """

    binning: Binning
    rows: DataFrame
    n_merged: int
    part_sizes: Sequence[int]

    @property
    def fits_at_once(self) -> int:
        """Maximum number of concurrent fits on this table."""
        return fits_at_once(self.rows.sparkSession, self.n_merged)

    def fit_forest(self, specs: Sequence[FitSpec]) -> DataFrame:
        """Fit trees and return their nodes, with the index in `specs` as `tree`. A fit on no rows yields no nodes."""
        if not (nonempty_specs := self._with_rows(specs)):
            return create_small_df(
                self.rows.sparkSession, [], f"tree int, {NODE_SCHEMA}"
            )
        nodes_df, category_bins_df = self._grow_all(nonempty_specs)
        return decode_nodes(nodes_df, self.binning, category_bins_df)

    def count_correct(
        self, specs: Sequence[FitSpec], depths: Sequence[int]
    ) -> dict[tuple[int, int], int]:
        """Count correct held-out predictions, keyed by index in `specs` and the depth the tree is truncated to."""
        gains = []
        if nonempty_specs := self._with_rows(specs):
            with scratch_scope(self.rows.sparkSession):
                gains = (
                    self._grow_all(nonempty_specs)[0]
                    .groupBy("tree", node_depth())
                    .sum("n_gained")
                    .collect()
                )
        return {
            (tree_id, max_depth): sum(
                n_gained
                for gain_tree_id, depth, n_gained in gains
                if gain_tree_id == tree_id and depth <= max_depth
            )
            for tree_id in range(len(specs))
            for max_depth in depths
        }

    def fit_model(self, params: TreeParams) -> TreeModel:
        """Fit a single tree on all parts."""
        spec = FitSpec(params, range(len(self.part_sizes)))
        nodes_df = materialize_result(
            self.rows.sparkSession, lambda: self.fit_forest([spec]).drop("tree")
        )
        return TreeModel(nodes_df, self.binning.roles)

    def _with_rows(self, specs: Sequence[FitSpec]) -> dict[int, FitSpec]:
        return {
            tree_id: spec
            for tree_id, spec in enumerate(specs)
            if any(self.part_sizes[part] for part in spec.parts)
        }

    def _grow_all(
        self, specs: Mapping[int, FitSpec]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the trained nodes in `TRAINED_NODE_SCHEMA` and each tree's category bins for wide features."""
        spark = self.rows.sparkSession
        if not self.binning.wide:
            return self._grow(self.rows, specs), None

        # A wide feature's bins depend on the training rows and the minimum category frequency. Trees that match on
        # both share their bins, and therefore their data passes.
        spec_groups = {}
        for tree_id, spec in specs.items():
            spec_groups.setdefault(
                (
                    tuple(sorted(spec.parts)),
                    min(spec.setting.min_rows, MIN_RELIABLE_ROWS),
                ),
                {},
            )[tree_id] = spec
        concurrency = min(len(spec_groups), self.fits_at_once)

        def fit_group(
            group_specs: Mapping[int, FitSpec],
        ) -> tuple[DataFrame, DataFrame]:
            params, parts, _ = group_specs[min(group_specs)]
            weight = expr(" + ".join(f"part_rows[{part}]" for part in parts))
            category_bins_df = self._group_wide(
                self.rows.withColumn("weight", weight).filter("weight > 0"), params
            )
            with scratch_result(
                spark,
                lambda: self._blocks(
                    self._grouped(self.rows, category_bins_df), concurrency
                ),
            ) as blocks:
                return self._grow(blocks, group_specs), category_bins_df.withColumn(
                    "tree", explode(lit(list(group_specs)))
                )

        return tuple(
            map(
                union_all,
                zip(*parallel_map(spark, fit_group, spec_groups.values(), concurrency)),
            )
        )

    def _grow(self, blocks: DataFrame, specs: Mapping[int, FitSpec]) -> DataFrame:
        """Fit trees on materialized, fully binned blocks and return their nodes in `TRAINED_NODE_SCHEMA`."""
        spark = blocks.sparkSession
        binning = self.binning
        roots = self._roots(specs)
        cardinalities = {
            binning.roles.features.index(name): len(values)
            for name, values in binning.categories.items()
        }
        layout = HistogramLayout(len(binning.classes), binning.bins + 2, cardinalities)
        n_cores = spark.sparkContext.defaultParallelism
        n_examples = sum(root.n_rows for root in roots)
        target_rows_per_task = max(
            n_examples // max(n_cores // 3, 3), MIN_PARTITION_ROWS
        )
        rows_per_task = min(target_rows_per_task, _max_rows_per_task(binning))

        path = new_scratch_path(spark, "subtrees")
        subtree_dfs = []
        with scratch_scope(spark):
            upper_nodes, small_nodes = split_large_nodes(
                blocks, layout, roots, rows_per_task
            )
            if small_nodes:
                n_tasks = min(
                    len(small_nodes),
                    max(
                        2 * n_cores,
                        math.ceil(
                            sum(node.n_rows for node in small_nodes) / rows_per_task
                        ),
                    ),
                )
                subtrees_df = write_table(
                    build_small_subtrees(blocks, layout, small_nodes, n_tasks), path
                )
                for root_row in subtrees_df.filter(
                    "is_top AND slot IS NOT NULL"
                ).collect():
                    upper_nodes[root_row.tree, root_row.node_no] = (
                        root_row.slot,
                        root_row.left_bins,
                    ), *upper_nodes[root_row.tree, root_row.node_no][1:]
                subtree_dfs.append(subtrees_df.filter("NOT is_top"))
        prune(upper_nodes)
        return union_all(
            [
                create_small_df(
                    spark, to_node_records(upper_nodes), TRAINED_NODE_SCHEMA
                ).coalesce(1),
                *subtree_dfs,
            ]
        )

    def _roots(self, specs: Mapping[int, FitSpec]) -> list[Node]:
        """Create one shared root node for each group of trees with the same rows and impurity measure."""
        criteria_by_root = {}
        for tree_id, (params, parts, held_out) in specs.items():
            criteria = StoppingCriteria(
                tree_id, params.max_depth, params.min_rows, params.min_gain
            )
            criteria_by_root.setdefault(
                (tuple(sorted(parts)), tuple(sorted(held_out)), params.impurity), []
            ).append(criteria)
        return [
            Node(
                ((parts, held_out),),
                1,
                min(sum(self.part_sizes[part] for part in parts), self.n_merged),
                root_criteria,
                impurity,
            )
            for (parts, held_out, impurity), root_criteria in criteria_by_root.items()
        ]

    def _blocks(self, rows: DataFrame, n_fits: int) -> DataFrame:
        projected_df = rows.select(CLASS_NO, "part_rows", *self.binning.slots.values())
        n_partitions = compute_partitions_per_fit(
            rows.sparkSession, self.n_merged, n_fits
        )
        block_rows = rows_per_block(self.binning.roles, len(self.part_sizes))
        if 2 * projected_df.rdd.getNumPartitions() > n_partitions:
            return checkpoint(
                pack_rows(projected_df.coalesce(n_partitions), block_rows)
            )
        block_rows = min(block_rows, math.ceil(self.n_merged / n_partitions))
        return checkpoint(pack_rows(projected_df, block_rows).repartition(n_partitions))

    def _group_wide(self, weighted_df: DataFrame, params: TreeParams) -> DataFrame:
        feature_by_slot = {self.binning.slots[name]: name for name in self.binning.wide}
        unpivoted_df = unpivot_categories(
            weighted_df, list(feature_by_slot), [CLASS_NO, "weight"]
        ).withColumnRenamed("column_name", "feature")
        return group_by_class(unpivoted_df, self.binning.bins, params.min_rows).replace(
            feature_by_slot, subset="feature"
        )

    def _grouped(self, rows: DataFrame, category_bins_df: DataFrame) -> DataFrame:
        """Replace each wide feature's category with its bin index."""
        binning = self.binning
        for name in binning.wide:
            slot = binning.slots[name]
            lookup_df = category_bins_df.filter(col("feature") == name).select(
                col("category").alias(slot), "bin"
            )
            rows = (
                lookup_join(rows, lookup_df, [slot])
                .withColumn(slot, coalesce("bin", lit(binning.bins)))
                .drop("bin")
            )
        return rows


def bin_rows(encoded: EncodedRows, merge_copies: bool = True) -> BinnedTable:
    """Fit bins on the encoded rows and materialize the binned rows as intermediate data."""
    spark = encoded.rows.sparkSession
    n_parts = encoded.n_parts
    binning, part_sizes = run_concurrently(
        spark, lambda: Binning.fit(encoded), encoded.part_sizes
    )
    if binning.wide:
        binned_df = binning.encode(encoded.rows, encoded.part.alias("part"))
        columns = [CLASS_NO, *binning.slots.values()]
        count_template = "count_if(part = {})" if merge_copies else "bigint(part = {})"
        part_rows = expr(
            f"array({', '.join(map(count_template.format, range(n_parts)))}) AS part_rows"
        )
        weighted_df = (
            binned_df.groupBy(*columns).agg(part_rows)
            if merge_copies
            else binned_df.select(*columns, part_rows)
        )
        materialized_df = materialize(weighted_df)
        return BinnedTable(
            binning, materialized_df, materialized_df.count(), part_sizes
        )

    n_rows = sum(part_sizes)
    block_rows = rows_per_block(encoded.roles, n_parts)
    n_partitions = compute_partitions_per_fit(spark, n_rows)
    blocks = encoded.blocks.coalesce(4 * n_partitions)
    if merge_copies:
        n_shards = max(n_partitions, math.ceil(n_rows / _max_rows_per_task(binning)))
        binned_blocks = binning.encode_blocks(blocks, n_parts, block_rows, n_shards)
    elif (
        n_rows > n_partitions * block_rows
        and 2 * blocks.rdd.getNumPartitions() > n_partitions
    ):
        binned_blocks = binning.encode_blocks(blocks, n_parts, block_rows)
    else:
        block_rows = min(block_rows, n_rows // n_partitions + 1)
        binned_blocks = binning.encode_blocks(blocks, n_parts, block_rows).repartition(
            n_partitions
        )
    materialized_df = checkpoint(binned_blocks)
    return BinnedTable(
        binning,
        materialized_df,
        materialized_df.agg(zeroifnull(F.sum("key"))).first()[0],
        part_sizes,
    )


def _max_rows_per_task(binning: Binning) -> int:
    return min(TASK_ROWS, MAX_CELLS_PER_TASK // len(binning.slots))


@contextmanager
def binned_table(
    rows: DataFrame,
    roles: ColumnRoles,
    bins: int = DEFAULT_NUM_BINS,
    part: Column | None = None,
    n_parts: int = 1,
    merge_copies: bool = True,
) -> Iterator[BinnedTable]:
    """Bin usable rows and keep them materialized until the context exits. `part` ranges from 0 to `n_parts` - 1."""
    spark = rows.sparkSession
    with ExitStack() as stack:
        with scratch_result(
            spark, lambda: EncodedRows.read(rows, roles, bins, part, n_parts)
        ) as encoded:
            table = stack.enter_context(
                scratch_result(spark, lambda: bin_rows(encoded, merge_copies))
            )
        yield table


def fit_binned_tree(
    rows: DataFrame,
    roles: ColumnRoles,
    params: TreeParams = TreeParams(),
    bins: int = DEFAULT_NUM_BINS,
) -> TreeModel:
    """Fit a single tree on usable rows. Categorical features are unordered and may have any cardinality."""
    with binned_table(rows, roles, bins) as table:
        return table.fit_model(params)
