"""Sending rows down trees without leaving the JVM.

The upper levels of a tree, which for most trees is all of it, travel inside the plan as constant arrays, so
scoring is a plain projection that also works on a stream. Any further levels are joined one at a time, by
broadcast or by shuffle as their measured size allows. Rows that have stopped are set aside before a shuffle.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tabletree.functions.columns import (
    as_text,
    finite,
    finite_array,
    floor_log2,
    add_columns_in_batches,
)
from tabletree.functions.constants import constant_array_sql, position_in_values
from tabletree.operators.grouping import union_all
from tabletree.operators.joins import is_broadcastable, lookup_join, estimate_row_bytes
from tabletree.operators.roles import ColumnRoles
from tabletree.sources.tables import materialize

RESULT_COLUMNS = ("node_no", "predicted", "confidence", "reached_leaf")
MAX_INLINE_BYTES = 8 * 2**20

_SPLIT_FIELDS = ("number_slot", "threshold", "text_slot", "left_values")
_RIGHT_BRANCH_PREDICATES = {
    "number_slot": "get(_numbers, {number_slot}) > {threshold}",
    "text_slot": "NOT array_contains({left_values}, get(_texts, {text_slot}))",
}
# The code of this many levels is still short enough for the JVM to compile as one method.
_LEVELS_PER_STEP = 5


def node_depth() -> Column:
    """The number of moves from the root to `node_no`."""
    return floor_log2(col("node_no"))


def ancestor_at_depth(depth: Column) -> Column:
    """The node at `depth` on the way to `node_no`, or that node itself if it lies higher."""
    return call_function(
        "shiftright", col("node_no"), greatest(node_depth() - depth, lit(0))
    )


def traverse_tree(
    rows: DataFrame,
    nodes: DataFrame,
    roles: ColumnRoles,
    by: str | None = None,
    keep_all: bool = False,
) -> DataFrame:
    """Add the `node_no` where each row stops, with its `predicted` class, `confidence` and `reached_leaf`.

    A row stops early where the tested value, the test or the child is missing. Without a root it gives no
    result, or a null one with `keep_all`. If `nodes` holds several trees, column `by` of both tables says which
    tree a row takes. Only the features that the trees test are read.
    """
    tree = (as_text(by) if by else lit("")).alias("_tree")
    nodes = nodes.filter("node_no >= 1").select(
        tree,
        "node_no",
        "feature",
        "threshold",
        "left_values",
        "prediction",
        "confidence",
    )
    level_bytes, tested = _get_tree_stats(
        nodes, [name for name in roles.features if name in rows.columns]
    )
    numeric = [name for name in roles.numeric if name in tested]
    categorical = [name for name in roles.categorical if name in tested]
    steps = _build_node_lookup(nodes, numeric, categorical)
    walkers = add_columns_in_batches(
        rows,
        tree,
        finite_array(rows, numeric).alias("_numbers"),
        array(*map(as_text, categorical)).cast("array<string>").alias("_texts"),
    )

    n_inline = max(
        1, sum(n_bytes <= MAX_INLINE_BYTES for n_bytes in accumulate(level_bytes))
    )
    joined = range(n_inline, len(level_bytes))
    kept = (*RESULT_COLUMNS, *_SPLIT_FIELDS) if joined else RESULT_COLUMNS
    walkers = _traverse_inline(
        walkers, steps.filter(_is_in_depth_range(0, n_inline - 1)), kept, keep_all
    )
    stopped = []
    for depth in joined:
        side = _branch_direction_sql(_RIGHT_BRANCH_PREDICATES).format(
            **{name: f"_node.{name}" for name in _SPLIT_FIELDS}
        )
        walkers = add_columns_in_batches(
            walkers, expr(f"shiftleft(_node.node_no, 1) + {side} AS _child")
        )
        if not is_broadcastable(level_bytes[depth]) and not rows.isStreaming:
            walkers = materialize(walkers)
            stopped.append(walkers.filter("_child IS NULL").drop("_child"))
            walkers = walkers.filter("_child IS NOT NULL")
        walkers = _traverse_by_join(
            walkers, steps.filter(_is_in_depth_range(depth, depth)), level_bytes[depth]
        )
    results = {name: col(f"_node.{name}") for name in RESULT_COLUMNS}
    return (
        union_all([*stopped, walkers])
        .withColumns(results)
        .drop("_tree", "_numbers", "_texts", "_node")
    )


def _branch_direction_sql(kinds: Iterable[str]) -> str:
    """SQL for 0 on the left and 1 on the right of these `kinds` of test, with the `_TEST_FIELDS` to be filled in.

    It is null if the row has to stop: at a leaf, or where the test or the value is missing.
    """
    return f"int(coalesce({', '.join([*map(_RIGHT_BRANCH_PREDICATES.get, kinds), 'NULL'])}))"


def _is_in_depth_range(first: int, last: int) -> Column:
    return col("node_no").between(2**first, 2 ** (last + 1) - 1)


def _get_tree_stats(
    nodes: DataFrame, features: Sequence[str]
) -> tuple[list[int], set[str]]:
    """The size of each level down to the first empty one, and those of `features` that some node tests."""
    known = when(position_in_values(col("feature"), features) > 0, col("feature"))
    levels = (
        nodes.select(
            node_depth().alias("depth"),
            estimate_row_bytes().alias("n_bytes"),
            known.alias("feature"),
        )
        .groupBy("depth")
        .agg(
            F.sum("n_bytes").alias("n_bytes"), collect_set("feature").alias("features")
        )
        .collect()
    )
    reachable = [
        level for depth, level in enumerate(sorted(levels)) if level.depth == depth
    ]
    return [level.n_bytes for level in reachable], {
        name for level in reachable for name in level.features
    }


def _build_node_lookup(
    nodes: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """The nodes with their results, and their tests in terms of a row's `_numbers` and `_texts`."""
    return nodes.select(
        "_tree",
        "node_no",
        col("prediction").alias("predicted"),
        "confidence",
        isnull("feature").alias("reached_leaf"),
        (position_in_values(col("feature"), numeric) - 1).alias("number_slot"),
        finite("threshold").alias("threshold"),
        (position_in_values(col("feature"), categorical) - 1).alias("text_slot"),
        array_compact("left_values").alias("left_values"),
    )


def _traverse_inline(
    walkers: DataFrame, steps: DataFrame, kept: Sequence[str], keep_all: bool
) -> DataFrame:
    """Add the struct `_node`, with the `kept` fields of the node among `steps` where each row stops."""
    types = dict(steps.dtypes)
    nodes = steps.toArrow().sort_by("node_no").to_pylist()
    places = {
        (node["_tree"], node["node_no"]): place for place, node in enumerate(nodes)
    }
    roots = [node["_tree"] for node in nodes if node["node_no"] == 1]
    levels = [
        list(level)
        for _, level in groupby(nodes, lambda node: node["node_no"].bit_length())
    ]

    def field(name: str, among: list[dict], first: int = 0) -> str:
        """SQL for a field of the row's node, null unless that is `among` the nodes that start at `first`."""
        return f"get({constant_array_sql((node[name] for node in among), types[name])}, _place - {first})"

    walkers = walkers.withColumn(
        "_place", position_in_values(col("_tree"), roots) - 1
    ).filter(f"{keep_all} OR _place >= 0")
    for depth, (level, first) in enumerate(
        zip(levels[:-1], accumulate(map(len, levels), initial=0)), 1
    ):
        children = (
            places.get((node["_tree"], 2 * node["node_no"] + side))
            for node in level
            for side in (0, 1)
        )
        kinds = [
            kind
            for kind in _RIGHT_BRANCH_PREDICATES
            if any(node[kind] not in (None, -1) for node in level)
        ]
        side = _branch_direction_sql(kinds).format(
            **{name: field(name, level, first) for name in _SPLIT_FIELDS}
        )
        place = f"coalesce(get({constant_array_sql(children, 'int')}, 2 * (_place - {first}) + {side}), _place)"
        if depth % _LEVELS_PER_STEP == 0 or depth == len(levels) - 1:
            # As in `computed_once`, the generator keeps these levels' code and expressions apart from what follows.
            place = f"explode(array({place}))"
        walkers = walkers.selectExpr("* EXCEPT (_place)", f"{place} AS _place")
    node = ", ".join(f"{field(name, nodes)} AS {name}" for name in kept)
    return walkers.selectExpr("* EXCEPT (_place)", f"struct({node}) AS _node")


def _traverse_by_join(walkers: DataFrame, level: DataFrame, n_bytes: int) -> DataFrame:
    """Move each row's `_node` to its `_child` on `level`, if it has one there."""
    fields = struct(*RESULT_COLUMNS, *_SPLIT_FIELDS)
    children = level.select(
        "_tree", col("node_no").alias("_child"), fields.alias("_next")
    )
    moved = lookup_join(walkers, children, ["_tree", "_child"], n_bytes=n_bytes)
    return moved.withColumn("_node", coalesce("_next", "_node")).drop("_child", "_next")
