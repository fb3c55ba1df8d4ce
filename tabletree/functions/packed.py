"""Helpers for rows serialized as blocks of arrays, which are much faster to scan than individual rows.

This module is pickled by value for the executors, so it imports nothing from the package.
"""

import heapq
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, takewhile
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, get, lit

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CELLS = 4_000_000
PACKED_SCHEMA = "key bigint, data binary"
_BATCH_BYTES = 4 * 2**20


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into Arrow tables of roughly `target_rows` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix of shape (list length, number of lists)."""
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1)
        .T.copy()
    )


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def serialize(item: Any) -> bytes:
    """Pickle an item, typically a collection of arrays, into a single binary value."""
    return pickle.dumps(item, pickle.HIGHEST_PROTOCOL)


def serialize_batches(items: Iterable[tuple[int, Any]]) -> Iterator[pa.RecordBatch]:
    """Serialize (key, item) pairs into small record batches with `PACKED_SCHEMA`."""
    keys, data, n_bytes = [], [], 0
    for key, item in items:
        keys.append(key)
        data.append(serialize(item))
        n_bytes += len(data[-1])
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"key": keys, "data": data})
            keys, data, n_bytes = [], [], 0
    if keys:
        yield pa.record_batch({"key": keys, "data": data})


def deserialize(data: bytes) -> Any:
    """Deserialize a single item written by `serialize_batches`."""
    return pickle.loads(data)


def deserialize_batches(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Any]:
    """Deserialize the items written by `serialize_batches`, discarding their keys."""
    return (
        deserialize(payload.as_buffer())
        for batch in batches
        for payload in batch["data"]
    )


def repartition_by_load(
    packed_df: DataFrame, sizes: Sequence[int], n_tasks: int
) -> DataFrame:
    """Repartition serialized blocks to balance task load, sorting each partition by `key`, an index into `sizes`.

    Keys are assigned largest first to the least-loaded task. Hash partitioning could co-locate large keys, causing skew.
    """
    loads = [(0, task) for task in range(n_tasks)]
    task_by_key = [0] * len(sizes)
    for key in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        load, task_by_key[key] = loads[0]
        heapq.heapreplace(loads, (load + sizes[key], task_by_key[key]))
    task = get(from_json(lit(str(task_by_key)), "array<int>"), col("key").cast("int"))
    return (
        packed_df.withColumn("task", task)
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("key")
    )


def iter_key_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Any]]]:
    """Yield each key and its deserialized items from the sorted output of `repartition_by_load`."""
    pairs = (
        pair
        for batch in batches
        for pair in zip(batch["key"].to_pylist(), batch["data"])
    )
    for key, group in groupby(pairs, lambda pair: pair[0]):
        yield key, (deserialize(payload.as_buffer()) for _, payload in group)


def route_rows_by_path(
    paths: Sequence[tuple], get_root_rows: Callable, goes_right: Callable
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (path index, rows) for each path that matches rows in a block. Shared prefixes are evaluated once.

    A path is a root followed by (split, side) pairs. `get_root_rows(root)` returns the rows at that root, and
    `goes_right(rows, *split)` returns a mask of the rows routed to the right child.
    """
    prev_path, row_stack = (), []
    for path_idx in sorted(range(len(paths)), key=paths.__getitem__):
        path = paths[path_idx]
        del row_stack[
            sum(
                takewhile(
                    bool,
                    (step == prev_step for step, prev_step in zip(path, prev_path)),
                )
            ) :
        ]
        row_stack = row_stack or [get_root_rows(path[0])]
        for split, side in path[len(row_stack) :]:
            right_mask = goes_right(row_stack[-1], *split)
            row_stack.append(
                row_stack[-1].compress(right_mask if side else ~right_mask)
            )
        prev_path = path
        if len(row_stack[-1]):
            yield path_idx, row_stack[-1]
