"""Batched shuffling of hashes.

A corpus has about as many windows as words, so one shuffle row per window would be many times the size of the text.
Instead, each hash is reduced to an *address*: a shard id and a 32-bit key within that shard. All keys sent from one
block of documents to one shard are packed into a single row, a *message*, at four bytes per key.

The number of shards grows with the corpus, so a shard always fits in one task and the address collision probability
per hash stays below one in a thousand. Jobs that need a lower collision rate send additional hash bits.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tabletree.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    row_sums,
    run_offsets,
    to_binary,
)


def message_schema(*value_columns: str) -> str:
    """Return the DDL schema for messages with the given per-key value columns."""
    return ", ".join(
        [
            "block long, shard long",
            *(f"{name} binary" for name in ("key", *value_columns)),
        ]
    )


def hashes_to_addresses(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to an address, with the shard id in the upper 32 bits and the key in the lower 32."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def build_messages(block: int, addresses: np.ndarray, **values: np.ndarray) -> pa.Table:
    """Build one message per shard in `addresses`, which must be sorted by shard."""
    shard_ids = (addresses >> 32).astype(np.int64)
    offsets = run_offsets(shard_ids)
    header = {
        "block": np.full(len(offsets) - 1, block),
        "shard": shard_ids[offsets[:-1]],
    }
    payload = {"key": addresses.astype(np.uint32), **values}
    return pa.table(
        header | {name: to_binary(column, offsets) for name, column in payload.items()}
    )


def unpack_values(messages: pa.Table, column_name: str, dtype: type) -> np.ndarray:
    """Unpack a binary column of all messages into one flat array."""
    return from_binary(messages[column_name], dtype)[0]


def expand_per_key(messages: pa.Table, column_name: str) -> np.ndarray:
    """Repeat each message's `block` or `shard` value once per key."""
    return np.repeat(
        messages[column_name].to_numpy(),
        np.diff(from_binary(messages["key"], np.uint32)[1]),
    )


def unpack_addresses(messages: pa.Table) -> np.ndarray:
    """Return the address of each key in the messages."""
    return expand_per_key(messages, "shard").astype(np.uint64) << 32 | unpack_values(
        messages, "key", np.uint32
    )


def build_replies(
    messages: pa.Table, mask: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Build replies that return the keys selected by `mask`, with their values, to their source blocks."""
    keys, offsets = from_binary(messages["key"], np.uint32)
    sizes = row_sums(mask, offsets)
    payload = {
        name: to_binary(column[mask], sizes_to_offsets(sizes))
        for name, column in {"key": keys, **values}.items()
    }
    return pa.table(
        {"block": messages["block"], "shard": messages["shard"], **payload}
    ).filter(sizes > 0)


def lookup_values(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up the value of each query key, defaulting to 0. `keys` must be unique."""
    return np.append(values, np.zeros(1, values.dtype))[
        pd.Index(keys).get_indexer(query_keys)
    ]


def apply_per_shard(
    messages: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group the messages by shard and apply `func` to each group."""
    return messages.groupBy("shard").applyInArrow(lambda group: func(group), schema)
