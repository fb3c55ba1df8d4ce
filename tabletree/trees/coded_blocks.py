"""Dictionary-encoded blocks of training rows, which allow binning without rescanning the source data.

This module is pickled by value for the executors, as is everything it imports from the package.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tabletree.functions.packed import (
    PACKED_SCHEMA,
    downcast_integers,
    coalesce_batches,
    serialize,
    serialize_batches,
    deserialize,
    deserialize_batches,
)
from tabletree.functions.value_counts import distinct_values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENCODED_BLOCK_SCHEMA = "part_sizes array<bigint>, listed array<array<string>>, value_counts binary, codes binary"
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def code_blocks(
    rows: DataFrame,
    n_texts: int,
    n_parts: int,
    n_listed: int,
    block_rows: int,
    problem: str,
) -> DataFrame:
    """Dictionary-encode `rows` into blocks.

    The input columns are the part, then `n_texts` string columns starting with the class, then the numeric columns.
    `listed` holds all of a block's classes and the first `n_listed` distinct values of each other string column.
    A null or non-finite value raises a `ValueError` with the message `problem`.
    """

    def dictionary_encode_strings(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Encode each batch on arrival, to keep few strings in memory and overlap with Spark's work on the next one."""
        part, *columns = batch.columns
        encoded_strings = [column.dictionary_encode() for column in columns[:n_texts]]
        return pa.record_batch(
            [part, *encoded_strings, *columns[n_texts:]], batch.column_names
        )

    def extract_dictionary_and_codes(
        column: pa.ChunkedArray,
    ) -> tuple[list[str], np.ndarray]:
        encoded = column.combine_chunks()
        dictionary = [
            value.decode(errors="replace")
            for value in encoded.dictionary.cast(pa.large_binary()).to_pylist()
        ]
        return dictionary, downcast_integers(encoded.indices.to_numpy())

    def encode_block(table: pa.Table) -> pa.RecordBatch:
        encoded_numerics = list(map(distinct_values, table.columns[1 + n_texts :]))
        if any(column.null_count for column in table.columns) or not all(
            np.isfinite(encoded[0]).all() for encoded in encoded_numerics
        ):
            raise ValueError(problem)
        parts = downcast_integers(table.column(0).to_numpy())
        encoded_strings = list(
            map(extract_dictionary_and_codes, table.columns[1 : 1 + n_texts])
        )
        columns = {
            "part_sizes": [np.bincount(parts, minlength=n_parts).tolist()],
            "listed": [
                [
                    encoded_strings[0][0],
                    *(
                        sorted(set(dictionary))[:n_listed]
                        for dictionary, _ in encoded_strings[1:]
                    ),
                ]
            ],
            "value_counts": [
                serialize([(values, counts) for values, counts, _ in encoded_numerics])
            ],
            "codes": [
                serialize(
                    (
                        parts,
                        encoded_strings,
                        [codes for _, _, codes in encoded_numerics],
                    )
                )
            ],
        }
        return pa.record_batch(columns)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            encode_block,
            coalesce_batches(map(dictionary_encode_strings, batches), block_rows),
        )

    return rows.mapInArrow(encode_partition, _ENCODED_BLOCK_SCHEMA)


def bin_blocks(
    encoded_df: DataFrame,
    index_maps: Sequence[Mapping[str, int]],
    edges: Sequence[Sequence[float]],
    feature_indices: Sequence[int],
    n_parts: int,
    block_rows: int,
    n_shards: int | None,
) -> DataFrame:
    """Convert encoded blocks to the binned blocks that `levels` reads, each with its row count as `key`.

    String columns are mapped through `index_maps` and numeric columns are binned by `edges`. `feature_indices` gives
    the features' positions among those columns. If `n_shards` is set, rows are deduplicated within each block, then
    hash-partitioned into that many shards and deduplicated again.
    """

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for value_counts, serialized_codes in zip(
                batch["value_counts"], batch["codes"]
            ):
                parts, encoded_strings, numeric_codes = deserialize(
                    serialized_codes.as_buffer()
                )
                columns = [
                    downcast_integers(
                        np.array([index_map[value] for value in dictionary])
                    ).take(codes)
                    for index_map, (dictionary, codes) in zip(
                        index_maps, encoded_strings
                    )
                ]
                for feature_edges, (values, _), codes in zip(
                    edges, deserialize(value_counts.as_buffer()), numeric_codes
                ):
                    columns.append(
                        downcast_integers(
                            np.searchsorted(feature_edges, values) + 1
                        ).take(codes)
                    )
                part_rows = (parts == np.arange(n_parts)[:, None]).view(np.uint8)
                yield np.stack(
                    [columns[column_index] for column_index in feature_indices]
                ), columns[0], part_rows

    def split_into_blocks(tables: Iterable[tuple]) -> Iterator[tuple[int, list]]:
        for arrays in tables:
            for start in range(0, len(arrays[1]), block_rows):
                block = [array[..., start : start + block_rows] for array in arrays]
                yield len(block[1]), block

    def shard_by_hash(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list]]:
        for block in bin_batches(batches):
            hashes, arrays = _merged(*block)
            shards, starts = np.unique(
                (hashes >> 32) * n_shards >> 32, return_index=True
            )
            for shard, start, end in zip(
                shards.tolist(), starts, [*starts[1:], len(hashes)]
            ):
                yield shard, [array[..., start:end] for array in arrays]

    def deduplicate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if arrays := [
            np.concatenate(chunks, axis=-1)
            for chunks in zip(*deserialize_batches(batches))
        ]:
            yield from serialize_batches(split_into_blocks([_merged(*arrays)[1]]))

    encoded_df = encoded_df.select("value_counts", "codes")
    if n_shards is None:
        return encoded_df.mapInArrow(
            lambda batches: serialize_batches(split_into_blocks(bin_batches(batches))),
            PACKED_SCHEMA,
        )
    sharded_df = encoded_df.mapInArrow(
        lambda batches: serialize_batches(shard_by_hash(batches)), PACKED_SCHEMA
    )
    return sharded_df.repartitionById(n_shards, sharded_df.key.cast("int")).mapInArrow(
        deduplicate_partition, PACKED_SCHEMA
    )


def _merged(
    bins: np.ndarray, classes: np.ndarray, part_rows: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Deduplicate rows, summing their weights, and return the hashes and rows in ascending hash order.

    Rows with equal hashes are compared by value, so a hash collision never merges different rows.
    """
    hashes = classes.astype(np.uint64) * _HASH_FACTOR
    for column in bins:
        hashes += column
        hashes *= _HASH_FACTOR
    sort_indices = hashes.argsort()
    hashes = hashes.take(sort_indices)
    is_group_end = np.ones(len(sort_indices), bool)
    hash_matches = np.flatnonzero(hashes[:-1] == hashes[1:])
    current_indices = sort_indices.take(hash_matches)
    next_indices = sort_indices.take(hash_matches + 1)
    is_group_end[hash_matches] = np.any(
        [
            column.take(current_indices) != column.take(next_indices)
            for column in (classes, *bins)
        ],
        axis=0,
    )
    group_ends = np.flatnonzero(is_group_end)
    weight_sums = [
        downcast_integers(
            np.diff(
                weights.take(sort_indices).cumsum(dtype=np.int64).take(group_ends),
                prepend=0,
            )
        )
        for weights in part_rows
    ]
    unique_indices = sort_indices.take(group_ends)
    return hashes.take(group_ends), (
        bins.take(unique_indices, axis=1),
        classes.take(unique_indices),
        np.stack(weight_sums),
    )
