"""Block storage for multi-pass corpus jobs that join corpus-wide statistics back to each document.

Blocks are stored as a bucketed table in shared storage. Replies are shuffled to the blocks, so the text is never
reshuffled. Blocks survive executor loss, and every row has a stable `row_no` that distinguishes rows with duplicate ids.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, monotonically_increasing_id, when

from tabletree.llm.arrays import sizes_to_offsets
from tabletree.llm.parcels import (
    hashes_to_addresses,
    apply_per_shard,
    message_schema,
    build_replies,
    build_messages,
    unpack_values,
)
from tabletree.llm.texts import sanitize_text
from tabletree.sources.storage import new_scratch_path
from tabletree.sources.tables import create_small_df, ensure_min_partitions

BLOCK_BYTES = 6 * 2**20
_ROW_BYTES = 32
# monotonically_increasing_id() stores the partition id above this many low-order bits.
_PARTITION_SHIFT = 33

BlockFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class Blocks:
    """Materialized `rows` with `block`, `row_no`, `doc_id`, `text` and the original `columns` as `c0`, `c1`, etc."""

    rows: DataFrame
    count: int
    columns: Sequence[str]

    @classmethod
    def store(cls, docs: DataFrame) -> "Blocks":
        """Write the documents, splitting each partition into blocks of about `BLOCK_BYTES`."""
        columns = docs.columns
        renamed_df = ensure_min_partitions(
            docs.toDF(*(f"c{i}" for i in range(len(columns))))
        )
        id_col, text_col = (f"c{columns.index(name)}" for name in ("doc_id", "text"))
        new_cols = {
            "doc_id": col(id_col).cast("long"),
            "text": sanitize_text(text_col),
            "row_no": monotonically_increasing_id(),
        }
        df = (
            renamed_df.withColumns(new_cols)
            .withColumn(text_col, isnotnull(text_col))
            .withColumn("block", col("row_no"))
        )
        bucketed_df = _materialize_bucketed(
            df.mapInArrow(_make_block_splitter(BLOCK_BYTES), df.schema),
            _choose_bucket_count(renamed_df),
        )
        return cls(
            bucketed_df, max(1, bucketed_df.select("block").distinct().count()), columns
        )

    def apply(
        self,
        function: BlockFunction,
        schema: str,
        replies: DataFrame | None = None,
        originals: bool = False,
    ) -> DataFrame:
        """Call `function` with each block's rows, sorted by `doc_id` and `row_no`, and that block's replies.

        If `originals` is true, `function` must return one row per input row, and the original columns are appended.
        """
        passthrough_cols = (
            [f"c{i}" for i in range(len(self.columns))] if originals else []
        )
        df = self.rows.select("block", "row_no", "doc_id", "text", *passthrough_cols)
        if replies is None:
            replies = create_small_df(df.sparkSession, [], message_schema())

        def process_block(block: pa.Table, parcels: pa.Table) -> pa.Table:
            block = block.sort_by([("doc_id", "ascending"), ("row_no", "ascending")])
            result = function(block, parcels)
            return pa.table(
                [*result.columns, *block.select(passthrough_cols).columns],
                [*result.column_names, *passthrough_cols],
            )

        output_schema = create_small_df(df.sparkSession, [], schema).schema
        for name in passthrough_cols:
            output_schema.add(df.schema[name])
        return (
            df.groupBy("block")
            .cogroup(replies.groupBy("block"))
            .applyInArrow(process_block, output_schema)
        )

    def restore(self, df: DataFrame, text: Column) -> DataFrame:
        """Restore the original columns of `df`, replacing each non-null text with `text`."""
        text_index = self.columns.index("text")
        updated_df = df.withColumn(f"c{text_index}", when(col(f"c{text_index}"), text))
        return updated_df.select(
            *(col(f"c{i}").alias(name) for i, name in enumerate(self.columns))
        )

    def count_shared(
        self,
        hash_fn: Callable[[pa.Table, pa.Table], np.ndarray],
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Count hashes across the corpus and return, per block, the `count` of its addresses that occur more than once.

        Counts are pre-aggregated per block, so even a hash in every document adds only one key per block to its shard.
        """
        shards = self.count

        def count_block_hashes(block: pa.Table, parcels: pa.Table) -> pa.Table:
            addresses, counts = np.unique(
                hashes_to_addresses(hash_fn(block, parcels), shards), return_counts=True
            )
            return build_messages(
                get_block_id(block), addresses, count=counts.astype(np.float32)
            )

        schema = message_schema("count")
        return apply_per_shard(
            self.apply(count_block_hashes, schema, replies),
            _sum_duplicate_counts,
            schema,
        )


def get_block_id(block: pa.Table) -> int:
    """Return the id of the block these rows belong to."""
    return block["block"][0].as_py()


def _sum_duplicate_counts(parcels: pa.Table) -> pa.Table:
    codes, _ = pd.factorize(unpack_values(parcels, "key", np.uint32))
    totals = np.bincount(codes, unpack_values(parcels, "count", np.float32)).astype(
        np.float32
    )[codes]
    return build_replies(parcels, totals > 1, count=totals)


def _make_block_splitter(
    block_bytes: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + sizes_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            partition_base = (
                batch["row_no"].to_numpy() >> _PARTITION_SHIFT << _PARTITION_SHIFT
            )
            yield batch.drop_columns("block").append_column(
                "block", pa.array(partition_base + offsets[:-1] // block_bytes)
            )
            bytes_seen = offsets[-1]

    return assign_block_ids


def _choose_bucket_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    target_buckets = max(
        df.rdd.getNumPartitions(), int(conf.get("spark.sql.shuffle.partitions"))
    )
    return min(target_buckets, int(conf.get("spark.sql.sources.bucketing.maxBuckets")))


def _materialize_bucketed(df: DataFrame, n_buckets: int) -> DataFrame:
    """Write `df` bucketed by block and read it back.

    Spark only supports bucketing for catalog tables. The entry is only needed to open the files, so it is dropped
    immediately.
    """
    spark = df.sparkSession
    table_name = f"text_blocks_{uuid.uuid4().hex}"
    options = {"path": new_scratch_path(spark, "blocks"), "compression": "zstd"}
    df.write.bucketBy(n_buckets, "block").saveAsTable(table_name, "parquet", **options)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
