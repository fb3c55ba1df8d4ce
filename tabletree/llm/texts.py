"""Utilities for passing text to Arrow functions in size-bounded slices and tokenizing it into words."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tabletree.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    row_sums,
    run_offsets,
)
from tabletree.sources.tables import ensure_min_partitions

SLICE_BYTES = 2 * 2**20


def sanitize_text(name: str = "text") -> Column:
    """Cast the column to valid UTF-8, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, with enough partitions to use every core."""
    return ensure_min_partitions(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
        )
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size is at most `limit` plus the size of their last row."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of their `text` column. Individual texts are never split."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit)
        )


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices sized by the string or list lengths in its first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(columns[0].type)
            else pc.binary_length
        )
        slices = list(
            slice_by_size(length_func(columns[0]).fill_null(0).to_numpy(), limit)
        ) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    # Catalyst inlines a deterministic UDF into each filter on its result, which would evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


@dataclass(frozen=True)
class Words:
    """A batch of texts split on ASCII whitespace and dictionary-encoded as `codes` into a `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize `texts`, which must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            offsets - np.searchsorted(empty_idx, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return row_sums(
            vocabulary_values.to_numpy(zero_copy_only=False)[self.codes], self.offsets
        )

    def remaining(self) -> np.ndarray:
        """Count the words from each position to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:].astype(np.int32), self.counts) - np.arange(
            len(self.codes), dtype=np.int32
        )

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digest = xxhash.xxh3_64_intdigest
        return np.array([digest(entry, seed) for entry in entries], np.uint64)

    def window_hashes(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each position, truncated at the end of its text."""
        word_hashes = self.vocabulary_hashes(seed)[self.codes]
        remaining = self.remaining()
        ngram_hashes = word_hashes.copy()
        for shift in range(1, length):
            ngram_hashes *= GOLDEN_GAMMA
            np.add(
                ngram_hashes[:-shift],
                word_hashes[shift:],
                out=ngram_hashes[:-shift],
                where=remaining[:-shift] > shift,
            )
        return mix64(ngram_hashes)
