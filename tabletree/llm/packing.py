"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

Only a histogram of chunk lengths is collected to build the plan (see `packing_plan`). Chunks are then numbered in
order of length and joined to the plan to find their placement. Token ids are stored as binary values of
little-endian unsigned 32-bit integers.
"""

import json
import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct
from tokenizers import Tokenizer

from tabletree.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    offsets_to_row_indices,
    to_binary,
)
from tabletree.llm.packing_plan import PackingPattern, plan_sequences
from tabletree.llm.texts import select_id_and_text, slice_text_batches
from tabletree.operators.joins import lookup_join
from tabletree.operators.ordering import with_position
from tabletree.sources.storage import read_bytes
from tabletree.sources.tables import materialize, create_small_df

SEQUENCE_TOKENS = 2048
_SLICE_BYTES = 8 * 2**20
_WORD_CACHE_BYTES = 32 * 2**20
_LINE_WORDS = 128
_SPACE = ord(" ")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and return its chunks: `doc_id`, `piece`, `start`, `length` and `ids`.

    A document of at most `capacity` tokens is one chunk. A longer one is split so that the first chunk holds the
    remainder and the rest are full. A null or empty text yields one chunk containing only `end_id`. Duplicate rows
    and rows with null ids each produce their own chunks.
    """
    spark = docs.sparkSession
    # Safe to broadcast: the vocabulary size does not depend on the corpus.
    definition = spark.sparkContext.broadcast(read_bytes(spark, tokenizer_path))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(
        partial(_chunk_batches, definition, capacity, end_id), schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` in that sequence, with no gaps between chunks.

    Other columns are passed through, so omit `ids` if only the layout is needed. Chunks of equal length are placed in
    order of `doc_id` and `piece`. They are numbered per range partition, so a very common length does not cause skew.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    plan = plan_sequences(dict(chunks.groupBy("length").count().collect()), capacity)
    schema = "length long, first long, count long, each long, first_sequence long, first_offset long"
    placements = create_small_df(chunks.sparkSession, _places(plan), schema)

    nested = chunks.select("length", struct("*").alias("row"))
    numbered, _ = with_position(nested, ["length", "row.doc_id", "row.piece"])
    assigned = lookup_join(numbered, placements, ["length"], "inner").filter(
        "row_pos >= first AND row_pos < first + count"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (row_pos - first) DIV each AS sequence_id",
        "first_offset + (row_pos - first) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, and its chunks' `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = "aggregate(parts.ids, X'', (ids, part) -> concat(ids, part)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", ids, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _places(plan: Sequence[PackingPattern]) -> list[dict[str, int]]:
    """Return the range of chunk positions assigned to each length in each pattern."""
    placements, sequence_id = [], 0
    for pattern in plan:
        offset = 0
        for length, per_sequence in pattern.pieces.items():
            location = {"first_sequence": sequence_id, "first_offset": offset}
            placements.append(
                {
                    "length": length,
                    "each": per_sequence,
                    "count": per_sequence * pattern.times,
                    **location,
                }
            )
            offset += per_sequence * length
        sequence_id += pattern.times
    placements.sort(key=lambda placement: placement["length"])
    starts = sizes_to_offsets(
        np.array([placement["count"] for placement in placements], np.int64)
    ).tolist()
    return [
        placement | {"first": start} for placement, start in zip(placements, starts)
    ]


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word when doing so cannot change the output."""

    def __init__(self, definition: bytes):
        # A task has one core, so the tokenizer's own threads would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._known_words = self._known_ids = pa.array([], pa.binary())
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = None
        if _splits_before_words(config := json.loads(definition)):
            sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            sizes |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self._token_bytes = np.zeros(max(sizes) + 1, np.int32)
            self._token_bytes[list(sizes)] = list(sizes.values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the texts, and their row offsets."""
        if self._token_bytes is None:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), sizes_to_offsets(np.array([*map(len, encoded)]))
        data, offsets = from_binary(texts, np.uint8)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()
        ids, word_offsets = from_binary(
            self._recall_or_encode(words.dictionary).take(words.indices), np.uint32
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _recall_or_encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, caching new words for later batches until the cache is full."""
        cache_indices = pc.index_in(words, self._known_words)
        new_words = words.filter(cache_indices.is_null())
        new_ids = to_binary(*self._encode_words(new_words))
        ids = pc.replace_with_mask(
            self._known_ids.take(cache_indices), cache_indices.is_null(), new_ids
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _WORD_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Join words into lines and tokenize them. A text's first word has no leading boundary, so it starts a line."""
        data, offsets = from_binary(words, np.uint8)
        starts_line = ~_find_word_boundaries(data)[offsets] | (
            np.diff(offsets, append=0) < 2
        )
        starts_line[::_LINE_WORDS] = True
        lines = to_binary(data, offsets[starts_line]).cast(pa.string()).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids, lines)), np.uint32)
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _splits_before_words(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which always splits before a word's leading space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer.items()
        and model["type"] == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking spaces followed by a character that cannot be whitespace."""
    # The UTF-8 lead bytes of control characters and of all whitespace characters.
    may_be_whitespace = np.isin(
        np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
    )
    spaces = np.flatnonzero(data[:-1] == _SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~may_be_whitespace[data[spaces + 1]]
    return is_boundary


def _chunk_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        encoder = encoder or _CachingEncoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        sizes = np.diff(offsets) + 1
        chunk_offsets = sizes_to_offsets(-(-sizes // capacity))
        rows = offsets_to_row_indices(chunk_offsets)
        chunk_idx = np.arange(len(rows)) - chunk_offsets[rows]
        end = (sizes[rows] - 1) % capacity + 1 + chunk_idx * capacity
        start = np.maximum(end - capacity, 0)
        columns = [
            batch["doc_id"].take(rows),
            chunk_idx.astype(np.int32),
            start,
            end - start,
        ]
        columns.append(to_binary(ids, sizes_to_offsets(end - start)))
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
