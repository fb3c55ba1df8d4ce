"""Passage-level deduplication by iterative window doubling, keeping the first occurrence in the corpus.

A window of words can only repeat if both of its halves do. All short windows are counted first, then only repeated
ones are doubled in length and counted again, until no candidates remain or the target length is reached. Only the
first level shuffles a key for every word; later levels shuffle keys for repeated text only.

Intermediate levels compare short keys, which allows false positives but no false negatives. The final level
compares fingerprints: 64 bits within a block, and over 96 bits across blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabletree.llm.arrays import (
    combine_hashes,
    window_coverage_mask,
    from_binary,
    sizes_to_offsets,
    row_sums,
    to_binary,
    to_contiguous_array,
)
from tabletree.llm.blocks import Blocks, get_block_id
from tabletree.llm.parcels import (
    hashes_to_addresses,
    apply_per_shard,
    message_schema,
    expand_per_key,
    build_replies,
    build_messages,
    unpack_values,
    unpack_addresses,
)
from tabletree.llm.texts import Words
from tabletree.sources.tables import materialize

WINDOW_WORDS = 20
# Shorter windows repeat by chance so often that counting them would prune few candidates.
SHORTEST_LEVEL = 5

_FINGERPRINT_SEED = 1
_WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class Level:
    """One doubling level: windows of `first * 2**doublings` words, hash-partitioned across `shards`."""

    first: int
    doublings: int
    shards: int

    @property
    def length(self) -> int:
        """The number of words in a window."""
        return self.first << self.doublings

    def doubled(self, times: int = 1) -> "Level":
        """Return the level after `times` more doublings."""
        return Level(self.first, self.doublings + times, self.shards)

    def hashes(self, words: Words, seed: int = 0) -> np.ndarray:
        """Hash the window starting at each word. The hash is undefined if the window runs past the end of its text."""
        hashes = words.window_hashes(self.first, seed)
        for step in range(self.doublings):
            hashes = combine_hashes(hashes, np.roll(hashes, -(self.first << step)))
        return hashes

    def candidates(
        self, words: Words, repeated_halves: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and hashes of windows whose halves both repeat, or of all windows at the first level."""
        starts = np.flatnonzero(words.remaining() >= self.length)
        if not self.doublings:
            return starts, self.hashes(words)[starts]
        half_hashes = self.doubled(-1).hashes(words)
        half_length = self.length // 2
        is_repeated = pd.Index(hashes_to_addresses(half_hashes, self.shards)).isin(
            unpack_addresses(repeated_halves)
        )
        starts = starts[is_repeated[starts] & is_repeated[starts + half_length]]
        return starts, combine_hashes(
            half_hashes[starts], half_hashes[starts + half_length]
        )


def find_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate passages and return `doc_id`, `n_words`, `n_removed` and `kept_text` for each row.

    A word is removed if it is covered by a sequence of `window` words that also starts earlier, either in a document
    with a smaller id or in the same document. Windows are matched against the original input, before any removal.
    Retained words keep their trailing whitespace, and texts without repeats are returned unchanged.

    Null text is treated as empty, and null ids sort last. Ties on id are broken by read order, so only the first of
    several duplicate rows keeps its text. Texts are processed in full regardless of length.
    """
    deduplicated_df = _deduplicate_passages(
        Blocks.store(docs.select("doc_id", "text")), window, originals=False
    )
    return deduplicated_df.select("doc_id", "n_words", "n_removed", "kept_text")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate texts as in `find_repeats`, keeping all columns. Drop documents whose words are all removed."""
    blocks = Blocks.store(docs)
    deduplicated_df = _deduplicate_passages(blocks, window, originals=True)
    return blocks.restore(
        deduplicated_df.where("n_removed = 0 OR n_removed < n_words"), col("kept_text")
    )


def longest_repeats(docs: DataFrame, first: int = SHORTEST_LEVEL) -> DataFrame:
    """Return each row's `doc_id` and `repeat_words`, the window length of its highest level with a repeat, or 0.

    Doubling continues until no candidates remain, so the row's longest repeated passage is less than twice that
    length. Use the results to choose a `window`. Short-key collisions put a few rows per thousand one level too high.
    """
    blocks = Blocks.store(docs.select("doc_id", "text"))
    lengths_df = blocks.rows.select(
        "row_no", "doc_id", lit(0).cast("long").alias("repeat_words")
    )
    for level, repeated in _iter_repeat_levels(blocks, first):
        schema = "row_no long, doc_id long, repeat_words long"
        lengths_df = lengths_df.union(
            blocks.apply(partial(_find_rows_with_repeats, level), schema, repeated)
        )
    return (
        lengths_df.groupBy("row_no", "doc_id")
        .agg(F.max("repeat_words").alias("repeat_words"))
        .drop("row_no")
    )


def _iter_repeat_levels(
    blocks: Blocks, first: int, length_limit: float = np.inf
) -> Iterator[tuple[Level, DataFrame]]:
    """Yield each level shorter than `length_limit` with its repeated windows, stopping after the first with none."""
    level = Level(first, 0, blocks.count)
    repeated = None
    while level.length < length_limit and (repeated is None or not repeated.isEmpty()):
        repeated = materialize(
            blocks.count_shared(partial(_hash_candidates, level), repeated).drop(
                "count"
            )
        )
        yield level, repeated
        level = level.doubled()


def _deduplicate_passages(blocks: Blocks, window: int, originals: bool) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    final_level = Level(window, 0, blocks.count)
    while final_level.first % 2 == 0 and final_level.first // 2 >= SHORTEST_LEVEL:
        final_level = Level(
            final_level.first // 2, final_level.doublings + 1, final_level.shards
        )

    repeated_halves = [
        None,
        *(
            repeated
            for _, repeated in _iter_repeat_levels(blocks, final_level.first, window)
        ),
    ][-1]
    occurrences_df = blocks.apply(
        partial(_emit_first_occurrences, final_level),
        message_schema("fingerprint", "doc_id"),
        repeated_halves,
    )
    duplicates_df = apply_per_shard(
        occurrences_df, _flag_later_occurrences, message_schema("fingerprint")
    ).drop("key")
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return blocks.apply(
        partial(_remove_block_repeats, final_level), schema, duplicates_df, originals
    )


def _hash_candidates(
    level: Level, block: pa.Table, repeated_halves: pa.Table
) -> np.ndarray:
    return level.candidates(
        Words.of(to_contiguous_array(block["text"])), repeated_halves
    )[1]


def _find_rows_with_repeats(
    level: Level, block: pa.Table, repeated: pa.Table
) -> pa.Table:
    words = Words.of(to_contiguous_array(block["text"]))
    is_repeated = pd.Index(hashes_to_addresses(level.hashes(words), level.shards)).isin(
        unpack_addresses(repeated)
    )
    rows = block.filter(
        row_sums(is_repeated & (words.remaining() >= level.length), words.offsets) > 0
    )
    return rows.select(["row_no", "doc_id"]).append_column(
        "repeat_words", pa.array(np.full(len(rows), level.length))
    )


def _emit_first_occurrences(
    level: Level, block: pa.Table, repeated_halves: pa.Table
) -> pa.Table:
    """Build messages for the first occurrence of each candidate window in the block."""
    words = Words.of(to_contiguous_array(block["text"]))
    starts, hashes = level.candidates(words, repeated_halves)
    fingerprints = level.hashes(words, _FINGERPRINT_SEED)[starts]
    addresses = hashes_to_addresses(hashes, level.shards)
    first_indices = np.flatnonzero(~pd.Index(fingerprints).duplicated())
    first_indices = first_indices[
        np.argsort(addresses[first_indices] >> 32, kind="stable")
    ]
    doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    first_doc_ids = doc_ids[
        np.searchsorted(words.offsets, starts[first_indices], "right") - 1
    ]
    return build_messages(
        get_block_id(block),
        addresses[first_indices],
        fingerprint=fingerprints[first_indices],
        doc_id=first_doc_ids,
    )


def _flag_later_occurrences(claims: pa.Table) -> pa.Table:
    keys = unpack_values(claims, "key", np.uint32)
    fingerprints = unpack_values(claims, "fingerprint", np.uint64)
    order = np.lexsort(
        (expand_per_key(claims, "block"), unpack_values(claims, "doc_id", np.int64))
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = pd.DataFrame(
        {"key": keys[order], "fingerprint": fingerprints[order]}
    ).duplicated()
    return build_replies(claims, is_duplicate, fingerprint=fingerprints)


def _remove_block_repeats(level: Level, block: pa.Table, lost: pa.Table) -> pa.Table:
    texts = to_contiguous_array(block["text"])
    words = Words.of(texts)
    starts = np.flatnonzero(words.remaining() >= level.length)
    fingerprints = pd.Index(level.hashes(words, _FINGERPRINT_SEED)[starts])
    is_duplicate = fingerprints.duplicated() | fingerprints.isin(
        unpack_values(lost, "fingerprint", np.uint64)
    )
    drop_mask = window_coverage_mask(
        starts[is_duplicate], level.length, len(words.codes)
    )

    n_removed = row_sums(drop_mask, words.offsets)
    has_repeats = n_removed > 0
    rewritten_texts = _drop_words(
        texts.filter(has_repeats), drop_mask[np.repeat(has_repeats, words.counts)]
    )
    kept_texts = pc.replace_with_mask(texts, pa.array(has_repeats), rewritten_texts)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "kept_text": kept_texts,
        }
    )


def _drop_words(texts: pa.Array, drop_mask: np.ndarray) -> pa.Array:
    """Remove the words in `drop_mask` and their trailing whitespace, then trim. Each text must contain a word."""
    data, offsets = from_binary(pc.ascii_ltrim(texts, _WHITE_SPACE), np.uint8)
    is_space = np.isin(data, list(_WHITE_SPACE.encode()))
    is_word_start = ~is_space & np.roll(is_space, 1)
    is_word_start[offsets[:-1]] = True
    keep_byte_mask = np.repeat(
        ~drop_mask, np.diff(np.flatnonzero(is_word_start), append=len(data))
    )
    kept_texts = to_binary(
        data[keep_byte_mask], sizes_to_offsets(row_sums(keep_byte_mask, offsets))
    )
    return pc.ascii_rtrim(kept_texts.cast(texts.type), _WHITE_SPACE)
