"""Batched byte-pair encoding (BPE) merges with dropout.

Each run of symbols has a priority queue of candidate merges, ordered by rank and then by position. The top candidate
is either applied, which enqueues the pairs that the new symbol forms with its neighbours, or dropped permanently.
Dropout uses a hash of the candidate's position and merged symbol, so results do not depend on how runs are batched.
"""

import heapq

import numpy as np
import pandas as pd

from tabletree.llm.arrays import combine_hashes

NO_SYMBOL = -1
# Length buckets for vectorized merging, with one run per matrix row. Longer runs fall back to a per-run heap.
LOCKSTEP_WIDTHS = (4, 8, 16, 64, 512)

_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table from a symbol pair to its merged symbol and merge rank."""

    def __init__(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, ranks: np.ndarray
    ):
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self._merged = np.append(merged, NO_SYMBOL).astype(np.int32)
        self._ranks = np.append(ranks, _NO_RANK).astype(np.int32)

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged symbol and merge rank for each pair."""
        indices = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return self._merged[indices], self._ranks[indices]

    def find_one(self, left: int, right: int) -> tuple[int, int]:
        """Return the merged symbol and merge rank for a single pair."""
        index = (
            self._pairs.get_loc(pair)
            if (pair := left << 32 | right) in self._pairs
            else -1
        )
        return int(self._merged[index]), int(self._ranks[index])


def merge_runs(
    table: MergeTable,
    symbols: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    dropout: float,
) -> None:
    """Merge each run of `symbols` in place, storing a merged symbol at its first position and `NO_SYMBOL` at the rest.

    `keys` holds a 64-bit hash key per position, used to drop a `dropout` fraction of the candidate merges.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    for prev_width, width in zip((1, *LOCKSTEP_WIDTHS), LOCKSTEP_WIDTHS):
        in_bucket = (lengths > prev_width) & (lengths <= width)
        _merge_vectorized(
            table, symbols, starts[in_bucket], lengths[in_bucket], width, keys, dropout
        )
    for start, length in zip(
        starts[lengths > width].tolist(), lengths[lengths > width].tolist()
    ):
        run = slice(start, start + length)
        symbols[run] = _merge_by_heap(table, symbols[run].tolist(), keys[run], dropout)


def _merge_dropout_mask(
    keys: np.ndarray, merged: np.ndarray, dropout: float
) -> np.ndarray:
    return combine_hashes(keys, merged.astype(np.uint64)) >> 11 < int(dropout * 2**53)


def _merge_vectorized(
    table: MergeTable,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    width: int,
    keys: np.ndarray,
    dropout: float,
) -> None:
    # A sentinel column of `NO_SYMBOL` separates the rows, so neighbour lookups need no bounds checks.
    width += 1
    is_valid = (np.arange(width) < lengths[:, None]).ravel()
    positions = (
        starts.astype(np.int32)[:, None] + np.arange(width, dtype=np.int32)
    ).ravel()
    valid_positions = positions[is_valid]
    padded = np.full(len(positions), NO_SYMBOL, np.int32)
    padded[is_valid] = symbols[valid_positions]
    next_idx, prev_idx = (
        np.arange(step, len(padded) + step, dtype=np.int32) for step in (1, -1)
    )

    results = np.empty_like(padded)
    ranks = np.full(len(padded), _NO_RANK, np.int32)
    pair_starts = np.flatnonzero(is_valid[:-1] & is_valid[1:])
    results[pair_starts], ranks[pair_starts] = table.find(
        padded[pair_starts], padded[pair_starts + 1]
    )
    rank_matrix = ranks.reshape(-1, width)
    active_runs = np.arange(len(starts))
    while len(active_runs):
        best = active_runs * width + rank_matrix.take(active_runs, axis=0).argmin(
            axis=1
        )
        has_candidate = ranks[best] != _NO_RANK
        active_runs = active_runs[has_candidate]
        best = best[has_candidate]
        ranks[best] = _NO_RANK
        best = best[~_merge_dropout_mask(keys[positions[best]], results[best], dropout)]

        merged = results[best]
        removed = next_idx[best].astype(np.intp)
        left = prev_idx[best].astype(np.intp)
        right = next_idx[removed].astype(np.intp)
        padded[best], padded[removed], ranks[removed] = merged, NO_SYMBOL, _NO_RANK
        next_idx[best], prev_idx[right] = right, best
        results[best], ranks[best] = table.find(merged, padded[right])
        results[left], ranks[left] = table.find(padded[left], merged)
    symbols[valid_positions] = padded[is_valid]


def _merge_by_heap(
    table: MergeTable, run: list[int], keys: np.ndarray, dropout: float
) -> list[int]:
    padded, heap = [*run, NO_SYMBOL], []
    next_idx = list(range(1, len(padded) + 1))
    prev_idx = list(range(-1, len(run)))

    def push_candidate(left: int, right: int) -> None:
        merged, rank = table.find_one(padded[left], padded[right])
        if merged != NO_SYMBOL:
            heapq.heappush(
                heap, (rank, left, right, padded[left], padded[right], merged)
            )

    for position in range(len(run) - 1):
        push_candidate(position, position + 1)
    while heap:
        _, left, right, *pair, merged = heapq.heappop(heap)
        is_current = pair == [padded[left], padded[right]]
        if (
            is_current
            and not _merge_dropout_mask(
                keys[left : left + 1], np.array([merged]), dropout
            )[0]
        ):
            padded[left], padded[right] = merged, NO_SYMBOL
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left], left)
            push_candidate(left, next_idx[left])
    return padded[:-1]
