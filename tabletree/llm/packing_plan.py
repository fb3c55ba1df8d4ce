"""Plan the bin packing of chunks into sequences, using only a histogram of chunk lengths.

The plan's size depends on the sequence capacity and not on the corpus, because each pattern of lengths is repeated
as many times as the counts allow.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by `times` sequences. `pieces` maps each chunk length to its count per sequence."""

    pieces: Counter[int]
    times: int


class LengthHistogram:
    """The `counts` of unassigned chunks by length, indexed to find one, two or three chunks with a given sum."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        present = np.sign(self.counts)
        self._pairs_by_sum = np.convolve(present, present)

    def lengths(self) -> np.ndarray:
        """Return the lengths with a nonzero count, longest first."""
        return np.flatnonzero(self.counts)[::-1]

    def supply(self, chunks: Counter[int]) -> int:
        """Return how many full copies of `chunks` the remaining counts allow."""
        return min(
            int(self.counts[length]) // required for length, required in chunks.items()
        )

    def take(self, chunks: Counter[int], repeats: int) -> None:
        """Remove `repeats` copies of `chunks`, updating the pair-sum index when a length is exhausted."""
        for length, required in chunks.items():
            self.counts[length] -= required * repeats
            if not self.counts[length]:
                self._pairs_by_sum[length : length + len(self.counts)] -= 2 * np.sign(
                    self.counts
                )
                self._pairs_by_sum[2 * length] -= 1

    def complete(self, chunks: Counter[int], gap: int) -> Counter[int] | None:
        """Return `chunks` plus the fewest available chunks (at most three) that fill `gap` exactly, or None."""
        for complement in self._complements(gap):
            if self.supply(candidate := chunks + Counter(map(int, complement))):
                return candidate
        return None

    def _complements(self, gap: int):
        if not gap:
            yield ()
        if self.counts[gap]:
            yield (gap,)
        yield from self._pairs(gap)
        first_lengths = self.lengths()
        first_lengths = first_lengths[
            (first_lengths < gap) & (3 * first_lengths >= gap)
        ][::-1]
        for first in first_lengths[self._pairs_by_sum[gap - first_lengths] > 0]:
            yield from ((first, *pair) for pair in self._pairs(gap - first))

    def _pairs(self, total: int):
        """Return pairs of lengths that sum to `total`, most balanced first to save short chunks for small gaps."""
        if not self._pairs_by_sum[total]:
            return ()
        shorter = np.arange(total // 2, 0, -1)
        shorter = shorter[
            (self.counts[shorter] > 0) & (self.counts[total - shorter] > 0)
        ]
        return zip(shorter, total - shorter)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover all chunks: exact fits first, then best fit for the remainder."""
    if not all(1 <= length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    histogram = LengthHistogram(counts, capacity)
    return _pack_exact_fit(histogram, capacity) + _pack_best_fit(histogram, capacity)


def _pack_exact_fit(histogram: LengthHistogram, capacity: int) -> list[PackingPattern]:
    patterns = []
    for length in histogram.lengths().tolist():
        # For short lengths, start with enough copies that three more chunks can fill the sequence.
        initial_count = max(1, -(-capacity // length) - 3)
        while histogram.counts[length] >= initial_count:
            chunks = histogram.complete(
                Counter({length: initial_count}), capacity - initial_count * length
            )
            if chunks is None:
                break
            patterns.append(PackingPattern(chunks, histogram.supply(chunks)))
            histogram.take(*patterns[-1])
    return patterns


def _pack_best_fit(histogram: LengthHistogram, capacity: int) -> list[PackingPattern]:
    """Pack with best-fit decreasing, processing equal-length chunks and same-pattern sequences in bulk."""
    by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for length in histogram.lengths().tolist():
        remaining = int(histogram.counts[length])
        while remaining:
            gap = min(
                (gap for gap, patterns in by_gap.items() if gap >= length and patterns),
                default=capacity,
            )
            target = (
                by_gap[gap].pop()
                if gap < capacity
                else PackingPattern(Counter(), remaining)
            )
            per_sequence = min(gap // length, remaining)
            repeats = min(target.times, remaining // per_sequence)
            by_gap[gap - per_sequence * length].append(
                PackingPattern(target.pieces + Counter({length: per_sequence}), repeats)
            )
            if target.pieces and repeats < target.times:
                by_gap[gap].append(
                    PackingPattern(target.pieces, target.times - repeats)
                )
            remaining -= per_sequence * repeats
    return [pattern for patterns in by_gap.values() for pattern in patterns]
