"""A log-frequency Bloom filter (Talbot and Osborne, 2007), split into independently built shards.

A key with count c is stored as the events (key, 1) to (key, q), where the quantization level q is logarithmic in c.
A lookup probes successive levels until an event is missing. Levels are therefore never underestimated, and the
probability of overestimating by d decays exponentially with d.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tabletree.llm.arrays import mix64

BITS_PER_EVENT = 10
HASHES = 5
# Minimum count for each level: exact up to 4, then growing by a factor of 1.5 per level.
LEVEL_STARTS = np.unique(np.ceil(1.5 ** np.arange(108)))
# Estimated count for each level: the geometric mean of its bounds.
LEVEL_COUNTS = np.concatenate(
    [[0], np.sqrt(LEVEL_STARTS[:-1] * (LEVEL_STARTS[1:] - 1)), LEVEL_STARTS[-1:]]
)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a packed filter for distinct 32-bit keys, sized for a false positive rate of about 1% per probe."""
    levels = np.searchsorted(LEVEL_STARTS, counts, "right")
    bits = np.zeros(8 * (int(levels.sum()) * BITS_PER_EVENT // 8 + 1), bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for bit_indices in _places(keys, level, np.uint64(len(bits))):
            bits[bit_indices] = True
    return np.packbits(bits, bitorder="little")


@dataclass(frozen=True)
class CountFilter:
    """A sharded filter, stored as concatenated shard `data` and per-shard byte `offsets`."""

    data: np.ndarray
    offsets: np.ndarray

    def levels(self, addresses: np.ndarray) -> np.ndarray:
        """Return the level of each address, or 0 if absent. The upper 32 bits are the shard, and the rest the key."""
        shards = (addresses >> 32).astype(np.intp)
        keys = addresses.astype(np.uint32)
        starts = self.offsets[shards]
        sizes = 8 * np.diff(self.offsets).astype(np.uint64)[shards]
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(sizes)
        for level in range(1, len(LEVEL_STARTS) + 1):
            present = np.ones(len(active), np.uint8)
            active_starts = starts[active]
            for bit_indices in _places(keys[active], level, sizes[active]):
                present &= self.data[active_starts + (bit_indices >> 3)] >> (
                    bit_indices & 7
                ).astype(np.uint8)
            active = active[present.view(bool)]
            if not len(active):
                break
            levels[active] = level
        return levels


def _places(keys: np.ndarray, level: int, n_bits: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the bit indices for each (key, level) event, using double hashing."""
    event_hash = mix64(keys | np.uint64(level << 32))
    probe_hash = event_hash.astype(np.uint32)
    step = (event_hash >> 32).astype(np.uint32)
    for _ in range(HASHES):
        yield (probe_hash * n_bits >> 32).view(np.int64)
        probe_hash += step
