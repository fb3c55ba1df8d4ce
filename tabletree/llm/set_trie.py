"""A trie over ordered sets for Jaccard similarity search, traversed with a batch of probe sets at a time."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from tabletree.llm.arrays import offsets_to_row_indices, run_offsets


@dataclass
class Node:
    """A trie node for the sets that share a prefix. `edge` holds the tokens on its incoming edge."""

    edge: np.ndarray
    most_remaining: int
    least_size: int
    ending: list[int] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)


class OrderedSets:
    """Sets of tokens in ascending order. Their `sizes` may also count tokens that are unique to one set."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        self.vocabulary, ranks = np.unique(tokens, return_inverse=True)
        self.sets = np.split(ranks, offsets[1:-1])
        self.sizes = sizes
        self._ends = offsets[1:]
        n_words = len(self.vocabulary) // 64 + 1
        self._places = (
            offsets_to_row_indices(offsets).astype(np.int64) * (64 * n_words) + ranks
        )
        self._bits = np.zeros((len(sizes), n_words), np.uint64)
        word_indices, masks = _to_bitset(self._places)
        self._bits.ravel()[word_indices] = masks

    def trie(self, set_ids: Sequence[int]) -> Node:
        """Build a compressed trie of the given sets, collapsing each non-branching path into one edge."""
        sentinel = Node(np.empty(0, np.int64), 0, 0)
        stack = [
            (
                sentinel,
                sorted(
                    set_ids,
                    key=lambda set_id: self.sets[set_id].astype(">u4").tobytes(),
                ),
                0,
            )
        ]
        while stack:
            parent, subtree_ids, depth = stack.pop()
            end = _common_prefix_length(
                self.sets[subtree_ids[0]], self.sets[subtree_ids[-1]]
            )
            max_length = max(len(self.sets[set_id]) for set_id in subtree_ids)
            node = Node(
                self.sets[subtree_ids[0]][depth:end],
                max_length - end,
                self.sizes[subtree_ids].min(),
            )
            parent.children.append(node)
            for next_token, branch in groupby(
                subtree_ids, lambda set_id: self.sets[set_id][end : end + 1].tolist()
            ):
                if next_token:
                    stack.append((node, list(branch), end))
                else:
                    node.ending.extend(branch)
        return sentinel.children[0]

    def similar(
        self, trie: Node, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield set ids from the trie, each with the `probes` whose Jaccard similarity to it is at least `threshold`.

        A probe's overlap with a prefix is computed once for all sets in the subtree. The probe is pruned as soon as
        either side has too few tokens left to reach the overlap required for the smallest set in that subtree.
        """

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        stack = [(trie, probes, np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.edge):
                overlap = overlap + np.bitwise_count(
                    self._common(active, node.edge)[1]
                ).sum(axis=1, dtype=np.int64)
                max_overlap = overlap + np.minimum(
                    self._remaining(active, node.edge[-1]), node.most_remaining
                )
                is_candidate = meets_threshold(
                    max_overlap, self.sizes[active] + node.least_size
                )
                active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                for set_id in node.ending:
                    yield set_id, active[
                        meets_threshold(
                            overlap, self.sizes[active] + self.sizes[set_id]
                        )
                    ]
                stack.extend((child, active, overlap) for child in node.children)

    def first_common(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of the first token that the set shares with each of `other_ids`."""
        word_indices, intersection = self._common(other_ids, self.sets[set_id])
        first_nonzero = (intersection != 0).argmax(axis=1)
        bits = intersection[np.arange(len(other_ids)), first_nonzero]
        return 64 * word_indices[first_nonzero] + np.bitwise_count(~bits & (bits - 1))

    def _common(
        self, set_ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_indices, masks = _to_bitset(ranks)
        return word_indices, self._bits[set_ids[:, None], word_indices] & masks

    def _remaining(self, set_ids: np.ndarray, after_rank: int) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._places, set_ids * (64 * self._bits.shape[1]) + after_rank, "right"
        )
        return self._ends[set_ids] - suffix_starts


def _to_bitset(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert ascending bit `positions` to a sparse bitset: the indices of its 64-bit words and their masks."""
    starts = run_offsets(positions >> 6)[:-1]
    return positions[starts] >> 6, np.bitwise_or.reduceat(
        np.uint64(1) << (positions & 63).astype(np.uint64), starts
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
