"""Suffix arrays over streams of integer tokens."""

import numpy as np

from tabletree.llm.arrays import sizes_to_offsets, run_offsets


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each iteration sorts only the suffixes that are still tied."""
    n_tokens = len(tokens)
    suffixes = np.arange(n_tokens)
    ranks = np.zeros(n_tokens + 1, np.int64)
    tied = np.arange(n_tokens)
    keys = tokens
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied][sort_order]
        offsets = run_offsets(keys[sort_order])
        run_lengths = np.diff(offsets)
        ranks[starts] = np.repeat(tied[offsets[:-1]] + 1, run_lengths)
        still_tied = np.repeat(run_lengths > 1, run_lengths)
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = (
            ranks[starts] * (n_tokens + 1)
            + ranks[np.minimum(starts + prefix_length, n_tokens)]
        )
        prefix_length *= 2
    return suffixes


def find_repeated_substrings(
    tokens: np.ndarray, length: int, min_count: float = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return start positions and group offsets for substrings of `length` tokens occurring at least `min_count` times.

    Each group is an interval of the suffix array in which adjacent suffixes share a prefix of at least `length`.
    """
    suffixes = suffix_array(tokens)
    suffixes = suffixes[suffixes + length <= len(tokens)]
    matches = np.arange(len(suffixes) - 1)
    for shift in range(length):
        matches = matches[
            tokens[suffixes[matches] + shift] == tokens[suffixes[matches + 1] + shift]
        ]
    same_as_previous = np.zeros(len(suffixes) + 1, bool)
    same_as_previous[matches + 1] = True
    counts = np.diff(np.flatnonzero(~same_as_previous))
    return suffixes[np.repeat(counts >= min_count, counts)], sizes_to_offsets(
        counts[counts >= min_count]
    )
