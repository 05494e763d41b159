"""Suffix array construction by prefix doubling (Manber and Myers, 1993), and repeat detection."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) lengths of adjacent suffixes.

    Each iteration doubles the prefix length used for ranking and sorts only suffixes still tied.
    """
    n = len(symbols)
    order = np.arange(n)
    tied = np.arange(n)
    keys = symbols
    # ranks[k][i] ranks the 2^k symbols starting at i. The sentinel at index n has the lowest rank.
    ranks = []
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        keys = keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank = ranks[-1].copy() if ranks else np.zeros(n + 1, np.int32)
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied + 1, 0)
        )
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            rank[suffixes].astype(np.int64) * (n + 1) + rank[suffixes + 2 ** len(ranks)]
        )
        ranks.append(rank)

    lcp = np.zeros(max(0, n - 1), np.int64)
    matching_pairs = np.flatnonzero(symbols[order[:-1]] == symbols[order[1:]])
    left = order[matching_pairs]
    right = order[matching_pairs + 1]
    for level, rank in reversed(list(enumerate(ranks))):
        step = (rank[left] == rank[right]) * 2**level
        left, right = left + step, right + step
    lcp[matching_pairs] = left - order[matching_pairs]
    return order, lcp


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the depth of the innermost LCP interval containing that position's suffix.
    """
    order, lcp = suffix_array(symbols)
    padded_lcp = np.pad(lcp, 1)
    lengths = np.empty(len(symbols), np.int64)
    lengths[order] = np.maximum(padded_lcp[:-1], padded_lcp[1:])[: len(symbols)]
    return lengths


def maximal_repeats(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the start positions of maximal repeats of at least ``min_length`` symbols.

    A repeat is maximal if it cannot be extended in either direction.
    """
    prev_remaining = np.concatenate([[0], lengths])[:-1] - 1
    return (lengths >= min_length) & (lengths > prev_remaining)


def repeat_coverage_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by ``maximal_repeats``, first occurrences included."""
    positions = np.arange(len(lengths))
    ends = np.where(maximal_repeats(lengths, min_length), positions + lengths, 0)
    return np.maximum.accumulate(ends) > positions
