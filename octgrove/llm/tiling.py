"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class Tokens(NamedTuple):
    """Token hashes and their positions in a text. Matches cannot span a gap in the positions."""

    hashes: np.ndarray
    positions: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of each contiguous window of ``length`` tokens."""
        hashes = rolling_hashes(self.hashes, length)
        spans = self.positions[length - 1 :] - self.positions[: len(hashes)]
        starts = np.flatnonzero(spans == length - 1)
        return starts, hashes[starts]

    def only(self, kept: np.ndarray) -> "Tokens":
        return Tokens(self.hashes[kept], self.positions[kept])


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def rolling_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Compute each window's polynomial hash modulo 2^64, at a cost independent of ``length``."""
    n_windows = max(0, len(tokens) - length + 1)
    powers = np.cumprod(np.full(len(tokens), _BASE, np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * powers)])
    inverse_powers = np.cumprod(np.full(n_windows, _INVERSE, np.uint64))
    return (prefix_sums[length:] - prefix_sums[:n_windows]) * inverse_powers


def greedy_tiles(item: Tokens, doc: Tokens, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest common substrings until none has at least ``min_match`` tokens.

    Tiles never overlap. Matches of equal length are processed in item order, and each is paired
    with its first unmarked occurrence in the document.
    """
    tiles, max_length = [], len(item.hashes)
    while length := _longest_match_length(item, doc, min_match, max_length):
        item_unmarked, doc_unmarked = (
            np.ones(len(side.hashes), bool) for side in (item, doc)
        )
        doc_starts, doc_hashes = doc.windows(length)
        item_starts, item_hashes = item.windows(length)
        has_match = np.isin(item_hashes, doc_hashes)
        for item_start, window_hash in zip(
            item_starts[has_match], item_hashes[has_match]
        ):
            item_slice = slice(item_start, item_start + length)
            if not item_unmarked[item_slice].all():
                continue
            for doc_start in doc_starts[doc_hashes == window_hash]:
                doc_slice = slice(doc_start, doc_start + length)
                if doc_unmarked[doc_slice].all() and np.array_equal(
                    item.hashes[item_slice], doc.hashes[doc_slice]
                ):
                    item_unmarked[item_slice] = doc_unmarked[doc_slice] = False
                    tiles.append(
                        Tile(
                            item.positions[item_start], doc.positions[doc_start], length
                        )
                    )
                    break
        item, doc, max_length = (
            item.only(item_unmarked),
            doc.only(doc_unmarked),
            length - 1,
        )
    return tiles


class SeedIndex:
    """A sorted index of a document's ``min_match``-token windows, for tiling many items against it.

    The cost per item depends on its overlap with the document, not on the document's length.
    """

    def __init__(self, doc: Tokens, min_match: int):
        starts, seeds = doc.windows(min_match)
        order = np.argsort(seeds)
        self._doc, self._min_match = doc, min_match
        self._starts = starts[order]
        self._seeds = seeds[order]

    def tiles(self, item_hashes: np.ndarray) -> list[Tile]:
        """Return the same tiles as ``greedy_tiles`` for this item and the full document."""
        item = Tokens(item_hashes, np.arange(len(item_hashes)))
        seeds = rolling_hashes(item_hashes, self._min_match)
        lows, highs = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        if (lows == highs).all():
            return []
        # A full match must contain the item's rarest seed, however frequent the other seeds are.
        rarest = np.argmin(highs - lows)
        candidates = self._runs(
            self._starts[lows[rarest] : highs[rarest]] - rarest, len(item_hashes)
        )
        if full_match := greedy_tiles(item, candidates, len(item_hashes)):
            return full_match
        match_starts = np.concatenate(
            [self._starts[low:high] for low, high in set(zip(lows, highs))]
        )
        return greedy_tiles(
            item, self._runs(match_starts, self._min_match), self._min_match
        )

    def _runs(self, starts: np.ndarray, length: int) -> Tokens:
        """Return the tokens covered by the in-bounds windows of ``length`` at ``starts``."""
        n_tokens = len(self._doc.hashes)
        starts = np.sort(starts[(starts >= 0) & (starts + length <= n_tokens)])
        sizes = np.minimum(np.diff(starts, append=n_tokens), length)
        n_skipped = starts - (np.cumsum(sizes) - sizes)
        return self._doc.only(np.repeat(n_skipped, sizes) + np.arange(sizes.sum()))


def _longest_match_length(
    item: Tokens, doc: Tokens, min_length: int, max_length: int
) -> int:
    """Binary search for the longest window length with a hash match. Return 0 if there is none."""
    best = 0
    low = min_length
    high = min(max_length, len(item.hashes), len(doc.hashes))
    length = high
    while low <= high:
        if np.isin(item.windows(length)[1], doc.windows(length)[1]).any():
            best, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return best
