"""An Elias-Fano n-gram trie (Pibiri and Venturini, 2017) that stores one shard of the model.

An n-gram is a row of word ids: its context in reverse order (most recent word first), then the
predicted word. For each context length, the trie has one level of contexts with their backoff
weights and one level of successor words with their probabilities. Both are stored as costs:
negative log10 values quantized in steps of ``COST_STEP``.
"""

import mmap
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from octgrove.llm.ngrams.elias_fano import EliasFano, PackedInts

COST_STEP = 1 / 64


class ContextTotals(NamedTuple):
    """Global total and distinct-successor counts for contexts that are split across shards."""

    contexts: np.ndarray
    """Word ids, padded with -1."""
    totals: np.ndarray
    kinds: np.ndarray


def to_cost(probability: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probability) / COST_STEP).astype(np.int64)


def build_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    split_totals: ContextTotals,
    unigram: Callable[[np.ndarray], np.ndarray],
    discount: float,
) -> bytes:
    """Build a serialized trie using interpolated absolute discounting. N-grams may repeat."""
    n_ids = 1 + max(ngrams.max(initial=0), split_totals.contexts.max(initial=0))
    paths = np.concatenate([ngrams[:, :-1], split_totals.contexts])
    nodes = np.zeros(len(paths), np.int64)
    n_parents = 1
    ngram_nodes = nodes[: len(ngrams)]
    split_nodes = nodes[len(ngrams) :]
    lower_order_probs, sections = unigram(ngrams[:, -1]), []
    for length, words in enumerate(paths.T, 1):
        has_word = words >= 0
        contexts, nodes[has_word] = np.unique(
            (nodes * n_ids + words)[has_word], return_inverse=True
        )
        ngram_keys, inverse = np.unique(
            ngram_nodes * n_ids + ngrams[:, -1], return_inverse=True
        )
        context_ids, next_words = np.divmod(ngram_keys, n_ids)

        totals = np.bincount(ngram_nodes, counts, len(contexts))
        n_successors = np.bincount(context_ids, minlength=len(contexts))
        at_level = (split_totals.contexts >= 0).sum(axis=1) == length
        totals[split_nodes[at_level]], n_successors[split_nodes[at_level]] = (
            split_totals.totals[at_level],
            split_totals.kinds[at_level],
        )
        backoff = discount * n_successors / totals

        backoff_probs = np.empty(len(ngram_keys))
        backoff_probs[inverse] = lower_order_probs
        discounted = np.bincount(inverse, counts) - discount
        smoothed = (
            discounted / totals[context_ids] + backoff[context_ids] * backoff_probs
        )
        sections += _TrieLevel.encode(
            *np.divmod(contexts, n_ids), n_parents, to_cost(backoff)
        )
        sections += _TrieLevel.encode(
            context_ids, next_words, len(contexts), to_cost(smoothed)
        )
        lower_order_probs = smoothed[inverse]
        n_parents = len(contexts)
    return b"".join(
        np.insert(section, 0, len(section)).tobytes() for section in sections
    )


class Trie:
    """A serialized trie that is memory-mapped and queried without being decoded."""

    def __init__(self, trie_bytes: bytes, order: int):
        sections = _iter_sections(np.frombuffer(_mmap_image(trie_bytes), "<u8"))
        self._levels = [
            (_TrieLevel(sections), _TrieLevel(sections)) for _ in range(order - 1)
        ]

    def costs(self, ngrams: np.ndarray, unigram_costs: np.ndarray) -> np.ndarray:
        """Return the cost of each n-gram's longest stored suffix plus the backoff costs to reach it."""
        costs = unigram_costs.copy()
        rows = np.arange(len(ngrams))
        nodes = np.zeros(len(ngrams), np.int64)
        for depth, (contexts, successors) in enumerate(self._levels):
            nodes = contexts.find(nodes, ngrams[rows, depth])
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            costs[rows] += contexts.costs[nodes]
            matches = successors.find(nodes, ngrams[rows, -1])
            costs[rows[matches >= 0]] = successors.costs[matches[matches >= 0]]
        return costs


class _TrieLevel:
    """One trie level, holding the children of all nodes in the previous level.

    ``pointers`` delimit each node's children. Their word ids are offset by the last value stored
    before that range, which makes the whole level a single increasing sequence.
    """

    def __init__(self, sections: Iterator[np.ndarray]):
        self._pointers = EliasFano(sections)
        self._words = EliasFano(sections)
        self.costs = PackedInts(sections)

    @staticmethod
    def encode(
        parents: np.ndarray, words: np.ndarray, n_parents: int, costs: np.ndarray
    ) -> list[np.ndarray]:
        pointers = np.searchsorted(parents, np.arange(n_parents + 1))
        gaps = np.where(
            np.diff(parents, prepend=-1) > 0, words + 1, np.diff(words, prepend=0)
        )
        prefix_sums = np.cumsum(np.insert(gaps, 0, 0))
        return (
            EliasFano.encode(pointers)
            + EliasFano.encode(prefix_sums)
            + PackedInts.encode(costs)
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child with the given word, or -1 if there is none."""
        n_ids = words.max(initial=0) + 1
        query_keys, inverse = np.unique(parents * n_ids + words, return_inverse=True)
        parents, words = np.divmod(query_keys, n_ids)
        parents, repeats = np.unique(parents, return_counts=True)
        range_ends = np.repeat(self._pointers[parents + 1], repeats)
        targets = np.repeat(self._words[self._pointers[parents]], repeats) + words + 1
        positions = np.minimum(self._words.successor(targets), range_ends)
        return np.where(self._words[positions] == targets, positions - 1, -1)[inverse]


def _mmap_image(trie_bytes: bytes) -> mmap.mmap | bytes:
    """Memory-map the bytes read-only from an anonymous file, so no temp directory is needed."""
    if not hasattr(os, "memfd_create"):
        return trie_bytes
    with open(os.memfd_create("trie"), "wb") as file:
        file.write(trie_bytes)
        file.flush()
        return mmap.mmap(file.fileno(), len(trie_bytes), access=mmap.ACCESS_READ)


def _iter_sections(words: np.ndarray) -> Iterator[np.ndarray]:
    while len(words):
        end = 1 + int(words[0])
        yield words[1:end]
        words = words[end:]
