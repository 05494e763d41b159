"""Exact k-nearest-neighbour search within one tile. Positions are 3 x n matrices."""

from collections.abc import Iterator

import numpy as np

from octgrove.kernels.arrays import box_gap, norm

_QUERY_BATCH_SIZE = 1024
# Maximum number of distances computed at once.
_DISTANCE_BUDGET = 1_000_000


class NearestIndex:
    """A balanced k-d tree with construction and search vectorised per level."""

    def __init__(self, sites: np.ndarray, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        n_sites = len(ids)
        height = max(0, (n_sites // max(2 * k, 12)).bit_length() - 1)
        n_slots = -(-n_sites // 2**height) * 2**height
        # Pad buckets to equal size. The padding is set to NaN below, so searches never match it.
        slot_to_site = np.arange(n_slots) * n_sites // n_slots
        is_padding = np.diff(slot_to_site, prepend=-1) == 0
        padded = sites[:, slot_to_site]
        slots = np.arange(n_slots)[None]
        self.boxes = []
        for level in range(height + 1):
            node_points = padded.take(slots, axis=1)
            low = node_points.min(axis=2)
            high = node_points.max(axis=2)
            self.boxes.append((low, high))
            if level < height:
                split_coords = node_points[
                    (high - low).argmax(axis=0), np.arange(len(slots))
                ]
                split_order = np.argpartition(split_coords, slots.shape[1] // 2, axis=1)
                slots = np.take_along_axis(slots, split_order, axis=1).reshape(
                    2 * len(slots), -1
                )
        self.buckets = np.where(is_padding[slots], np.nan, node_points)
        self.sites = slot_to_site[slots]

    def search(self, queries: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """Find up to ``k`` nearest sites within each query's search radius.

        Returns query indices, site indices and distances, sorted by query, distance and id.
        """
        split_points = range(_QUERY_BATCH_SIZE, len(radii), _QUERY_BATCH_SIZE)
        results = [
            result
            for batch in np.split(np.arange(len(radii)), split_points)
            for result in self._search(queries.take(batch, axis=1), radii[batch], batch)
        ]
        return [np.concatenate(column) for column in zip(*results)]

    def _search(
        self, queries: np.ndarray, radii: np.ndarray, query_indices: np.ndarray
    ) -> Iterator[tuple]:
        radii = np.fmin(radii, self._first_guess(queries))
        query = np.arange(len(radii))
        node = np.zeros(len(radii), dtype=np.intp)
        for level in range(1, len(self.boxes)):
            query = query.repeat(2)
            node = (2 * node[:, None] + (0, 1)).ravel()
            in_range = (
                self._gap(queries.take(query, axis=1), level, node) <= radii[query]
            )
            query, node = query[in_range], node[in_range]
            if len(query) * self.sites.shape[1] > _DISTANCE_BUDGET and len(radii) > 1:
                for half in np.array_split(np.arange(len(radii)), 2):
                    yield from self._search(
                        queries[:, half], radii[half], query_indices[half]
                    )
                return
        distances = norm(self.buckets.take(node, axis=1) - queries[:, query, None])
        pair, slot = np.nonzero(distances <= radii[query, None])
        query = query[pair]
        site = self.sites[node[pair], slot]
        distances = distances[pair, slot]
        order = _argsort_neighbours(query, distances, self.ids[site])
        query_offsets = np.searchsorted(query, np.arange(len(radii)))
        top_k = order[np.arange(len(query)) - query_offsets[query] < self.k]
        yield query_indices[query[top_k]], site[top_k], distances[top_k]

    def _first_guess(self, queries: np.ndarray) -> np.ndarray | float:
        """Return the ``k``-th smallest distance in a nearby bucket; NaN if it has fewer sites."""
        if self.sites.shape[1] < self.k:
            return np.nan
        node = np.zeros(queries.shape[1], dtype=np.intp)
        for level in range(1, len(self.boxes)):
            left_dist, right_dist = (
                self._gap(queries, level, 2 * node + child) for child in (0, 1)
            )
            node = 2 * node + (right_dist < left_dist)
        distances = norm(self.buckets.take(node, axis=1) - queries[:, :, None])
        return np.partition(distances, self.k - 1, axis=1)[:, self.k - 1]

    def _gap(self, queries: np.ndarray, level: int, node: np.ndarray) -> np.ndarray:
        low, high = self.boxes[level]
        return box_gap(queries, low.take(node, axis=1), high.take(node, axis=1))


def _argsort_neighbours(
    query: np.ndarray, distances: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Argsort by query, distance and id, running the full ``lexsort`` only on ties."""
    order = np.argsort(distances)
    order = order[np.argsort(query[order].astype(np.uint16), kind="stable")]
    is_tie = (np.diff(distances[order]) == 0) & (np.diff(query[order]) == 0)
    tie_positions = np.flatnonzero(np.r_[False, is_tie] | np.r_[is_tie, False])
    tied = order[tie_positions]
    order[tie_positions] = tied[np.lexsort((ids[tied], distances[tied], query[tied]))]
    return order
