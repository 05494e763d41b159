"""Streamline tracing where a gridded flow field is significantly above background noise."""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NEIGHBOUR_OFFSETS = np.array(list(itertools.product((-1, 0, 1), repeat=3)))
_UNIT_DIRECTIONS = np.array(
    [offset / np.linalg.norm(offset) for offset in _NEIGHBOUR_OFFSETS if offset.any()]
)

# Step size along a streamline and radius for aggregating flows, both in cell widths.
_STEP_SIZE = 0.5
_RADIUS = 1.25
# Approximate number of cells in which a track has a flow when it crosses that sphere's centre.
_CELLS_PER_PASSAGE = 3
# Two headings are aligned if their cosine similarity exceeds this.
_MIN_ALIGNMENT = 0.8
# Maximum consecutive steps for which a streamline may be indistinguishable from noise.
_MAX_WEAK_STEPS = 3
# A streamline ends where other streamlines have visited more than this fraction of its flow.
_VISITED_FRACTION = 0.6


class _FieldSample(NamedTuple):
    position: np.ndarray
    heading: np.ndarray
    flows: np.ndarray
    is_strong: bool


class FlowField:
    """A set of flows with mean positions and mean headings (n x 3 matrices) and track counts."""

    def __init__(
        self,
        positions: np.ndarray,
        headings: np.ndarray,
        track_counts: np.ndarray,
        min_tracks: int,
    ):
        self._positions = positions
        self._tracks = track_counts
        self._min_tracks = min_tracks
        self._headings = _normalize(headings)
        self._order = np.argsort(_key(positions), kind="stable")
        self._keys = _key(positions)[self._order]
        self._taken = np.zeros(len(track_counts), bool)

    def lines(self, min_length: float) -> Iterator[np.ndarray]:
        """Yield each streamline's waypoints in flow order, seeding at the strongest flows first."""
        tried = np.zeros(len(self._tracks), bool)
        for seed in np.argsort(-self._tracks, kind="stable"):
            if tried[seed] or self._taken[seed]:
                continue
            start = self._read(self._positions[seed], self._headings[seed])
            tried[start.flows] = True
            if not start.is_strong or self._is_taken(start):
                continue
            downstream = self._follow(start, _STEP_SIZE, [])
            samples = [
                *self._follow(start, -_STEP_SIZE, downstream)[::-1],
                start,
                *downstream,
            ]
            flows = np.concatenate([sample.flows for sample in samples])
            tried[flows] = True
            if _STEP_SIZE * (len(samples) - 1) >= min_length:
                self._taken[flows] = True
                yield np.array([sample.position for sample in samples])

    def _follow(
        self, start: _FieldSample, step: float, opposite_samples: list[_FieldSample]
    ) -> list[_FieldSample]:
        """Trace from ``start`` in one direction and return samples up to the last strong one."""
        samples, n_strong, sample = [], 0, start
        visited = [previous.position for previous in [*opposite_samples[::-1], start]]
        while len(samples) - n_strong <= _MAX_WEAK_STEPS:
            sample = self._read(sample.position + step * sample.heading, sample.heading)
            earlier_positions = np.reshape(
                visited[: -int(2 * _RADIUS / _STEP_SIZE)], (-1, 3)
            )
            closes_loop = (
                np.linalg.norm(earlier_positions - sample.position, axis=1) < _STEP_SIZE
            ).any()
            if closes_loop or self._is_taken(sample):
                break
            samples.append(sample)
            visited.append(sample.position)
            n_strong = len(samples) if sample.is_strong else n_strong
        return samples[:n_strong]

    def _read(self, position: np.ndarray, heading: np.ndarray) -> _FieldSample:
        """Sample the field: shift laterally to the aligned flows' centroid, with their heading."""
        cell_keys = _key(position + _NEIGHBOUR_OFFSETS)
        starts, ends = (
            np.searchsorted(self._keys, cell_keys, side) for side in ("left", "right")
        )
        neighbours = np.concatenate(
            [self._order[start:end] for start, end in zip(starts, ends)]
        )
        neighbours = neighbours[
            np.linalg.norm(self._positions[neighbours] - position, axis=1) <= _RADIUS
        ]
        flows = neighbours[self._headings[neighbours] @ heading > _MIN_ALIGNMENT]
        if not len(flows):
            return _FieldSample(position, heading, flows, False)

        # Random motion is isotropic, so the median over directions estimates the background level.
        direction_counts = (
            _UNIT_DIRECTIONS @ self._headings[neighbours].T > _MIN_ALIGNMENT
        ) @ self._tracks[neighbours]
        background = np.median(direction_counts) / _CELLS_PER_PASSAGE
        weights = self._tracks[flows]
        threshold = self._min_tracks + 2 * background + 3 * np.sqrt(background)
        offset = weights @ self._positions[flows] / weights.sum() - position
        return _FieldSample(
            position + offset - heading * (offset @ heading),
            _normalize(weights @ self._headings[flows]),
            flows,
            weights.sum() / _CELLS_PER_PASSAGE >= threshold,
        )

    def _is_taken(self, sample: _FieldSample) -> bool:
        weights = self._tracks[sample.flows]
        return weights @ self._taken[sample.flows] > _VISITED_FRACTION * weights.sum()


def _key(positions: np.ndarray) -> np.ndarray:
    return np.floor(positions).astype(np.int64) @ [1, 2**16, 2**32]


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
