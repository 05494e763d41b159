"""Vectorised Douglas-Peucker simplification of many short track segments."""

import numpy as np

from octgrove.kernels.arrays import norm


def select_samples(
    times: np.ndarray, positions: np.ndarray, is_endpoint: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of samples to keep. Segments are contiguous, delimited by ``is_endpoint``."""
    selected = is_endpoint.copy()
    endpoints, interior = np.flatnonzero(is_endpoint), np.flatnonzero(~is_endpoint)
    next_endpoint = np.searchsorted(endpoints, interior)
    start, end = endpoints[next_endpoint - 1], endpoints[next_endpoint]
    while len(interior):
        fraction = (times[interior] - times[start]) / (times[end] - times[start])
        start_pos, end_pos, actual = (
            positions.take(rows, axis=1) for rows in (start, end, interior)
        )
        error = norm(actual - (start_pos + (end_pos - start_pos) * fraction))

        is_first = interior == start + 1
        offsets = np.flatnonzero(is_first)
        segment = np.cumsum(is_first) - 1
        max_error = np.maximum.reduceat(error, offsets)[segment]
        split = np.minimum.reduceat(
            np.where(error == max_error, interior, len(times)), offsets
        )[segment]
        selected[split[max_error > tolerance]] = True

        start, end = np.where(interior > split, split, start), np.where(
            interior < split, split, end
        )
        is_active = (max_error > tolerance) & (interior != split)
        interior, start, end = interior[is_active], start[is_active], end[is_active]
    return selected
