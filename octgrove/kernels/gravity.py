"""Gravitational potential at the bodies of one tile, computed from a list of sources."""

import numpy as np

from octgrove.kernels.arrays import box_gap

# Second moments of mass about a centre, mapped to their pair of axis indices.
MOMENTS = {
    "xx": (0, 0),
    "yy": (1, 1),
    "zz": (2, 2),
    "xy": (0, 1),
    "xz": (0, 2),
    "yz": (1, 2),
}
SOURCE_COLUMNS = ("node", "opening_distance", "mass", "x", "y", "z", *MOMENTS)

_SITE_BATCH_SIZE = 400
# Body-source pairs per block, sized to fit in the CPU cache.
_BLOCK_SIZE = 32_768


def compute_tile_potential(
    sites: np.ndarray, sources: np.ndarray, parents: np.ndarray, softening: float
) -> np.ndarray:
    """Compute the potential at each site from the contents of the nodes opened for the tile.

    ``sources`` has one row per entry in ``SOURCE_COLUMNS``, and ``parents`` holds each source's
    parent node. Sites are processed in compact batches, which need fewer open nodes than the tile.
    """
    nodes, opening_distance, mass, centres, moments = (
        *sources[:3],
        sources[3:6],
        sources[6:],
    )
    opened_nodes, parent_index = np.unique(parents, return_inverse=True)
    can_open = np.isin(nodes, opened_nodes)
    node_index = np.searchsorted(opened_nodes, nodes[can_open])
    potential = np.empty(sites.shape[1])
    for batch in _split_sites(sites, np.arange(sites.shape[1])):
        bodies = sites[:, batch]
        distance = box_gap(
            centres,
            bodies.min(axis=1, keepdims=True),
            bodies.max(axis=1, keepdims=True),
        )
        is_near = can_open & (distance <= opening_distance)
        # Closing a node also closes its descendants; propagate this one level per iteration.
        is_open = np.ones(len(opened_nodes), dtype=bool)
        while True:
            stays_open = (is_near & is_open[parent_index])[can_open]
            if np.array_equal(stays_open, is_open[node_index]):
                break
            is_open[node_index] = stays_open
        active = is_open[parent_index] & ~is_near
        potential[batch] = _sum_multipole_potential(
            bodies, centres[:, active], mass[active], moments[:, active], softening
        )
    return potential


def _split_sites(sites: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    if len(indices) <= _SITE_BATCH_SIZE:
        return [indices]
    split_axis = np.ptp(sites[:, indices], axis=1).argmax()
    halves = np.array_split(indices[np.argsort(sites[split_axis, indices])], 2)
    return [batch for half in halves for batch in _split_sites(sites, half)]


def _sum_multipole_potential(
    bodies: np.ndarray,
    centres: np.ndarray,
    mass: np.ndarray,
    moments: np.ndarray,
    softening: float,
) -> np.ndarray:
    """Sum the softened monopole and quadrupole terms of all sources at each body.

    The squared distance and the quadrupole's numerator are both quadratic in the body's
    position, so each is one matrix product with the ten monomials of that position.
    """
    origin = bodies.mean(axis=1, keepdims=True)
    bodies, centres = bodies - origin, centres - origin
    products = [bodies[a] * bodies[b] for a, b in MOMENTS.values()]
    monomials = np.column_stack([*products, *bodies, np.ones(bodies.shape[1])])

    diagonal = np.array([[a == b] for a, b in MOMENTS.values()], dtype=float)
    squared_distance = _expand_quadratic_forms(
        np.broadcast_to(diagonal, moments.shape), centres
    )
    squared_distance[-1] += softening**2
    quadrupole = (
        1.5 * _expand_quadratic_forms(moments, centres)
        - 0.5 * moments[:3].sum(axis=0) * squared_distance
    )

    total = np.zeros(len(monomials))
    step = max(1, _BLOCK_SIZE // len(monomials))
    for start in range(0, len(mass), step):
        block = slice(start, start + step)
        inverse_square = 1 / (monomials @ squared_distance[:, block])
        inverse = np.sqrt(inverse_square)
        total += inverse @ mass[block]
        inverse *= inverse_square
        inverse *= inverse_square
        total += np.einsum("bm,bm->b", monomials, inverse @ quadrupole[:, block].T)
    return -total


def _expand_quadratic_forms(forms: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Expand ``(p - centre)' form (p - centre)`` into coefficients of ``p``'s ten monomials."""
    coefficients = np.zeros((10, centres.shape[1]))
    for row, (a, b) in enumerate(MOMENTS.values()):
        coefficients[row] = weight = forms[row] * (1 if a == b else 2)
        coefficients[6 + a] -= weight * centres[b]
        coefficients[6 + b] -= weight * centres[a]
        coefficients[9] += weight * centres[a] * centres[b]
    return coefficients
