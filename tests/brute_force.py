"""Brute-force reference implementations of the library's algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

import numpy as np

from octgrove.queries import sql
from tests.comparing import run_sql


def load_point_cloud(
    data_dir: str, relation: str = sql.CLOUD
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and n x 3 positions from a SQL relation, ordered by id."""
    points = run_sql(
        f"SELECT id, x, y, z FROM {relation} ORDER BY id", data_dir
    ).to_pandas()
    return points["id"].to_numpy(), points[["x", "y", "z"]].to_numpy(dtype=float)


def level_bound(n: int) -> int:
    return next(depth for depth in range(30) if 8**depth > n)


def key(position: Sequence[float], depth: int) -> str:
    """Compute a position's cell key by repeatedly bisecting the unit cube."""
    lower_bounds, digits = [0.0, 0.0, 0.0], ""
    for level in range(1, depth + 1):
        bits = [
            int(value >= bound + 2.0**-level)
            for value, bound in zip(position, lower_bounds)
        ]
        lower_bounds = [
            bound + bit * 2.0**-level for bound, bit in zip(lower_bounds, bits)
        ]
        digits += str(bits[0] + 2 * bits[1] + 4 * bits[2])
    return digits


def centre(cell: str) -> np.ndarray:
    offsets = (
        (np.array([int(digit) >> bit & 1 for bit in range(3)]) - 0.5) / 2**level
        for level, digit in enumerate(cell, 1)
    )
    return sum(offsets, np.full(3, 0.5))


def face_neighbors(cell: str) -> Iterator[str]:
    for direction in np.vstack([np.eye(3), -np.eye(3)]):
        position = centre(cell) + direction / 2 ** len(cell)
        if ((0 < position) & (position < 1)).all():
            yield key(position, len(cell))


def count_points_per_cell(keys: Iterable[str]) -> Counter:
    return Counter(path[:depth] for path in keys for depth in range(len(path) + 1))


def assign_cells_top_down(
    positions: Iterable, capacity: int, max_depth: int
) -> list[str]:
    keys = [key(position, max_depth) for position in positions]
    counts = count_points_per_cell(keys)
    return [
        next((path[:d] for d in range(max_depth) if counts[path[:d]] <= capacity), path)
        for path in keys
    ]


def bottom_up(positions: Iterable, capacity: int, max_levels: int) -> list[str]:
    keys = [key(position, max_levels + 1) for position in positions]
    counts = count_points_per_cell(keys)
    return [
        next(
            (
                path[: d + 1]
                for d in range(max_levels, 0, -1)
                if counts[path[:d]] > capacity
            ),
            "",
        )
        for path in keys
    ]


def compute_distances(position: np.ndarray, positions: np.ndarray) -> np.ndarray:
    x, y, z = ((positions - position) ** 2).T
    return np.sqrt(x + y + z)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    unvisited, components = set(nodes), []
    while unvisited:
        queue = [unvisited.pop()]
        for node in queue:
            neighbors = unvisited.intersection(adjacency[node])
            unvisited -= neighbors
            queue += neighbors
        components.append(set(queue))
    return components
