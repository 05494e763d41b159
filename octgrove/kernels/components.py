"""Connected components of the edges within a single task."""

import numpy as np


def find_local_roots(
    src: np.ndarray, dst: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and the root of each node's connected component.

    The seed randomises the choice of root, so no node numbering triggers worst-case behaviour.
    """
    endpoints = np.concatenate([src, dst])
    hash_multiplier = np.random.default_rng(seed).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    _, first_indices, node_indices = np.unique(
        endpoints.view(np.uint64) * hash_multiplier,
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    root = np.arange(len(nodes))
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return nodes, nodes[root]
