"""Surface normal estimation by vectorised PCA over many small neighbourhoods."""

import numpy as np


def estimate_normals(positions: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return each neighbourhood's total variance, surface variation and normal components.

    Surface variation is the fraction of variance along the normal, the axis of least variance.
    Both are NaN if the total variance is zero. ``positions`` is n x 3, with the neighbourhoods
    stored contiguously.
    """
    starts = np.cumsum(sizes) - sizes
    # Subtract the first point so offsets stay exact even when tiny relative to the coordinates.
    offsets = positions - positions[starts].repeat(sizes, axis=0)
    offsets -= (np.add.reduceat(offsets, starts) / sizes[:, None]).repeat(sizes, axis=0)
    scatter = np.add.reduceat(offsets[:, :, None] * offsets[:, None, :], starts)
    trace = np.trace(scatter, axis1=1, axis2=2)
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter / np.where(trace > 0, trace, 1)[:, None, None]
    )
    min_eigenpair = np.vstack(
        [np.maximum(eigenvalues[:, 0], 0), eigenvectors[:, :, 0].T]
    )
    return [trace / sizes, *np.where(trace > 0, min_eigenpair, np.nan)]
