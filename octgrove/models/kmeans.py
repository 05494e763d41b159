"""K-means clustering of a point cloud into regions, initialized from a regular grid."""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from octgrove.functions.coordinates import AXES
from octgrove.kernels.arrays import matrix
from octgrove.plans.sums import sum_over_batches


def kmeans_regions(
    points: DataFrame, centres_per_axis: int = 4, iterations: int = 10
) -> DataFrame:
    """Return ``centre_no, n_points, x, y, z`` after exactly ``iterations`` Lloyd iterations.

    Centres start at the grid cell midpoints, numbered with x varying fastest. Ties go to the lowest
    number, and an empty cluster keeps its centre. ``n_points`` is from the last iteration.
    MLlib's k-means is not used because its Python API does not accept initial centres.
    """
    midpoints = (np.arange(centres_per_axis) + 0.5) / centres_per_axis
    centres = np.array(
        [(x, y, z) for z, y, x in itertools.product(midpoints, repeat=3)]
    ).T
    positions = points.select(*AXES)
    counts = np.zeros(centres.shape[1])
    for _ in range(iterations):
        sums = sum_over_batches(
            positions, partial(_cluster_sums, centres), (4, len(counts))
        )
        counts = sums[0]
        centres = np.where(counts > 0, sums[1:] / np.maximum(counts, 1), centres)
    regions = {
        "centre_no": np.arange(len(counts), dtype=np.int32),
        "n_points": counts.astype(np.int64),
    }
    return points.sparkSession.createDataFrame(
        pa.table(regions | dict(zip(AXES, centres)))
    )


def _cluster_sums(centres: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Assign points to their nearest centre and return per-cluster counts and coordinate sums."""
    x, y, z = matrix(batch)
    assignments = np.zeros(len(batch), dtype=np.intp)
    min_sq_dist = np.full(len(batch), np.inf)
    for centre_no, (cx, cy, cz) in enumerate(centres.T):
        sq_dist = np.square(x - cx) + np.square(y - cy) + np.square(z - cz)
        assignments[sq_dist < min_sq_dist] = centre_no
        np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
    return np.array(
        [
            np.bincount(assignments, weights, centres.shape[1])
            for weights in (None, x, y, z)
        ]
    )
