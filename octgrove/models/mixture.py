"""Point cloud density estimation using a Gaussian mixture model with diagonal covariance."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from octgrove.functions.cells import ancestor_code, cell_code
from octgrove.functions.coordinates import AXES, per_axis
from octgrove.kernels.arrays import matrix
from octgrove.plans.checkpoints import materialize
from octgrove.plans.sums import sum_over_batches

_SUMMARY_DEPTH = 7
# Initial means are selected from the 32,768 cells at this depth.
_PEAK_DEPTH = 5
_PEAK_SPACING = 0.12


class _Mixture(NamedTuple):
    """Component weights, plus means and standard deviations of shape (3, n_components)."""

    weights: np.ndarray
    means: np.ndarray
    stdevs: np.ndarray


def fit_density_mixture(
    points: DataFrame,
    n_components: int = 16,
    min_stdev: float = 0.001,
    max_iterations: int = 30,
    min_gain: float = 0.005,
) -> DataFrame:
    """Fit a Gaussian mixture by EM and return ``component, weight, x_mean, ..., z_stdev``.

    EM runs first on the per-cell count, mean and variance of a fine grid, then on the individual
    points. Each phase stops when the mean log-likelihood improves by less than ``min_gain``.
    ``min_stdev`` prevents a component from collapsing onto coincident points.
    """
    cell_stats = materialize(
        points.groupBy(cell_code(_SUMMARY_DEPTH).alias("code")).agg(
            expr("count(*) AS n"),
            *map(
                expr,
                per_axis("avg({0}) AS {0}") + per_axis("var_pop({0}) AS {0}_variance"),
            ),
        )
    )
    point_stats = points.selectExpr("1L AS n", *AXES, *per_axis("0D AS {0}_variance"))
    mixture = _init_from_density_peaks(cell_stats, n_components)
    for group_stats in (cell_stats, point_stats):
        mixture = _run_em(mixture, group_stats, min_stdev, max_iterations, min_gain)
    columns = {
        "component": np.arange(n_components, dtype=np.int32),
        "weight": mixture.weights,
    }
    columns |= dict(
        zip(
            per_axis("{0}_mean") + per_axis("{0}_stdev"),
            [*mixture.means, *mixture.stdevs],
        )
    )
    return points.sparkSession.createDataFrame(pa.table(columns))


def _run_em(
    mixture: _Mixture,
    group_stats: DataFrame,
    min_stdev: float,
    max_iterations: int,
    min_gain: float,
) -> _Mixture:
    """Run EM on grouped points, where all points in a group share the same responsibilities."""
    log_likelihood = -np.inf
    for _ in range(max_iterations):
        sums = sum_over_batches(
            group_stats,
            partial(_compute_sufficient_stats, mixture),
            (8, len(mixture.weights)),
        )
        soft_counts, n_points = sums[0], sums[0].sum()
        if not n_points:
            break
        is_active = soft_counts > 1e-9
        moments = sums[1:7] / np.where(is_active, soft_counts, 1)
        stdevs = np.maximum(np.sqrt(np.abs(moments[3:] - moments[:3] ** 2)), min_stdev)
        mixture = _Mixture(
            soft_counts / n_points,
            np.where(is_active, moments[:3], mixture.means),
            stdevs,
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = sums[7].sum() / n_points
        if log_likelihood - prev_log_likelihood < min_gain:
            break
    return mixture


def _init_from_density_peaks(cell_stats: DataFrame, n_components: int) -> _Mixture:
    """Initialize narrow components at well-separated density peaks and broad ones for the rest."""
    cells_by_density = (
        cell_stats.groupBy(
            ancestor_code("code", str(_SUMMARY_DEPTH - _PEAK_DEPTH)).alias("code")
        )
        .agg(expr("sum(n) AS n"), *map(expr, per_axis("sum(n * {0}) / sum(n) AS {0}")))
        .orderBy(desc("n"), "code")
    )
    candidates = matrix(cells_by_density.toArrow())
    means = np.full((3, n_components), 0.5)
    stdevs = np.tile(np.linspace(0.05, 0.1, n_components), (3, 1))
    stdevs[:, -1] = 0.3
    for component in range(n_components - 2):
        if candidates.size:
            peak = candidates[:, :1]
            means[:, component], stdevs[:, component] = peak[:, 0], 0.02
            candidates = candidates[
                :, np.linalg.norm(candidates - peak, axis=0) > _PEAK_SPACING
            ]
    weights = stdevs[0] / stdevs[0].sum()
    return _Mixture(weights, means, stdevs)


def _compute_sufficient_stats(mixture: _Mixture, batch: pa.RecordBatch) -> np.ndarray:
    """Return per-component counts and weighted sums of coordinates, squares and log densities."""
    means = matrix(batch)
    mean_squares = means**2 + matrix(batch, per_axis("{0}_variance"))
    moments = np.vstack([np.ones(len(batch)), means, mean_squares])
    precision = mixture.stdevs**-2.0
    constant_terms = np.log(precision / (2 * np.pi)) - mixture.means**2 * precision
    intercept = (
        np.log(np.maximum(mixture.weights, 1e-300)) + constant_terms.sum(axis=0) / 2
    )
    log_probs = moments.T @ np.vstack(
        [intercept, mixture.means * precision, -0.5 * precision]
    )
    max_log_prob = log_probs.max(axis=1, keepdims=True)
    scaled_probs = np.exp(log_probs - max_log_prob)
    scaled_density = scaled_probs.sum(axis=1, keepdims=True)
    weighted_responsibilities = scaled_probs * (
        batch["n"].to_numpy()[:, None] / scaled_density
    )
    return (
        np.vstack([moments, (max_log_prob + np.log(scaled_density)).T])
        @ weighted_responsibilities
    )
