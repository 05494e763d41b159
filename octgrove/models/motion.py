"""A linear model that predicts a particle's next position, fitted jointly on all trajectories.

The next displacement is a weighted sum of feature vectors: extrapolated recent velocities, an
attraction toward the centre of the cube, and a rotation about the vertical axis.
"""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octgrove.functions.coordinates import AXES, per_axis
from octgrove.functions.geometry import distance
from octgrove.functions.times import MICROS_PER_SECOND, micros_between
from octgrove.operators.tracks import with_lagged_samples
from octgrove.plans.checkpoints import materialize
from octgrove.plans.joins import lookup_join
from octgrove.plans.sequences import Sequences

_LAG_COLUMNS = ("back1", "back2", "back3", "back4")
_FEATURES = ("drift1", "drift2", "drift3", "pull", "swirl")
_CONSTANT_VELOCITY_WEIGHTS = np.array([1.0, 0, 0, 0, 0])
_IRLS_ITERATIONS = 3


def predict_last_positions(tracks: Sequences) -> DataFrame:
    """Hold out and predict the last position of each track with at least five samples.

    Returns ``id, sampled_at`` and the predicted ``x, y, z``. For evaluation, ``error`` and ``step``
    are the distances to the true position from the prediction and the previous sample respectively.
    """
    examples = materialize(_build_examples(tracks))
    last_timestamps = examples.groupBy("id").agg(F.expr("max(sampled_at) AS last_at"))
    examples = lookup_join(examples, last_timestamps, ["id"])
    is_held_out = F.expr("sampled_at = last_at AND has_history")
    weights = _fit_irls(examples.filter(~is_held_out))
    prediction_sql = (
        f"least(greatest({{0}}_start + {_displacement_sql(weights)}, 0D), 1D)"
    )
    return examples.filter(is_held_out).select(
        "id",
        "sampled_at",
        *map(F.expr, per_axis(f"{prediction_sql} AS {{0}}")),
        distance(prediction_sql, "({0}_start + {0}_moved)").alias("error"),
        distance("{0}_moved", "0").alias("step"),
    )


def median_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the median errors of the model and of a no-motion baseline.

    Both are approximate percentiles, with a relative rank error of at most 1/10,000.
    """
    return predictions.selectExpr(
        "count(*) AS n_tracks",
        "percentile_approx(error, 0.5) AS median_error",
        "percentile_approx(step, 0.5) AS median_step",
    )


def _build_examples(tracks: Sequences) -> DataFrame:
    """Compute the displacement and lag features of each sample with at least two predecessors.

    Early in a track, velocities over longer lags fall back to the longest lag available.
    """
    minutes_ago = {
        f"{name}_ago": micros_between(f"{name}.sampled_at", "sampled_at")
        / (60 * MICROS_PER_SECOND)
        for name in _LAG_COLUMNS
    }
    drift_exprs = [
        f"(double(back1.{{0}}) - {name}.{{0}}) * back1_ago / greatest({name}_ago - back1_ago, 1e-9)"
        for name in _LAG_COLUMNS[1:]
    ]
    templates = [
        "double(back1.{0}) AS {0}_start",
        "double({0}) - back1.{0} AS {0}_moved",
        "(0.5D - back1.{0}) * back1_ago * back2_ago AS {0}_pull",
        *(
            f"coalesce({', '.join(drift_exprs[n::-1])}) AS {{0}}_drift{n + 1}"
            for n in range(3)
        ),
    ]
    swirl_exprs = ("-y_drift1 * back2_ago", "x_drift1 * back2_ago", "0D")
    return (
        with_lagged_samples(tracks, _LAG_COLUMNS)
        .rows()
        .filter("back2 IS NOT NULL")
        .withColumns(minutes_ago)
        .selectExpr(
            "id",
            "sampled_at",
            "back2_ago",
            f"{_LAG_COLUMNS[-1]} IS NOT NULL AS has_history",
            *itertools.chain(*map(per_axis, templates)),
        )
        .selectExpr(
            "*", *(f"{expr} AS {axis}_swirl" for axis, expr in zip(AXES, swirl_exprs))
        )
    )


def _fit_irls(examples: DataFrame) -> np.ndarray:
    """Fit by iteratively reweighted least squares, starting from the constant-velocity model.

    Each iteration runs one aggregation. Examples with large residuals or drift features are
    downweighted, so the fit is robust to jumps and to extreme velocities between nearly
    simultaneous samples.
    """
    squared_norm_sql = " + ".join(
        per_axis(" + ".join(f"pow({{0}}_{feature}, 2)" for feature in _FEATURES[:3]))
    )
    dot_product_sums = [
        f"sum(trust * ({' + '.join(per_axis(f'{{0}}_{left} * {{0}}_{right}'))}))"
        for left in _FEATURES
        for right in (*_FEATURES, "moved")
    ]
    weights = _CONSTANT_VELOCITY_WEIGHTS
    for _ in range(_IRLS_ITERATIONS):
        residual = distance("{0}_moved", _displacement_sql(weights))
        weighted_examples = examples.withColumn(
            "trust",
            1 / (residual * residual + F.expr(f"({squared_norm_sql}) / 100 + 1e-8")),
        )
        sums = np.array(
            weighted_examples.selectExpr(*dot_product_sums).first(), dtype=float
        )
        normal_equations = np.nan_to_num(sums).reshape(len(_FEATURES), -1)
        gram = normal_equations[:, :-1]
        rhs = normal_equations[:, -1]
        # Weak L2 regularization toward constant velocity handles underdetermined systems.
        weights = np.linalg.solve(
            gram + np.eye(len(_FEATURES)), rhs + _CONSTANT_VELOCITY_WEIGHTS
        )
    return weights


def _displacement_sql(weights: np.ndarray) -> str:
    terms = (
        f"{weight}D * {{0}}_{feature}"
        for weight, feature in zip(weights.tolist(), _FEATURES)
    )
    return f"({' + '.join(terms)})"
