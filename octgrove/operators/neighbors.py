"""Exact k-nearest-neighbour search in the unit cube, with no distance limit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, flatten

from octgrove.functions.coordinates import AXES
from octgrove.kernels.normals import estimate_normals
from octgrove.operators.tiled_search import TiledCloud
from octgrove.plans.checkpoints import materialize_with_count, materialize_with_metrics
from octgrove.plans.joins import lookup_join
from octgrove.plans.ranking import top_n_per_group

_SHAPE_COLUMNS = ("spread", "variation", "nx", "ny", "nz")


def nearest_neighbors(queries: DataFrame, points: DataFrame, k: int = 8) -> DataFrame:
    """Return ``id, neighbors`` with each query's ``k`` nearest points, breaking ties by lowest id.

    Both inputs must have a unique ``id`` and a position. ``neighbors`` is a sorted array of structs
    with ``distance``, ``id`` and any additional point columns.
    """
    regular, coincident = _split_coincident_points(points, k)
    return TiledCloud.of(
        regular.unionByName(_top_k_per_position(coincident, k)), k
    ).search(queries)


def interpolate(
    queries: DataFrame, points: DataFrame, value: str, k: int = 8
) -> DataFrame:
    """Interpolate the ``value`` column at each query, weighting by inverse squared distance.

    Returns ``id``, the estimate, and ``reach``, the distance to the farthest point used. If any
    points coincide with a query, only those contribute to its estimate.
    """

    def sum_over_neighbors(term: str) -> str:
        return f"aggregate(neighbors, 0D, (total, near) -> total + {term})"

    # Normalize weights by the nearest point's weight to avoid overflow.
    weight = (
        "if(near.distance = 0, 1, pow(get(neighbors, 0).distance / near.distance, 2))"
    )
    return nearest_neighbors(queries, points.select("id", *AXES, value), k).selectExpr(
        "id",
        f"try_divide({sum_over_neighbors(f'{weight} * near.{value}')}, {sum_over_neighbors(weight)}) AS {value}",
        "array_max(neighbors.distance) AS reach",
    )


def neighbor_outliers(
    points: DataFrame, k: int = 8, deviations: float = 2.0
) -> DataFrame:
    """Flag statistical outliers, returning ``id, spacing, is_outlier``.

    ``spacing`` is a point's mean distance to its ``k`` nearest neighbours. An outlier's spacing is
    more than ``deviations`` standard deviations above the mean spacing.
    """
    regular, coincident = _split_coincident_points(points.select("id", *AXES), k)
    # Search for k + 1, as each point matches itself. Coincident points have all neighbours at distance 0.
    neighbors = TiledCloud.of(
        regular.unionByName(_top_k_per_position(coincident, k)), k + 1
    ).search(regular)
    distance_sum = (
        "aggregate(neighbors.distance, 0D, (total, distance) -> total + distance)"
    )
    spacings = neighbors.selectExpr(
        "id", f"try_divide({distance_sum}, size(neighbors) - 1) AS spacing"
    )
    spacings, metrics = materialize_with_metrics(
        spacings.union(coincident.selectExpr("id", "0D")),
        usual=f"coalesce(avg(spacing) + {deviations}D * stddev_pop(spacing), 0)",
    )
    return spacings.selectExpr(
        "*", f"coalesce(spacing > {metrics['usual']}D, false) AS is_outlier"
    )


def surface_normals(points: DataFrame, k: int = 15) -> DataFrame:
    """Estimate surface normals from each point and its ``k`` nearest neighbours.

    Returns ``id, spread, variation, nx, ny, nz``. ``spread`` is the neighbourhood's total variance
    and ``variation`` the fraction along the unit normal, the direction of least variance. If all
    points in the neighbourhood coincide, ``spread`` is 0 and the other features are null.
    """
    regular, coincident = _split_coincident_points(
        points.selectExpr("id", *AXES, "array(x, y, z) AS at"), k
    )
    neighbors = TiledCloud.of(
        regular.unionByName(_top_k_per_position(coincident, k)), k + 1
    ).search(regular)
    shape_udf = arrow_udf(
        _compute_shape_features, ", ".join(f"{name} double" for name in _SHAPE_COLUMNS)
    )
    shapes = neighbors.select("id", shape_udf(flatten("neighbors.at")).alias("shape"))
    coincident_shapes = coincident.selectExpr("id", "0D AS spread")
    return shapes.select("id", "shape.*").unionByName(
        coincident_shapes, allowMissingColumns=True
    )


def _compute_shape_features(neighborhoods: pa.Array) -> pa.Array:
    positions = neighborhoods.flatten().to_numpy().astype(np.float64).reshape(-1, 3)
    columns = estimate_normals(positions, neighborhoods.value_lengths().to_numpy() // 3)
    return pa.StructArray.from_arrays(
        [pa.array(column, from_pandas=True) for column in columns], _SHAPE_COLUMNS
    )


def _split_coincident_points(points: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Split points into those at positions shared by at most ``k`` points, and the rest."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    hot_positions = materialize_with_count(
        points.groupBy(*AXES).count().where(f"count > {k}").drop("count")
    )
    return lookup_join(points, hot_positions, AXES, "left_anti"), lookup_join(
        points, hot_positions, AXES, "left_semi"
    )


def _top_k_per_position(coincident: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per position; ties break by id, so no others can be in a top ``k``."""
    return top_n_per_group(coincident, AXES, "id", k).drop("nth")
