"""Uniform-grid aggregations of a point cloud in the unit cube."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from octgrove.functions.cells import GRID_AXES, cell_key, grid_position
from octgrove.functions.coordinates import AXES, per_axis
from octgrove.functions.geometry import distance


def voxel_downsample(points: DataFrame, depth: int = 6) -> DataFrame:
    """Return each occupied cell's point count, centroid, and the ``id`` nearest the cell centre."""
    centre_distance = distance(
        "{0}", f"((floor({{0}} * {2**depth}D) + 0.5D) / {2**depth}D)"
    )
    return points.groupBy(cell_key(depth).alias("cell")).agg(
        expr("count(*) AS n_points"),
        *map(expr, per_axis("avg({0}) AS {0}_mean")),
        F.min(struct(centre_distance, "id"))["id"].alias("id"),
    )


def density_projection(points: DataFrame, max_zoom: int = 8) -> DataFrame:
    """Project points along each axis, returning ``plane, zoom, u, v, n_points`` per occupied pixel.

    Points are counted only at ``max_zoom``; lower zoom levels are rolled up from those counts.
    """
    return (
        points.withColumns(grid_position(max_zoom))
        .selectExpr("stack(3, 'xy', i, j, 'xz', i, k, 'yz', j, k) AS (plane, u, v)")
        .groupBy("plane", "u", "v")
        .count()
        .selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy(
            "plane",
            "zoom",
            *(
                expr(f"int(shiftright({axis}, {max_zoom} - zoom)) AS {axis}")
                for axis in "uv"
            ),
        )
        .agg(expr("sum(count) AS n_points"))
    )


def mass_grid(bodies: DataFrame, depth: int = 6) -> DataFrame:
    """Distribute each body's ``mass`` trilinearly over its cell's corners (cloud-in-cell).

    Returns ``i, j, k, n_points, mass`` for each grid node that receives mass.
    """
    node_exprs, weight_exprs = [], []
    for bit, (index, axis) in enumerate(zip(GRID_AXES, AXES)):
        scaled = f"{axis} * {2**depth}D"
        node_exprs.append(f"int({scaled}) + getbit(corner, {bit}) AS {index}")
        weight_exprs.append(f"(1 - abs({scaled} - {index}))")
    return (
        bodies.selectExpr(*AXES, "mass", "explode(sequence(0, 7)) AS corner")
        .selectExpr("*", *node_exprs)
        .selectExpr(*GRID_AXES, f"mass * {' * '.join(weight_exprs)} AS share")
        .filter("share > 0")
        .groupBy(*GRID_AXES)
        .agg(expr("count(*) AS n_points"), expr("sum(share) AS mass"))
    )


def cloud_change_cells(old: DataFrame, new: DataFrame, depth: int = 5) -> DataFrame:
    """Return ``cell, n_old, n_new, status`` for each cell occupied in either point cloud."""
    cell = cell_key(depth).alias("cell")
    status = "CASE WHEN n_old = 0 THEN 'appeared' WHEN n_new = 0 THEN 'vanished' ELSE 'both' END"
    return (
        old.select(cell, expr("false AS is_new"))
        .unionByName(new.select(cell, expr("true AS is_new")))
        .groupBy("cell")
        .agg(expr("count_if(NOT is_new) AS n_old"), expr("count_if(is_new) AS n_new"))
        .selectExpr("*", f"{status} AS status")
    )
