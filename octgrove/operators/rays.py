"""Ray casting through a point cloud, assuming uniform density within each octree leaf."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, when

from octgrove.functions.coordinates import AXES, per_axis
from octgrove.functions.geometry import distance
from octgrove.operators.octree import Octree
from octgrove.operators.reshaping import union_levels
from octgrove.plans.checkpoints import SizedFrame, materialize
from octgrove.plans.joins import lookup_join

# A ray is ``{0}_from + t * {0}_way`` for t from 0 to 1, and a segment is its part inside one cell.
_RAY_COLUMNS = ["id", *per_axis("{0}_from"), *per_axis("{0}_way")]


def cast_rays(
    tree: Octree, viewpoint: Sequence[float], targets: DataFrame, opaque: float = 1.0
) -> DataFrame:
    """Return ``id, thickness, blocked_at`` for the ray from the viewpoint to each target.

    Targets have a unique ``id`` and a position in the unit cube. A leaf's density is its fraction
    of the points divided by its volume, and ``thickness`` is the integral of density along the ray.
    ``blocked_at`` is the distance at which the integral reaches ``opaque``, or null.

    Rays traverse the tree breadth-first, one join per level, and are subdivided only in split cells.
    """
    if not opaque > 0:
        raise ValueError(f"opaque must be above 0, got {opaque}")
    frontier = _clip_rays_to_root(viewpoint, targets, tree.n_points)
    leaf_segments = []
    is_split = col("n_points") > tree.capacity
    for depth in range(tree.deepest_leaf):
        leaf_segments.append(frontier.filter(~is_split & (col("n_points") > 0)))
        level_cells = tree.families.rows.filter(f"length(cell) = {depth}").drop(
            "n_points"
        )
        child_counts = SizedFrame(level_cells, min(tree.families.size, 8**depth))
        frontier = materialize(
            _split_segments_by_child(
                lookup_join(frontier.filter(is_split), child_counts, ["cell"]), depth
            )
        )
    segments = union_levels(*leaf_segments, frontier.filter("n_points > 0"))

    ray_length = distance("{0}_way", "0")
    density = expr(f"n_points * pow(8, length(cell)) / {max(1, tree.n_points)}")
    segment_thickness = density * ray_length * (col("t_out") - col("t_in"))
    cumulative_thickness = F.sum(segment_thickness).over(
        Window.partitionBy("id").orderBy("t_in")
    )
    blocked_distance = col("t_out") * ray_length - (col("so_far") - opaque) / density
    segments_by_ray = segments.withColumn("so_far", cumulative_thickness).groupBy("id")
    ray_totals = segments_by_ray.agg(
        F.max("so_far").alias("thickness"),
        min_by(blocked_distance, when(col("so_far") >= opaque, col("t_in"))).alias(
            "blocked_at"
        ),
    )
    return targets.select("id").join(ray_totals, "id", "left").fillna(0.0, "thickness")


def _clip_rays_to_root(
    viewpoint: Sequence[float], targets: DataFrame, n_points: int
) -> DataFrame:
    origin_columns = {
        f"{axis}_from": lit(float(value)) for axis, value in zip(AXES, viewpoint)
    }
    t_entry_exprs = per_axis("try_divide(if({0}_way > 0, 0, 1) - {0}_from, {0}_way)")
    return (
        targets.withColumns(origin_columns)
        .selectExpr("*", *per_axis("double({0}) - {0}_from AS {0}_way"))
        .selectExpr(
            *_RAY_COLUMNS,
            f"greatest(0D, {', '.join(t_entry_exprs)}) AS t_in",
            "1D AS t_out",
            *per_axis("0.5D AS {0}_middle"),
            # Avoid a literal join key, which would turn the first join into a nested loop join.
            "left(string(x), 0) AS cell",
            f"{n_points}L AS n_points",
        )
    )


def _split_segments_by_child(segments: DataFrame, depth: int) -> DataFrame:
    """Split each segment where it intersects the three midplanes of its cell."""
    t_midplane = (
        "least(greatest(try_divide({0}_middle - {0}_from, {0}_way), t_in), t_out)"
    )
    split_points = (
        f"sort_array(array(t_in, {', '.join(per_axis(t_midplane))}, t_out)) AS cuts"
    )
    is_upper = "int({0}_from + {0}_way * (t_in + t_out) / 2 >= {0}_middle) AS {0}_bit"
    return (
        segments.selectExpr("*", split_points)
        .selectExpr("*", "explode(array(0, 1, 2, 3)) AS nth")
        .withColumns({"t_in": expr("cuts[nth]"), "t_out": expr("cuts[nth + 1]")})
        .filter("t_in < t_out")
        .selectExpr("*", *per_axis(is_upper), "x_bit + 2 * y_bit + 4 * z_bit AS digit")
        .selectExpr(
            *_RAY_COLUMNS,
            "t_in",
            "t_out",
            *per_axis(
                f"{{0}}_middle + ({{0}}_bit - 0.5D) / {2 ** (depth + 1)} AS {{0}}_middle"
            ),
            "cell || string(digit) AS cell",
            "child_points[digit] AS n_points",
        )
    )
