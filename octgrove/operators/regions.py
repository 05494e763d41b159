"""Batched box and sphere range queries over a point cloud in the unit cube.

A box covers ``min <= coordinate < max`` on each axis. Bounds may be infinite; a box that is flat
or inverted, or has a null or NaN bound, matches nothing.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, signum

from octgrove.functions.cells import (
    GRID_AXES,
    ancestor_code,
    cell_code,
    cell_key,
    cube_of_key,
    grid_code,
)
from octgrove.functions.coordinates import (
    AXES,
    has_finite_position,
    is_finite,
    all_axes_match,
    per_axis,
)
from octgrove.functions.geometry import distance
from octgrove.operators.counts import cell_counts
from octgrove.plans.checkpoints import SizedFrame, materialize_with_metrics
from octgrove.plans.joins import lookup_join

_MAX_DEPTH = 14


@dataclass(frozen=True)
class BoxGrid:
    """Boxes indexed by the grid cells they overlap, which turns a range query into an equi-join.

    Each box is indexed at the even depth where its longest side spans one to four cells. This gives
    at most 125 entries per box, and a point has to probe only the few depths that are in use.
    """

    entries: SizedFrame
    depths: tuple[int, ...]

    @classmethod
    def of(cls, boxes: DataFrame) -> "BoxGrid":
        """Index boxes with bounds ``x_min, x_max, ...``; queries return all of their columns."""
        overlaps_unit_cube = all_axes_match(
            "{0}_min < least({0}_max, 1) AND nanvl({0}_max, 0) > 0"
        )
        side_lengths = ", ".join(per_axis("least({0}_max, 1) - greatest({0}_min, 0)"))
        depth = f"int(least(2 * floor(1 - log2(greatest({side_lengths})) / 2), {_MAX_DEPTH}))"
        box_cells = boxes.filter(overlaps_unit_cube).selectExpr(
            "*", f"{depth} AS _box_depth"
        )
        scale = "shiftleft(1, _box_depth)"
        for grid_axis, axis in zip(GRID_AXES, AXES):
            first = f"floor(greatest({axis}_min, 0) * {scale})"
            last = f"ceil(least({axis}_max, 1) * {scale}) - 1"
            box_cells = box_cells.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS _{grid_axis}"
            )
        corner = [
            f"shiftleft(_{grid_axis}, {_MAX_DEPTH} - _box_depth)"
            for grid_axis in GRID_AXES
        ]
        box_cells = box_cells.select(
            *boxes.columns, "_box_depth", grid_code(_MAX_DEPTH, corner).alias("_code")
        )
        entries, metrics = materialize_with_metrics(
            box_cells.withColumn(
                "_code", ancestor_code("_code", f"{_MAX_DEPTH} - _box_depth")
            ),
            size="count(*)",
            depths="collect_set(_box_depth)",
        )
        return cls(
            SizedFrame(entries, metrics["size"]),
            tuple(sorted(metrics["depths"])) or (0,),
        )

    def points_inside(self, points: DataFrame) -> DataFrame:
        """Join each point to the boxes that contain it, keeping the columns of both."""
        probes = (
            points.withColumn("_code", cell_code(_MAX_DEPTH))
            .withColumn("_depth", explode(lit(list(self.depths))))
            .withColumn("_code", ancestor_code("_code", f"{_MAX_DEPTH} - _depth"))
        )
        return (
            lookup_join(probes, self.entries, ["_code"])
            .filter(all_axes_match("{0}_min <= {0} AND {0} < {0}_max"))
            .drop("_code", "_depth", "_box_depth")
        )

    def cells_touched(self, cells: DataFrame) -> DataFrame:
        """Join each ``cell``, at any depth, to the boxes that intersect it.

        Adds the cell's bounds ``x_low, x_high, ...`` and ``is_inside`` if the box fully contains it.
        A cell at least as deep as a box joins on its ancestor at the box's depth. To match larger
        cells, the box is also indexed under the ancestors of its entries.
        """
        entries = (
            self.entries.rows.selectExpr(
                "*", "explode(sequence(0, _box_depth)) AS _levels_up"
            )
            .withColumn("_code", ancestor_code("_code", "_levels_up"))
            .distinct()
        )
        indexed_depths = ", ".join(map(str, self.depths))
        probe_depths = f"array_union(array({indexed_depths}), array(least(length(cell), {_MAX_DEPTH})))"
        probes = (
            cells.withColumns(cube_of_key())
            .withColumn("_code", cell_code(_MAX_DEPTH, "{0}_low"))
            .selectExpr("*", f"explode({probe_depths}) AS _depth")
            .filter("_depth <= length(cell)")
            .withColumn("_code", ancestor_code("_code", f"{_MAX_DEPTH} - _depth"))
        )
        return (
            lookup_join(probes, entries, ["_code"])
            .filter("_depth = least(length(cell), _box_depth)")
            .filter(all_axes_match("{0}_min < {0}_high AND {0}_low < {0}_max"))
            .withColumn(
                "is_inside",
                all_axes_match("{0}_min <= {0}_low AND {0}_high <= {0}_max"),
            )
            .drop("_code", "_depth", "_box_depth", "_levels_up")
        )


def box_totals(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Aggregate count, total mass and centre of mass per ``box_id``. Unknown ``mass`` is null."""
    totals = (
        BoxGrid.of(boxes)
        .points_inside(points)
        .groupBy("box_id")
        .agg(
            expr("count(*) AS n_points"),
            expr("count(mass) AS n_weighed"),
            expr("sum(mass) AS total_mass"),
            *map(expr, per_axis("sum(mass * {0}) / sum(mass) AS {0}_mean")),
        )
    )
    all_box_totals = boxes.select("box_id").join(totals, "box_id", "left")
    return all_box_totals.fillna(0, ["n_points", "n_weighed", "total_mass"])


def estimate_box_counts(
    points: DataFrame, boxes: DataFrame, depth: int = 6
) -> DataFrame:
    """Return ``box_id, n_low, n_high, estimate`` using only the cell counts of a uniform grid.

    Fully contained cells give a lower bound on the true count and intersecting cells an upper bound.
    The estimate assumes that points are uniformly distributed within each cell.
    """
    counts = cell_counts(points.withColumn("cell", cell_key(depth)))
    axis_overlap = f"((least({{0}}_max, {{0}}_high) - greatest({{0}}_min, {{0}}_low)) * {2**depth})"
    overlap_fraction = " * ".join(per_axis(axis_overlap))
    estimates = (
        BoxGrid.of(boxes)
        .cells_touched(counts)
        .groupBy("box_id")
        .agg(
            expr("sum(if(is_inside, n_points, 0)) AS n_low"),
            expr("sum(n_points) AS n_high"),
            expr(f"sum(n_points * ({overlap_fraction})) AS estimate"),
        )
    )
    return boxes.select("box_id").join(estimates, "box_id", "left").fillna(0)


def sphere_search(points: DataFrame, spheres: DataFrame) -> DataFrame:
    """Return ``sphere_id, id, distance`` for points within ``radius`` of each centre, inclusive."""
    valid_spheres = spheres.filter(
        has_finite_position() & is_finite("radius") & (signum("radius") >= 0)
    )
    # Pad the bounding box so that it includes points whose distance rounds down to the radius.
    padded_radius = "(radius + 1e-12 * (1 + radius + abs({0})))"
    bounding_boxes = valid_spheres.selectExpr(
        "sphere_id",
        "radius",
        *per_axis("{0} AS {0}_centre"),
        *per_axis(f"{{0}} - {padded_radius} AS {{0}}_min"),
        *per_axis(f"{{0}} + {padded_radius} AS {{0}}_max"),
    )
    return (
        BoxGrid.of(bounding_boxes)
        .points_inside(points)
        .withColumn("distance", distance("{0}", "{0}_centre"))
        .filter("distance <= radius")
        .select("sphere_id", "id", "distance")
    )
