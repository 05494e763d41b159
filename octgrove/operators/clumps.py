"""Friends-of-friends clustering of points, and connected regions of dense cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id, when

from octgrove.functions.cells import (
    GRID_AXES,
    MAX_CODE_DEPTH,
    cell_code,
    cell_key,
    grid_position,
    level_bound,
)
from octgrove.functions.coordinates import AXES, per_axis
from octgrove.functions.geometry import BOUNDS, distance, enclosing_bounds, gap
from octgrove.operators.pairs import (
    contact_distance,
    group_pair,
    member_pairs,
    nearby_pairs,
)
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from octgrove.plans.components import connected_components
from octgrove.plans.joins import broadcast_if_small, lookup_join

# Slightly more than sqrt(3), so a grid cell's diagonal is shorter than the linking length.
_CELLS_PER_LINK_LENGTH = 1.75


def find_fof_groups(points: DataFrame, link_length: float | None = None) -> DataFrame:
    """Return ``id, group_id, group_size`` for each point's friends-of-friends group.

    ``group_id`` is the lowest id in the group. Points are linked if they are within
    ``link_length``, which defaults to the contact distance. They are binned into grid cells small
    enough that all points in a cell are linked, so only cells need to be connected and each has a
    bounded number of neighbours at any density. Bounding boxes and one representative point per
    cell resolve most cell pairs; individual points are compared only for the remaining pairs.
    """
    link_length = link_length or contact_distance(points.count())
    cell_size = link_length / _CELLS_PER_LINK_LENGTH
    grid_exprs = [
        f"floor({axis} / {cell_size}D) AS {index}"
        for axis, index in zip(AXES, GRID_AXES)
    ]
    binned = points.selectExpr("id", *AXES, *grid_exprs)
    cells, metrics = materialize_with_metrics(
        binned.groupBy(*GRID_AXES).agg(
            expr("min(id) AS group"),
            expr("count(*) AS n"),
            *map(expr, per_axis("min_by({0}, id) AS {0}")),
            *enclosing_bounds(),
        ),
        size="count(*)",
        n_shared="count_if(n > 1)",
    )
    # Most cells contain only their representative point; only multi-point cells need a join.
    shared_cells = SizedFrame(
        cells.filter("n > 1").select(*GRID_AXES, "group"), metrics["n_shared"]
    )
    other_points = materialize(
        lookup_join(binned, shared_cells, GRID_AXES)
        .filter("id != group")
        .drop(*GRID_AXES)
    )
    positions = cells.select("group", *AXES).union(
        other_points.select("group", *AXES).distinct()
    )

    cell_bounds = SizedFrame(cells.drop(*GRID_AXES, "n"), metrics["size"])
    labels = connected_components(
        _build_cell_edges(cell_bounds, positions, link_length)
    )
    nodes = cells.selectExpr("group AS node", "n AS n_points")
    groups = materialize(
        _with_component_totals(nodes, labels, "node").selectExpr(
            "node AS group", "first AS group_id", "all_points AS group_size", "n_points"
        )
    )
    labelled_points = lookup_join(
        other_points,
        SizedFrame(groups.filter("n_points > 1"), shared_cells.size),
        ["group"],
    )
    return groups.selectExpr("group AS id", "group_id", "group_size").union(
        labelled_points.select("id", "group_id", "group_size")
    )


def find_dense_regions(
    points: DataFrame, min_points: int = 4, depth: int | None = None
) -> DataFrame:
    """Group face-adjacent cells with at least ``min_points`` points into connected regions.

    ``depth`` defaults to the level bound. Returns ``cell, n_points``, plus the region's lowest cell
    key, cell count and point count as ``region_cell, region_size, region_points``.
    """
    depth = level_bound(points.count()) if depth is None else depth
    centre = {
        axis: (col(index) + 0.5) / 2**depth for axis, index in zip(AXES, GRID_AXES)
    }
    dense_cells = materialize_with_count(
        points.withColumns(grid_position(depth))
        .groupBy(*GRID_AXES)
        .agg(expr("count(*) AS n_points"))
        .filter(f"n_points >= {min_points}")
        .withColumns(centre)
        .withColumns({"cell": cell_key(depth), "node": monotonically_increasing_id()})
        .drop(*AXES)
    )
    adjacent_expr = "stack(3, i + 1, j, k, i, j + 1, k, i, j, k + 1) AS (i, j, k)"
    targets = broadcast_if_small(
        SizedFrame(
            dense_cells.rows.selectExpr(*GRID_AXES, "node AS b"), dense_cells.size
        )
    )
    candidate_edges = dense_cells.rows.selectExpr(
        "node AS a", "cell AS place", adjacent_expr
    )
    edges = candidate_edges.join(targets, list(GRID_AXES)).select("a", "b", "place")
    return _with_component_totals(
        dense_cells.rows, connected_components(edges), "cell"
    ).select(
        "cell",
        "n_points",
        col("first").alias("region_cell"),
        col("n_nodes").alias("region_size"),
        col("all_points").alias("region_points"),
    )


def _build_cell_edges(
    cells: SizedFrame, positions: DataFrame, link_length: float
) -> DataFrame:
    """Return edges ``a, b, place`` between grid cells that have at least one linked point pair."""
    locality_key = cell_code(MAX_CODE_DEPTH, "a.{0}").alias("place")
    unresolved_pair = when(distance("a.{0}", "b.{0}") > link_length, group_pair())
    candidates, metrics = materialize_with_metrics(
        nearby_pairs(cells, link_length, BOUNDS)
        .filter("a.group < b.group")
        .filter(gap(BOUNDS.of("a"), BOUNDS.of("b")) <= link_length)
        .select(
            expr("a.group AS a"),
            expr("b.group AS b"),
            locality_key,
            unresolved_pair.alias("doubt"),
        ),
        n_doubtful="count(doubt)",
    )
    unresolved = SizedFrame(
        candidates.filter("doubt IS NOT NULL").select("doubt.*"), metrics["n_doubtful"]
    )
    confirmed = (
        member_pairs(unresolved, positions, link_length)
        .groupBy("group_a", "group_b")
        .agg(F.min(locality_key))
    )
    return candidates.filter("doubt IS NULL").drop("doubt").union(confirmed)


def _with_component_totals(
    nodes: DataFrame, labels: SizedFrame, key_col: str
) -> DataFrame:
    """Return each node's key and ``n_points``, with its component's ``first, n_nodes, all_points``."""
    labelled = materialize(nodes.join(broadcast_if_small(labels), "node", "left"))
    totals = (
        labelled.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min(key_col).alias("first"),
            expr("count(*) AS n"),
            expr("sum(n_points) AS total"),
        )
    )
    # An isolated node is its own component; null join keys would all land in one partition.
    keyed = labelled.withColumn("component", coalesce("component", "node"))
    return lookup_join(keyed, totals, ["component"], "left").selectExpr(
        key_col,
        "n_points",
        f"coalesce(first, {key_col}) AS first",
        "coalesce(n, 1) AS n_nodes",
        "coalesce(total, n_points) AS all_points",
    )
