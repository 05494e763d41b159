"""Octree topology: node statistics, leaf adjacency and 2:1 balancing."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, left

from octgrove.functions.cells import GRID_AXES, grid_key, grid_position_of_key
from octgrove.functions.coordinates import per_axis
from octgrove.functions.geometry import BOUNDS, enclosing_bounds
from octgrove.operators.counts import cell_counts, with_ancestors
from octgrove.operators.octree import Octree
from octgrove.operators.splits import SplitCells
from octgrove.plans.checkpoints import materialize_with_count
from octgrove.plans.joins import lookup_join

_NEIGHBOR_OFFSETS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=3) if any(offset)
]


def tree_nodes(index: DataFrame) -> DataFrame:
    """Compute statistics for each cell of an index and all of its ancestors.

    ``child_mask`` has bit ``d`` set if child ``d`` exists. Counts, tight bounds and means are
    aggregated over the whole subtree.
    """
    axis_sums = map(expr, per_axis("sum({0}) AS {0}_sum"))
    leaves = index.groupBy("cell").agg(
        expr("count(*) AS n"), *enclosing_bounds(), *axis_sums
    )
    child_digit = "int(substring(cell, length(ancestor) + 1, 1))"
    return (
        with_ancestors(leaves)
        .groupBy("ancestor")
        .agg(
            expr(
                f"bit_or(if(cell = ancestor, 0, shiftleft(1, {child_digit}))) AS child_mask"
            ),
            expr("sum(n) AS n_points"),
            *enclosing_bounds(BOUNDS),
            *map(expr, per_axis("sum({0}_sum) / sum(n) AS {0}_mean")),
        )
        .withColumnRenamed("ancestor", "cell")
    )


def leaf_neighbors(tree: Octree) -> DataFrame:
    """Return ``cell_a, cell_b, contact`` for occupied leaves sharing a face, edge or corner.

    Each leaf looks up the 26 adjacent cells at its own depth, which finds all neighbours of equal
    or larger size. Pairs with a smaller neighbour are found by that neighbour's lookup.
    """
    leaves = tree.leaves()
    offsets_sql = ", ".join(
        f"struct({di}, {dj}, {dk})" for di, dj, dk in _NEIGHBOR_OFFSETS
    )
    adjacent_cells = (
        leaves.rows.withColumns(grid_position_of_key())
        .selectExpr("*", f"inline(array({offsets_sql})) AS (di, dj, dk)")
        .selectExpr(
            "cell AS origin",
            "length(cell) AS depth",
            *(f"{axis} + d{axis} AS {axis}" for axis in GRID_AXES),
            "abs(di) + abs(dj) + abs(dk) AS n_axes",
        )
        .filter(_in_grid_sql("depth"))
    )
    candidate_pairs = tree.locate(
        adjacent_cells, _key_at_depth(tree.deepest_leaf)
    ).select("origin", "cell", "n_axes")
    return (
        lookup_join(candidate_pairs, leaves, ["cell"], "left_semi")
        .groupBy(
            expr("least(origin, cell) AS cell_a"),
            expr("greatest(origin, cell) AS cell_b"),
        )
        .agg(expr("elt(min(n_axes), 'face', 'edge', 'corner') AS contact"))
    )


def balance_tree(tree: Octree, points: DataFrame) -> DataFrame:
    """Apply the fewest splits needed for face-adjacent leaves to differ by at most one level.

    Returns ``cell, n_points, is_added`` for all leaves, which together cover the unit cube.
    """
    if tree.deepest_leaf == 0:
        root_sql = f"SELECT '' AS cell, {tree.n_points}L AS n_points, false AS is_added"
        return points.sparkSession.sql(root_sql)
    splits = tree.splits().selectExpr("length(cell) AS depth", "cell", "n_points")
    splits = splits.withColumns(grid_position_of_key()).drop("cell")
    for depth in range(tree.deepest_leaf - 1, 1, -1):
        splits = _add_forced_splits(splits, depth)
    splits = materialize_with_count(
        splits.select(_key_at_depth(tree.deepest_leaf).alias("cell"), "n_points")
    )

    children = splits.rows.selectExpr(
        "*", "explode(sequence(0, 7)) AS digit"
    ).selectExpr("cell || string(digit) AS cell", "n_points = 0 AS is_added")
    leaves = children.join(splits.rows, "cell", "left_anti")
    counts = cell_counts(SplitCells(splits, tree.deepest_leaf).locate(points))
    return leaves.join(counts, "cell", "left").selectExpr(
        "cell", "coalesce(n_points, 0) AS n_points", "is_added"
    )


def _add_forced_splits(splits: DataFrame, depth: int) -> DataFrame:
    """Add the splits that 2:1 balance requires for the split cells at ``depth``.

    A split cell's face neighbours must exist, so their parents must be split too. Three of the
    six are siblings and already exist. Splits added only for balance have ``n_points`` set to 0.
    """
    forced_splits = []
    for offset_axis in GRID_AXES:
        parent_position = [
            f"shiftright({axis} + {f'2 * ({axis} & 1) - 1' if axis == offset_axis else 0}, 1) AS {axis}"
            for axis in GRID_AXES
        ]
        forced_splits.append(
            f"struct(depth - 1 AS depth, {', '.join(parent_position)}, 0L AS n_points)"
        )
    original = "struct(depth, i, j, k, n_points)"
    cells_sql = f"if(depth = {depth}, array({original}, {', '.join(forced_splits)}), array({original}))"
    return (
        splits.selectExpr(f"inline({cells_sql})")
        .filter(_in_grid_sql("depth"))
        .groupBy("depth", *GRID_AXES)
        .agg(expr("max(n_points) AS n_points"))
    )


def _in_grid_sql(depth: str) -> str:
    return f"least(i, j, k) >= 0 AND greatest(i, j, k) < shiftleft(1L, {depth})"


def _key_at_depth(max_depth: int) -> Column:
    """Return the cell key of grid position ``i, j, k`` at each row's ``depth``."""
    first_descendant = [f"shiftleft({axis}, {max_depth} - depth)" for axis in GRID_AXES]
    return left(grid_key(max_depth, first_descendant), col("depth"))
