"""Deduplication of reports and change feeds, and incremental index maintenance."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from octgrove.functions.cells import cell_key
from octgrove.functions.coordinates import (
    AXES,
    in_unit_cube,
    per_axis,
    stored_position_error,
)
from octgrove.operators.octree import DEFAULT_CAPACITY, DEFAULT_LEVELS, Octree
from octgrove.plans.checkpoints import SizedFrame, materialize_with_count, materialize
from octgrove.plans.joins import broadcast_if_small, lookup_join


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return ``id, x, y, z, seq`` from the report with the highest ``seq`` for each id.

    Positions are cast to float for storage. If ``seq`` is tied, null or absent, the report with
    the greatest ``(x, y, z)`` is selected.
    """
    seq = "seq" if "seq" in reports.columns else "bigint(NULL) AS seq"
    # Adding zero normalizes -0 to 0, so that the result does not depend on row order.
    position = ", ".join(per_axis("float({0}) + 0F AS {0}"))
    latest_reports = reports.groupBy("id").agg(
        expr(f"max(struct({seq}, {position})) AS newest")
    )
    return latest_reports.select("id", *per_axis("newest.{0}"), "newest.seq")


def change_rejection_reason() -> Column:
    """Return a change's rejection reason, or null if valid. Removals do not require a position."""
    return when(~col("is_removal"), stored_position_error())


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per id by ``changed_at``, breaking ties by highest ``change_id``.

    Positions are cast to float for storage, and are null for removals.
    """
    position = ", ".join(per_axis("if(is_removal, NULL, float({0})) AS {0}"))
    latest_change = expr(
        f"max(struct(changed_at, change_id, is_removal, {position})) AS newest"
    )
    return changes.groupBy("id").agg(latest_change).select("id", "newest.*")


def index_edits(
    moves: SizedFrame,
    cells: DataFrame,
    leaves: DataFrame,
    load_entries: Callable[[DataFrame], DataFrame],
    capacity: int = DEFAULT_CAPACITY,
    max_levels: int = DEFAULT_LEVELS,
) -> tuple[DataFrame, DataFrame]:
    """Compute the incremental edits that make a bounded index match a full rebuild after ``moves``.

    ``moves`` has one ``id, x, y, z`` row per changed point; a point whose new position is null or
    outside the unit cube is removed from the index. ``cells`` has ``id, cell`` for at least those
    points, and ``leaves`` has ``cell, n_points`` for the whole index. ``load_entries`` is called
    only for leaves that split or merge, and may return a superset of their index rows.

    Returns ``id, old_cell, new_cell, x, y, z`` for the affected entries, where a null cell means
    the point is not in the index, and ``cell, n_points`` for the leaves whose point count changes.
    """
    moved_ids = broadcast_if_small(SizedFrame(moves.rows.select("id"), moves.size))
    old_entries = materialize(cells.join(moved_ids, "id", "left_semi"))
    points_to_index = moves.rows.filter(in_unit_cube()).select("id", *AXES)
    remaining_counts = materialize(
        leaves.union(old_entries.selectExpr("cell", "-1"))
        .groupBy("cell")
        .agg(expr("sum(n_points) AS n_points"))
        .filter("n_points > 0")
    )

    def build_tree(leaf_counts: DataFrame, points: DataFrame) -> Octree:
        point_counts = points.select(
            cell_key(max_levels).alias("cell"), expr("1L AS n_points")
        )
        return Octree.from_counts(
            leaf_counts.unionByName(point_counts), capacity, max_levels
        )

    tree = build_tree(remaining_counts, points_to_index)
    stale_leaves = materialize_with_count(
        remaining_counts.join(broadcast_if_small(tree.leaves()), "cell", "left_anti")
    )
    if stale_leaves.size:
        # Counts alone cannot resolve leaves that split, so load their points to finish the tree.
        stale_entries = lookup_join(
            load_entries(stale_leaves.rows), stale_leaves, ["cell"], "left_semi"
        )
        stale_entries = materialize(stale_entries.join(moved_ids, "id", "left_anti"))
        old_entries = old_entries.unionByName(stale_entries.select("id", "cell"))
        points_to_index = points_to_index.unionByName(stale_entries.select("id", *AXES))
        tree = build_tree(
            remaining_counts.join(
                broadcast_if_small(stale_leaves), "cell", "left_anti"
            ),
            points_to_index,
        )
    entry_edits = tree.locate(points_to_index, name="new_cell").join(
        old_entries, "id", "full"
    )
    joined_counts = tree.leaves().rows.join(
        leaves.toDF("cell", "n_before"), "cell", "full"
    )
    return (
        entry_edits.selectExpr("id", "cell AS old_cell", "new_cell", *AXES),
        joined_counts.filter("NOT n_points <=> n_before").drop("n_before").fillna(0),
    )
