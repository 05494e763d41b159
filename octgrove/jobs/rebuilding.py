"""Resumable index rebuilds, written in parts so that an interrupted run loses little work."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from octgrove.functions.cells import level_bound
from octgrove.functions.coordinates import AXES, has_finite_position
from octgrove.operators.builders import bottom_up_cell
from octgrove.operators.octree import DEFAULT_CAPACITY, Octree
from octgrove.operators.splits import SplitCells
from octgrove.plans.checkpoints import SizedFrame
from octgrove.sources.keyed import KeyedTable
from octgrove.sources.tables import INDEX_LAYOUT, AppendOnlyTable, TableLayout, Table

_BUILD_STATE_LAYOUT = TableLayout(
    "n_points long, checksum long, capacity long, n_parts long, n_splits long"
)


def rebuild_index(
    points_df: DataFrame,
    table: KeyedTable,
    capacity: int = DEFAULT_CAPACITY,
    n_parts: int = 4,
    max_parts: int | None = None,
) -> bool:
    """Overwrite an index table with the bottom-up index of the finite points; return True if done.

    The tree, then up to eight parts of whole octants, are staged in a directory next to the table
    while readers still see the old index. Call again to resume a run that was interrupted or that
    stopped after ``max_parts``. The rebuild restarts if the points or settings have changed.
    """
    if not 1 <= n_parts <= 8:
        raise ValueError(f"n_parts must be from 1 to 8, got {n_parts}")
    spark = table.spark
    staging_dir = f"{table.location}-draft"
    state_table = Table(spark, f"{staging_dir}/build", _BUILD_STATE_LAYOUT).create()
    splits_table = Table(
        spark, f"{staging_dir}/splits", TableLayout("cell string, n_points long")
    )
    parts_table = AppendOnlyTable(
        spark, f"{staging_dir}/parts", TableLayout(INDEX_LAYOUT.schema)
    )

    valid_df = points_df.filter(has_finite_position())
    n_points, checksum = valid_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(id, x, y, z))"
    ).first()
    fingerprint = (n_points, checksum, capacity, n_parts)
    max_levels = level_bound(n_points)
    state = state_table.read().first()
    if state is None or state[:-1] != fingerprint:
        state_table.truncate()
        parts_table.truncate()
        tree = Octree.grow(valid_df, capacity, max_levels + 1)
        splits_table.fill(tree.splits())
        state = (*fingerprint, tree.families.size)
        state_table.fill(
            spark.range(1).select(*map(lit, state)).toDF(*state_table.read().columns)
        )

    stored_tree = SplitCells(SizedFrame(splits_table.read(), state[-1]), max_levels + 1)
    missing_parts = [part for part in range(n_parts) if not parts_table.has(part)]
    for part in missing_parts[:max_parts]:
        located_df = stored_tree.locate(valid_df.filter(_part_filter(part, n_parts)))
        parts_table.append_once(
            part, located_df.withColumn("cell", bottom_up_cell(max_levels))
        )
    if missing_parts[:max_parts] != missing_parts:
        return False
    table.overwrite(SizedFrame(parts_table.read(), n_points))
    state_table.truncate()
    parts_table.truncate()
    return True


def _part_filter(part: int, n_parts: int) -> Column:
    """Select the part's octants with coordinate comparisons, which allow predicate pushdown."""
    comparisons = ("< 0.5F", ">= 0.5F")
    octant_predicates = (
        " AND ".join(
            f"{axis} {comparisons[octant >> bit & 1]}" for bit, axis in enumerate(AXES)
        )
        for octant in range(8)
        if octant * n_parts // 8 == part
    )
    return expr(" OR ".join(octant_predicates))
