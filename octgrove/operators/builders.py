"""Index builders that prepend a ``cell`` column to the points and preserve all other columns.

Capacity is inclusive and counts rows, not distinct ids. The input is scanned more than once, so
it must be deterministic. Null or non-finite positions raise an error. Positions outside [0, 1)
are clamped to the nearest cell, or also raise an error with ``out_of_range="error"``.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from octgrove.functions.cells import MAX_DEPTH, validate_depth, wrapped_key
from octgrove.functions.coordinates import has_finite_position, in_unit_cube
from octgrove.operators.octree import (
    DEFAULT_CAPACITY,
    DEFAULT_LEVELS,
    Octree,
    check_capacity,
)

OutOfRange = Literal["clamp", "error"]

BUILDERS = ("adaptive", "bounded", "bottom_up")

# Expected sample size for a cell at capacity. At this size, a cell with twice or half the capacity
# is misclassified with a probability below 1e-16.
_SAMPLED_CAPACITY = 200


def assign_cells(points: DataFrame, depth: int = DEFAULT_LEVELS) -> DataFrame:
    """Assign points to cells of a uniform grid. Coordinates outside [0, 1) wrap around."""
    return _move_cell_column_first(
        _validate_positions(points).withColumn("cell", wrapped_key(depth))
    )


def index_adaptive(
    points: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    out_of_range: OutOfRange = "clamp",
) -> DataFrame:
    """Split cells until all are within capacity, unless their points coincide at depth 30."""
    return index_bounded(points, capacity, MAX_DEPTH, out_of_range)


def index_bounded(
    points: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_levels: int = DEFAULT_LEVELS,
    out_of_range: OutOfRange = "clamp",
    by: Sequence[str] = (),
) -> DataFrame:
    """Split over-capacity cells down to depth ``max_levels``, where they may exceed capacity.

    If ``by`` is given, a separate tree is built per group. The grouping columns must not be null.
    """
    validate_depth(max_levels, name="max_levels")
    tree = Octree.grow(
        _validate_positions(points, out_of_range), capacity, max_levels, by
    )
    return _move_cell_column_first(tree.locate(points))


def index_bottom_up(
    points: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_levels: int = DEFAULT_LEVELS,
    out_of_range: OutOfRange = "clamp",
) -> DataFrame:
    """Index each point one level below its deepest over-capacity cell of depth 1 to ``max_levels``.

    Points without such a cell merge into the root, which may therefore hold up to eight times
    the capacity. This equals the bounded index with one extra level and no cells at depth 1.
    """
    validate_depth(max_levels, MAX_DEPTH - 1, "max_levels")
    bounded_index = index_bounded(points, capacity, max_levels + 1, out_of_range)
    return bounded_index.withColumn("cell", bottom_up_cell(max_levels))


def get_builder(
    name: str, capacity: int, max_levels: int
) -> Callable[[DataFrame], DataFrame]:
    """Return the named builder from ``BUILDERS``, validating its settings eagerly."""
    if name not in BUILDERS:
        raise ValueError(f"builder must be one of {', '.join(BUILDERS)}, got {name!r}")
    check_capacity(capacity)
    validate_depth(max_levels, MAX_DEPTH - (name == "bottom_up"), "max_levels")
    if name == "adaptive":
        return partial(index_adaptive, capacity=capacity)
    builder = index_bounded if name == "bounded" else index_bottom_up
    return partial(builder, capacity=capacity, max_levels=max_levels)


def bottom_up_cell(max_levels: int) -> Column:
    """Derive the bottom-up cell key from a deeper top-down index with the same capacity."""
    cell = f"left(cell, {max_levels + 1})"
    return expr(f"if(length({cell}) = 1, '', {cell})")


def index_sampled(
    points: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_levels: int = DEFAULT_LEVELS,
    seed: int = 0,
) -> DataFrame:
    """Build the tree from a sample, then assign every point to a cell.

    Leaves shallower than ``max_levels`` hold at most twice the capacity, and split cells hold more
    than half of it. Sampling hashes ``id``, so it does not depend on the partitioning.
    """
    check_capacity(capacity)
    validate_depth(max_levels, name="max_levels")
    sampled_capacity = min(capacity, _SAMPLED_CAPACITY)
    sample = points.filter(
        f"pmod(xxhash64({seed}L, id), {capacity}) < {sampled_capacity}"
    )
    tree = Octree.grow(sample, sampled_capacity, max_levels)
    return _move_cell_column_first(tree.locate(_validate_positions(points)))


def _validate_positions(
    points: DataFrame, out_of_range: OutOfRange = "clamp"
) -> DataFrame:
    """Add a lazy check that raises an error when ``x`` is evaluated for an invalid position."""
    if out_of_range == "clamp":
        is_valid = has_finite_position()
        reason = "is null or not finite"
    elif out_of_range == "error":
        is_valid = in_unit_cube()
        reason = "is not in the unit cube"
    else:
        raise ValueError(
            f"out_of_range must be 'clamp' or 'error', got {out_of_range!r}"
        )
    error_sql = f"raise_error('the position ' || string(array(x, y, z)) || ' {reason}')"
    return points.withColumn("x", when(is_valid, col("x")).otherwise(expr(error_sql)))


def _move_cell_column_first(index: DataFrame) -> DataFrame:
    return index.select("cell", *(name for name in index.columns if name != "cell"))
