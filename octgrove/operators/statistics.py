"""Statistics on the shape of an index and on the octrees that a point cloud would produce."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, length, lit

from octgrove.functions.cells import validate_depth, parent_key
from octgrove.operators.counts import cell_counts, count_pyramid
from octgrove.operators.octree import DEFAULT_CAPACITY, Octree, check_capacity


def summarize(
    weighted_values: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics of the integer column ``value``, with frequency ``weight``.

    The sums are kept as exact decimals to avoid catastrophic cancellation in the variance.
    ``variance`` and ``stdev`` are population statistics.
    """
    sums = weighted_values.groupBy(*group_columns).agg(
        expr("coalesce(sum(nvl2(value, weight, 0)), 0) AS n"),
        expr("sum(bigint(value) * weight) AS total"),
        expr("sum(cast(value AS decimal(38, 0)) * value * weight) AS squares"),
        expr("bigint(min(value)) AS lowest"),
        expr("bigint(max(value)) AS highest"),
    )
    sum_squared_deviations = (
        "double(squares * n - cast(total AS decimal(38, 0)) * total) / nullif(n, 0)"
    )
    return sums.selectExpr(
        *group_columns,
        "n",
        "total",
        "total / nullif(n, 0) AS mean",
        "lowest",
        "highest",
        f"{sum_squared_deviations} / nullif(n, 0) AS variance",
        f"sqrt({sum_squared_deviations} / nullif(n, 0)) AS stdev",
        f"{sum_squared_deviations} / nullif(n - 1, 0) AS sample_variance",
        f"sqrt({sum_squared_deviations} / nullif(n - 1, 0)) AS sample_stdev",
    )


def depth_stats(index: DataFrame) -> DataFrame:
    """Summarize the depth of the points: one value per row, not per cell."""
    depths = index.groupBy(length("cell").alias("value")).agg(
        expr("count(*) AS weight")
    )
    return summarize(depths)


def occupancy_stats(index: DataFrame) -> DataFrame:
    """Summarize the number of points per occupied cell."""
    return summarize(cell_counts(index).selectExpr("n_points AS value", "1L AS weight"))


def shape_stats(counts: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Summarize depth and occupancy from ``cell, n_points`` in one pass, keyed by ``measure``."""
    measures = (
        "stack(2, 'depth', bigint(length(cell)), n_points, 'occupancy', n_points, 1L) "
        "AS (measure, value, weight)"
    )
    return summarize(
        counts.selectExpr(*group_columns, measures), [*group_columns, "measure"]
    )


def compare_builders(indexes: Mapping[str, DataFrame]) -> DataFrame:
    """Compute :func:`shape_stats` for each index, with its name in the ``builder`` column."""

    def count_cells_for_builder(name: str, index: DataFrame) -> DataFrame:
        # Aggregates ignore this null row, but it ensures an empty index still gets summary rows.
        null_row = index.sparkSession.sql("SELECT NULL, NULL")
        return cell_counts(index).union(null_row).withColumn("builder", lit(name))

    counts = reduce(
        DataFrame.union, map(count_cells_for_builder, indexes, indexes.values())
    )
    return shape_stats(counts, ["builder"])


def level_profile(
    points: DataFrame, capacity: int = DEFAULT_CAPACITY, max_depth: int = 12
) -> DataFrame:
    """Profile uniform grid occupancy by depth; ``is_estimate`` marks the suggested level bound."""
    check_capacity(capacity)
    return (
        count_pyramid(points, max_depth)
        .groupBy("cell_depth")
        .agg(
            expr("count(*) AS n_cells"),
            expr(f"count_if(n_points > {capacity}) AS n_full"),
            expr(f"sum(if(n_points > {capacity}, n_points, 0)) AS points_in_full"),
            expr("max(n_points) AS largest"),
            expr("cell_depth = length(conv(sum(n_points), 10, 8)) AS is_estimate"),
        )
    )


def occupancy_quantiles(
    points: DataFrame, percentiles: Sequence[int] = (50, 90, 99), max_depth: int = 10
) -> DataFrame:
    """Return ``cell_depth, pct, n_points``: percentiles of points per occupied non-root cell.

    ``n`` points yield fewer than ``sqrt(2n)`` distinct cell counts at any depth, so their
    histogram is small and gives exact percentiles.
    """
    histogram = (
        count_pyramid(points, max_depth)
        .filter("cell_depth > 0")
        .groupBy("cell_depth", "n_points")
        .agg(expr("count(*) AS n_cells"))
    )
    depth_window = Window.partitionBy("cell_depth")
    return (
        histogram.withColumn(
            "reached", F.sum("n_cells").over(depth_window.orderBy("n_points"))
        )
        .withColumn("total", F.sum("n_cells").over(depth_window))
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter("100 * reached >= pct * total")
        .groupBy("cell_depth", "pct")
        .agg(F.min("n_points").alias("n_points"))
    )


def capacity_sweep(
    points: DataFrame,
    capacities: Sequence[int] = (10, 100, 1000, 10000),
    level_bounds: Sequence[int] = (3, 6, 10),
) -> DataFrame:
    """Summarize the shape of the bounded index for each combination of capacity and level bound.

    Each of these trees is a pruned version of the finest one, so only that tree is built.
    """
    for bound in level_bounds:
        validate_depth(bound, name="a level bound")
    finest_tree = Octree.grow(points, min(capacities), max(level_bounds))
    sibling_window = Window.partitionBy("depth", parent_key())
    return (
        finest_tree.nodes()
        .filter("n_points > 0")
        .withColumn("depth", length("cell"))
        .withColumn("parent_points", F.sum("n_points").over(sibling_window))
        .withColumn("capacity", explode(lit(list(capacities))))
        .filter("depth = 0 OR parent_points > capacity")
        .withColumn("level_bound", explode(lit(list(level_bounds))))
        .filter("depth = level_bound OR (depth < level_bound AND n_points <= capacity)")
        .groupBy("capacity", "level_bound")
        .agg(
            expr("count(*) AS n_leaves"),
            expr("count_if(n_points > capacity) AS n_overfull"),
            expr("max(n_points) AS largest"),
            expr("max(depth) AS max_depth"),
            expr("sum(depth * n_points) / sum(n_points) AS mean_depth"),
        )
    )
