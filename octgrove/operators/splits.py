"""Leaf lookup for rows, given the split cells (internal nodes) of an octree of any size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from octgrove.functions.paths import Paths, TextPaths, paths_to
from octgrove.plans import limits
from octgrove.plans.checkpoints import SizedFrame
from octgrove.plans.joins import HotKeys, fits_broadcast


@dataclass(frozen=True)
class SplitCells:
    """The split cells of an octree, as rows ``*by, cell, n_points``.

    Each cell's parent is also present and has at least as many points.
    """

    cells: SizedFrame
    deepest_leaf: int
    by: tuple[str, ...] = ()

    def locate(
        self, df: DataFrame, key: Column | None = None, name: str = "cell"
    ) -> DataFrame:
        """Add each row's leaf: the shortest prefix of its key that is not split, or the full key.

        ``key`` defaults to the cell key of the row's position. Rows are not shuffled if the split
        cells are small enough to broadcast. Otherwise, the top of the tree is broadcast to partition
        the rows into subtrees with bounded point counts, and one shuffle completes the lookup.
        """
        can_broadcast = fits_broadcast(self.cells)
        paths = (paths_to if can_broadcast and key is None else TextPaths)(
            self.deepest_leaf
        )
        keyed = df.withColumn("_key", paths.of_position() if key is None else key)
        if can_broadcast:
            with_depth = self._bisect(keyed, self.cells.rows, paths)
        else:
            with_depth = self._sweep_subtrees(keyed, paths)
        leaf = expr(paths.to_key(paths.prefix("_key", "_depth")))
        return with_depth.withColumn(name, leaf).drop("_key", "_depth")

    def _bisect(
        self, keyed: DataFrame, split_cells: DataFrame, paths: Paths
    ) -> DataFrame:
        """Count each key's split prefixes in ``_depth`` by binary search, reusing one broadcast."""
        prefix_expr = f"{paths.of_key('cell')} AS _prefix"
        split_prefixes = broadcast(
            split_cells.selectExpr(*self.by, prefix_expr, "true AS _is_split")
        )
        with_depth = keyed.selectExpr("*", "0 AS _depth")
        columns = [f"`{name}`" for name in keyed.columns]
        for bit in reversed(range(self.deepest_leaf.bit_length())):
            probe = paths.prefix("_key", f"_depth + {2**bit - 1}")
            with_depth = (
                with_depth.selectExpr("*", f"{probe} AS _prefix")
                .join(split_prefixes, [*self.by, "_prefix"], "left")
                .selectExpr(
                    *columns, f"_depth + nvl2(_is_split, {2**bit}, 0) AS _depth"
                )
            )
        return with_depth

    def _sweep_subtrees(self, keyed: DataFrame, paths: TextPaths) -> DataFrame:
        """Count split prefixes with a sweep line over the rows and the split cells' key ranges.

        A cell's keys sort after the cell itself and before the cell with ``8`` appended, so the
        ranges that are open at a row correspond to its split prefixes.
        """
        threshold = self._broadcast_threshold()
        top_cells = self.cells.rows.filter(f"n_points > {threshold}")
        subtree_cells = self.cells.rows.filter(f"n_points <= {threshold}")
        subtree_expr = "left(_key, _depth) AS _subtree"
        rows = self._bisect(keyed, top_cells, paths).selectExpr("*", subtree_expr)
        boundaries = self._bisect(
            subtree_cells.withColumnRenamed("cell", "_key"), top_cells, paths
        ).selectExpr(
            *self.by,
            subtree_expr,
            "stack(2, _key, 1, _key || '8', -1) AS (_key, _step)",
        )

        partition_columns = [*self.by, "_subtree"]
        hot_keys = HotKeys.find(
            rows,
            partition_columns,
            max(threshold, limits.max_group_rows(rows.sparkSession)),
        )
        salted = hot_keys.scatter(rows, "_salt").unionByName(
            hot_keys.replicate(boundaries, "_salt"), allowMissingColumns=True
        )
        sweep_window = Window.partitionBy(*partition_columns, "_salt").orderBy("_key")
        n_open = F.sum("_step").over(
            sweep_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            salted.withColumn("_n_open", n_open)
            .filter("_step IS NULL")
            .select(
                *keyed.columns, expr("_depth + int(coalesce(_n_open, 0)) AS _depth")
            )
        )

    def _broadcast_threshold(self) -> int:
        """Return a point count above which the split cells are few enough to broadcast.

        The result is within a factor of two of the smallest such threshold.
        """
        row_budget = limits.max_broadcast_rows(self.cells.rows.sparkSession)
        by_bit_length = self.cells.rows.groupBy(expr("length(bin(n_points))")).count()
        for bits, n_cells in sorted(by_bit_length.collect(), reverse=True):
            row_budget -= n_cells
            if row_budget < 0:
                return 2**bits - 1
        return 0
