"""An adaptive octree, stored as a table of split cells.

A cell is split if its point count exceeds the capacity and its depth is less than the maximum. A
point's leaf is the shallowest unsplit cell that contains it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from octgrove.functions.cells import MAX_DEPTH
from octgrove.functions.paths import HASH_DIGITS
from octgrove.operators.growth import LevelBand, TreeGrower, explode_children
from octgrove.operators.splits import SplitCells
from octgrove.plans.checkpoints import SizedFrame

DEFAULT_CAPACITY = 1000
DEFAULT_LEVELS = 10


def check_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")


@dataclass(frozen=True)
class Octree:
    """A single octree, or one per group of the ``by`` columns.

    ``families`` has a row ``*by, cell, n_points, child_points`` for the root and for each split
    cell, where ``child_points`` lists the point counts of the eight children.
    """

    families: SizedFrame
    capacity: int
    max_depth: int
    deepest_leaf: int
    n_points: int
    by: tuple[str, ...]

    @classmethod
    def grow(
        cls,
        points: DataFrame,
        capacity: int = DEFAULT_CAPACITY,
        max_depth: int = DEFAULT_LEVELS,
        by: Sequence[str] = (),
    ) -> "Octree":
        """Build the tree in a few scans of the points, shuffling only aggregated counts."""
        check_capacity(capacity)
        grower = TreeGrower(capacity, max_depth, tuple(by))
        return cls._of_bands(grower, list(grower.bands(points)))

    @classmethod
    def tiling(cls, points: DataFrame, max_tile_rows: int) -> "Octree":
        """Build a tree with at most ``max_tile_rows`` rows per leaf, for in-memory processing.

        Beyond the maximum spatial depth, cells are split by a hash of ``id``, which must be unique.
        """
        return cls.grow(points, max_tile_rows, MAX_DEPTH + HASH_DIGITS)

    @classmethod
    def from_counts(cls, counts: DataFrame, capacity: int, max_depth: int) -> "Octree":
        """Build the tree from ``cell, n_points`` rows, whose keys may have mixed depths."""
        check_capacity(capacity)
        grower = TreeGrower(capacity, max_depth)
        return cls._of_bands(grower, [grower.settle(counts, 0, max_depth)])

    def splits(self) -> DataFrame:
        """Return ``*by, cell, n_points`` for each split cell."""
        return self.families.rows.filter(self._is_split).drop("child_points")

    def nodes(self) -> DataFrame:
        """Return ``*by, cell, n_points, is_leaf`` for every cell, including empty children."""
        root = self.families.rows.filter("cell = ''").drop("child_points")
        children = explode_children(self.families.rows.filter(self._is_split), self.by)
        return root.unionByName(children).withColumn("is_leaf", ~self._is_split)

    def leaves(self, with_empty: bool = False) -> SizedFrame:
        """Return ``*by, cell, n_points`` for each leaf. With ``with_empty``, they cover the unit cube."""
        leaves = self.nodes().filter(
            "is_leaf" if with_empty else "is_leaf AND n_points > 0"
        )
        return SizedFrame(leaves.drop("is_leaf"), 8 * self.families.size)

    def locate(
        self, df: DataFrame, key: Column | None = None, name: str = "cell"
    ) -> DataFrame:
        """Add each row's leaf cell as the column ``name``; see :meth:`SplitCells.locate`."""
        split_cells = SizedFrame(self.splits(), self.families.size)
        return SplitCells(split_cells, self.deepest_leaf, self.by).locate(df, key, name)

    @property
    def _is_split(self) -> Column:
        return expr(f"n_points > {self.capacity} AND length(cell) < {self.max_depth}")

    @classmethod
    def _of_bands(cls, grower: TreeGrower, bands: list[LevelBand]) -> "Octree":
        parents = reduce(DataFrame.unionByName, (band.families for band in bands))
        return cls(
            families=SizedFrame(parents, sum(band.n_families for band in bands)),
            capacity=grower.capacity,
            max_depth=grower.max_depth,
            deepest_leaf=min(bands[-1].deepest_child, grower.max_depth),
            n_points=bands[0].points_in_roots,
            by=grower.by,
        )
