"""Find the full (over-capacity) cells of a point cloud using only aggregated counts.

Each pass resolves a band of consecutive levels by counting points per cell at the bottom of the
band and rolling those counts up. Later passes count only within cells that are still full, so a
dense cluster deepens the tree without adding cost for the rest of the data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from octgrove.functions.cells import level_bound
from octgrove.functions.paths import Paths, TextPaths, paths_to
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize_with_metrics,
)
from octgrove.plans.joins import fits_broadcast, lookup_join

# The first pass has no statistics on the data; this depth caps it at 262,144 counts per tree.
_FIRST_BAND_LEVELS = 6
_MIN_BAND_LEVELS = 3
# Counting this many cells is cheaper than running another pass.
_CHEAP_COUNTS = 100_000


class LevelBand(NamedTuple):
    """The result of one pass over a band of consecutive levels.

    ``families`` holds the parent cells with their per-child point counts. ``n_full`` and
    ``points_in_full`` describe the cells still over capacity at depth ``bottom``.
    """

    families: DataFrame
    bottom: int
    n_families: int
    deepest_child: int
    points_in_roots: int
    n_full: int
    points_in_full: int


def explode_children(parents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``*by, cell, n_points`` for all eight children of each parent cell."""
    exploded = parents.selectExpr(
        *by, "cell", "posexplode(child_points) AS (digit, n_points)"
    )
    return exploded.selectExpr(*by, "cell || string(digit) AS cell", "n_points")


@dataclass(frozen=True)
class TreeGrower:
    capacity: int
    max_depth: int
    by: tuple[str, ...] = ()

    def bands(self, points: DataFrame) -> Iterator[LevelBand]:
        """Build the tree from the root down, yielding one band of levels per pass.

        Once most points have reached a leaf, the rest are pre-aggregated by their full-depth key.
        This collapses coincident points into one row, and later passes read those counts instead
        of rescanning the points.
        """
        bottom = self._within_limit(_FIRST_BAND_LEVELS)
        band = self.settle(self._count_points(points, bottom), 0, bottom)
        yield band
        n_points = band.points_in_roots
        max_depth_counts = None
        row_budget = max(n_points // 8, _CHEAP_COUNTS)
        while band.n_full and band.bottom < self.max_depth:
            bottom = self._next_bottom(band, band.points_in_full, row_budget)
            if (
                not max_depth_counts
                and bottom < self.max_depth
                and 2 * band.points_in_full <= n_points
            ):
                max_depth_counts = materialize_with_count(
                    self._count_points(points, self.max_depth, band)
                )
            if max_depth_counts:
                bottom = max(
                    bottom, self._next_bottom(band, max_depth_counts.size, row_budget)
                )
                counts = self._recount(max_depth_counts.rows, bottom, band)
            else:
                counts = self._count_points(points, bottom, band)
            band = self.settle(counts, band.bottom, bottom)
            yield band

    def settle(self, counts: DataFrame, top: int, bottom: int) -> LevelBand:
        """Roll ``*by, cell, n_points`` up into the parent cells at depths ``top`` to ``bottom - 1``."""
        depths = f"sequence({top}, greatest({top}, least(length(cell), {bottom - 1})))"
        digit = "ascii(substring(cell, depth + 1, 1)) - ascii('0') AS digit"
        child_sums = ", ".join(
            f"sum(if(digit = {child}, n_points, 0))" for child in range(8)
        )
        parents = (
            counts.selectExpr("*", f"explode({depths}) AS depth")
            .selectExpr(*self.by, "left(cell, depth) AS cell", digit, "n_points")
            .groupBy(*self.by, "cell")
            .agg(
                expr("sum(n_points) AS n_points"),
                expr(f"array({child_sums}) AS child_points"),
            )
            .filter(f"n_points > {self.capacity} OR cell = ''")
        )
        full_children = f"filter(child_points, n -> n > {self.capacity} AND length(cell) = {bottom - 1})"
        parents, metrics = materialize_with_metrics(
            parents,
            n_families="count(*)",
            deepest_child=f"max(if(n_points > {self.capacity}, length(cell) + 1, 0))",
            points_in_roots="sum(if(cell = '', n_points, 0))",
            n_full=f"sum(size({full_children}))",
            points_in_full=f"sum(aggregate({full_children}, 0L, (total, n) -> total + n))",
        )
        return LevelBand(
            parents, bottom, **{name: value or 0 for name, value in metrics.items()}
        )

    def _next_bottom(
        self, prev_band: LevelBand, remaining_rows: int, row_budget: int
    ) -> int:
        """Return the greatest depth at which the counts are guaranteed to fit the row budget."""
        if remaining_rows <= row_budget:
            return self.max_depth
        n_levels = max(
            level_bound(row_budget // prev_band.n_full) - 1, _MIN_BAND_LEVELS
        )
        return self._within_limit(prev_band.bottom + n_levels)

    def _within_limit(self, depth: int) -> int:
        """Clamp to ``max_depth``, rounding up to avoid an extra pass for a single remaining level."""
        return self.max_depth if depth + 1 >= self.max_depth else depth

    def _count_points(
        self, points: DataFrame, depth: int, prev_band: LevelBand | None = None
    ) -> DataFrame:
        """Count points per cell at ``depth``, restricted to the full cells of ``prev_band`` if given."""
        paths = paths_to(depth)
        keyed = points.withColumns({"cell": paths.of_position(), "n_points": lit(1)})
        if prev_band is None:
            counts = self._total(keyed)
        else:
            ancestor_paths = paths_to(prev_band.bottom)
            keyed = keyed.withColumn("ancestor", ancestor_paths.of_position())
            counts = self._total_in_full_cells(keyed, prev_band, ancestor_paths)
        return counts.withColumn("cell", expr(paths.to_key("cell")))

    def _recount(
        self, counts: DataFrame, depth: int, prev_band: LevelBand
    ) -> DataFrame:
        prefix_exprs = (
            f"left(cell, {depth}) AS cell",
            f"left(cell, {prev_band.bottom}) AS ancestor",
        )
        keyed = counts.selectExpr(*self.by, *prefix_exprs, "n_points")
        return self._total_in_full_cells(keyed, prev_band, TextPaths(prev_band.bottom))

    def _total_in_full_cells(
        self, df: DataFrame, band: LevelBand, ancestor_paths: Paths
    ) -> DataFrame:
        bottom_cells = explode_children(
            band.families.filter(f"length(cell) = {band.bottom - 1}"), self.by
        )
        keyed_cells = bottom_cells.withColumn(
            "ancestor", expr(ancestor_paths.of_key("cell"))
        )
        join_keys = [*self.by, "ancestor"]
        full_cells = SizedFrame(
            keyed_cells.filter(f"n_points > {self.capacity}").select(*join_keys),
            band.n_full,
        )
        if fits_broadcast(full_cells):
            return self._total(lookup_join(df, full_cells, join_keys, "left_semi"))
        # The semi join needs a shuffle, so aggregate first to reduce the shuffled data.
        return lookup_join(
            self._total(df, "ancestor"), full_cells, join_keys, "left_semi"
        ).drop("ancestor")

    def _total(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(*self.by, "cell", *extra_keys).agg(
            expr("sum(n_points) AS n_points")
        )
