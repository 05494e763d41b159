"""k-nearest-neighbour search over a point cloud partitioned into task-sized octree tiles."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, when
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from octgrove.functions.cells import MAX_DEPTH
from octgrove.functions.coordinates import AXES, all_axes_match
from octgrove.functions.geometry import BOUNDS, POINT, enclosing_bounds, gap, span
from octgrove.kernels.arrays import matrix
from octgrove.kernels.nearest import NearestIndex
from octgrove.operators.octree import Octree
from octgrove.plans import limits
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from octgrove.plans.concurrency import run_concurrently
from octgrove.plans.groups import map_cogroups
from octgrove.plans.joins import (
    HotKeys,
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
)

_MIN_TILE_ROWS = 8192
_LEVELS_PER_STEP = 2
# With at most this many tiles left, checking them directly is cheaper than another traversal step.
_FEW_TILES = 200


@dataclass(frozen=True)
class TiledCloud:
    """A point cloud tiled for k-NN search. Points have a unique ``id``, a position and a ``tile``."""

    points: DataFrame
    tiling: Octree
    partitions: int
    k: int

    @classmethod
    def of(cls, points: DataFrame, k: int) -> "TiledCloud":
        spark = points.sparkSession
        points, n_points = materialize_with_count(points)
        partitions = limits.partitions_for(spark, k * n_points)
        tiling = Octree.tiling(
            points, limits.tile_rows(spark, n_points, _MIN_TILE_ROWS)
        )
        return cls(
            materialize(tiling.locate(points, name="tile")), tiling, partitions, k
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``id, neighbors`` for each query, using a two-pass search.

        The first pass searches each query's own tile, which bounds its search radius (``reach``).
        The second searches other tiles in range, only for queries whose radius leaves their tile.
        """
        first_pass, steps = run_concurrently(
            queries.sparkSession,
            partial(self._search_at_home, queries),
            lambda: list(self._steps()),
        )
        unresolved = first_pass.filter("NOT is_settled").drop("is_settled")
        probes = materialize_with_count(self._tiles_in_reach(unresolved, steps))
        top_k_sql = f"slice(sort_array(flatten(collect_list(neighbors))), 1, {self.k}) AS neighbors"
        max_tiles = min(probes.size, self.tiling.leaves().size)
        probed_tiles = broadcast_if_small(
            SizedFrame(probes.rows.select("tile").distinct(), max_tiles)
        )
        pruned_cloud = replace(
            self, points=self.points.join(probed_tiles, "tile", "left_semi")
        )
        merged = (
            pruned_cloud._search_tiles(probes.rows, HotKeys.find(probes, ["tile"]))
            .filter("size(neighbors) > 0")
            .unionByName(unresolved)
            .groupBy("id")
            .agg(expr(top_k_sql))
        )
        return (
            first_pass.filter("is_settled")
            .select("id", "neighbors")
            .unionByName(merged)
        )

    def _search_at_home(self, queries: DataFrame) -> DataFrame:
        unbounded = queries.selectExpr("id", *AXES, "double('inf') AS reach")
        located = self.tiling.locate(unbounded, name="tile")
        search_radius = expr(f"coalesce(get(neighbors, {self.k - 1}).distance, reach)")
        return materialize(
            self._search_tiles(located, HotKeys.find(located, ["tile"]))
            .withColumn("reach", search_radius)
            .withColumn("is_settled", _is_reach_within_tile())
        )

    def _steps(self) -> Iterator[SizedFrame]:
        """Yield a ``parent, branch`` table with point counts and bounds per traversal step."""
        parent_depths = range(0, self.tiling.deepest_leaf, _LEVELS_PER_STEP)
        tiles, metrics = materialize_with_metrics(
            self.points.groupBy("tile").agg(expr("count(*) AS n"), *enclosing_bounds()),
            size="count(*)",
            **{
                f"below_{level}": f"count_if(length(tile) > {level})"
                for level in parent_depths
            },
        )
        parent_depth = 0
        while parent_depth < self.tiling.deepest_leaf:
            is_last = metrics[f"below_{parent_depth}"] <= _FEW_TILES
            depth = (
                self.tiling.deepest_leaf if is_last else parent_depth + _LEVELS_PER_STEP
            )
            group_keys = (
                f"left(tile, {parent_depth}) AS parent",
                f"left(tile, {depth}) AS branch",
            )
            grouped = tiles.groupBy(*map(expr, group_keys))
            branches = grouped.agg(expr("sum(n) AS n"), *enclosing_bounds(BOUNDS))
            yield SizedFrame(branches, min(metrics["size"], 8**depth))
            parent_depth = depth

    def _tiles_in_reach(self, queries: DataFrame, steps: list[SizedFrame]) -> DataFrame:
        """Pair each query with the other tiles that may contain one of its neighbours.

        Traverses the tree with one join per step, pruning branches outside the search radius. A
        branch with at least ``k`` points also caps the radius at its farthest corner, which keeps
        a query in empty space from fanning out to every tile.
        """
        query_cols = ["id", *AXES, "reach", "tile"]
        # A literal root key would turn the first join into a nested loop join.
        frontier = queries.selectExpr(*query_cols, "substring(tile, 1, 0) AS parent")
        is_in_range = gap(POINT, BOUNDS) <= col("reach")
        radius_bound = least("reach", when(col("n") >= self.k, span(POINT, BOUNDS)))
        for step in steps:
            frontier = (
                lookup_join(
                    frontier if fits_broadcast(step) else materialize(frontier),
                    step,
                    ["parent"],
                )
                .filter(is_in_range)
                .withColumn("reach", F.min(radius_bound).over(Window.partitionBy("id")))
                .filter(is_in_range)
                .selectExpr(*query_cols, "branch AS parent")
            )
        return frontier.filter("parent != tile").selectExpr(
            "id", *AXES, "reach", "parent AS tile"
        )

    def _search_tiles(self, queries: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Add each query's ``neighbors`` within ``reach`` among the points of its ``tile``."""
        payload_schema = self.points.select(
            "id", *self.points.drop("id", "tile", *AXES).columns
        ).schema
        neighbor_type = StructType(
            [StructField("distance", DoubleType()), *payload_schema]
        )
        schema = StructType(
            [*queries.schema, StructField("neighbors", ArrayType(neighbor_type))]
        )
        return map_cogroups(
            hot_keys.scatter(queries, "_salt"),
            hot_keys.replicate(self.points, "_salt"),
            ["tile", "_salt"],
            partial(_search_tile, self.k, queries.columns, payload_schema.names),
            schema.toNullable(),
            self.partitions,
        )


def _is_reach_within_tile() -> Column:
    """Check that ``reach`` stays inside ``tile``, ignoring faces on the unit cube's boundary."""
    tile_size = "pow(0.5D, length(tile))"
    tile_min = f"(floor({{0}} / {tile_size}) * {tile_size})"
    return (
        expr(f"length(tile) <= {MAX_DEPTH}")
        & all_axes_match(f"{tile_min} = 0 OR reach < {{0}} - {tile_min}")
        & all_axes_match(
            f"{tile_min} + {tile_size} = 1 OR reach < {tile_min} + {tile_size} - {{0}}"
        )
    )


def _search_tile(
    k: int, kept: list[str], reported: list[str], queries: pa.Table, points: pa.Table
) -> pa.Table:
    query_idx, point_idx, distances = (
        np.empty(0, np.intp),
        np.empty(0, np.intp),
        np.empty(0),
    )
    if len(queries) and len(points):
        index = NearestIndex(matrix(points), points["id"].to_numpy(), k)
        query_idx, point_idx, distances = index.search(
            matrix(queries), queries["reach"].to_numpy()
        )
    fields = [
        distances,
        *(points[name].combine_chunks().take(point_idx) for name in reported),
    ]
    neighbors = pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(np.int32),
        pa.StructArray.from_arrays(fields, ["distance", *reported]),
    )
    return queries.select(kept).append_column("neighbors", neighbors)
