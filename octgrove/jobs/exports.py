"""Jobs that export a point cloud as partitioned tables, so readers can load only what they need."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from octgrove.operators import layouts
from octgrove.operators.octree import DEFAULT_CAPACITY, DEFAULT_LEVELS
from octgrove.plans.checkpoints import materialize
from octgrove.sources.tables import PARTITION_COLUMN, overwrite_table


def export_tiles(index_df: DataFrame, location: str, tile_depth: int = 2) -> DataFrame:
    """Write an index as the ``tiles`` table, partitioned by tile, and return its ``manifest``.

    A row's tile is its cell key truncated to ``tile_depth``. Partition values are prefixed with
    ``r`` (root), so readers do not infer ``''`` as null or ``07`` as the number 7. The manifest is
    computed from the written files. Exporting to the same location again overwrites both tables.
    """
    tiled_df = index_df.selectExpr("*", f"left(cell, {tile_depth}) AS tile")
    written_df = overwrite_table(
        tiled_df, f"{location}/tiles", ("cell", "id"), folder="'r' || tile"
    )
    partition_path = concat(
        lit(f"{location}/tiles/{PARTITION_COLUMN}=r"), "tile"
    ).alias("folder")
    manifest_df = written_df.groupBy("tile", partition_path).agg(
        expr("count(DISTINCT cell) AS n_leaves"),
        expr("count(*) AS n_points"),
        expr("min(id) AS min_id"),
        expr("max(id) AS max_id"),
    )
    return overwrite_table(manifest_df, f"{location}/manifest")


def export_shards(points_df: DataFrame, location: str, n_shards: int = 64) -> DataFrame:
    """Write and return Z-ordered ``shards``, one partition each; also write their key ``ranges``."""
    sharded_df = layouts.zorder_shards(points_df, n_shards)
    partition_expr = f"lpad(string(shard), {len(str(n_shards))}, '0')"
    written_df = overwrite_table(
        sharded_df, f"{location}/shards", ("z_rank",), folder=partition_expr
    )
    ranges_df = written_df.groupBy("shard").agg(
        expr("min(cell) AS first_cell"),
        expr("max(cell) AS last_cell"),
        expr("count(*) AS n_points"),
    )
    overwrite_table(ranges_df, f"{location}/ranges")
    return written_df


def export_levels(
    points_df: DataFrame,
    location: str,
    capacity: int = DEFAULT_CAPACITY,
    max_levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Write and return the level-of-detail table ``levels``, partitioned by depth (0, 1, ...)."""
    levels_df = materialize(layouts.level_of_detail(points_df, capacity, max_levels))
    return overwrite_table(
        levels_df, f"{location}/levels", ("cell", "id"), folder="string(length(cell))"
    )
