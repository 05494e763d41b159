"""Queries on the structure of the particle octree."""

from pyspark.sql import DataFrame, SparkSession

from octgrove.operators import surface, topology
from octgrove.operators.builders import index_bounded
from octgrove.operators.octree import Octree
from octgrove.queries import sql
from octgrove.sources.datasets import read_cloud

# Smaller leaves give a finer surface, but density estimates get too noisy below this capacity.
_SURFACE_CAPACITY = 100


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per node with its child mask, point count, tight bounding box and centroid."""
    return topology.tree_nodes(index_bounded(read_cloud(spark, data_dir)))


TREE_NODES_SQL = f"""
SELECT left(leaf, d) AS cell,
       coalesce(bit_or(1 << try_cast(leaf[d + 1] AS INT)), 0) AS child_mask, count(*) AS n_points,
       min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max,
       min(z) AS z_min, max(z) AS z_max, avg(x) AS x_mean, avg(y) AS y_mean, avg(z) AS z_mean
FROM (SELECT cell AS leaf, x, y, z, unnest(range(length(cell) + 1)) AS d
      FROM {sql.index_points(sql.CLOUD)})
GROUP BY 1"""


def leaf_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent non-empty leaves with their contact type (face, edge or corner)."""
    return topology.leaf_neighbors(Octree.grow(read_cloud(spark, data_dir)))


LEAF_NEIGHBORS_SQL = f"""
WITH leaves AS {sql.LEAF_CUBES},
pairs AS (
    SELECT a.cell AS cell_a, b.cell AS cell_b,
           [least(a.x + a.side, b.x + b.side) - greatest(a.x, b.x),
            least(a.y + a.side, b.y + b.side) - greatest(a.y, b.y),
            least(a.z + a.side, b.z + b.side) - greatest(a.z, b.z)] AS shared
    FROM leaves AS a JOIN leaves AS b ON a.cell < b.cell)
SELECT cell_a, cell_b, ['corner', 'edge', 'face'][1 + len([v FOR v IN shared IF v > 0])] AS contact
FROM pairs WHERE list_min(shared) >= 0"""


def balance_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaves after 2:1 balancing, so face neighbors differ by at most one level."""
    points = read_cloud(spark, data_dir)
    return topology.balance_tree(Octree.grow(points), points)


def density_isosurface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the isosurface at eight times the cloud's mean density as a closed triangle mesh."""
    return surface.density_isosurface(
        Octree.grow(read_cloud(spark, data_dir), _SURFACE_CAPACITY)
    )
