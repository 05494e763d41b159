"""Queries that compute grids, images and fields from point clouds."""

from pyspark.sql import DataFrame, SparkSession

from octgrove.functions.coordinates import AXES
from octgrove.operators import gravity, grids, rays
from octgrove.operators.octree import Octree
from octgrove.queries import sql
from octgrove.sources.datasets import read_cloud, read_masses

_VIEWPOINT = (1.3, 0.7, 0.9)


def voxel_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the particles to one centroid and one representative point per depth-6 cell."""
    return grids.voxel_downsample(read_cloud(spark, data_dir))


VOXEL_DOWNSAMPLE_SQL = f"""
SELECT cell, count(*) AS n_points, avg(x) AS x_mean, avg(y) AS y_mean, avg(z) AS z_mean,
       first(id ORDER BY {sql.distance("", "centre_")}, id) AS id
FROM (SELECT *, {sql.key(6)} AS cell, (floor(x * 64) + 0.5e0) / 64 AS centre_x,
             (floor(y * 64) + 0.5e0) / 64 AS centre_y, (floor(z * 64) + 0.5e0) / 64 AS centre_z
      FROM {sql.CLOUD})
GROUP BY cell"""


def density_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the raw points along each axis into density images at zoom levels 0 to 8."""
    return grids.density_projection(read_cloud(spark, data_dir, "raw_points"))


DENSITY_PROJECTION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{u_axis}{v_axis}' AS plane, zoom::INT AS zoom, floor({u_axis} * 2 ** zoom)::INT AS u,
           floor({v_axis} * 2 ** zoom)::INT AS v, count(*) AS n_points
    FROM {sql.RAW_CLOUD}, range(9) AS zooms(zoom) GROUP BY ALL"""
    for u_axis, v_axis in ("xy", "xz", "yz")
)


def cloud_change_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cell occupancy between the stored particles and the deduplicated raw points."""
    raw_points = (
        read_cloud(spark, data_dir, "raw_points").select("seq", *AXES).distinct()
    )
    return grids.cloud_change_cells(read_cloud(spark, data_dir), raw_points)


CLOUD_CHANGE_CELLS_SQL = f"""
SELECT cell, coalesce(old.n, 0) AS n_old, coalesce(new.n, 0) AS n_new,
       CASE WHEN n_old = 0 THEN 'appeared' WHEN n_new = 0 THEN 'vanished' ELSE 'both' END AS status
FROM (SELECT {sql.key(5)} AS cell, count(*) AS n FROM {sql.CLOUD} GROUP BY cell) AS old
FULL JOIN (SELECT {sql.key(5)} AS cell, count(DISTINCT seq) AS n FROM {sql.RAW_CLOUD} GROUP BY cell)
    AS new USING (cell)"""


def mass_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit particle masses on the nodes of a 64x64x64-cell grid with cloud-in-cell weights."""
    return grids.mass_grid(_read_bodies(spark, data_dir))


MASS_GRID_SQL = f"""
SELECT i, j, k, count(*) AS n_points, sum(share) AS mass
FROM (SELECT (floor(x * 64) + di)::INT AS i, (floor(y * 64) + dj)::INT AS j,
             (floor(z * 64) + dk)::INT AS k,
             mass * (1 - abs(64e0 * x - i)) * (1 - abs(64e0 * y - j)) * (1 - abs(64e0 * z - k))
                 AS share
      FROM {sql.BODIES}, range(2) AS a(di), range(2) AS b(dj), range(2) AS c(dk))
WHERE share > 0 GROUP BY i, j, k"""


def approx_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the gravitational potential at each particle with a valid mass.

    The result is within 1% of direct summation.
    """
    return gravity.approx_potential(_read_bodies(spark, data_dir))


def _read_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cloud(spark, data_dir).join(read_masses(spark, data_dir), "id")


def cast_rays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast a ray from a fixed viewpoint to each probe through the point cloud.

    Reports how much of the cloud each ray traverses and where the ray is occluded.
    """
    probes = read_cloud(spark, data_dir, "probes").withColumnRenamed("probe_id", "id")
    ray_results = rays.cast_rays(
        Octree.grow(read_cloud(spark, data_dir)), _VIEWPOINT, probes
    )
    return ray_results.withColumnRenamed("id", "probe_id")
