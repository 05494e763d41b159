"""Queries that generate points and assign cell keys with each index builder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from octgrove.functions.coordinates import has_finite_position
from octgrove.jobs.indexing import index_with_quarantine
from octgrove.operators import builders, reshaping
from octgrove.plans.checkpoints import new_work_folder
from octgrove.queries import sql
from octgrove.sources import generator
from octgrove.sources.datasets import read_cloud, read_dataset

_FINITE_REPORTS = f"(SELECT * FROM raw_points WHERE {sql.FINITE})"


def generate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible Gaussian point cloud with about as many rows as ``particles``."""
    return generator.generate_points(
        spark, read_dataset(spark, data_dir, "particles").count()
    )


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw point with finite coordinates to a cell of the uniform depth-10 grid."""
    raw_points = read_dataset(spark, data_dir, "raw_points")
    return builders.assign_cells(raw_points.filter(has_finite_position()))


ASSIGN_CELLS_SQL = f"""
SELECT array_to_string([((i >> b) & 1) + 2 * ((j >> b) & 1) + 4 * ((k >> b) & 1)
                        FOR b IN range(9, -1, -1)], '') AS cell, id, x, y, z, seq
FROM (SELECT *, {sql.truncate_to_bigint("x * 1024")} AS i, {sql.truncate_to_bigint("y * 1024")} AS j,
                {sql.truncate_to_bigint("z * 1024")} AS k FROM {_FINITE_REPORTS})"""


def index_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw points top-down, splitting until no cell has more than 1000 points."""
    return _index_reports(spark, data_dir, builders.index_adaptive)


INDEX_ADAPTIVE_SQL = (
    f"SELECT cell, id, x, y, z, seq FROM {sql.index_points(_FINITE_REPORTS, 30)}"
)


def index_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw points top-down, to a maximum depth of 10."""
    return _index_reports(spark, data_dir, builders.index_bounded)


INDEX_BOUNDED_SQL = (
    f"SELECT cell, id, x, y, z, seq FROM {sql.index_points(_FINITE_REPORTS)}"
)


def index_bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw points bottom-up, with a level bound of 10."""
    return _index_reports(spark, data_dir, builders.index_bottom_up)


INDEX_BOTTOM_UP_SQL = f"""
WITH keyed AS (SELECT *, {sql.key(11)} AS path FROM {_FINITE_REPORTS}),
loads AS (
    SELECT path, d, count(*) OVER (PARTITION BY left(path, d)) AS n
    FROM keyed, range(1, 11) AS depths(d)),
leaves AS (
    SELECT path, left(path, coalesce(max(d) FILTER (n > 1000) + 1, 0)) AS cell
    FROM loads GROUP BY path)
SELECT cell, id, x, y, z, seq FROM keyed JOIN leaves USING (path)"""


def flatten_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the uniform index of the raw points to the five-column index table schema."""
    return reshaping.flatten_index(assign_cells(spark, data_dir))


FLATTEN_INDEX_SQL = f"SELECT cell, id, x, y, z FROM ({ASSIGN_CELLS_SQL})"


def sampled_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every particle to a cell of an octree built from a 20% sample."""
    return builders.index_sampled(read_cloud(spark, data_dir)).select("id", "cell")


def _index_reports(
    spark: SparkSession, data_dir: str, builder: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    raw_points = read_dataset(spark, data_dir, "raw_points")
    return index_with_quarantine(
        raw_points, builder, f"{new_work_folder(spark)}/quarantine"
    )
