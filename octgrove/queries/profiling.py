"""Queries that profile the stored index and candidate octrees for a point cloud."""

from pyspark.sql import DataFrame, SparkSession

from octgrove.functions.cells import is_well_formed
from octgrove.operators import counts, statistics
from octgrove.queries import sql
from octgrove.sources.datasets import read_cloud, read_dataset

_SUMMARY_AGGREGATES = """
count(*) AS n, sum(v)::BIGINT AS total, avg(v) AS mean, min(v) AS lowest, max(v) AS highest,
var_pop(v) AS variance, stddev_pop(v) AS stdev,
var_samp(v) AS sample_variance, stddev_samp(v) AS sample_stdev"""

_LEVEL_COUNTS = f"""(
    SELECT d::INT AS cell_depth, count(*) AS n
    FROM {sql.RAW_CLOUD}, range(13) AS depths(d)
    GROUP BY d, floor(x * 2 ** d), floor(y * 2 ** d), floor(z * 2 ** d))"""


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the stored index."""
    return counts.count_rows(read_dataset(spark, data_dir, "stored_index"))


COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM stored_index"


def estimate_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the particle count and the level bound estimated from it."""
    return counts.estimate_depth(read_dataset(spark, data_dir, "particles"))


ESTIMATE_DEPTH_SQL = """
SELECT count(*) AS n_rows,
       (SELECT min(d) FROM range(21) AS depths(d) WHERE 8 ** d > n_rows)::INT AS level_bound
FROM particles"""


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per cell key in the stored index."""
    return counts.cell_counts(read_dataset(spark, data_dir, "stored_index"))


CELL_COUNTS_SQL = "SELECT cell, count(*) AS n_points FROM stored_index GROUP BY cell"


def rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up point counts for every stored cell with a valid key and each of its ancestors."""
    return counts.rollup_counts(cell_counts(spark, data_dir).filter(is_well_formed()))


ROLLUP_COUNTS_SQL = f"""
SELECT prefix AS cell, length(prefix)::INT AS cell_depth,
       count(*) FILTER (stored = prefix) AS n_own, count(*) AS n_points
FROM (SELECT cell AS stored, left(cell, unnest(range(length(cell) + 1))) AS prefix
      FROM stored_index WHERE {sql.VALID_CELL_KEY})
GROUP BY prefix"""


def depth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of cell depth over the rows of the stored index."""
    return statistics.depth_stats(read_dataset(spark, data_dir, "stored_index"))


DEPTH_STATS_SQL = (
    f"SELECT {_SUMMARY_AGGREGATES} FROM (SELECT length(cell) AS v FROM stored_index)"
)


def occupancy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the row count per cell in the stored index."""
    return statistics.occupancy_stats(read_dataset(spark, data_dir, "stored_index"))


OCCUPANCY_STATS_SQL = (
    f"SELECT {_SUMMARY_AGGREGATES} FROM (SELECT n_points AS v FROM ({CELL_COUNTS_SQL}))"
)


def level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cell occupancy of the raw points at depths 0 to 12, to help choose a level bound."""
    return statistics.level_profile(read_cloud(spark, data_dir, "raw_points"))


LEVEL_PROFILE_SQL = f"""
SELECT cell_depth, count(*) AS n_cells, count(*) FILTER (n > 1000) AS n_full,
       sum(if(n > 1000, n, 0))::BIGINT AS points_in_full, max(n) AS largest,
       cell_depth = {sql.level_bound(sql.RAW_CLOUD)} AS is_estimate
FROM {_LEVEL_COUNTS} GROUP BY cell_depth"""


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of raw points per cell at each depth from 1 to 10."""
    return statistics.occupancy_quantiles(read_cloud(spark, data_dir, "raw_points"))


APPROX_OCCUPANCY_QUANTILES_SQL = f"""
SELECT cell_depth, pct, list(n ORDER BY n)[(pct * count(*) + 99) // 100] AS n_points
FROM {_LEVEL_COUNTS}, (VALUES (50), (90), (99)) AS percents(pct)
WHERE cell_depth BETWEEN 1 AND 10 GROUP BY cell_depth, pct"""


def capacity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the particle octree for each pairing of four capacities and three level bounds."""
    return statistics.capacity_sweep(read_cloud(spark, data_dir))


CAPACITY_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {capacity} AS capacity, level_bound, count(*) AS n_leaves,
           count(*) FILTER (n > {capacity}) AS n_overfull, max(n) AS largest,
           max(length(leaf))::INT AS max_depth, sum(n * length(leaf)) / sum(n) AS mean_depth
    FROM (SELECT level_bound, left(cell, level_bound) AS leaf, count(*) AS n
          FROM {sql.index_points(sql.CLOUD, 10, capacity)},
               (VALUES (3), (6), (10)) AS bounds(level_bound)
          GROUP BY level_bound, leaf)
    GROUP BY level_bound""" for capacity in (10, 100, 1000, 10000))
