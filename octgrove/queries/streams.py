"""Queries that replay a dataset through a streaming job, with restarts, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from octgrove.plans.checkpoints import new_work_folder
from octgrove.queries import sql
from octgrove.sources.datasets import read_dataset
from octgrove.streaming.points import FullCells, IndexUpkeep, PointUpserts
from octgrove.streaming.replay import replay
from octgrove.streaming.tracks import BoxVisits, CellCrossings, WindowOccupancy

_IS_ON_TIME = "arrived_at <= sampled_at + INTERVAL 10 MINUTES"


def stream_upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point table after upserting a stream that includes late and duplicate records."""
    job = PointUpserts(spark, new_work_folder(spark))
    replay(read_dataset(spark, data_dir, "raw_points"), job)
    return job.points.read()


STREAM_UPSERT_POINTS_SQL = f"SELECT * FROM {sql.LATEST_REPORTS}"


def stream_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the particle index after applying a stream of inserts, updates and deletes."""
    job = IndexUpkeep(spark, new_work_folder(spark))
    job.begin_with(read_dataset(spark, data_dir, "particles"))
    replay(read_dataset(spark, data_dir, "particle_changes"), job)
    return job.index.read()


STREAM_INDEX_UPKEEP_SQL = f"""
SELECT cell, id, x, y, z
FROM {sql.index_points(f"(SELECT * FROM {sql.CHANGED_PARTICLES} WHERE {sql.IN_UNIT_CUBE})")}"""


def stream_full_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells whose count of streamed points exceeds the cell capacity."""
    job = FullCells(spark, new_work_folder(spark))
    replay(read_dataset(spark, data_dir, "raw_points"), job)
    return job.full_cells.read().drop("batch")


STREAM_FULL_CELLS_SQL = f"""
SELECT left(path, d) AS cell, d::INT AS cell_depth, count(*) AS n_points
FROM (SELECT {sql.key(10)} AS path FROM {sql.RAW_CLOUD}), range(11) AS depths(d)
GROUP BY ALL HAVING n_points > 1000"""


def stream_window_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples and particles per depth-3 cell and ten-minute window, dropping late rows."""
    job = WindowOccupancy(spark, new_work_folder(spark))
    replay(read_dataset(spark, data_dir, "track_samples"), job, "arrived_at")
    return job.occupancy.read()


STREAM_WINDOW_OCCUPANCY_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTES, sampled_at) AS window_start, {sql.key(3)} AS cell,
       count(*) AS n_samples, count(DISTINCT id) AS n_particles
FROM (SELECT DISTINCT id, sampled_at, x, y, z FROM track_samples
      WHERE {sql.IN_UNIT_CUBE} AND {_IS_ON_TIME})
GROUP BY window_start, cell"""


def stream_cell_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event for each time a particle moves to a different depth-3 cell."""
    job = CellCrossings(spark, new_work_folder(spark))
    replay(read_dataset(spark, data_dir, "track_samples"), job, "arrived_at")
    job.finish()
    return job.crossings.read()


STREAM_CELL_CROSSINGS_SQL = f"""
SELECT id, sampled_at, lag(to_cell) OVER (PARTITION BY id ORDER BY sampled_at) AS from_cell, to_cell
FROM (SELECT *, {sql.key(3)} AS to_cell FROM {sql.tracks(_IS_ON_TIME)})
QUALIFY from_cell != to_cell"""


def stream_box_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each particle's samples into visits to each search box."""
    job = BoxVisits(
        spark, new_work_folder(spark), read_dataset(spark, data_dir, "search_boxes")
    )
    replay(read_dataset(spark, data_dir, "track_samples"), job, "arrived_at")
    job.finish()
    return job.stays.read()


STREAM_BOX_VISITS_SQL = f"""
WITH hits AS (
    SELECT DISTINCT box_id, id, sampled_at FROM search_boxes, track_samples
    WHERE {sql.IN_UNIT_CUBE} AND {_IS_ON_TIME} AND {sql.BOX_CONTAINS_POINT}),
gaps AS (
    SELECT *, sampled_at - lag(sampled_at) OVER (PARTITION BY box_id, id ORDER BY sampled_at) AS gap
    FROM hits)
SELECT box_id, id, min(sampled_at) AS first_at, max(sampled_at) AS last_at, count(*) AS n_samples
FROM (SELECT *, count(*) FILTER (gap > INTERVAL 300 SECONDS)
                    OVER (PARTITION BY box_id, id ORDER BY sampled_at) AS stay FROM gaps)
GROUP BY box_id, id, stay"""
