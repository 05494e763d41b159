"""Queries that index, measure and compare particle trajectories."""

from pyspark.sql import DataFrame, SparkSession

from octgrove.jobs import upkeep
from octgrove.operators import routes, simplify, track_pairs, tracks
from octgrove.plans.checkpoints import new_work_folder
from octgrove.plans.sequences import Sequences
from octgrove.queries import sql
from octgrove.sources.datasets import read_dataset
from octgrove.sources.tables import Table

_STEPS = f"""(
    SELECT *, {sql.distance("", "p.")} AS distance, {sql.key(10)} AS path,
           if(p IS NULL, NULL, {sql.key(10, "p.")}) AS previous_path,
           epoch_us(sampled_at) - epoch_us(p.sampled_at) AS gap
    FROM (SELECT *, lag(struct_pack(sampled_at, x, y, z))
                        OVER (PARTITION BY id ORDER BY sampled_at) AS p
          FROM {sql.tracks()}))"""


def index_tracks_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all samples with one octree and partition per hour, and return the stored index."""
    table = Table(spark, new_work_folder(spark), upkeep.HOURLY_INDEX_LAYOUT)
    upkeep.index_tracks_hourly(_read_samples(spark, data_dir), table)
    return table.read()


INDEX_TRACKS_HOURLY_SQL = f"""
SELECT id, sampled_at, x, y, z, date_trunc('hour', sampled_at) AS hour_start, cell
FROM {sql.index_points(sql.tracks(), tree="date_trunc('hour', sampled_at)")}"""


def index_track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each segment between consecutive samples to the smallest cell that contains it."""
    return tracks.track_segments(_tracks(spark, data_dir))


INDEX_TRACK_SEGMENTS_SQL = f"""
SELECT id, p.sampled_at AS started_at, sampled_at AS ended_at,
       list_max([left(path, d) FOR d IN range(11) IF left(path, d) = left(previous_path, d)])
           AS cell,
       distance
FROM {_STEPS} WHERE p IS NOT NULL"""


def track_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trajectory's time range, path length, displacement and maximum speed."""
    return tracks.track_summaries(_tracks(spark, data_dir))


TRACK_SUMMARIES_SQL = f"""
SELECT id, n_samples, started_at, ended_at, path_length,
       {sql.distance("b.", "a.")} AS displacement, max_speed
FROM (SELECT id, count(*) AS n_samples, min(sampled_at) AS started_at, max(sampled_at) AS ended_at,
             coalesce(sum(distance), 0) AS path_length, max(distance / (gap / 1e6)) AS max_speed,
             arg_min(struct_pack(x, y, z), sampled_at) AS a,
             arg_max(struct_pack(x, y, z), sampled_at) AS b
      FROM {_STEPS} GROUP BY id)"""


def track_cell_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trajectory's sequence of visits to depth-4 cells."""
    return tracks.cell_visits(_tracks(spark, data_dir))


TRACK_CELL_VISITS_SQL = f"""
SELECT id, visit_no, cell, min(sampled_at) AS first_at, max(sampled_at) AS last_at,
       count(*) AS n_samples
FROM (SELECT id, sampled_at, left(path, 4) AS cell,
             count(*) FILTER (left(path, 4) IS DISTINCT FROM left(previous_path, 4))
                 OVER (PARTITION BY id ORDER BY sampled_at) AS visit_no
      FROM {_STEPS})
GROUP BY id, visit_no, cell"""


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count steps and distinct tracks for each origin-destination pair of depth-3 cells."""
    return tracks.cell_flows(_tracks(spark, data_dir))


CELL_FLOWS_SQL = f"""
SELECT left(previous_path, 3) AS from_cell, left(path, 3) AS to_cell, count(*) AS n_steps,
       count(DISTINCT id) AS n_tracks,
       count(*) / sum(count(*)) OVER (PARTITION BY from_cell) AS step_share
FROM {_STEPS} WHERE p IS NOT NULL GROUP BY from_cell, to_cell"""


def tracks_through_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trajectories with samples inside each search box during its time range."""
    boxes = read_dataset(spark, data_dir, "search_boxes")
    return tracks.tracks_through_boxes(_read_samples(spark, data_dir), boxes)


TRACKS_THROUGH_BOXES_SQL = f"""
SELECT box_id, id, count(*) AS n_samples, min(sampled_at) AS first_at, max(sampled_at) AS last_at
FROM search_boxes, {sql.tracks()}
WHERE {sql.BOX_CONTAINS_POINT} AND (starts_at <= sampled_at) IS NOT FALSE
  AND (sampled_at < ends_at) IS NOT FALSE
GROUP BY box_id, id"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trajectories at whole minutes, interpolating across gaps of up to five minutes."""
    return tracks.resample_tracks(_tracks(spark, data_dir))


RESAMPLE_TRACKS_SQL = f"""
SELECT id, sampled_at AS snapshot_at, true AS is_measured,
       x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z
FROM {sql.tracks()} WHERE sampled_at = date_trunc('minute', sampled_at)
UNION ALL
SELECT id, t, false, p.x + share * (x::DOUBLE - p.x), p.y + share * (y::DOUBLE - p.y),
       p.z + share * (z::DOUBLE - p.z)
FROM (SELECT *, (epoch_us(t) - epoch_us(p.sampled_at)) / gap AS share
      FROM (SELECT *, date_trunc('minute', p.sampled_at) + to_minutes(later) AS t
            FROM {_STEPS}, range(1, 7) AS minutes(later) WHERE gap <= 300e6)
      WHERE t < sampled_at)"""


def track_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of particles that come within the contact distance in the same minute."""
    return track_pairs.track_encounters(_read_samples(spark, data_dir))


TRACK_ENCOUNTERS_SQL = f"""
WITH positions AS (
    SELECT *, date_trunc('minute', sampled_at) AS clock FROM {sql.tracks()}
    QUALIFY row_number() OVER (PARTITION BY id, clock ORDER BY sampled_at) = 1)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS n_minutes, min(clock) AS first_minute,
       min({sql.distance("a.", "b.")}) AS min_distance
FROM positions AS a JOIN positions AS b USING (clock)
WHERE a.id < b.id AND {sql.distance("a.", "b.")}
      <= 0.5e0 ** ({sql.level_bound("(SELECT DISTINCT id FROM positions)")} + 2)
GROUP BY a.id, b.id"""


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of trajectories whose visited cells have a Jaccard similarity of 0.5 or more."""
    return track_pairs.similar_tracks(_read_samples(spark, data_dir))


SIMILAR_TRACKS_SQL = f"""
WITH footprints AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT id, left({sql.key(15)}, {sql.level_bound(sql.tracks())}) AS cell
          FROM {sql.tracks()}))
SELECT a.id AS id_a, b.id AS id_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM footprints AS a JOIN footprints AS b USING (cell) WHERE a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.5"""


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples that approximate each trajectory within a distance tolerance of 0.005."""
    return simplify.simplify_tracks(_tracks(spark, data_dir))


def approx_cell_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct particles observed in each cell at depths 0 to 5."""
    return tracks.cell_visitors(_read_samples(spark, data_dir))


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-trajectory that follows a common route, along with that route's path."""
    return routes.cluster_routes(_tracks(spark, data_dir)).together()


def carrier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the carrier tracks into routes on a grid fine enough to resolve narrow ducts."""
    carrier_tracks = tracks.assemble_tracks(
        read_dataset(spark, data_dir, "carrier_samples")
    )
    return routes.cluster_routes(carrier_tracks, depth=5, min_length=0.15).together()


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "track_samples")


def _tracks(spark: SparkSession, data_dir: str) -> Sequences:
    return tracks.assemble_tracks(_read_samples(spark, data_dir))
