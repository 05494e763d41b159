"""Queries that ingest point clouds from text files and export them for downstream readers."""

from pyspark.sql import DataFrame, SparkSession

from octgrove.functions.coordinates import AXES
from octgrove.jobs import exports, files
from octgrove.operators.builders import index_bounded
from octgrove.plans.checkpoints import new_work_folder
from octgrove.queries import sql
from octgrove.sources.datasets import read_cloud, read_dataset
from octgrove.sources.text import write_lines


def load_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``point_lines`` to text files and load them, with a row per valid or malformed line."""
    work_dir = new_work_folder(spark)
    write_lines(read_dataset(spark, data_dir, "point_lines"), f"{work_dir}/text")
    points, bad_lines = files.load_point_files(spark, f"{work_dir}/text", work_dir)
    return points.selectExpr("file_name", "'ok' AS status", "id", *AXES).unionByName(
        bad_lines.selectExpr("file_name", "reason AS status"), allowMissingColumns=True
    )


LOAD_POINT_FILES_SQL = r"""
WITH trimmed AS (SELECT file_name, trim(line_text, E' \t\r') AS line FROM point_lines),
fields AS (
    SELECT file_name, [trim(field, E' \t\r') FOR field IN string_split(line, ',')] AS f
    FROM trimmed WHERE NOT regexp_matches(line, '^(#|$|[iI][dD],[xX],[yY],[zZ]$)')),
judged AS (
    SELECT *, CASE
        WHEN len(f) != 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR try_cast(f[1] AS BIGINT) IS NULL
            THEN 'bad_id'
        WHEN len([v FOR v IN f[2:]
                  IF regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(v AS DOUBLE))]) < 3 THEN 'bad_coordinate'
        ELSE 'ok' END AS status
    FROM fields)
SELECT file_name, status, v[1]::BIGINT AS id, v[2]::DOUBLE AS x, v[3]::DOUBLE AS y,
       v[4]::DOUBLE AS z
FROM (SELECT *, if(status = 'ok', f, NULL) AS v FROM judged)"""


def index_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``point_lines``, normalize the points to the unit cube and store their index."""
    lines = read_dataset(spark, data_dir, "point_lines")
    return files.index_point_lines(lines, new_work_folder(spark))


_FITTED_POINTS = f"""(
    WITH points AS (SELECT id, x, y, z FROM ({LOAD_POINT_FILES_SQL}) WHERE status = 'ok'),
    frame AS (
        SELECT min(x) AS x0, min(y) AS y0, min(z) AS z0,
               greatest(max(x) - min(x), max(y) - min(y), max(z) - min(z)) AS s FROM points)
    SELECT id, if(s = 0, 0, (x - x0) / s) AS x, if(s = 0, 0, (y - y0) / s) AS y,
           if(s = 0, 0, (z - z0) / s) AS z FROM points, frame)"""

INDEX_POINT_FILES_SQL = (
    f"SELECT cell, id, x, y, z FROM {sql.index_points(_FITTED_POINTS)}"
)


def export_index_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the particle index partitioned by tile and return a summary of the written tiles."""
    index = index_bounded(read_cloud(spark, data_dir))
    return exports.export_tiles(index, new_work_folder(spark)).drop("folder")


EXPORT_INDEX_TILES_SQL = f"""
SELECT left(cell, 2) AS tile, count(DISTINCT cell) AS n_leaves, count(*) AS n_points,
       min(id) AS min_id, max(id) AS max_id
FROM {sql.index_points(sql.CLOUD)} GROUP BY tile"""


def zorder_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the particles in Z-order as 64 evenly sized shards."""
    exported = exports.export_shards(
        read_cloud(spark, data_dir), new_work_folder(spark)
    )
    return exported.select("id", "cell", "z_rank", "shard")


ZORDER_SHARDS_SQL = f"""
SELECT id, cell, z_rank, (64 * z_rank // count(*) OVER ())::INT AS shard
FROM (SELECT *, row_number() OVER (ORDER BY cell, id) - 1 AS z_rank
      FROM (SELECT id, {sql.key(30)} AS cell FROM {sql.CLOUD}))"""


def level_of_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the particles as a level-of-detail hierarchy whose top levels give a coarse view."""
    return exports.export_levels(read_cloud(spark, data_dir), new_work_folder(spark))


LEVEL_OF_DETAIL_SQL = f"""
WITH RECURSIVE offered AS (
    SELECT id, x, y, z, {sql.key(10)} AS path, -1 AS depth, false AS is_taken FROM {sql.CLOUD}
    UNION ALL
    SELECT id, x, y, z, path, depth + 1,
           depth = 9 OR row_number() OVER (PARTITION BY left(path, depth + 1) ORDER BY id) <= 1000
    FROM offered WHERE NOT is_taken)
SELECT left(path, depth) AS cell, id, x, y, z FROM offered WHERE is_taken"""
