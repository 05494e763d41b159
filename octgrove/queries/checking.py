"""Data quality checks for the raw points and the stored index."""

from pyspark.sql import DataFrame, SparkSession

from octgrove.jobs import checks
from octgrove.operators import quality
from octgrove.plans.checkpoints import new_work_folder
from octgrove.queries import sql
from octgrove.sources.datasets import read_dataset


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw point with a status describing how ingestion would handle it."""
    raw_points = read_dataset(spark, data_dir, "raw_points")
    return checks.validate_raw_points(raw_points, new_work_folder(spark))


VALIDATE_POINTS_SQL = f"""
SELECT seq, id, n_copies, CASE
    WHEN id IS NULL THEN 'null_id'
    WHEN x IS NULL OR y IS NULL OR z IS NULL THEN 'null_coordinate'
    WHEN ({sql.STORABLE}) IS NOT TRUE THEN 'not_finite'
    WHEN seq NOT IN (SELECT seq FROM {sql.LATEST_REPORTS}) THEN 'superseded'
    WHEN least(x::FLOAT, y::FLOAT, z::FLOAT) < 0 OR greatest(x::FLOAT, y::FLOAT, z::FLOAT) >= 1
        THEN 'outside'
    WHEN [floor(1024 * v) FOR v IN [x, y, z]] != [floor(1024 * v::FLOAT::DOUBLE) FOR v IN [x, y, z]]
        THEN 'cell_shift'
    ELSE 'ok' END AS status
FROM (SELECT *, count(*) AS n_copies FROM raw_points GROUP BY ALL)"""


def coincident_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions shared by multiple raw points at storage (float32) precision."""
    return quality.coincident_points(read_dataset(spark, data_dir, "raw_points"))


COINCIDENT_POINTS_SQL = f"""
SELECT x::FLOAT AS x, y::FLOAT AS y, z::FLOAT AS z, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, min(id) AS min_id, count(*) > 1000 AS is_unsplittable
FROM raw_points WHERE {sql.STORABLE} GROUP BY 1, 2, 3 HAVING count(*) > 1"""


def audit_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored row with the first octree invariant it violates, if any."""
    return checks.validate_index(
        read_dataset(spark, data_dir, "stored_index"), new_work_folder(spark)
    )


AUDIT_INDEX_SQL = f"""
SELECT cell, id, CASE
    WHEN NOT {sql.VALID_CELL_KEY} THEN 'bad_key'
    WHEN ({sql.FINITE}) IS NOT TRUE THEN 'bad_point'
    WHEN cell != left({sql.key(30)}, length(cell)) THEN 'wrong_cell'
    WHEN count(*) OVER (PARTITION BY cell) > 1000 THEN 'overfull'
    WHEN cell IN (SELECT left(cell, unnest(range(1, length(cell))))
                  FROM stored_index WHERE {sql.VALID_CELL_KEY}) THEN 'inner_cell'
    ELSE 'ok' END AS status
FROM stored_index"""


def reconcile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each id appears exactly once in the stored index, at its current position."""
    particles = read_dataset(spark, data_dir, "particles")
    return quality.reconcile_index(
        particles, read_dataset(spark, data_dir, "stored_index")
    )


RECONCILE_INDEX_SQL = """
SELECT id, count(i.id) AS n_rows,
       count(*) FILTER (i.id = p.id AND i.x IS NOT DISTINCT FROM p.x
           AND i.y IS NOT DISTINCT FROM p.y AND i.z IS NOT DISTINCT FROM p.z) AS n_current,
       CASE WHEN count(p.id) = 0 THEN 'orphan' WHEN n_rows = 0 THEN 'missing'
            WHEN n_current = 0 THEN 'stale' WHEN n_rows > 1 THEN 'doubled' ELSE 'ok' END AS status
FROM particles AS p FULL JOIN stored_index AS i USING (id) GROUP BY id"""
