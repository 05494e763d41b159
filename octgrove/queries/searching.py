"""Batch lookups by cell key or position, and box and sphere range queries."""

from pyspark.sql import DataFrame, SparkSession

from octgrove.functions.coordinates import AXES
from octgrove.operators import lookups, regions
from octgrove.operators.octree import Octree
from octgrove.queries import sql
from octgrove.sources.datasets import read_cloud, read_dataset, read_masses

_BOX_INTERSECTS_CELL = " AND ".join(
    f"greatest({axis}_min, {axis}) < least({axis}_max, {axis} + side) "
    f"AND {axis}_min < {axis}_max AND NOT isnan({axis}_max)"
    for axis in AXES
)
_BOX_CONTAINS_CELL = " AND ".join(
    f"{axis}_min <= {axis} AND {axis} + side <= {axis}_max" for axis in AXES
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five particles with the lowest ids."""
    return lookups.preview(read_dataset(spark, data_dir, "particles"))


PREVIEW_SQL = "SELECT * FROM particles ORDER BY id LIMIT 5"


def lookup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested key's own row count, subtree row count and enclosing stored cell."""
    requests = read_dataset(spark, data_dir, "cell_requests")
    return lookups.lookup_cells(requests, read_dataset(spark, data_dir, "stored_index"))


LOOKUP_CELLS_SQL = f"""
WITH stored AS (
    SELECT cell AS key, count(*) AS n FROM stored_index WHERE {sql.VALID_CELL_KEY} GROUP BY cell)
SELECT request_id, is_valid,
       if(is_valid, coalesce(sum(n) FILTER (key = cell), 0), NULL)::BIGINT AS n_own,
       if(is_valid, coalesce(sum(n) FILTER (starts_with(key, cell)), 0), NULL)::BIGINT AS n_points,
       max(key) FILTER (is_valid AND starts_with(cell, key)) AS enclosing_cell
FROM (SELECT *, coalesce({sql.VALID_CELL_KEY}, false) AS is_valid FROM cell_requests)
LEFT JOIN stored ON starts_with(key, cell) OR starts_with(cell, key)
GROUP BY request_id, is_valid"""


def preview_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stored rows with the lowest ids for each requested key."""
    requests = read_dataset(spark, data_dir, "cell_requests")
    return lookups.preview_cells(
        requests, read_dataset(spark, data_dir, "stored_index")
    )


PREVIEW_CELLS_SQL = """
SELECT request_id, nth::INT AS nth, id, x, y, z
FROM (SELECT *, row_number() OVER (PARTITION BY cell ORDER BY id) AS nth FROM stored_index)
JOIN cell_requests USING (cell) WHERE nth <= 5"""


def locate_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf of the particle octree that contains each probe, with its point count."""
    tree = Octree.grow(read_cloud(spark, data_dir))
    return lookups.locate_probes(read_dataset(spark, data_dir, "probes"), tree)


LOCATE_PROBES_SQL = f"""
WITH loads AS (
    SELECT left(path, d) AS cell, count(*) AS n
    FROM (SELECT {sql.key(10)} AS path FROM {sql.CLOUD}), range(11) AS depths(d) GROUP BY cell),
asked AS (
    SELECT probe_id, left(path, d) AS cell
    FROM (SELECT probe_id, {sql.key(10)} AS path FROM probes WHERE {sql.IN_UNIT_CUBE}),
         range(11) AS depths(d)),
found AS (
    SELECT probe_id, cell, coalesce(n, 0) AS n_points FROM asked LEFT JOIN loads USING (cell)
    WHERE n_points <= 1000 OR length(cell) = 10
    QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY cell) = 1)
SELECT probe_id, cell, n_points FROM probes LEFT JOIN found USING (probe_id)"""


def box_leaf_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaves that intersect each search box, which a reader would have to scan."""
    leaves = Octree.grow(read_cloud(spark, data_dir)).leaves().rows
    intersecting = _read_search_boxes(spark, data_dir).cells_touched(leaves)
    return intersecting.select("box_id", "cell", "n_points", "is_inside")


BOX_LEAF_COVER_SQL = f"""
SELECT box_id, cell, n_points, {_BOX_CONTAINS_CELL} AS is_inside
FROM search_boxes, {sql.LEAF_CUBES} WHERE {_BOX_INTERSECTS_CELL}"""


def box_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the particles inside each search box."""
    matches = _read_search_boxes(spark, data_dir).points_inside(
        read_cloud(spark, data_dir)
    )
    return matches.select("box_id", "id", *AXES)


BOX_SEARCH_SQL = f"SELECT box_id, id, x, y, z FROM search_boxes, {sql.CLOUD} WHERE {sql.BOX_CONTAINS_POINT}"


def box_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total mass and centre of mass of the particles in each search box."""
    points = read_cloud(spark, data_dir).join(
        read_masses(spark, data_dir), "id", "left"
    )
    return regions.box_totals(points, read_dataset(spark, data_dir, "search_boxes"))


BOX_TOTALS_SQL = f"""
SELECT box_id, count(id) AS n_points, count(mass) AS n_weighed,
       coalesce(sum(mass), 0) AS total_mass, sum(mass * x) / sum(mass) AS x_mean,
       sum(mass * y) / sum(mass) AS y_mean, sum(mass * z) / sum(mass) AS z_mean
FROM search_boxes LEFT JOIN ({BOX_SEARCH_SQL}) USING (box_id)
LEFT JOIN (SELECT id, mass FROM {sql.BODIES}) USING (id) GROUP BY box_id"""


def approx_box_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each search box's point count from a 64x64x64 grid, with guaranteed bounds."""
    boxes = read_dataset(spark, data_dir, "search_boxes")
    return regions.estimate_box_counts(read_cloud(spark, data_dir), boxes)


APPROX_BOX_COUNTS_SQL = f"""
WITH cells AS (
    SELECT floor(x * 64)::DOUBLE / 64 AS x, floor(y * 64)::DOUBLE / 64 AS y,
           floor(z * 64)::DOUBLE / 64 AS z, 1e0 / 64 AS side, count(*) AS n
    FROM {sql.CLOUD} GROUP BY 1, 2, 3)
SELECT box_id, coalesce(sum(n) FILTER ({_BOX_CONTAINS_CELL}), 0)::BIGINT AS n_low,
       coalesce(sum(n), 0)::BIGINT AS n_high,
       coalesce(sum(n * (least(x_max, x + side) - greatest(x_min, x))
                      * (least(y_max, y + side) - greatest(y_min, y))
                      * (least(z_max, z + side) - greatest(z_min, z)) * 64 ** 3), 0) AS estimate
FROM search_boxes LEFT JOIN cells ON {_BOX_INTERSECTS_CELL} GROUP BY box_id"""


def sphere_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the particles within each search sphere, with their distance from its centre."""
    spheres = read_dataset(spark, data_dir, "search_spheres")
    return regions.sphere_search(read_cloud(spark, data_dir), spheres)


SPHERE_SEARCH_SQL = f"""
SELECT sphere_id, id, {sql.distance("p.", "s.")} AS distance
FROM (SELECT * FROM search_spheres WHERE {sql.FINITE} AND isfinite(radius)) AS s, {sql.CLOUD} AS p
WHERE distance <= radius"""


def _read_search_boxes(spark: SparkSession, data_dir: str) -> regions.BoxGrid:
    return regions.BoxGrid.of(read_dataset(spark, data_dir, "search_boxes"))
