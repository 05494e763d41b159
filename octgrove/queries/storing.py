"""Queries that run the point and index storage jobs, each against new tables."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from octgrove.jobs import indexing, rebuilding, upkeep
from octgrove.jobs.indexing import Store
from octgrove.jobs.live_index import LiveIndex
from octgrove.jobs.quarantine import split_valid_invalid
from octgrove.operators.changes import change_rejection_reason, get_latest_changes
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize,
    new_work_folder,
)
from octgrove.plans.concurrency import run_concurrently
from octgrove.queries import sql
from octgrove.sources.datasets import read_dataset, cast_to_point_schema
from octgrove.sources.keyed import KeyedTable
from octgrove.sources.tables import overwrite_table


def _bottom_up_sql(points: str) -> str:
    cell = sql.bottom_up_cell(sql.level_bound(points))
    return f"SELECT {cell} AS cell, id, x, y, z FROM {sql.index_points(points, 30)}"


def batch_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw points, index them bottom-up, publish a report and return the index."""
    store = _create_store(spark)
    indexing.index_reports(read_dataset(spark, data_dir, "raw_points"), store)
    return store.index.read()


BATCH_INDEX_JOB_SQL = _bottom_up_sql(sql.LATEST_REPORTS)


def generated_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch index job on a generated point cloud the size of the particle table."""
    store = _create_store(spark)
    indexing.index_generated(store, read_dataset(spark, data_dir, "particles").count())
    return store.index.read()


def plain_points_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index points without a ``seq`` column using each builder and return the stored indexes."""
    points = read_dataset(spark, data_dir, "stored_index").drop("cell")

    def build_index(builder: str, max_levels: int | None) -> DataFrame:
        store = _create_store(spark)
        indexing.index_reports(points, store, max_levels=max_levels, builder=builder)
        return store.index.read().select(lit(builder).alias("builder"), "*")

    max_levels_by_builder = {"adaptive": None, "bounded": 2, "bottom_up": 10}
    tasks = (partial(build_index, *args) for args in max_levels_by_builder.items())
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


_GREATEST_POSITIONS = f"""(
    SELECT id, x, y, z FROM stored_index WHERE {sql.FINITE}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY x DESC, y DESC, z DESC) = 1)"""

PLAIN_POINTS_INDEX_JOB_SQL = f"""
WITH adaptive AS (SELECT cell, id, x, y, z FROM {sql.index_points(_GREATEST_POSITIONS, 30)})
SELECT 'adaptive' AS builder, * FROM adaptive
UNION ALL SELECT 'bounded', * REPLACE (left(cell, 2) AS cell) FROM adaptive
UNION ALL SELECT 'bottom_up', * REPLACE ({sql.bottom_up_cell("10")} AS cell) FROM adaptive"""


def three_builder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and index the raw points, then compare depth and occupancy across the builders."""
    raw_points = read_dataset(spark, data_dir, "raw_points")
    return indexing.index_and_compare(raw_points, _create_store(spark)).selectExpr(
        "builder", "measure", "n AS n_values", "mean", "lowest", "highest", "stdev"
    )


THREE_BUILDER_REPORT_SQL = f"""
WITH adaptive AS (
    SELECT cell, {sql.level_bound(sql.LATEST_REPORTS)} AS levels
    FROM {sql.index_points(sql.LATEST_REPORTS, 30)}),
built AS (
    SELECT 'adaptive' AS builder, cell FROM adaptive
    UNION ALL SELECT 'bounded', left(cell, levels) FROM adaptive
    UNION ALL SELECT 'bottom_up', {sql.bottom_up_cell("levels")} FROM adaptive),
measured AS (
    SELECT builder, 'depth' AS measure, length(cell) AS v FROM built
    UNION ALL SELECT builder, 'occupancy', count(*) FROM built GROUP BY builder, cell)
SELECT builder, measure, count(v) AS n_values, avg(v) AS mean, min(v) AS lowest,
       max(v) AS highest, stddev_pop(v) AS stdev
FROM (VALUES ('adaptive'), ('bounded'), ('bottom_up')) AS builders(builder)
CROSS JOIN (VALUES ('depth'), ('occupancy')) AS measures(measure)
LEFT JOIN measured USING (builder, measure) GROUP BY builder, measure"""


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun creation of both catalog tables and return their row counts; existing rows are kept."""
    return _create_populated_store(spark, data_dir).create_tables().row_counts()


CREATE_TABLES_SQL = """
SELECT 'points' AS table_name, count(*) AS n_rows FROM particles
UNION ALL SELECT 'index', count(*) FROM stored_index"""


def truncate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of both catalog tables before and after truncating them."""
    store = _create_populated_store(spark, data_dir)
    counts_before = materialize(
        store.row_counts().withColumnRenamed("n_rows", "n_before")
    )
    store.truncate_tables()
    return counts_before.join(
        store.row_counts().withColumnRenamed("n_rows", "n_after"), "table_name"
    )


TRUNCATE_TABLES_SQL = f"""
SELECT table_name, n_rows AS n_before, 0::BIGINT AS n_after FROM ({CREATE_TABLES_SQL})"""


def save_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid raw points into a new point table and return its rows."""
    store = _create_store(spark)
    indexing.upsert_valid_points(read_dataset(spark, data_dir, "raw_points"), store)
    return store.points.read()


SAVE_POINTS_SQL = f"SELECT id, x, y, z FROM {sql.LATEST_REPORTS}"


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored particles with their coordinates cast to double."""
    return cast_to_point_schema(read_dataset(spark, data_dir, "particles"))


LOAD_POINTS_SQL = (
    "SELECT id, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z FROM particles"
)


def save_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the particles' bottom-up index to a new index table and return its rows."""
    table = _create_store(spark).index
    indexing.save_index(read_dataset(spark, data_dir, "particles"), table)
    return table.read()


SAVE_INDEX_SQL = _bottom_up_sql(f"(SELECT * FROM particles WHERE {sql.FINITE})")


def upsert_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new index into the stored index, replacing only rows with matching keys."""
    table = _create_stored_index_table(spark, data_dir)
    indexing.save_index(read_dataset(spark, data_dir, "particles"), table)
    return table.read()


UPSERT_INDEX_SQL = f"""
WITH fresh AS ({SAVE_INDEX_SQL})
SELECT * FROM fresh UNION ALL SELECT * FROM stored_index ANTI JOIN fresh USING (cell, id)"""


def resume_index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an index rebuild halfway, resume it and return per-cell statistics."""
    table = _create_stored_index_table(spark, data_dir)
    particles = read_dataset(spark, data_dir, "particles")
    rebuilding.rebuild_index(particles, table, n_parts=2, max_parts=1)
    rebuilding.rebuild_index(particles, table, n_parts=2)
    agg_exprs = ("count(*) AS n_points", "min(id) AS min_id", "max(id) AS max_id")
    return table.read().groupBy("cell").agg(*map(expr, agg_exprs))


RESUME_INDEX_REBUILD_SQL = f"""
SELECT cell, count(*) AS n_points, min(id) AS min_id, max(id) AS max_id
FROM ({SAVE_INDEX_SQL}) GROUP BY cell"""


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw points into the point table and return each row with its ``origin``."""
    store = _create_store(spark)
    _overwrite_table(read_dataset(spark, data_dir, "particles"), store.points)
    return upkeep.upsert_points(read_dataset(spark, data_dir, "raw_points"), store)


UPSERT_POINTS_SQL = f"""
SELECT id, x, y, z, if(id IN (SELECT id FROM particles), 'updated', 'inserted') AS origin
FROM {sql.LATEST_REPORTS}
UNION ALL SELECT *, 'kept' FROM particles ANTI JOIN {sql.LATEST_REPORTS} USING (id)"""


def apply_particle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point table after applying the change feed of inserts, updates and deletes."""
    work_dir = new_work_folder(spark)
    table = KeyedTable(spark, f"{work_dir}/points", upkeep.CHANGED_POINTS_LAYOUT)
    _overwrite_table(
        read_dataset(spark, data_dir, "particles").withColumn("change_id", lit(None)),
        table,
    )
    changes = read_dataset(spark, data_dir, "particle_changes")
    upkeep.apply_changes(changes, table, f"{work_dir}/quarantine")
    return table.read()


APPLY_PARTICLE_CHANGES_SQL = f"SELECT * FROM {sql.CHANGED_PARTICLES}"


def update_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the particles, apply the change feed and return the points whose cell changed."""
    work_dir = new_work_folder(spark)
    index = LiveIndex(spark, work_dir)
    valid_df, invalid_df = split_valid_invalid(
        read_dataset(spark, data_dir, "particle_changes"), change_rejection_reason()
    )
    latest_changes, *_ = run_concurrently(
        spark,
        lambda: materialize_with_count(get_latest_changes(valid_df)),
        lambda: overwrite_table(invalid_df, f"{work_dir}/quarantine"),
        lambda: index.build(read_dataset(spark, data_dir, "particles")),
    )
    return index.update(latest_changes)


UPDATE_INDEX_SQL = f"""
SELECT id, old.cell AS old_cell, new.cell AS new_cell
FROM {sql.index_points(sql.CLOUD)} AS old
FULL JOIN {sql.index_points(f"(SELECT * FROM {sql.CHANGED_PARTICLES} WHERE {sql.IN_UNIT_CUBE})")} AS new
USING (id) WHERE old.cell IS DISTINCT FROM new.cell"""


def _create_store(spark: SparkSession) -> Store:
    return Store.under(spark, new_work_folder(spark))


def _overwrite_table(df: DataFrame, table: KeyedTable) -> None:
    table.overwrite(SizedFrame(df, df.count()))


def _create_stored_index_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    table = _create_store(spark).index
    _overwrite_table(read_dataset(spark, data_dir, "stored_index"), table)
    return table


def _create_populated_store(spark: SparkSession, data_dir: str) -> Store:
    namespace = f"octgrove_{uuid.uuid4().hex}"
    store = Store.in_catalog(spark, namespace, new_work_folder(spark)).create_tables()
    run_concurrently(
        spark,
        lambda: store.points.upsert(read_dataset(spark, data_dir, "particles")),
        lambda: store.index.upsert(read_dataset(spark, data_dir, "stored_index")),
    )
    return store
