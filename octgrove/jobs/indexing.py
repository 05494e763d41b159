"""Batch jobs that store points and build their index."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from octgrove.functions.cells import level_bound
from octgrove.functions.coordinates import (
    has_finite_position,
    position_error,
    stored_point_error,
)
from octgrove.jobs.quarantine import split_valid_invalid
from octgrove.operators.builders import BUILDERS, get_builder, index_bottom_up
from octgrove.operators.changes import get_latest_reports
from octgrove.operators.counts import cell_counts, count_rows
from octgrove.operators.lookups import preview
from octgrove.operators.octree import DEFAULT_CAPACITY, check_capacity
from octgrove.operators.statistics import compare_builders, shape_stats
from octgrove.plans.checkpoints import SizedFrame, materialize_with_count, scratch
from octgrove.plans.concurrency import run_concurrently
from octgrove.sources.catalog import CatalogTable
from octgrove.sources.generator import generate_points
from octgrove.sources.keyed import KeyedTable
from octgrove.sources.tables import (
    INDEX_LAYOUT,
    POINTS_LAYOUT,
    overwrite_table,
    publish_report,
)

DEFAULT_SIZE = 100_000


@dataclass(frozen=True)
class Store:
    """A points table and its index table, plus the locations for quarantined rows and reports."""

    points: KeyedTable | CatalogTable
    index: KeyedTable | CatalogTable
    quarantine: str
    reports: str

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        location: str,
        points_root: str | None = None,
        index_root: str | None = None,
    ) -> "Store":
        """Return a store rooted at ``location``, optionally with a separate root for each table."""
        return cls(
            KeyedTable(spark, f"{points_root or location}/points", POINTS_LAYOUT),
            KeyedTable(spark, f"{index_root or location}/index", INDEX_LAYOUT),
            f"{location}/quarantine",
            f"{location}/reports",
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str, location: str) -> "Store":
        """Return a store backed by a namespace's ``points`` and ``point_index`` Parquet tables.

        If the namespace does not exist, it is created under ``location``.
        """
        escaped_path = f"{location}/tables".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{escaped_path}'"
        )
        return replace(
            cls.under(spark, location),
            points=CatalogTable(spark, f"{namespace}.points", POINTS_LAYOUT),
            index=CatalogTable(spark, f"{namespace}.point_index", INDEX_LAYOUT),
        )

    def create_tables(self) -> "Store":
        run_concurrently(self.points.spark, self.points.create, self.index.create)
        return self

    def truncate_tables(self) -> None:
        run_concurrently(self.points.spark, self.points.truncate, self.index.truncate)

    def row_counts(self) -> DataFrame:
        """Return ``table_name, n_rows`` for both tables."""
        points_count_df, index_count_df = (
            count_rows(table.read()).selectExpr(f"'{name}' AS table_name", "n_rows")
            for name, table in (("points", self.points), ("index", self.index))
        )
        return points_count_df.union(index_count_df)


class IndexReport(NamedTuple):
    """Summary of a store. Each field is written as a table of the same name under ``reports``."""

    row_counts: DataFrame
    sample_points: DataFrame
    summaries: DataFrame


def index_with_quarantine(
    points_df: DataFrame,
    builder: Callable[[DataFrame], DataFrame],
    quarantine_path: str,
) -> DataFrame:
    """Index the rows with a finite position and write the rest to ``quarantine_path``."""
    valid_df, invalid_df = split_valid_invalid(points_df, position_error())
    tasks = (
        lambda: builder(valid_df),
        lambda: overwrite_table(invalid_df, quarantine_path),
    )
    return run_concurrently(points_df.sparkSession, *tasks)[0]


def upsert_valid_points(raw_df: DataFrame, store: Store) -> None:
    """Upsert the latest valid record per id into the points table; quarantine invalid records."""
    valid_df, invalid_df = split_valid_invalid(raw_df, stored_point_error())
    run_concurrently(
        raw_df.sparkSession,
        lambda: store.points.create().upsert(get_latest_reports(valid_df)),
        lambda: overwrite_table(invalid_df, store.quarantine),
    )


def save_index(
    points_df: DataFrame, table: KeyedTable, capacity: int = DEFAULT_CAPACITY
) -> None:
    """Upsert the bottom-up index of the finite points. Existing rows with other keys are kept."""
    valid_df = points_df.filter(has_finite_position())
    table.create().upsert(
        index_bottom_up(valid_df, capacity, level_bound(valid_df.count()))
    )


def index_reports(
    raw_df: DataFrame,
    store: Store,
    capacity: int = DEFAULT_CAPACITY,
    max_levels: int | None = None,
    builder: str = "bottom_up",
) -> IndexReport:
    """Overwrite a store with points ``id, x, y, z`` (``seq`` is optional) and return its report.

    The index is built from the points read back from storage, so its keys match the 32-bit
    coordinates that readers see. ``max_levels`` defaults to the level bound for the stored point
    count. Invalid settings or unreadable input fail before the points or index are modified.
    """
    build_index = get_builder(builder, capacity, max_levels or 0)
    points_df, n_points = _reload_points(raw_df, store)
    if max_levels is None:
        build_index = get_builder(builder, capacity, level_bound(n_points))
    store.index.overwrite(build_index(points_df))
    return write_index_report(store)


def index_generated(
    store: Store,
    size: int = DEFAULT_SIZE,
    seed: int = 0,
    capacity: int = DEFAULT_CAPACITY,
) -> IndexReport:
    """Overwrite a store with a synthetic Gaussian point cloud and return its report."""
    points_df = generate_points(store.points.spark, size, seed)
    return index_reports(points_df, store, capacity, level_bound(size))


def index_and_compare(
    raw_df: DataFrame, store: Store, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Overwrite a store as :func:`index_reports` does, and compare all three builders' trees."""
    check_capacity(capacity)
    points_df, n_points = _reload_points(raw_df, store)
    max_levels = level_bound(n_points)
    build_tasks = (
        partial(get_builder(name, capacity, max_levels), points_df) for name in BUILDERS
    )
    indexes = dict(
        zip(BUILDERS, run_concurrently(points_df.sparkSession, *build_tasks))
    )
    store.index.overwrite(indexes["bottom_up"])
    return compare_builders(indexes | {"bottom_up": store.index.read()})


def write_index_report(store: Store) -> IndexReport:
    """Write and return both row counts, five sample points, and depth and occupancy statistics."""
    stats_df = shape_stats(cell_counts(store.index.read()))
    report = IndexReport(store.row_counts(), preview(store.points.read()), stats_df)
    write_tasks = [
        partial(publish_report, df, f"{store.reports}/{name}")
        for name, df in report._asdict().items()
    ]
    return IndexReport(*run_concurrently(store.points.spark, *write_tasks))


def _reload_points(raw_df: DataFrame, store: Store) -> SizedFrame:
    """Stage the points, truncate the index and overwrite the points table. Return it read back."""
    spark = raw_df.sparkSession
    existing_tables = [table for table in (store.points, store.index) if table.exists()]
    input_files = set(raw_df.inputFiles())
    if any(
        input_files.intersection(table.read().inputFiles()) for table in existing_tables
    ):
        raise ValueError(
            "the points cannot come from the tables that the job is about to empty"
        )
    valid_df, invalid_df = split_valid_invalid(raw_df, stored_point_error())
    with scratch(spark):
        staged, *_ = run_concurrently(
            spark,
            lambda: materialize_with_count(
                store.points.layout.conform(get_latest_reports(valid_df))
            ),
            lambda: overwrite_table(invalid_df, store.quarantine),
            store.create_tables,
        )
        if store.index in existing_tables:
            store.index.truncate()
        store.points.overwrite(staged)
    return SizedFrame(store.points.read(), staged.size)
