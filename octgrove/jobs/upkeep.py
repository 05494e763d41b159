"""Batch jobs that update stored point tables and indexes."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from octgrove.functions.coordinates import AXES, stored_point_error
from octgrove.functions.times import floor_to_minutes
from octgrove.jobs.indexing import Store, upsert_valid_points
from octgrove.jobs.quarantine import split_valid_invalid
from octgrove.operators.builders import index_bounded
from octgrove.operators.changes import change_rejection_reason, get_latest_changes
from octgrove.operators.octree import DEFAULT_CAPACITY, DEFAULT_LEVELS
from octgrove.operators.tracks import kept_samples
from octgrove.plans.checkpoints import materialize
from octgrove.plans.concurrency import run_concurrently
from octgrove.sources.keyed import KeyedTable
from octgrove.sources.tables import POINTS_LAYOUT, TableLayout, Table, overwrite_table

CHANGED_POINTS_LAYOUT = TableLayout(
    f"{POINTS_LAYOUT.schema}, change_id long", POINTS_LAYOUT.key
)
HOURLY_INDEX_LAYOUT = TableLayout(
    "id long, sampled_at timestamp_ntz, x float, y float, z float, "
    "hour_start timestamp_ntz, cell string",
    order=("cell", "id", "sampled_at"),
    folder="replace(left(string(hour_start), 13), ' ', 'T')",
)


def upsert_points(reports: DataFrame, store: Store) -> DataFrame:
    """Upsert reports into the point table and return the table with an ``origin`` column.

    ``origin`` is ``inserted`` for a new id, ``updated`` for an overwritten one, otherwise ``kept``.
    """
    existing_ids = materialize(
        store.points.create().read().selectExpr("id", "true AS was_known")
    )
    upsert_valid_points(reports, store)
    valid_reports = split_valid_invalid(reports, stored_point_error()).accepted
    upserted_ids = valid_reports.selectExpr("id", "true AS was_written").distinct()
    origin_expr = (
        "nvl2(was_written, nvl2(was_known, 'updated', 'inserted'), 'kept') AS origin"
    )
    merged = (
        store.points.read()
        .join(upserted_ids, "id", "left")
        .join(existing_ids, "id", "left")
    )
    return merged.selectExpr("id", *AXES, origin_expr)


def apply_changes(changes: DataFrame, table: KeyedTable, quarantine_path: str) -> None:
    """Apply the latest change per id to a point table whose rows predate the entire change feed.

    Changes without a valid position are written to ``quarantine_path``. With
    ``CHANGED_POINTS_LAYOUT``, each row also records the change that wrote it.
    """
    valid_changes, invalid_changes = split_valid_invalid(
        changes, change_rejection_reason()
    )
    latest, _ = run_concurrently(
        table.spark,
        lambda: materialize(get_latest_changes(valid_changes)),
        lambda: overwrite_table(invalid_changes, quarantine_path),
    )
    table.create().upsert(
        latest.filter("NOT is_removal"), remove=latest.filter("is_removal")
    )


def index_tracks_hourly(
    samples: DataFrame,
    table: Table,
    hours: Collection[datetime] | None = None,
    capacity: int = DEFAULT_CAPACITY,
    max_levels: int = DEFAULT_LEVELS,
) -> None:
    """Build one octree per clock hour and write it to a table with ``HOURLY_INDEX_LAYOUT``.

    If ``hours`` is given, only those hours are read and only their partitions are overwritten.
    """
    partitions = None
    if hours is not None:
        hour_starts = [
            hour.replace(minute=0, second=0, microsecond=0) for hour in hours
        ]
        partitions = [start.isoformat(timespec="hours") for start in hour_starts]
        predicates = [
            f"sampled_at >= TIMESTAMP_NTZ '{start}' "
            f"AND sampled_at < TIMESTAMP_NTZ '{start + timedelta(hours=1)}'"
            for start in hour_starts
        ]
        samples = samples.filter(expr(" OR ".join(predicates) or "false"))
    hourly_samples = materialize(
        kept_samples(samples).withColumn(
            "hour_start", floor_to_minutes("sampled_at", 60)
        )
    )
    table.overwrite(
        index_bounded(hourly_samples, capacity, max_levels, by=["hour_start"]),
        partitions,
    )
