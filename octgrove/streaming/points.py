"""Streaming jobs for position reports and change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from octgrove.functions.cells import cell_key, parent_key
from octgrove.functions.coordinates import in_unit_cube, stored_point_error
from octgrove.jobs.live_index import LiveIndex
from octgrove.jobs.quarantine import split_valid_invalid
from octgrove.operators.changes import (
    change_rejection_reason,
    get_latest_changes,
    get_latest_reports,
)
from octgrove.operators.counts import cell_counts, with_ancestors
from octgrove.operators.octree import DEFAULT_CAPACITY, DEFAULT_LEVELS
from octgrove.plans.checkpoints import SizedFrame, materialize_with_count, materialize
from octgrove.plans.concurrency import run_concurrently
from octgrove.plans.joins import broadcast_if_small
from octgrove.sources.datasets import SCHEMAS
from octgrove.sources.keyed import KeyedTable
from octgrove.sources.tables import POINTS_LAYOUT
from octgrove.streaming.base import StreamJob


class PointUpserts(StreamJob):
    """Upserts each id's highest-``seq`` report into ``points``, regardless of arrival order."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.points = self._keyed("points", f"{POINTS_LAYOUT.schema}, seq long", "id")
        self.quarantine = self._log("quarantine", _schema_with_reason("raw_points"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = split_valid_invalid(batch_df, stored_point_error())
        run_concurrently(
            self.spark,
            lambda: self.points.upsert(
                _filter_newer_rows(self.points, get_latest_reports(valid_df), "seq")
            ),
            lambda: self.quarantine.append_once(batch_id, invalid_df),
        )


class IndexUpkeep(StreamJob):
    """Applies inserts, moves and deletes to the bounded ``index`` so it matches a full rebuild.

    ``applied`` tracks the version of each id's latest change, including deletes, so that stale
    out-of-order changes are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        capacity: int = DEFAULT_CAPACITY,
        max_levels: int = DEFAULT_LEVELS,
    ):
        super().__init__(spark, location)
        self._live = LiveIndex(spark, location, capacity, max_levels)
        self.index = self._live.index
        version_schema = "id long, changed_at timestamp_ntz, change_id long"
        self.applied = self._keyed("applied", version_schema, "id")
        self.quarantine = self._log(
            "quarantine", _schema_with_reason("particle_changes")
        )

    def begin_with(self, points: DataFrame) -> None:
        """Build the index from an initial snapshot of points. No-op if it is already built."""
        if not self._live.is_built():
            self._live.build(points)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.begin_with(POINTS_LAYOUT.conform(batch_df).limit(0))
        valid_df, invalid_df = split_valid_invalid(batch_df, change_rejection_reason())
        latest_df = get_latest_changes(valid_df)
        changes, _ = run_concurrently(
            self.spark,
            lambda: materialize_with_count(
                _filter_newer_rows(self.applied, latest_df, "changed_at, change_id")
            ),
            lambda: self.quarantine.append_once(batch_id, invalid_df),
        )
        # Update the index first: a retry only reapplies changes not yet marked as applied.
        if changes.size:
            self._live.update(changes)
            self.applied.upsert(changes.rows)


class FullCells(StreamJob):
    """Maintains ``full_cells``: the cells at any depth whose running point count exceeds capacity.

    Running counts are stored only for full cells and, in ``finest``, for the deepest level.
    Intermediate cells are rolled up from ``finest`` only where a batch touches a cell that is not
    yet full. Each count records the last ``batch`` added to it, so retries don't double-count.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        capacity: int = DEFAULT_CAPACITY,
        max_levels: int = DEFAULT_LEVELS,
    ):
        super().__init__(spark, location)
        self.capacity = capacity
        self.max_levels = max_levels
        full_cells_schema = "cell string, cell_depth int, n_points long, batch long"
        self.full_cells = self._keyed("full_cells", full_cells_schema, "cell")
        self.finest = self._keyed(
            "finest", "cell string, n_points long, batch long", "cell"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        cell_keys = batch_df.filter(in_unit_cube()).select(
            cell_key(self.max_levels).alias("cell")
        )
        batch_counts = materialize(cell_counts(cell_keys))
        _, merged_counts = run_concurrently(
            self.spark,
            lambda: self.finest.upsert(
                _merge_counts(self.finest, batch_counts, batch_id)
            ),
            lambda: materialize(
                _merge_counts(self.full_cells, _roll_up_counts(batch_counts), batch_id)
            ),
        )
        already_full = merged_counts.filter("was_listed")
        candidates = merged_counts.filter("NOT was_listed").select("cell")
        parents = already_full.selectExpr("cell AS parent")
        leaves = candidates.join(parents, parent_key() == parents["parent"], "left")
        descendant_counts = self.finest.read_under(
            leaves.filter("parent IS NOT NULL OR cell = ''")
        )
        newly_full = (
            _roll_up_counts(descendant_counts)
            .filter(f"n_points > {self.capacity}")
            .join(candidates, "cell")
        )
        counts = already_full.select("cell", "n_points").union(newly_full)
        self.full_cells.upsert(
            counts.selectExpr("*", "length(cell) AS cell_depth", f"{batch_id} AS batch")
        )


def _schema_with_reason(dataset: str) -> str:
    return f"{SCHEMAS[dataset]}, reason string"


def _filter_newer_rows(
    table: KeyedTable, updates: DataFrame, version_cols: str
) -> DataFrame:
    """Return the updates (one per id) that are new to the table or have a higher version."""
    if not table.labels():
        return updates
    updates, n_updates = materialize_with_count(
        updates.selectExpr("*", f"struct({version_cols}) AS _offered")
    )
    ids = broadcast_if_small(SizedFrame(updates.select("id"), n_updates))
    stored_df = table.read_near(updates).join(ids, "id", "left_semi")
    stored_versions = stored_df.selectExpr("id", f"struct({version_cols}) AS _held")
    joined_df = updates.join(
        broadcast_if_small(SizedFrame(stored_versions, n_updates)), "id", "left"
    )
    return joined_df.filter("_held IS NULL OR _offered > _held").drop(
        "_offered", "_held"
    )


def _roll_up_counts(counts: DataFrame) -> DataFrame:
    by_ancestor = with_ancestors(counts).groupBy(col("ancestor").alias("cell"))
    return by_ancestor.agg(expr("sum(n_points) AS n_points"))


def _merge_counts(table: KeyedTable, counts: DataFrame, batch_id: int) -> DataFrame:
    """Idempotently add batch counts to stored ones; return ``cell, n_points, batch, was_listed``."""
    stored_df = table.read_near(counts).selectExpr(
        "cell", "n_points AS n_before", "batch"
    )
    return counts.join(stored_df, "cell", "left").selectExpr(
        "cell",
        f"if(batch >= {batch_id}, n_before, n_points + coalesce(n_before, 0)) AS n_points",
        f"{batch_id} AS batch",
        "n_before IS NOT NULL AS was_listed",
    )
