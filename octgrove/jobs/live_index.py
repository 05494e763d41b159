"""An incrementally maintained bounded index whose updates rewrite only the affected partitions."""

from pyspark.sql import DataFrame, SparkSession

from octgrove.functions.coordinates import in_unit_cube
from octgrove.operators.builders import index_bounded
from octgrove.operators.changes import index_edits
from octgrove.operators.counts import cell_counts
from octgrove.operators.octree import DEFAULT_CAPACITY, DEFAULT_LEVELS
from octgrove.plans.checkpoints import SizedFrame, materialize
from octgrove.plans.concurrency import run_concurrently
from octgrove.sources.keyed import KeyedTable
from octgrove.sources.tables import INDEX_LAYOUT, TableLayout, Table

# Each row is either an index entry edit (``id`` is set) or a new leaf count (``cell`` is set).
_PENDING_LAYOUT = TableLayout(
    "id long, old_cell string, new_cell string, x float, y float, z float, "
    "cell string, n_points long"
)


class LiveIndex:
    """Maintains the ``index`` table, the id-to-cell lookup ``cells`` and the counts in ``leaves``.

    ``pending`` is a write-ahead log: each update is written there before the three tables are
    modified, so an update that fails partway is replayed by the next one.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        capacity: int = DEFAULT_CAPACITY,
        max_levels: int = DEFAULT_LEVELS,
    ):
        self.spark = spark
        self.capacity = capacity
        self.max_levels = max_levels
        self.index, self.cells, self.leaves = (
            KeyedTable(spark, f"{location}/{name}", layout)
            for name, layout in (
                ("index", INDEX_LAYOUT),
                ("cells", TableLayout("id long, cell string", key=("id",))),
                ("leaves", TableLayout("cell string, n_points long", key=("cell",))),
            )
        )
        self.pending = Table(spark, f"{location}/pending", _PENDING_LAYOUT)

    def build(self, points_df: DataFrame) -> None:
        """Build the index from scratch, using only the points inside the unit cube."""
        in_bounds_df = points_df.filter(in_unit_cube())
        self.index.overwrite(
            index_bounded(in_bounds_df, self.capacity, self.max_levels)
        )
        run_concurrently(
            self.spark,
            lambda: self.cells.overwrite(self.index.read()),
            lambda: self.leaves.overwrite(cell_counts(self.index.read())),
        )
        self.pending.truncate()

    def is_built(self) -> bool:
        return self.pending.exists()

    def update(self, changes: SizedFrame) -> DataFrame:
        """Apply point moves, inserts and deletes; see ``index_edits``.

        Returns ``id, old_cell, new_cell`` for the entries that changed cell. Idempotent:
        reapplying the same changes has no effect.
        """
        if self.pending.is_complete() and not self.pending.read().isEmpty():
            self._apply(self.pending.read())
        entry_edits_df, leaf_counts_df = index_edits(
            changes,
            self.cells.read_near(changes.rows),
            self.leaves.read(),
            self.index.read_under,
            self.capacity,
            self.max_levels,
        )
        edits_df = materialize(
            entry_edits_df.unionByName(leaf_counts_df, allowMissingColumns=True)
        )
        self.pending.fill(edits_df)
        self._apply(edits_df)
        return edits_df.filter("NOT old_cell <=> new_cell").select(
            "id", "old_cell", "new_cell"
        )

    def _apply(self, edits_df: DataFrame) -> None:
        upserts_df, deletes_df = (
            edits_df.drop("cell").withColumnRenamed(name, "cell").dropna(subset="cell")
            for name in ("new_cell", "old_cell")
        )
        run_concurrently(
            self.spark,
            lambda: self.index.upsert(upserts_df, remove=deletes_df),
            lambda: self.cells.upsert(upserts_df, remove=deletes_df),
            lambda: self.leaves.upsert(
                edits_df.filter("n_points > 0"), edits_df.filter("n_points = 0")
            ),
        )
        self.pending.truncate()
