"""Read-optimized point cloud layouts: equal-sized Z-order shards and levels of detail."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from octgrove.functions.cells import (
    MAX_DEPTH,
    ancestor_code,
    cell_code,
    cell_key,
    key_of_code,
)
from octgrove.operators.octree import DEFAULT_CAPACITY, DEFAULT_LEVELS, check_capacity
from octgrove.operators.reshaping import union_levels
from octgrove.plans import limits
from octgrove.plans.checkpoints import SizedFrame, materialize_with_count
from octgrove.plans.groups import map_whole_groups
from octgrove.plans.joins import HotKeys, lookup_join
from octgrove.plans.ranking import global_rank

_LEVELS_PER_BAND = 3
_BATCHES_PER_CHUNK = 200


def zorder_shards(points: DataFrame, n_shards: int = 64) -> DataFrame:
    """Add each point's max-depth ``cell``, its ``z_rank`` by cell and id, and an equal-sized ``shard``."""
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, got {n_shards}")
    keyed = points.withColumn("cell", cell_key(MAX_DEPTH))
    ranked, n_points = global_rank(keyed, ["cell", "id"], "z_rank")
    return ranked.selectExpr(
        "*", f"int({n_shards} * z_rank div {max(n_points, 1)}) AS shard"
    )


def level_of_detail(
    points: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Assign each point to a level-of-detail ``cell``, filling cells with the lowest ids first.

    From the root down, each cell gets up to ``capacity`` unassigned points, and the deepest cells
    get the remainder. A subtree that fits in one task is assigned in a single step. For a larger
    one, only the top three levels are assigned, and the highest id in each cell at the last of
    those levels determines which points continue to the subtrees below.
    """
    check_capacity(capacity)
    pending = points.withColumns(
        {"_code": cell_code(max_levels), "_level": lit(max_levels)}
    )
    max_task_rows = max(
        limits.max_group_rows(points.sparkSession), capacity * 8**_LEVELS_PER_BAND
    )
    assigned_parts = []
    for top in range(0, max_levels, _LEVELS_PER_BAND):
        subtree_assigner = _LevelAssigner(
            range(top, max_levels + 1), capacity, max_levels
        )
        band_assigner = replace(
            subtree_assigner, depths=range(top, min(top + _LEVELS_PER_BAND, max_levels))
        )
        pending = subtree_assigner.with_cell(pending, top)
        if top == 0:
            candidates = materialize_with_count(
                band_assigner.take_per_partition(pending)
            )
        elif hot_keys := HotKeys.find(pending, ["_cell"], max_task_rows):
            small_subtrees, pending = hot_keys.split(pending)
            assigned_parts.append(subtree_assigner.take_per_cell(small_subtrees))
            candidates = materialize_with_count(
                band_assigner.take_per_heat(pending, hot_keys)
            )
        else:
            pending = subtree_assigner.take_per_cell(pending)
            break
        while hot_keys := HotKeys.find(candidates, ["_cell"], max_task_rows):
            candidates = materialize_with_count(
                band_assigner.take_per_heat(candidates.rows, hot_keys)
            )
        assigned = materialize_with_count(band_assigner.take_per_cell(candidates.rows))
        assigned_parts.append(assigned.rows)
        pending = band_assigner.passed_over(pending, assigned)
    return (
        union_levels(*assigned_parts, pending)
        .withColumn("_code", ancestor_code("_code", f"{max_levels} - _level"))
        .select(key_of_code("_code").alias("cell"), *points.columns)
    )


@dataclass(frozen=True)
class _LevelAssigner:
    """Assigns points to a range of consecutive levels within each ``_cell`` subtree, setting ``_level``.

    A point that is not selected from a subset of the rows cannot be selected from the full set.
    Pre-filtering per partition or per salt bucket (``_heat``) therefore shrinks a skewed subtree
    without changing the result.
    """

    depths: range
    capacity: int
    deepest: int

    def with_cell(self, rows: DataFrame, depth: int) -> DataFrame:
        return rows.withColumn(
            "_cell", ancestor_code("_code", str(self.deepest - depth))
        )

    def take_per_cell(self, rows: DataFrame) -> DataFrame:
        return map_whole_groups(rows, ["_cell"], self._take, rows.schema)

    def take_per_heat(self, rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
        salted = hot_keys.scatter(rows, "_heat")
        return map_whole_groups(
            salted, ["_heat", "_cell"], self._take, salted.schema
        ).drop("_heat")

    def take_per_partition(self, rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(
            partial(_assign_levels_in_chunks, self._take), rows.schema
        )

    def passed_over(self, rows: DataFrame, assigned: SizedFrame) -> DataFrame:
        """Return the rows left unassigned because their cell at the last level reached capacity."""
        full_cells = (
            self.with_cell(
                assigned.rows.where(f"_level = {self.depths[-1]}"), self.depths[-1]
            )
            .groupBy("_cell")
            .agg(expr("max(id) AS _last_id"), expr("count(*) AS _n_taken"))
            .where(f"_n_taken = {self.capacity}")
        )
        keyed = self.with_cell(rows, self.depths[-1])
        in_full_cells = lookup_join(
            keyed, SizedFrame(full_cells, assigned.size // self.capacity), ["_cell"]
        )
        return in_full_cells.where("id > _last_id").select(*rows.columns)

    @property
    def _take(self) -> Callable[[pa.Table], pa.Table]:
        return partial(_take, self.depths, self.capacity, self.deepest)


def _assign_levels_in_chunks(
    take: Callable[[pa.Table], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        yield from take(pa.Table.from_batches(chunk)).to_batches()


def _take(depths: range, capacity: int, deepest: int, rows: pa.Table) -> pa.Table:
    codes = rows["_code"].to_numpy()
    levels = np.full(len(rows), -1, dtype=np.int32)
    unassigned = np.argsort(rows["id"].to_numpy())
    for depth in depths:
        cells = pd.Series(codes[unassigned] >> 4 * (deepest - depth))
        rank_in_cell = cells.groupby(cells, sort=False).cumcount().to_numpy()
        is_selected = (rank_in_cell < capacity) | (depth == deepest)
        levels[unassigned[is_selected]] = depth
        unassigned = unassigned[~is_selected]
    field_index = rows.schema.get_field_index("_level")
    return rows.set_column(field_index, rows.field(field_index), [levels]).filter(
        levels >= 0
    )
