"""Parquet tables range-partitioned by key, so an upsert rewrites only the affected partitions.

Each key is encoded as an order-preserving string (its sort key), and each partition is labelled
with its inclusive lower bound. The directory names alone therefore identify the partition for
any key.
"""

import bisect
import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from octgrove.functions.cells import MAX_DEPTH
from octgrove.functions.times import EPOCH
from octgrove.plans import limits
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize_with_metrics,
    scratch,
)
from octgrove.plans.joins import broadcast_if_small
from octgrove.sources.tables import PARTITION_COLUMN, Table

# Prefix of every partition label, which stops readers from inferring a numeric partition type.
_MIN_SORT_KEY = "k"
_SAMPLES_PER_PARTITION = 20
_SMALL_BOUNDARY_COUNT = 16


class KeyedTable(Table):
    """A table with a unique key, made of id, timestamp and cell key columns in any order."""

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read all rows of the partitions whose ranges cover the given keys."""
        return self.read(self._labels_between(keys, self._key_text, self._key_text))

    def read_under(self, cells: DataFrame) -> DataFrame:
        """Read the partitions covering each ``cell``'s subtree. The key must start with a cell."""
        lower_bound = f"'{_MIN_SORT_KEY}' || cell"
        return self.read(
            self._labels_between(cells, lower_bound, f"{lower_bound} || '8'")
        )

    def overwrite(self, rows: DataFrame | SizedFrame) -> None:
        """Replace all rows. Only a DataFrame is staged; a SizedFrame must not read this table."""
        with scratch(self.spark):
            self._write(
                rows
                if isinstance(rows, SizedFrame)
                else materialize_with_count(self.layout.conform(rows))
            )

    def upsert(self, rows: DataFrame, remove: DataFrame | None = None) -> None:
        """Upsert rows, which must have unique keys, replacing existing rows with the same key.

        Existing rows whose key is in ``remove`` are deleted in the same write. Only the affected
        partitions are read and rewritten. The operation is idempotent.
        """
        if not self.labels() and (not self.exists() or self.read().isEmpty()):
            self.overwrite(rows)
            return
        key_cols = list(self.layout.key)
        changes_df = self.layout.conform(rows).withColumn("_is_written", lit(True))
        if remove is not None:
            changes_df = changes_df.unionByName(
                remove.select(*key_cols), allowMissingColumns=True
            )
        boundaries = self._borders()
        with scratch(self.spark):
            changes_df, metrics = materialize_with_metrics(
                self._placed(changes_df, boundaries),
                size="count(*)",
                touched="collect_set(_position)",
                filled="collect_set(if(_is_written, _position, NULL))",
            )
            if not (n_changes := metrics["size"]):
                return
            affected_labels = (
                [boundaries[i] for i in sorted(metrics["touched"])]
                if self.labels()
                else None
            )
            existing_df = self.read(affected_labels)
            keys_df = broadcast_if_small(
                SizedFrame(changes_df.select(*key_cols), n_changes)
            )
            upserts_df = changes_df.filter("_is_written").drop(
                "_is_written", "_position"
            )
            merged_df = existing_df.join(keys_df, key_cols, "left_anti").unionByName(
                upserts_df
            )
            if affected_labels is None:
                self.overwrite(merged_df)
            else:
                may_have_empty_partitions = len(metrics["filled"]) < len(
                    affected_labels
                )
                self._write(
                    SizedFrame(merged_df, existing_df.count() + n_changes),
                    affected_labels,
                    may_have_empty_partitions,
                )

    def _write(
        self,
        rows: SizedFrame,
        affected_labels: Sequence[str] | None = None,
        may_have_empty_partitions: bool = False,
    ) -> None:
        # Partition count and partition size both grow with the square root of the row count.
        base_rows = max(1, limits.max_group_rows(self.spark) // 10)
        rows_per_partition = max(
            base_rows * len(self._borders()), math.isqrt(base_rows * rows.size)
        )
        conformed_df = self.layout.conform(rows.rows)
        sort_keys = SizedFrame(conformed_df.selectExpr(self._key_text), rows.size)
        boundaries = _refine_boundaries(
            affected_labels or [_MIN_SORT_KEY], sort_keys, rows_per_partition
        )
        assigned_df = self._placed(conformed_df, boundaries)
        labelled_df = assigned_df.selectExpr(
            "*", f"{_array_literal_sql(boundaries)}[_position] AS {PARTITION_COLUMN}"
        )

        if 2 * rows_per_partition > limits.max_task_rows(self.spark):
            sorted_df = self.layout.arrange(labelled_df.drop("_position"))
        else:
            repartitioned_df = labelled_df.repartitionById(
                len(boundaries), "_position"
            ).drop("_position")
            sorted_df = repartitioned_df.sortWithinPartitions(
                *self.layout.writing_order(repartitioned_df)
            )
        self._replace(
            sorted_df,
            affected_labels,
            (
                self._unfilled(affected_labels, labelled_df)
                if may_have_empty_partitions
                else ()
            ),
        )

    def _borders(self) -> list[str]:
        return sorted({_MIN_SORT_KEY, *self.labels()})

    def _placed(self, rows: DataFrame, boundaries: Sequence[str]) -> DataFrame:
        """Add ``_position``, the index of each row's range partition."""
        keyed_df = rows.selectExpr("*", f"{self._key_text} AS _key")
        return keyed_df.selectExpr(
            "*", f"{_position(boundaries, '_key')} AS _position"
        ).drop("_key")

    def _labels_between(
        self, rows: DataFrame, lower_bound: str, upper_bound: str
    ) -> list[str] | None:
        """Return the labels of partitions overlapping any row's range, or None if unpartitioned."""
        boundaries = self._borders()
        if len(boundaries) == 1:
            return self.labels() or None
        ranges_df = rows.selectExpr(f"{lower_bound} AS low", f"{upper_bound} AS high")
        explode_sql = f"explode(sequence({_position(boundaries, 'low')}, {_position(boundaries, 'high')}))"
        indices_df = ranges_df.selectExpr(
            _position(boundaries, "low") if lower_bound == upper_bound else explode_sql
        )
        return sorted(boundaries[i] for (i,) in indices_df.distinct().collect())

    @property
    def _key_text(self) -> str:
        field_exprs = (
            _sort_key_sql(self.layout.fields[name]) for name in self.layout.key
        )
        return f"'{_MIN_SORT_KEY}' || concat_ws('-', {', '.join(field_exprs)})"


def _refine_boundaries(
    boundaries: Sequence[str], sort_keys: SizedFrame, rows_per_partition: int
) -> list[str]:
    """Add boundaries to split any partition estimated to be at least twice the target size."""
    if sort_keys.size < 2 * rows_per_partition:
        return list(boundaries)
    fraction = min(1.0, _SAMPLES_PER_PARTITION / rows_per_partition)
    sampled_keys = sorted(
        key for (key,) in sort_keys.rows.sample(fraction, 0).collect()
    )
    refined = set(boundaries)
    for _, keys in itertools.groupby(
        sampled_keys, lambda key: bisect.bisect(boundaries, key)
    ):
        keys = list(keys)
        n_splits = int(len(keys) / fraction / rows_per_partition)
        refined.update(keys[len(keys) * i // n_splits] for i in range(1, n_splits))
    return sorted(refined)


def _sort_key_sql(field: StructField) -> str:
    column = f"`{field.name}`"
    if field.dataType == StringType():
        is_cell_key = f"length({column}) <= {MAX_DEPTH} AND trim(BOTH '01234567' FROM {column}) = ''"
        return f"if({is_cell_key}, {column}, 'x' || md5({column}))"
    numeric_sql = (
        f"{column} - {EPOCH}" if field.dataType == TimestampNTZType() else column
    )
    return f"lpad(hex(bigint({numeric_sql}) ^ {-(2**63)}L), 16, '0')"


def _array_literal_sql(values: Sequence[str]) -> str:
    return f"split('{','.join(values)}', ',')"


def _position(boundaries: Sequence[str], key: str) -> str:
    """Build SQL for the index of the last boundary <= key. Only long lists merit binary search."""
    if len(boundaries) <= _SMALL_BOUNDARY_COUNT:
        return " + ".join(
            ["0", *(f"int({key} >= '{boundary}')" for boundary in boundaries[1:])]
        )
    steps = ", ".join(
        str(2**bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    search_step_sql = f"if(get({_array_literal_sql(boundaries)}, found + step) <= {key}, found + step, found)"
    return f"aggregate(array({steps}), 0, (found, step) -> {search_step_sql})"
