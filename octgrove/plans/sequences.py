"""Skew-aware window functions over ordered groups that may be too large for one task."""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id

from octgrove.plans.checkpoints import materialize
from octgrove.plans.joins import HotKeys
from octgrove.plans.limits import max_group_rows
from octgrove.plans.ranking import with_exclusive_running_sum


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by the key columns of ``hot`` and strictly ordered by ``order``.

    The ``short`` groups are shuffled once and use regular window functions. The ``long``
    (hot-key) groups, if any, are split into range partitions of about ``groupRows`` rows, which
    are processed in parallel and then corrected at the partition boundaries.
    """

    short: DataFrame
    long: DataFrame | None
    hot: HotKeys
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, hot: HotKeys, order: Sequence[str]) -> "Sequences":
        """Split ``df`` into short and long groups, treating the hot keys as long."""
        short, long = hot.split(df) if hot else (df, None)
        return cls(short.repartition(*hot.on), long, hot, order)

    def rows(self) -> DataFrame:
        return self.short if self.long is None else self.short.unionByName(self.long)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Sequences":
        """Apply a per-group transformation, which must preserve the group key and ordering."""
        return self._map(transform, transform)

    def with_earlier(
        self, value: Column, lag_cols: Sequence[str] | Mapping[str, int]
    ) -> "Sequences":
        """Add lags of ``value``, at offsets 1, 2, ... or at the offset each column name maps to."""
        offsets = (
            lag_cols
            if isinstance(lag_cols, Mapping)
            else dict(zip(lag_cols, itertools.count(1)))
        )
        max_lag = max(offsets.values())

        def build_lags(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lag(value, offset).over(window)
                for name, offset in offsets.items()
            }

        def add_partitioned_lags(df: DataFrame) -> DataFrame:
            partition_window = self._window("_piece")
            boundary_flags = {
                "_is_head": row_number().over(partition_window) <= max_lag,
                "_is_tail": lead("_piece", max_lag).over(partition_window).isNull(),
            }
            ranged = df.repartitionByRange(self._n_pieces(), *self.hot.on, *self.order)
            partitioned = ranged.withColumn("_piece", spark_partition_id())
            lagged = materialize(
                partitioned.withColumns(build_lags(partition_window) | boundary_flags)
            )
            # Lags for a partition's first rows only reference boundary rows, so they can be
            # recomputed from those rows alone.
            head_rows = add_lags(lagged.filter("_is_head OR _is_tail")).filter(
                "_is_head"
            )
            return (
                lagged.filter("NOT _is_head")
                .unionByName(head_rows)
                .drop("_piece", *boundary_flags)
            )

        def add_lags(df: DataFrame) -> DataFrame:
            return df.withColumns(build_lags(self._window()))

        return self._map(add_lags, add_partitioned_lags)

    def with_running_total(self, value: Column, name: str) -> "Sequences":
        """Add the running sum of ``value`` within each group, including the current row."""

        def add_partitioned_running_sum(df: DataFrame) -> DataFrame:
            summed = with_exclusive_running_sum(
                df, self.hot.on, self.order, value, name, self._n_pieces()
            )
            return summed.withColumn(name, col(name) + value)

        def add_running_sum(df: DataFrame) -> DataFrame:
            running_window = self._window().rowsBetween(Window.unboundedPreceding, 0)
            return df.withColumn(name, F.sum(value).over(running_window))

        return self._map(add_running_sum, add_partitioned_running_sum)

    def _map(
        self,
        short_fn: Callable[[DataFrame], DataFrame],
        long_fn: Callable[[DataFrame], DataFrame],
    ) -> "Sequences":
        long = None if self.long is None else long_fn(self.long)
        return replace(self, short=short_fn(self.short), long=long)

    def _n_pieces(self) -> int:
        return self.hot.estimated_rows // max_group_rows(self.short.sparkSession) + 1

    def _window(self, *extra_partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*extra_partition_cols, *self.hot.on).orderBy(
            *self.order
        )
