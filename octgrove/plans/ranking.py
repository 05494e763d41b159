"""Ranking and running sums that avoid shuffling a whole group or table to a single task."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from octgrove.plans.checkpoints import SizedFrame, materialize
from octgrove.plans.joins import lookup_join

_PRE_RANK_BUCKETS = 1024

# monotonically_increasing_id() stores the row position in this many low bits, and the
# partition ID in the bits above them.
_POSITION_BITS = 33


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group by ascending ``order_col``, ranked in ``nth``.

    Rows are pre-ranked within buckets of a few input partitions, so only the top rows of each
    bucket reach the final ranking.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )
        return candidates.withColumn("nth", row_number).filter(f"nth <= {limit}")

    bucketed = df.withColumn(
        "_heat", expr(f"spark_partition_id() % {_PRE_RANK_BUCKETS}")
    )
    return keep_top_n(
        keep_top_n(bucketed, *group_cols, "_heat").drop("_heat", "nth"), *group_cols
    )


def global_rank(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> SizedFrame:
    """Add a zero-based global row number, ordered by ``order_cols``.

    Rows are numbered within each range partition, then offset by the row count of the
    preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    numbered = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    numbered = numbered.selectExpr(
        "*", f"shiftright(_place, {_POSITION_BITS}) AS _partition"
    )
    sizes = numbered.groupBy("_partition").count().toArrow().sort_by("_partition")
    starts = pc.subtract(pc.cumulative_sum(sizes["count"]), sizes["count"])
    offsets = df.sparkSession.createDataFrame(sizes.set_column(1, "_offset", starts))
    ranked = lookup_join(
        numbered, SizedFrame(offsets, len(sizes)), ["_partition"]
    ).select(
        *df.columns,
        expr(f"_offset + (_place & {2**_POSITION_BITS - 1}L)").alias(output_col),
    )
    return SizedFrame(ranked, sum(sizes["count"].to_pylist()))


def with_exclusive_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
    n_pieces: int | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` within each group, excluding the current row.

    Range partitioning splits groups of any size evenly, so only one subtotal per partition has
    to be combined across a group. ``group_cols`` must not contain nulls.
    """

    def exclusive_sum(column: Column, window: WindowSpec) -> Column:
        return (
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - column
        )

    count_arg = [] if n_pieces is None else [n_pieces]
    ranged = df.repartitionByRange(*count_arg, *group_cols, *order_cols)
    keys = [*group_cols, "_piece"]
    partitioned = materialize(ranged.withColumn("_piece", spark_partition_id()))
    offset = exclusive_sum(
        col("_total"), Window.partitionBy(*group_cols).orderBy("_piece")
    )
    subtotals = partitioned.groupBy(*keys).agg(F.sum(value).alias("_total"))
    joined = lookup_join(
        partitioned, subtotals.select(*keys, offset.alias("_offset")), keys
    )
    total = col("_offset") + exclusive_sum(
        value, Window.partitionBy(*keys).orderBy(*order_cols)
    )
    return joined.select(*df.columns, total.alias(output_col))
