"""Skew-tolerant joins that use broadcasting and hot-key salting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
)

from octgrove.plans import limits
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize_with_metrics,
)

# Expected number of sampled rows for a key that is exactly at the hot-key threshold.
_ROWS_PER_ESTIMATE = 100
# Join cost is quadratic in block size, so blocks are smaller than groups by this factor.
_BLOCKS_PER_GROUP = 50


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have too many rows for one task. Falsy if there are none."""

    on: list[str]
    salt_counts: SizedFrame
    estimated_rows: int

    @classmethod
    def find(
        cls,
        df: DataFrame | SizedFrame,
        on: Sequence[str],
        group_rows: int | None = None,
    ) -> "HotKeys":
        """Estimate from a sample which keys have more than ``group_rows`` rows.

        The estimate only affects which task processes a row; no rows are dropped. The key list
        is broadcast, so it is truncated to the heaviest keys if it exceeds the broadcast limit.
        Each omitted key then accounts for less than ``1 / max_broadcast_rows`` of all rows.
        """
        df, size = df if isinstance(df, SizedFrame) else (df, float("inf"))
        spark = df.sparkSession
        group_rows = group_rows or limits.max_group_rows(spark)
        if size <= group_rows:
            return cls(list(on), SizedFrame(df.select(*on).limit(0), 0), 0)
        sample_rate = min(1.0, _ROWS_PER_ESTIMATE / group_rows)
        n_salts = expr(f"int(ceil(count(*) / {sample_rate * group_rows}D)) AS _n_salts")
        estimates = df.select(*on).sample(sample_rate, seed=0).groupBy(*on).agg(n_salts)
        hot_df, metrics = materialize_with_metrics(
            estimates.filter("_n_salts > 1"), size="count(*)", salts="sum(_n_salts)"
        )
        salt_counts = SizedFrame(hot_df, metrics["size"])
        if not fits_broadcast(salt_counts):
            salt_counts = materialize_with_count(
                hot_df.orderBy(desc("_n_salts")).limit(limits.max_broadcast_rows(spark))
            )
        return cls(list(on), salt_counts, (metrics["salts"] or 0) * group_rows)

    def __bool__(self) -> bool:
        return self.salt_counts.size > 0

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the DataFrame into rows with regular keys and rows with hot keys."""
        return self._join(df, "left_anti"), self._join(df, "left_semi")

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salt values.

        The hash includes the input partition ID so that exact duplicates are distributed too.
        Unlike a random salt, it is deterministic across task retries.
        """
        if not self:
            return df.withColumn(salt_col, lit(0))
        hash_bucket = pmod(F.hash(spark_partition_id(), *df.columns), "_n_salts")
        salt = coalesce(hash_bucket, lit(0))
        return self._join(df, "left").withColumn(salt_col, salt).drop("_n_salts")

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once for each of its key's salt values."""
        if not self:
            return df.withColumn(salt_col, lit(0))
        all_salts = expr("explode(sequence(0, coalesce(_n_salts, 1) - 1))")
        return self._join(df, "left").withColumn(salt_col, all_salts).drop("_n_salts")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(self.salt_counts.rows), self.on, how)


def fits_broadcast(table: SizedFrame) -> bool:
    return table.size <= limits.max_broadcast_rows(table.rows.sparkSession)


def broadcast_if_small(table: SizedFrame) -> DataFrame:
    """Broadcast the table if it fits. Use only when the other join side cannot be skewed."""
    return broadcast(table.rows) if fits_broadcast(table) else table.rows


def hint_shuffle_hash(table: SizedFrame) -> DataFrame:
    """Hint the table as the hash join's build side, to avoid sorting wide rows on the other side."""
    return (
        broadcast(table.rows)
        if fits_broadcast(table)
        else table.rows.hint("shuffle_hash")
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame | SizedFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has few rows per key.

    A small table is broadcast; a large one uses a sort-merge join, with the hot keys of ``df``
    salted. A table of unknown size is materialized and counted first. ``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti``.
    """
    if not isinstance(lookup, SizedFrame):
        lookup = materialize_with_count(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup.rows), list(on), how)
    hot_keys = HotKeys.find(df, on)
    # The hint keeps Spark from broadcasting based on a size estimate that is known to be too low.
    replicated = hot_keys.replicate(lookup.rows, "_salt").hint("merge")
    return (
        hot_keys.scatter(df, "_salt")
        .join(replicated, [*on, "_salt"], how)
        .drop("_salt")
    )


def block_join(left: SizedFrame, right: SizedFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two tables, aliased ``a`` and ``b``, whose keys may be skewed on both sides.

    The rows of a hot key are split into blocks, and each pair of blocks is joined separately.
    This bounds both the input and the output size of each group.
    """
    spark = left.rows.sparkSession
    block_rows = max(2, limits.max_group_rows(spark) // _BLOCKS_PER_GROUP)
    hot_left = HotKeys.find(left, on, block_rows)
    hot_right = hot_left if right is left else HotKeys.find(right, on, block_rows)
    a, b, join_keys = left.rows, right.rows, list(on)
    if hot_left:
        a = hot_left.scatter(a, "_left_block")
        b = hot_left.replicate(b, "_left_block")
        join_keys.append("_left_block")
    if hot_right:
        a = hot_right.replicate(a, "_right_block")
        b = hot_right.scatter(b, "_right_block")
        join_keys.append("_right_block")
    num_partitions = limits.partitions_for(spark, left.size + right.size)
    a = a.repartition(num_partitions, *join_keys)
    b = b.repartition(num_partitions, *join_keys)
    return a.alias("a").join(b.alias("b").hint("merge"), join_keys)
