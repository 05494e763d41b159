"""The two session settings that control plan selection. They never affect results."""

from pyspark.sql import SparkSession

BROADCAST_ROWS_KEY = "spark.octgrove.broadcastRows"
GROUP_ROWS_KEY = "spark.octgrove.groupRows"

_GROUPS_PER_TASK = 20


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a broadcast table."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across several tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "100000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that a task may hold in memory at once."""
    return _GROUPS_PER_TASK * max_group_rows(spark)


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for a compute-intensive stage.

    Adaptive query execution sizes partitions by bytes and would give such a stage too few.
    """
    return max(spark.sparkContext.defaultParallelism, n_rows // max_task_rows(spark))


def tile_rows(spark: SparkSession, n_rows: int, min_rows: int) -> int:
    """Return a tile size that gives each core several tiles.

    The size is raised to ``min_rows`` to amortize call overhead, then capped at ``max_group_rows``.
    """
    target_rows = n_rows // (8 * spark.sparkContext.defaultParallelism)
    return min(max(target_rows, min_rows), max_group_rows(spark))
