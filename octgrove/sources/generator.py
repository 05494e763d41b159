"""Deterministic generator for normally distributed point clouds of any size."""

import math

from pyspark.sql import DataFrame, SparkSession

from octgrove.functions.coordinates import AXES
from octgrove.plans.limits import partitions_for

MEAN = 0.5
STDDEV = 0.1


def generate_points(
    spark: SparkSession, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate about ``size`` rows of ``seq, id, x, y, z`` with independent, unclamped coordinates.

    The output has ``r`` blocks of ``r + 1`` consecutive ids, where ``r`` is the rounded square
    root of ``size``. Each block starts with the last id of the previous one, so the duplicate ids
    exercise upserts in keyed tables. Coordinates are derived from hashes of the seed and ``seq``,
    so unlike ``randn`` they do not depend on partitioning.
    """
    if size < 0:
        raise ValueError(f"size must not be negative, got {size}")
    n_blocks = (math.isqrt(4 * size) + 1) // 2
    n_rows = n_blocks * (n_blocks + 1)
    seq_df = spark.range(0, n_rows, 1, partitions_for(spark, n_rows)).toDF("seq")
    coordinates = [
        f"{MEAN}D + {STDDEV}D * {_standard_normal_sql(seed, axis)} AS {axis}"
        for axis in AXES
    ]
    return seq_df.selectExpr("seq", f"seq - seq div {n_blocks + 1} AS id", *coordinates)


def _standard_normal_sql(seed: int, axis: str) -> str:
    """Build SQL for a standard normal sample, using Box-Muller on two uniform (0, 1] samples."""
    radius, angle = (
        f"((shiftrightunsigned(xxhash64({seed}L, '{axis} {salt}', seq), 11) + 1) / {2**53}D)"
        for salt in ("radius", "angle")
    )
    return f"sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle})"
