"""Distributed summation of a fixed-shape NumPy statistic."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_over_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``statistic`` over all Arrow batches, first per partition and then with a shuffle."""
    partial_sums = df.mapInArrow(
        partial(_partition_sum, statistic, shape), "slot long, value double"
    )
    total = np.zeros(shape)
    for flat_index, value in partial_sums.groupBy("slot").sum("value").collect():
        total.flat[flat_index] = value
    return total


def _partition_sum(
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = sum(map(statistic, batches), np.zeros(shape))
    yield pa.record_batch({"slot": np.arange(total.size), "value": total.ravel()})
