"""Apply Arrow and NumPy functions to groups of rows. Callers must bound the group size."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    num_partitions: int,
) -> DataFrame:
    """Cogroup both DataFrames by key into ``num_partitions`` and apply ``function`` per key."""
    # Alias every column to avoid ambiguous references when both sides derive from one DataFrame.
    left, right = (
        df.selectExpr(*(f"`{name}` AS `{name}`" for name in df.columns))
        .repartition(num_partitions, *on)
        .groupBy(*on)
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(function, schema)


def map_whole_groups(
    df: DataFrame,
    by: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``function`` to tables of one or more complete groups, sorted by ``by`` and ``order_by``.

    Unlike ``applyInArrow``, this avoids the overhead of one Python call per group. The ``by``
    columns must be non-null numbers or timestamps.
    """
    sorted_df = df.repartition(*by).sortWithinPartitions(*by, *order_by)
    return sorted_df.mapInArrow(partial(_apply_to_whole_groups, by, function), schema)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication and sends all copies to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _apply_to_whole_groups(
    by: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered, current_key = [], None
    for batch in batches:
        key_arrays = [batch[name].to_numpy() for name in by]
        last_key = [values[-1] for values in key_arrays]
        if last_key != current_key:
            split_idx = int(
                np.argmax(
                    np.all([values == values[-1] for values in key_arrays], axis=0)
                )
            )
            if buffered or split_idx:
                yield from function(
                    pa.Table.from_batches([*buffered, batch[:split_idx]])
                ).to_batches()
            buffered, current_key, batch = [], last_key, batch[split_idx:]
        buffered.append(batch)
    if buffered:
        yield from function(pa.Table.from_batches(buffered)).to_batches()
