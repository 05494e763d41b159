"""Douglas-Peucker trajectory simplification within a distance tolerance."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from octgrove.functions.coordinates import AXES
from octgrove.functions.geometry import distance
from octgrove.functions.times import EPOCH, micros_between
from octgrove.kernels.arrays import matrix
from octgrove.kernels.simplify import select_samples
from octgrove.operators.reshaping import union_levels
from octgrove.plans import limits
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    new_work_folder,
)
from octgrove.plans.groups import map_whole_groups
from octgrove.plans.joins import broadcast_if_small, lookup_join
from octgrove.plans.sequences import Sequences
from octgrove.sources.keyed import KeyedTable
from octgrove.sources.tables import TableLayout

_STRETCH_KEY = ["id", "stretch"]
_BLOCK_KEY = ["id", "block"]
_BLOCKS_PER_GROUP = 32
# Prevents rounding from pruning a block whose upper bound equals the maximum error.
_EPSILON = 1e-9


def simplify_tracks(tracks: Sequences, tolerance: float = 0.005) -> DataFrame:
    """Return the samples retained by Douglas-Peucker, using synchronized Euclidean distance.

    A stretch between two retained samples is split at the sample farthest from its interpolated
    position (the earliest on ties) while that distance exceeds ``tolerance``. Stretches too long for
    one task are split by distributed aggregations; the rest are simplified within tasks.
    """
    simplified = _simplify_in_tasks(
        tracks.short.selectExpr("*", "0L AS stretch"), ["id"], tolerance
    )
    if tracks.long is None:
        return simplified
    blocks = SampleBlocks.of(tracks.with_running_total(lit(1), "no").long)
    stretches = _split_long_stretches(blocks, tolerance)
    short_stretch_samples = blocks.samples_of(
        blocks.spanned(stretches.filter("is_short")), blocks.table.read()
    )
    samples = short_stretch_samples.select(*_STRETCH_KEY, "it.*")
    endpoints = stretches.selectExpr("id", "inline(array(first, last))").select(
        *simplified.columns
    )
    return simplified.union(
        _simplify_in_tasks(samples, _STRETCH_KEY, tolerance).union(endpoints).distinct()
    )


@dataclass(frozen=True)
class SampleBlocks:
    """Long tracks, stored once in blocks of consecutive samples.

    ``bounds`` has each block's first and last sample (``head``, ``tail``) and its maximum
    interpolation error between them (``radius``). A *stretch* is a row ``id, first, last``.
    """

    table: KeyedTable
    bounds: SizedFrame
    size: int

    @classmethod
    def of(cls, numbered_samples: DataFrame) -> "SampleBlocks":
        spark = numbered_samples.sparkSession
        block_size = max(2, limits.max_group_rows(spark) // _BLOCKS_PER_GROUP)
        sample = struct(
            "no", micros_between(EPOCH, "sampled_at").alias("t"), "sampled_at", *AXES
        )
        block_window = Window.partitionBy(*_BLOCK_KEY)
        blocks = (
            numbered_samples.select(
                "id", expr(f"no div {block_size} AS block"), sample.alias("it")
            )
            .withColumns(
                {
                    "first": F.min("it").over(block_window),
                    "last": F.max("it").over(block_window),
                }
            )
            .groupBy(*_BLOCK_KEY, col("first").alias("head"), col("last").alias("tail"))
            .agg(
                F.max(_interpolation_error("it")).alias("radius"),
                collect_list("it").alias("samples"),
            )
        )
        layout = TableLayout(blocks.schema.toNullable().toDDL(), tuple(_BLOCK_KEY))
        table = KeyedTable(spark, new_work_folder(spark), layout)
        table.overwrite(blocks)
        return cls(
            table, materialize_with_count(table.read().drop("samples")), block_size
        )

    def whole_tracks(self) -> DataFrame:
        endpoints = F.min("head").alias("first"), F.max("tail").alias("last")
        return self.bounds.rows.groupBy("id").agg(*endpoints)

    def spanned(self, stretches: DataFrame) -> DataFrame:
        """Explode stretches into one row per ``block``, in two stages to limit fan-out per task."""
        first_block = f"first.no div {self.size}"
        last_block = f"last.no div {self.size}"
        runs = stretches.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block}, {self.size})) AS run"
        )
        block_expr = f"explode(sequence(run, least(run + {self.size - 1}, {last_block}))) AS block"
        repartitioned = runs.repartition("id", "run")
        return repartitioned.selectExpr(
            "id", "first.no AS stretch", "first", "last", block_expr
        )

    def suspects(self, stretches: SizedFrame, tolerance: float) -> DataFrame:
        """Return the blocks that may hold their stretch's maximum error, if above ``tolerance``."""
        joined = self.spanned(stretches.rows).join(
            broadcast_if_small(self.bounds), _BLOCK_KEY
        )
        upper_bound = (
            greatest(_interpolation_error("head"), _interpolation_error("tail"))
            + col("radius")
            + _EPSILON
        )
        lower_bound = greatest(
            when(expr("head.no >= stretch"), _interpolation_error("head")),
            lit(tolerance),
        )
        error_bounds = materialize(
            joined.withColumns({"ceiling": upper_bound, "seen": lower_bound})
        )
        thresholds = error_bounds.groupBy(*_STRETCH_KEY).agg(
            F.max("seen").alias("floor")
        )
        with_thresholds = lookup_join(
            error_bounds, SizedFrame(thresholds, stretches.size), _STRETCH_KEY
        )
        return with_thresholds.filter("ceiling >= floor").select(
            *_STRETCH_KEY, "block", "first", "last"
        )

    def samples_of(
        self, stretch_blocks: DataFrame, stored_blocks: DataFrame
    ) -> DataFrame:
        """Explode the given blocks into one row per stretch and sample ``it`` in that stretch."""
        joined = stored_blocks.join(stretch_blocks.hint("shuffle_hash"), _BLOCK_KEY)
        exploded = joined.selectExpr(
            *_STRETCH_KEY, "first", "last", "explode(samples) AS it"
        )
        return exploded.filter("it.no BETWEEN first.no AND last.no")


def _split_long_stretches(blocks: SampleBlocks, tolerance: float) -> DataFrame:
    """Return the stretches of every iteration. Only ``is_short`` ones may need further splits."""
    max_rows = max(2, limits.max_group_rows(blocks.table.spark))
    stretches = blocks.whole_tracks()
    iteration_results = []
    while True:
        stretches, metrics = materialize_with_metrics(
            stretches.selectExpr("*", f"last.no - first.no < {max_rows} AS is_short"),
            n_long="count_if(NOT is_short)",
        )
        iteration_results.append(stretches)
        if not metrics["n_long"]:
            return union_levels(*iteration_results)
        long_stretches = stretches.filter("NOT is_short")
        candidate_blocks = blocks.suspects(
            SizedFrame(long_stretches, metrics["n_long"]), tolerance
        )
        max_error_sample = max_by("it", struct("error", -col("it.no"))).alias("cut")
        split_points = (
            blocks.samples_of(
                candidate_blocks, blocks.table.read_near(candidate_blocks)
            )
            .withColumn("error", _interpolation_error("it"))
            .filter(col("error") > tolerance)
            .groupBy("id", "first", "last")
            .agg(max_error_sample)
        )
        stretches = split_points.selectExpr(
            "id", "stack(2, first, cut, cut, last) AS (first, last)"
        )


def _interpolation_error(sample_col: str) -> Column:
    """Return a sample's distance from its time-interpolated position from ``first`` to ``last``."""
    time_fraction = (
        f"coalesce(try_divide({sample_col}.t - first.t, last.t - first.t), 0)"
    )
    interpolated = (
        f"(first.{{0}} + (double(last.{{0}}) - first.{{0}}) * {time_fraction})"
    )
    return distance(f"{sample_col}.{{0}}", interpolated)


def _simplify_in_tasks(
    rows: DataFrame, group_columns: list[str], tolerance: float
) -> DataFrame:
    simplify = partial(_simplify_stretches, tolerance)
    simplified = map_whole_groups(
        rows, group_columns, simplify, rows.schema, ["sampled_at"]
    )
    return simplified.select("id", "sampled_at", *AXES)


def _simplify_stretches(tolerance: float, rows: pa.Table) -> pa.Table:
    ids, stretches = (rows[name].to_numpy() for name in _STRETCH_KEY)
    is_boundary = np.r_[
        True, (ids[1:] != ids[:-1]) | (stretches[1:] != stretches[:-1]), True
    ]
    times = rows["sampled_at"].cast(pa.int64()).to_numpy()
    return rows.filter(
        select_samples(
            times, matrix(rows), is_boundary[:-1] | is_boundary[1:], tolerance
        )
    )
