"""Assemble trajectories from unordered samples and compute metrics on them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from octgrove.functions.cells import (
    cell_code,
    cell_key,
    common_ancestor_code,
    key_of_code,
)
from octgrove.functions.coordinates import AXES, in_unit_cube, per_axis
from octgrove.functions.geometry import distance
from octgrove.functions.times import MICROS_PER_SECOND, floor_to_minutes, micros_between
from octgrove.operators.counts import with_ancestors
from octgrove.operators.octree import DEFAULT_LEVELS
from octgrove.operators.regions import BoxGrid
from octgrove.plans.joins import HotKeys
from octgrove.plans.sequences import Sequences

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def is_usable_sample() -> Column:
    return expr("sampled_at IS NOT NULL") & in_unit_cube()


def kept_samples(samples: DataFrame) -> DataFrame:
    """Drop invalid samples and deduplicate by ``id, sampled_at``, keeping the minimum ``x, y, z``."""
    return (
        samples.filter(is_usable_sample())
        .groupBy("id", "sampled_at")
        .agg(expr("min(struct(x, y, z)) AS least"))
        .select("id", "sampled_at", "least.*")
    )


def assemble_tracks(samples: DataFrame) -> Sequences:
    """Return each id's valid, deduplicated samples in time order."""
    return Sequences.of(samples, HotKeys.find(samples, ["id"]), ["sampled_at"]).map(
        kept_samples
    )


def with_lagged_samples(
    tracks: Sequences, names: Sequence[str] | Mapping[str, int] = ("previous",)
) -> Sequences:
    """Add lagged samples as struct columns; see :meth:`Sequences.with_earlier`."""
    return tracks.with_earlier(struct("sampled_at", *AXES), names)


def track_segments(tracks: Sequences, depth: int = DEFAULT_LEVELS) -> DataFrame:
    """Return each pair of consecutive samples with its distance and smallest enclosing ``cell``."""
    endpoint_codes = {
        "code": cell_code(depth),
        "previous_code": cell_code(depth, "previous.{0}"),
    }
    return (
        with_lagged_samples(tracks)
        .rows()
        .filter("previous IS NOT NULL")
        .withColumns(endpoint_codes)
        .withColumn("code", common_ancestor_code(*endpoint_codes))
        .select(
            "id",
            expr("previous.sampled_at AS started_at"),
            expr("sampled_at AS ended_at"),
            key_of_code("code").alias("cell"),
            distance("{0}", "previous.{0}").alias("distance"),
        )
    )


def track_summaries(tracks: Sequences) -> DataFrame:
    """Compute each track's time range, path length, displacement and maximum speed per second."""
    seconds = micros_between("previous.sampled_at", "sampled_at") / MICROS_PER_SECOND
    return (
        with_lagged_samples(tracks)
        .rows()
        .withColumns({"length": distance("{0}", "previous.{0}"), "seconds": seconds})
        .groupBy("id")
        .agg(
            expr("count(*) AS n_samples"),
            expr("min(sampled_at) AS started_at"),
            expr("max(sampled_at) AS ended_at"),
            expr("coalesce(sum(length), 0) AS path_length"),
            distance("max_by({0}, sampled_at)", "min_by({0}, sampled_at)").alias(
                "displacement"
            ),
            expr("max(length / seconds) AS max_speed"),
        )
    )


def cell_visits(tracks: Sequences, depth: int = 4) -> DataFrame:
    """Group consecutive samples in the same cell into visits, numbered from 1 within each track."""
    new_visit_flag = expr("if(cell <=> previous_cell, 0, 1)")
    return (
        _with_cells(tracks, depth)
        .with_running_total(new_visit_flag, "visit_no")
        .rows()
        .groupBy("id", "visit_no", "cell")
        .agg(*period_and_count_aggs())
    )


def cell_crossings(tracks: Sequences, depth: int = 3) -> DataFrame:
    """Return ``id, sampled_at, from_cell, to_cell`` for each sample where a track changes cell."""
    return (
        _with_cells(tracks, depth)
        .rows()
        .filter("cell != previous_cell")
        .selectExpr("id", "sampled_at", "previous_cell AS from_cell", "cell AS to_cell")
    )


def cell_flows(tracks: Sequences, depth: int = 3) -> DataFrame:
    """Count transitions and distinct tracks per ``from_cell, to_cell``, including self-transitions.
    ``step_share`` is the pair's fraction of all transitions from ``from_cell``.
    """
    total_steps = F.sum("n_steps").over(Window.partitionBy("from_cell"))
    return (
        _with_cells(tracks, depth)
        .rows()
        .filter("previous_cell IS NOT NULL")
        .groupBy(expr("previous_cell AS from_cell"), expr("cell AS to_cell"), "id")
        .count()
        .groupBy("from_cell", "to_cell")
        .agg(expr("sum(count) AS n_steps"), expr("count(*) AS n_tracks"))
        .withColumn("step_share", col("n_steps") / total_steps)
    )


def resample_tracks(tracks: Sequences, max_gap_seconds: int = 300) -> DataFrame:
    """Resample tracks to whole minutes, linearly interpolating gaps up to ``max_gap_seconds``."""
    can_interpolate = f"gap <= {max_gap_seconds * MICROS_PER_SECOND}L"
    elapsed_minutes = "bigint(minute - previous_minute) div 60"
    interpolated = "previous.{0} + (double({0}) - previous.{0}) * (elapsed / gap)"
    return (
        with_lagged_samples(tracks)
        .rows()
        .withColumns(
            {
                "minute": floor_to_minutes("sampled_at", 1),
                "previous_minute": floor_to_minutes("previous.sampled_at", 1),
                "gap": micros_between("previous.sampled_at", "sampled_at"),
            }
        )
        .selectExpr(
            "*",
            f"if({can_interpolate}, {elapsed_minutes}, int(minute = sampled_at)) AS n",
        )
        .selectExpr("*", "posexplode(array_repeat(0, int(n))) AS (back, unused)")
        .selectExpr("*", "minute - make_dt_interval(0, 0, back) AS snapshot_at")
        .withColumn("elapsed", micros_between("previous.sampled_at", "snapshot_at"))
        .selectExpr(
            "id",
            "snapshot_at",
            "snapshot_at = sampled_at AS is_measured",
            *per_axis(f"if(snapshot_at = sampled_at, {{0}}, {interpolated}) AS {{0}}"),
        )
    )


def tracks_through_boxes(samples: DataFrame, boxes: DataFrame) -> DataFrame:
    """Aggregate, per box and track, the samples inside the box during ``[starts_at, ends_at)``.

    A null timestamp leaves that side of the interval unbounded.
    """
    return (
        BoxGrid.of(boxes)
        .points_inside(kept_samples(samples))
        .filter(
            "coalesce(starts_at <= sampled_at, true) AND coalesce(sampled_at < ends_at, true)"
        )
        .groupBy("box_id", "id")
        .agg(*period_and_count_aggs())
        .select("box_id", "id", "n_samples", "first_at", "last_at")
    )


def cell_visitors(samples: DataFrame, max_depth: int = 5) -> DataFrame:
    """Return ``cell, n_rows, n_visitors`` (approximate distinct ids) for cells at every depth.

    HyperLogLog sketches are built from rows only at ``max_depth``, then merged for the ancestors.
    """
    sketch = expr(f"hll_sketch_agg(id, {_SKETCH_BITS}) AS ids")
    leaf_stats = (
        samples.filter(in_unit_cube())
        .groupBy(cell_key(max_depth).alias("cell"))
        .agg(expr("count(*) AS n_rows"), sketch)
    )
    # Union the sketch with itself: before any union, its estimate depends on the input order.
    estimate_sql = "hll_sketch_estimate(hll_union(ids, ids)) AS n_visitors"
    return (
        with_ancestors(leaf_stats)
        .groupBy("ancestor")
        .agg(expr("sum(n_rows) AS n_rows"), expr("hll_union_agg(ids) AS ids"))
        .selectExpr("ancestor AS cell", "n_rows", estimate_sql)
    )


def period_and_count_aggs() -> list[Column]:
    """Return the ``first_at, last_at, n_samples`` aggregate expressions for a group of samples."""
    return [
        expr("min(sampled_at) AS first_at"),
        expr("max(sampled_at) AS last_at"),
        expr("count(*) AS n_samples"),
    ]


def _with_cells(tracks: Sequences, depth: int) -> Sequences:
    """Add each sample's ``cell`` and its lagged value, ``previous_cell``."""
    keyed_tracks = tracks.map(
        lambda samples: samples.withColumn("cell", cell_key(depth))
    )
    return keyed_tracks.with_earlier(col("cell"), ["previous_cell"])
