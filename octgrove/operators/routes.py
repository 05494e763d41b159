"""Trajectory clustering: find routes followed by far more tracks than expected by chance.

Spark converts the tracks into *moves*, each with a position and a heading, and aggregates them by
cell and direction. The grid bounds the size of this flow field regardless of the number of tracks,
and routes are traced through it as streamlines. Spark then matches each move to the nearest route
with a similar heading, and groups runs of matched moves into *stretches*.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    lit,
    struct,
    when,
)

from octgrove.functions.cells import GRID_AXES, validate_depth, grid_position
from octgrove.functions.coordinates import AXES, per_axis
from octgrove.functions.geometry import distance
from octgrove.kernels.arrays import matrix
from octgrove.kernels.streamlines import FlowField
from octgrove.operators.tracks import with_lagged_samples
from octgrove.plans.checkpoints import SizedFrame, materialize
from octgrove.plans.joins import lookup_join
from octgrove.plans.sequences import Sequences

# At this depth the flow field has at most 26 x 32,768 rows.
_MAX_DEPTH = 5
# A move uses the smallest lag, in samples, that spans at least _MIN_MOVE_CELLS cell widths.
_LAG_OFFSETS = (1, 2, 4, 8, 16, 32, 64)
_MIN_MOVE_CELLS = 2.5
# To match a route, a move must be within this radius and exceed this heading cosine similarity.
_ROUTE_RADIUS_CELLS = 1.25
_MIN_HEADING_SIMILARITY = 0.5
# A stretch tolerates gaps of up to this many consecutive off-route moves.
_MAX_OFF_ROUTE_MOVES = 3
_HEADING_COLUMNS = per_axis("{0}_heading")


class Routes(NamedTuple):
    """The result of route clustering.

    ``stretches`` has ``route_id, id, started_at, ended_at, first_waypoint, last_waypoint``.
    ``paths`` has ``route_id, waypoint_no, x, y, z`` and the route's ``n_stretches, n_tracks``.
    """

    stretches: DataFrame
    paths: DataFrame

    def together(self) -> DataFrame:
        """Join each stretch to its route's ``n_tracks`` and ``path``."""
        path_expr = "sort_array(collect_list(struct(waypoint_no, struct(x, y, z) AS at))).at AS path"
        paths = self.paths.groupBy("route_id", "n_tracks").agg(expr(path_expr))
        return lookup_join(self.stretches, paths, ["route_id"])


def cluster_routes(
    tracks: Sequences, depth: int = 4, min_tracks: int = 3, min_length: float = 0.25
) -> Routes:
    """Cluster stretches of tracks into directed routes about two cells wide at the given depth.

    A stretch follows its route for at least ``min_length``, and a route has stretches from at least
    ``min_tracks`` tracks. Where a route forks, the weaker branch becomes a separate route.
    """
    validate_depth(depth, _MAX_DEPTH)
    moves = _compute_moves(tracks, depth).map(materialize)
    waypoints = _trace_streamlines(
        _aggregate_flows(moves.rows()), depth, min_tracks, min_length
    )
    stretches = materialize(_match_stretches(moves, waypoints, depth, min_length))
    route_counts = stretches.groupBy("route_id").agg(
        expr("count(*) AS n_stretches"), expr("count(DISTINCT id) AS n_tracks")
    )
    frequent_routes = SizedFrame(
        route_counts.filter(f"n_tracks >= {min_tracks}"), waypoints.size
    )
    paths = lookup_join(
        waypoints.rows.select("route_id", "waypoint_no", *AXES),
        frequent_routes,
        ["route_id"],
    )
    return Routes(
        lookup_join(stretches, frequent_routes, ["route_id"], "left_semi"), paths
    )


def _compute_moves(tracks: Sequences, depth: int) -> Sequences:
    """Compute the midpoint and heading of a chord to each sample, long enough to suppress noise."""
    lag_columns = {f"back{n}": n for n in _LAG_OFFSETS}
    origin_candidates = (
        when(distance("{0}", f"{name}.{{0}}") >= _MIN_MOVE_CELLS / 2**depth, col(name))
        for name in lag_columns
    )
    origin = coalesce(*origin_candidates).alias("origin")

    def compute_chords(samples: DataFrame) -> DataFrame:
        return (
            samples.select("id", "sampled_at", *AXES, origin)
            .filter("origin IS NOT NULL")
            .withColumn("length", distance("{0}", "origin.{0}"))
            .selectExpr(
                "id",
                "sampled_at",
                "origin.sampled_at AS started_at",
                *per_axis("(double({0}) + origin.{0}) / 2 AS {0}"),
                *per_axis("(double({0}) - origin.{0}) / length AS {0}_heading"),
            )
            .withColumns(grid_position(depth))
        )

    return with_lagged_samples(tracks, lag_columns).map(compute_chords)


def _aggregate_flows(moves: DataFrame) -> DataFrame:
    """Compute the mean move and the number of ``tracks`` per cell and direction.

    Each track has a total weight of one per cell, split across its directions in that cell.
    """
    mean_columns = [*AXES, *_HEADING_COLUMNS]
    direction = struct(
        *map(expr, per_axis("int(sign(int({0}_heading / 0.4D))) AS {0}"))
    )
    weight = col("n") / F.sum("n").over(Window.partitionBy("id", *GRID_AXES))
    return (
        moves.groupBy("id", *GRID_AXES, direction.alias("direction"))
        .agg(expr("count(*) AS n"), *(avg(name).alias(name) for name in mean_columns))
        .withColumn("share", weight)
        .groupBy(*GRID_AXES, "direction")
        .agg(
            expr("round(sum(share), 9) AS tracks"),
            *(
                expr(f"round(sum(share * {name}) / sum(share), 9) AS {name}")
                for name in mean_columns
            ),
        )
        .select("tracks", *mean_columns)
    )


def _trace_streamlines(
    flows: DataFrame, depth: int, min_tracks: int, min_length: float
) -> SizedFrame:
    """Trace streamlines into ``route_id, waypoint_no``, position, heading and distance ``along``."""
    table = flows.toArrow().sort_by([(name, "ascending") for name in flows.columns])
    positions = matrix(table).T * 2**depth
    headings = matrix(table, _HEADING_COLUMNS).T
    field = FlowField(positions, headings, table["tracks"].to_numpy(), min_tracks)
    columns = ["route_id", "waypoint_no", "along", *AXES, *_HEADING_COLUMNS]
    route_arrays = [np.empty((0, len(columns)))]
    for route_id, line in enumerate(field.lines(min_length * 2**depth), 1):
        line, tangents = line / 2**depth, np.gradient(line, axis=0)
        arc_length = np.cumsum(
            np.linalg.norm(np.diff(line, axis=0, prepend=line[:1]), axis=1)
        )
        key_arrays = [np.full(len(line), route_id), np.arange(1, len(line) + 1)]
        headings = tangents / np.linalg.norm(tangents, axis=1, keepdims=True)
        route_arrays.append(np.column_stack([*key_arrays, arc_length, line, headings]))
    waypoints = flows.sparkSession.createDataFrame(
        pa.table(list(np.vstack(route_arrays).T), columns)
    )
    key_casts = {name: col(name).cast("long") for name in columns[:2]}
    return SizedFrame(waypoints.withColumns(key_casts), sum(map(len, route_arrays)))


def _match_stretches(
    moves: Sequences, waypoints: SizedFrame, depth: int, min_length: float
) -> DataFrame:
    waypoints_by_cell = _index_waypoints_by_cell(waypoints, depth)
    squared_distance = " + ".join(per_axis("pow(it.{0} - {0}, 2)"))
    is_aligned = f"{' + '.join(per_axis('it.{0}_heading * {0}_heading'))} > {_MIN_HEADING_SIMILARITY}"
    candidates = f"filter(around, it -> {is_aligned} AND {squared_distance} <= {(_ROUTE_RADIUS_CELLS / 2**depth) ** 2})"
    nearest = expr(
        f"array_min(transform({candidates}, it -> struct({squared_distance}, it))).it"
    )

    def match_nearest_waypoint(df: DataFrame) -> DataFrame:
        matched = lookup_join(df, waypoints_by_cell, GRID_AXES, "left").withColumn(
            "it", nearest
        )
        move_columns = ["id", "sampled_at", "started_at"]
        return matched.select(
            *move_columns, "it.route_id", "it.waypoint_no", "it.along"
        )

    # Sessionize: a matched move starts a new stretch unless a recent move was on the same route.
    lag_columns = [f"route{n}" for n in range(_MAX_OFF_ROUTE_MOVES + 1)]
    is_stretch_start = expr(
        f"int(NOT coalesce(route_id IN ({', '.join(lag_columns)}), route_id IS NULL))"
    )
    lagged_moves = moves.map(match_nearest_waypoint).with_earlier(
        col("route_id"), lag_columns
    )
    return (
        lagged_moves.with_running_total(is_stretch_start, "stretch")
        .rows()
        .filter("route_id IS NOT NULL")
        .groupBy("route_id", "id", "stretch")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(sampled_at) AS ended_at"),
            expr("min_by(waypoint_no, sampled_at) AS first_waypoint"),
            expr("max_by(waypoint_no, sampled_at) AS last_waypoint"),
            expr("max(along) - min(along) AS length"),
        )
        .filter(f"length >= {min_length}D")
        .drop("stretch", "length")
    )


def _index_waypoints_by_cell(waypoints: SizedFrame, depth: int) -> SizedFrame:
    """Collect the waypoints in each cell's 3x3x3 neighbourhood into the ``around`` array."""
    offsets = [list(offset) for offset in itertools.product((-1, 0, 1), repeat=3)]
    exploded = waypoints.rows.select(
        struct("*").alias("it"),
        *AXES,
        explode(from_json(lit(str(offsets)), "array<array<int>>")).alias("step"),
    )
    grid_coords = grid_position(depth).items()
    neighbour_cell = (
        (coord + col("step")[n]).alias(name)
        for n, (name, coord) in enumerate(grid_coords)
    )
    waypoints_by_cell = exploded.groupBy(*neighbour_cell).agg(
        collect_list("it").alias("around")
    )
    return SizedFrame(waypoints_by_cell, len(offsets) * waypoints.size)
