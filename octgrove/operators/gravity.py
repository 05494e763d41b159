"""Barnes-Hut approximation of gravitational potential, with a guaranteed per-row error bound.

Bodies are grouped into tiles that traverse the mass tree with one join per level, opening nodes
that are too close to approximate. Each tile is then joined to the contents of its opened nodes and
sums their contributions. With softening, a small enough node is acceptable at any distance, so a
node of coincident bodies is never opened.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hypot, lit, struct

from octgrove.functions.coordinates import AXES, coordinates_as_double
from octgrove.functions.geometry import (
    BOUND_COLUMNS,
    BOUNDS,
    POINT,
    distance,
    enclosing_bounds,
    gap,
)
from octgrove.kernels.arrays import box_gap, matrix
from octgrove.kernels.gravity import SOURCE_COLUMNS, compute_tile_potential
from octgrove.operators.multipoles import ROOT_NODE_ID, MassTree, mass_tree
from octgrove.operators.octree import Octree
from octgrove.operators.reshaping import union_levels
from octgrove.plans import limits
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from octgrove.plans.concurrency import run_concurrently
from octgrove.plans.groups import map_cogroups
from octgrove.plans.joins import lookup_join

_TILE_BODIES = 8192
# A tile next to a much denser region can open more nodes than this; they are processed in chunks.
_CHUNK_NODES = 25_000
_SOURCES_PER_TILE = 30_000


def approx_potential(
    bodies: DataFrame, softening: float = 0.001, tolerance: float = 0.01
) -> DataFrame:
    """Return ``id, potential``, the approximate gravitational potential at each body.

    The potential is the sum of ``-mass / sqrt(r^2 + softening^2)`` over all other bodies. Bodies
    must have a unique ``id``, a position in the unit cube and a positive ``mass``. The relative
    error of each row is at most ``tolerance``, and is typically a hundred times smaller.
    """
    if softening <= 0 or not 0 < tolerance <= 0.1:
        raise ValueError(
            "softening must be above 0, and tolerance above 0 and at most 0.1"
        )
    bodies, metrics = materialize_with_metrics(
        bodies.select("id", *AXES, "mass").withColumns(coordinates_as_double()),
        heaviest="max(struct(mass, id, x, y, z))",
        size="count(*)",
    )
    if metrics["size"] < 2:
        return bodies.selectExpr("id", "0D AS potential")

    # Each body's self-interaction is included in the sum and then subtracted. That would cause
    # catastrophic cancellation for a dominant mass, so the heaviest body uses direct summation.
    heaviest_mass, heaviest_id, *position = metrics["heaviest"]
    other_bodies = bodies.filter(f"id != {heaviest_id}L")
    heaviest_position = struct(
        *(lit(value).alias(axis) for axis, value in zip(AXES, position))
    )
    inverse_distance = 1 / hypot(distance("{0}", "heaviest.{0}"), lit(softening))
    other_potentials = (
        _compute_potential(
            SizedFrame(other_bodies, metrics["size"]), softening, tolerance
        )
        .withColumn("heaviest", heaviest_position)
        .select(
            "id",
            (col("potential") - heaviest_mass * inverse_distance).alias("potential"),
        )
    )
    heaviest_potential = other_bodies.withColumn("heaviest", heaviest_position).select(
        expr(f"{heaviest_id}L"), -F.sum(col("mass") * inverse_distance)
    )
    return other_potentials.union(heaviest_potential)


def _compute_potential(
    bodies: SizedFrame, softening: float, tolerance: float
) -> DataFrame:
    spark = bodies.rows.sparkSession

    def build_tiles() -> tuple[DataFrame, SizedFrame]:
        tiling = Octree.tiling(bodies.rows, _TILE_BODIES)
        tiled_bodies = materialize(tiling.locate(bodies.rows, name="tile"))
        tiles = tiled_bodies.groupBy("tile").agg(
            *enclosing_bounds(), expr(f"{ROOT_NODE_ID}L AS parent")
        )
        return tiled_bodies, materialize_with_count(tiles)

    build_tree = partial(mass_tree, bodies, softening, tolerance)
    tree, (tiled_bodies, tiles) = run_concurrently(spark, build_tree, build_tiles)
    n_partitions = limits.partitions_for(spark, _SOURCES_PER_TILE * tiles.size)
    opened = _find_opened_nodes(tiles.rows.repartition(n_partitions, "tile"), tree)
    n_chunks = expr(f"ceil(count(*) / {_CHUNK_NODES}) AS n_chunks")
    skewed_tiles = materialize_with_count(
        opened.groupBy("tile").agg(n_chunks).filter("n_chunks > 1")
    )

    def assign_chunks(df: DataFrame, chunk_expr: str) -> DataFrame:
        with_chunk_count = lookup_join(df, skewed_tiles, ["tile"], "left").fillna(
            1, "n_chunks"
        )
        return with_chunk_count.withColumn("chunk", expr(chunk_expr))

    potentials = map_cogroups(
        assign_chunks(tiled_bodies, "explode(sequence(0L, n_chunks - 1))"),
        lookup_join(
            assign_chunks(opened, "pmod(xxhash64(node), n_chunks)"),
            tree.contents,
            ["node"],
        ),
        ["tile", "chunk"],
        partial(_evaluate_tile, softening),
        "id long, x double, y double, z double, potential double",
        n_partitions,
    )
    if not skewed_tiles.size:
        return potentials
    return potentials.groupBy("id", *AXES).agg(F.sum("potential").alias("potential"))


def _find_opened_nodes(frontier: DataFrame, tree: MassTree) -> DataFrame:
    """Return ``tile, node`` for the nodes that are too close to a tile to approximate.

    The initial ``frontier`` has one row per tile, with the root node as its ``parent``.
    """
    opened = [frontier.selectExpr("tile", "parent AS node")]
    for level in tree.levels:
        near_nodes, metrics = materialize_with_metrics(
            lookup_join(frontier, level, ["parent"])
            .filter(gap(POINT, BOUNDS) <= col("opening_distance"))
            .select("tile", *BOUND_COLUMNS, "node", "is_leaf"),
            n_inner="count_if(NOT is_leaf)",
        )
        opened.append(near_nodes.select("tile", "node"))
        if not metrics["n_inner"]:
            break
        frontier = near_nodes.filter("NOT is_leaf").selectExpr(
            "tile", *BOUND_COLUMNS, "node AS parent"
        )
    return union_levels(*opened)


def _evaluate_tile(softening: float, bodies: pa.Table, opened: pa.Table) -> pa.Table:
    positions, position_index = np.unique(matrix(bodies), axis=1, return_inverse=True)
    sources = (
        pc.list_flatten(opened["contents"]).to_numpy().reshape(-1, len(SOURCE_COLUMNS))
    )
    n_sources = pc.list_value_length(opened["contents"]).to_numpy() // len(
        SOURCE_COLUMNS
    )
    parents = opened["node"].to_numpy().repeat(n_sources)
    if bodies["n_chunks"][0].as_py() > 1:
        # An opened node's contents may be in another chunk, so it cannot be treated as closed here.
        tile_bounds = positions.min(axis=1, keepdims=True), positions.max(
            axis=1, keepdims=True
        )
        is_closed = box_gap(sources[:, 3:6].T, *tile_bounds) > sources[:, 1]
        sources = sources[is_closed]
        parents = parents[is_closed]
    total_potential = compute_tile_potential(
        positions, sources.T.copy(), parents, softening
    )
    self_potential = (
        -bodies["mass"].to_numpy() / softening * (bodies["chunk"].to_numpy() == 0)
    )
    return bodies.select(["id", *AXES]).append_column(
        "potential", [total_potential[position_index] - self_potential]
    )
