"""The multipole tree for Barnes-Hut traversal, and the opening distance of each node.

A node approximates its bodies by their total mass, centre of mass and second moments. Let ``s`` be
the softened distance from the centre, ``radius`` an upper bound on a body's distance from it, and
``v`` the bodies' mean squared offset. The truncation error is then at most

    mass * v * radius / (s^3 * (s - radius))

while the magnitude of the node's true potential is at least ``mass / sqrt(s^2 + v)``.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, length

from octgrove.functions.cells import validate_depth
from octgrove.functions.coordinates import AXES, per_axis
from octgrove.functions.geometry import BOUNDS, POINT, enclosing_bounds, span
from octgrove.kernels.gravity import MOMENTS, SOURCE_COLUMNS
from octgrove.operators.counts import with_ancestors
from octgrove.operators.octree import Octree
from octgrove.plans.checkpoints import SizedFrame, materialize, new_work_folder

# A node id is a 1 followed by the cell key, parsed as octal. It is exact as a double to _MAX_DEPTH.
ROOT_NODE_ID = 1
_MAX_DEPTH = 17
_LEAF_CAPACITY = 16


class MassTree(NamedTuple):
    """The nodes of each level below the root, and the ``contents`` of those that can be opened.

    A node's contents are its children or, for a leaf, its bodies. Their ``SOURCE_COLUMNS`` are packed
    into one flat array, since a few wide rows are much cheaper to transfer than many narrow ones.
    """

    levels: list[SizedFrame]
    contents: SizedFrame


def mass_tree(bodies: SizedFrame, softening: float, tolerance: float) -> MassTree:
    """Build the multipole tree from bodies with a position and a ``mass``."""
    # A cell with this diagonal never has to be opened, regardless of how many bodies it contains.
    diagonal = softening * (tolerance / 4) ** (1 / 3)
    max_depth = max(1, math.ceil(math.log2(math.sqrt(3) / diagonal)))
    validate_depth(max_depth, _MAX_DEPTH, "the depth that this softening needs")
    indexed_bodies = materialize(
        Octree.grow(bodies.rows, _LEAF_CAPACITY, max_depth).locate(bodies.rows)
    )
    nodes = _partition_by_depth(
        _with_opening_distance(
            _aggregate_nodes(indexed_bodies), f"{softening}D", f"{tolerance}D"
        )
    )
    level_sizes = sorted(nodes.groupBy("depth").count().collect())
    levels = [
        SizedFrame(nodes.filter(f"depth = {depth}").drop("mass", *MOMENTS), size)
        for depth, size in level_sizes
    ]
    point_sources = indexed_bodies.filter(f"length(cell) < {max_depth}").selectExpr(
        "*",
        f"{_node_id_sql('cell')} AS parent",
        "0L AS node",
        "-1D AS opening_distance",
        *(f"0D AS {name}" for name in MOMENTS),
    )
    values = array(*SOURCE_COLUMNS).alias("values")
    contents = (
        nodes.select("parent", values)
        .union(point_sources.select("parent", values))
        .groupBy(col("parent").alias("node"))
        .agg(expr("flatten(collect_list(values)) AS contents"))
    )
    # Size the contents by source count rather than row count, as that determines the broadcast size.
    return MassTree(
        levels, SizedFrame(contents, bodies.size + sum(level.size for level in levels))
    )


def _aggregate_nodes(indexed_bodies: DataFrame) -> DataFrame:
    weighted_terms = {axis: f"mass * {axis}" for axis in AXES}
    weighted_terms |= {a + b: f"mass * {a} * {b}" for a, b in MOMENTS}
    leaves = indexed_bodies.groupBy("cell").agg(
        expr("sum(mass) AS mass"),
        *(expr(f"sum({term}) AS {name}") for name, term in weighted_terms.items()),
        *enclosing_bounds(),
    )
    central_moments = [
        f"sum({a}{b}) - sum({a}) / sum(mass) * sum({b}) AS {a}{b}" for a, b in MOMENTS
    ]
    return (
        with_ancestors(leaves)
        .groupBy("ancestor")
        .agg(
            expr("any(cell = ancestor) AS is_leaf"),
            expr("sum(mass) AS mass"),
            *map(expr, per_axis("sum({0}) / sum(mass) AS {0}") + central_moments),
            *enclosing_bounds(BOUNDS),
        )
        .select(
            expr(f"{_node_id_sql('ancestor')} AS node"),
            length("ancestor").alias("depth"),
            span(POINT, BOUNDS).alias("radius"),
            expr("abs(xx + yy + zz) / mass AS v"),
            "is_leaf",
            "mass",
            *AXES,
            *MOMENTS,
        )
    )


def _with_opening_distance(
    nodes: DataFrame, softening: str, tolerance: str
) -> DataFrame:
    """Add the distance from a node's centre beyond which its approximation meets the tolerance.

    The tolerance is met once ``s^2 * (s - radius)`` reaches the threshold ``need``, and one Newton
    step from above gives such an ``s``. Within its radius, a node may contain the target body
    itself. The bound must then hold for the other bodies alone, which it does with
    ``2 * radius^2`` in place of ``v``.
    """

    def threshold_sql(v: str) -> str:
        min_s = f"greatest(cbrt({v} * radius / {tolerance}), radius, {softening})"
        return f"{v} * radius / {tolerance} * sqrt(1 + {v} / pow({min_s}, 2))"

    newton_step = "try_divide(s * s * (s - radius) - need, s * (3 * s - 2 * radius))"
    never_opened = f"pow({softening}, 2) * ({softening} - radius) >= {threshold_sql('2 * radius * radius')}"
    opening_distance = f"sqrt(greatest(s * s - pow({softening}, 2), radius * radius))"
    return (
        nodes.selectExpr("*", f"{threshold_sql('v')} AS need")
        .selectExpr("*", "cbrt(need) + radius AS s")
        .withColumn("s", expr(f"s - {newton_step}"))
        .selectExpr(
            "*", f"if({never_opened}, -1, {opening_distance}) AS opening_distance"
        )
        .selectExpr("node div 8 AS parent", "depth", "is_leaf", *SOURCE_COLUMNS)
    )


def _partition_by_depth(nodes: DataFrame) -> DataFrame:
    """Write the non-root nodes to Parquet and read them back, for partition pruning on ``depth``."""
    spark = nodes.sparkSession
    path = new_work_folder(spark)
    nodes.filter("depth > 0").write.partitionBy("depth").parquet(path)
    return spark.read.schema(nodes.schema).parquet(path)


def _node_id_sql(key: str) -> str:
    return f"bigint(conv('{ROOT_NODE_ID}' || {key}, 8, 10))"
