"""Isosurface extraction: a closed triangle mesh around the dense leaves of an octree.

The eight leaves around each leaf corner, not necessarily distinct, form a cell of the dual grid,
with the leaves' centres as its corners. Adjacent dual cells share faces regardless of leaf depth,
so contouring them with marching tetrahedra produces a crack-free mesh.
"""

import itertools
import json
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from octgrove.functions.cells import GRID_AXES, cube_of_key, grid_key
from octgrove.functions.coordinates import AXES, per_axis
from octgrove.operators.octree import Octree
from octgrove.plans.checkpoints import SizedFrame
from octgrove.plans.joins import lookup_join

_CORNER_OFFSETS = np.array(
    [[corner >> bit & 1 for bit in range(3)] for corner in range(8)]
)


def density_isosurface(tree: Octree, overdensity: float = 8.0) -> DataFrame:
    """Return the triangles enclosing the leaves denser than ``overdensity`` times the mean.

    Each row has a dense leaf ``cell`` adjacent to the triangle and the vertices ``a_x, a_y, ... c_z``,
    counter-clockwise seen from outside. The surface is also closed at the unit cube's boundary.
    """
    isovalue = f"{overdensity * tree.n_points}D"
    dense_mask = " + ".join(
        f"if(corners[{n}].density > {isovalue}, {2**n}, 0)" for n in range(8)
    )
    case_table_json = json.dumps([list(_triangulate_cube(mask)) for mask in range(256)])
    case_table = f"from_json('{case_table_json}', 'array<array<array<array<int>>>>')"
    dense = "corners[edge[0]]"
    sparse = "corners[edge[1]]"
    # Weighting by leaf side length puts an isovalue halfway between two densities on the shared
    # face. Unweighted interpolation would bulge into the larger leaf, usually the sparse one.
    weighted_excess = f"({dense}.density - {isovalue}) * {dense}.side"
    edge_fraction = f"{weighted_excess} / ({weighted_excess} + ({isovalue} - {sparse}.density) * {sparse}.side)"
    coordinate = (
        f"{dense}.{{0}} + {edge_fraction} * ({sparse}.{{0}} - {dense}.{{0}}) AS {{0}}"
    )
    vertex = ", ".join(per_axis(coordinate))
    triangles = f"transform({case_table}[{dense_mask}], edges -> transform(edges, edge -> ({vertex})))"
    return (
        _build_dual_cells(tree)
        .selectExpr("corners", f"explode({triangles}) AS v")
        .filter("v[0] != v[1] AND v[1] != v[2] AND v[2] != v[0]")
        .selectExpr(
            "array_max(transform(corners, corner -> (corner.density, corner.cell))).cell AS cell",
            *(
                f"v[{n}].{axis} AS {name}_{axis}"
                for n, name in enumerate("abc")
                for axis in AXES
            ),
        )
    )


def _build_dual_cells(tree: Octree) -> DataFrame:
    """For each leaf corner, collect the centre and density of each octant's leaf into ``corners``.

    An octant outside the unit cube is clamped to the boundary and given density 0.
    """
    leaves = tree.leaves(with_empty=True)
    n_cells = 2**tree.deepest_leaf
    leaf_bounds = leaves.rows.withColumns(cube_of_key())
    vertex_columns = [f"v{grid_axis}" for grid_axis in GRID_AXES]
    vertex_coords = []
    octant_coords = []
    clamped_coords = []
    centre_coords = []
    for bit, (grid_axis, axis) in enumerate(zip(GRID_AXES, AXES)):
        is_upper = f"getbit(corner, {bit})"
        vertex_coords.append(
            f"bigint(if({is_upper} = 1, {axis}_high, {axis}_low) * {n_cells}) AS v{grid_axis}"
        )
        octant_coords.append(f"v{grid_axis} - 1 + {is_upper} AS {grid_axis}")
        clamped_coords.append(f"least(greatest({grid_axis}, 0), {n_cells - 1})")
        centre_coords.append(
            f"CASE {grid_axis} WHEN -1 THEN 0D WHEN {n_cells} THEN 1D "
            f"ELSE ({axis}_low + {axis}_high) / 2 END AS {axis}"
        )
    explode_corners = "explode(sequence(0, 7)) AS corner"
    octants = (
        leaf_bounds.selectExpr("*", explode_corners)
        .selectExpr(*vertex_coords)
        .distinct()
        .selectExpr("*", explode_corners)
        .selectExpr("*", *octant_coords)
    )
    octant_leaves = tree.locate(octants, grid_key(tree.deepest_leaf, clamped_coords))
    is_out_of_bounds = f"least(i, j, k) < 0 OR greatest(i, j, k) = {n_cells}"
    density = f"if({is_out_of_bounds}, 0, n_points * pow(8, length(cell))) AS density"
    corner_struct = f"struct(corner, cell, {density}, x_high - x_low AS side, {', '.join(centre_coords)})"
    return (
        lookup_join(octant_leaves, SizedFrame(leaf_bounds, leaves.size), ["cell"])
        .groupBy(*vertex_columns)
        .agg(expr(f"sort_array(collect_list({corner_struct})) AS corners"))
    )


def _triangulate_cube(dense_mask: int) -> Iterator[list[tuple[int, int]]]:
    """Yield the triangles for a cube's dense corner mask, each as three (dense, sparse) edges.

    The cube is split into the six tetrahedra around its main diagonal. This triangulates opposite
    faces identically, so neighbouring cubes are consistent.
    """
    for first, second in itertools.permutations((1, 2, 4), 2):
        tetrahedron = (0, first, first | second, 7)
        dense_corners = [corner for corner in tetrahedron if dense_mask >> corner & 1]
        crossing_edges = [
            (a, b) for a in dense_corners for b in tetrahedron if b not in dense_corners
        ]
        for start in range(len(crossing_edges) - 2):
            edges = crossing_edges[start : start + 3]
            p, q, r = (_CORNER_OFFSETS[a] + _CORNER_OFFSETS[b] for a, b in edges)
            outward = _CORNER_OFFSETS[edges[0][1]] - _CORNER_OFFSETS[edges[0][0]]
            yield edges if np.linalg.det([q - p, r - p, outward]) > 0 else edges[::-1]
