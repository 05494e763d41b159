from collections import Counter

import numpy as np
import pytest

from octgrove.operators.octree import Octree
from octgrove.operators.surface import density_isosurface
from octgrove.queries import structure
from tests import brute_force
from tests.made_up import POINT_SCHEMA, numbered


def collect_triangles(surface_df):
    return surface_df.drop("cell").toPandas().to_numpy().reshape(-1, 3, 3)


def enclosed_volume(triangles):
    """Return the mesh's signed volume, asserting that every directed edge has a matching reverse."""
    edge_counts = Counter(
        (tuple(t[i - 1]), tuple(t[i])) for t in triangles for i in range(3)
    )
    assert edge_counts and all(
        edge_counts[end, start] == n for (start, end), n in edge_counts.items()
    )
    return np.linalg.det(triangles).sum() / 6


def test_balance_tree_matches_iterative_refinement(spark, tables):
    cell_counts = brute_force.count_points_per_cell(
        brute_force.key(p, 10) for p in brute_force.load_point_cloud(tables)[1]
    )
    over_capacity = {
        cell for cell, n in cell_counts.items() if n > 1000 and len(cell) < 10
    }
    split_cells = set(over_capacity)
    while True:
        leaves = {
            cell + digit for cell in split_cells for digit in "01234567"
        } - split_cells
        unbalanced_leaves = leaves & {
            neighbor[:depth]
            for leaf in leaves
            for neighbor in brute_force.face_neighbors(leaf)
            for depth in range(len(leaf) - 1)
        }
        if not unbalanced_leaves:
            break
        split_cells |= unbalanced_leaves
    expected = sorted(
        (leaf, cell_counts[leaf], leaf[:-1] not in over_capacity) for leaf in leaves
    )
    assert (
        sorted(map(tuple, structure.balance_tree(spark, tables).collect())) == expected
    )


def test_isosurface_is_closed_with_outward_normals(spark, tables):
    assert (
        0
        < enclosed_volume(
            collect_triangles(structure.density_isosurface(spark, tables))
        )
        < 1 / 8
    )


def test_isosurface_of_uniform_ball_approximates_sphere(spark):
    rng = np.random.default_rng(0)
    positions = rng.uniform(0.25, 0.65, (60_000, 3))
    ball_points = positions[brute_force.compute_distances(0.45, positions) < 0.2]
    tree = Octree.grow(spark.createDataFrame(numbered(ball_points), POINT_SCHEMA), 60)
    volume = 4 / 3 * np.pi * 0.2**3
    triangles = collect_triangles(density_isosurface(tree, overdensity=0.4 / volume))
    assert enclosed_volume(triangles) == pytest.approx(volume, rel=0.15)
    radii = brute_force.compute_distances(0.45, triangles.reshape(-1, 3))
    assert np.quantile(abs(radii - 0.2), 0.99) < 0.03


def test_isosurface_is_closed_at_domain_boundary(spark):
    corner_points = np.random.default_rng(0).random((2000, 3)) / 4 + [0, 0, 0.75]
    tree = Octree.grow(spark.createDataFrame(numbered(corner_points), POINT_SCHEMA), 40)
    triangles = collect_triangles(density_isosurface(tree))
    assert enclosed_volume(triangles) > 0
    assert 0 <= triangles.min() and triangles.max() <= 1
