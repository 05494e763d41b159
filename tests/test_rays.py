from collections import Counter

import numpy as np

from octgrove.operators.octree import Octree
from octgrove.operators.rays import cast_rays
from octgrove.queries import fields, sql
from tests import brute_force
from tests.made_up import POINT_SCHEMA


def trace_ray_brute_force(leaves, viewpoint, target):
    """Trace a ray by clipping it against every leaf's bounding box.

    Return the total optical depth and the distance at which it reaches 1 (None if it never does).
    """
    centres, sides, densities = leaves
    direction = target - viewpoint
    with np.errstate(divide="ignore"):
        t_faces = [
            (centres + sign * sides[:, None] / 2 - viewpoint) / direction
            for sign in (-1, 1)
        ]
    t_enter = np.minimum(*t_faces).max(axis=1)
    t_exit = np.maximum(*t_faces).min(axis=1).clip(max=1)
    order = np.argsort(t_enter)
    length = np.linalg.norm(direction)
    optical_depth = np.cumsum((densities * length * (t_exit - t_enter).clip(0))[order])
    if optical_depth[-1] < 1:
        return optical_depth[-1], None
    hit_idx = np.argmax(optical_depth >= 1)
    return (
        optical_depth[-1],
        t_exit[order[hit_idx]] * length
        - (optical_depth[hit_idx] - 1) / densities[order[hit_idx]],
    )


def test_cast_rays_matches_brute_force(spark, tables):
    positions = brute_force.load_point_cloud(tables)[1]
    counts = Counter(brute_force.assign_cells_top_down(positions, 1000, 10))
    sides = 0.5 ** np.array([len(cell) for cell in counts])
    densities = np.array([*counts.values()]) / len(positions) / sides**3
    leaves = np.array([*map(brute_force.centre, counts)]), sides, densities
    probes_sql = (
        f"(SELECT probe_id AS id, x, y, z FROM probes WHERE {sql.IN_UNIT_CUBE})"
    )
    actual = sorted(fields.cast_rays(spark, tables).collect())
    for row, id_, target in zip(
        actual, *brute_force.load_point_cloud(tables, probes_sql), strict=True
    ):
        expected = trace_ray_brute_force(leaves, np.array([1.3, 0.7, 0.9]), target)
        assert row.probe_id == id_
        np.testing.assert_allclose(
            np.float64(row[1:]), np.float64(expected), 1e-9, 1e-9
        )


def test_axis_aligned_rays_match_hand_computed_values(spark):
    # One point in each of two octants gives them a density of 0.5 / (1 / 8) = 4.
    points_df = spark.createDataFrame(
        [(1, 0.1, 0.1, 0.1), (2, 0.9, 0.9, 0.9)], POINT_SCHEMA
    )
    targets = [(1, 0.0, 0.25, 0.25), (2, 0.375, 0.25, 0.25), (3, 0.75, 0.25, 0.25)]
    tree = Octree.grow(points_df, capacity=1)
    actual = cast_rays(
        tree, (2, 0.25, 0.25), spark.createDataFrame(targets, POINT_SCHEMA)
    )
    expected = [(1, 2.0, 1.75), (2, 0.5, None), (3, 0.0, None)]
    np.testing.assert_allclose(
        np.float64(sorted(actual.collect())), np.float64(expected), 1e-12
    )
