import numpy as np
import pytest

from octgrove.kernels.nearest import NearestIndex
from octgrove.operators import clumps, neighbors
from tests import brute_force
from tests.made_up import POINT_SCHEMA, numbered, generate_skewed_cloud


def make_points_df(spark, positions):
    return spark.createDataFrame(
        numbered(np.array(positions, dtype=float)), POINT_SCHEMA
    )


def expected_groups(ids, positions, linking_length):
    sites, site_indices = np.unique(positions, axis=0, return_inverse=True)
    edges = (
        (i, j)
        for i, site in enumerate(sites)
        for j in np.flatnonzero(
            brute_force.compute_distances(site, sites[:i]) <= linking_length
        )
    )
    labels = np.zeros(len(sites), dtype=int)
    for component_id, component in enumerate(
        brute_force.find_connected_components(range(len(sites)), edges)
    ):
        labels[list(component)] = component_id
    _, first_indices, group_indices, sizes = np.unique(
        labels[site_indices], return_index=True, return_inverse=True, return_counts=True
    )
    return list(zip(ids, ids[first_indices][group_indices], sizes[group_indices]))


@pytest.mark.parametrize(
    ("n_sites", "k"), [(1, 8), (7, 8), (33, 1), (1500, 8), (1500, 40)]
)
def test_nearest_index_search_matches_brute_force(n_sites, k):
    sites = generate_skewed_cloud(n_sites)
    queries = generate_skewed_cloud(2500, seed=1)
    ids = np.random.default_rng(0).permutation(n_sites)
    search_radii = np.resize([np.inf, np.inf, 0.02, 0.0], len(queries))
    expected = []
    for query_idx, query in enumerate(queries):
        distances = brute_force.compute_distances(query, sites)
        nearest = np.lexsort((ids, distances))[:k]
        expected += [
            (query_idx, i, distances[i])
            for i in nearest
            if distances[i] <= search_radii[query_idx]
        ]
    assert (
        list(zip(*NearestIndex(sites.T, ids, k).search(queries.T, search_radii)))
        == expected
    )


def test_nearest_neighbors_in_empty_regions_and_below_cell_resolution(
    spark, settings, monkeypatch
):
    settings({"spark.octgrove.groupRows": "40"})
    monkeypatch.setattr("octgrove.operators.tiled_search._FEW_TILES", 10)
    rng = np.random.default_rng(0)
    positions = np.vstack(
        [rng.random((150, 3)) * 1e-12, rng.normal(0.8, 0.01, (300, 3))]
    )
    queries = np.vstack([rng.random((60, 3)), positions[:5], np.full((100, 3), 0.4)])
    actual = neighbors.nearest_neighbors(
        make_points_df(spark, queries), make_points_df(spark, positions), 3
    )
    assert {
        row.id: [neighbor.id for neighbor in row.neighbors] for row in actual.collect()
    } == {
        query_id: list(
            np.argsort(brute_force.compute_distances(query, positions), kind="stable")[
                :3
            ]
        )
        for query_id, query in enumerate(queries)
    }


def test_fewer_points_than_neighbors(spark):
    one_point_df, two_points_df = (
        make_points_df(spark, [[0.5, 0.5, 0.25], [0.5, 0.5, 0.5]][:n]) for n in (1, 2)
    )
    assert neighbors.neighbor_outliers(one_point_df).collect() == [(0, None, False)]
    assert sorted(neighbors.neighbor_outliers(two_points_df).collect()) == [
        (0, 0.25, False),
        (1, 0.25, False),
    ]
    empty_sources_df = two_points_df.selectExpr("*", "1D AS heat").limit(0)
    assert neighbors.interpolate(one_point_df, empty_sources_df, "heat").collect() == [
        (0, None, None)
    ]


def test_fof_groups_near_percolation_threshold(spark, either_limits):
    positions = np.random.default_rng(0).random((1500, 3))
    actual = sorted(
        map(
            tuple,
            clumps.find_fof_groups(make_points_df(spark, positions), 0.075).collect(),
        )
    )
    assert actual == expected_groups(np.arange(1500), positions, 0.075)


@pytest.mark.parametrize("depth", [16, 30])
def test_dense_regions_at_large_depths(spark, depth):
    positions = [(0.5 + offset / 2**depth, 0.25, 0.75) for offset in (-1, 0, 2)]
    first, second, isolated = (
        brute_force.key(position, depth) for position in positions
    )
    actual = clumps.find_dense_regions(
        make_points_df(spark, positions * 4), depth=depth
    )
    assert sorted(actual.collect()) == [
        (first, 4, first, 2, 8),
        (second, 4, first, 2, 8),
        (isolated, 4, isolated, 1, 4),
    ]
