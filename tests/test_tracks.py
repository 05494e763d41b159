import itertools
import random
from datetime import timedelta

import numpy as np
import pytest

from octgrove.operators.routes import cluster_routes
from octgrove.operators.simplify import SampleBlocks, simplify_tracks
from octgrove.operators.track_pairs import similar_tracks
from octgrove.operators.tracks import assemble_tracks, cell_visitors
from octgrove.plans.checkpoints import materialize_with_count
from octgrove.queries import sql, trajectories
from tests import brute_force
from tests.comparing import get_executed_plan, run_sql
from tests.made_up import START_TIME


def make_samples_df(spark, paths):
    rows = [
        (id_, START_TIME + timedelta(seconds=step), *map(float, position))
        for id_, path in enumerate(paths)
        for step, position in enumerate(path)
    ]
    return spark.createDataFrame(
        rows, "id long, sampled_at timestamp_ntz, x float, y float, z float"
    )


def douglas_peucker(times, positions, first, last):
    if last - first < 2:
        return {first, last}
    fraction = (times[first:last] - times[first]) / (times[last] - times[first])
    interpolated = (
        positions[first] + (positions[last] - positions[first]) * fraction[:, None]
    )
    errors = brute_force.compute_distances(interpolated, positions[first:last])
    if errors.max() <= 0.005:
        return {first, last}
    split_idx = first + errors.argmax()
    return douglas_peucker(times, positions, first, split_idx) | douglas_peucker(
        times, positions, split_idx, last
    )


def test_cell_visits_shuffle_once_without_long_tracks(spark, data_dir):
    assert (
        get_executed_plan(trajectories.track_cell_visits(spark, data_dir)).count(
            "+- Exchange"
        )
        == 1
    )


def test_simplification_matches_recursive_douglas_peucker(spark, tables):
    samples_pdf = run_sql(
        f"SELECT * FROM {sql.tracks()} ORDER BY id, sampled_at", tables
    ).to_pandas()
    times = samples_pdf["sampled_at"].to_numpy().astype(np.int64)
    positions = samples_pdf[["x", "y", "z"]].to_numpy(dtype=float)
    retained_indices = set()
    for track_indices in samples_pdf.groupby("id").indices.values():
        retained_indices |= douglas_peucker(
            times, positions, track_indices[0], track_indices[-1]
        )
    actual = trajectories.simplify_tracks(spark, tables).toArrow().to_pandas()
    assert (
        sorted(actual.values.tolist())
        == samples_pdf.iloc[sorted(retained_indices)].values.tolist()
    )


def test_simplification_keeps_segment_endpoints_and_breaks_ties_by_earliest(
    spark, either_limits
):
    straight = [(step / 1024, 0.5, 0.5) for step in range(513)]
    stepped = [(0.5, 0.5 + 0.006 * (100 <= step <= 412), 0.5) for step in range(513)]
    actual = simplify_tracks(
        assemble_tracks(make_samples_df(spark, [straight, stepped]))
    ).collect()
    expected = douglas_peucker(
        np.arange(513), np.float32(stepped).astype(float), 0, 512
    )
    assert sorted(
        (row.id, (row.sampled_at - START_TIME).seconds) for row in actual
    ) == [
        (0, 0),
        (0, 512),
        *((1, step) for step in sorted(expected)),
    ]


def test_only_blocks_near_max_error_are_scanned(spark, tight_limits):
    bent_path = [
        (step / 5000, 0.1 + abs(step - 1234) / 10_000, 0.5) for step in range(4000)
    ]
    blocks = SampleBlocks.of(
        make_samples_df(spark, [bent_path]).selectExpr("*", "bigint(x * 5000 + 0.5) no")
    )
    candidates = blocks.suspects(
        materialize_with_count(blocks.whole_tracks()), 0.005
    ).collect()
    assert blocks.bounds.size == 1000 and len(candidates) <= 3
    assert 1234 // blocks.size in {row.block for row in candidates}


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_similar_tracks_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    cells = [f"{i:02o}" for i in range(64)]
    cell_sets = [
        set(rng.sample(cells[:pool_size], rng.randint(pool_size // 3, pool_size)))
        for pool_size in (3, 9, 24, 64) * 25
    ]
    samples_df = make_samples_df(
        spark, [map(brute_force.centre, cell_set) for cell_set in cell_sets]
    )
    expected = [
        (
            id_a,
            id_b,
            len(cells_a & cells_b),
            len(cells_a & cells_b) / len(cells_a | cells_b),
        )
        for (id_a, cells_a), (id_b, cells_b) in itertools.combinations(
            enumerate(cell_sets), 2
        )
    ]
    actual = sorted(
        map(tuple, similar_tracks(samples_df, threshold, depth=2).collect())
    )
    assert actual == [pair for pair in expected if pair[3] >= threshold]


def test_approx_visitor_counts_are_within_tolerance(spark, tables):
    exact = run_sql(
        f"""SELECT left({sql.key(5)}, d) AS cell, count(*) AS n_rows, count(DISTINCT id) AS n_ids
            FROM track_samples, range(6) AS depths(d) WHERE {sql.IN_UNIT_CUBE} GROUP BY cell""",
        tables,
    ).sort_by("cell")
    actual = trajectories.approx_cell_visitors(spark, tables).toArrow().sort_by("cell")
    assert (
        actual.select(["cell", "n_rows"]).to_pylist()
        == exact.select([0, 1]).to_pylist()
    )
    np.testing.assert_allclose(actual["n_visitors"], exact["n_ids"], rtol=0.05)


def test_high_cardinality_visitor_estimates_ignore_duplicates_and_order(spark):
    samples_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id", "id % 3 / 3 AS x", "0D AS y", "0D AS z"
    )
    baseline, with_duplicates = (
        {row.cell: row.n_visitors for row in cell_visitors(df, 2).collect()}
        for df in (
            samples_df,
            samples_df.union(samples_df.where("id % 2 = 0")).repartition(5),
        )
    )
    assert baseline == with_duplicates
    assert (baseline[""], baseline["00"]) == pytest.approx((60_000, 20_000), rel=0.03)


def generate_random_walks(rng, n_walks, step=0.03):
    walks = rng.uniform(0.2, 0.8, (n_walks, 1, 3)) + rng.normal(
        0, step, (n_walks, 50, 3)
    ).cumsum(1)
    return list(walks)


@pytest.mark.parametrize("step", [0.02, 0.06])
def test_random_walks_produce_no_routes(spark, step):
    samples_df = make_samples_df(
        spark, generate_random_walks(np.random.default_rng(0), 1000, step)
    )
    assert cluster_routes(assemble_tracks(samples_df)).paths.isEmpty()


def test_cluster_routes_recovers_noisy_routes_among_random_walks(spark, either_limits):
    rng = np.random.default_rng(0)
    t = np.linspace(0.1, 0.9, 60)
    line = np.column_stack([t, np.full(60, 0.25), np.full(60, 0.5)])
    arc = 0.47 + 0.3 * np.column_stack([np.cos(5 * t), np.sin(5 * t), np.ones(60)])
    true_paths = [line, line[::-1], line[:, ::-1], arc]
    half_cell_width = 1 / 32
    noisy_tracks = [
        path + rng.uniform(-1, 1, path.shape) * half_cell_width
        for path in true_paths * 20
    ]
    routes = cluster_routes(
        assemble_tracks(
            make_samples_df(spark, noisy_tracks + generate_random_walks(rng, 200))
        )
    )

    segments_pdf = routes.stretches.toPandas()
    track_ids_by_route = (
        segments_pdf[segments_pdf["id"] < 80].groupby("route_id")["id"].apply(sorted)
    )
    assert sorted(track_ids_by_route) == [
        list(range(first_id, 80, 4)) for first_id in range(4)
    ]
    assert len(segments_pdf) < 90
    for route_id, path in (
        routes.paths.toPandas().sort_values("waypoint_no").groupby("route_id")
    ):
        true_path, waypoints = (
            true_paths[track_ids_by_route[route_id][0]],
            path[["x", "y", "z"]].to_numpy(),
        )
        assert list(path["waypoint_no"]) == list(range(1, len(path) + 1))
        assert all(
            brute_force.compute_distances(waypoint, true_path).min() < half_cell_width
            for waypoint in waypoints
        )
        assert (
            brute_force.compute_distances(waypoints[[0, -1]], true_path[[0, -1]]).max()
            < 0.1
        )


@pytest.mark.parametrize(
    "query", [trajectories.route_clusters, trajectories.carrier_routes]
)
def test_route_queries_return_segments_with_paths_on_sample_data(
    spark, data_dir, query
):
    segments = query(spark, data_dir).collect()
    assert len({row.route_id for row in segments}) > 1
    for row in segments:
        assert (
            row.n_tracks
            == len({other.id for other in segments if other.route_id == row.route_id})
            >= 3
        )
        assert row.started_at < row.ended_at
        assert 1 <= min(row.first_waypoint, row.last_waypoint) <= len(row.path) >= 8
