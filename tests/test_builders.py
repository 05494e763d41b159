from collections import Counter
from functools import partial
from math import inf, nan

import pytest
from pyspark.errors import PySparkException

from octgrove.jobs.indexing import index_with_quarantine
from octgrove.operators import builders, statistics
from octgrove.queries import building
from octgrove.sources.datasets import read_dataset
from tests import brute_force
from tests.comparing import get_executed_plan, largest_generated_method
from tests.made_up import POINT_SCHEMA, numbered, generate_skewed_cloud

SEVEN_POINTS = [
    (1, 0.0625, 0.0625, 0.0625),
    (2, 0.1875, 0.0625, 0.0625),
    (3, 0.0625, 0.1875, 0.0625),
    (4, 0.3125, 0.0625, 0.0625),
    (5, 0.5625, 0.0625, 0.0625),
    (6, 0.0625, 0.5625, 0.0625),
    (7, 0.9375, 0.9375, 0.9375),
]


def collect_cells_by_id(index):
    return [row.cell for row in sorted(index.collect(), key=lambda row: row.id)]


@pytest.mark.parametrize(
    ("builder", "arguments", "expected"),
    [
        (builders.index_adaptive, (2,), ["000", "001", "002", "01", "1", "2", "7"]),
        (builders.index_adaptive, (6,), ["0", "0", "0", "0", "1", "2", "7"]),
        (builders.index_adaptive, (7,), [""] * 7),
        (builders.index_bounded, (2, 0), [""] * 7),
        (builders.index_bounded, (2, 1), ["0", "0", "0", "0", "1", "2", "7"]),
        (builders.index_bounded, (2, 2), ["00", "00", "00", "01", "1", "2", "7"]),
        (builders.index_bottom_up, (2, 0), [""] * 7),
        (builders.index_bottom_up, (2, 1), ["00", "00", "00", "01", "", "", ""]),
        (builders.index_bottom_up, (2, 2), ["000", "001", "002", "01", "", "", ""]),
        (builders.index_bottom_up, (6, 2), [""] * 7),
    ],
)
def test_builders_match_hand_computed_cells(spark, builder, arguments, expected):
    points = spark.createDataFrame(SEVEN_POINTS, POINT_SCHEMA)
    assert collect_cells_by_id(builder(points, *arguments)) == expected


def test_summary_stats_match_hand_computed_values(spark):
    index = builders.index_bottom_up(
        spark.createDataFrame(SEVEN_POINTS, POINT_SCHEMA), 2, 2
    )
    expected_depth = (7, 11, 1.571429, 0, 3, 1.959184, 1.399708, 2.285714, 1.511858)
    expected_occupancy = (5, 7, 1.4, 1, 3, 0.64, 0.8, 0.8, 0.894427)
    assert tuple(statistics.depth_stats(index).first()) == pytest.approx(expected_depth)
    assert tuple(statistics.occupancy_stats(index).first()) == pytest.approx(
        expected_occupancy
    )


@pytest.mark.parametrize("capacity", [1, 25])
def test_builders_match_brute_force_on_skewed_cloud(spark, either_limits, capacity):
    rows = [
        *numbered(generate_skewed_cloud(900)),
        (900, 1.0, -0.3, 1e300),
        (901, -0.0, 2.0, 0.5),
    ]
    points = spark.createDataFrame(rows, POINT_SCHEMA)
    positions = [row[1:] for row in rows]
    adaptive = builders.index_adaptive(points, capacity)
    assert collect_cells_by_id(adaptive) == brute_force.assign_cells_top_down(
        positions, capacity, 30
    )
    bottom_up = builders.index_bottom_up(points.repartition(7), capacity, 17)
    assert collect_cells_by_id(bottom_up) == brute_force.bottom_up(
        positions, capacity, 17
    )


def test_multi_pass_build_matches_brute_force(spark, either_limits, monkeypatch):
    monkeypatch.setattr("octgrove.operators.growth._CHEAP_COUNTS", 1)
    positions = generate_skewed_cloud(900)
    index = builders.index_adaptive(
        spark.createDataFrame(numbered(positions), POINT_SCHEMA), 3
    )
    assert collect_cells_by_id(index) == brute_force.assign_cells_top_down(
        positions, 3, 30
    )


@pytest.mark.parametrize(
    "build",
    [
        partial(builders.index_adaptive, capacity=0),
        partial(builders.index_adaptive, out_of_range="wrap"),
        partial(builders.index_bounded, max_levels=-1),
        partial(builders.index_bounded, max_levels=31),
        partial(builders.index_bottom_up, max_levels=30),
        partial(builders.index_bottom_up, capacity=0),
        partial(builders.assign_cells, depth=31),
    ],
)
def test_rejects_invalid_settings(spark, build):
    with pytest.raises(ValueError):
        build(spark.createDataFrame(SEVEN_POINTS, POINT_SCHEMA))


@pytest.mark.parametrize(
    ("x", "out_of_range", "complaint"),
    [
        (None, "clamp", "not finite"),
        (nan, "clamp", "not finite"),
        (inf, "clamp", "not finite"),
        (1.0, "error", "not in the unit cube"),
    ],
)
def test_raises_on_invalid_positions(spark, x, out_of_range, complaint):
    points = spark.createDataFrame([(1, x, 0.5, 0.5)], POINT_SCHEMA)
    with pytest.raises(PySparkException, match=complaint):
        builders.index_bounded(points, out_of_range=out_of_range)


def test_cell_assignment_avoids_shuffles_and_python_udfs(spark, data_dir):
    plan = get_executed_plan(building.index_adaptive(spark, data_dir))
    assert not any(node in plan for node in ("ShuffleQueryStage", "Window", "Python"))
    assert plan.count("+- BroadcastExchange") == 1


@pytest.mark.parametrize("max_levels", [10, 30])
def test_generated_methods_stay_below_jit_size_limit(
    spark, odd_dir, tmp_path, monkeypatch, max_levels
):
    checkpointed_dfs = []
    original_checkpoint = type(spark.range(1)).checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", checkpoint_spy)
    build = partial(builders.index_bounded, max_levels=max_levels)
    index = index_with_quarantine(
        read_dataset(spark, odd_dir, "raw_points"), build, str(tmp_path)
    )
    assert 0 < max(map(largest_generated_method, [*checkpointed_dfs, index])) < 8000


def test_sampled_index_respects_occupancy_bounds(spark, tables):
    ids, positions = brute_force.load_point_cloud(tables)
    keys = [brute_force.key(position, 10) for position in positions]
    cells = collect_cells_by_id(building.sampled_index(spark, tables))
    counts = brute_force.count_points_per_cell(keys)
    assert len(cells) == len(ids)
    assert all(map(str.startswith, keys, cells))
    internal_nodes = {cell[:depth] for cell in cells for depth in range(len(cell))}
    assert internal_nodes and internal_nodes.isdisjoint(cells)
    assert all(counts[cell] > 500 for cell in internal_nodes)
    assert all(n <= 2000 for cell, n in Counter(cells).items() if len(cell) < 10)
    assert collect_cells_by_id(building.sampled_index(spark, tables)) == cells
