import numpy as np
import pytest
from pyspark.sql.functions import array

from octgrove.functions import cells
from octgrove.operators.builders import assign_cells
from octgrove.operators.counts import estimate_depth
from tests import brute_force
from tests.made_up import POINT_SCHEMA, numbered

WRAPPED_KEYS = {
    (0.0, 0.0, 0.0): ("0", "00", "000"),
    (0.5, 0.0, 0.0): ("1", "10", "100"),
    (0.0, 0.5, 0.0): ("2", "20", "200"),
    (0.0, 0.0, 0.5): ("4", "40", "400"),
    (0.3, 0.6, 0.9): ("6", "65", "654"),
    (0.999, 0.999, 0.999): ("7", "77", "777"),
    (1.0, 0.0, 0.0): ("0", "00", "000"),
    (1.25, 0.0, 0.0): ("0", "01", "010"),
    (-0.3, 0.0, 0.0): ("0", "11", "110"),
    (1e300, -1e300, 0.0): ("1", "11", "111"),
}


@pytest.fixture
def points(spark):
    return spark.createDataFrame(
        numbered(np.random.default_rng(0).random((200, 3))), POINT_SCHEMA
    )


def test_cell_keys_match_brute_force_at_every_depth(points):
    for row in points.select(
        "*", array(*map(cells.cell_key, range(31))).alias("keys")
    ).collect():
        assert row.keys == [brute_force.key(row[1:4], depth) for depth in range(31)]


def test_wrapped_keys_match_hand_computed_values(spark):
    positions = spark.createDataFrame(
        list(WRAPPED_KEYS), "x double, y double, z double"
    )
    keyed_df = positions.select("*", *map(cells.wrapped_key, (1, 2, 3)))
    assert {row[:3]: row[3:] for row in keyed_df.collect()} == WRAPPED_KEYS


@pytest.mark.parametrize("depth", [0, 7, 30])
def test_cell_bounds_contain_assigned_points(points, depth):
    for row in assign_cells(points, depth).withColumns(cells.cube_of_key()).collect():
        for axis in "xyz":
            assert row[f"{axis}_low"] <= row[axis] < row[f"{axis}_high"]
            assert row[f"{axis}_high"] - row[f"{axis}_low"] == 2.0**-depth


@pytest.mark.parametrize("n_points", [0, 1, 7, 8, 511, 512, 100_000])
def test_level_bound_increments_at_powers_of_eight(spark, n_points):
    expected = brute_force.level_bound(n_points)
    assert cells.level_bound(n_points) == expected
    assert estimate_depth(spark.range(n_points)).first() == (n_points, expected)
