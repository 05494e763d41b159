"""Query tests on small inputs with hand-computed expected results."""

from datetime import timedelta
from math import nan

import pytest

from octgrove.queries import fields, searching, trajectories
from tests.made_up import START_TIME, write_tables


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, **tables):
        return sorted(
            map(tuple, query(spark, write_tables(tmp_path, tables)).collect())
        )

    return run_query


def make_box_row(box_id, low, high):
    return (box_id, *(low, high) * 3, None, None)


def sample(id_, seconds, x):
    return (id_, START_TIME + timedelta(seconds=seconds), x, 0.0, 0.0, START_TIME)


def test_box_totals(answer):
    particles = [
        (1, 0.25, 0.25, 0.25),
        (2, 0.0, 0.25, 0.0),
        (3, 0.0, 0.0, 0.0),
        (4, 0.5, 0.0, 0.0),
    ]
    traits = [(1, 3.0, None, None), (2, 1.0, None, None), (3, nan, None, None)]
    boxes = [make_box_row(1, 0.0, 0.5), make_box_row(2, 0.5, 0.5)]
    tables = {"particles": particles, "particle_traits": traits, "search_boxes": boxes}
    actual = answer(searching.box_totals, **tables)
    assert actual == [
        (1, 3, 2, 4.0, 0.1875, 0.25, 0.1875),
        (2, 0, 0, 0.0, None, None, None),
    ]


def test_box_leaf_cover(answer):
    particles = [(n, *[0.25 if n < 600 else 0.75] * 3) for n in range(1001)]
    boxes = [make_box_row(1, 0.0, 0.5), make_box_row(2, 0.4, 1.0)]
    actual = answer(searching.box_leaf_cover, particles=particles, search_boxes=boxes)
    assert actual == [(1, "0", 600, True), (2, "0", 600, False), (2, "7", 401, True)]


def test_lookup_cells(answer):
    index = [
        (cell, n, 0.0, 0.0, 0.0) for n, cell in enumerate(["1", "1", "123", "2", "19"])
    ]
    requests = list(enumerate(["", "1", "12", "1234", "19"]))
    assert answer(
        searching.lookup_cells, stored_index=index, cell_requests=requests
    ) == [
        (0, True, 0, 4, None),
        (1, True, 2, 3, "1"),
        (2, True, 0, 1, "1"),
        (3, True, 0, 0, "123"),
        (4, False, None, None, None),
    ]


def test_resample_tracks(answer):
    samples = [
        sample(1, 0, 0.0),
        sample(1, 30, 0.25),
        sample(1, 150, 0.75),
        sample(1, 451, 0.5),
    ]
    assert answer(trajectories.resample_tracks, track_samples=samples) == [
        (1, START_TIME, True, 0.0, 0.0, 0.0),
        (1, START_TIME + timedelta(minutes=1), False, 0.375, 0.0, 0.0),
        (1, START_TIME + timedelta(minutes=2), False, 0.625, 0.0, 0.0),
    ]


def test_cell_flows(answer):
    paths = {1: [0.0, 0.1, 0.125, 0.0, 0.125], 2: [0.0, 0.2]}
    samples = [
        sample(id_, n, x) for id_, path in paths.items() for n, x in enumerate(path)
    ]
    assert answer(trajectories.cell_flows, track_samples=samples) == [
        ("000", "000", 1, 1, 0.25),
        ("000", "001", 3, 2, 0.75),
        ("001", "000", 1, 1, 1.0),
    ]


def test_mass_grid(answer):
    particles = [(1, 1.25 / 64, 0.0, 0.0), (2, 2 / 64, 0.0, 0.5 / 64)]
    traits = [(1, 8.0, None, None), (2, 1.0, None, None)]
    actual = answer(fields.mass_grid, particles=particles, particle_traits=traits)
    assert actual == [(1, 0, 0, 1, 6.0), (2, 0, 0, 2, 2.5), (2, 0, 1, 1, 0.5)]
