import numpy as np
import pytest

from octgrove.operators import gravity
from octgrove.operators.gravity import approx_potential
from octgrove.queries import fields, sql
from tests import brute_force
from tests.comparing import run_sql
from tests.made_up import POINT_SCHEMA, numbered, generate_skewed_cloud


def compute_exact_potentials(positions, mass):
    potentials = []
    for i, position in enumerate(positions):
        terms = mass / np.hypot(
            brute_force.compute_distances(position, positions), 0.001
        )
        terms[i] = 0
        potentials.append(-terms.sum())
    return potentials


def compute_approx_potentials(spark, positions, mass, **options):
    rows = numbered(np.column_stack([positions, mass]))
    bodies = spark.createDataFrame(rows, f"{POINT_SCHEMA}, mass double")
    return [
        row.potential for row in sorted(approx_potential(bodies, **options).collect())
    ]


def test_potential_is_within_one_percent(spark, tables):
    ids, positions = brute_force.load_point_cloud(tables, sql.BODIES)
    mass = run_sql(f"SELECT mass FROM {sql.BODIES} ORDER BY id", tables)[
        "mass"
    ].to_numpy()
    actual = fields.approx_potential(spark, tables).toPandas().sort_values("id")
    assert list(actual["id"]) == list(ids)
    np.testing.assert_allclose(
        actual["potential"], compute_exact_potentials(positions, mass), rtol=0.01
    )


@pytest.mark.parametrize("tolerance", [0.01, 1e-5])
def test_error_bound_holds_for_skewed_positions_and_masses(spark, tolerance):
    positions = generate_skewed_cloud(7500)
    mass = np.random.default_rng(0).lognormal(0, 6, len(positions))
    actual = compute_approx_potentials(spark, positions, mass, tolerance=tolerance)
    np.testing.assert_allclose(
        actual, compute_exact_potentials(positions, mass), rtol=tolerance
    )


@pytest.mark.parametrize("mass", [[5.0], [1.0, 1.0], [1.0, 1e30, 2.0]])
def test_potential_excludes_self_interaction(spark, mass):
    positions = np.array([[0.1, 0.1, 0.1], [0.1, 0.1, 0.1], [0.9, 0.2, 0.5]])[
        : len(mass)
    ]
    actual = compute_approx_potentials(spark, positions, mass)
    np.testing.assert_allclose(
        actual, compute_exact_potentials(positions, np.array(mass)), rtol=1e-6
    )


def test_tile_sources_are_evaluated_in_bounded_chunks(spark, monkeypatch):
    original_evaluate = gravity._evaluate_tile

    def evaluate_with_size_check(softening, bodies, opened_nodes):
        assert len(opened_nodes) < 100
        return original_evaluate(softening, bodies, opened_nodes)

    monkeypatch.setattr(gravity, "_CHUNK_NODES", 50)
    monkeypatch.setattr(gravity, "_evaluate_tile", evaluate_with_size_check)
    positions = generate_skewed_cloud(3000)
    mass = np.ones(3000)
    actual = compute_approx_potentials(spark, positions, mass)
    np.testing.assert_allclose(
        actual, compute_exact_potentials(positions, mass), rtol=0.01
    )
