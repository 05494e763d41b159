"""Check the built-in queries against their reference SQL."""

import inspect
from pathlib import Path

import pytest

from octgrove import queries
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import write_tables

QUERIES = {
    name: (query, getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
    for name, query in queries.get_queries().items()
}
WITH_SQL = [name for name, (_, reference_sql) in QUERIES.items() if reference_sql]
FIXED_ROW_COUNTS = {"kmeans_regions": 64, "fit_density_mixture": 16, "balance_tree": 1}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    query, reference_sql = QUERIES[name]
    expected = run_sql(reference_sql, tables)
    assert len(expected) > 0
    assert_same_rows(query(spark, tables).toArrow(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    query, reference_sql = QUERIES[name]
    result = query(spark, empty_dir).toArrow()
    if reference_sql:
        assert_same_rows(result, run_sql(reference_sql, empty_dir))
    else:
        assert len(result) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", ["voxel_downsample", "sphere_search"])
def test_file_with_only_negative_zeros_is_not_skipped(spark, tmp_path, name):
    rows_by_table = {
        "particles": [(id_, 0.5, -0.0, 0.5) for id_ in range(3)],
        "search_spheres": [(1, 0.5, 0.0, 0.5, -0.0)],
    }
    (query, reference_sql), input_dir = QUERIES[name], write_tables(
        tmp_path, rows_by_table
    )
    expected = run_sql(reference_sql, input_dir)
    assert len(expected) > 0
    assert_same_rows(query(spark, input_dir).toArrow(), expected)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []
