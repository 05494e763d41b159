"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from octgrove.sources.datasets import SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Only doubles get a rounding tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(expected_col.is_null()), field.name
        if field.type == pa.float64():
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-15, err_msg=field.name
            )
        elif field.type == pa.float32():
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=field.name)
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def get_executed_plan(rows: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def largest_generated_method(rows: DataFrame) -> int:
    """Run a query and return the bytecode size of the largest method generated for it."""
    rows.collect()
    debug = rows.sparkSession._jvm.org.apache.spark.sql.execution.debug.package
    stages = debug.codegenStringSeq(rows._jdf.queryExecution().executedPlan())
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def list_data_files(location: str | Path) -> list[Path]:
    """Return the Parquet files under a location, sorted by path to match row order."""
    return sorted(Path(location).rglob("*.parquet"))
