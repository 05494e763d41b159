import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from octgrove.plans import limits
from tests.made_up import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.driver.memory", "2g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark session configs for the duration of the test."""
    overridden_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tight_limits(settings):
    """Lower the row limits so small inputs exercise the plans for large and skewed data."""
    settings({limits.BROADCAST_ROWS_KEY: "8", limits.GROUP_ROWS_KEY: "150"})


@pytest.fixture(params=["default limits", "tight limits"])
def either_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(params=["sample tables", "odd tables with tight limits"])
def tables(request) -> str:
    """Return a directory of input tables and apply the matching row limits."""
    if request.param == "sample tables":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("tight_limits")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def dying_commit(monkeypatch):
    """Return a context manager that simulates a crash by failing Parquet writes from the n-th on."""

    @contextmanager
    def fail_from_write(first_failing_write: int):
        write_counter = itertools.count(1)
        original_write = DataFrameWriter.parquet

        def write_or_fail(writer: DataFrameWriter, *args, **kwargs) -> None:
            if next(write_counter) >= first_failing_write:
                raise OSError("made-up crash")
            original_write(writer, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_or_fail)
            yield

    return fail_from_write
