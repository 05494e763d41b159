"""Predefined queries over a directory of Parquet tables; each takes ``(spark, data_dir)``.

Queries that write output use a new subdirectory of the session's checkpoint directory.
A ``*_SQL`` constant next to a query is its unoptimized reference implementation in DuckDB SQL.
The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_queries() -> dict[str, Query]:
    """Discover all query functions in this package and return them keyed by name."""
    submodules = pkgutil.iter_modules(__path__, f"{__name__}.")
    return {
        name: function
        for module in map(importlib.import_module, (info.name for info in submodules))
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
