"""Validation and casts for the ``x``, ``y`` and ``z`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, when

AXES = ("x", "y", "z")


def per_axis(template: str) -> list[str]:
    """Format the template once per axis, substituting x, y and z for ``{0}``."""
    return [template.format(axis) for axis in AXES]


def all_axes_match(template: str) -> Column:
    """Return true if the templated condition holds for x, y and z, else false (never null)."""
    conditions = " AND ".join(per_axis(f"({template})"))
    return expr(f"coalesce({conditions}, false)")


def is_finite(value: str) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return expr(f"coalesce(abs({value}) < double('inf'), false)")


def has_finite_position() -> Column:
    return all_axes_match("abs({0}) < double('inf')")


def in_unit_cube() -> Column:
    """Return a predicate for positions in [0, 1) on all axes that supports Parquet pushdown.

    Parquet orders -0 below 0, so a pushed-down ``>= 0`` would skip a row group that has only -0.
    """
    return expr(" AND ".join(per_axis("{0} > -1 AND {0} < 1 AND signum({0}) >= 0")))


def coordinates_as_float() -> dict[str, Column]:
    """Cast the coordinates to their storage type, 32-bit float."""
    return {axis: expr(f"float({axis})") for axis in AXES}


def coordinates_as_double() -> dict[str, Column]:
    return {axis: expr(f"double({axis})") for axis in AXES}


def position_error() -> Column:
    """Return the reason a position cannot be assigned a cell key, or null if it is valid."""
    return _error_reason(has_finite_position())


def stored_position_error() -> Column:
    """Return the reason a position cannot be stored, or null. Large doubles overflow as floats."""
    return _error_reason(all_axes_match("abs(float({0})) < double('inf')"))


def stored_point_error() -> Column:
    """Return the reason a row cannot be written to a table keyed on ``id``, or null if valid."""
    return when(isnull("id"), "null_id").otherwise(stored_position_error())


def _error_reason(all_finite: Column) -> Column:
    all_non_null = all_axes_match("{0} IS NOT NULL")
    return when(~all_non_null, "null_coordinate").when(~all_finite, "not_finite")
