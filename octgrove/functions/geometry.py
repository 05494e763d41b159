"""Euclidean distances, in double precision, between points and axis-aligned boxes.

A point is specified by a template such as ``"{0}"`` or ``"previous.{0}"``, where ``{0}`` is the
axis placeholder. All distances sum their terms in the same order, so a bound computed from boxes
also holds for the rounded distances between the points in them.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from octgrove.functions.coordinates import AXES, per_axis


class Box(NamedTuple):
    """Column templates for the two opposite corners of a box."""

    low: str
    high: str

    def of(self, alias: str) -> "Box":
        """Qualify the box's columns with a table alias, for use in joins."""
        return Box(f"{alias}.{self.low}", f"{alias}.{self.high}")


POINT = Box("{0}", "{0}")
BOUNDS = Box("{0}_min", "{0}_max")
BOUND_COLUMNS = tuple(f"{axis}_{bound}" for axis in AXES for bound in ("min", "max"))


def distance(left: str, right: str) -> Column:
    return _norm(f"double({left}) - double({right})")


def gap(left: Box, right: Box) -> Column:
    """Return the minimum distance between two boxes, or 0 if they touch or overlap."""
    return _norm(
        f"greatest(double({left.low}) - {right.high}, double({right.low}) - {left.high}, 0D)"
    )


def span(left: Box, right: Box) -> Column:
    """Return the maximum distance between a point in one box and a point in the other."""
    return _norm(
        f"greatest(double({left.high}) - {right.low}, double({right.high}) - {left.low})"
    )


def enclosing_bounds(box: Box = POINT) -> list[Column]:
    """Return aggregates ``x_min``, ``x_max``, etc. for the bounding box of points or boxes."""
    return [
        expr(f"{bound}({corner.format(axis)}) AS {axis}_{bound}")
        for axis in AXES
        for bound, corner in zip(("min", "max"), box)
    ]


def _norm(component: str) -> Column:
    sum_of_squares = " + ".join(per_axis(f"({component}) * ({component})"))
    return expr(f"sqrt({sum_of_squares})")
