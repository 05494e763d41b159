"""Data quality checks for ingested points and stored indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from octgrove.functions.cells import MAX_DEPTH, cell_key, is_well_formed
from octgrove.functions.coordinates import (
    AXES,
    has_finite_position,
    coordinates_as_float,
    all_axes_match,
    stored_point_error,
)
from octgrove.operators.counts import cell_counts, rollup_counts
from octgrove.operators.octree import DEFAULT_CAPACITY, DEFAULT_LEVELS
from octgrove.plans.joins import lookup_join


def validate_points(raw_points: DataFrame, depth: int = DEFAULT_LEVELS) -> DataFrame:
    """Return ``seq, id, n_copies, status`` for each distinct input record.

    The status is the first that applies: a validation error that prevents storing the row;
    ``superseded`` by a newer valid record with the same id; ``outside`` the unit cube once stored;
    ``cell_shift`` if rounding to 32 bits moves it to another cell at ``depth``; otherwise ``ok``.
    """
    in_unit_cube = all_axes_match("float({0}) >= 0 AND float({0}) < 1")
    same_cell = all_axes_match(
        f"floor({{0}} * {2**depth}D) = floor(float({{0}}) * {2**depth}D)"
    )
    position_status = (
        when(~in_unit_cube, "outside").when(~same_cell, "cell_shift").otherwise("ok")
    )
    validated = raw_points.select(
        "seq",
        "id",
        stored_point_error().alias("fault"),
        position_status.alias("remark"),
    )
    deduplicated = validated.groupBy(*validated.columns).agg(
        expr("count(*) AS n_copies")
    )
    # Join on seq rather than id so that an id with many records does not skew the join.
    latest = (
        validated.filter("fault IS NULL").groupBy("id").agg(F.max("seq").alias("seq"))
    )
    return deduplicated.join(
        latest.selectExpr("seq", "true AS is_newest"), "seq", "left"
    ).selectExpr(
        "seq",
        "id",
        "n_copies",
        "coalesce(fault, nvl2(is_newest, remark, 'superseded')) AS status",
    )


def coincident_points(points: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Find duplicate stored positions, flagging those over ``capacity`` as ``is_unsplittable``."""
    return (
        points.withColumns(coordinates_as_float())
        .filter(has_finite_position())
        .groupBy(*AXES, "id")
        .count()
        .groupBy(*AXES)
        .agg(
            expr("sum(count) AS n_rows"),
            expr("count(id) AS n_ids"),
            expr("min(id) AS min_id"),
        )
        .filter("n_rows > 1")
        .selectExpr("*", f"n_rows > {capacity} AS is_unsplittable")
    )


def audit_index(index: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Return ``cell, id, status`` for each row, reporting the first octree invariant it violates.

    ``bad_key`` and ``bad_point`` mark malformed rows; ``wrong_cell`` a point outside its cell;
    ``overfull`` a cell over capacity; ``inner_cell`` a non-root cell with rows in its descendants.
    """
    invalid_cells = (
        rollup_counts(cell_counts(index).filter(is_well_formed()))
        .filter(
            f"n_own > {capacity} OR (cell != '' AND n_own BETWEEN 1 AND n_points - 1)"
        )
        .selectExpr(
            "cell", f"if(n_own > {capacity}, 'overfull', 'inner_cell') AS cell_fault"
        )
    )
    status = (
        when(~is_well_formed(), "bad_key")
        .when(~has_finite_position(), "bad_point")
        .when(~cell_key(MAX_DEPTH).startswith(col("cell")), "wrong_cell")
        .otherwise(expr("coalesce(cell_fault, 'ok')"))
    )
    return lookup_join(index, invalid_cells, ["cell"], "left").select(
        "cell", "id", status.alias("status")
    )


def reconcile_index(points: DataFrame, index: DataFrame) -> DataFrame:
    """Compare the index with the points, returning ``id, n_rows, n_current, status`` per id.

    Covers the ids in either table. ``n_current`` counts the index rows that match the point's
    current position. Aggregating the union of the tables is null-safe and NaN-safe, and avoids a
    join that a hot id could skew.
    """
    combined = points.selectExpr("id", *AXES, "true AS is_point").unionByName(
        index.selectExpr("id", *AXES, "false AS is_point")
    )
    status = """CASE WHEN NOT is_known THEN 'orphan' WHEN n_rows = 0 THEN 'missing'
                     WHEN n_current = 0 THEN 'stale' WHEN n_rows > 1 THEN 'doubled' ELSE 'ok' END"""
    return (
        combined.groupBy("id", *AXES)
        .agg(
            expr("count_if(NOT is_point) AS n_here"),
            expr("any(is_point) AS is_current"),
        )
        .groupBy("id")
        .agg(
            expr("sum(n_here) AS n_rows"),
            expr("sum(if(is_current, n_here, 0)) AS n_current"),
            expr("any(is_current) AS is_known"),
        )
        .selectExpr("id", "n_rows", "n_current", f"{status} AS status")
    )
