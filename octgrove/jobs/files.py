"""Jobs that ingest point clouds from text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from octgrove.functions.coordinates import AXES, per_axis
from octgrove.operators.builders import index_bounded
from octgrove.operators.octree import DEFAULT_CAPACITY, DEFAULT_LEVELS
from octgrove.plans.checkpoints import materialize
from octgrove.plans.concurrency import run_concurrently
from octgrove.sources.tables import overwrite_table
from octgrove.sources.text import parse_lines, read_lines


def load_point_files(
    spark: SparkSession, input_dir: str, location: str
) -> tuple[DataFrame, DataFrame]:
    """Parse a directory of text files into ``points`` and ``quarantine`` tables, and return both.

    Points have columns ``file_name, id, x, y, z``; invalid lines, ``file_name, line_text, reason``.
    """
    parsed_df = parse_lines(read_lines(spark, input_dir))
    parsed_df = materialize(
        parsed_df.withColumn("line_text", expr("if(status = 'ok', NULL, line_text)"))
    )
    valid_df = parsed_df.filter("status = 'ok'").select("file_name", "id", *AXES)
    invalid_df = parsed_df.filter("status != 'ok'").selectExpr(
        "file_name", "line_text", "status AS reason"
    )
    points_df, quarantine_df = run_concurrently(
        spark,
        lambda: overwrite_table(valid_df, f"{location}/points"),
        lambda: overwrite_table(invalid_df, f"{location}/quarantine"),
    )
    return points_df, quarantine_df


def index_point_lines(
    lines_df: DataFrame,
    location: str,
    capacity: int = DEFAULT_CAPACITY,
    max_levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Parse points in any length unit, normalize them to the unit cube and write their ``index``.

    All axes are scaled by the largest extent to preserve shapes. The ``frame`` table stores
    ``x_min, y_min, z_min, extent``; an original coordinate is ``minimum + extent * stored``.
    It also stores ``half_extent``, which is finite even if the extent overflows a double.
    """
    points_df = materialize(
        parse_lines(lines_df).filter("status = 'ok'").select("id", *AXES)
    )
    extent_exprs = (
        f"greatest({', '.join(per_axis(f'max({{0}}) * {scale} - min({{0}}) * {scale}'))}) AS {name}"
        for name, scale in (("extent", "1D"), ("half_extent", "0.5D"))
    )
    frame_df = points_df.selectExpr(*per_axis("min({0}) AS {0}_min"), *extent_exprs)
    *minima, extent, half_extent = overwrite_table(
        frame_df, f"{location}/frame"
    ).first()
    scale, scaled_extent = (
        (0.5, half_extent) if extent == float("inf") else (1.0, extent)
    )
    normalized_df = points_df.withColumns(
        {
            axis: (
                (col(axis) * scale - axis_min * scale) / scaled_extent
                if scaled_extent
                else lit(0.0)
            )
            for axis, axis_min in zip(AXES, minima)
        }
    )
    return overwrite_table(
        index_bounded(normalized_df, capacity, max_levels),
        f"{location}/index",
        ("cell", "id"),
    )
