"""Per-cell row counts for an index, and their rollup to ancestor cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from octgrove.functions.cells import ancestor_code, cell_code
from octgrove.plans.joins import lookup_join


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame with the column ``n_rows``."""
    return df.selectExpr("count(*) AS n_rows")


def estimate_depth(points: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``level_bound``, the first depth with more cells than points."""
    octal_digits = "if(n_rows = 0, 0, length(conv(n_rows, 10, 8)))"
    return count_rows(points).selectExpr("n_rows", f"{octal_digits} AS level_bound")


def cell_counts(index: DataFrame) -> DataFrame:
    """Return ``cell, n_points`` for each distinct cell key, using exact string comparison."""
    return index.groupBy("cell").agg(expr("count(*) AS n_points"))


def attach_cell_counts(index: DataFrame) -> DataFrame:
    """Add ``n_points``, the number of rows with the same key, to each row."""
    return lookup_join(index, cell_counts(index), ["cell"])


def with_ancestors(cells: DataFrame, output_col: str = "ancestor") -> DataFrame:
    """Explode each row into one row per prefix of its ``cell``, from the root to the cell itself."""
    return (
        cells.selectExpr("*", "explode(sequence(0, length(cell))) AS _depth")
        .selectExpr("*", f"left(cell, _depth) AS {output_col}")
        .drop("_depth")
    )


def rollup_counts(counts: DataFrame) -> DataFrame:
    """Roll ``cell, n_points`` up to the root, returning ``cell, cell_depth, n_own, n_points``.

    ``n_own`` counts the rows with exactly that cell key, and ``n_points`` its whole subtree.
    """
    return (
        with_ancestors(counts)
        .groupBy("ancestor")
        .agg(
            expr("sum(if(cell = ancestor, n_points, 0)) AS n_own"),
            expr("sum(n_points) AS n_points"),
        )
        .selectExpr(
            "ancestor AS cell", "length(ancestor) AS cell_depth", "n_own", "n_points"
        )
    )


def count_pyramid(points: DataFrame, max_depth: int) -> DataFrame:
    """Return ``cell_depth, code, n_points`` for the occupied cells at depths 0 to ``max_depth``."""
    finest_counts = points.groupBy(cell_code(max_depth).alias("code")).count()
    return (
        finest_counts.selectExpr(
            "*", f"explode(sequence(0, {max_depth})) AS cell_depth"
        )
        .groupBy(
            "cell_depth",
            ancestor_code("code", f"{max_depth} - cell_depth").alias("code"),
        )
        .agg(expr("sum(count) AS n_points"))
    )
