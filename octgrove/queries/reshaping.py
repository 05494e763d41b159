"""Queries that refine, coarsen, split and merge the cells of the stored index."""

from pyspark.sql import DataFrame, SparkSession

from octgrove.jobs import checks
from octgrove.operators import counts, reshaping
from octgrove.plans.checkpoints import new_work_folder
from octgrove.queries import sql
from octgrove.sources.datasets import read_dataset

_NEXT_DIGIT = " + ".join(
    f"{2**n} * ({sql.truncate_to_bigint(f'{axis}::DOUBLE * 2 ** (least(length(cell), 30) + 1)')} & 1)"
    for n, axis in enumerate("xyz")
)
_CHILD_CELL = f"if(length(cell) < 30 AND {sql.FINITE}, cell || ({_NEXT_DIGIT}), cell)"


def refine_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row with the child cell key computed from its position."""
    index = read_dataset(spark, data_dir, "stored_index")
    return _select_with_new_key(
        reshaping.refine_cells(index, "child_cell"), "child_cell"
    )


REFINE_CELLS_SQL = (
    f"SELECT cell, id, {_CHILD_CELL} AS child_cell, x, y, z FROM stored_index"
)


def coarsen_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row with its parent cell key."""
    index = read_dataset(spark, data_dir, "stored_index")
    return _select_with_new_key(
        reshaping.coarsen_cells(index, "parent_cell"), "parent_cell"
    )


COARSEN_CELLS_SQL = (
    "SELECT cell, id, left(cell, -1) AS parent_cell, x, y, z FROM stored_index"
)


def attach_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row with the point count of its cell."""
    return counts.attach_cell_counts(read_dataset(spark, data_dir, "stored_index"))


ATTACH_CELL_COUNTS_SQL = (
    "SELECT *, count(*) OVER (PARTITION BY cell) AS n_points FROM stored_index"
)


def split_by_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cells within and over capacity separately; return all rows with an ``is_full`` flag."""
    index = read_dataset(spark, data_dir, "stored_index")
    return checks.split_index_by_capacity(index, new_work_folder(spark))


SPLIT_BY_CAPACITY_SQL = (
    f"SELECT *, n_points > 1000 AS is_full FROM ({ATTACH_CELL_COUNTS_SQL})"
)


def split_full_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row with its cell key after splitting over-capacity cells once."""
    index = read_dataset(spark, data_dir, "stored_index")
    return _select_with_new_key(
        reshaping.split_full_cells(index, name="new_cell"), "new_cell"
    )


SPLIT_FULL_CELLS_SQL = f"""
SELECT cell, id, if(is_full, {_CHILD_CELL}, cell) AS new_cell, x, y, z FROM ({SPLIT_BY_CAPACITY_SQL})"""


def union_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine over-capacity cells by one level and union their rows with the rest of the index."""
    flagged = reshaping.mark_full_cells(read_dataset(spark, data_dir, "stored_index"))
    within_capacity, over_capacity = reshaping.split_by_capacity(flagged)
    return reshaping.union_levels(
        within_capacity, reshaping.refine_cells(over_capacity)
    )


UNION_LEVELS_SQL = f"SELECT new_cell AS cell, id, x, y, z FROM ({SPLIT_FULL_CELLS_SQL})"


def merge_sparse_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge subtrees within capacity and return the new cell of each row with a valid key."""
    index = read_dataset(spark, data_dir, "stored_index")
    return checks.compact_index(index, new_work_folder(spark)).select(
        "cell", "id", "new_cell"
    )


MERGE_SPARSE_CELLS_SQL = f"""
WITH prefixes AS (
    SELECT cell, id, left(cell, unnest(range(length(cell) + 1))) AS prefix
    FROM stored_index WHERE {sql.VALID_CELL_KEY})
SELECT cell, id, coalesce(min(prefix) FILTER (n <= 1000), cell) AS new_cell
FROM (SELECT *, count(*) OVER (PARTITION BY prefix) AS n FROM prefixes) GROUP BY cell, id"""


def _select_with_new_key(index: DataFrame, new_key_col: str) -> DataFrame:
    return index.select("cell", "id", new_key_col, "x", "y", "z")
