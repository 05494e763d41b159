"""Batch lookups by cell key or by position."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from octgrove.functions.cells import is_well_formed
from octgrove.functions.coordinates import in_unit_cube
from octgrove.operators.counts import cell_counts, rollup_counts, with_ancestors
from octgrove.operators.octree import Octree
from octgrove.plans.checkpoints import materialize_with_count
from octgrove.plans.joins import lookup_join
from octgrove.plans.ranking import top_n_per_group


def lookup_cells(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Look up the row counts and the deepest enclosing indexed cell for each ``request_id, cell``.

    ``n_own`` counts the rows with exactly that key, and ``n_points`` the whole subtree. Malformed
    keys in the index are ignored; a malformed request gets ``is_valid`` false and null results.
    """
    index_counts = materialize_with_count(cell_counts(index).filter(is_well_formed()))
    requested_cells = requests.filter(is_well_formed()).select("cell").distinct()
    prefixes = with_ancestors(requested_cells).selectExpr(
        "cell AS asked", "ancestor AS cell"
    )
    enclosing = (
        lookup_join(prefixes, index_counts, ["cell"], "left")
        .groupBy("asked")
        .agg(expr("max(nvl2(n_points, length(cell), NULL)) AS depth"))
        .selectExpr("asked AS cell", "substring(asked, 1, depth) AS enclosing_cell")
    )
    results = enclosing.join(
        rollup_counts(index_counts.rows), "cell", "left"
    ).selectExpr(
        "cell",
        "coalesce(n_own, 0) AS n_own",
        "coalesce(n_points, 0) AS n_points",
        "enclosing_cell",
    )
    # Invalid requests share a sentinel join key that matches nothing; unlike null, it can be salted.
    keyed = requests.select("request_id", is_well_formed().alias("is_valid"), "cell")
    keyed = keyed.withColumn("cell", expr("if(is_valid, cell, 'invalid')"))
    return lookup_join(keyed, results, ["cell"], "left").drop("cell")


def preview(df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the ``n_rows`` rows with the lowest ids, as a deterministic preview."""
    return df.orderBy("id").limit(n_rows)


def preview_cells(requests: DataFrame, index: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the ``n_rows`` lowest-id index rows matching each request's key, ranked by ``nth``."""
    matched = lookup_join(
        index, requests.select("cell").distinct(), ["cell"], "left_semi"
    )
    top_rows = top_n_per_group(matched, ["cell"], "id", n_rows)
    value_columns = [name for name in index.columns if name != "cell"]
    return lookup_join(requests, top_rows, ["cell"]).select(
        "request_id", "nth", *value_columns
    )


def locate_probes(probes: DataFrame, tree: Octree) -> DataFrame:
    """Return ``probe_id, cell, n_points`` for the leaf containing each probe.

    The leaf may be empty. Probes outside the unit cube get a null ``cell`` and ``n_points``.
    """
    in_bounds = coalesce(in_unit_cube(), lit(False))
    located = tree.locate(probes.filter(in_bounds)).select("probe_id", "cell")
    with_counts = lookup_join(located, tree.leaves(), ["cell"], "left").selectExpr(
        "probe_id", "cell", "coalesce(n_points, 0) AS n_points"
    )
    return with_counts.unionByName(
        probes.filter(~in_bounds).select("probe_id"), allowMissingColumns=True
    )
