"""Connected components of a graph of any size and diameter."""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octgrove.kernels.components import find_local_roots
from octgrove.plans import limits
from octgrove.plans.checkpoints import SizedFrame, materialize_with_count
from octgrove.plans.joins import lookup_join


def connected_components(edges: DataFrame) -> SizedFrame:
    """Return ``(node, component)`` labels for the graph given by edges ``(a, b, place)``.

    Each pass contracts every partition's edges to one root per local component. Roots that
    share a node form the edges of the next pass. Roots are chosen at random, so even a long chain
    shrinks by a constant factor per pass. ``place`` should be a locality-preserving sort key, so
    that the first pass leaves only the edges that cross partition boundaries.

    ``component`` is an arbitrary node of the component. Nodes without edges are omitted.
    """
    remaining_edges = materialize_with_count(edges)
    range_cols = ["place", "a", "b"]
    contractions = []
    for seed in itertools.count():
        num_partitions = _choose_num_partitions(remaining_edges)
        partitioned = remaining_edges.rows.repartitionByRange(
            num_partitions, *range_cols
        ).select("a", "b")
        roots = materialize_with_count(
            partitioned.mapInArrow(
                partial(_contract_partition, seed), "node long, root long"
            )
        )
        if num_partitions == 1:
            break
        min_roots = materialize_with_count(
            roots.rows.groupBy("node").agg(F.min("root").alias("root"))
        )
        contractions.append(min_roots)
        root_edges = lookup_join(
            roots.rows.toDF("node", "a"),
            _rename_columns(min_roots, "node", "b"),
            ["node"],
        )
        remaining_edges = materialize_with_count(
            root_edges.filter("a != b").select("a", "b").distinct()
        )
        range_cols = ["a", "b"]

    labels = roots
    for min_roots in reversed(contractions):
        resolved = lookup_join(
            min_roots.rows, _rename_columns(labels, "root", "final"), ["root"], "left"
        )
        labels = materialize_with_count(
            resolved.selectExpr("node", "coalesce(final, root) AS root")
        )
    return _rename_columns(labels, "node", "component")


def _choose_num_partitions(edges: SizedFrame) -> int:
    """Return a partition count that uses all cores without going far below ``max_group_rows`` each."""
    spark = edges.rows.sparkSession
    max_partitions = max(1, math.ceil(edges.size / limits.max_group_rows(spark)))
    return min(max_partitions, limits.partitions_for(spark, edges.size))


def _contract_partition(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        edges = pa.Table.from_batches(buffered)
        nodes, roots = find_local_roots(
            edges["a"].to_numpy(), edges["b"].to_numpy(), seed
        )
        yield pa.record_batch({"node": nodes, "root": roots})


def _rename_columns(table: SizedFrame, *names: str) -> SizedFrame:
    return SizedFrame(table.rows.toDF(*names), table.size)
