import random
from collections import Counter
from pathlib import Path
from threading import Event
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from octgrove.plans import limits, sequences
from octgrove.plans.checkpoints import (
    materialize_with_count,
    materialize,
    scratch,
    get_shared_folder,
)
from octgrove.plans.components import connected_components
from octgrove.plans.concurrency import run_concurrently
from octgrove.plans.groups import map_whole_groups
from octgrove.plans.joins import HotKeys, block_join, lookup_join
from octgrove.plans.ranking import (
    global_rank,
    top_n_per_group,
    with_exclusive_running_sum,
)
from octgrove.plans.sequences import Sequences
from tests import brute_force
from tests.comparing import get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 3000 rows, a third of them with key 0."""
    return spark.range(0, 3000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id % 97) AS key", "id"
    )


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_checkpoints_use_configured_directory(spark):
    checkpoint_file = (
        materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
    )
    assert checkpoint_file.get().startswith(get_shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_folder(spark)


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_materialize_with_count_handles_observation_timeout(skewed, monkeypatch):
    unset_event = Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: unset_event.wait(30)))
    monkeypatch.setattr("octgrove.plans.checkpoints._OBSERVATION_SECONDS", 0.01)
    assert materialize_with_count(skewed).size == 3000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_limits, how):
    lookup_df = spark.range(0, 120, 2).selectExpr("id % 80 AS key", "id AS value")
    assert collect_row_counts(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_row_counts(skewed.join(lookup_df, "key", how))


def test_lookup_join_uses_sort_merge_above_broadcast_limit(spark, skewed, tight_limits):
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(skewed, spark.range(50).toDF("key"), ["key"])
    )


def test_salting_distributes_duplicate_rows(skewed, tight_limits):
    duplicates_df = skewed.select("key")
    bucket_sizes = collect_row_counts(
        HotKeys.find(duplicates_df, ["key"]).scatter(duplicates_df, "salt")
    )
    assert bucket_sizes.total() == 3000
    assert max(bucket_sizes.values()) < 500


def test_hot_key_count_is_capped_at_broadcast_limit(skewed, tight_limits):
    hot_keys = HotKeys.find(skewed, ["key"], group_rows=2)
    assert hot_keys.salt_counts.rows.count() == 8
    assert (
        hot_keys.split(skewed)[1].where("key = 0").count()
        == skewed.where("key = 0").count()
    )


def test_block_join_emits_each_pair_once(skewed, tight_limits):
    left = materialize_with_count(skewed.where("id < 90"))
    right = materialize_with_count(skewed.where("id BETWEEN 60 AND 200"))
    expected = left.rows.join(right.rows, "key").drop("key")
    assert collect_row_counts(
        block_join(left, right, ["key"]).select("a.id", "b.id")
    ) == collect_row_counts(expected)


def test_top_n_per_group_matches_row_number(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    expected = skewed.withColumn("nth", row_number).where("nth <= 4")
    assert collect_row_counts(
        top_n_per_group(skewed, ["key"], "id", 4)
    ) == collect_row_counts(expected)


def test_global_rank_across_partitions(spark, skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df, n_rows = global_rank(skewed, ["key", "id"], "rank")
    assert ranked_df.rdd.getNumPartitions() > 1
    assert (
        [row.rank for row in sorted(ranked_df.collect())]
        == list(range(3000))
        == list(range(n_rows))
    )


@pytest.mark.parametrize("piece_rows", [5, 150, 10_000])
def test_sequences_match_window_functions(skewed, tight_limits, settings, piece_rows):
    groups = Sequences.of(skewed, HotKeys.find(skewed, ["key"]), ["id"])
    settings({limits.GROUP_ROWS_KEY: str(piece_rows)})
    assert groups.long is not None
    lagged = groups.with_earlier(col("id"), ["one", "two", "three"])
    window = Window.partitionBy("key").orderBy("id")
    lags = [lag("id", n).over(window) for n in (1, 2, 3)]
    expected = skewed.select("*", *lags, F.sum("id").over(window))
    assert collect_row_counts(
        lagged.with_running_total(col("id"), "total").rows()
    ) == collect_row_counts(expected)


def test_long_sequence_is_chunked_by_row_count_with_few_boundary_rows(
    spark, settings, monkeypatch
):
    settings({limits.GROUP_ROWS_KEY: "10000"})
    materialized_dfs = []
    monkeypatch.setattr(
        sequences, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    input_df = spark.range(300_000).selectExpr("0 AS key", "id")
    Sequences.of(input_df, HotKeys.find(input_df, ["key"]), ["id"]).with_earlier(
        col("id"), ["before"]
    )
    (chunked_df,) = materialized_dfs
    assert max(collect_row_counts(chunked_df.select("_piece")).values()) < 15_000
    assert chunked_df.where("_is_head OR _is_tail").count() < 100


@pytest.mark.parametrize("by", [[], ["key"]])
def test_exclusive_running_sum_across_chunks(skewed, by):
    exclusive_sum = F.sum("id").over(Window.partitionBy(*by).orderBy("id")) - col("id")
    actual = with_exclusive_running_sum(
        skewed, by, ["id"], col("id"), "total", n_pieces=9
    )
    assert collect_row_counts(actual) == collect_row_counts(
        skewed.select("*", exclusive_sum)
    )


def test_scratch_deletes_only_its_own_checkpoints(spark):
    outer_df = materialize(spark.range(3))
    checkpoint_dir = Path(urlparse(get_shared_folder(spark)).path)
    paths_before = set(checkpoint_dir.iterdir())
    with scratch(spark):
        run_concurrently(
            spark,
            lambda: materialize(outer_df),
            lambda: materialize_with_count(outer_df),
        )
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_groups_are_not_split_across_arrow_batches(skewed, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "21"})

    def count_by_key(table: pa.Table) -> pa.Table:
        return table.group_by("key").aggregate([("id", "count")])

    counts_df = map_whole_groups(
        skewed, ["key"], count_by_key, "key long, id_count long"
    )
    assert collect_row_counts(counts_df) == collect_row_counts(
        skewed.groupBy("key").count()
    )


def test_connected_components_on_path_star_and_random_graphs(spark, either_limits):
    rng = random.Random(0)
    edges = [(node, node + 3) for node in range(900)]
    edges += [(2**63 - 1, -leaf) for leaf in range(1, 300)]
    edges += [
        (rng.randrange(1000, 1800), rng.randrange(1000, 1800)) for _ in range(400)
    ]
    edge_rows = [(*edge, rng.randrange(10_000)) for edge in edges]
    labels = connected_components(
        spark.createDataFrame(edge_rows, "a long, b long, place long")
    )
    actual = labels.rows.toPandas().groupby("component")["node"].apply(sorted)
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(map(sorted, expected))
