"""Tests for the side effects of batch jobs, such as the tables and files they write."""

import itertools
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from octgrove import cli
from octgrove.jobs import checks, exports, files, indexing, upkeep
from octgrove.jobs.live_index import LiveIndex
from octgrove.jobs.rebuilding import rebuild_index
from octgrove.operators import builders
from octgrove.operators.builders import index_adaptive, index_bounded
from octgrove.operators.octree import Octree
from octgrove.plans.checkpoints import materialize_with_count
from octgrove.sources.catalog import CatalogTable
from octgrove.sources.datasets import read_dataset
from octgrove.sources.keyed import KeyedTable
from octgrove.sources.tables import INDEX_LAYOUT, POINTS_LAYOUT, Table
from tests import brute_force
from tests.comparing import list_data_files
from tests.made_up import POINT_SCHEMA, START_TIME, numbered, generate_skewed_cloud


@pytest.fixture
def store(spark, tmp_path):
    return indexing.Store.under(spark, str(tmp_path / "store"))


@pytest.fixture
def points(spark):
    return spark.createDataFrame(numbered(generate_skewed_cloud(900)), POINT_SCHEMA)


def read_output(spark, location):
    return spark.read.parquet(str(location))


def collect_cells_by_id(index):
    rows = index.select("id", "cell").collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def read_rows_in_file_order(location):
    return [
        row
        for file in list_data_files(location)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def assert_clustered_by_cell_sorted_by_id(table):
    rows = read_rows_in_file_order(table.location)
    groups = [
        list(group) for _, group in itertools.groupby(rows, key=lambda row: row["cell"])
    ]
    assert len(groups) == len({row["cell"] for row in rows})
    assert all(
        a["id"] < b["id"] for group in groups for a, b in itertools.pairwise(group)
    )


def test_batch_job_overwrites_tables_and_returns_report(spark, odd_dir, store):
    store.points.overwrite(read_dataset(spark, odd_dir, "particles"))
    store.index.overwrite(read_dataset(spark, odd_dir, "stored_index"))
    raw_points = read_dataset(spark, odd_dir, "raw_points")
    report = indexing.index_reports(raw_points, store, capacity=50)

    rejected = read_output(spark, store.quarantine)
    ids = sorted(
        {row.id for row in raw_points.join(rejected, "seq", "left_anti").collect()}
    )
    assert {row.reason for row in rejected.collect()} == {
        "null_id",
        "null_coordinate",
        "not_finite",
    }
    assert sorted(collect_cells_by_id(store.index.read())) == ids
    assert_clustered_by_cell_sorted_by_id(store.index)
    assert dict(report.row_counts.collect()) == {"points": len(ids), "index": len(ids)}
    assert [row.id for row in report.sample_points.collect()] == ids[:5]
    summaries = {row.measure: row for row in report.summaries.collect()}
    assert summaries["depth"].n == summaries["occupancy"].total == len(ids)


def test_batch_job_recovers_from_task_failures(spark, points, store):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up executor loss")

    raw_points = points.selectExpr("*", "id AS seq")
    indexing.index_reports(
        raw_points.mapInArrow(fail_first_attempt, raw_points.schema), store, capacity=20
    )
    expected = brute_force.bottom_up(generate_skewed_cloud(900), 20, 4)
    assert collect_cells_by_id(store.index.read()) == dict(enumerate(expected))


def test_unreadable_input_leaves_store_unchanged(points, store):
    indexing.index_reports(points, store)
    files_before = list_data_files(store.points.location), list_data_files(
        store.index.location
    )
    failing_df = points.selectExpr(
        "id", "if(id < 899, x, raise_error('made-up damage')) x", "y", "z"
    )
    with pytest.raises(PySparkException, match="made-up damage"):
        indexing.index_reports(failing_df, store)
    assert (
        list_data_files(store.points.location),
        list_data_files(store.index.location),
    ) == files_before


def test_generated_index_is_consistent_with_stored_coordinates(store):
    indexing.index_generated(store, size=10_000, seed=3, capacity=40)
    index = store.index.read().toPandas()
    assert sorted(index["id"]) == list(range(10_001))
    positions = index[["x", "y", "z"]].to_numpy(dtype=float)
    assert list(index["cell"]) == brute_force.bottom_up(positions, 40, 5)


def test_batch_job_supports_catalog_tables(spark, store):
    catalog_store = replace(
        store,
        points=CatalogTable(spark, "clouds.points", POINTS_LAYOUT, "USING orc"),
        index=CatalogTable(spark, "clouds.point_index", INDEX_LAYOUT, "USING orc"),
    )
    indexing.index_generated(catalog_store, size=900, seed=1)
    for target in (catalog_store, store):
        indexing.index_generated(target, size=400, capacity=10)
    assert sorted(catalog_store.index.read().collect()) == sorted(
        store.index.read().collect()
    )


def test_builders_quarantine_rejected_rows(spark, odd_dir, tmp_path):
    raw_points = read_dataset(spark, odd_dir, "raw_points")
    index = indexing.index_with_quarantine(raw_points, index_adaptive, str(tmp_path))
    assert (
        0 < read_output(spark, tmp_path).count() == raw_points.count() - index.count()
    )


@pytest.mark.parametrize("fatal_commit", [4, 5, 7, 9, 10, 11])
def test_rebuild_resumes_after_commit_failure(
    spark, points, store, dying_commit, fatal_commit
):
    store.index.overwrite(points.selectExpr("'old' AS cell", "*"))
    expected = dict(enumerate(brute_force.bottom_up(generate_skewed_cloud(900), 30, 4)))
    with dying_commit(fatal_commit), pytest.raises(OSError):
        rebuild_index(points, store.index, 30, n_parts=3)
    assert collect_cells_by_id(store.index.read()) in (
        dict.fromkeys(range(900), "old"),
        expected,
    )

    table = KeyedTable(spark, store.index.location, INDEX_LAYOUT)
    assert rebuild_index(points, table, 30, n_parts=3)
    assert collect_cells_by_id(read_output(spark, table.location)) == expected
    assert_clustered_by_cell_sorted_by_id(table)


def test_resumed_rebuild_reuses_tree_and_completed_partitions(
    points, store, monkeypatch
):
    assert not rebuild_index(points, store.index, 30, max_parts=2)
    completed_files = set(list_data_files(f"{store.index.location}-draft"))
    monkeypatch.delattr(Octree, "grow")
    assert not rebuild_index(points, store.index, 30, max_parts=1)
    assert completed_files < set(list_data_files(f"{store.index.location}-draft"))
    assert rebuild_index(points, store.index, 30)
    assert store.index.read().count() == 900


def test_rebuild_restarts_when_points_change(spark, points, store):
    assert not rebuild_index(points, store.index, 30, max_parts=2)
    new_positions = generate_skewed_cloud(900, seed=5)
    assert rebuild_index(
        spark.createDataFrame(numbered(new_positions), POINT_SCHEMA), store.index, 30
    )
    assert collect_cells_by_id(store.index.read()) == dict(
        enumerate(brute_force.bottom_up(new_positions, 30, 4))
    )


def test_merges_are_idempotent(spark, odd_dir, store, tmp_path):
    particles = read_dataset(spark, odd_dir, "particles")
    cdc_target = KeyedTable(
        spark, str(tmp_path / "changed"), upkeep.CHANGED_POINTS_LAYOUT
    )
    cdc_target.overwrite(particles.selectExpr("*", "NULL AS change_id"))
    store.points.overwrite(particles)
    store.index.overwrite(read_dataset(spark, odd_dir, "stored_index"))
    snapshots = []
    for _ in range(2):
        indexing.upsert_valid_points(read_dataset(spark, odd_dir, "raw_points"), store)
        indexing.save_index(particles, store.index)
        changes = read_dataset(spark, odd_dir, "particle_changes")
        upkeep.apply_changes(changes, cdc_target, str(tmp_path / "ignored"))
        snapshots.append(
            [
                sorted(map(str, t.read().collect()))
                for t in (store.points, store.index, cdc_target)
            ]
        )
    assert snapshots[0] == snapshots[1]
    assert_clustered_by_cell_sorted_by_id(store.index)
    assert {
        row.is_removal for row in read_output(spark, tmp_path / "ignored").collect()
    } == {False}


def test_incremental_splits_and_merges_match_full_rebuild(
    spark, points, tmp_path, either_limits
):
    positions = dict(enumerate(generate_skewed_cloud(900).tolist()))
    live_index = LiveIndex(spark, str(tmp_path), 20, 6)
    live_index.build(points)
    clustered_upserts = {
        id_: [0.01 + id_ / 2**16, 0.01, 0.01] for id_ in range(850, 950)
    }
    for changes in (clustered_upserts, dict.fromkeys(range(15, 950))):
        before = collect_cells_by_id(live_index.index.read())
        rows = [(id_, *(position or [None] * 3)) for id_, position in changes.items()]
        cell_changes = live_index.update(
            materialize_with_count(spark.createDataFrame(rows, POINT_SCHEMA))
        )
        positions = {
            id_: position for id_, position in (positions | changes).items() if position
        }
        after = dict(
            zip(positions, brute_force.assign_cells_top_down(positions.values(), 20, 6))
        )
        assert (
            collect_cells_by_id(live_index.index.read())
            == collect_cells_by_id(live_index.cells.read())
            == after
        )
        assert dict(live_index.leaves.read().collect()) == Counter(after.values())
        transitions = [(id_, before.get(id_), after.get(id_)) for id_ in before | after]
        assert set(map(tuple, cell_changes.collect())) == {
            row for row in transitions if row[1] != row[2]
        }
        assert_clustered_by_cell_sorted_by_id(live_index.index)


def test_update_reads_only_affected_partitions(spark, tmp_path, tight_limits):
    positions = np.vstack([[0.01] * 3, np.random.default_rng(0).random((4000, 3))])
    live_index = LiveIndex(spark, str(tmp_path), 20, 6)
    live_index.build(spark.createDataFrame(numbered(positions), POINT_SCHEMA))
    affected_partition, *other_partitions = live_index.index.labels()
    for partition in other_partitions:
        for file in list_data_files(live_index.index.partition(partition).location):
            file.write_bytes(b"made-up damage")
    upserts = [(id_, 0.02, 0.02, 0.02) for id_ in [0, *range(5000, 5030)]]
    cell_changes = live_index.update(
        materialize_with_count(spark.createDataFrame(upserts, POINT_SCHEMA))
    )
    assert len(other_partitions) > 10 and cell_changes.count() >= 31
    assert (
        live_index.index.read([affected_partition]).where("cell = '000007'").count()
        == 31
    )


@pytest.mark.parametrize(
    ("builder", "cells"),
    [("adaptive", "0,70,77"), ("bounded", "0,7,7"), ("bottom_up", ",70,77")],
)
def test_deduplicates_and_indexes_points_without_seq_column(
    spark, store, builder, cells
):
    rows = [(1, 0.125, 0.75, 0.75), (1, 0.25, -0.0, 0.25), (1, 0.25, 0.0, 0.125)]
    rows += [(2, 0.5, 0.5, 0.5), (2, None, 0.5, 0.5), (3, 0.75, 0.75, 0.75)]
    indexing.index_reports(
        spark.createDataFrame(rows, POINT_SCHEMA), store, 1, 1, builder
    )
    expected = [(cell, *row) for cell, row in zip(cells.split(","), rows[1::2])]
    assert store.index.read().orderBy("id").collect() == expected


def test_rejects_invalid_settings_and_inputs_before_writing(points, store):
    indexing.upsert_valid_points(points, store)
    for settings in ({"builder": "sideways"}, {"max_levels": 30}, {"max_levels": -1}):
        with pytest.raises(ValueError):
            indexing.index_reports(points, store, **settings)
    with pytest.raises(ValueError, match="about to empty"):
        indexing.index_reports(store.points.read(), store)
    assert store.points.read().count() == 900


@pytest.mark.parametrize("name", builders.BUILDERS)
def test_comparison_report_reflects_builder_output(points, store, monkeypatch, name):
    def assign_single_cell(df, *_, **__):
        return df.selectExpr("'00' AS cell", "*")

    monkeypatch.setattr(builders, f"index_{name}", assign_single_cell)
    report = indexing.index_and_compare(points, store, capacity=20)
    assert (
        report.where(f"builder = '{name}' AND measure = 'occupancy'").first().highest
        == 900
    )


def test_hourly_rebuild_preserves_other_partitions(spark, odd_dir, tmp_path):
    samples = read_dataset(spark, odd_dir, "track_samples")
    table = Table(spark, str(tmp_path), upkeep.HOURLY_INDEX_LAYOUT)
    upkeep.index_tracks_hourly(samples, table)
    target_hours = ["2025-03-09T02"]
    n_rows = table.read().count()

    def list_other_files():
        return {
            file
            for file in list_data_files(tmp_path)
            if target_hours[0] not in str(file)
        }

    files_before = list_other_files()

    upkeep.index_tracks_hourly(
        samples, table, [START_TIME + timedelta(minutes=61)], capacity=5
    )
    assert files_before and list_other_files() == files_before
    assert table.read().count() == n_rows
    assert (
        table.read().where("cell != ''").count() == table.read(target_hours).count() > 0
    )
    upkeep.index_tracks_hourly(
        samples.limit(0), table, [START_TIME + timedelta(hours=1)]
    )
    assert list_other_files() == files_before and table.read(target_hours).isEmpty()


def test_tile_export_overwrites_previous_export(spark, points, tmp_path):
    exports.export_tiles(index_bounded(points, 5), str(tmp_path))
    subset_index = index_bounded(points.where("id < 200"), 30)
    manifest = exports.export_tiles(subset_index, str(tmp_path)).collect()
    assert collect_cells_by_id(
        read_output(spark, tmp_path / "tiles")
    ) == collect_cells_by_id(subset_index)
    tile_counts = Counter(
        cell[:2] for cell in collect_cells_by_id(subset_index).values()
    )
    assert {row.tile: row.n_points for row in manifest} == tile_counts
    assert {row.folder for row in manifest} == set(map(str, tmp_path.glob("tiles/*/")))
    for row in manifest:
        written = read_rows_in_file_order(row.folder)
        assert [record["tile"] for record in written] == [row.tile] * row.n_points
        assert written == sorted(
            written, key=lambda record: (record["cell"], record["id"])
        )


def test_shard_export_writes_sorted_shards_and_key_ranges(spark, points, tmp_path):
    exports.export_shards(points, str(tmp_path), n_shards=7)
    ranks = []
    for row in sorted(read_output(spark, tmp_path / "ranges").collect()):
        written = pq.read_table(tmp_path / f"shards/part={row.shard}").to_pydict()
        assert row.n_points == len(written["id"]) in (128, 129)
        assert (row.first_cell, row.last_cell) == (
            written["cell"][0],
            written["cell"][-1],
        )
        ranks += written["z_rank"]
    assert ranks == list(range(900))


@pytest.mark.parametrize("max_levels", [0, 4, 9])
def test_levels_of_detail_match_sequential_insertion(
    spark, tight_limits, tmp_path, max_levels
):
    positions = generate_skewed_cloud(3000)
    occupancy = Counter()
    expected = {}
    for id_, position in enumerate(positions):
        key = brute_force.key(position, max_levels)
        expected[id_] = next(
            (key[:d] for d in range(max_levels) if not occupancy[key[:d]]), key
        )
        occupancy[expected[id_]] += 1
    points = spark.createDataFrame(numbered(positions), POINT_SCHEMA).repartition(
        24, "id"
    )
    assert (
        collect_cells_by_id(exports.export_levels(points, str(tmp_path), 1, max_levels))
        == expected
    )
    top_levels = read_output(spark, tmp_path / "levels").where("part < 2")
    assert collect_cells_by_id(top_levels) == {
        id_: cell for id_, cell in expected.items() if len(cell) < 2
    }


def test_stored_coordinate_frame_restores_original_units(spark, tmp_path):
    lines = spark.createDataFrame(
        [("1,10,-4,2",), ("2,18,-2,3",), ("junk",)], "line_text string"
    )
    index = (
        files.index_point_lines(lines, str(tmp_path))
        .orderBy("id")
        .select("x", "y", "z")
    )
    *minima, extent, _ = read_output(spark, tmp_path / "frame").first()
    assert (np.array(index.collect()) * extent + minima).tolist() == [
        [10, -4, 2],
        [18, -2, 3],
    ]
    assert files.index_point_lines(lines.limit(1), str(tmp_path)).first() == (
        "",
        1,
        0,
        0,
        0,
    )


def test_normalization_handles_extent_that_overflows_double(spark, tmp_path):
    rows = [("1,-1.5e308,0,0",), ("2,0,0,0",), ("3,1.5e308,0,0",)]
    index = files.index_point_lines(
        spark.createDataFrame(rows, "line_text string"), str(tmp_path)
    )
    assert [row.x for row in index.orderBy("id").collect()] == [0, 0.5, 1]


def test_check_outputs_reconcile_with_input_row_counts(spark, odd_dir, tmp_path):
    raw_points, index = (
        read_dataset(spark, odd_dir, name) for name in ("raw_points", "stored_index")
    )
    checks.validate_raw_points(raw_points, str(tmp_path / "delivery"))
    counts = dict(read_output(spark, tmp_path / "delivery/status_counts").collect())
    assert sum(counts.values()) == raw_points.count()
    n_invalid = counts["null_id"] + counts["null_coordinate"] + counts["not_finite"]
    assert read_output(spark, tmp_path / "delivery/quarantine").count() == n_invalid

    checks.validate_index(index, str(tmp_path))
    counts = dict(read_output(spark, tmp_path / "status_counts").collect())
    assert sum(counts.values()) == index.count()
    checks.compact_index(index, str(tmp_path))
    assert read_output(spark, tmp_path / "quarantine").count() == counts["bad_key"]

    checks.split_index_by_capacity(index, str(tmp_path))
    within_capacity = read_output(spark, tmp_path / "fitting")
    full_cells = read_output(spark, tmp_path / "full")
    assert within_capacity.columns == full_cells.columns == index.columns
    assert {row.cell for row in full_cells.collect()} == {"65"}
    assert within_capacity.count() + full_cells.count() == index.count()


def test_cli_generate_index_and_audit(spark, odd_dir, tmp_path, capsys):
    store_args = ["--store", str(tmp_path), "--index", str(tmp_path / "other")]
    cli.main(["generate", "--size", "100", *store_args])
    assert read_output(spark, tmp_path / "other/index").count() == 101
    cli.main(["index", f"{odd_dir}/raw_points.parquet", *store_args])
    cli.main(["audit", *store_args])
    n_points = read_output(spark, tmp_path / "points").count()
    # No single octant is full, so the bottom-up builder merges them into one over-capacity root.
    assert (
        read_output(spark, tmp_path / "other/index").where("cell = ''").count()
        == n_points
        > 1000
    )
    assert f"|overfull|{n_points}|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(SystemExit):
        cli.main(["generate", "--capacity", "0", *store_args])
    assert read_output(spark, tmp_path / "other/index").count() == n_points


def test_cli_query(spark, odd_dir, tmp_path):
    cli.main(["query", "count_rows", odd_dir, "--output", str(tmp_path)])
    n_rows = read_dataset(spark, odd_dir, "stored_index").count()
    assert read_output(spark, tmp_path / "count_rows").collect() == [(n_rows,)]


def test_cli_compare_rebuild_and_export(spark, odd_dir, tmp_path):
    store_args = ["--store", str(tmp_path)]
    with pytest.raises(SystemExit):
        cli.main(["rebuild", *store_args])
    cli.main(["compare", f"{odd_dir}/raw_points.parquet", *store_args])
    cli.main(["rebuild", "--capacity", "100", *store_args])
    cli.main(["export", *store_args, str(tmp_path / "out")])
    exported = collect_cells_by_id(read_output(spark, tmp_path / "out/tiles"))
    assert exported == collect_cells_by_id(read_output(spark, tmp_path / "index"))
    assert len(set(exported.values())) > 8


def test_cli_load_and_index_text_files(spark, tmp_path):
    (tmp_path / "text").mkdir()
    # The second line is deliberately malformed.
    (tmp_path / "text/scan.csv").write_text("1,2,3,4\n2,3,four,5\n")
    cli.main(["load", str(tmp_path / "text"), str(tmp_path)])
    assert read_output(spark, tmp_path / "points").collect() == [
        ("scan.csv", 1, 2.0, 3.0, 4.0)
    ]
    bad_lines = read_output(spark, tmp_path / "quarantine").collect()
    assert bad_lines == [("scan.csv", "2,3,four,5", "bad_coordinate")]
    builder_args = ["--builder", "bounded", "--max-levels", "3"]
    cli.main(
        [
            "index",
            str(tmp_path / "points"),
            "--store",
            str(tmp_path / "store"),
            *builder_args,
        ]
    )
    assert read_output(spark, tmp_path / "store/index").drop("part").collect() == [
        ("", 1, 2, 3, 4)
    ]
