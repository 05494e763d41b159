"""Test streaming jobs, including recovery by a new job instance after a mid-batch failure."""

from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from octgrove.plans.checkpoints import get_shared_folder
from octgrove.queries import streams
from octgrove.sources.datasets import SCHEMAS, read_dataset
from octgrove.streaming.points import FullCells, IndexUpkeep, PointUpserts
from octgrove.streaming.replay import replay
from octgrove.streaming.tracks import BoxVisits, CellCrossings, WindowOccupancy
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import POINT_SCHEMA, START_TIME, numbered, generate_skewed_cloud


class StreamCase(NamedTuple):
    job: type
    dataset: str
    output: str
    statement: str
    commits_per_batch: int


STREAM_CASES = [
    StreamCase(
        PointUpserts, "raw_points", "points", streams.STREAM_UPSERT_POINTS_SQL, 2
    ),
    StreamCase(
        IndexUpkeep, "particle_changes", "index", streams.STREAM_INDEX_UPKEEP_SQL, 7
    ),
    StreamCase(FullCells, "raw_points", "full_cells", streams.STREAM_FULL_CELLS_SQL, 2),
    StreamCase(
        WindowOccupancy,
        "track_samples",
        "occupancy",
        streams.STREAM_WINDOW_OCCUPANCY_SQL,
        2,
    ),
    StreamCase(
        CellCrossings,
        "track_samples",
        "crossings",
        streams.STREAM_CELL_CROSSINGS_SQL,
        5,
    ),
    StreamCase(BoxVisits, "track_samples", "stays", streams.STREAM_BOX_VISITS_SQL, 5),
]


@pytest.mark.parametrize("case", STREAM_CASES, ids=lambda case: case.job.__name__)
def test_recovery_from_each_commit_failure_is_exactly_once_and_leaks_no_checkpoints(
    spark, odd_dir, tmp_path, dying_commit, case
):
    def create_job():
        extra_args = (
            [read_dataset(spark, odd_dir, "search_boxes")]
            if case.job is BoxVisits
            else []
        )
        return case.job(spark, str(tmp_path / "job"), *extra_args)

    def run_available_now(job):
        stream_df = spark.readStream.schema(SCHEMAS[case.dataset]).parquet(
            str(tmp_path / "inbox")
        )
        checkpoint_dir = Path(urlparse(get_shared_folder(spark)).path)
        paths_before = set(checkpoint_dir.iterdir())
        job.start(stream_df, availableNow=True).awaitTermination()
        assert set(checkpoint_dir.iterdir()) == paths_before

    source = pq.read_table(f"{odd_dir}/{case.dataset}.parquet")
    if case.dataset == "track_samples":
        source = source.sort_by("arrived_at")
    job, batch_size = create_job(), len(source) // (case.commits_per_batch + 1) + 1
    if case.job is IndexUpkeep:
        job.begin_with(read_dataset(spark, odd_dir, "particles"))
    (tmp_path / "inbox").mkdir()
    for batch_id in range(case.commits_per_batch + 1):
        pq.write_table(
            source.slice(batch_id * batch_size, batch_size),
            tmp_path / "inbox" / f"{batch_id}.parquet",
        )
        if batch_id:
            with dying_commit(batch_id), pytest.raises(
                StreamingQueryException, match="made-up"
            ):
                run_available_now(job)
        run_available_now(job := create_job())
    if case.job in (CellCrossings, BoxVisits):
        with dying_commit(2), pytest.raises(OSError):
            job.finish()
        job.finish()

    output_df = getattr(job, case.output).read().drop("batch")
    assert_same_rows(output_df.toArrow(), run_sql(case.statement, odd_dir))
    if case.dataset == "track_samples":
        late_samples_sql = "SELECT * FROM track_samples WHERE arrived_at > sampled_at + INTERVAL 10 MINUTES"
        assert_same_rows(job.late.read().toArrow(), run_sql(late_samples_sql, odd_dir))
    if case.job is PointUpserts:
        assert (
            job.quarantine.read().filter("reason = 'null_id'").count()
            == source["id"].null_count
        )


def test_stale_update_does_not_restore_deleted_particle(spark, tmp_path):
    job = IndexUpkeep(spark, str(tmp_path))
    job.begin_with(spark.createDataFrame([(1, 0.5, 0.5, 0.5)], SCHEMAS["particles"]))
    row_counts = []
    for batch_id, (is_delete, minute) in enumerate([(True, 5), (False, 4), (False, 6)]):
        change = (
            batch_id,
            1,
            is_delete,
            0.25,
            0.25,
            0.25,
            START_TIME + timedelta(minutes=minute),
        )
        job.write_batch(
            spark.createDataFrame([change], SCHEMAS["particle_changes"]), batch_id
        )
        row_counts.append(job.index.read().count())
    assert row_counts == [0, 0, 1]


def test_crossings_are_emitted_incrementally(spark, data_dir, tmp_path):
    samples_df = read_dataset(spark, data_dir, "track_samples")
    job = CellCrossings(spark, str(tmp_path))
    replay(samples_df, job, "arrived_at", n_deliveries=2)
    n_final = len(run_sql(streams.STREAM_CELL_CROSSINGS_SQL, data_dir))
    assert job.crossings.read().count() > 0.9 * n_final
    assert job.waiting.after(1).read().count() < 0.1 * samples_df.count()
    job.finish()
    with pytest.raises(RuntimeError, match="finished"):
        job.write_batch(samples_df, 2)


def test_sample_behind_watermark_does_not_change_finalized_output(spark, tmp_path):
    job = CellCrossings(spark, str(tmp_path))
    for batch_id, (minute, x) in enumerate([(0, 0.1), (60, 0.1), (5, 0.9)]):
        timestamp = START_TIME + timedelta(minutes=minute)
        batch_df = spark.createDataFrame(
            [(1, timestamp, x, 0.5, 0.5, timestamp)], SCHEMAS["track_samples"]
        )
        job.write_batch(batch_df, batch_id)
    job.finish()
    assert (job.crossings.read().count(), job.late.read().count()) == (0, 1)


def test_windows_before_unix_epoch_are_counted(spark, tmp_path):
    timestamps = [
        datetime(1969, 12, 31, 23, 30) + timedelta(minutes=n) for n in range(60)
    ]
    rows = [(1, timestamp, 0.5, 0.5, 0.5, timestamp) for timestamp in timestamps]
    job = WindowOccupancy(spark, str(tmp_path))
    replay(spark.createDataFrame(rows, SCHEMAS["track_samples"]), job, "arrived_at")
    actual = job.occupancy.read().select("window_start", "n_samples").collect()
    assert dict(actual) == dict.fromkeys(timestamps[::10], 10)


def test_cell_counts_accumulate_across_batches_at_every_depth(
    spark, tmp_path, tight_limits
):
    positions = generate_skewed_cloud(900)
    job = FullCells(spark, str(tmp_path), 20, 5)
    for batch_id, end in enumerate([15, 300, 900]):
        rows = numbered(positions[[0, 15, 300][batch_id] : end])
        job.write_batch(spark.createDataFrame(rows, POINT_SCHEMA), batch_id)
        cell_counts = brute_force.count_points_per_cell(
            brute_force.key(position, 5) for position in positions[:end]
        )
        actual = job.full_cells.read().select("cell", "n_points").collect()
        assert dict(actual) == {cell: n for cell, n in cell_counts.items() if n > 20}
