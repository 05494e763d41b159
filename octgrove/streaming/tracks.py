"""Streaming jobs for trajectory samples, read in ``arrived_at`` order.

A sample is on time if it arrives at most ``allowed_lateness_minutes`` after its event time
(``sampled_at``). The watermark therefore trails the latest arrival time by that delay, and samples
behind it are *finalized*: no more on-time samples can arrive for that period. The watermark must
follow arrival time, because a future-dated sample would otherwise make on-time ones look late.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lag, lit, unix_micros

from octgrove.functions.cells import cell_key
from octgrove.functions.coordinates import AXES, per_axis
from octgrove.functions.geometry import BOUND_COLUMNS
from octgrove.functions.times import (
    MICROS_PER_SECOND,
    to_utc_instant,
    floor_to_minutes,
    epoch_seconds,
)
from octgrove.operators.regions import BoxGrid
from octgrove.operators.tracks import (
    assemble_tracks,
    cell_crossings,
    is_usable_sample,
    period_and_count_aggs,
)
from octgrove.plans.checkpoints import materialize_with_count, materialize, scratch
from octgrove.plans.concurrency import run_concurrently
from octgrove.plans.groups import deduplicate_within_batches
from octgrove.plans.joins import broadcast_if_small
from octgrove.sources.datasets import SCHEMAS
from octgrove.streaming.base import StreamJob

DEFAULT_ALLOWED_LATENESS_MINUTES = 10

_SAMPLE_SCHEMA = SCHEMAS["track_samples"]
_POSITION_SCHEMA = "id long, sampled_at timestamp_ntz, x float, y float, z float"
_STAY_SCHEMA = "box_id long, id long, first_at timestamp_ntz, last_at timestamp_ntz, n_samples long"

# Spark's watermark starts in 1970 and treats anything earlier as late, so timestamps are shifted
# forward by a whole number of days (about 30,000 years).
_WATERMARK_DAYS_AHEAD = 11_000_000
# Sentinel, in epoch seconds, that precedes every valid timestamp.
_MIN_TIMESTAMP = -(2**62)


class WindowOccupancy(StreamJob):
    """Maintains ``occupancy``: counts of distinct samples and ids per cell and time window.

    Windows are emitted while still open and updated as samples arrive. Late samples are appended
    to ``late``.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        depth: int = 3,
        window_minutes: int = 10,
        allowed_lateness_minutes: int = DEFAULT_ALLOWED_LATENESS_MINUTES,
    ):
        super().__init__(spark, location)
        self.depth = depth
        self.window_minutes = window_minutes
        self.patience_minutes = allowed_lateness_minutes
        schema = (
            "window_start timestamp_ntz, cell string, n_samples long, n_particles long"
        )
        self.occupancy = self._keyed("occupancy", schema, "window_start", "cell")
        self.late = self._log("late", _SAMPLE_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union the windowed counts with the late rows.

        The counts are watermarked on event time and the late rows on arrival time. Spark uses
        the minimum watermark, so state is only ever evicted for finalized times.
        """
        counts = self._counts(
            stream.filter(is_usable_sample() & _is_on_time(self.patience_minutes))
        )
        event_time = to_utc_instant("sampled_at", _WATERMARK_DAYS_AHEAD)
        lateness = unix_micros("came") - unix_micros(event_time)
        late_df = (
            self._with_watermark(stream, "arrived_at", "came")
            .filter(lateness > 60 * MICROS_PER_SECOND * self.patience_minutes)
            .drop("came")
        )
        return counts.unionByName(late_df, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.occupancy.upsert(batch_df.filter("cell IS NOT NULL")),
            lambda: self.late.append_once(batch_id, batch_df.filter("cell IS NULL")),
        )

    def _counts(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate samples and ids separately and sum them, as streams lack count distinct."""
        group_cols = {
            "window_start": floor_to_minutes("sampled_at", self.window_minutes),
            "cell": cell_key(self.depth),
        }
        window = F.window("taken", f"{self.window_minutes} minutes")
        # State keys are compared bitwise; adding zero normalizes -0.0 to 0.0.
        positions = valid_df.selectExpr(
            "id", "sampled_at", *per_axis("{0} + 0F AS {0}")
        )
        distinct_samples = (
            self._with_watermark(
                deduplicate_within_batches(positions), "sampled_at", "taken"
            )
            .dropDuplicates(["id", "taken", *AXES])
            .withColumns(group_cols)
            .select(
                window, *group_cols, expr("1 AS n_samples"), expr("0 AS n_particles")
            )
        )
        visits = valid_df.withColumns(group_cols).select("id", *group_cols)
        distinct_ids = (
            self._with_watermark(
                deduplicate_within_batches(visits), "window_start", "taken"
            )
            .select("*", window)
            .drop("taken")
            .dropDuplicates(["id", "window", "cell"])
            .selectExpr("window", *group_cols, "0 AS n_samples", "1 AS n_particles")
        )
        aggs = [expr(f"sum({name}) AS {name}") for name in ("n_samples", "n_particles")]
        return (
            distinct_samples.unionByName(distinct_ids)
            .groupBy("window", *group_cols)
            .agg(*aggs)
            .drop("window")
        )

    def _with_watermark(
        self, df: DataFrame, time_col: str, watermark_col: str
    ) -> DataFrame:
        # A row exactly at the watermark counts as late, hence the extra second.
        delay = f"{60 * self.patience_minutes + 1} seconds"
        shifted_time = to_utc_instant(time_col, _WATERMARK_DAYS_AHEAD)
        return df.withColumn(watermark_col, shifted_time).withWatermark(
            watermark_col, delay
        )


class _EventTimeOrderedJob(StreamJob):
    """Buffers samples in ``waiting`` until the watermark passes them, then processes them.

    Each finalized batch is later in event time than all previous ones. A sample that is late, by
    its own arrival time or because the source was out of order, goes to ``late``. Keeping state in
    tables rather than per key allows reusing the batch operators, which handle skewed ids.
    """

    def __init__(
        self, spark: SparkSession, location: str, allowed_lateness_minutes: int
    ):
        super().__init__(spark, location)
        self.patience_minutes = allowed_lateness_minutes
        self.waiting = self._carried("waiting", _POSITION_SCHEMA)
        self._clock = self._carried(
            "clock", "batch long, complete_until long, is_finished boolean"
        )
        self.late = self._log("late", _SAMPLE_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._is_finished():
            raise RuntimeError("the stream has been finished and takes no more samples")
        prev_state = self._clock.before(batch_id).first()
        prev_watermark = prev_state.complete_until if prev_state else _MIN_TIMESTAMP
        max_arrival = batch_df.select(epoch_seconds("max(arrived_at)")).first()[0]
        batch_watermark = (
            _MIN_TIMESTAMP
            if max_arrival is None
            else max_arrival - 60 * self.patience_minutes - 1
        )
        watermark = max(batch_watermark, prev_watermark)

        is_on_time = _is_on_time(self.patience_minutes)
        is_on_time &= epoch_seconds("sampled_at") >= prev_watermark
        valid_df = batch_df.filter(is_usable_sample() & is_on_time).select(
            "id", "sampled_at", *AXES
        )
        buffered_df = self.waiting.before(batch_id).unionByName(valid_df)
        is_finalized = epoch_seconds("sampled_at") < watermark
        run_concurrently(
            self.spark,
            lambda: self._settle(buffered_df.filter(is_finalized), batch_id, watermark),
            lambda: self.late.append_once(batch_id, batch_df.filter(~is_on_time)),
            lambda: self.waiting.after(batch_id).fill(
                buffered_df.filter(~is_finalized)
            ),
        )
        self._set_clock(batch_id, watermark)

    def finish(self) -> None:
        """Flush the remaining buffered samples once the stream has ended permanently."""
        if not self._is_finished():
            batch_id = (
                max((state.batch for state in self._clock_readings()), default=-1) + 1
            )
            with scratch(self.spark):
                self._settle(self.waiting.before(batch_id), batch_id, None)
            self._set_clock(batch_id, None)

    def _is_finished(self) -> bool:
        return any(state.is_finished for state in self._clock_readings())

    def _clock_readings(self) -> list[Row]:
        return self._clock.before(0).union(self._clock.before(1)).collect()

    def _set_clock(self, batch_id: int, watermark: int | None) -> None:
        state_cols = {
            "batch": lit(batch_id),
            "complete_until": lit(watermark),
            "is_finished": lit(watermark is None),
        }
        self._clock.after(batch_id).fill(
            self.spark.range(0, 1, 1, 1).withColumns(state_cols)
        )

    @abstractmethod
    def _settle(self, samples: DataFrame, batch_id: int, watermark: int | None) -> None:
        """Process finalized samples. ``watermark`` is in epoch seconds, or None at end of stream."""


class CellCrossings(_EventTimeOrderedJob):
    """Appends to ``crossings`` each sample whose cell differs from its id's previous sample."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        depth: int = 3,
        allowed_lateness_minutes: int = DEFAULT_ALLOWED_LATENESS_MINUTES,
    ):
        super().__init__(spark, location, allowed_lateness_minutes)
        self.depth = depth
        schema = "id long, sampled_at timestamp_ntz, from_cell string, to_cell string"
        self.crossings = self._log("crossings", schema)
        self.last_seen = self._keyed("last_seen", _POSITION_SCHEMA, "id")

    def _settle(self, samples: DataFrame, batch_id: int, watermark: int | None) -> None:
        # Pick the latest sample, breaking ties by the smallest position.
        latest = expr(
            "max_by(struct(sampled_at, x, y, z), (sampled_at, -x, -y, -z)) AS latest"
        )
        latest_positions = materialize_with_count(
            samples.groupBy("id").agg(latest).select("id", "latest.*")
        )
        stored_df = self.last_seen.read_near(latest_positions.rows)
        prev_positions = stored_df.join(
            broadcast_if_small(latest_positions), "id", "left_semi"
        )
        tracks = assemble_tracks(prev_positions.unionByName(samples))
        # Write the crossings first: they cannot be recomputed once the positions are updated.
        self.crossings.append_once(batch_id, cell_crossings(tracks, self.depth))
        if watermark is not None:
            self.last_seen.upsert(latest_positions.rows)


class BoxVisits(_EventTimeOrderedJob):
    """Sessionizes each id's samples per box into ``stays``, splitting on gaps over ``gap_seconds``.

    A stay that a later sample could still extend is kept in ``open_stays``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        boxes: DataFrame,
        gap_seconds: int = 300,
        allowed_lateness_minutes: int = DEFAULT_ALLOWED_LATENESS_MINUTES,
    ):
        super().__init__(spark, location, allowed_lateness_minutes)
        self.boxes = BoxGrid.of(boxes.select("box_id", *BOUND_COLUMNS))
        self.gap_seconds = gap_seconds
        self.stays = self._log("stays", _STAY_SCHEMA)
        self.open_stays = self._carried("open_stays", _STAY_SCHEMA)

    def _settle(self, samples: DataFrame, batch_id: int, watermark: int | None) -> None:
        partial_stays = self.open_stays.before(batch_id).unionByName(
            self._fragments(samples)
        )
        stays = self._joined_up(partial_stays)
        if watermark is not None:
            stays = materialize(stays)
            is_closed = epoch_seconds("last_at") < watermark - self.gap_seconds - 1
            self.open_stays.after(batch_id).fill(stays.filter(~is_closed))
            stays = stays.filter(is_closed)
        self.stays.append_once(batch_id, stays)

    def _fragments(self, samples: DataFrame) -> DataFrame:
        """Pre-aggregate in-box samples into ``gap_seconds`` buckets, which cannot span two stays."""
        time_bucket = floor(epoch_seconds("sampled_at") / self.gap_seconds).alias(
            "slot"
        )
        in_box_df = (
            self.boxes.points_inside(samples)
            .select("box_id", "id", "sampled_at")
            .distinct()
        )
        return (
            in_box_df.groupBy("box_id", "id", time_bucket)
            .agg(*period_and_count_aggs())
            .drop("slot")
        )

    def _joined_up(self, partial_stays: DataFrame) -> DataFrame:
        window = Window.partitionBy("box_id", "id").orderBy("first_at")
        deadline = lag("last_at").over(window) + expr(
            f"INTERVAL {self.gap_seconds} SECONDS"
        )
        return (
            partial_stays.withColumn("deadline", deadline)
            .withColumn("stay", expr("count_if(first_at > deadline)").over(window))
            .groupBy("box_id", "id", "stay")
            .agg(
                expr("min(first_at) AS first_at"),
                expr("max(last_at) AS last_at"),
                expr("sum(n_samples) AS n_samples"),
            )
        )


def _is_on_time(allowed_lateness_minutes: int) -> Column:
    return expr(
        f"arrived_at <= sampled_at + INTERVAL {allowed_lateness_minutes} MINUTES"
    )
