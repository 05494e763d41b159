"""Base classes for streaming jobs: storage location, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from octgrove.plans.checkpoints import is_local, scratch
from octgrove.sources.keyed import KeyedTable
from octgrove.sources.tables import AppendOnlyTable, TableLayout, Table


class StreamJob(ABC):
    """A streaming job that maintains tables under one location.

    After a failure Spark retries the unfinished micro-batch, so every write must be idempotent:
    an upsert, or a write to a partition or state table determined by the batch id. Temporary data
    that a batch writes to the shared directory is cleaned up when the batch ends.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. Kwargs go to ``writeStream.trigger``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self._handle)
        )
        with _use_default_state_config(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the native streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the job's tables. Must be idempotent."""

    def _keyed(self, name: str, schema: str, *key_cols: str) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.location}/{name}", TableLayout(schema, key_cols)
        ).create()

    def _log(self, name: str, schema: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.location}/{name}", TableLayout(schema)
        ).create()

    def _carried(self, name: str, schema: str) -> "CarriedState":
        return CarriedState(self.spark, f"{self.location}/{name}", TableLayout(schema))

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch(self.spark):
            self.write_batch(batch_df, batch_id)


class CarriedState:
    """Double-buffered state passed from one micro-batch to the next.

    Batches alternate between two tables, so a retried batch still reads its original input state.
    """

    def __init__(self, spark: SparkSession, location: str, layout: TableLayout):
        tables = (
            Table(spark, f"{location}/{parity}", layout) for parity in ("even", "odd")
        )
        self._tables = [table.create() for table in tables]

    def after(self, batch_id: int) -> Table:
        return self._tables[batch_id % 2]

    def before(self, batch_id: int) -> DataFrame:
        return self.after(batch_id - 1).read()


@contextmanager
def _use_default_state_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = {
        # State grows with the data, so store it on disk rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    if is_local(spark):
        # Each partition commits its state every batch; the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
