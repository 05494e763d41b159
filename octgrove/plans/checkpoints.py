"""Truncate lineage with reliable checkpoints on shared storage, which survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from octgrove.plans.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_OBSERVATION_SECONDS = 20
_SCRATCH_CHECKPOINTS: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch", default=None
)


class SizedFrame(NamedTuple):
    """A DataFrame with its row count, or a guaranteed upper bound on that count."""

    rows: DataFrame
    size: int


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="octgrove-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/work-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and return it backed by a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if (checkpoints := _SCRATCH_CHECKPOINTS.get()) is not None:
        checkpoints.append(checkpointed)
    return checkpointed


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints created within the block and leave all others intact."""
    checkpoints = []
    token = _SCRATCH_CHECKPOINTS.set(checkpoints)
    try:
        yield
    finally:
        _SCRATCH_CHECKPOINTS.reset(token)
        for df in checkpoints:
            checkpoint_file = (
                df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
            )
            if checkpoint_file.isDefined():
                folder = Folder(spark, checkpoint_file.get())
                folder.system.delete(folder.resolve(), True)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and evaluate named SQL aggregates over it in the same job."""
    observation = Observation()
    metric_cols = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    checkpointed = materialize(rows.observe(observation, *metric_cols))
    # Observed metrics arrive over the listener bus, which can drop events on a busy cluster.
    metrics_queue = SimpleQueue()
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return checkpointed, metrics_queue.get(timeout=_OBSERVATION_SECONDS)
    except Empty:
        return checkpointed, checkpointed.select(*metric_cols).first().asDict()


def materialize_with_count(rows: DataFrame) -> SizedFrame:
    """Materialize the DataFrame and count its rows in the same job."""
    rows, metrics = materialize_with_metrics(rows, size="count(*)")
    return SizedFrame(rows, metrics["size"])
