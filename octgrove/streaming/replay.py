"""Replay a static table through a streaming job, e.g. for a backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from octgrove.functions.times import epoch_seconds
from octgrove.plans.checkpoints import new_work_folder
from octgrove.plans.folders import Folder
from octgrove.streaming.base import StreamJob


def replay(
    df: DataFrame, job: StreamJob, arrival_col: str | None = None, n_deliveries: int = 3
) -> None:
    """Stream all rows through a new job in ``n_deliveries`` batches of roughly equal size.

    Rows are batched by the timestamp column ``arrival_col`` if given, and by hash otherwise. The
    query stops after each batch and resumes from its checkpoint for the next, as it would when run
    from a scheduler.
    """
    work_dir = Folder(job.spark, new_work_folder(job.spark))
    batch_col = (
        _assign_batch_by_time(df, arrival_col, n_deliveries)
        if arrival_col
        else _assign_batch_by_hash(df, n_deliveries)
    )
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        work_dir.path("waiting")
    )
    work_dir.make("inbox")
    reader = job.spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    for batch_index in range(n_deliveries):
        if work_dir.exists(f"waiting/delivery={batch_index}"):
            work_dir.rename(f"waiting/delivery={batch_index}", f"inbox/{batch_index}")
            job.start(
                reader.parquet(work_dir.path("inbox")), availableNow=True
            ).awaitTermination()


def _assign_batch_by_hash(df: DataFrame, n_deliveries: int) -> Column:
    return pmod(F.hash(*df.columns), lit(n_deliveries))


def _assign_batch_by_time(df: DataFrame, arrival_col: str, n_deliveries: int) -> Column:
    seconds = epoch_seconds(arrival_col)
    probabilities = [i / n_deliveries for i in range(1, n_deliveries)]
    quantiles = df.select(seconds.alias("seconds")).approxQuantile(
        "seconds", probabilities, 0.01
    )
    return sum(((seconds > quantile).cast("int") for quantile in quantiles), lit(0))
