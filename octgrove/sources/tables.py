"""Tables stored as plain Parquet directories that ``spark.read.parquet`` can read directly.

All writes use Spark's overwrite mode, on either the whole table or individual partitions. As with
any Parquet directory, a table supports one writer at a time, and a write invalidates any DataFrame
previously read from it.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from octgrove.plans.checkpoints import materialize, scratch
from octgrove.plans.folders import Folder
from octgrove.sources.datasets import SCHEMAS

PARTITION_COLUMN = "part"

_LOG = logging.getLogger(__name__)
# Name prefixes of the files and directories that Spark writes under a table's location.
_SPARK_OUTPUT_PREFIXES = (
    "part-",
    f"{PARTITION_COLUMN}=",
    "_SUCCESS",
    "_temporary",
    ".spark-staging",
)


@dataclass(frozen=True)
class TableLayout:
    """The schema, key, sort order and partitioning of a table.

    Upserts match on ``key``. Rows are sorted on write by ``order``, which defaults to the key;
    sorting requires a shuffle. ``folder`` is a SQL expression for a row's partition label, the
    string value of the partition column. Each partition can be read or overwritten independently.
    """

    schema: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    folder: str | None = None

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns by name and cast them to its types."""
        return rows.selectExpr(
            *(
                f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.fields
            )
        )

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the schema and add the partition column if the layout defines one."""
        rows = self.conform(rows)
        return (
            rows.withColumn(PARTITION_COLUMN, expr(self.folder))
            if self.folder
            else rows
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort the rows by the write order, if there is one."""
        if not (sort_cols := self.writing_order(rows)):
            return rows
        # Break ties by input partition id so that heavily duplicated keys do not cause skew.
        salted_df = rows.withColumn("_origin", spark_partition_id())
        repartitioned_df = salted_df.repartitionByRange(*sort_cols, "_origin").drop(
            "_origin"
        )
        return repartitioned_df.sortWithinPartitions(*sort_cols)

    def writing_order(self, rows: DataFrame) -> list[str]:
        return [
            *{PARTITION_COLUMN}.intersection(rows.columns),
            *(self.order or self.key),
        ]


POINTS_LAYOUT = TableLayout(SCHEMAS["particles"], key=("id",))
INDEX_LAYOUT = TableLayout(SCHEMAS["stored_index"], key=("cell", "id"))


class Table:
    """A Parquet table in its own directory. Never overwrites a directory with unrelated files."""

    def __init__(self, spark: SparkSession, location: str, layout: TableLayout):
        self.spark = spark
        self.location = location
        self.layout = layout
        self._folder = Folder(spark, location)

    def exists(self) -> bool:
        return self._folder.exists()

    def is_complete(self) -> bool:
        """Return whether the last full-table write completed successfully."""
        return self._folder.exists("_SUCCESS")

    def labels(self) -> list[str]:
        """Return the table's partition labels in sorted order."""
        entries = (name.partition("=") for name in self._folder.names())
        return [label for column, _, label in entries if column == PARTITION_COLUMN]

    def partition(self, label: str | int) -> "Table":
        """Return a single partition as a table that can be written independently."""
        layout = TableLayout(self.layout.schema, order=self.layout.order)
        return Table(
            self.spark, self._folder.path(f"{PARTITION_COLUMN}={label}"), layout
        )

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in ``labels``."""
        paths = [self.location]
        if labels is not None:
            existing_labels = sorted(set(self.labels()).intersection(labels))
            paths = [
                self._folder.path(f"{PARTITION_COLUMN}={label}")
                for label in existing_labels
            ]
        return (
            self.spark.read.schema(self.layout.schema)
            .parquet(*paths)
            .drop(PARTITION_COLUMN)
        )

    def create(self) -> Self:
        """Create the table if it does not exist. Existing rows are kept."""
        if not self.exists():
            self.truncate()
        return self

    def truncate(self) -> None:
        """Delete all rows, keeping the schema."""
        self._write_all(self.read([]))

    def fill(self, rows: DataFrame) -> None:
        """Replace all rows without staging, for results that can be recomputed after a failure."""
        self._replace(self.layout.arrange(self.layout.labelled(rows)))

    def overwrite(self, rows: DataFrame, labels: Collection[str] | None = None) -> None:
        """Overwrite the whole table, or only the partitions in ``labels``.

        The new rows are staged first, so they may be derived from this table, and a failure while
        computing them leaves the table unchanged.
        """
        with scratch(self.spark):
            staged_df = materialize(self.layout.labelled(rows))
            self._replace(
                self.layout.arrange(staged_df),
                labels,
                self._unfilled(labels, staged_df),
            )

    def _replace(
        self,
        sorted_df: DataFrame,
        labels: Collection[str] | None = None,
        labels_to_truncate: Collection[str] = (),
    ) -> None:
        if labels is None or not self.labels():
            self._write_all(sorted_df)
            if PARTITION_COLUMN in sorted_df.columns and not self.labels():
                self.truncate()
            return
        # Dynamic partition overwrite stages its own output and skips partitions with no new rows.
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location, "overwrite", PARTITION_COLUMN)
        for label in labels_to_truncate:
            self.partition(label).truncate()

    def _unfilled(self, labels: Collection[str] | None, rows: DataFrame) -> set[str]:
        """Return those ``labels`` whose partitions exist but receive none of the rows."""
        if not labels:
            return set()
        incoming_labels = {
            label for (label,) in rows.select(PARTITION_COLUMN).distinct().collect()
        }
        return set(self.labels()).intersection(labels) - incoming_labels

    def _write_all(self, rows: DataFrame) -> None:
        if unexpected_files := [
            name
            for name in self._folder.names()
            if not name.startswith(_SPARK_OUTPUT_PREFIXES)
        ]:
            raise FileExistsError(
                f"{self.location} is not a table: it holds {unexpected_files[0]}"
            )
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.location,
            "overwrite",
            PARTITION_COLUMN if PARTITION_COLUMN in rows.columns else None,
        )
        _LOG.info("wrote %s", self.location)


class AppendOnlyTable(Table):
    """An append-only table of numbered partitions, each written exactly once."""

    def truncate(self) -> None:
        self._write_all(self.read([]).withColumn(PARTITION_COLUMN, lit(0)))

    def has(self, partition_id: int) -> bool:
        return self.partition(partition_id).is_complete()

    def append_once(self, partition_id: int, rows: DataFrame) -> None:
        if not self.has(partition_id):
            self.partition(partition_id).fill(rows)


def overwrite_table(
    rows: DataFrame,
    location: str,
    order: tuple[str, ...] = (),
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows`` and read it back."""
    layout = TableLayout(rows.schema.toNullable().toDDL(), order=order, folder=folder)
    table = Table(rows.sparkSession, location, layout)
    table.fill(rows)
    return table.read()


def publish_report(rows: DataFrame, location: str) -> DataFrame:
    """Write a small report table and log its rows at INFO level."""
    report = overwrite_table(rows, location)
    if _LOG.isEnabledFor(logging.INFO):
        _LOG.info("%s: %s", location, [row.asDict() for row in report.collect()])
    return report
