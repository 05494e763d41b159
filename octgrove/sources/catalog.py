"""Point and index tables in a Spark catalog, backed by a file format or a database connector."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from octgrove.plans.checkpoints import SizedFrame, materialize, scratch
from octgrove.sources.tables import TableLayout


@dataclass(frozen=True)
class CatalogTable:
    """A catalog-backed replacement for ``KeyedTable`` in the jobs that populate a store.

    ``definition`` is the part of ``CREATE TABLE`` after the column list. It names the data source
    and, for a keyed store such as a wide-column database, declares the primary key in that
    connector's syntax. ``is_keyed`` indicates that the store upserts natively on insert.
    """

    spark: SparkSession
    name: str
    layout: TableLayout
    definition: str = "USING parquet"
    is_keyed: bool = False

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> "CatalogTable":
        """Create the namespace and the table if they do not exist. Existing rows are kept."""
        if namespace := self.name.rpartition(".")[0]:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        schema_ddl = self.layout.schema
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) {self.definition}"
        )
        return self

    def truncate(self) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def read(self) -> DataFrame:
        return self.layout.conform(self.spark.table(self.name))

    def overwrite(self, rows: DataFrame | SizedFrame) -> None:
        """Replace all rows. Only a DataFrame is staged; a SizedFrame must not read this table."""
        with scratch(self.spark):
            staged_df = rows.rows if isinstance(rows, SizedFrame) else materialize(rows)
            self.truncate()
            self._insert(self.layout.conform(staged_df), overwrite=False)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows, which must have unique keys. A non-keyed table is rewritten in full."""
        rows = self.layout.conform(rows)
        if self.is_keyed or self.read().isEmpty():
            self._insert(rows, overwrite=False)
            return
        with scratch(self.spark):
            rows = materialize(rows)
            unchanged_df = self.read().join(rows, list(self.layout.key), "left_anti")
            self._insert(materialize(unchanged_df.unionByName(rows)), overwrite=True)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        columns = self.spark.table(self.name).columns
        self.layout.arrange(rows).select(*columns).write.insertInto(
            self.name, overwrite
        )
