"""Lakehouse layout: a Raw zone, a warehouse of layered tables and a metadata area."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.temporal import timestamp
from tarnhouse.storage.catalog import TableName
from tarnhouse.storage.files import Folder, unique_name
from tarnhouse.storage.managed_tables import ManagedTable
from tarnhouse.storage.raw_zone import RawZone
from tarnhouse.storage.shared import get_checkpoint_dir
from tarnhouse.storage.tables import Table

# The layers; each is a namespace in the catalog.
RAW_SOURCES = "raw_sources"
STAGING = "staging"
SILVER = "silver"
MARTS = "marts"
QUARANTINE = "quarantine"
METADATA = "metadata"
TABLE_LAYERS = (RAW_SOURCES, SILVER, MARTS, QUARANTINE, METADATA)

SESSION_CATALOG = "spark_catalog"
_FILE_FORMATS = ("parquet", "orc")


class Lakehouse:
    """A lakehouse stored in `raw/`, `warehouse/` and `metadata/` under one root directory.

    `raw_root` overrides the Raw zone location. `prefix` is prepended to every namespace so that
    several lakehouses can share a catalog. All state is persisted, so a new process that opens
    the same root sees the same tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        raw_root: str | None = None,
        catalog: str | None = SESSION_CATALOG,
        table_format: str = "parquet",
        prefix: str = "",
    ):
        if catalog != SESSION_CATALOG and not spark.conf.get(
            f"spark.sql.catalog.{catalog}", None
        ):
            raise ValueError(
                f"Tables need a catalog, and none is configured as {catalog!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root)
        self.raw = RawZone(spark, raw_root or f"{self.root.path}/raw")
        self.catalog = catalog
        self.table_format = table_format
        self.prefix = prefix
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared directory, with a unique namespace prefix."""
        name = f"scratch_{unique_name()}"
        return cls(spark, f"{get_checkpoint_dir(spark)}/{name}", prefix=f"{name}_")

    def reopened(self) -> Lakehouse:
        """Return a new instance of this lakehouse with no cached state, as after a restart."""
        return Lakehouse(
            self.spark,
            self.root.path,
            raw_root=self.raw.path,
            catalog=self.catalog,
            table_format=self.table_format,
            prefix=self.prefix,
        )

    def namespace(self, layer: str) -> str:
        return self.prefix + layer

    def folder(self, layer: str) -> Folder:
        return self.root / (METADATA if layer == METADATA else f"warehouse/{layer}")

    def table(self, layer: str, name: str) -> Table:
        if (layer, name) not in self._tables:
            table_cls = Table if self.table_format in _FILE_FORMATS else ManagedTable
            identifier = TableName(self.catalog, self.namespace(layer), name)
            self._tables[layer, name] = table_cls(
                identifier, self.folder(layer), self.table_format
            )
        return self._tables[layer, name]

    def tables(self, layer: str) -> list[Table]:
        """List the layer's published tables from storage."""
        candidates = (
            self.table(layer, name) for name in self.folder(layer).names("[^_.]*")
        )
        return [table for table in candidates if table.current()]

    def attach(self, *layers: str) -> None:
        """Register the layers' published tables in the catalog so they can be queried with SQL.

        A session without a metastore starts with an empty catalog.
        """
        for layer in layers or TABLE_LAYERS:
            for table in self.tables(layer):
                table.attach()

    def publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its published rows."""
        table = self.table(layer, name)
        table.replace(df)
        return table.read()

    def keep_for_run(
        self, run_id: str, checked_at: datetime, name: str, df: DataFrame
    ) -> None:
        """Add a run's rows to a persistent metadata table. A rerun overwrites only its own rows."""
        timestamped_df = df.withColumn("checked_at", timestamp(checked_at))
        self.table(METADATA, name).put(timestamped_df, "run_id", run_id)


def publish(df: DataFrame, layer: str, name: str, lake: Lakehouse | None) -> DataFrame:
    """Publish a job's result to `lake`, or to a scratch lakehouse if `lake` is None."""
    return (lake or Lakehouse.scratch(df.sparkSession)).publish(layer, name, df)
