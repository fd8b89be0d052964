"""Tables in a transactional format such as Iceberg, whose data files are managed by the catalog."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import all_of
from tarnhouse.operators.joins import join_null_safe
from tarnhouse.storage.catalog import create_namespace, identifier, table_location
from tarnhouse.storage.changes import CHANGE_COLUMNS
from tarnhouse.storage.shared import materialize_measured
from tarnhouse.storage.tables import Table, TableVersion


class ManagedTable(Table):
    """A table written through the catalog. The journal only records the commit history."""

    def read_version(
        self, version: TableVersion, partitions: Collection | None = None
    ) -> DataFrame:
        if version == self.current():
            df = self.read()
        else:
            as_of = f"{version.written_at}Z"
            df = self.spark.read.option("timestampAsOf", as_of).table(
                self.name.qualified
            )
        if partitions is None:
            return df
        return df.filter(_isin_null_safe(version.partition_column, partitions))

    def replace(
        self,
        df: DataFrame,
        *,
        expected_rows: int | None = None,
        properties: Mapping | None = None,
    ) -> TableVersion:
        base = self.current()
        if expected_rows is not None:
            df, row_count = materialize_measured(df)
            self._verify(row_count, expected_rows)
        create_namespace(self.spark, self.name)
        df.writeTo(self.name.qualified).using(self.table_format).createOrReplace()
        return self._commit(base, df, self._count(), properties)

    def upsert(
        self,
        upserts_df: DataFrame,
        key: Sequence[str],
        deletes_df: DataFrame | None = None,
        properties: Mapping | None = None,
    ) -> TableVersion:
        """Apply the changes in a single `MERGE INTO` and persist them for downstream tables."""
        base = self.current()
        if base is None:
            return self.replace(upserts_df, properties=properties)
        if changes := self._write_changes(upserts_df, deletes_df, base):
            df = self._scan(changes, f"{base.struct.toDDL()}, {CHANGE_COLUMNS}")
            is_delete = F.col("_leaves")
            tombstones_df = join_null_safe(
                df.filter(is_delete), df.filter(~is_delete).select(*key), key, "anti"
            )
            source_df = (
                df.filter(~is_delete)
                .union(tombstones_df.dropDuplicates(list(key)))
                .alias("change")
            )
            assignments = {
                name: F.col(identifier("change", name)) for name in upserts_df.columns
            }
            key_conditions = (
                F.col(identifier(self.name.table, k)).eqNullSafe(assignments[k])
                for k in key
            )
            merge = source_df.mergeInto(self.name.qualified, all_of(key_conditions))
            merge = (
                merge.whenMatched(is_delete).delete().whenMatched().update(assignments)
            )
            merge.whenNotMatched(~is_delete).insert(assignments).merge()
        layout = {"key": list(key), "changes": changes}
        return self._commit(base, upserts_df, self._count(), properties, **layout)

    def location(self, version: TableVersion) -> str:
        return table_location(self.spark, self.name)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_column: str,
        partition_values: Collection | None,
        *,
        base: TableVersion | None,
        properties: Mapping | None = None,
    ) -> TableVersion:
        writer = df.writeTo(self.name.qualified)
        if base and partition_values is not None:
            writer.overwrite(_isin_null_safe(partition_column, partition_values))
        else:
            create_namespace(self.spark, self.name)
            writer.using(self.table_format).partitionedBy(
                F.col(partition_column)
            ).createOrReplace()
        return self._commit(
            base, df, self._count(), properties, partition_column=partition_column
        )

    def _attach(self, version: TableVersion) -> None:
        """No-op: the write already registers the table in the catalog."""

    def _count(self) -> int:
        return self.spark.table(self.name.qualified).count()


def _isin_null_safe(column: str, values: Collection) -> Column:
    matches_non_null = F.col(column).isin(
        [value for value in values if value is not None]
    )
    return (
        matches_non_null | F.col(column).isNull()
        if None in values
        else matches_non_null
    )
