"""Register published files as tables and views in a Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tarnhouse.storage.layout import DEFAULT_PARTITION

# Table property that stores the publish ID a table or view was registered with.
_PUBLISH_ID_PROPERTY = "tarnhouse.publish"


@dataclass(frozen=True)
class TableName:
    catalog: str
    namespace: str
    table: str

    @property
    def qualified(self) -> str:
        return identifier(self.catalog, self.namespace, self.table)


class CatalogEntry(NamedTuple):
    """Catalog metadata for one published version of a table."""

    schema: StructType
    file_format: str
    partition_column: str | None
    location: str
    partition_paths: Sequence[str]
    stamp: str

    @property
    def definition(self) -> str:
        column = self.partition_column
        partition_clause = f" PARTITIONED BY ({identifier(column)})" if column else ""
        return f"({self.schema.toDDL()}) USING {self.file_format}{partition_clause}"


def identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_namespace(
    spark: SparkSession, name: TableName, location: str | None = None
) -> None:
    clause = f"LOCATION {_sql_string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {identifier(name.catalog, name.namespace)} {clause}"
    )


def list_tables(spark: SparkSession, catalog: str, namespace: str) -> list[TableName]:
    """List a namespace's tables. Include views only if they expose a table with pending changes."""
    if not spark.catalog.databaseExists(identifier(catalog, namespace)):
        return []
    table_types = {
        TableName(catalog, namespace, table.name): table.tableType
        for table in spark.catalog.listTables(identifier(catalog, namespace))
        if not table.isTemporary
    }
    return [
        name
        for name, table_type in table_types.items()
        if table_type != "VIEW" or get_publish_id(spark, name)
    ]


def table_location(spark: SparkSession, name: TableName) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name.qualified}").collect()
    details = {row.col_name: row.data_type for row in rows}
    return details.get("Location") or details.get("Comment", "")


def get_publish_id(spark: SparkSession, name: TableName) -> str | None:
    """Return a table's publish ID: an empty string if unset, or None if the table doesn't exist."""
    if not spark.catalog.tableExists(name.qualified):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name.qualified}").collect()).get(
        _PUBLISH_ID_PROPERTY, ""
    )


def register_external(
    spark: SparkSession, name: TableName, new: CatalogEntry, old: CatalogEntry | None
) -> None:
    """Register files as an external table, so the catalog never deletes them.

    If the `old` entry has the same definition, the table is altered in place and stays available
    to readers throughout.
    """
    table = name.qualified
    properties_clause = (
        f"TBLPROPERTIES ('{_PUBLISH_ID_PROPERTY}' = {_sql_string_literal(new.stamp)})"
    )
    if old is None or old.definition != new.definition:
        _drop_if_owned(spark, name)
        spark.sql(
            f"CREATE TABLE {table} {new.definition} LOCATION {_sql_string_literal(new.location)}"
        )
        old = new._replace(partition_paths=())
    elif old.location != new.location:
        spark.sql(
            f"ALTER TABLE {table} SET LOCATION {_sql_string_literal(new.location)}"
        )
    old_partitions, new_partitions = (
        dict(map(_partition_clauses, entry.partition_paths)) for entry in (old, new)
    )
    if added := [
        f"{spec} {new_partitions[spec]}"
        for spec in new_partitions.keys() - old_partitions.keys()
    ]:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
    for spec in old_partitions:
        if spec not in new_partitions:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {spec}")
        elif old_partitions[spec] != new_partitions[spec]:
            spark.sql(f"ALTER TABLE {table} {spec} SET {new_partitions[spec]}")
    spark.sql(f"ALTER TABLE {table} SET {properties_clause}")


def register_view(
    spark: SparkSession, name: TableName, query: str, entry: CatalogEntry
) -> None:
    """Register a query as a view. Views have no location, so the comment stores the data path."""
    _drop_if_owned(spark, name, keep_view=True)
    clauses = f"COMMENT {_sql_string_literal(entry.location)} TBLPROPERTIES ('{_PUBLISH_ID_PROPERTY}' = {_sql_string_literal(entry.stamp)})"
    spark.sql(f"CREATE OR REPLACE VIEW {name.qualified} {clauses} AS {query}")


def _drop_if_owned(
    spark: SparkSession, name: TableName, keep_view: bool = False
) -> None:
    table = name.qualified
    if not spark.catalog.tableExists(table):
        return
    table_type = spark.catalog.getTable(table).tableType
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {table}")
    elif table_type != "VIEW" or not get_publish_id(spark, name):
        raise ValueError(
            f"{table} is taken by a table or view that this lakehouse didn't make"
        )
    elif not keep_view:
        spark.sql(f"DROP VIEW {table}")


def _partition_clauses(path: str) -> tuple[str, str]:
    column, _, value = path.rpartition("/")[2].partition("=")
    literal = (
        "NULL" if value == DEFAULT_PARTITION else _sql_string_literal(unquote(value))
    )
    return (
        f"PARTITION ({identifier(column)} = {literal})",
        f"LOCATION {_sql_string_literal(path)}",
    )


def _sql_string_literal(value: str) -> str:
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
