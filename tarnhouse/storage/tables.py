"""Versioned tables with atomic publishing.

Overwriting a file-based table in place loses its data if the write fails. Each version is
therefore written to a new directory and committed to the table's journal before the catalog entry
is updated to point to it. Earlier versions remain readable until their files expire.
"""

from __future__ import annotations

import threading
import zlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tarnhouse.functions.keys import null_to_empty
from tarnhouse.operators.screens import BloomFilter, build_conflict_filter
from tarnhouse.session import create_local_dataframe
from tarnhouse.storage import catalog
from tarnhouse.storage.catalog import TableName
from tarnhouse.storage.changes import (
    CHANGE_COLUMNS,
    build_change_rows,
    merge_on_read_sql,
)
from tarnhouse.storage.files import Folder, escape_glob, unique_name
from tarnhouse.storage.journal import Journal
from tarnhouse.storage.layout import (
    rebalance_by_partition,
    codec,
    partition_folder,
    scan_partitioned,
    write_partitioned,
)

# Compact once pending changes exceed this fraction of the base rows, which bounds write
# amplification. Large sets of inserts with new keys add no merge cost on read, so they count
# toward the threshold only when their directories have to be merged anyway.
_COMPACTION_RATIO = 0.5
_MAX_PENDING_FOLDERS = 16
# Up to this many pending changes are broadcast, which avoids shuffling the base rows.
_SMALL_CHANGE_THRESHOLD = 2000


class TableNotPublishedError(LookupError):
    pass


class RowCountError(RuntimeError):
    """The written files have an unexpected row count, so they were not committed."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one published version of a table."""

    sequence_no: int
    written_at: str
    row_count: int
    schema: dict
    table_format: str
    properties: dict
    partition_column: str | None = None
    # Row count per directory, keyed by path relative to the table's data directory.
    folders: dict[str, int] = field(default_factory=dict)
    # Upserts only: the merge key, this version's change directory, and all uncompacted ones.
    key: list[str] | None = None
    changes: dict[str, int] = field(default_factory=dict)
    pending: dict[str, int] = field(default_factory=dict)

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)


class Table:
    """A versioned table backed by Parquet or ORC files."""

    def __init__(self, name: TableName, layer_folder: Folder, table_format: str):
        self.spark = layer_folder.spark
        self.name = name
        self.table_format = table_format
        # Dropping a namespace deletes its directory, so keep it separate from the table data.
        self._namespace_path = f"{layer_folder.path}/_namespace"
        self._data_path = f"{layer_folder.path}/{name.table}/data"
        self._journal = Journal(layer_folder / f"{name.table}/journal")
        self._attached_no = 0
        self._attaching = threading.Lock()
        self._last_screen: tuple[tuple, BloomFilter] | None = None
        self._screening = threading.Lock()

    def current(self) -> TableVersion | None:
        entry = self._journal.latest()
        return TableVersion(**entry) if entry else None

    def versions(self, after: int = 0) -> list[TableVersion]:
        return [TableVersion(**entry) for entry in self._journal.entries(after)]

    def has_applied(self, batch_id: str) -> bool:
        """Check the latest version's `batch` property, since only the last batch is replayed."""
        version = self.current()
        return version is not None and version.properties.get("batch") == batch_id

    def read(self) -> DataFrame:
        """Read the current version by qualified name, restoring its catalog entry if missing."""
        version = self._published()
        self._attach(version)
        if version.pending:
            # Equivalent to reading the catalog view, but avoids schema inference.
            return self.read_version(version)
        return _restore_published_schema(self.spark.table(self.name.qualified), version)

    def read_version(
        self, version: TableVersion, partitions: Collection | None = None
    ) -> DataFrame:
        """Read a specific version, optionally pruned to the given partition values."""
        folders = (
            version.folders
            if partitions is None
            else _get_partition_dirs(version, partitions)
        )
        df = _restore_published_schema(
            self._scan(folders, version.struct, version.table_format), version
        )
        if not version.pending:
            return df
        merge_sql = merge_on_read_sql("{stored}", "{changes}", df.columns, version.key)
        changes_df = self._pending_rows(version)
        conflict_filter = self._conflicts(version)
        if conflict_filter is None:
            return self.spark.sql(merge_sql, stored=df, changes=changes_df)
        (matched_df, unchanged_df), (changes_df, unmatched_df) = conflict_filter.split(
            df
        ), conflict_filter.split(changes_df)
        inserts_df = unmatched_df.filter("not _leaves").select(df.columns)
        return unchanged_df.union(inserts_df).union(
            self.spark.sql(merge_sql, stored=matched_df, changes=changes_df)
        )

    def read_changes(self, upserts: Sequence[TableVersion]) -> DataFrame:
        """Return the rows upserted or deleted by the given upsert versions."""
        schema = upserts[-1].struct
        folders = [folder for version in upserts for folder in version.changes]
        return self._scan(folders, schema).select(*schema.names)

    def read_upsert(self, version: TableVersion) -> tuple[DataFrame, DataFrame]:
        """Return one version's upserted rows and the rows it explicitly marked for deletion."""
        df = self._pending_rows(replace(version, pending=version.changes))
        columns = version.struct.names
        return df.filter("not _leaves").select(*columns), df.filter("_leaves").select(
            *columns
        )

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the table as of a UTC timestamp."""
        versions = [
            v
            for v in self.versions()
            if datetime.fromisoformat(v.written_at) <= timestamp
        ]
        if not versions:
            raise TableNotPublishedError(
                f"{self.name.qualified} was not yet published at {timestamp}"
            )
        return self.read_version(versions[-1])

    def replace(
        self,
        df: DataFrame,
        *,
        expected_rows: int | None = None,
        properties: Mapping | None = None,
    ) -> TableVersion:
        """Overwrite the table's data and schema with `df` (full refresh)."""
        base = self.current()
        folders = self._write(df, self.table_format)
        self._verify(row_count := sum(folders.values()), expected_rows)
        return self._commit(base, df, row_count, properties, folders=folders)

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        deletes_df: DataFrame | None = None,
        properties: Mapping | None = None,
    ) -> TableVersion:
        """Delete rows matching a key in `updates_df` or `deletes_df`, then insert `updates_df`.

        Only the changes are written. Until compaction, the catalog entry is a merge-on-read view.
        """
        base = self.current()
        if base is None:
            return self.replace(updates_df, properties=properties)
        changes = self._write_changes(updates_df, deletes_df, base)
        layout = {
            "folders": base.folders,
            "pending": base.pending | changes,
            "key": list(key_columns),
        }
        if exceeds_folder_limit := len(layout["pending"]) > _MAX_PENDING_FOLDERS:
            pending_df = self._scan(
                layout["pending"], f"{base.struct.toDDL()}, {CHANGE_COLUMNS}"
            )
            layout["pending"] = self._write(
                pending_df.drop("publish").hint("rebalance")
            )
        staged_version = replace(base, **layout)
        threshold = _COMPACTION_RATIO * sum(base.folders.values())
        merged_df = self.read_version(staged_version).select(updates_df.columns)
        should_compact = sum(staged_version.pending.values()) > threshold
        if (
            should_compact
            and not exceeds_folder_limit
            and (conflict_filter := self._conflicts(staged_version))
        ):
            should_compact = (
                conflict_filter.caught(self._pending_rows(staged_version)).count()
                > threshold
            )
        if should_compact or base.partition_column:
            layout |= {
                "folders": self._write(merged_df, self.table_format),
                "pending": {},
            }
            row_count = sum(layout["folders"].values())
        else:
            row_count = merged_df.count() if changes else base.row_count
        return self._commit(
            base, merged_df, row_count, properties, changes=changes, **layout
        )

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        values: Collection | None,
        *,
        base: TableVersion | None,
        properties: Mapping | None = None,
    ) -> TableVersion:
        """Overwrite the partitions in `values` (all if None), reusing the other partitions' files.

        A listed partition with no rows in `df` is dropped. `base` is the version the change was
        computed from; the commit is rejected if another version has been published since.
        Each task writes one file per partition value it holds; see `layout.rebalance_by_partition`.
        """
        folders = {}
        if base and values is not None:
            if base.partition_column != column or base.schema != _stored_schema(df):
                raise ValueError(
                    f"{self.name.qualified} has another layout; replace it in full"
                )
            replaced = _get_partition_dirs(base, values)
            folders = {
                path: count
                for path, count in base.folders.items()
                if path not in replaced
            }
        written = self._write_partitions(df, column)
        if values is not None:
            unexpected = set(map(_basename, written)) - {
                partition_folder(column, v) for v in values
            }
            if unexpected:
                raise ValueError(
                    f"Rows lie outside the partitions to replace: {sorted(unexpected)}"
                )
        folders |= written
        return self._commit(
            base,
            df,
            sum(folders.values()),
            properties,
            partition_column=column,
            folders=folders,
        )

    def put(self, df: DataFrame, column: str, value: str | int) -> TableVersion:
        """Write one run or batch to a persistent table, overwriting only its own partition."""
        partition_df = rebalance_by_partition(
            df.withColumn(column, F.lit(value)), [column]
        )
        return self.replace_partitions(
            partition_df, column, [value], base=self.current()
        )

    def attach(self) -> None:
        """Ensure that the catalog entry points to the current version's files."""
        self._attach(self._published())

    def expirable_folders(self, keep_versions: int) -> list[str]:
        """List directories used only by older versions, for storage retention rules to delete."""
        if keep_versions < 1:
            raise ValueError("The current version cannot expire")
        versions = self.versions()
        all_folders, retained_folders = (
            {folder for v in subset for folder in v.folders | v.changes | v.pending}
            for subset in (versions, versions[-keep_versions:])
        )
        return [
            f"{self._data_path}/{folder}"
            for folder in sorted(all_folders - retained_folders)
        ]

    def has_changes_of(self, upserts: Sequence[TableVersion]) -> bool:
        """Return whether all the given versions are upserts whose change files have not expired."""
        data_folder = Folder(self.spark, self._data_path)
        return all(
            version.key and all(map(data_folder.has, version.changes))
            for version in upserts
        )

    def location(self, version: TableVersion) -> str:
        if version.partition_column or version.pending:
            return self._data_path
        return f"{self._data_path}/{next(iter(version.folders))}"

    def _pending_rows(self, version: TableVersion) -> DataFrame:
        schema = StructType.fromDDL(f"{version.struct.toDDL()}, {CHANGE_COLUMNS}")
        return self._scan(version.pending, schema)

    def _conflicts(self, version: TableVersion) -> BloomFilter | None:
        """Return a Bloom filter of duplicate keys in base and pending rows; None if few changes."""
        if sum(version.pending.values()) <= _SMALL_CHANGE_THRESHOLD:
            return None
        cache_key = version.folders, version.pending, version.key
        with self._screening:
            if self._last_screen is None or self._last_screen[0] != cache_key:
                base_df = self.read_version(replace(version, pending={}))
                conflict_filter = build_conflict_filter(
                    base_df, self._pending_rows(version), version.key
                )
                self._last_screen = cache_key, conflict_filter
            return self._last_screen[1]

    def _scan(
        self,
        folders: Collection[str],
        schema: StructType | str,
        file_format: str = "parquet",
    ) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], schema.toDDL())
        paths = [escape_glob(f"{self._data_path}/{folder}") for folder in folders]
        return scan_partitioned(self.spark, self._data_path, paths, schema, file_format)

    def _write(self, df: DataFrame, file_format: str = "parquet") -> dict[str, int]:
        folder = _new_publish_dir()
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        compression = codec(self.spark, file_format)
        observed_df.write.save(
            f"{self._data_path}/{folder}", file_format, compression=compression
        )
        return {folder: observation.get["rows"]}

    def _write_changes(
        self, updates_df: DataFrame, deletes_df: DataFrame | None, base: TableVersion
    ) -> dict[str, int]:
        written = self._write(
            build_change_rows(updates_df, deletes_df, base.sequence_no + 1)
        )
        if not sum(written.values()):
            Folder(self.spark, self._data_path).discard_own(written.popitem()[0])
        return written

    def _write_partitions(self, df: DataFrame, column: str) -> dict[str, int]:
        folder = _new_publish_dir()
        path = f"{self._data_path}/{folder}"
        write_partitioned(df, path, [column], self.table_format)
        written_df = scan_partitioned(
            self.spark, path, [escape_glob(path)], df.schema, self.table_format
        )
        counts = written_df.groupBy(column).count().collect()
        return {
            f"{folder}/{partition_folder(column, value)}": count
            for value, count in counts
        }

    def _verify(self, row_count: int, expected_rows: int | None) -> None:
        if expected_rows is not None and row_count != expected_rows:
            raise RowCountError(
                f"{self.name.qualified}: {row_count} rows, not {expected_rows}"
            )

    def _commit(
        self,
        base: TableVersion | None,
        df: DataFrame,
        row_count: int,
        properties: Mapping | None,
        **layout,
    ) -> TableVersion:
        entry = {
            "row_count": row_count,
            "schema": _stored_schema(df),
            "table_format": self.table_format,
            "properties": dict(properties or {}),
            **layout,
        }
        version = TableVersion(
            **self._journal.append(entry, after=base.sequence_no if base else 0)
        )
        self._attach(version)
        return version

    def _attach(self, version: TableVersion) -> None:
        with self._attaching:
            if self._attached_no != version.sequence_no:
                self._register(version)
                self._attached_no = version.sequence_no

    def _register(self, version: TableVersion) -> None:
        """Update the catalog entry, applying only the differences from the registered version."""
        publish_id = catalog.get_publish_id(self.spark, self.name)
        if publish_id == self._stamp(version):
            # Another session may have registered it, leaving this session's file listing stale.
            self.spark.catalog.refreshTable(self.name.qualified)
            return
        catalog.create_namespace(self.spark, self.name, self._namespace_path)
        if version.pending:
            catalog.register_view(
                self.spark, self.name, self._view(version), self._entry(version)
            )
            return
        previous_no = int(publish_id.partition(" ")[0]) if publish_id else 0
        previous = (
            TableVersion(**self._journal.entry(previous_no))
            if 0 < previous_no < version.sequence_no
            else None
        )
        catalog.register_external(
            self.spark,
            self.name,
            self._entry(version),
            (
                self._entry(previous)
                if previous
                and publish_id == self._stamp(previous)
                and not previous.pending
                else None
            ),
        )

    def _stamp(self, version: TableVersion) -> str:
        """Build the publish ID, hashing the path since Spark redacts values with "url" or "token"."""
        return f"{version.sequence_no} {version.written_at} {zlib.crc32(self._data_path.encode())}"

    def _entry(self, version: TableVersion) -> catalog.CatalogEntry:
        partitions = version.folders if version.partition_column else ()
        return catalog.CatalogEntry(
            version.struct,
            version.table_format,
            version.partition_column,
            self.location(version),
            [f"{self._data_path}/{folder}" for folder in partitions],
            self._stamp(version),
        )

    def _view(self, version: TableVersion) -> str:
        def build_scan_sql(folders: Collection[str], file_format: str) -> str:
            paths = (escape_glob(f"{self._data_path}/{folder}") for folder in folders)
            scans = (
                f"SELECT * FROM {catalog.identifier(file_format, path)}"
                for path in paths
            )
            return f"({' UNION ALL '.join(scans)})"

        base_sql = build_scan_sql(version.folders, version.table_format)
        changes_sql = build_scan_sql(version.pending, "parquet")
        return merge_on_read_sql(
            base_sql, changes_sql, version.struct.names, version.key
        )

    def _published(self) -> TableVersion:
        version = self.current()
        if version is None:
            raise TableNotPublishedError(
                f"{self.name.qualified} has not been published"
            )
        return version


def _new_publish_dir() -> str:
    return f"publish=p{unique_name()}"


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]


def _get_partition_dirs(version: TableVersion, values: Collection) -> set[str]:
    if not version.partition_column:
        raise ValueError("This version of the table has no partitions")
    partition_names = {
        partition_folder(version.partition_column, value) for value in values
    }
    return {
        folder for folder in version.folders if _basename(folder) in partition_names
    }


def _stored_schema(df: DataFrame) -> dict:
    schema = StructType()
    for column in df.schema.toNullable():
        schema.add(column.name, column.dataType)
    return schema.jsonValue()


def _restore_published_schema(df: DataFrame, version: TableVersion) -> DataFrame:
    """Restore the partition column, which Spark reads last and with empty strings as null."""
    schema = version.struct
    column = version.partition_column
    if column and schema[column].dataType == StringType():
        df = df.withColumn(column, null_to_empty(column))
    return df if df.columns == schema.names else df.select(*schema.names)
