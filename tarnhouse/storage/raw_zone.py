"""The Raw zone: Parquet files partitioned as `source=/dataset=/ingestion_date=`.

External producers may add files directly. Files written by this module have a write ID in their
name and become visible only once that write is committed to the zone's journal. The same commit
retires the files it replaces, so readers switch atomically from the old rows to the new ones.
Each query plan selects the active files by name.

A retired file is deleted immediately only if this `RawZone` instance wrote it. Files from earlier
runs and external producers are never deleted; `retired_files` lists them for cleanup under the
storage system's retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import (
    FEED_KEY,
    PARTITION_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    RAW_TYPES,
    conform,
)
from tarnhouse.functions.columns import all_of
from tarnhouse.functions.keys import null_to_empty
from tarnhouse.functions.numeric import integer_divide
from tarnhouse.functions.temporal import from_epoch_micros
from tarnhouse.session import create_local_dataframe
from tarnhouse.storage.files import Folder, escape_glob, unique_name
from tarnhouse.storage.footers import (
    NANOSECONDS,
    NO_DRIFT,
    learn_drift,
    with_known_drift,
)
from tarnhouse.storage.journal import Journal
from tarnhouse.storage.layout import (
    rebalance_by_partition,
    partition_folder,
    scan_partitioned,
    write_partitioned,
)
from tarnhouse.storage.shared import materialize, get_checkpoint_dir
from tarnhouse.storage.tables import RowCountError

# Stored alongside the contract columns so that a batch can be replaced even after compaction.
BATCH_COLUMN = "landing_batch"

_STORED_TYPES = {
    name: dtype for name, dtype in RAW_TYPES.items() if name not in PARTITION_COLUMNS
}


class NoRawFilesError(FileNotFoundError):
    """No files match. This usually means a wrong path, so fail rather than publish empty tables."""


@dataclass(frozen=True)
class FileListing:
    """A snapshot of active files, with their partition columns, `file` and `file_bytes`."""

    journal_length: int
    files: DataFrame


def partition_glob(
    source: str | None = None,
    dataset: str | None = None,
    ingestion_date: date | None = None,
) -> str:
    """Build a glob for the partitions with exactly these values. None matches any value."""
    partition_spec = zip(PARTITION_COLUMNS, (source, dataset, ingestion_date))
    return "/".join(
        f"{column}=*" if value is None else escape_glob(partition_folder(column, value))
        for column, value in partition_spec
    )


ALL_PARTITIONS_GLOB = partition_glob()


class RawZone:
    """Reads and writes the Raw zone.

    Supports one writer at a time, as Spark's file committer shares a staging directory under the root.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._journal = Journal(self._root / "_journal")
        self._own_writes: set[str] = set()
        # State replayed from the journal so far: the batches in each active write, all batch names,
        # and the writes that have a manifest of retired files.
        self._notes_read = 0
        self._writes: dict[str, list[str]] = {}
        self._batches: set[str] = set()
        self._rewrites: set[str] = set()
        self._retiring: list[str] = []

    @property
    def path(self) -> str:
        return self._root.path

    def read(
        self, pattern: str = ALL_PARTITIONS_GLOB, *, allow_empty: bool = False
    ) -> DataFrame:
        """Read records from the partitions or files matching a glob relative to the root."""
        journal_length = self._follow_journal()
        df = self._records([pattern]) if self._root.has_match(pattern) else None
        if any(
            entry["retired"] or entry.get("replaces")
            for entry in self._journal.entries(journal_length)
        ):
            # Retry: a concurrent commit replaced files, and the old ones may already be deleted.
            return self.read(pattern, allow_empty=allow_empty)
        if df is None and not allow_empty:
            raise NoRawFilesError(f"No Raw file matches {self.path}/{pattern}")
        return (self._no_records() if df is None else df).select(*RAW_COLUMNS)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows published under a batch name."""
        df = self._records_of(self._writes_with(batch))
        return df.filter(F.col(BATCH_COLUMN) == batch).select(*RAW_COLUMNS)

    def publish(self, df: DataFrame, batch: str) -> int:
        """Write a named batch and return its row count.

        Republishing a batch replaces its rows across all partitions and leaves other rows intact.
        """
        replaced_ids = self._writes_with(batch)
        journal_length = self._notes_read
        rewrite_ids = self._rewrites.intersection(replaced_ids)
        df = _require_partition_values(conform(df, F.lit(batch).alias(BATCH_COLUMN)))
        in_batch = F.col(BATCH_COLUMN).eqNullSafe(batch)
        if rewrite_ids:
            df = df.unionByName(
                self._records_of(rewrite_ids).filter(~in_batch).select(df.columns)
            )
        observation = Observation()
        write_id = self._write(
            rebalance_by_partition(df, PARTITION_COLUMNS).observe(
                observation, F.count_if(in_batch).alias("rows")
            )
        )
        batches = {batch}.union(*(self._writes[old_id] for old_id in rewrite_ids))
        self._commit(
            write_id,
            batches,
            journal_length,
            is_rewrite=bool(rewrite_ids),
            replaces=replaced_ids,
        )
        for old_id in self._own_writes.intersection(replaced_ids):
            self._root.discard_own_matches(f"{ALL_PARTITIONS_GLOB}/{old_id}-*")
        return observation.get["rows"]

    def append(self, df: DataFrame) -> int:
        """Append rows as a new batch without replacing existing data."""
        return self.publish(df, f"append-{unique_name()}")

    def has_batch(self, batch: str) -> bool:
        self._follow_journal()
        return batch in self._batches

    def list(self, pattern: str = ALL_PARTITIONS_GLOB) -> FileListing:
        journal_length = self._follow_journal()
        files_df = self._files([pattern] if self._root.has_match(pattern) else [])
        return FileListing(journal_length, materialize(self._counting(files_df)))

    def scan(self, listing: FileListing) -> DataFrame:
        """Read the listed files, including the batch and `file` columns.

        Files larger than the largest listed file are pruned without being opened.
        """
        max_bytes_by_partition = dict(
            listing.files.groupBy(_folder()).max("file_bytes").collect()
        )
        if not max_bytes_by_partition:
            return self._no_records()
        size_filter = F.col("_metadata.file_size") <= max(
            max_bytes_by_partition.values()
        )
        df = self._records(_to_glob_patterns(max_bytes_by_partition), size_filter)
        return df.join(listing.files.select("file"), "file", "semi")

    def rewrite(self, listing: FileListing, df: DataFrame) -> None:
        """Replace the listed files with rows derived from their `scan`, without repartitioning.

        The rewrite is committed only if every partition's row count is unchanged.
        """
        write_id = self._write(df.select(*RAW_COLUMNS, BATCH_COLUMN))
        partition_dirs, old_ids = listing.files.agg(
            F.collect_set(_folder()), F.collect_set(_write_id())
        ).first()
        rewritten_df = self._read_as(
            {}, _to_glob_patterns(partition_dirs), _write_id() == write_id
        )
        before_df = self.scan(listing).select(
            *PARTITION_COLUMNS, F.lit(-1).alias("rows")
        )
        after_df = rewritten_df.select(*PARTITION_COLUMNS, F.lit(1).alias("rows"))
        count_diff_df = (
            before_df.union(after_df)
            .groupBy(*PARTITION_COLUMNS)
            .agg(F.sum("rows").alias("surplus"))
        )
        mismatch = count_diff_df.filter(F.col("surplus") != 0).first()
        if mismatch:
            raise RowCountError(
                f"The rewrite would change a folder's row count: {mismatch.asDict()}"
            )
        listing.files.select("file").write.parquet(
            f"{self.path}/_journal/retired-{write_id}"
        )
        batches = {name for old_id in old_ids for name in self._writes.get(old_id, ())}
        self._commit(
            write_id, batches, listing.journal_length, is_rewrite=True, retired=True
        )
        owned_files_df = listing.files.filter(
            _write_id().isin(self._own_writes)
        ).select("file")
        for (file,) in owned_files_df.toLocalIterator():
            self._root.discard_own(unquote(file))

    def retired_files(self) -> Iterator[str]:
        """Yield the paths of replaced or uncommitted files. Call only when no write is in progress."""
        self._follow_journal()
        files_df = self._files(
            [ALL_PARTITIONS_GLOB] if self._root.has_match(ALL_PARTITIONS_GLOB) else []
        ).select("file")
        for (file,) in files_df.subtract(self._counting(files_df)).toLocalIterator():
            yield f"{self.path}/{unquote(file)}"

    def _follow_journal(self) -> int:
        """Replay journal entries added since the last call and return the total entry count."""
        for entry in self._journal.entries(self._notes_read):
            write_id, self._notes_read = entry["write"], entry["sequence_no"]
            for old_id in entry.get("replaces", ()):
                self._writes.pop(old_id, None)
            self._writes[write_id] = entry["batches"]
            self._batches.update(entry["batches"])
            if entry["is_rewrite"]:
                self._rewrites.add(write_id)
            if entry["retired"]:
                self._retiring.append(write_id)
        return self._notes_read

    def _writes_with(self, batch: str) -> Sequence[str]:
        batches_by_write = self._writes if self.has_batch(batch) else {}
        return [
            write_id
            for write_id, batches in batches_by_write.items()
            if batch in batches
        ]

    def _counting(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `file` is active: external or committed, and not retired."""
        df = df.filter(_write_id().isin("", *self._writes))
        manifest_paths = [
            escape_glob(f"{self.path}/_journal/retired-{write_id}")
            for write_id in self._retiring
        ]
        if not manifest_paths:
            return df
        return df.join(
            self.spark.read.schema("file string").parquet(*manifest_paths),
            "file",
            "anti",
        )

    def _records(
        self, patterns: Sequence[str], *conditions: Column
    ) -> DataFrame | None:
        """Read active files with one scan per stored schema. Return None if no active file matches."""
        schema_groups = self._layouts(patterns)
        if not schema_groups:
            return None
        drift_filters = {
            group.drift: F.col("file").isin(group.files)
            | (_write_id() == "") & _folder().isin(group.folders)
            for group in schema_groups
            if group.drift != NO_DRIFT
        }
        file_filters = drift_filters | {
            NO_DRIFT: all_of([F.lit(True), *(~cond for cond in drift_filters.values())])
        }
        scans = (
            self._read_as(
                json.loads(drift), patterns, all_of([file_filter, *conditions])
            )
            for drift, file_filter in file_filters.items()
        )
        return self._counting(reduce(DataFrame.union, scans))

    def _layouts(self, patterns: Sequence[str]) -> Sequence[Row]:
        """Group active files by schema drift.

        For each `drift`, `folders` lists the partitions whose external files all share it, and
        `files` lists the remaining files that have it.
        """
        files_df = self._counting(self._files(patterns))
        external_count, total_count = files_df.agg(
            F.count_if(_write_id() == ""), F.count("*")
        ).first()
        if not external_count:
            return [Row(drift=NO_DRIFT)] if total_count else []
        zone_hash = sha256(self.path.encode()).hexdigest()[:16]
        cache_dir = Folder(
            self.spark, f"{get_checkpoint_dir(self.spark)}/footers-{zone_hash}"
        )
        while True:
            external_df = with_known_drift(
                files_df.filter(_write_id() == ""), cache_dir
            )
            drifts = [
                drift for (drift,) in external_df.select("drift").distinct().collect()
            ]
            if None not in drifts:
                break
            learn_drift(external_df.filter("drift is null"), _STORED_TYPES, cache_dir)
        if drifts == [NO_DRIFT]:
            return [Row(drift=NO_DRIFT)]
        external_df = external_df.select("file", "drift", _folder().alias("folder"))
        uniformity_df = external_df.groupBy("folder").agg(
            (F.min("drift") == F.max("drift")).alias("whole")
        )
        return (
            external_df.filter(F.col("drift") != NO_DRIFT)
            .join(uniformity_df, "folder")
            .groupBy("drift")
            .agg(
                F.collect_set(F.when(F.col("whole"), F.col("folder"))).alias("folders"),
                F.collect_set(F.when(~F.col("whole"), F.col("file"))).alias("files"),
            )
            .collect()
        )

    def _records_of(self, write_ids: Collection[str]) -> DataFrame:
        if not write_ids or not self._root.has_match(ALL_PARTITIONS_GLOB):
            return self._no_records()
        return self._counting(
            self._read_as({}, [ALL_PARTITIONS_GLOB], _write_id().isin(*write_ids))
        )

    def _no_records(self) -> DataFrame:
        return create_local_dataframe(
            self.spark, [], f"{RAW_SCHEMA}, {BATCH_COLUMN} string, file string"
        )

    def _files(self, patterns: Sequence[str]) -> DataFrame:
        """Return one metadata row per file, active or not, without opening any files."""
        partition_ddl = ", ".join(
            f"{name} {RAW_TYPES[name]}" for name in PARTITION_COLUMNS
        )
        if not patterns:
            return create_local_dataframe(
                self.spark, [], f"{partition_ddl}, file string, file_bytes bigint"
            )
        schema = f"path string, modificationTime timestamp, length bigint, content binary, {partition_ddl}"
        files_df = self._scan(patterns, schema, "binaryFile").selectExpr(
            *PARTITION_COLUMNS,
            "file",
            "length as file_bytes",
            "_metadata.file_path as uri",
            "unix_millis(modificationTime) as modified_at",
        )
        # Coalesce because Spark sizes tasks by file size, even though only metadata is read.
        return _restore_empty_partition_values(files_df).coalesce(
            self.spark.sparkContext.defaultParallelism
        )

    def _read_as(
        self, drift: Mapping[str, str], patterns: Sequence[str], file_filter: Column
    ) -> DataFrame:
        """Read the files matching `file_filter`. Spark prunes the others without opening them."""
        nanos_columns = [name for name, dtype in drift.items() if dtype == NANOSECONDS]
        types = (
            RAW_TYPES
            | {BATCH_COLUMN: "string", **drift}
            | dict.fromkeys(nanos_columns, "bigint")
        )
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in types.items() if dtype != "void"
        )
        timestamps = {
            n: from_epoch_micros(integer_divide(F.col(n), F.lit(1000)))
            for n in nanos_columns
        }
        df = (
            self._scan(patterns, schema, "parquet")
            .filter(file_filter)
            .withColumns(timestamps)
        )
        return _restore_empty_partition_values(conform(df, BATCH_COLUMN, "file"))

    def _scan(
        self, patterns: Iterable[str], schema: str, file_format: str
    ) -> DataFrame:
        """Scan matching files and add `file`, the percent-encoded path relative to the root."""
        paths = [f"{escape_glob(self.path)}/{pattern}" for pattern in patterns]
        df = scan_partitioned(
            self.spark,
            self.path,
            paths,
            schema,
            file_format,
            pathGlobFilter="*.parquet",
        )
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(PARTITION_COLUMNS) - 1
        )
        return df.select("*", "_metadata", relative_path.alias("file"))

    def _write(self, df: DataFrame) -> str:
        write_id = f"tarn{unique_name()}"
        self._own_writes.add(write_id)
        write_partitioned(
            df, self.path, PARTITION_COLUMNS, **{"mapreduce.output.basename": write_id}
        )
        return write_id

    def _commit(
        self, write: str, batches: Collection[str], after: int, **metadata
    ) -> None:
        entry = {
            "write": write,
            "batches": sorted(batches),
            "retired": False,
            **metadata,
        }
        self._journal.append(entry, after)


def _write_id() -> Column:
    """Extract the write ID from `file`, or an empty string for external files."""
    return F.regexp_extract("file", r"/(tarn[0-9a-f]{16})-[^/]*$", 1)


def _folder() -> Column:
    return F.substring_index("file", "/", len(PARTITION_COLUMNS))


def _to_glob_patterns(partition_dirs: Iterable[str]) -> list[str]:
    return [escape_glob(unquote(partition_dir)) for partition_dir in partition_dirs]


def _require_partition_values(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"Raw contract: {name} is null"))
            for name in PARTITION_COLUMNS
        }
    )


def _restore_empty_partition_values(df: DataFrame) -> DataFrame:
    """Restore empty partition values, which Spark reads as null. Actual nulls are never written."""
    return df.withColumns({name: null_to_empty(name) for name in FEED_KEY})
