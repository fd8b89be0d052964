"""Compaction of the small files that frequent loads create in Raw partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.contract import PARTITION_COLUMNS
from tarnhouse.lakehouse import Lakehouse
from tarnhouse.run_lock import RunLock
from tarnhouse.storage.raw_zone import ALL_PARTITIONS_GLOB, FileListing, RawZone
from tarnhouse.storage.shared import materialize_measured

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Files at or above this fraction of the target size aren't worth rewriting.
_SMALL_FILE_RATIO = 0.75


def compact_raw(
    lake: Lakehouse,
    target_bytes: int = TARGET_FILE_BYTES,
    pattern: str = ALL_PARTITIONS_GLOB,
    *,
    take_over: bool = False,
) -> DataFrame:
    """Compact small files and return `files_before` and `files_after` for each partition.

    Rows are unchanged. The old files stay active until the new files' row counts match in every
    partition. Merged files compress better and may still be well below `target_bytes`, so
    compaction repeats until nothing is left to merge, which makes it idempotent.
    """
    zone = lake.raw
    with RunLock(lake, "compaction", take_over):
        initial_listing = listing = zone.list(pattern)
        while _compact_files(zone, listing, target_bytes):
            listing = zone.list(pattern)
    counts = [
        file_listing.files.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias(name))
        for name, file_listing in {
            "files_before": initial_listing,
            "files_after": listing,
        }.items()
    ]
    return counts[0].join(counts[1], list(PARTITION_COLUMNS))


def plan_compaction_groups(files: DataFrame, target_bytes: int) -> DataFrame:
    """Assign each small file a `group_no` within its partition, dropping single-file groups."""
    cumulative_bytes = F.sum("file_bytes").over(
        Window.partitionBy(*PARTITION_COLUMNS).orderBy("file")
    )
    return (
        files.filter(F.col("file_bytes") < _SMALL_FILE_RATIO * target_bytes)
        .withColumn(
            "group_no", F.floor((cumulative_bytes - F.col("file_bytes")) / target_bytes)
        )
        .withColumn(
            "group_files",
            F.count("*").over(Window.partitionBy(*PARTITION_COLUMNS, "group_no")),
        )
        .filter(F.col("group_files") > 1)
        .select("file", "file_bytes", "group_no")
    )


def _compact_files(zone: RawZone, listing: FileListing, target_bytes: int) -> bool:
    groups, (max_group_no, total_bytes) = materialize_measured(
        plan_compaction_groups(listing.files, target_bytes),
        F.struct(F.max("group_no"), F.sum("file_bytes")),
    )
    if max_group_no is None:
        return False
    old_files = FileListing(listing.journal_length, groups)
    # Assign a partition's groups to consecutive tasks, so no two groups share an output file.
    parallelism = zone.spark.sparkContext.defaultParallelism
    num_tasks = max(max_group_no + 1, total_bytes // target_bytes, parallelism)
    task_id = F.pmod(
        F.hash(*PARTITION_COLUMNS) + F.col("group_no"), F.lit(num_tasks)
    ).cast("int")
    rows = zone.scan(old_files).join(groups, "file").drop("file", "file_bytes")
    zone.rewrite(old_files, rows.repartitionById(num_tasks, task_id))
    return True
