"""Read uploaded text files as numbered lines, the input format of the file adapters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.temporal import from_epoch_micros
from tarnhouse.storage.shared import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per line: `file_id` (path), 1-based `line_no`, `received_at` and `line_text`.

    Large files are read in parallel. Each task numbers its own split, and offsets are derived from
    the per-split line counts, so no file has to be shuffled into a single partition.
    """
    split_key = ["file_id", "split_start"]
    # Materialize first, because the generated positions are not stable across reads.
    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split_start"),
            from_epoch_micros(F.unix_micros("_metadata.file_modification_time")).alias(
                "received_at"
            ),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = materialize(
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*split_key, (cumulative_lines - F.col("last_position")).alias("offset"))
    )
    line_no = (F.col("position") + F.col("offset")).alias("line_no")
    return lines.join(offsets, split_key).select(
        "file_id", line_no, "received_at", "line_text"
    )
