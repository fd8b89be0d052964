"""Read and write files in Hive-style partition directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnhouse.session import scoped_setting

# Spark's placeholder for a null or empty partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters percent-encoded in partition directory names, in addition to control characters.
_ESCAPED = "\"#%'*/:=?\\\x7f{[]^"
# Stop Hadoop from writing a hidden .crc file for every data file on a mounted file system.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def partition_folder(column: str, value: object) -> str:
    """Return the directory name Spark uses for a partition value."""
    text = "" if value is None else str(value)
    escaped = "".join(f"%{ord(c):02X}" if c in _ESCAPED or c < " " else c for c in text)
    return f"{column}={escaped or DEFAULT_PARTITION}"


def rebalance_by_partition(
    df: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Shuffle each partition's rows into a small number of tasks. AQE splits skewed partitions."""
    return df.hint("rebalance", *partition_columns)


def codec(spark: SparkSession, file_format: str = "parquet") -> str:
    """Return the session's codec, defaulting to zstd because Snappy cannot compress hex hashes."""
    return spark.conf.get(f"spark.sql.{file_format}.compression.codec", None) or "zstd"


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Append partitioned data under `path`, preserving existing files."""
    if path.startswith("file:"):
        options = _NO_CHECKSUM_FILES | options
    # Each output file has a fixed overhead, so even small writes benefit from high parallelism.
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with scoped_setting(df.sparkSession, min_size_key, "1k"):
        df.write.save(path, file_format, "append", list(partition_columns), **options)


def scan_partitioned(
    spark: SparkSession,
    base_path: str,
    patterns: Sequence[str],
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the matching partitions under `base_path`.

    The explicit schema prevents type inference, so a partition value such as 0042 stays a string.
    """
    reader = spark.read.format(file_format).schema(schema).option("basePath", base_path)
    # By default, partition discovery launches one task per directory.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    # Skip the streaming sink metadata lookup, which warns that a glob is not a directory.
    ignore_metadata_key = "spark.sql.streaming.fileStreamSink.ignoreMetadata"
    with (
        scoped_setting(
            spark, parallelism_key, max(8, spark.sparkContext.defaultParallelism)
        ),
        scoped_setting(spark, ignore_metadata_key, "true"),
    ):
        return reader.load(list(patterns), **options)
