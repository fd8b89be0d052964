"""Detect schema drift between the contract and Parquet files from external producers.

A Spark scan uses one type per column, and schema merging fails on conflicting types. Grouping
files by their stored types lets each group be read with its own schema and cast afterwards. Each
footer is read once on the executors, and the results are cached in shared storage for later reads.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tarnhouse.storage.files import Folder, escape_glob, unique_name
from tarnhouse.storage.layout import scan_partitioned

# Type marker for nanosecond timestamps, as written by pandas. Spark can only read them as integers.
NANOSECONDS = "nanoseconds"
NO_DRIFT = "{}"
_FILE = ["uri", "file_bytes", "modified_at"]
_SCHEMA = "uri string, file_bytes bigint, modified_at bigint, drift string"


def with_known_drift(files_df: DataFrame, cache_dir: Folder) -> DataFrame:
    """Add `drift`, a JSON map of mismatched columns to their stored types. Null on a cache miss."""
    if not cache_dir.has_match("*"):
        return files_df.selectExpr("*", "string(null) as drift")
    drift_df = scan_partitioned(
        files_df.sparkSession, cache_dir.path, [escape_glob(cache_dir.path)], _SCHEMA
    )
    return files_df.join(drift_df, _FILE, "left")


def learn_drift(
    files_df: DataFrame, expected_types: Mapping[str, str], cache_dir: Folder
) -> None:
    """Read the Parquet footers and cache each file's type mismatches.

    Reordered, missing and extra columns are not drift, since scans resolve columns by name.
    """
    expected_types = dict(expected_types)

    def to_spark_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
            return NANOSECONDS
        if pa.types.is_unsigned_integer(arrow_type):
            return "decimal(20,0)" if arrow_type.bit_width == 64 else "bigint"
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()

    def detect_drift(uri: str) -> str:
        file_system, path = pyarrow.fs.FileSystem.from_uri(quote(uri, safe="%/:@"))
        with pq.ParquetFile(
            path, filesystem=file_system, coerce_int96_timestamp_unit="us"
        ) as file:
            arrow_types = {
                field.name.lower(): field.type for field in file.schema_arrow
            }
        actual_types = {
            name: to_spark_type(arrow_types[name])
            for name in expected_types
            if name in arrow_types
        }
        return json.dumps(
            {
                name: dtype
                for name, dtype in actual_types.items()
                if dtype != expected_types[name]
            }
        )

    def add_drift_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drift = pa.array(map(detect_drift, batch["uri"].to_pylist()), pa.string())
            yield batch.append_column("drift", drift)

    repartitioned_df = files_df.select(*_FILE).repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned_df.mapInArrow(add_drift_column, _SCHEMA).write.parquet(
        f"{cache_dir.path}/visit=v{unique_name()}"
    )
