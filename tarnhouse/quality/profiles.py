"""Exact data profiles of the Raw zone before deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY, PARTITION_COLUMNS, RAW_COLUMNS, RAW_TYPES
from tarnhouse.functions.columns import all_of, named_struct
from tarnhouse.functions.keys import fingerprint
from tarnhouse.functions.numeric import total
from tarnhouse.jobs import job
from tarnhouse.sources.inputs import load_raw

_PROFILED_TYPES = {
    name: dtype for name, dtype in RAW_TYPES.items() if name not in PARTITION_COLUMNS
}
# Each value populates only the struct fields for its type, so counting needs no cast to string.
_PROFILE_FIELD_TYPES = {
    "text": "string",
    "length": "int",
    "time": "timestamp_ntz",
    "number": "double",
}


def duplicate_volume(raw: DataFrame) -> DataFrame:
    """Count each feed's duplicates, aggregating by full row, then by hash, then by feed."""
    has_hash = F.col("record_hash").isNotNull()
    row_count = F.sum("deliveries")
    hash_count = F.count("record_hash")
    return (
        raw.withColumn("raw_payload", fingerprint("raw_payload"))
        .groupBy(*RAW_COLUMNS)
        .count()
        .groupBy(*FEED_KEY, "record_hash")
        .agg(F.sum("count").alias("deliveries"), F.count("*").alias("variants"))
        .groupBy(*FEED_KEY)
        .agg(
            row_count.alias("records_count"),
            hash_count.alias("unique_records_count"),
            (row_count - hash_count).alias("duplicate_records_count"),
            total(F.when(~has_hash, F.col("deliveries"))).alias("null_hash_count"),
            (row_count - F.sum("variants")).alias("exact_repeat_count"),
            F.max(F.when(has_hash, F.col("deliveries")).otherwise(0)).alias(
                "max_deliveries"
            ),
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute null, distinct, top-value and empty-string counts and max length in a single scan."""
    unpivoted = raw.select(
        *FEED_KEY, F.inline(F.array(*map(_profile_entry, _PROFILED_TYPES)))
    )
    value_counts = unpivoted.groupBy(
        *FEED_KEY, "column_name", *_PROFILE_FIELD_TYPES
    ).count()

    row_count = F.col("count")
    length = F.col("length")
    is_null = all_of(F.col(field).isNull() for field in _PROFILE_FIELD_TYPES)
    string_columns = [
        name for name, dtype in _PROFILED_TYPES.items() if dtype == "string"
    ]
    is_string = F.col("column_name").isin(string_columns)
    return value_counts.groupBy(*FEED_KEY, "column_name").agg(
        F.sum(row_count).alias("rows_count"),
        total(F.when(is_null, row_count)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.when(is_null, 0).otherwise(row_count)).alias("top_value_count"),
        F.when(is_string, total(F.when(length == 0, row_count))).alias("empty_count"),
        F.max(length).cast("long").alias("max_length"),
    )


def _profile_entry(name: str) -> Column:
    null_fields = {
        field: F.lit(None).cast(dtype) for field, dtype in _PROFILE_FIELD_TYPES.items()
    }
    if _PROFILED_TYPES[name] == "string":
        value_fields = {"text": fingerprint(name), "length": F.length(name)}
    else:
        value_fields = {
            field: F.col(name)
            for field, dtype in _PROFILE_FIELD_TYPES.items()
            if dtype == _PROFILED_TYPES[name]
        }
    return named_struct(column_name=F.lit(name), **(null_fields | value_fields))


@job
def raw_duplicate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's duplicate volume, which deduplication hides from the health mart."""
    return duplicate_volume(load_raw(spark, data_dir))


@job
def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored Raw column of every feed."""
    return column_profile(load_raw(spark, data_dir))
