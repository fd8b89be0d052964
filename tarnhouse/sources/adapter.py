"""Shared adapter helpers for writing records to Raw, quarantining rejects and storing counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.contract import RAW_COLUMNS
from tarnhouse.functions.temporal import cast_to_date
from tarnhouse.lakehouse import METADATA, QUARANTINE, Lakehouse
from tarnhouse.session import run_in_parallel, scoped_setting, create_local_dataframe
from tarnhouse.storage.shared import materialize

# Batch id that the predefined jobs use for a full load of an input table.
WHOLE_INPUT = "all"


def to_raw_records(df: DataFrame, **mapping: Column) -> DataFrame:
    """Map to the Raw schema. Unmapped columns match by name; `ingestion_date` is the load date."""
    mapped = df.withColumns(mapping)
    return mapped.withColumn("ingestion_date", cast_to_date("loaded_at")).select(
        *RAW_COLUMNS
    )


def write_batch(
    lake: Lakehouse,
    adapter: str,
    batch: str,
    records: DataFrame,
    rejected: DataFrame | None = None,
    counts: DataFrame | None = None,
    remembered: DataFrame | None = None,
) -> DataFrame:
    """Write a batch to Raw, `quarantine.<adapter>` and `metadata.<adapter>_counts`.

    Each write overwrites only this batch's previous output, so a failed batch is safe to retry.
    Returns the stored counts, which default to the number of records `ingested` and the number of
    inputs rejected per `reason`. `remembered` is persisted as state for `read_adapter_state`.
    """

    def write_table(
        layer: str, table_name: str, df: DataFrame | None
    ) -> DataFrame | None:
        if df is None:
            return None
        table = lake.table(layer, table_name)
        return table.read_version(table.put(df, "batch", batch), [batch]).drop("batch")

    write_counts = partial(write_table, METADATA, f"{adapter}_counts")
    ingested_count, quarantined, stored_counts, _ = run_in_parallel(
        lake.spark,
        [
            partial(lake.raw.publish, records, f"{adapter}/{batch}"),
            partial(write_table, QUARANTINE, adapter, rejected),
            partial(write_counts, counts),
            partial(write_table, METADATA, f"{adapter}_landed", remembered),
        ],
    )
    if counts is not None:
        return stored_counts
    outcome_counts = create_local_dataframe(
        lake.spark, [("ingested", ingested_count)], "outcome string, rows_count bigint"
    )
    if quarantined is not None:
        outcome_counts = outcome_counts.union(quarantined.groupBy("reason").count())
    return write_counts(outcome_counts)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate stored API responses by `response_id`. Rows with the same id are identical."""
    return responses.dropDuplicates(["response_id"])


def materialize_parsed(df: DataFrame) -> DataFrame:
    """Materialize parsed response bodies so that records and rejects come from a single pass."""
    # Response bodies are highly compressible, so even a small input should be split into many tasks.
    min_partition_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with scoped_setting(df.sparkSession, min_partition_size_key, "1k"):
        return materialize(df)


def read_adapter_state(
    lake: Lakehouse, adapter: str, batch: str, like: DataFrame
) -> DataFrame:
    """Read the state `write_batch` saved for other batches, or an empty copy of `like` if none."""
    table = lake.table(METADATA, f"{adapter}_landed")
    if not table.current():
        return like.limit(0)
    return table.read().filter(F.col("batch") != batch).drop("batch")


def response_reject_reason(is_readable: Column) -> Column:
    """Return the reason for rejecting a stored API response, or null if it is valid."""
    return F.when(~F.col("http_status").eqNullSafe(200), "failed_call").when(
        ~is_readable, "unreadable_body"
    )


def read_landed_records(lake: Lakehouse, adapter: str, batch: str) -> DataFrame:
    """Read a batch's records back from its files in the Raw zone."""
    return lake.raw.read_batch(f"{adapter}/{batch}")
