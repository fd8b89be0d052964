"""Approximate statistics from bounded-size sketches, for when a full shuffle is too costly."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY, PARTITION_COLUMNS
from tarnhouse.functions.columns import named_struct
from tarnhouse.functions.numeric import is_finite
from tarnhouse.jobs import job
from tarnhouse.lakehouse import METADATA, Lakehouse
from tarnhouse.models.silver import observations_from_raw
from tarnhouse.sources.inputs import load_raw

SKETCH_TABLE = "feed_day_sketches"
# A theta sketch keeps the 2^14 smallest hashes: at most 128 KB, with a standard error under 1%.
# Unlike HyperLogLog, its estimate depends only on the set of values, not on insertion order.
_LOG_ENTRIES = 14
_SKETCH_COLUMNS = {"records": "record_hash", "locations": "location_name"}
# Per-task frequent-item sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 64


def store_daily_sketches(
    lake: Lakehouse, raw: DataFrame, days: Collection[date] | None = None
) -> None:
    """Write sketches per feed and ingestion date, reading and replacing only `days` if given."""
    table = lake.table(METADATA, SKETCH_TABLE)
    # Theta sketches ignore empty strings, so prefix every value.
    sketches = [
        F.theta_sketch_agg(F.concat(F.lit("="), column), _LOG_ENTRIES).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    ]
    date_filter = (
        F.lit(True) if days is None else F.col("ingestion_date").isin(list(days))
    )
    daily_sketches = (
        raw.filter(date_filter)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count("*").alias("rows_count"), *sketches)
    )
    if days is not None and table.current():
        daily_sketches = daily_sketches.unionByName(table.read().filter(~date_filter))
    table.replace(daily_sketches)


def distinct_estimates(lake: Lakehouse) -> DataFrame:
    """Estimate each feed's daily, monthly and total distinct records and locations from sketches."""
    day = F.col("ingestion_date")
    starts = {
        "day": day,
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        named_struct(grain=F.lit(grain), period_start=start)
        for grain, start in starts.items()
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _LOG_ENTRIES)).alias(
            f"approx_{name}"
        )
        for name in _SKETCH_COLUMNS
    ]
    return (
        lake.table(METADATA, SKETCH_TABLE)
        .read()
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*FEED_KEY, "grain", "period_start")
        .agg(F.sum("rows_count").alias("rows_count"), *estimates)
    )


def metric_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return each metric's min, max and approximate p01/p50/p99 (rank error <= 1/`accuracy`)."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    value = F.col("metric_value")
    estimates = F.percentile_approx(value, list(quantiles.values()), accuracy)
    return (
        observations.filter(is_finite(value))
        .groupBy("dataset", "metric_name")
        .agg(
            F.count("*").alias("observations_count"),
            F.min(value).alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max(value).alias("max_value"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.001
) -> DataFrame:
    """Find string column values, including null, with a frequency of roughly `support` or more.

    Scans the input once and shuffles only frequent-item sketches. `support` is a fraction of all
    rows. The frequency error is below `support / 4`, so the result includes every value at or
    above `support` and none below `support / 2`.
    """
    max_tracked = math.ceil(12 / support)
    top_k = math.ceil(2 / support)
    grouped = df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = grouped.groupBy("merge_group").agg(
        F.count("*").alias("rows"),
        *(
            F.call_function("approx_top_k_accumulate", name, F.lit(max_tracked)).alias(
                name
            )
            for name in columns
        ),
    )
    # Group by a constant so that empty input yields no groups; merging zero sketches would fail.
    merged_sketches = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        *(
            F.call_function("approx_top_k_combine", name, F.lit(max_tracked)).alias(
                name
            )
            for name in columns
        ),
    )
    top_k_structs = [
        named_struct(
            column_name=F.lit(name),
            top=F.call_function("approx_top_k_estimate", name, F.lit(top_k)),
        )
        for name in columns
    ]
    return (
        merged_sketches.select("total_rows", F.inline(F.array(*top_k_structs)))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= 0.75 * support * F.col("total_rows"))
    )


@job
def approx_distinct_records(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct record and location counts for each period."""
    lake = lake or Lakehouse.scratch(spark)
    store_daily_sketches(lake, load_raw(spark, data_dir))
    return distinct_estimates(lake)


@job
def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's all-time median and tail quantiles, for setting validation limits."""
    return metric_quantiles(observations_from_raw(load_raw(spark, data_dir)))


@job
def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter locations and hashes in Raw, e.g. from a faulty sensor or stuck producer."""
    return find_heavy_hitters(
        load_raw(spark, data_dir), ["location_name", "record_hash"]
    )
