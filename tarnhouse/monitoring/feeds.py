"""Feed monitoring: freshness, daily health, volume anomalies and ingestion lag."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY, PARTITION_COLUMNS
from tarnhouse.functions.columns import alias_columns
from tarnhouse.functions.temporal import DAY, HOUR, SECOND, micros_between, timestamp
from tarnhouse.jobs import job
from tarnhouse.lakehouse import MARTS, METADATA, Lakehouse, publish
from tarnhouse.models.silver import dataset_freshness
from tarnhouse.models.staging import get_latest_measurements
from tarnhouse.operators.calendars import forward_fill_days, zero_if_forward_filled
from tarnhouse.operators.quantiles import exact_percentiles
from tarnhouse.sources.inputs import load, load_raw

_BASELINE_DAYS = 7


def freshness_alerts(
    freshness: DataFrame, registry: DataFrame, checked_at: datetime
) -> DataFrame:
    """Return the freshness status of each registered or observed feed as of `checked_at` (UTC)."""
    age = F.col("age_hours")
    status = (
        F.when(F.col("feed_id").isNull(), "unregistered")
        .when(age.isNull(), "silent")
        .when(age > F.col("max_age_hours"), "stale")
        .otherwise("fresh")
    )
    # Deduplicate the registry, keeping the strictest threshold for each feed.
    thresholds = registry.groupBy(*FEED_KEY).agg(
        *(F.min(name).alias(name) for name in ("feed_id", "max_age_hours"))
    )
    return (
        freshness.join(thresholds, list(FEED_KEY), "full")
        .withColumn(
            "age_hours",
            micros_between(F.col("latest_loaded_at"), timestamp(checked_at)) / HOUR,
        )
        .select(
            *FEED_KEY, "latest_loaded_at", age, "max_age_hours", status.alias("status")
        )
    )


def health_history(raw: DataFrame) -> DataFrame:
    """Return each feed's health metrics as of each of its ingestion dates.

    A hash counts as new only on its first-seen date, which reduces the cumulative distinct count
    to a running sum over one row per feed and day.
    """
    daily_stats = raw.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("landed_rows"),
        F.max("observed_at").alias("observed_at"),
        F.max("loaded_at").alias("loaded_at"),
    )
    first_seen_counts = (
        raw.filter(F.col("record_hash").isNotNull())
        .groupBy(*FEED_KEY, "record_hash")
        .agg(F.min("ingestion_date").alias("ingestion_date"))
        .groupBy(*PARTITION_COLUMNS)
        .count()
    )
    window = Window.partitionBy(*FEED_KEY).orderBy("ingestion_date")
    new_records = F.zeroifnull("count")
    records = F.sum("landed_rows").over(window)
    unique_records = F.sum(new_records).over(window)
    return daily_stats.join(first_seen_counts, list(PARTITION_COLUMNS), "left").select(
        *FEED_KEY,
        F.col("ingestion_date").alias("health_date"),
        "landed_rows",
        new_records.alias("new_records_count"),
        records.alias("records_count"),
        unique_records.alias("unique_records_count"),
        (records - unique_records).alias("duplicate_records_count"),
        F.max("observed_at").over(window).alias("latest_observed_at"),
        F.max("loaded_at").over(window).alias("latest_loaded_at"),
    )


def volume_alerts(raw: DataFrame) -> DataFrame:
    """Compare each feed's row count per calendar day with the median of the previous seven days."""
    daily_counts = raw.groupBy(*PARTITION_COLUMNS).count()
    end_date = daily_counts.agg(F.max("ingestion_date")).scalar()
    window = Window.partitionBy(*FEED_KEY).orderBy("ingestion_date")
    date_spine = forward_fill_days(daily_counts, FEED_KEY, "ingestion_date", end_date)
    row_count = F.col("rows_count")
    prior_week = F.col("week")
    baseline = F.col("baseline_rows")
    status = (
        F.when(row_count == 0, "missing")
        .when(F.zeroifnull(baseline) == 0, "no_baseline")
        .when(2 * row_count < baseline, "low")
        .when(row_count > 2 * baseline, "high")
        .otherwise("normal")
    )
    median = F.when(
        F.size(prior_week) == _BASELINE_DAYS,
        F.sort_array(prior_week)[_BASELINE_DAYS // 2],
    )
    return (
        date_spine.withColumn("rows_count", zero_if_forward_filled("count"))
        .withColumn(
            "week",
            F.collect_list(row_count).over(window.rowsBetween(-_BASELINE_DAYS, -1)),
        )
        .withColumn("baseline_rows", median)
        .select(*PARTITION_COLUMNS, row_count, baseline, status.alias("status"))
    )


def lag_profile(raw: DataFrame) -> DataFrame:
    """Summarize each feed's observation-to-load lag with bucket counts and exact percentiles."""
    lag = F.col("lag")
    lags = raw.select(
        *FEED_KEY, micros_between(F.col("observed_at"), F.col("loaded_at")).alias("lag")
    )
    bucket_aggs = {
        "unknown_count": F.count_if(lag.isNull()),
        "negative_count": F.count_if(lag < 0),
        "within_day_count": F.count_if(lag.between(0, DAY)),
        "within_week_count": F.count_if(lag.between(DAY + 1, 7 * DAY)),
        "later_count": F.count_if(lag > 7 * DAY),
    }
    counts = lags.groupBy(*FEED_KEY).agg(
        *alias_columns(bucket_aggs), F.max(lag).alias("max")
    )
    percentiles = exact_percentiles(lags, FEED_KEY, "lag", {"p50": 50, "p99": 99})
    return counts.join(percentiles, list(FEED_KEY), "left").select(
        *FEED_KEY,
        *bucket_aggs,
        *(
            (F.col(name) / SECOND).alias(f"{name}_lag_seconds")
            for name in ("p50", "p99", "max")
        ),
    )


@job
def feed_freshness_alerts(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    checked_at: datetime = datetime(2025, 5, 2),
) -> DataFrame:
    """Publish each feed's status (fresh, stale, silent or unregistered) as of `checked_at`."""
    freshness = dataset_freshness(get_latest_measurements(load_raw(spark, data_dir)))
    alerts = freshness_alerts(
        freshness, load(spark, data_dir, "feed_registry"), checked_at
    )
    return publish(alerts, METADATA, "source_freshness", lake)


@job
def feed_health_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish each feed's daily health history, which the health mart does not retain."""
    return publish(
        health_history(load_raw(spark, data_dir)), MARTS, "feed_health_history", lake
    )


@job
def feed_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing ingestion dates and daily volume anomalies for each feed."""
    return volume_alerts(load_raw(spark, data_dir))


@job
def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag of each feed's records and corrections, for sizing reprocessing windows."""
    return lag_profile(load_raw(spark, data_dir))
