"""City weather from Silver: daily pivots, anomalies, hourly resampling and source bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tarnhouse.contract import TEMPERATURE, WEATHER
from tarnhouse.functions.numeric import is_finite
from tarnhouse.functions.temporal import (
    HOUR,
    cast_to_date,
    from_epoch_micros,
    time_bucket,
)
from tarnhouse.jobs import job
from tarnhouse.lakehouse import MARTS, Lakehouse, publish
from tarnhouse.models.gold import environment_city_daily
from tarnhouse.models.silver import observations_from_raw
from tarnhouse.sources.inputs import load_raw

PLAUSIBLE_CELSIUS = (-90, 60)
# Wide mart column -> (aggregate function, metric name).
_WIDE_MEASURES = {
    "avg_temperature_celsius": (F.avg, TEMPERATURE),
    "max_wind_speed_kmh": (F.max, "wind_speed_kmh"),
    "total_precipitation_mm": (F.sum, "precipitation_mm"),
    "avg_humidity_percent": (F.avg, "humidity_percent"),
}


def filter_valid_temperatures(observations: DataFrame) -> DataFrame:
    """Return plausible temperatures with a non-null location, aliasing the value as `celsius`."""
    is_valid = F.col("location_name").isNotNull() & F.col("metric_value").between(
        *PLAUSIBLE_CELSIUS
    )
    return observations.filter(environment_city_daily.takes() & is_valid).select(
        "source", "location_name", "observed_at", F.col("metric_value").alias("celsius")
    )


def load_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_temperatures(observations_from_raw(load_raw(spark, data_dir)))


def compute_daily_means(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute `avg_celsius` per key and `metric_date`, reducing even skewed keys to daily rows."""
    metric_date = cast_to_date("observed_at").alias("metric_date")
    return readings.groupBy(*keys, metric_date).agg(
        F.avg("celsius").alias("avg_celsius")
    )


def preceding_days_window(days: int) -> WindowSpec:
    """Return a per-city window over the preceding `days` calendar days, excluding the current day."""
    return (
        Window.partitionBy("location_name")
        .orderBy(F.unix_date("metric_date"))
        .rangeBetween(-days, -1)
    )


def pivot_city_daily_metrics(observations: DataFrame) -> DataFrame:
    """Pivot to one row per source, city and day, with one column per metric (null if missing)."""
    metric = F.col("metric_name")
    value = F.col("metric_value")
    is_pivot_metric = metric.isin([name for _, name in _WIDE_MEASURES.values()])
    return (
        observations.filter(
            (F.col("dataset") == WEATHER) & is_pivot_metric & is_finite(value)
        )
        .groupBy(
            "source", "location_name", cast_to_date("observed_at").alias("metric_date")
        )
        .agg(
            F.count("*").alias("observations_count"),
            *(
                aggregate(F.when(metric == name, value)).alias(column)
                for column, (aggregate, name) in _WIDE_MEASURES.items()
            ),
        )
    )


def compute_rolling_baseline(
    readings: DataFrame, days: int = 14, min_days: int = 5
) -> DataFrame:
    """Compare each city's daily mean with its rolling baseline over the preceding `days` days.

    The baseline and anomaly are null if fewer than `min_days` of those days have data.
    """
    mean = F.col("avg_celsius")
    baseline_window = preceding_days_window(days)
    has_min_days = F.count("*").over(baseline_window) >= min_days
    return (
        compute_daily_means(readings, "location_name")
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window),
                "baseline_celsius": F.when(
                    has_min_days, F.avg(mean).over(baseline_window)
                ),
                "baseline_stddev": F.when(
                    has_min_days, F.stddev_samp(mean).over(baseline_window)
                ),
            }
        )
        .withColumn("anomaly_celsius", mean - F.col("baseline_celsius"))
    )


def build_hourly_series(readings: DataFrame, max_gap_hours: int = 12) -> DataFrame:
    """Resample to hourly means per source and city, linearly interpolating short gaps."""
    series_keys = ["source", "location_name"]
    series_window = Window.partitionBy(*series_keys).orderBy("hour")
    mean = F.col("mean")
    gap = F.col("gap")
    step = F.col("step")
    hourly_means = (
        readings.groupBy(
            *series_keys, time_bucket(F.col("observed_at"), HOUR).alias("hour")
        )
        .agg(F.avg("celsius").alias("mean"), F.count("*").alias("readings"))
        .withColumns(
            {
                "gap": F.lead("hour").over(series_window) - F.col("hour"),
                "rise": F.lead(mean).over(series_window) - mean,
            }
        )
    )
    last_step = F.when(gap <= max_gap_hours, gap - 1).otherwise(0)
    return hourly_means.withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    ).select(
        *series_keys,
        from_epoch_micros((F.col("hour") + step) * HOUR).alias("hour_start"),
        F.when(step == 0, mean)
        .otherwise(mean + F.col("rise") * step / gap)
        .alias(TEMPERATURE),
        F.when(step == 0, F.col("readings")).otherwise(0).alias("readings_count"),
    )


def compute_source_agreement(readings: DataFrame) -> DataFrame:
    """Compare daily means for each pair of sources that report the same city.

    Readings are pre-aggregated to daily means, so the self-join scales with the number of sources
    per city, as the output does, rather than with the number of readings.
    """
    daily_means = compute_daily_means(readings, "location_name", "source")
    a, b = (
        daily_means.toDF("location_name", f"source_{side}", "metric_date", side)
        for side in "ab"
    )
    difference = F.col("a") - F.col("b")
    return (
        a.join(b, ["location_name", "metric_date"])
        .filter("source_a < source_b")
        .groupBy("location_name", "source_a", "source_b")
        .agg(
            F.count("*").alias("shared_days"),
            F.avg(difference).alias("mean_difference"),
            F.avg(F.abs(difference)).alias("mean_abs_difference"),
            F.max(F.abs(difference)).alias("max_abs_difference"),
        )
    )


@job
def weather_city_daily_wide(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish temperature, wind, precipitation and humidity as one row per source, city and day."""
    return publish(
        pivot_city_daily_metrics(observations_from_raw(load_raw(spark, data_dir))),
        MARTS,
        "weather_city_daily_wide",
        lake,
    )


@job
def temperature_rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily temperature anomaly against its trailing 14-day baseline."""
    return compute_rolling_baseline(load_temperatures(spark, data_dir))


@job
def temperature_hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular temperature readings hourly, interpolating gaps of up to 12 hours."""
    return build_hourly_series(load_temperatures(spark, data_dir))


@job
def weather_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources that report the same city, to find biased or faulty ones."""
    return compute_source_agreement(load_temperatures(spark, data_dir))
