"""Evaluation of the weather service's temperature forecasts against its later observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import TEMPERATURE
from tarnhouse.functions.numeric import integer_divide
from tarnhouse.functions.temporal import HOUR, micros_between
from tarnhouse.jobs import job
from tarnhouse.lakehouse import MARTS, Lakehouse, publish
from tarnhouse.models.typed import ENTRY_ORDER
from tarnhouse.operators.joins import join_null_safe
from tarnhouse.operators.latest import latest_by_key
from tarnhouse.sources.inputs import load
from tarnhouse.sources.weather_service import hourly_entries, parse_bodies
from tarnhouse.storage.shared import materialize


def build_forecast_pairs(responses: DataFrame) -> DataFrame:
    """Return each `forecast` with its `lead_hours` and the latest `actual` for its city and hour."""
    join_keys = ["location_name", "observed_at"]
    entries = materialize(
        hourly_entries(parse_bodies(responses), arrays=("temperature",)).select(
            *join_keys, *ENTRY_ORDER, TEMPERATURE, "is_forecast"
        )
    ).filter(F.col(TEMPERATURE).isNotNull())
    actuals = latest_by_key(entries.filter("not is_forecast"), join_keys, ENTRY_ORDER)
    lead_micros = micros_between(F.col("fetched_at"), F.col("observed_at"))
    forecasts = entries.filter("is_forecast").select(
        *join_keys,
        integer_divide(lead_micros + (HOUR - 1), F.lit(HOUR)).alias("lead_hours"),
        F.col(TEMPERATURE).alias("forecast"),
    )
    return join_null_safe(
        forecasts,
        actuals.select(*join_keys, F.col(TEMPERATURE).alias("actual")),
        join_keys,
    )


def compute_error_by_lead(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("lead_hours").agg(
        F.count("*").alias("forecasts_count"),
        F.avg(_forecast_error()).alias("bias_celsius"),
        F.avg(F.abs(_forecast_error())).alias("mae_celsius"),
        _root_mean_square(_forecast_error()).alias("rmse_celsius"),
    )


def fit_linear_corrections(pairs: DataFrame) -> DataFrame:
    """Fit a least-squares forecast correction per city and report the RMSE before and after.

    The fit needs only sums, so one standard aggregation handles any number of rows per city. The
    regression target is the forecast *error*: its small variance avoids catastrophic cancellation
    when computing the residual variance.
    """
    forecast = F.col("forecast")
    regression_stats = pairs.groupBy("location_name").agg(
        F.count("*").alias("pairs_count"),
        (F.min(forecast) < F.max(forecast)).alias("has_spread"),
        F.regr_intercept(_forecast_error(), forecast).alias("error_intercept"),
        F.regr_slope(_forecast_error(), forecast).alias("error_slope"),
        F.covar_pop(_forecast_error(), forecast).alias("covariance"),
        F.var_pop(_forecast_error()).alias("error_variance"),
        _root_mean_square(_forecast_error()).alias("rmse_before"),
    )
    has_spread = F.col("has_spread")
    residual_variance = F.col("error_variance") - F.col("error_slope") * F.col(
        "covariance"
    )
    return regression_stats.select(
        "location_name",
        "pairs_count",
        F.when(has_spread, 0 - F.col("error_intercept")).alias("intercept"),
        F.when(has_spread, 1 - F.col("error_slope")).alias("slope"),
        "rmse_before",
        F.when(has_spread, F.sqrt(F.greatest(residual_variance, F.lit(0.0)))).alias(
            "rmse_after"
        ),
    )


def _forecast_error() -> Column:
    return F.col("forecast") - F.col("actual")


def _root_mean_square(value: Column) -> Column:
    return F.sqrt(F.avg(value * value))


@job
def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast bias, MAE and RMSE by lead time in hours."""
    return compute_error_by_lead(
        build_forecast_pairs(load(spark, data_dir, "weather_responses"))
    )


@job
def forecast_bias_correction(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish a linear correction of the temperature forecasts for every city."""
    corrections = fit_linear_corrections(
        build_forecast_pairs(load(spark, data_dir, "weather_responses"))
    )
    return publish(corrections, MARTS, "forecast_bias_correction", lake)
