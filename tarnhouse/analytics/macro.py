"""Point-in-time snapshots and monthly changes for economic time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.contract import MACRO_INDICATORS
from tarnhouse.functions.columns import any_null
from tarnhouse.functions.numeric import is_finite, safe_divide
from tarnhouse.functions.temporal import cast_to_date
from tarnhouse.jobs import job
from tarnhouse.operators.calendars import forward_fill_days
from tarnhouse.operators.latest import latest_by_key
from tarnhouse.sources.indicator_service import (
    POINT_KEY,
    RESPONSE_ORDER,
    validate_elements,
)
from tarnhouse.sources.inputs import load, load_raw

SERIES_KEY = ("source", "location_name", "metric_name")


def build_point_in_time_daily(raw: DataFrame) -> DataFrame:
    """Return each series' latest observation as of each day, using only data loaded by that day.

    Reads Raw because Silver does not retain values that were later revised. Each series is
    aggregated to one row per load date, then forward-filled between load dates.
    """
    load_date = cast_to_date("loaded_at")
    valid_rows = raw.filter(
        (F.col("dataset") == MACRO_INDICATORS)
        & ~any_null(["loaded_at", "observed_at", "metric_name"])
        & is_finite(F.col("metric_value"))
    )
    max_load_date = valid_rows.agg(F.max(load_date)).scalar()
    cumulative_window = Window.partitionBy(*SERIES_KEY).orderBy("as_of_date")
    snapshots = (
        valid_rows.groupBy(*SERIES_KEY, load_date.alias("as_of_date"))
        .agg(
            F.max(F.struct("observed_at", "loaded_at", "metric_value")).alias("newest")
        )
        .withColumn("known", F.max("newest").over(cumulative_window))
    )
    return forward_fill_days(snapshots, SERIES_KEY, "as_of_date", max_load_date).select(
        *SERIES_KEY,
        "as_of_date",
        "known.metric_value",
        "known.observed_at",
        "known.loaded_at",
        F.datediff("as_of_date", cast_to_date("known.observed_at")).alias("age_days"),
    )


def compute_monthly_changes(elements: DataFrame) -> DataFrame:
    """Compute each series' monthly mean, close, and 1- and 12-month relative change in close."""
    valid_points = elements.filter(F.col("reason").isNull()).drop("reason", "original")
    latest_points = latest_by_key(
        valid_points, POINT_KEY, [*RESPONSE_ORDER, "position"]
    )
    monthly_stats = latest_points.groupBy(
        "series_id", F.trunc("metric_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("points_count"),
        F.avg("metric_value").alias("avg_value"),
        F.max_by("metric_value", "metric_date").alias("closing_value"),
    )
    series_window = Window.partitionBy("series_id").orderBy("month_no")

    def compute_change(months: int) -> Column:
        prior_close = F.max("closing_value").over(
            series_window.rangeBetween(-months, -months)
        )
        return safe_divide(F.col("closing_value") - prior_close, F.abs(prior_close))

    return (
        monthly_stats.withColumn(
            "month_no", F.year("month_start") * 12 + F.month("month_start")
        )
        .withColumns(
            {"month_change": compute_change(1), "year_change": compute_change(12)}
        )
        .drop("month_no")
    )


@job
def macro_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily point-in-time panel of every indicator, without look-ahead bias."""
    return build_point_in_time_daily(load_raw(spark, data_dir))


@job
def macro_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each economic series' monthly level and month-on-month and year-on-year changes."""
    return compute_monthly_changes(
        validate_elements(load(spark, data_dir, "indicator_responses"))
    )
