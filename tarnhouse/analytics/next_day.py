"""Next-day forecasting of each city's mean temperature.

A single ridge regression across all cities models mean reversion: it predicts the day-over-day
change from the differences between trailing averages and the previous day's mean. The model has
no city-specific parameters, so it also applies to cities unseen in training.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.analytics.weather import (
    compute_daily_means,
    load_temperatures,
    preceding_days_window,
)
from tarnhouse.functions.numeric import total
from tarnhouse.jobs import job
from tarnhouse.lakehouse import METADATA, Lakehouse
from tarnhouse.session import create_local_dataframe
from tarnhouse.storage.shared import materialize

MODEL_TABLE = "next_day_temperature_model"
SCORES_TABLE = "next_day_temperature_scores"
# Feature name -> lookback in days. Each feature is the trailing average minus yesterday's mean.
FEATURES = {f"pull_{days}": days for days in (2, 7, 28, 90)}
_RIDGE_PENALTY = 10.0


def build_features(readings: DataFrame) -> DataFrame:
    """Build features per city and day from earlier days only, requiring a previous-day mean."""
    previous_mean = F.avg("avg_celsius").over(preceding_days_window(1))
    feature_cols = {
        name: F.avg("avg_celsius").over(preceding_days_window(days)) - previous_mean
        for name, days in FEATURES.items()
    }
    return (
        compute_daily_means(readings, "location_name")
        .withColumns({"previous_celsius": previous_mean, **feature_cols})
        .filter(F.col("previous_celsius").isNotNull())
        .withColumnRenamed("avg_celsius", "actual_celsius")
    )


def train(lake: Lakehouse, training_data: DataFrame) -> None:
    """Fit and save the ridge regression weights.

    With few examples the weights stay near 0, approximating a persistence forecast.
    """
    target = F.col("actual_celsius") - F.col("previous_celsius")
    sum_exprs = (
        total(F.col(a) * b) for a in FEATURES for b in (*map(F.col, FEATURES), target)
    )
    sums = np.reshape(training_data.agg(*sum_exprs).first(), (len(FEATURES), -1))
    solution = np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)), sums[:, -1]
    )
    # Round the weights so that predictions do not depend on floating-point summation order.
    weights = solution.round(6).tolist()
    weights_df = create_local_dataframe(
        lake.spark, zip(FEATURES, weights), "feature string, weight double"
    )
    lake.table(METADATA, MODEL_TABLE).replace(weights_df.coalesce(1))


def predict(lake: Lakehouse, features: DataFrame) -> DataFrame:
    """Add `predicted_celsius` using the saved model and drop the feature columns."""
    weights = dict(lake.table(METADATA, MODEL_TABLE).read().collect())
    change = sum(F.col(name) * weights[name] for name in FEATURES)
    return features.withColumn(
        "predicted_celsius", F.col("previous_celsius") + change
    ).drop(*FEATURES)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a persistence (previous-day) baseline."""
    prediction_cols = {
        "model_rmse": "predicted_celsius",
        "previous_day_rmse": "previous_celsius",
    }
    return predictions.agg(
        F.count("*").alias("days_count"),
        *(
            F.sqrt(F.avg((F.col(column) - F.col("actual_celsius")) ** 2)).alias(
                metric_name
            )
            for metric_name, column in prediction_cols.items()
        ),
    )


def backtest(lake: Lakehouse, readings: DataFrame, held_out_from: date) -> DataFrame:
    """Train on days before `held_out_from`, predict the rest, and save the evaluation metrics."""
    features = materialize(build_features(readings))
    is_held_out = F.col("metric_date") >= held_out_from
    train(lake, features.filter(~is_held_out))
    predictions = predict(lake, features.filter(is_held_out))
    lake.table(METADATA, SCORES_TABLE).replace(evaluate_predictions(predictions))
    return predictions


@job
def temperature_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    held_out_from: date = date(2025, 4, 17),
) -> DataFrame:
    """Train the next-day mean temperature model and return each city's holdout predictions."""
    return backtest(
        lake or Lakehouse.scratch(spark),
        load_temperatures(spark, data_dir),
        held_out_from,
    )
