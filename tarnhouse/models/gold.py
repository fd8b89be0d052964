"""Gold layer: daily marts for weather, earthquakes, economic indicators and feed health."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import (
    EARTHQUAKES,
    FEED_KEY,
    MACRO_INDICATORS,
    MAGNITUDE,
    TEMPERATURE,
    WEATHER,
)
from tarnhouse.functions.keys import null_to_empty, surrogate_key
from tarnhouse.jobs import job
from tarnhouse.lakehouse import MARTS, Lakehouse, publish
from tarnhouse.models.model import Model
from tarnhouse.models.silver import (
    DATASET_FRESHNESS,
    METRIC_OBSERVATIONS,
    observations_from_raw,
    publish_model,
)
from tarnhouse.operators.rollup import Measure, daily_rollup
from tarnhouse.sources.inputs import load_raw


@dataclass(frozen=True, eq=False)
class DailyMart:
    """Aggregates one dataset's observations into daily statistics with a surrogate key."""

    dataset: str
    # None includes every metric in the dataset.
    metric: str | None
    day: str
    grain: tuple[str, ...]
    # The first measure must be the observation count.
    measures: Mapping[str, Measure]
    id_column: str
    # The surrogate key is built from the feed key, this column and the date.
    id_subject: str

    @property
    def count_column(self) -> str:
        return next(iter(self.measures))

    @property
    def mean_column(self) -> str:
        return next(name for name, measure in self.measures.items() if measure is F.avg)

    def takes(self) -> Column:
        """Return a predicate matching the observations that belong in this mart."""
        in_dataset = F.col("dataset") == self.dataset
        if self.metric is None:
            return in_dataset
        return in_dataset & (F.col("metric_name") == self.metric)

    def row_id(self, date_col: Column) -> Column:
        return surrogate_key(*FEED_KEY, null_to_empty(self.id_subject), date_col)

    def aggregate(self, observations: DataFrame) -> DataFrame:
        """Compute the mart's daily aggregates, without the surrogate key."""
        return daily_rollup(
            observations.filter(self.takes()), self.grain, self.day, self.measures
        )

    def __call__(self, observations: DataFrame) -> DataFrame:
        return self.aggregate(observations).withColumn(
            self.id_column, self.row_id(F.col(self.day))
        )


environment_city_daily = DailyMart(
    dataset=WEATHER,
    metric=TEMPERATURE,
    day="metric_date",
    grain=(*FEED_KEY, "location_name", "metric_date"),
    measures={
        "observations_count": F.count,
        "avg_temperature_celsius": F.avg,
        "min_temperature_celsius": F.min,
        "max_temperature_celsius": F.max,
    },
    id_column="environment_city_daily_id",
    id_subject="location_name",
)
earthquake_summary_daily = DailyMart(
    dataset=EARTHQUAKES,
    metric=MAGNITUDE,
    day="event_date",
    grain=(*FEED_KEY, "location_name", "event_date"),
    measures={"events_count": F.count, "avg_magnitude": F.avg, "max_magnitude": F.max},
    id_column="earthquake_summary_daily_id",
    id_subject="location_name",
)
# The surrogate key excludes the location, so a source that reports the same indicator for two
# economies fails the uniqueness check.
macro_indicators_daily = DailyMart(
    dataset=MACRO_INDICATORS,
    metric=None,
    day="metric_date",
    grain=(*FEED_KEY, "location_name", "metric_date", "metric_name"),
    measures={"observations_count": F.count, "avg_metric_value": F.avg},
    id_column="macro_indicators_daily_id",
    id_subject="metric_name",
)


def feed_health_daily(freshness: DataFrame) -> DataFrame:
    """Return one row of health metrics per feed, as of its latest ingestion date.

    Duplicates are counted after deduplication, so only a null hash is reported as a duplicate.
    See `raw_duplicate_volume` for actual redelivery counts.
    """
    return freshness.select(
        *FEED_KEY,
        F.col("latest_ingestion_date").alias("health_date"),
        "first_ingestion_date",
        "latest_observed_at",
        "latest_loaded_at",
        "records_count",
        "unique_records_count",
        (F.col("records_count") - F.col("unique_records_count")).alias(
            "duplicate_records_count"
        ),
        surrogate_key(*FEED_KEY, "latest_ingestion_date").alias("feed_health_daily_id"),
    )


def _daily_model(name: str, mart: DailyMart, extra_required_column: str) -> Model:
    required_columns = (mart.id_column, *FEED_KEY, mart.day, extra_required_column)
    checks = {"not_null": required_columns, "unique": (mart.id_column,)}
    return Model(
        MARTS, name, METRIC_OBSERVATIONS, mart, **checks, key=mart.grain, day=mart.day
    )


ENVIRONMENT = _daily_model(
    "gold_environment_city_daily", environment_city_daily, "observations_count"
)
EARTHQUAKE_SUMMARY = _daily_model(
    "gold_earthquake_summary_daily", earthquake_summary_daily, "events_count"
)
MACRO = _daily_model(
    "gold_macro_indicators_daily", macro_indicators_daily, "metric_name"
)
FEED_HEALTH = Model(
    MARTS,
    "gold_feed_health_daily",
    DATASET_FRESHNESS,
    feed_health_daily,
    not_null=("feed_health_daily_id", *FEED_KEY, "health_date", "records_count"),
    unique=("feed_health_daily_id",),
    key=FEED_KEY,
    day="health_date",
)
DAILY_MARTS: dict[Model, DailyMart] = {
    ENVIRONMENT: environment_city_daily,
    EARTHQUAKE_SUMMARY: earthquake_summary_daily,
    MACRO: macro_indicators_daily,
}
GOLD_MODELS = (*DAILY_MARTS, FEED_HEALTH)


def mart_name() -> Column:
    """Return the name of the daily mart an observation belongs to, or null if none matches."""
    return F.coalesce(
        *(F.when(mart.takes(), model.name) for model, mart in DAILY_MARTS.items())
    )


def all_metrics_daily(observations: DataFrame) -> DataFrame:
    measures = {
        "observations_count": F.count,
        "avg_metric_value": F.avg,
        "min_metric_value": F.min,
        "max_metric_value": F.max,
    }
    grain = (*FEED_KEY, "metric_name", "location_name", "metric_date")
    return daily_rollup(observations, grain, "metric_date", measures)


@job
def gold_environment_city_daily(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the daily temperature count, mean, minimum and maximum per source and city."""
    return publish_model(ENVIRONMENT, spark, data_dir, lake)


@job
def gold_earthquake_summary_daily(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish daily earthquake counts and magnitude statistics per source and location."""
    return publish_model(EARTHQUAKE_SUMMARY, spark, data_dir, lake)


@job
def gold_macro_indicators_daily(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish every economic indicator's daily mean per source and economy."""
    return publish_model(MACRO, spark, data_dir, lake)


@job
def gold_feed_health_daily(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish each feed's latest ingestion date, freshness and record counts."""
    return publish_model(FEED_HEALTH, spark, data_dir, lake)


@job
def metric_daily_rollup(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish daily statistics for every metric, including datasets with no dedicated mart."""
    rollup = all_metrics_daily(observations_from_raw(load_raw(spark, data_dir)))
    return publish(rollup, MARTS, "metric_daily_rollup", lake)
