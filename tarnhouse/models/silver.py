"""Silver layer: deduplicated records, valid metric observations and feed freshness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY, REQUIRED_COLUMNS, conform
from tarnhouse.functions.columns import any_null
from tarnhouse.functions.keys import null_to_empty, surrogate_key
from tarnhouse.jobs import job
from tarnhouse.lakehouse import SILVER, Lakehouse
from tarnhouse.models.model import Model
from tarnhouse.models.staging import (
    STAGED_EVENTS,
    get_latest_measurements,
    register_staging_views,
)
from tarnhouse.sources.inputs import load_raw

# Whether a published source events version includes all current records or excludes quarantined ones.
ALL_RECORDS, SOUND_RECORDS = "all", "sound"


def is_valid_observation() -> Column:
    """Check that the metric name, value and observation time are non-null. NaN counts as valid."""
    return ~any_null(["metric_name", "metric_value", "observed_at"])


def observation_id() -> Column:
    return surrogate_key(
        *FEED_KEY, "metric_name", "observed_at", null_to_empty("location_name")
    )


def metric_observations(events: DataFrame) -> DataFrame:
    """Select valid observations. Two hashes for one measurement share an ID, which checks flag."""
    return events.filter(is_valid_observation()).select(
        *FEED_KEY,
        "observed_at",
        "ingestion_date",
        "metric_name",
        "metric_value",
        "location_name",
        "loaded_at",
        "record_hash",
        observation_id().alias("observation_id"),
    )


def dataset_freshness(events: DataFrame) -> DataFrame:
    """Compute freshness and counts per feed over current records, including incomplete ones.

    The input is deduplicated by hash, so a plain count gives the distinct count with no extra shuffle.
    """
    return events.groupBy(*FEED_KEY).agg(
        F.max("observed_at").alias("latest_observed_at"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.min("ingestion_date").alias("first_ingestion_date"),
        F.max("ingestion_date").alias("latest_ingestion_date"),
        F.count("*").alias("records_count"),
        F.count("record_hash").alias("unique_records_count"),
    )


def observations_from_raw(raw: DataFrame) -> DataFrame:
    """Compute Silver observations directly from Raw, for jobs that don't need them persisted."""
    return metric_observations(get_latest_measurements(raw))


# Staging has already deduplicated the records, so there is no need to do it again here.
SOURCE_EVENTS = Model(
    SILVER,
    "silver_source_events",
    STAGED_EVENTS,
    conform,
    not_null=REQUIRED_COLUMNS,
    unique=("record_hash",),
)
METRIC_OBSERVATIONS = Model(
    SILVER,
    "silver_metric_observations",
    SOURCE_EVENTS,
    metric_observations,
    not_null=(
        "observation_id",
        *FEED_KEY,
        "observed_at",
        "metric_name",
        "metric_value",
        "record_hash",
    ),
    unique=("observation_id",),
    sorted_by=("dataset", "metric_name", "observed_at"),
)
DATASET_FRESHNESS = Model(
    SILVER,
    "silver_dataset_freshness",
    SOURCE_EVENTS,
    dataset_freshness,
    not_null=(
        *FEED_KEY,
        "latest_observed_at",
        "latest_loaded_at",
        "records_count",
        "unique_records_count",
    ),
    key=FEED_KEY,
    day="latest_ingestion_date",
)
SILVER_MODELS = (SOURCE_EVENTS, METRIC_OBSERVATIONS, DATASET_FRESHNESS)


def get_published_records_marker(lake: Lakehouse) -> str | None:
    """Return the `records` property of the current source events version, if any."""
    version = SOURCE_EVENTS.table(lake).current()
    return version and version.properties.get("records")


def publish_model(
    model: Model, spark: SparkSession, data_dir: str, lake: Lakehouse | None
) -> DataFrame:
    """Fully refresh a table from its upstream table, building the upstream only if it is missing."""
    lake = lake or Lakehouse.scratch(spark)
    if model is SOURCE_EVENTS:
        model.rebuild(
            lake, register_staging_views(load_raw(spark, data_dir)), records=ALL_RECORDS
        )
    else:
        if not model.upstream.is_published(lake):
            publish_model(model.upstream, spark, data_dir, lake)
        model.rebuild(lake)
    return model.read(lake)


@job
def silver_source_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the current version of every record, with its payload for audit and replay."""
    return publish_model(SOURCE_EVENTS, spark, data_dir, lake)


@job
def silver_metric_observations(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the valid observations from the current records, each with a stable surrogate key."""
    return publish_model(METRIC_OBSERVATIONS, spark, data_dir, lake)


@job
def silver_dataset_freshness(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish each feed's latest timestamps, ingestion date range and record counts."""
    return publish_model(DATASET_FRESHNESS, spark, data_dir, lake)
