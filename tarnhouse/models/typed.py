"""Typed Silver tables, one per service type, built from stored API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.geo import is_located
from tarnhouse.jobs import job
from tarnhouse.lakehouse import METADATA, SILVER, Lakehouse, publish
from tarnhouse.operators.latest import latest_by_key
from tarnhouse.operators.timelines import Timelines
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.adapter import materialize_parsed
from tarnhouse.sources.indicator_service import (
    POINT_KEY,
    RESPONSE_ORDER,
    validate_elements,
    point_timelines,
    deduplicate_points,
)
from tarnhouse.sources.inputs import load
from tarnhouse.sources.quake_bulletins import is_deleted
from tarnhouse.sources.weather_service import (
    METRICS,
    hourly_entries,
    materialize_bodies,
)
from tarnhouse.storage.shared import work_scope

# Sort order for entries with the same city and hour; the latest entry sorts last.
ENTRY_ORDER = ("fetched_at", "response_id", "position")
# Load time only breaks ties between reports of the same revision.
REVISION_ORDER = ("updated_at", "loaded_at")


def weather_hourly(responses: DataFrame) -> DataFrame:
    """Return one row per city and UTC hour, with all values from the latest response covering it."""
    key_columns = ["location_name", "observed_at"]
    columns = [
        *key_columns,
        *METRICS.values(),
        "is_forecast",
        "response_id",
        "fetched_at",
    ]
    entries = hourly_entries(responses).select(*columns, "position")
    return latest_by_key(entries, key_columns, ENTRY_ORDER).select(*columns)


def get_active_events(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each event's latest report, excluding deleted events."""
    projected_df = reports.select("event_code", *REVISION_ORDER, "status", *columns)
    return latest_by_key(projected_df, ["event_code"], REVISION_ORDER).filter(
        ~is_deleted()
    )


def earthquake_events(reports: DataFrame) -> DataFrame:
    """Return active events with their revision counts. Invalid coordinates are set to null."""
    revisions = latest_by_key(
        reports.drop("linked_codes"),
        ["event_code", "updated_at"],
        ["loaded_at"],
        first_loaded_at=F.min("loaded_at"),
    )
    events = latest_by_key(
        revisions,
        ["event_code"],
        REVISION_ORDER,
        revisions_count=F.count("*"),
        first_loaded_at=F.min("first_loaded_at"),
    )
    coordinates = {
        name: F.when(is_located(), F.col(name)) for name in ("latitude", "longitude")
    }
    return events.filter(~is_deleted()).withColumns(coordinates).drop("loaded_at")


def macro_indicators(elements: DataFrame, timelines: Timelines) -> DataFrame:
    """Return the first value, latest value and revision count for each series and date."""
    points = deduplicate_points(elements)
    point_versions = points.withColumn(
        "sighting", F.struct(*RESPONSE_ORDER, "metric_value")
    )
    is_revision = F.col("sighting.metric_value") != F.col("previous.metric_value")
    return (
        timelines.with_earlier_max(point_versions, "sighting", "previous")
        .groupBy(*POINT_KEY)
        .agg(
            F.max("sighting")["metric_value"].alias("metric_value"),
            F.min("sighting")["metric_value"].alias("first_metric_value"),
            F.count_if(is_revision).alias("revisions_count"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("latest_fetched_at"),
        )
    )


def _publish_with_reject_counts(
    lake: Lakehouse, name: str, df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    """Publish a table and write its rejected row counts by reason to `metadata.<name>_unusable`."""
    reject_counts = (
        validated_df.filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count("*").alias("rows_count"))
    )
    published_df, _ = run_in_parallel(
        lake.spark,
        [
            lambda: lake.publish(SILVER, name, df),
            lambda: lake.publish(METADATA, f"{name}_unusable", reject_counts),
        ],
    )
    return published_df


@job
def silver_weather_hourly(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish one typed row per city and UTC hour, taken from the latest response."""
    lake = lake or Lakehouse.scratch(spark)
    with work_scope(spark):
        responses = materialize_bodies(load(spark, data_dir, "weather_responses"))
        return _publish_with_reject_counts(
            lake, "silver_weather_hourly", weather_hourly(responses), responses
        )


@job
def silver_earthquake_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the latest revision of each earthquake, excluding deleted events."""
    events = earthquake_events(load(spark, data_dir, "quake_reports"))
    return publish(events, SILVER, "silver_earthquake_events", lake)


@job
def silver_macro_indicators(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the first and latest value of every data point in each economic series."""
    responses = load(spark, data_dir, "indicator_responses")
    lake = lake or Lakehouse.scratch(spark)
    with work_scope(spark):
        elements = materialize_parsed(validate_elements(responses).drop("original"))
        points = macro_indicators(elements, point_timelines(responses))
        return _publish_with_reject_counts(
            lake, "silver_macro_indicators", points, elements
        )
