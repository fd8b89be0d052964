"""Jobs that publish records to the Raw zone and smoke-test the write path."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import (
    EARTHQUAKES,
    FEED_KEY,
    PARTITION_COLUMNS,
    MACRO_INDICATORS,
    MAGNITUDE,
    RAW_SCHEMA,
    TEMPERATURE,
    WEATHER,
)
from tarnhouse.functions.numeric import total
from tarnhouse.jobs import job
from tarnhouse.lakehouse import Lakehouse
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.inputs import load_raw
from tarnhouse.storage.raw_zone import RawZone

# The built-in jobs share this batch name, so each job's input replaces the previous job's.
INPUT_BATCH = "raw_source_events"

# One measurement for each mart: dataset, metric and value.
PROBE_MEASUREMENTS = (
    (WEATHER, TEMPERATURE, 17.25),
    (EARTHQUAKES, MAGNITUDE, 3.5),
    (MACRO_INDICATORS, "probe_index", 101.5),
)
PROBE_SOURCE = "smoke_probe"
PROBE_TIME = datetime(2025, 5, 2, 6)


def build_raw_lakehouse(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None
) -> Lakehouse:
    """Publish the Raw events in `data_dir` as one replaceable batch and return the lakehouse."""
    lake = lake or Lakehouse.scratch(spark)
    lake.raw.publish(load_raw(spark, data_dir), INPUT_BATCH)
    return lake


def folder_totals() -> list[Column]:
    """Return the aggregates used to reconcile a partition with its input."""
    return [
        F.count("*").alias("rows_count"),
        F.count_distinct("record_hash").alias("hashes_count"),
        total(F.octet_length("raw_payload")).alias("payload_bytes"),
    ]


def folder_summary(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*PARTITION_COLUMNS).agg(
        *folder_totals(), F.max("loaded_at").alias("latest_loaded_at")
    )


def probe_records(spark: SparkSession, probe_time: datetime = PROBE_TIME) -> DataFrame:
    rows = [
        (
            PROBE_SOURCE,
            dataset,
            probe_time.date(),
            probe_time,
            f"smoke_{dataset}",
            "{}",
            probe_time,
            metric,
            value,
            "Probeton",
        )
        for dataset, metric, value in PROBE_MEASUREMENTS
    ]
    return create_local_dataframe(spark, rows, RAW_SCHEMA)


def publish_probe(zone: RawZone, probe_time: datetime = PROBE_TIME) -> int:
    """Publish one probe record per mart, replacing the previous probe batch."""
    return zone.publish(probe_records(zone.spark, probe_time), PROBE_SOURCE)


@job
def raw_zone_publish(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish all records unchanged, then read them back and summarize each Raw partition."""
    return folder_summary(
        build_raw_lakehouse(spark, data_dir, lake).raw.read(allow_empty=True)
    )


@job
def smoke_feed_publish(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the probe twice to a populated Raw zone to show that writes are idempotent."""
    zone = build_raw_lakehouse(spark, data_dir, lake).raw
    publish_probe(zone)
    publish_probe(zone)
    return (
        zone.read()
        .groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("rows_count"),
            F.max("loaded_at").alias("latest_loaded_at"),
            F.max("metric_value").alias("max_metric_value"),
        )
    )
