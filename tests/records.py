"""Helpers for building small Raw layer test inputs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.contract import RAW_COLUMNS, RAW_SCHEMA
from tarnhouse.lakehouse import Lakehouse
from tarnhouse.session import create_local_dataframe

DAY = date(2025, 3, 9)
NOON = datetime(2025, 3, 9, 12)

_DEFAULTS = {
    "source": "station",
    "dataset": "weather_sample",
    "ingestion_date": DAY,
    "loaded_at": NOON,
    "raw_payload": "{}",
    "observed_at": NOON,
    "metric_name": "temperature_celsius",
    "metric_value": 20.0,
}


def event(record_hash: str | None, **changes) -> tuple:
    """Build a valid temperature record and apply `changes`. The location defaults to the hash."""
    values = {
        **_DEFAULTS,
        "record_hash": record_hash,
        "location_name": record_hash,
        **changes,
    }
    assert values.keys() == set(RAW_COLUMNS)
    return tuple(values[name] for name in RAW_COLUMNS)


def make_record_on_day(days: int, record_hash: str, **changes) -> tuple:
    """Build a record observed, loaded and ingested `days` days after the default date."""
    ts = NOON + timedelta(days)
    time_fields = {"ingestion_date": ts.date(), "loaded_at": ts, "observed_at": ts}
    return event(record_hash, **time_fields, **changes)


def raw(*events: tuple) -> DataFrame:
    return make_df(RAW_SCHEMA, *events)


def make_df(schema: str, *rows: tuple) -> DataFrame:
    return create_local_dataframe(SparkSession.active(), rows, schema)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises inside a Spark task, to simulate a mid-write failure."""
    return df.repartition(2).filter(
        "assert_true(spark_partition_id() < 0, 'disk full') is null"
    )


def list_raw_files(lake: Lakehouse) -> set[str]:
    return {row.file for row in lake.raw.list().files.collect()}
