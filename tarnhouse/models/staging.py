"""Staging layer: non-materialized views of the latest version of each Raw record."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import REQUIRED_COLUMNS, WEATHER, conform
from tarnhouse.jobs import job
from tarnhouse.lakehouse import RAW_SOURCES, STAGING, Lakehouse
from tarnhouse.models.model import Model
from tarnhouse.operators.joins import union_all
from tarnhouse.operators.latest import latest_by_key
from tarnhouse.operators.screens import build_duplicate_filter
from tarnhouse.sources.landing import build_raw_lakehouse
from tarnhouse.storage.raw_zone import RawZone, partition_glob
from tarnhouse.storage.shared import materialize

# Prefer the latest load, then the latest observation. The remaining columns, followed by the
# payload, are only tie-breakers that keep deduplication deterministic.
VERSION_ORDER = (
    "loaded_at",
    "observed_at",
    "source",
    "dataset",
    "ingestion_date",
    "metric_name",
    "metric_value",
    "location_name",
)


def get_latest_records(
    raw: DataFrame, within: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Return the latest row per `record_hash`, across all feeds or per group of `within` columns.

    All null hashes count as one record. `aggs` are computed over all deliveries of a record.
    """
    return latest_by_key(raw, [*within, "record_hash"], VERSION_ORDER, **aggs)


def get_latest_measurements(raw: DataFrame, **aggs: Column) -> DataFrame:
    """Return the latest records without `raw_payload`, to avoid reading and shuffling it.

    The payload is the last tie-breaker, so dropping it does not affect the other columns.
    """
    return get_latest_records(raw.drop("raw_payload"), **aggs)


def get_latest_with_empty_payloads(raw: DataFrame) -> DataFrame:
    """Return the latest records with non-null payloads set to empty strings, for null checks."""
    empty_payload = F.when(F.col("raw_payload").isNotNull(), "")
    return get_latest_records(raw.withColumn("raw_payload", empty_payload))


def split_latest_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest records as (already unique, deduplicated). The first part isn't shuffled."""
    duplicates_df, unique_df = build_duplicate_filter(raw, ["record_hash"]).split(raw)
    return unique_df, get_latest_records(duplicates_df)


def deduplicated(raw: DataFrame) -> DataFrame:
    """Return the latest records from stored input, which is cheaper to rescan than to shuffle."""
    return union_all(split_latest_records(raw))


_RECORD_CHECKS = {"not_null": REQUIRED_COLUMNS, "unique": ("record_hash",)}
RAW_CONTRACT = Model(
    RAW_SOURCES, "generic_raw_contract", None, deduplicated, **_RECORD_CHECKS
)
STAGED_EVENTS = Model(
    STAGING, "stg_raw_source_events", RAW_CONTRACT, conform, **_RECORD_CHECKS
)
VIEWS = (RAW_CONTRACT, STAGED_EVENTS)
# Temp view names are shared across a session, so lock to ensure each thread reads its own view.
_view_registration_lock = threading.Lock()


def register_staging_views(raw: DataFrame, *, reused: bool = False) -> DataFrame:
    """Register both temp views over the Raw data and return the staging view's DataFrame.

    If `reused` is set, redelivered records are deduplicated once and materialized to a temp file.
    """
    unique_df, deduped_df = split_latest_records(conform(raw))
    records = _register(RAW_CONTRACT, unique_df.union(deduped_df))
    staged_df = _register(STAGED_EVENTS, STAGED_EVENTS.transform(records))
    return (
        STAGED_EVENTS.transform(unique_df.union(materialize(deduped_df)))
        if reused
        else staged_df
    )


def _register(view: Model, df: DataFrame) -> DataFrame:
    with _view_registration_lock:
        df.createOrReplaceTempView(view.name)
        return df.sparkSession.table(view.name)


def read_feed(zone: RawZone, source: str, dataset: str | None = None) -> DataFrame:
    """Read and deduplicate one source in isolation, without listing other partitions."""
    return get_latest_records(zone.read(partition_glob(source, dataset)))


@job
def staging_source_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest the events into Raw and read each record's latest version from the staging view."""
    return register_staging_views(build_raw_lakehouse(spark, data_dir, lake).raw.read())


@job
def raw_scoped_read(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    source: str = "wx_grid",
    dataset: str = WEATHER,
) -> DataFrame:
    """Ingest the events into Raw and deduplicate one feed without scanning other partitions."""
    return read_feed(build_raw_lakehouse(spark, data_dir, lake).raw, source, dataset)
