"""Adapter for polled seismic bulletins, where the same event revision appears in many polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import EARTHQUAKES, MAGNITUDE
from tarnhouse.functions.columns import named_struct
from tarnhouse.functions.keys import compute_record_hash
from tarnhouse.functions.temporal import format_iso_timestamp
from tarnhouse.jobs import job
from tarnhouse.lakehouse import Lakehouse
from tarnhouse.operators.joins import union_all
from tarnhouse.operators.latest import latest_by_key
from tarnhouse.operators.timelines import Timelines, detect_skewed_keys
from tarnhouse.sources.adapter import (
    WHOLE_INPUT,
    write_batch,
    read_adapter_state,
    read_landed_records,
    to_raw_records,
)
from tarnhouse.sources.inputs import load
from tarnhouse.storage.shared import materialize, work_scope

ADAPTER = "quake_bulletins"
MEASURES = (MAGNITUDE, "depth_km")
_REPORT_KEY = ("event_code", "updated_at", "loaded_at")


def is_deleted(status: Column | str = "status") -> Column:
    """Return whether a report marks its event as deleted. A null status gives false."""
    return F.equal_null(status, F.lit("deleted"))


def filter_newer_reports(reports: DataFrame, ingested: DataFrame) -> DataFrame:
    """Keep reports newer than any revision of the event seen or `ingested` up to the same poll."""
    new_reports = reports.join(ingested, ["event_code", "updated_at"], "anti").select(
        reports.columns
    )
    previous_reports = ingested.join(reports.select("event_code"), "event_code", "semi")
    history = union_all(
        [new_reports.withColumn("is_new", F.lit(True)), previous_reports]
    )
    latest_per_poll = latest_by_key(
        history, ["event_code", "loaded_at"], ["updated_at"]
    )
    timelines = Timelines(
        ["event_code"], ["loaded_at"], detect_skewed_keys(history, "event_code")
    )
    with_previous_max = timelines.with_earlier_max(
        latest_per_poll, "updated_at", "seen"
    )
    return with_previous_max.filter(
        "is_new and (seen is null or updated_at > seen)"
    ).select(reports.columns)


def to_measurement_records(reports: DataFrame) -> DataFrame:
    """Build a magnitude and a depth record per report. Deletions emit null values as tombstones."""
    payload_fields = {
        name: (
            format_iso_timestamp(F.col(name))
            if dtype == "timestamp_ntz"
            else F.col(name)
        )
        for name, dtype in reports.dtypes
    }
    payload = F.to_json(
        named_struct(observed_at=payload_fields["event_time"], **payload_fields)
    )
    measures = [
        named_struct(
            metric_name=F.lit(name), metric_value=F.when(~is_deleted(), F.col(name))
        )
        for name in MEASURES
    ]
    return to_raw_records(
        reports.withColumn("raw_payload", payload).select(
            "*", F.inline(F.array(*measures))
        ),
        source=F.col("network"),
        dataset=F.lit(EARTHQUAKES),
        record_hash=compute_record_hash(F.lit(ADAPTER), "event_code", "metric_name"),
        observed_at=F.col("event_time"),
    )


def ingest_bulletins(lake: Lakehouse, reports: DataFrame, batch: str) -> DataFrame:
    """Ingest each revision once, skip stale ones, and count the ingested and skipped reports.

    Ingested revisions are tracked in the adapter state, so polls may come in batches of any size.
    """
    with work_scope(lake.spark):
        previous_state = read_adapter_state(
            lake, ADAPTER, batch, like=reports.select(*_REPORT_KEY)
        )
        new_reports = materialize(filter_newer_reports(reports, previous_state))
        write_kwargs = {
            "counts": _counts(reports, new_reports),
            "remembered": new_reports.select(*_REPORT_KEY),
        }
        return write_batch(
            lake, ADAPTER, batch, to_measurement_records(new_reports), **write_kwargs
        )


def _counts(reports: DataFrame, ingested: DataFrame) -> DataFrame:
    total_counts = reports.groupBy("network").agg(F.count("*").alias("seen"))
    ingested_count = F.zeroifnull("count")
    return total_counts.join(
        ingested.groupBy("network").count(), "network", "left"
    ).select(
        "network",
        ingested_count.alias("landed_count"),
        (F.col("seen") - ingested_count).alias("skipped_count"),
    )


@job
def quake_adapter_ingest(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest each new revision of a seismic bulletin as Raw records, and return them."""
    lake = lake or Lakehouse.scratch(spark)
    ingest_bulletins(lake, load(spark, data_dir, "quake_reports"), WHOLE_INPUT)
    return read_landed_records(lake, ADAPTER, WHOLE_INPUT)
