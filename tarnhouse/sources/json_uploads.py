"""Adapter for JSON Lines uploads: one measurement per line, in a producer-specific format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY
from tarnhouse.functions.json_values import (
    JSON_OBJECT,
    as_integer,
    as_number_or_numeric_text,
    as_string,
    with_parsed_json,
)
from tarnhouse.functions.keys import compute_record_hash
from tarnhouse.functions.numeric import is_finite
from tarnhouse.functions.temporal import from_epoch_millis, parse_zoned_time
from tarnhouse.jobs import job
from tarnhouse.lakehouse import Lakehouse
from tarnhouse.sources.adapter import (
    WHOLE_INPUT,
    write_batch,
    read_landed_records,
    to_raw_records,
)
from tarnhouse.sources.inputs import load
from tarnhouse.storage.shared import materialize, work_scope

ADAPTER = "json_uploads"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line into a measurement and a rejection `reason` (null if valid).

    Timestamps may be epoch milliseconds or ISO strings with a time zone, and are converted to UTC.
    """
    fields = F.col("entries")
    parsed = (
        with_parsed_json(
            lines.filter(F.col("line_text") != ""), "entries", "line_text", JSON_OBJECT
        )
        .withColumn("time_text", as_string(fields["observed_at"]))
        .withColumns(
            {
                "observed_at": F.coalesce(
                    parse_zoned_time(F.col("time_text")),
                    from_epoch_millis(as_integer(fields["observed_at"])),
                ),
                "metric_name": as_string(fields["metric_name"]),
                "metric_value": as_number_or_numeric_text(fields["metric_value"]),
                "location_name": as_string(fields["location_name"]),
            }
        )
    )
    value = F.col("metric_value")
    reason = (
        F.when(fields.isNull(), "not_a_json_object")
        .when(F.col("observed_at").isNull(), "bad_observed_at")
        .when(F.col("metric_name").isNull(), "bad_metric_name")
        .when(value.isNull() | ~is_finite(value), "bad_metric_value")
    )
    return parsed.withColumn("reason", reason).drop("entries", "time_text")


def ingest_json(lake: Lakehouse, lines: DataFrame, batch: str) -> DataFrame:
    """Write valid lines to Raw, quarantine the rest, and return the counts per source.

    `lines` are numbered lines with the `source`, `dataset` and `received_at` of their file.
    """
    is_valid = F.col("reason").isNull()
    with work_scope(lake.spark):
        validated = materialize(validate_lines(lines))
        return write_batch(
            lake,
            ADAPTER,
            batch,
            records=to_raw_records(
                validated.filter(is_valid),
                loaded_at=F.col("received_at"),
                record_hash=compute_record_hash(*FEED_KEY, "line_text"),
                raw_payload=F.col("line_text"),
            ),
            rejected=validated.filter(~is_valid).select(
                "file_id", "line_no", *FEED_KEY, "line_text", "reason"
            ),
            counts=validated.groupBy("source").agg(
                F.count_if(is_valid).alias("accepted_count"),
                F.count_if(~is_valid).alias("rejected_count"),
            ),
        )


@job
def json_adapter_ingest(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Map JSON Lines uploads to the Raw contract, in UTC, and return the ingested records."""
    lake = lake or Lakehouse.scratch(spark)
    ingest_json(lake, load(spark, data_dir, "json_lines"), WHOLE_INPUT)
    return read_landed_records(lake, ADAPTER, WHOLE_INPUT)
