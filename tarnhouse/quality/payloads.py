"""Audits of stored payloads for consistency with the extracted columns and for schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY, MACRO_INDICATORS
from tarnhouse.functions.columns import any_null, evaluate_once
from tarnhouse.functions.json_values import (
    JSON_OBJECT,
    as_number_or_numeric_text,
    as_string,
    json_type,
    with_parsed_json,
)
from tarnhouse.functions.temporal import parse_zoned_time
from tarnhouse.jobs import job
from tarnhouse.models.staging import get_latest_records
from tarnhouse.operators.joins import join_null_safe
from tarnhouse.sources.inputs import load_raw
from tarnhouse.storage.shared import materialize


def with_payload_entries(records: DataFrame) -> DataFrame:
    """Add `entries`, a map of the payload's top-level fields, or null if it isn't a JSON object."""
    return with_parsed_json(records, "entries", "raw_payload", JSON_OBJECT)


def payload_value() -> Column:
    """Extract the measurement from `entries`: by `value` for macro indicators, else by metric name."""
    key = F.when(F.col("dataset") == MACRO_INDICATORS, "value").otherwise(
        F.col("metric_name")
    )
    return as_number_or_numeric_text(F.col("entries")[key])


def replay_audit(records: DataFrame) -> DataFrame:
    """Reparse each payload's value and timestamp and compare them with the stored columns."""
    reparsed = (
        with_payload_entries(records)
        .withColumn(
            "time_text", evaluate_once(as_string(F.col("entries")["observed_at"]))
        )
        .withColumn("payload_value", evaluate_once(payload_value()))
        .withColumn(
            "payload_observed_at", evaluate_once(parse_zoned_time(F.col("time_text")))
        )
    )
    verdict = (
        F.when(F.col("entries").isNull(), "unreadable")
        .when(any_null(["payload_value", "payload_observed_at"]), "incomplete")
        .when(~F.equal_null("payload_value", "metric_value"), "value_differs")
        .when(~F.equal_null("payload_observed_at", "observed_at"), "time_differs")
        .otherwise("consistent")
    )
    return reparsed.select(
        "record_hash",
        *FEED_KEY,
        "payload_value",
        "payload_observed_at",
        verdict.alias("verdict"),
    )


def payload_fields(raw: DataFrame) -> DataFrame:
    """Return the frequency and ingestion date range per feed, top-level field and JSON type."""
    exploded_fields = (
        with_payload_entries(raw)
        .filter(F.col("entries").isNotNull())
        .select(
            *FEED_KEY,
            "ingestion_date",
            F.posexplode_outer("entries").alias("place", "field_name", "value"),
        )
    )
    # Count each payload at its first field to avoid parsing the JSON again for the feed totals.
    field_stats = materialize(
        exploded_fields.groupBy(
            *FEED_KEY, "field_name", json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("rows_count"),
            F.min("ingestion_date").alias("first_ingestion_date"),
            F.max("ingestion_date").alias("latest_ingestion_date"),
            F.count_if(F.zeroifnull("place") == 0).alias("payloads"),
        )
    )
    feed_totals = field_stats.groupBy(*FEED_KEY).agg(
        F.sum("payloads").alias("feed_payloads")
    )
    return (
        join_null_safe(
            field_stats.filter(F.col("field_name").isNotNull()), feed_totals, FEED_KEY
        )
        .withColumn("row_share", F.col("rows_count") / F.col("feed_payloads"))
        .drop("payloads", "feed_payloads")
    )


@job
def payload_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every current record's value and timestamp against its stored payload."""
    return replay_audit(get_latest_records(load_raw(spark, data_dir)))


@job
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's payload fields and when they are added, removed or change type."""
    return payload_fields(load_raw(spark, data_dir))
