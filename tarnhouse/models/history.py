"""Record version history and record-level lineage for the daily marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import CONTENT_COLUMNS
from tarnhouse.functions.columns import any_null
from tarnhouse.functions.temporal import cast_to_date
from tarnhouse.jobs import job
from tarnhouse.lakehouse import METADATA, SILVER, Lakehouse, publish
from tarnhouse.models.gold import DAILY_MARTS, mart_name
from tarnhouse.models.silver import is_valid_observation
from tarnhouse.models.staging import get_latest_measurements, get_latest_records
from tarnhouse.operators.timelines import Timelines, detect_skewed_keys
from tarnhouse.sources.inputs import load_raw


def build_record_versions(raw: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, collapsing consecutive loads of the same content into a version."""
    valid_df = raw.drop("raw_payload").filter(~any_null(["record_hash", "loaded_at"]))
    loads = get_latest_records(valid_df, within=["loaded_at"]).select(
        "record_hash", "loaded_at", *CONTENT_COLUMNS
    )
    timelines = Timelines(
        ["record_hash"], ["loaded_at"], detect_skewed_keys(valid_df, "record_hash")
    )
    return timelines.collapse_runs(loads, CONTENT_COLUMNS).select(
        "record_hash",
        F.col("run_no").alias("version_no"),
        *CONTENT_COLUMNS,
        F.col("loaded_at").alias("valid_from"),
        F.col("next_run_at").alias("valid_to"),
        F.col("run_length").alias("loads_count"),
    )


def build_record_lineage(raw: DataFrame) -> DataFrame:
    """Map each observation used by a daily mart to its mart row, with Raw delivery statistics."""
    records = get_latest_measurements(
        raw, deliveries_count=F.count("*"), first_ingestion_date=F.min("ingestion_date")
    )
    day = cast_to_date("observed_at")
    mart_id = F.coalesce(
        *(F.when(mart.takes(), mart.row_id(day)) for mart in DAILY_MARTS.values())
    )
    return records.filter(is_valid_observation() & mart_name().isNotNull()).select(
        "record_hash",
        mart_name().alias("mart_name"),
        mart_id.alias("mart_id"),
        "location_name",
        "ingestion_date",
        "deliveries_count",
        "first_ingestion_date",
    )


@job
def record_version_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish each record's change history as versions with validity periods."""
    return publish(
        build_record_versions(load_raw(spark, data_dir)),
        SILVER,
        "record_version_history",
        lake,
    )


@job
def gold_record_lineage(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the lineage from Gold rows to their source records and Raw deliveries."""
    return publish(
        build_record_lineage(load_raw(spark, data_dir)),
        METADATA,
        "gold_record_lineage",
        lake,
    )
