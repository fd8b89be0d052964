"""Input tables for the built-in jobs, each stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.contract import RAW_SCHEMA
from tarnhouse.storage.raw_zone import RawZone

INPUT_SCHEMAS = {
    "raw_source_events": RAW_SCHEMA,
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "json_lines": """
        file_id bigint, line_no bigint, source string, dataset string, received_at timestamp_ntz,
        line_text string""",
    "weather_responses": """
        response_id bigint, location_name string, fetched_at timestamp_ntz, http_status int,
        body string""",
    "indicator_responses": """
        response_id bigint, series_id bigint, fetched_at timestamp_ntz, http_status int,
        body string""",
    "quake_reports": """
        event_code string, network string, event_time timestamp_ntz, updated_at timestamp_ntz,
        loaded_at timestamp_ntz, status string, magnitude double, latitude double,
        longitude double, depth_km double, location_name string, linked_codes array<string>""",
    "places": """
        place_id bigint, parent_id bigint, place_name string, kind string, latitude double,
        longitude double""",
    "task_attempts": """
        attempt_id bigint, workflow_id bigint, source string, run_date date, task_name string,
        try_number bigint, state string, started_at timestamp_ntz, ended_at timestamp_ntz,
        rows_ingested bigint, rows_rejected bigint, error_text string""",
    "table_snapshots": """
        snapshot_id bigint, parent_id bigint, table_name string, committed_at timestamp_ntz,
        operation string,
        summary struct<added_records: bigint, deleted_records: bigint, total_records: bigint,
                       total_files: bigint, total_bytes: bigint>""",
    "feed_registry": "feed_id bigint, source string, dataset string, max_age_hours int",
    "metric_rules": "metric_name string, unit string, min_value double, max_value double",
}


class MissingInputError(LookupError):
    pass


class LakeInputs(NamedTuple):
    """A substitute for a data directory that reads Raw events from a lakehouse's Raw zone."""

    zone: RawZone
    data_dir: str | None = None


def load(spark: SparkSession, data_dir: str | LakeInputs, name: str) -> DataFrame:
    if isinstance(data_dir, LakeInputs):
        zone, data_dir = data_dir
        if name == "raw_source_events":
            return zone.read()
        if data_dir is None:
            raise MissingInputError(f"A data folder with the table {name} is needed")
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_raw(spark: SparkSession, data_dir: str | LakeInputs) -> DataFrame:
    return load(spark, data_dir, "raw_source_events")
