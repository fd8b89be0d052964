"""Metadata history tables written by each daily run, and the metrics derived from them."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.temporal import HOUR, micros_between, timestamp
from tarnhouse.lakehouse import METADATA, Lakehouse
from tarnhouse.models.selection import TABLE_MODELS
from tarnhouse.models.silver import DATASET_FRESHNESS
from tarnhouse.operators.joins import union_all
from tarnhouse.plans.run_log import RunReport
from tarnhouse.quality.checks import RESULTS_TABLE, CheckReport
from tarnhouse.session import run_in_parallel, create_local_dataframe

FRESHNESS_TABLE = "feed_freshness_history"
CATALOG_TABLE = "data_catalog_history"
STEPS_TABLE = "run_steps"


def store_run_metadata(
    lake: Lakehouse, run_id: str, checked_at: datetime, report: RunReport
) -> None:
    """Write a run's check, step, catalog and freshness history, replacing its existing rows."""
    check_report = CheckReport(
        tuple(result for step in report.steps for result in step.results)
    )
    tables = {
        RESULTS_TABLE: check_report.to_frame(lake.spark),
        STEPS_TABLE: report.to_frame(lake.spark, timed=True),
        CATALOG_TABLE: _snapshot_catalog(lake),
    }
    if DATASET_FRESHNESS.is_published(lake):
        age_hours = (
            micros_between(F.col("latest_loaded_at"), timestamp(checked_at)) / HOUR
        )
        tables[FRESHNESS_TABLE] = DATASET_FRESHNESS.read(lake).withColumn(
            "age_hours", age_hours
        )
    write_history = partial(lake.keep_for_run, run_id, checked_at)
    run_in_parallel(
        lake.spark, [partial(write_history, name, df) for name, df in tables.items()]
    )


def run_metrics(lake: Lakehouse) -> DataFrame:
    """Return the metrics history, one row per `run_id`, `metric_name`, `subject` and `detail`."""

    def read_metric(
        name: str, table: str, subject: str, detail: str, value: str
    ) -> DataFrame:
        history_df = lake.table(METADATA, table).read()
        return history_df.selectExpr(
            "run_id",
            f"'{name}' as metric_name",
            f"{subject} as subject",
            f"{detail} as detail",
            f"double({value}) as metric_value",
        )

    metrics = [
        (
            "check_failures",
            RESULTS_TABLE,
            "model",
            "column_name || ':' || check_name",
            "failures",
        ),
        ("table_rows", CATALOG_TABLE, "table_name", "''", "row_count"),
    ]
    if lake.table(METADATA, FRESHNESS_TABLE).current():
        metrics += [
            ("feed_records", FRESHNESS_TABLE, "source", "dataset", "records_count"),
            ("feed_age_hours", FRESHNESS_TABLE, "source", "dataset", "age_hours"),
        ]
    return union_all(read_metric(*definition) for definition in metrics)


def _snapshot_catalog(lake: Lakehouse) -> DataFrame:
    rows = []
    for model in TABLE_MODELS:
        table = model.table(lake)
        if version := table.current():
            storage_info = version.struct.toDDL(), table.location(version)
            publish_info = version.sequence_no, datetime.fromisoformat(
                version.written_at
            )
            rows.append(
                (
                    model.layer,
                    model.name,
                    *storage_info,
                    version.row_count,
                    *publish_info,
                )
            )
    schema = """layer string, table_name string, table_schema string, location string,
                row_count bigint, publishes_count int, published_at timestamp_ntz"""
    return create_local_dataframe(lake.spark, rows, schema)
