"""The daily pipeline: ingest Raw, rebuild and test Silver, then rebuild and test Gold.

Tests run after publishing, so if Silver fails them it remains readable and Gold is left unchanged.
Every step is idempotent and its progress is persisted, so an interrupted run can be resumed.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.temporal import utc_now
from tarnhouse.jobs import job
from tarnhouse.lakehouse import QUARANTINE, Lakehouse
from tarnhouse.models.selection import TABLE_MODELS
from tarnhouse.models.silver import ALL_RECORDS, SOUND_RECORDS, SOURCE_EVENTS
from tarnhouse.models.staging import register_staging_views
from tarnhouse.plans.backfill import (
    BACKFILL_DAYS,
    incremental_batches,
    filter_numbered_runs,
)
from tarnhouse.plans.rebuild import PublishListener, rebuild_gold, rebuild_silver
from tarnhouse.plans.run_log import RunReport, RunStopped, run_steps
from tarnhouse.plans.run_metadata import run_metrics, store_run_metadata
from tarnhouse.quality.quarantine import quarantine_table, set_aside_failures
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.inputs import load_raw
from tarnhouse.sources.landing import INPUT_BATCH
from tarnhouse.storage.raw_zone import ALL_PARTITIONS_GLOB

_log = logging.getLogger(__name__)


def run_daily(
    lake: Lakehouse,
    run_id: str,
    raw_batch: DataFrame | None = None,
    *,
    raw_pattern: str = ALL_PARTITIONS_GLOB,
    quarantine: bool = False,
    resume: bool = False,
    take_over: bool = False,
    checked_at: datetime | None = None,
    on_publish: PublishListener | None = None,
) -> RunReport:
    """Run the five steps over the full history, stopping on failure, and store the run metadata.

    `raw_batch` is ingested with `run_id` as its batch ID, so rerunning an ID creates no duplicates.
    Omit it if producers write directly to the Raw zone. `quarantine` quarantines records that
    would fail the Silver checks. `resume` skips steps already completed for this run ID.
    Feed freshness is measured at `checked_at`, which defaults to the end of the run.
    """

    def build_silver() -> int:
        raw = lake.raw.read(raw_pattern)
        staged = (
            set_aside_failures(lake, raw) if quarantine else register_staging_views(raw)
        )
        records = SOUND_RECORDS if quarantine else ALL_RECORDS
        return sum(rebuild_silver(lake, staged, on_publish, records).values())

    return run_steps(
        lake,
        run_id,
        land_raw=lambda: (
            0 if raw_batch is None else lake.raw.publish(raw_batch, run_id)
        ),
        build_silver=build_silver,
        build_gold=lambda: sum(rebuild_gold(lake, on_publish).values()),
        resume=resume,
        take_over=take_over,
        on_finish=lambda report: store_run_metadata(
            lake, run_id, checked_at or utc_now(), report
        ),
    )


@job
def daily_gated_run(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run the daily pipeline on the input events and report the result of each step."""
    report = run_daily(
        lake or Lakehouse.scratch(spark), INPUT_BATCH, load_raw(spark, data_dir)
    )
    return report.to_frame(spark).drop("attempt", "starts_count")


@job
def daily_run_restart(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Test recovery by interrupting the Silver rebuild, then resuming from persisted state."""

    def stop_after_source_events(table_name: str) -> None:
        if table_name == SOURCE_EVENTS.name:
            raise RunStopped

    lake = lake or Lakehouse.scratch(spark)
    raw_batch = load_raw(spark, data_dir)
    try:
        run_daily(lake, INPUT_BATCH, raw_batch, on_publish=stop_after_source_events)
    except RunStopped:
        _log.info("Stopped after publishing %s", SOURCE_EVENTS.name)
    return run_daily(lake.reopened(), INPUT_BATCH, raw_batch, resume=True).to_frame(
        spark
    )


@job
def daily_run_with_quarantine(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run the daily pipeline with quarantine and report row and failed check counts per table."""
    lake = lake or Lakehouse.scratch(spark)
    report = run_daily(lake, INPUT_BATCH, load_raw(spark, data_dir), quarantine=True)
    if not report.tested_gold:
        report.raise_for_failure()
    failure_counts = Counter(
        failure.model for step in report.steps for failure in step.failures
    )
    rows = [
        (model.name, model.table(lake).current().row_count, failure_counts[model.name])
        for model in TABLE_MODELS
    ]
    rows.append((QUARANTINE, quarantine_table(lake).current().row_count, None))
    return create_local_dataframe(
        spark, rows, "table_name string, row_count bigint, failed_checks bigint"
    )


@job
def scheduled_run_metadata(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    days: Sequence[date] = (*BACKFILL_DAYS, date(2025, 5, 1)),
    quarantines: Sequence[bool] = (True, False, True),
) -> DataFrame:
    """Run the daily pipeline for each of `days`, rerun the last, and return the stored metrics."""
    lake = lake or Lakehouse.scratch(spark)
    batches = incremental_batches(load_raw(spark, data_dir), days[:-1])
    runs = list(enumerate(zip(days, batches, quarantines, strict=True), start=1))
    for run_no, (day, batch, quarantine) in [*runs, runs[-1]]:
        midnight = datetime.combine(day + timedelta(1), time())
        report = run_daily(
            lake, str(run_no), batch, quarantine=quarantine, checked_at=midnight
        )
        report.raise_for_error()
    return filter_numbered_runs(run_metrics(lake.reopened()))
