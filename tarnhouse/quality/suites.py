"""Predefined data quality check suites and their result history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.contract import PARTITION_COLUMNS
from tarnhouse.functions.temporal import utc_now
from tarnhouse.jobs import fails_where, job
from tarnhouse.lakehouse import MARTS, METADATA, SILVER, Lakehouse
from tarnhouse.models.gold import GOLD_MODELS
from tarnhouse.models.silver import (
    DATASET_FRESHNESS,
    METRIC_OBSERVATIONS,
    SOURCE_EVENTS,
)
from tarnhouse.models.staging import (
    get_latest_measurements,
    get_latest_with_empty_payloads,
    register_staging_views,
)
from tarnhouse.operators.joins import union_all
from tarnhouse.plans.backfill import (
    BACKFILL_DAYS,
    cumulative_batches,
    filter_numbered_runs,
)
from tarnhouse.plans.rebuild import (
    build_gold_lakehouse,
    rebuild_silver,
    build_silver_lakehouse,
)
from tarnhouse.quality.checks import (
    RESULTS_TABLE,
    CheckReport,
    check_layers,
    find_null_violations,
    find_duplicate_values,
)
from tarnhouse.sources.inputs import load_raw
from tarnhouse.storage.shared import materialize


def store_results(lake: Lakehouse, run_id: str, report: CheckReport) -> None:
    """Store a run's check results, passed or failed. A rerun overwrites only its own results."""
    lake.keep_for_run(run_id, utc_now(), RESULTS_TABLE, report.to_frame(lake.spark))


def results_trend(lake: Lakehouse) -> DataFrame:
    """Return the stored results with the change in failures since each check's previous run."""
    check_key = ["model", "column_name", "check_name"]
    previous_failures = F.lag("failures").over(
        Window.partitionBy(*check_key).orderBy("checked_at", "run_id")
    )
    failures_change = (F.col("failures") - previous_failures).alias("failures_change")
    return (
        lake.table(METADATA, RESULTS_TABLE)
        .read()
        .select("run_id", *check_key, "failures", "passed", failures_change)
    )


def find_missing_values(raw: DataFrame) -> DataFrame:
    """Return one row for each required column that is null in a current record."""
    violations = find_null_violations(
        get_latest_with_empty_payloads(raw), SOURCE_EVENTS.not_null
    )
    return violations.select("record_hash", "column_name", *PARTITION_COLUMNS)


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return the ids that would be duplicated in the Silver observations or within a Gold mart."""
    events = materialize(get_latest_measurements(raw))
    model_outputs = {
        model: model.transform(events)
        for model in (METRIC_OBSERVATIONS, DATASET_FRESHNESS)
    }
    model_outputs |= {
        model: model.transform(model_outputs[model.upstream]) for model in GOLD_MODELS
    }
    return union_all(
        find_duplicate_values(model_outputs[model], column).select(
            F.lit(model.name).alias("model"), F.lit(column).alias("column_name"), "*"
        )
        for model in model_outputs
        for column in model.unique
    )


@job
@fails_where("not passed")
def silver_check_suite(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish Silver and run the checks that gate the Gold rebuild."""
    report = check_layers(build_silver_lakehouse(spark, data_dir, lake), SILVER)
    return report.to_frame(spark).drop("layer")


@job
@fails_where("not passed")
def gold_check_suite(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish Silver and Gold without a quality gate, and run the mart checks."""
    report = check_layers(build_gold_lakehouse(spark, data_dir, lake), MARTS)
    return report.to_frame(spark).drop("layer")


@job
@fails_where("not passed")
def full_check_suite(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Build every view and table without a quality gate, and run all declared checks."""
    return check_layers(build_gold_lakehouse(spark, data_dir, lake)).to_frame(spark)


@job
def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that fail not-null checks so that their producers can fix them."""
    return find_missing_values(load_raw(spark, data_dir))


@job
def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that fail the Silver and Gold uniqueness checks."""
    return find_duplicate_ids(load_raw(spark, data_dir))


@job
def quality_results_history(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    days: Sequence[date] = BACKFILL_DAYS,
) -> DataFrame:
    """Check Silver as of each date in `days` and as of today, and return the failure trend.

    The last run is repeated to simulate a scheduler retry, and still leaves one set of results.
    """
    lake = lake or Lakehouse.scratch(spark)
    for run_no, raw in enumerate(
        cumulative_batches(load_raw(spark, data_dir), days), start=1
    ):
        rebuild_silver(lake, register_staging_views(raw))
        store_results(lake, str(run_no), check_layers(lake, SILVER))
    store_results(lake, str(run_no), check_layers(lake, SILVER))
    return filter_numbered_runs(results_trend(lake))
