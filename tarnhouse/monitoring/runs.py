"""Reports on task attempt logs from a scheduler or from a lakehouse's own daily runs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import alias_columns
from tarnhouse.functions.numeric import safe_divide, total
from tarnhouse.functions.temporal import SECOND, micros_between
from tarnhouse.jobs import job
from tarnhouse.lakehouse import METADATA, SILVER, Lakehouse, publish
from tarnhouse.operators.latest import latest_by_key
from tarnhouse.operators.quantiles import exact_percentiles
from tarnhouse.plans.run_log import RunLog
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.inputs import load

RUN = ("workflow_id", "run_date")
# If a landing attempt was logged twice, attempt_id breaks the tie in favor of the later entry.
_TRY_ORDER = ("try_number", "attempt_id")


def read_lakehouse_attempts(lake: Lakehouse) -> DataFrame:
    """Read the lakehouse's daily run logs as task attempts, with one workflow per run ID."""

    def parse_time(entry: dict | None) -> datetime | None:
        return entry and datetime.fromisoformat(entry["written_at"])

    rows = []
    for run_id in RunLog.run_ids(lake):
        attempts = RunLog(lake, run_id).attempts()
        try_counts = Counter()
        for start, end in attempts:
            try_counts[step := start["step"]] += 1
            run = (run_id, lake.root.path, parse_time(attempts[0][0]).date())
            state = (end or start)["status"]
            rows.append(
                (
                    *run,
                    step,
                    try_counts[step],
                    state,
                    parse_time(start),
                    parse_time(end),
                )
            )
    schema = """workflow_id string, source string, run_date date, task_name string,
                try_number bigint, state string, started_at timestamp_ntz, ended_at timestamp_ntz"""
    return create_local_dataframe(lake.spark, rows, schema)


def runs(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts to one row per run, deriving its status from each task's final attempt."""
    common_aggs = {
        "source": F.min("source"),
        "started_at": F.min("started_at"),
        "ended_at": F.max("ended_at"),
    }
    failed = F.col("state") == "failed"
    succeeded = F.col("state") == "success"
    # If the final attempt was logged twice, keep the more severe state.
    severity = F.when(failed, 2).when(succeeded, 0).otherwise(1).alias("severity")
    tasks = latest_by_key(
        attempts.select(
            *RUN, "task_name", "try_number", severity, "state", *common_aggs
        ),
        [*RUN, "task_name"],
        ["try_number", "severity"],
        tries=F.count("*"),
        **common_aggs,
    )
    status = F.when(F.some(failed), "failed").when(F.every(succeeded), "success")
    return (
        tasks.groupBy(*RUN)
        .agg(
            status.otherwise("unfinished").alias("status"),
            F.min(F.when(failed, F.col("task_name"))).alias("failed_task"),
            F.count("*").alias("tasks_count"),
            F.sum(F.col("tries") - 1).alias("retries_count"),
            *alias_columns(common_aggs),
        )
        .withColumn("duration_seconds", _duration() / SECOND)
    )


def task_durations(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, retries and durations by task and day across all workflows."""
    group_keys = ["task_name", "run_date"]
    durations = attempts.withColumn("duration", _duration())
    count_aggs = {
        "attempts_count": F.count("*"),
        "failed_count": F.count_if(F.col("state") == "failed"),
        "retry_count": F.count_if(F.col("try_number") > 1),
        "timed_count": F.count("duration"),
    }
    daily_stats = durations.groupBy(*group_keys).agg(
        *alias_columns(count_aggs),
        F.avg("duration").alias("avg"),
        F.max("duration").alias("max"),
    )
    percentiles = exact_percentiles(
        durations, group_keys, "duration", {"p50": 50, "p95": 95}
    )
    return daily_stats.join(percentiles, group_keys, "left").select(
        *group_keys,
        *count_aggs,
        *(
            (F.col(name) / SECOND).alias(f"{name}_seconds")
            for name in ("avg", "p50", "p95", "max")
        ),
    )


def landing_metrics(attempts: DataFrame) -> DataFrame:
    """Count landings by source and day, summing ingested and rejected rows for successful ones."""
    landing_attempts = attempts.filter(F.col("task_name") == "land_raw").select(
        *RUN, *_TRY_ORDER, "source", "state", "rows_ingested", "rows_rejected"
    )
    succeeded = F.col("state") == "success"
    ingested = F.col("rows_ingested")
    rejected = F.col("rows_rejected")
    return (
        latest_by_key(landing_attempts, RUN, _TRY_ORDER)
        .groupBy("source", "run_date")
        .agg(
            F.count("*").alias("landings_count"),
            F.count_if(succeeded).alias("succeeded_count"),
            F.count_if(F.col("state") == "failed").alias("failed_count"),
            F.count_if(succeeded & ingested.isNull()).alias("unreported_count"),
            total(F.when(succeeded, ingested)).alias("rows_ingested"),
            total(F.when(succeeded, rejected)).alias("rows_rejected"),
        )
        .withColumn("reject_rate", safe_divide(rejected, ingested + rejected))
        .withColumn(
            "is_latest",
            F.col("run_date") == F.max("run_date").over(Window.partitionBy("source")),
        )
    )


def incidents(runs_df: DataFrame) -> DataFrame:
    """Group each workflow's failed runs into incidents, keyed by the next successful run."""
    status = F.col("status")
    newest_first = Window.partitionBy("workflow_id").orderBy(F.desc("run_date"))
    next_success = F.min(F.when(status == "success", F.col("run_date"))).over(
        newest_first
    )
    return (
        runs_df.withColumn("recovered_date", next_success)
        .filter(status == "failed")
        .groupBy("workflow_id", "recovered_date")
        .agg(
            F.min("run_date").alias("first_failed_date"),
            F.max("run_date").alias("last_failed_date"),
            F.count("*").alias("failed_runs"),
        )
        .select(
            "workflow_id",
            "first_failed_date",
            "last_failed_date",
            "failed_runs",
            "recovered_date",
        )
        .withColumn(
            "days_to_recover", F.datediff("recovered_date", "first_failed_date")
        )
    )


def error_budgets(
    runs_df: DataFrame, target_percent: int = 90, days: int = 28
) -> DataFrame:
    """Compute each source's daily error budget usage over finished runs in the trailing `days`.

    `budget_used` is the ratio of actual failures to those allowed by the success target. A source
    is `breached` when over budget, and `burning` when within budget for the full window but over
    budget for the last seven days.
    """
    window = Window.partitionBy("source").orderBy(F.unix_date("run_date"))

    def rolling_sum(name: str, n_days: int) -> Column:
        return F.sum(name).over(window.rangeBetween(1 - n_days, 0))

    def budget_used(n_days: int) -> Column:
        return (
            100
            * rolling_sum("failed", n_days)
            / ((100 - target_percent) * rolling_sum("runs", n_days))
        )

    status = F.when(budget_used(days) > 1, "breached").when(
        budget_used(7) > 1, "burning"
    )
    return (
        runs_df.filter(F.col("status") != "unfinished")
        .groupBy("source", "run_date")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("status") == "failed").alias("failed"),
        )
        .select(
            "source",
            "run_date",
            rolling_sum("runs", days).alias("runs_count"),
            rolling_sum("failed", days).alias("failed_count"),
            budget_used(days).alias("budget_used"),
            status.otherwise("healthy").alias("status"),
        )
    )


def _duration() -> Column:
    """Return the duration in microseconds, or null if it is negative or a timestamp is missing."""
    start = F.col("started_at")
    end = F.col("ended_at")
    return F.when(end >= start, micros_between(start, end))


@job
def run_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish one row per daily run with its outcome, retries and duration."""
    history = runs(load(spark, data_dir, "task_attempts")).drop("source")
    return publish(history, SILVER, "run_history", lake)


@job
def task_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each task's daily failures, retries and exact duration percentiles."""
    return task_durations(load(spark, data_dir, "task_attempts"))


@job
def source_ingest_metrics(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish each source's daily landing status with ingested and rejected row counts."""
    metrics = landing_metrics(load(spark, data_dir, "task_attempts"))
    return publish(metrics, METADATA, "source_ingest_metrics", lake)


@job
def run_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed runs into incidents, and measure the time to recovery."""
    return incidents(runs(load(spark, data_dir, "task_attempts")))


@job
def run_error_budget(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish each source's rolling four-week error budget usage for alerting."""
    budgets = error_budgets(runs(load(spark, data_dir, "task_attempts")))
    return publish(budgets, METADATA, "run_error_budget", lake)
