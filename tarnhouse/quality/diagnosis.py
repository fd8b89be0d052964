"""Diagnose a failed run using only its run log and the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY
from tarnhouse.jobs import job
from tarnhouse.lakehouse import QUARANTINE, Lakehouse
from tarnhouse.models.model import Model
from tarnhouse.models.selection import select_models
from tarnhouse.operators.joins import join_null_safe, union_all
from tarnhouse.plans.daily_run import run_daily
from tarnhouse.plans.run_log import RunLog
from tarnhouse.quality.checks import CheckResult, find_duplicate_values
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.inputs import load_raw
from tarnhouse.sources.landing import INPUT_BATCH

OFFENDING_ROWS_TABLE = "offending_rows"
_CHECK_KEY = ("step_name", "model", "column_name", "check_name")
_OFFENDING_ROWS_SCHEMA = """step_name string, model string, column_name string, check_name string,
                       source string, dataset string, day date, row_json string"""
_SIZES_SCHEMA = "model string, source string, dataset string, feed_rows bigint"


def diagnose_latest_run(lake: Lakehouse) -> DataFrame:
    """Report offending row counts and date ranges per feed for the latest run's failed checks.

    Overwrites `quarantine.offending_rows` with each row as JSON, labeled with the check it failed.
    Returns an empty DataFrame if no checks failed.
    """
    report = RunLog.latest_report(lake)
    failures = [
        (step.step_name, failure) for step in report.steps for failure in step.failures
    ]
    models = {
        m.name: m for m in select_models(*(failure.model for _, failure in failures))
    }
    per_check_dfs = [
        _get_offending_rows(lake, models[failure.model], step, failure)
        for step, failure in failures
    ]
    offending_df = lake.publish(
        QUARANTINE,
        OFFENDING_ROWS_TABLE,
        union_all(
            [
                create_local_dataframe(lake.spark, [], _OFFENDING_ROWS_SCHEMA),
                *per_check_dfs,
            ]
        ),
    )
    count_dfs = (
        model.read(lake)
        .groupBy(F.lit(name).alias("model"), *FEED_KEY)
        .agg(F.count("*").alias("feed_rows"))
        for name, model in models.items()
    )
    feed_counts_df = union_all(
        [create_local_dataframe(lake.spark, [], _SIZES_SCHEMA), *count_dfs]
    )
    summary_df = offending_df.groupBy(*_CHECK_KEY, *FEED_KEY).agg(
        F.count("*").alias("offending_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return join_null_safe(summary_df, feed_counts_df, ["model", *FEED_KEY]).select(
        *_CHECK_KEY, *FEED_KEY, "offending_rows", "feed_rows", "first_day", "last_day"
    )


def _get_offending_rows(
    lake: Lakehouse, model: Model, step_name: str, check: CheckResult
) -> DataFrame:
    df, column = model.read(lake), check.column_name
    if check.check_name == "unique":
        duplicates_df = find_duplicate_values(df, column).select(
            F.col("repeated_value").alias(column)
        )
        df = join_null_safe(df, duplicates_df, [column], "semi")
    else:
        df = df.filter(F.col(column).isNull())
    key_values = step_name, model.name, column, check.check_name
    return df.select(
        *(F.lit(value).alias(name) for name, value in zip(_CHECK_KEY, key_values)),
        *FEED_KEY,
        F.col(model.day).alias("day"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json"),
    )


@job
def failed_run_diagnosis(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run the daily pipeline, then use its stored state to find the feeds and dates that failed."""
    lake = lake or Lakehouse.scratch(spark)
    run_daily(lake, INPUT_BATCH, load_raw(spark, data_dir)).raise_for_error()
    return diagnose_latest_run(lake.reopened())
