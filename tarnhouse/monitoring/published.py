"""Audits and monitors for a lakehouse's published, consumer-facing tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY
from tarnhouse.functions.numeric import total
from tarnhouse.jobs import job
from tarnhouse.lakehouse import METADATA, Lakehouse
from tarnhouse.models.silver import (
    DATASET_FRESHNESS,
    METRIC_OBSERVATIONS,
    SOURCE_EVENTS,
)
from tarnhouse.monitoring.feeds import freshness_alerts
from tarnhouse.operators.joins import union_all
from tarnhouse.plans.daily_run import run_daily
from tarnhouse.quality.payloads import replay_audit
from tarnhouse.quality.quarantine import quarantined_records
from tarnhouse.quality.ranges import with_range_verdict
from tarnhouse.sources.inputs import load, load_raw
from tarnhouse.sources.landing import INPUT_BATCH
from tarnhouse.storage.shared import materialize, work_scope

REPORT_TABLE = "published_feed_report"
_COUNTS = ("silver_rows", "quarantined_rows", "implausible_rows", "inconsistent_rows")


def build_feed_report(
    lake: Lakehouse, registry: DataFrame, rules: DataFrame, checked_at: datetime
) -> DataFrame:
    """Publish and return each feed's freshness and its Silver, quarantined and flagged row counts."""
    flagged_dfs = {
        "quarantined_rows": quarantined_records(lake),
        "implausible_rows": with_range_verdict(
            METRIC_OBSERVATIONS.read(lake), rules
        ).filter("verdict != 'valid'"),
        "inconsistent_rows": replay_audit(SOURCE_EVENTS.read(lake)).filter(
            "verdict != 'consistent'"
        ),
    }
    counts = [
        df.groupBy(*FEED_KEY).agg(F.count("*").alias(name))
        for name, df in flagged_dfs.items()
    ]
    silver_stats = DATASET_FRESHNESS.read(lake).withColumnRenamed(
        "records_count", "silver_rows"
    )
    sums = [total(name).alias(name) for name in _COUNTS]
    latest = F.max("latest_loaded_at").alias("latest_loaded_at")
    with work_scope(lake.spark):
        feeds = materialize(
            union_all([silver_stats, *counts]).groupBy(*FEED_KEY).agg(*sums, latest)
        )
        report = (
            freshness_alerts(feeds, registry, checked_at)
            .join(feeds.drop("latest_loaded_at"), list(FEED_KEY), "left")
            .fillna(0, list(_COUNTS))
            .selectExpr(
                *FEED_KEY, *_COUNTS, "latest_loaded_at", "status as freshness_status"
            )
        )
        return lake.publish(METADATA, REPORT_TABLE, report)


@job
def published_feed_report(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    checked_at: datetime = datetime(2025, 5, 2),
) -> DataFrame:
    """Run the daily pipeline with quarantine, then audit each feed using only published tables."""
    lake = lake or Lakehouse.scratch(spark)
    run_daily(
        lake, INPUT_BATCH, load_raw(spark, data_dir), quarantine=True
    ).raise_for_error()
    registry, rules = (
        load(spark, data_dir, name) for name in ("feed_registry", "metric_rules")
    )
    return build_feed_report(lake.reopened(), registry, rules, checked_at)
