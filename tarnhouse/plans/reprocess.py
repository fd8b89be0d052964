"""Reprocess an ingestion date from its stored payloads to fix incorrectly extracted values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY, PARTITION_COLUMNS
from tarnhouse.functions.numeric import total
from tarnhouse.jobs import job
from tarnhouse.lakehouse import SILVER, Lakehouse
from tarnhouse.models.silver import METRIC_OBSERVATIONS, observations_from_raw
from tarnhouse.operators.joins import union_all
from tarnhouse.plans.rebuild import rebuild_selected
from tarnhouse.run_lock import RunLock
from tarnhouse.quality.payloads import payload_value, with_payload_entries
from tarnhouse.sources.landing import build_raw_lakehouse
from tarnhouse.storage.layout import rebalance_by_partition
from tarnhouse.storage.raw_zone import partition_glob
from tarnhouse.storage.shared import materialize_measured

_REPORT_METRICS = (
    "reprocessed_rows",
    "changed_rows",
    "observations_before",
    "observations_after",
)


def with_replayed_values(raw_df: DataFrame) -> DataFrame:
    """Re-extract `metric_value` where the payload has a numeric value, and add a `changed` flag."""
    new_value = F.coalesce("payload_value", "metric_value")
    return (
        with_payload_entries(raw_df)
        .withColumn("payload_value", payload_value())
        .withColumns(
            {
                "metric_value": new_value,
                "changed": ~new_value.eqNullSafe(F.col("metric_value")),
            }
        )
        .select(*raw_df.columns, "changed")
    )


def reprocess_day(lake: Lakehouse, day: date, *, take_over: bool = False) -> DataFrame:
    """Overwrite one day's Raw partitions with repaired rows, rebuild Silver, and report per feed.

    The old files stay active until all new files are written and verified. The repair is
    idempotent: a rerun leaves Raw unchanged and only rebuilds Silver.
    """
    with RunLock(lake, f"reprocess {day}", take_over):
        files = lake.raw.list(partition_glob(ingestion_date=day))
        repaired_df = with_replayed_values(lake.raw.scan(files))
        change_counts_df = repaired_df.groupBy(*FEED_KEY).agg(
            F.count("*").alias("reprocessed_rows"),
            F.count_if("changed").alias("changed_rows"),
        )
        raw_df = lake.raw.read()
        feeds_df = raw_df.select(*FEED_KEY).distinct()
        observation_counts_df = _count_per_feed(
            observations_from_raw(raw_df), "observations_before"
        )
        before_df, changed_count = materialize_measured(
            union_all([feeds_df, change_counts_df, observation_counts_df]),
            F.sum("changed_rows"),
        )
        if changed_count:
            lake.raw.rewrite(
                files, rebalance_by_partition(repaired_df, PARTITION_COLUMNS)
            )
        rebuild_selected(lake, SILVER)
        after_df = _count_per_feed(METRIC_OBSERVATIONS.read(lake), "observations_after")
    return (
        union_all([before_df, after_df])
        .groupBy(*FEED_KEY)
        .agg(*(total(name).alias(name) for name in _REPORT_METRICS))
    )


def _count_per_feed(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*FEED_KEY).agg(F.count("*").alias(count_column))


@job
def reprocess_ingestion_date(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    day: date = date(2025, 3, 26),
) -> DataFrame:
    """Ingest the events, reprocess one ingestion date from its payloads, and refresh Silver."""
    return reprocess_day(build_raw_lakehouse(spark, data_dir, lake), day)
