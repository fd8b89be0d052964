"""Streaming monitors: hourly feed metrics, station reporting sessions and earthquake alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.contract import FEED_KEY, REQUIRED_COLUMNS, WEATHER
from tarnhouse.functions.columns import any_null
from tarnhouse.functions.numeric import is_finite
from tarnhouse.functions.temporal import (
    HOUR,
    from_epoch_micros,
    micros_between,
    time_bucket,
)
from tarnhouse.jobs import job
from tarnhouse.lakehouse import MARTS, METADATA, Lakehouse
from tarnhouse.models.typed import REVISION_ORDER
from tarnhouse.operators.sessions import event_spans, merge_spans, find_mergeable_spans
from tarnhouse.session import scoped_setting
from tarnhouse.sources.inputs import load, load_raw
from tarnhouse.sources.quake_bulletins import is_deleted
from tarnhouse.storage.shared import materialize
from tarnhouse.streaming.runner import (
    replay,
    start_aggregation,
    start_stream,
    upsert_sink,
)

FEED_HOURS = (METADATA, "feed_hourly_metrics")
SESSIONS = (METADATA, "reporting_sessions")
ALERTS = (MARTS, "quake_alerts")

LATE_THRESHOLD = 48 * HOUR
SESSION_GAP = 24 * HOUR
ALERT_MAGNITUDE = 5
_ROCKSDB_STATE_STORE_CONF = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def watch_feeds(
    lake: Lakehouse, arriving: DataFrame, every: str | None = None, stores: int = 8
) -> StreamingQuery:
    """Maintain total, incomplete and late row counts per feed and load hour.

    State is small, so a few state `stores` suffice. Their number is fixed for the stream's lifetime.
    """
    loaded_at = F.col("loaded_at")
    load_hour = from_epoch_micros(time_bucket(loaded_at, HOUR) * HOUR).alias(
        "load_hour"
    )
    hourly_metrics_df = arriving.groupBy(*FEED_KEY, load_hour).agg(
        F.count("*").alias("rows_count"),
        F.count_if(any_null(REQUIRED_COLUMNS)).alias("incomplete_count"),
        F.count_if(
            micros_between(F.col("observed_at"), loaded_at) > LATE_THRESHOLD
        ).alias("late_count"),
        F.max("observed_at").alias("latest_observed_at"),
    )
    sink = upsert_sink(lake.table(*FEED_HOURS), [*FEED_KEY, "load_hour"])
    return start_aggregation(lake, "feed_hours", hourly_metrics_df, sink, every, stores)


def track_sessions(
    lake: Lakehouse, arriving: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize each weather station's readings into continuous reporting periods.

    `session_window` requires a watermark and cannot retract an emitted session. The sessions table
    serves as the state instead, so a late reading can still merge two sessions.
    """
    station_key = ["source", "location_name"]

    def merge_sessions(
        existing_df: DataFrame, spans_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        affected_df = materialize(
            find_mergeable_spans(
                existing_df, spans_df, station_key, "observed_at", SESSION_GAP
            )
        )
        return (
            merge_spans(
                affected_df.unionByName(spans_df),
                station_key,
                "observed_at",
                SESSION_GAP,
            ),
            affected_df,
        )

    upsert_sessions = upsert_sink(
        lake.table(*SESSIONS), [*station_key, "first_observed_at"], merge_sessions
    )

    def process_batch(batch_df: DataFrame, batch_id: int, stream_id: str) -> None:
        upsert_sessions(
            event_spans(batch_df, station_key, "observed_at", SESSION_GAP),
            batch_id,
            stream_id,
        )

    readings_df = arriving.filter(
        (F.col("dataset") == WEATHER) & ~any_null(["observed_at", "location_name"])
    ).select(*station_key, "observed_at")
    return start_stream(lake, "reporting_sessions", readings_df, process_batch, every)


def raise_quake_alerts(
    lake: Lakehouse,
    reports: DataFrame,
    every: str | None = None,
    stores: int | None = None,
) -> StreamingQuery:
    """Maintain one alert per event that ever reached `ALERT_MAGNITUDE`, as of its latest revision.

    Events below the threshold also need state, since an earlier, stronger report may arrive late.
    State grows with the event count, so it is kept on disk in `stores` RocksDB state stores
    (one per core by default).
    """
    is_strong = _is_strong(F.col("magnitude"), F.col("status"))
    latest = F.col("latest")
    alert_state = (
        F.when(is_deleted(latest["status"]), "cancelled")
        .when(_is_strong(latest["magnitude"], latest["status"]), "active")
        .otherwise("downgraded")
    )
    alerts_df = (
        reports.groupBy("event_code")
        .agg(
            F.min(F.when(is_strong, F.col("updated_at"))).alias("raised_at"),
            F.max(F.when(is_strong, F.col("magnitude"))).alias("peak_magnitude"),
            F.max(F.struct(*REVISION_ORDER, "magnitude", "status")).alias("latest"),
        )
        .filter(F.col("raised_at").isNotNull())
        .select(
            "event_code",
            "raised_at",
            "peak_magnitude",
            "latest.updated_at",
            latest["magnitude"].alias("latest_magnitude"),
            alert_state.alias("alert_state"),
        )
    )
    sink = upsert_sink(lake.table(*ALERTS), ["event_code"])
    stores = stores or lake.spark.sparkContext.defaultParallelism
    with scoped_setting(reports.sparkSession, *_ROCKSDB_STATE_STORE_CONF):
        return start_aggregation(lake, "quake_alerts", alerts_df, sink, every, stores)


def _is_strong(magnitude: Column, status: Column) -> Column:
    return is_finite(magnitude) & (magnitude >= ALERT_MAGNITUDE) & ~is_deleted(status)


@job
def stream_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each feed's hourly volume, bad records, lateness and freshness from the stream."""
    lake = replay(load_raw(spark, data_dir), "ingestion_date", watch_feeds)
    return lake.table(*FEED_HOURS).read()


@job
def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each weather station's reporting periods from the stream, so outages show as gaps."""
    lake = replay(load_raw(spark, data_dir), "ingestion_date", track_sessions)
    return lake.table(*SESSIONS).read()


@job
def stream_quake_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per strong earthquake, and downgrade or cancel it as revisions arrive."""
    lake = replay(
        load(spark, data_dir, "quake_reports"), "loaded_at", raise_quake_alerts
    )
    return lake.table(*ALERTS).read()
