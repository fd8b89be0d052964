"""Reports on a catalog's commit log, for table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import any_null
from tarnhouse.functions.numeric import safe_divide, total
from tarnhouse.functions.temporal import DAY, cast_to_date, micros_interval
from tarnhouse.jobs import job
from tarnhouse.lakehouse import METADATA, Lakehouse, publish
from tarnhouse.operators.ancestry import find_ancestors
from tarnhouse.operators.calendars import forward_fill_days, zero_if_forward_filled
from tarnhouse.operators.joins import join_null_safe
from tarnhouse.operators.latest import latest_by_key
from tarnhouse.operators.timelines import Timelines, detect_skewed_keys
from tarnhouse.sources.inputs import load

# A table's current snapshot is the last one when sorted by these columns.
COMMIT_ORDER = ("committed_at", "snapshot_id")


def ancestry(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's `steps_back` from its table's current one, or null if unreachable."""
    parent_keys = snapshots.select(
        "table_name", F.col("snapshot_id").alias("parent_id")
    )
    edges = snapshots.join(parent_keys, ["table_name", "parent_id"], "semi").select(
        F.col("snapshot_id").alias("node"), F.col("parent_id").alias("parent")
    )
    current = latest_by_key(
        snapshots.select("table_name", *COMMIT_ORDER), ["table_name"], COMMIT_ORDER
    )
    lineage = find_ancestors(current.select(F.col("snapshot_id").alias("start")), edges)
    return snapshots.join(
        lineage, F.col("snapshot_id") == F.col("node"), "left"
    ).select(
        "snapshot_id",
        "table_name",
        "parent_id",
        "committed_at",
        F.col("steps").isNotNull().alias("is_current_ancestor"),
        F.col("steps").alias("steps_back"),
    )


def expiry_plan(
    snapshots: DataFrame, retention_days: int = 7, min_snapshots: int = 3
) -> DataFrame:
    """Determine which snapshots can expire while preserving `retention_days` of time travel.

    Time travel needs the recent snapshots plus the one that was current at the cutoff. The cutoff
    is relative to the log's latest commit, so the plan does not depend on wall-clock time.
    """
    cutoff = snapshots.agg(
        F.max("committed_at") - micros_interval(retention_days * DAY)
    ).scalar()
    commits = snapshots.select("snapshot_id", "table_name", "committed_at")
    recent_counts = (
        commits.filter(F.col("committed_at") > cutoff).groupBy("table_name").count()
    )
    timelines = Timelines(
        ["table_name"], COMMIT_ORDER, detect_skewed_keys(commits, "table_name")
    )
    ranked = timelines.with_recency_rank(commits, "recency_rank")
    rank = F.col("recency_rank")
    recent_count = F.zeroifnull("count")
    decision = (
        F.when(rank <= recent_count, "keep_recent")
        .when(rank == recent_count + 1, "keep_boundary")
        .when(rank <= min_snapshots, "keep_minimum")
        .otherwise("expire")
    )
    return join_null_safe(ranked, recent_counts, ["table_name"], "left").select(
        *commits.columns, rank, decision.alias("decision")
    )


def storage_metrics(snapshots: DataFrame) -> DataFrame:
    """Return each table's current size, snapshot count and record churn across all snapshots."""
    size_cols = ["total_records", "total_files", "total_bytes"]
    churn_aggs = {name: total(name) for name in ("added_records", "deleted_records")}
    creation_flag = F.col("parent_id").isNull().cast("long").alias("creations_count")
    table_stats = latest_by_key(
        snapshots.select("table_name", *COMMIT_ORDER, creation_flag, "summary.*"),
        ["table_name"],
        COMMIT_ORDER,
        snapshots_count=F.count("*"),
        creations_count=F.sum("creations_count"),
        **churn_aggs,
    )
    return table_stats.select(
        "table_name",
        "snapshots_count",
        "creations_count",
        F.col("snapshot_id").alias("current_snapshot_id"),
        F.col("committed_at").alias("latest_committed_at"),
        *size_cols,
        safe_divide(F.col("total_bytes"), F.col("total_files")).alias("avg_file_bytes"),
        *churn_aggs,
    )


def storage_growth(snapshots: DataFrame) -> DataFrame:
    """Return each namespace's end-of-day table, file and byte counts since its first commit.

    A table's last reported size is carried forward on days without one. Namespace totals are
    running sums of per-table size deltas, which avoids generating a row for every table and day.
    """
    size_cols = ("total_files", "total_bytes")
    day = cast_to_date("committed_at")
    reported_size = F.when(~any_null(size_cols), F.struct(*COMMIT_ORDER, *size_cols))
    window = Window.partitionBy("table_name").orderBy("storage_date")
    last_sizes = {name: F.zeroifnull(F.col("known")[name]) for name in size_cols}
    deltas = (
        snapshots.select("table_name", *COMMIT_ORDER, "summary.*")
        .groupBy("table_name", day.alias("storage_date"))
        .agg(F.count("*").alias("commits"), F.max(reported_size).alias("report"))
        .withColumn("known", F.max("report").over(window))
        .withColumn("is_new", F.row_number().over(window) == 1)
        .withColumns(
            {
                name: size - F.lag(size, 1, 0).over(window)
                for name, size in last_sizes.items()
            }
        )
        .groupBy(
            F.regexp_extract("table_name", r"(?s)(.*)\.", 1).alias("namespace"),
            "storage_date",
        )
        .agg(
            F.count_if("is_new").alias("tables"),
            *(F.sum(name).alias(name) for name in ("commits", *size_cols)),
        )
    )
    date_spine = forward_fill_days(
        deltas, ["namespace"], "storage_date", snapshots.agg(F.max(day)).scalar()
    )
    ns_window = Window.partitionBy("namespace").orderBy("storage_date")
    return date_spine.select(
        "namespace",
        "storage_date",
        F.sum(zero_if_forward_filled("tables")).over(ns_window).alias("tables_count"),
        zero_if_forward_filled("commits").alias("commits_count"),
        *(
            F.sum(zero_if_forward_filled(name)).over(ns_window).alias(name)
            for name in size_cols
        ),
        zero_if_forward_filled("total_bytes").alias("bytes_change"),
    )


@job
def snapshot_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish each table's current lineage from snapshots orphaned by rollback or re-creation."""
    return ancestry(load(spark, data_dir, "table_snapshots"))


@job
def snapshot_expiry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan snapshot expiration while preserving one week of time travel."""
    return expiry_plan(load(spark, data_dir, "table_snapshots"))


@job
def table_storage_metrics(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish each table's snapshot count, size and churn to identify compaction candidates."""
    metrics = storage_metrics(load(spark, data_dir, "table_snapshots"))
    return publish(metrics, METADATA, "table_storage_metrics", lake)


@job
def storage_growth_daily(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish each namespace's daily growth in tables, files and bytes for capacity planning."""
    growth = storage_growth(load(spark, data_dir, "table_snapshots"))
    return publish(growth, METADATA, "storage_growth_daily", lake)
