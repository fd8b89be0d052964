"""Daily run with a quality gate per source, so a failing source does not block the others.

All sources share the same few Spark jobs, grouped by source. Cost scales with the row count rather
than the number of sources, and a large source is still distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.numeric import total
from tarnhouse.jobs import fails_where, job
from tarnhouse.lakehouse import METADATA, Lakehouse
from tarnhouse.models.gold import GOLD_MODELS
from tarnhouse.models.model import Model
from tarnhouse.models.silver import SILVER_MODELS
from tarnhouse.models.staging import get_latest_records
from tarnhouse.operators.joins import union_all
from tarnhouse.plans.rebuild import rebuild_silver
from tarnhouse.run_lock import RunLock
from tarnhouse.quality.checks import failure_counts
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.inputs import load_raw
from tarnhouse.sources.landing import INPUT_BATCH
from tarnhouse.storage.shared import materialize, work_scope


def run_per_source(
    lake: Lakehouse,
    run_id: str,
    batch_df: DataFrame | None = None,
    *,
    take_over: bool = False,
) -> DataFrame:
    """Publish Silver for all sources, and refresh Gold for those that pass the Silver checks.

    Records are deduplicated within each source. A failing source retains its existing Gold rows.
    Returns one row per source and also publishes the result as `metadata.source_outcomes`.
    """
    with RunLock(lake, run_id, take_over) as lock, work_scope(lake.spark):
        if batch_df is not None:
            lake.raw.publish(batch_df, run_id)
        raw_df = lake.raw.read()
        rebuild_silver(
            lake, get_latest_records(raw_df, within=["source"]), records="per source"
        )
        silver_audit_df = materialize(_audit_sources(lake, SILVER_MODELS, "silver"))
        passing = silver_audit_df.filter(F.col("silver_failed_checks") == 0).select(
            "source"
        )
        failing = silver_audit_df.filter(F.col("silver_failed_checks") > 0).select(
            "source"
        )

        lock.confirm()
        run_in_parallel(
            lake.spark,
            [
                partial(_refresh_model, lake, model, passing, failing)
                for model in GOLD_MODELS
            ],
        )
        gold_audit_df = _audit_sources(lake, GOLD_MODELS, "gold").join(
            passing, "source", "semi"
        )

        outcome = (
            F.when(F.col("silver_failed_checks") > 0, "silver_failed")
            .when(F.col("gold_failed_checks") > 0, "gold_failed")
            .otherwise("success")
        )
        raw_counts_df = raw_df.groupBy("source").agg(F.count("*").alias("raw_rows"))
        report_df = (
            raw_counts_df.join(silver_audit_df, "source")
            .join(gold_audit_df, "source", "left")
            .withColumn("outcome", outcome)
        )
        return lake.publish(METADATA, "source_outcomes", report_df)


def _refresh_model(
    lake: Lakehouse, model: Model, passing: DataFrame, failing: DataFrame
) -> None:
    table = model.table(lake)
    df = model.transform(model.upstream.read(lake).join(passing, "source", "semi"))
    if table.current():
        df = df.unionByName(table.read().join(failing, "source", "semi"))
    table.replace(df)


def _audit_sources(lake: Lakehouse, models: Sequence[Model], layer: str) -> DataFrame:
    """Count rows and failed checks per source across the published models."""
    count_dfs = []
    for model in models:
        df = model.read(lake)
        count_dfs += [
            df.groupBy("source").count(),
            failure_counts(df, model, within=["source"]),
        ]
    return (
        union_all(count_dfs)
        .groupBy("source")
        .agg(
            total("count").alias(f"{layer}_rows"),
            F.count_if(F.col("failures") > 0).alias(f"{layer}_failed_checks"),
        )
    )


@job
@fails_where("outcome != 'success'")
def daily_run_per_source(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run the daily pipeline with per-source quality gates and report each source's outcome."""
    return run_per_source(
        lake or Lakehouse.scratch(spark), INPUT_BATCH, load_raw(spark, data_dir)
    )
