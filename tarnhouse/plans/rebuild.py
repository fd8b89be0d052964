"""Full refresh of a layer from its published upstream layer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY
from tarnhouse.functions.numeric import total
from tarnhouse.jobs import job
from tarnhouse.lakehouse import MARTS, SILVER, Lakehouse
from tarnhouse.models.gold import DAILY_MARTS, GOLD_MODELS
from tarnhouse.models.model import Model
from tarnhouse.models.selection import TABLE_MODELS, select_models
from tarnhouse.models.silver import (
    ALL_RECORDS,
    DATASET_FRESHNESS,
    METRIC_OBSERVATIONS,
    SILVER_MODELS,
    SOURCE_EVENTS,
)
from tarnhouse.models.staging import register_staging_views
from tarnhouse.operators.joins import union_all
from tarnhouse.plans.backfill import BACKFILL_DAYS, incremental_batches
from tarnhouse.run_lock import RunLock
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.inputs import load_raw
from tarnhouse.sources.landing import build_raw_lakehouse
from tarnhouse.storage.raw_zone import ALL_PARTITIONS_GLOB
from tarnhouse.storage.shared import materialize
from tarnhouse.storage.tables import TableNotPublishedError

# Callback invoked with each table's name as soon as it is published.
PublishListener = Callable[[str], None]


def rebuild_selected(
    lake: Lakehouse, *selectors: str, raw_pattern: str = ALL_PARTITIONS_GLOB
) -> dict[str, int]:
    """Rebuild the tables matched by `select_models` and return their row counts.

    Each model reads the current version of its upstream table; source events read the Raw zone.
    Raises before writing anything if an upstream table is neither published nor selected.
    """
    models = select_models(*selectors)
    for upstream in (model.upstream for model in models):
        if not (upstream.is_view or upstream in models or upstream.is_published(lake)):
            raise TableNotPublishedError(
                f"{upstream.name} is neither published nor selected"
            )
    counts = {}
    for _, (*level_models,) in groupby(models, lambda model: len(model.ancestors)):
        if level_models == [SOURCE_EVENTS]:
            staged_df = register_staging_views(lake.raw.read(raw_pattern))
            counts[SOURCE_EVENTS.name] = _rebuild(
                lake, SOURCE_EVENTS, None, staged_df, records=ALL_RECORDS
            )
        else:
            counts |= rebuild_models(lake, level_models)
    return counts


def rebuild_silver(
    lake: Lakehouse,
    staged_df: DataFrame,
    on_publish: PublishListener | None = None,
    records: str = ALL_RECORDS,
) -> dict[str, int]:
    """Write the staged records once, then derive the other two tables without reading payloads."""
    counts = {
        SOURCE_EVENTS.name: _rebuild(
            lake, SOURCE_EVENTS, on_publish, staged_df, records=records
        )
    }
    return counts | rebuild_models(
        lake, [METRIC_OBSERVATIONS, DATASET_FRESHNESS], on_publish
    )


def rebuild_gold(
    lake: Lakehouse, on_publish: PublishListener | None = None
) -> dict[str, int]:
    return rebuild_models(lake, GOLD_MODELS, on_publish)


def rebuild_models(
    lake: Lakehouse, models: Sequence[Model], on_publish: PublishListener | None = None
) -> dict[str, int]:
    """Rebuild the models in parallel. They must not depend on each other."""
    counts = run_in_parallel(
        lake.spark, [partial(_rebuild, lake, model, on_publish) for model in models]
    )
    return {model.name: count for model, count in zip(models, counts)}


def _rebuild(
    lake: Lakehouse,
    model: Model,
    on_publish: PublishListener | None,
    upstream_rows: DataFrame | None = None,
    **notes: str,
) -> int:
    version = model.rebuild(lake, upstream_rows, **notes)
    if on_publish:
        on_publish(model.name)
    return version.row_count


def build_silver_lakehouse(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None
) -> Lakehouse:
    """Build a lakehouse's staging views and Silver directly from the Raw events in `data_dir`."""
    lake = lake or Lakehouse.scratch(spark)
    rebuild_silver(lake, register_staging_views(load_raw(spark, data_dir)))
    return lake


def build_gold_lakehouse(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None
) -> Lakehouse:
    """Run `build_silver_lakehouse`, then build Gold without running quality checks."""
    lake = build_silver_lakehouse(spark, data_dir, lake)
    rebuild_selected(lake, MARTS)
    return lake


def silver_summary(lake: Lakehouse) -> DataFrame:
    def summarize(model: Model) -> DataFrame:
        load_time_column = (
            "latest_loaded_at" if model is DATASET_FRESHNESS else "loaded_at"
        )
        return model.read(lake).agg(
            F.lit(model.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(*FEED_KEY).alias("datasets_count"),
            F.max(load_time_column).alias("latest_loaded_at"),
        )

    return union_all(map(summarize, SILVER_MODELS))


def gold_summary(lake: Lakehouse) -> DataFrame:
    def summarize(model: Model) -> DataFrame:
        count_column = (
            DAILY_MARTS[model].count_column if model in DAILY_MARTS else "records_count"
        )
        return model.read(lake).agg(
            F.lit(model.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(*model.unique).alias("distinct_ids"),
            total(count_column).alias("records_covered"),
            F.max("latest_loaded_at").alias("latest_loaded_at"),
        )

    return union_all(map(summarize, GOLD_MODELS))


@job
def silver_layer_rebuild(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest the events, rebuild all Silver tables from the Raw zone, and summarize them."""
    lake = build_raw_lakehouse(spark, data_dir, lake)
    rebuild_selected(lake, SILVER)
    return silver_summary(lake)


@job
def gold_layer_rebuild(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Replace the four Gold marts from the published Silver tables, and measure them."""
    return gold_summary(build_gold_lakehouse(spark, data_dir, lake))


@job
def selected_model_rebuild(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    built_on: date = BACKFILL_DAYS[-1],
    selectors: Sequence[str] = (
        "gold_environment_city_daily",
        "silver_source_events",
        "silver_metric_observations+",
        "+gold_feed_health_daily",
    ),
) -> DataFrame:
    """Starting from stale tables, rebuild each selection and summarize all tables after each."""
    lake = lake or Lakehouse.scratch(spark)

    def summarize(run_no: int, model: Model, is_rebuilt: bool) -> DataFrame:
        df = model.read(lake)
        load_time_column = (
            "loaded_at" if "loaded_at" in df.columns else "latest_loaded_at"
        )
        return df.agg(
            F.lit(run_no).alias("run_no"),
            F.lit(model.name).alias("table_name"),
            F.lit(is_rebuilt).alias("rebuilt"),
            F.count("*").alias("row_count"),
            F.max(load_time_column).alias("latest_loaded_at"),
        )

    initial_df, incremental_df = incremental_batches(
        load_raw(spark, data_dir), [built_on]
    )
    run_summaries = []
    with RunLock(lake, "selected rebuilds"):
        lake.raw.publish(initial_df, f"until-{built_on}")
        rebuild_selected(lake, SILVER, MARTS)
        lake.raw.publish(incremental_df, f"after-{built_on}")
        for run_no, selector in enumerate(selectors, start=1):
            rebuilt = rebuild_selected(lake, selector)
            summaries = (
                summarize(run_no, model, model.name in rebuilt)
                for model in TABLE_MODELS
            )
            run_summaries.append(materialize(union_all(summaries)))
    return union_all(run_summaries)
