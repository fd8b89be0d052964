"""Schema evolution and version diffs for published tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import CONTENT_COLUMNS, RAW_COLUMNS
from tarnhouse.functions.columns import all_of
from tarnhouse.functions.json_values import as_integer, as_string
from tarnhouse.functions.keys import fingerprint
from tarnhouse.jobs import job
from tarnhouse.lakehouse import Lakehouse
from tarnhouse.models.silver import SOURCE_EVENTS
from tarnhouse.models.staging import register_staging_views
from tarnhouse.plans.backfill import BACKFILL_DAYS, cumulative_batches
from tarnhouse.quality.payloads import with_payload_entries
from tarnhouse.sources.inputs import load_raw
from tarnhouse.storage.tables import Table, TableVersion


def change_schema(
    table: Table, transform: Callable[[DataFrame], DataFrame]
) -> TableVersion:
    """Rewrite a table with `transform`. The old version stays current if row counts differ."""
    transformed_df = transform(table.read())
    return table.replace(transformed_df, expected_rows=table.current().row_count)


def promote_quality_fields(events: DataFrame) -> DataFrame:
    """Extract `quality.flag` and `quality.samples` from the payload, null on a type mismatch."""
    quality = F.col("entries")["quality"]
    fields = {
        "quality_flag": as_string(F.try_variant_get(quality, "$.flag", "variant")),
        "quality_samples": as_integer(
            F.try_variant_get(quality, "$.samples", "variant")
        ),
    }
    return with_payload_entries(events).withColumns(fields).drop("entries")


def changed_records(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two versions of the source events, joined on `record_hash`.

    Each change is classified as `inserted`, `removed`, `corrected` (content columns differ) or
    `redelivered` (only non-content columns differ).
    """
    row = F.struct(*RAW_COLUMNS).withField("raw_payload", fingerprint("raw_payload"))
    same_key = F.expr("old.record_hash <=> new.record_hash")
    joined_df = old_df.select(row.alias("old")).join(
        new_df.select(row.alias("new")), same_key, "full"
    )
    same_content = all_of(
        F.col("old")[name].eqNullSafe(F.col("new")[name]) for name in CONTENT_COLUMNS
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "removed")
        .when(same_content, "redelivered")
        .otherwise("corrected")
    )
    return joined_df.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce("new.record_hash", "old.record_hash").alias("record_hash"),
        change_type.alias("change_type"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in ("loaded_at", "observed_at", "metric_value")
            for side in ("old", "new")
        ),
    )


@job
def schema_change_rebuild(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the source events, then rewrite the table with two payload fields as columns."""
    lake = lake or Lakehouse.scratch(spark)
    SOURCE_EVENTS.rebuild(lake, register_staging_views(load_raw(spark, data_dir)))
    change_schema(SOURCE_EVENTS.table(lake), promote_quality_fields)
    return SOURCE_EVENTS.read(lake)


@job
def silver_time_travel_diff(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    since: date = BACKFILL_DAYS[-1],
) -> DataFrame:
    """Publish the source events as of `since` and as of now, then diff the two versions."""
    lake = lake or Lakehouse.scratch(spark)
    snapshots = cumulative_batches(load_raw(spark, data_dir), [since])
    versions = [
        SOURCE_EVENTS.rebuild(lake, register_staging_views(raw_df))
        for raw_df in snapshots
    ]
    return changed_records(*map(SOURCE_EVENTS.table(lake).read_version, versions))
