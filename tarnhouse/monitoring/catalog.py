"""Data catalog reports: current table and column metadata, and table publish history."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import named_struct
from tarnhouse.jobs import job
from tarnhouse.lakehouse import MARTS, METADATA, SILVER, Lakehouse
from tarnhouse.models.silver import SILVER_MODELS
from tarnhouse.models.staging import register_staging_views
from tarnhouse.operators.joins import union_all
from tarnhouse.plans.backfill import BACKFILL_DAYS, cumulative_batches
from tarnhouse.plans.rebuild import build_gold_lakehouse, rebuild_silver
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.inputs import load_raw
from tarnhouse.storage.catalog import TableName, list_tables, table_location
from tarnhouse.storage.tables import Table

_LISTING_SCHEMA = """
    layer string, table_name string, column_no int, column_name string, data_type string,
    row_count bigint, null_count bigint, location string"""
_HISTORY_SCHEMA = """
    table_name string, sequence_no int, published_at timestamp_ntz, row_count bigint,
    replaced_rows bigint, is_current boolean"""


def describe_catalog(
    lake: Lakehouse, layers: Sequence[str] = (SILVER, MARTS)
) -> DataFrame:
    """Publish and return column-level metadata for every catalog table in the given layers."""
    lake.attach(*layers)
    listings = [
        _describe_table(lake.spark, layer, name)
        for layer in layers
        for name in list_tables(lake.spark, lake.catalog, lake.namespace(layer))
    ]
    empty_df = create_local_dataframe(lake.spark, [], _LISTING_SCHEMA)
    return lake.publish(METADATA, "data_catalog", union_all([empty_df, *listings]))


def _describe_table(spark: SparkSession, layer: str, name: TableName) -> DataFrame:
    df = spark.table(name.qualified)
    column_stats = [
        named_struct(
            column_no=F.lit(position),
            column_name=F.lit(column),
            data_type=F.lit(data_type),
            null_count=F.count_if(df[column].isNull()),
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    ).select(
        F.lit(layer).alias("layer"),
        F.lit(name.table).alias("table_name"),
        F.lit(table_location(spark, name)).alias("location"),
        "row_count",
        F.inline("columns"),
    )


def publish_history(spark: SparkSession, tables: Iterable[Table]) -> DataFrame:
    """Return one row per successfully published version, read from each table's commit log."""
    rows = []
    for table in tables:
        versions, replaced_rows = table.versions(), 0
        for version in versions:
            published_at = datetime.fromisoformat(version.written_at)
            version_info = (table.name.table, version.sequence_no, published_at)
            rows.append(
                (
                    *version_info,
                    version.row_count,
                    replaced_rows,
                    version is versions[-1],
                )
            )
            replaced_rows = version.row_count
    return create_local_dataframe(spark, rows, _HISTORY_SCHEMA)


@job
def data_catalog_listing(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish Silver and Gold, then list each table's schema, row count and null counts."""
    return describe_catalog(build_gold_lakehouse(spark, data_dir, lake)).drop(
        "location"
    )


@job
def table_publish_history(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    days: Sequence[date] = BACKFILL_DAYS,
) -> DataFrame:
    """Rebuild Silver as of each backfill date and today, then return the stored publish history."""
    lake = lake or Lakehouse.scratch(spark)
    for raw in cumulative_batches(load_raw(spark, data_dir), days):
        rebuild_silver(lake, register_staging_views(raw))
    reopened_lake = lake.reopened()
    tables = [model.table(reopened_lake) for model in SILVER_MODELS]
    return publish_history(spark, tables).drop("published_at")
