"""Helpers that split stored history by ingestion date to replay past job runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default as-of dates for the built-in backfill jobs.
BACKFILL_DAYS = (date(2025, 3, 20), date(2025, 4, 10))
# Default inclusive ingestion date cutoffs for all batches except the last.
BATCH_ENDS = (date(2025, 4, 16), date(2025, 4, 23))


def cumulative_batches(raw: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Return the rows ingested on or before each cutoff date, followed by the full dataset."""
    return [
        *(raw.filter(F.col("ingestion_date") <= cutoff) for cutoff in sorted(cutoffs)),
        raw,
    ]


def incremental_batches(raw: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Return disjoint batches ending on each ingestion date cutoff, then the remaining rows."""
    batches = []
    for cutoff in sorted(cutoffs):
        batches.append(raw.filter(F.col("ingestion_date") <= cutoff))
        raw = raw.filter(F.col("ingestion_date") > cutoff)
    return [*batches, raw]


def filter_numbered_runs(df: DataFrame) -> DataFrame:
    """Keep rows with a numeric `run_id`, replacing that column with the integer `run_no`."""
    numbered = df.select(F.col("run_id").try_cast("int").alias("run_no"), "*").drop(
        "run_id"
    )
    return numbered.filter(F.col("run_no").isNotNull())
