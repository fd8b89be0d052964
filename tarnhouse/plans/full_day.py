"""End-to-end daily pipeline: adapter ingestion, the daily run and row count reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.jobs import job
from tarnhouse.lakehouse import Lakehouse
from tarnhouse.plans.daily_run import run_daily
from tarnhouse.quality.quarantine import quarantined_records
from tarnhouse.quality.reconciliation import reconcile
from tarnhouse.run_lock import RunLock
from tarnhouse.sources.adapter import WHOLE_INPUT
from tarnhouse.sources.csv_uploads import ingest_csv
from tarnhouse.sources.indicator_service import ingest_indicators
from tarnhouse.sources.inputs import load
from tarnhouse.sources.json_uploads import ingest_json
from tarnhouse.sources.quake_bulletins import ingest_bulletins
from tarnhouse.sources.weather_service import ingest_weather

# Maps each input table to its ingestion adapter.
ADAPTERS = {
    "csv_lines": ingest_csv,
    "json_lines": ingest_json,
    "weather_responses": ingest_weather,
    "quake_reports": ingest_bulletins,
    "indicator_responses": ingest_indicators,
}


def ingest_and_build(
    lake: Lakehouse, batch_id: str, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Ingest uploads and API responses, keyed like `ADAPTERS`, then build Silver and Gold.

    Quarantine is enabled because adapters intentionally write nulls to retract earlier values.
    Returns the per-feed reconciliation of Raw rows. Raises if the run stops before the Gold checks
    or if rows were lost.
    """
    with RunLock(lake, batch_id):
        for name, input_df in inputs.items():
            ADAPTERS[name](lake, input_df, batch_id)
    report = run_daily(lake, batch_id, quarantine=True)
    if not report.tested_gold:
        report.raise_for_failure()
    return reconcile(lake, lake.raw.read(), quarantined_records(lake))


@job
def adapters_to_gold_run(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run all five adapters into one Raw zone, build Silver and Gold, and reconcile row counts."""
    inputs = {name: load(spark, data_dir, name) for name in ADAPTERS}
    return ingest_and_build(lake or Lakehouse.scratch(spark), WHOLE_INPUT, inputs)
