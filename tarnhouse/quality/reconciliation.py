"""Row count reconciliation from Raw to Gold, to detect silent data loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY
from tarnhouse.functions.columns import alias_columns
from tarnhouse.functions.numeric import total
from tarnhouse.jobs import job
from tarnhouse.lakehouse import METADATA, Lakehouse
from tarnhouse.models.gold import DAILY_MARTS, mart_name
from tarnhouse.models.silver import (
    METRIC_OBSERVATIONS,
    SOURCE_EVENTS,
    is_valid_observation,
)
from tarnhouse.operators.joins import union_all
from tarnhouse.operators.screens import build_duplicate_filter
from tarnhouse.plans.rebuild import build_gold_lakehouse
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.inputs import load_raw


class ReconciliationError(RuntimeError):
    pass


def compute_reconciliation_counts(
    lake: Lakehouse, raw: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count each feed's Raw rows by outcome, using the published table for each stage."""

    def aggregate_by_feed(df: DataFrame, **aggregations: Column) -> DataFrame:
        return df.groupBy(*FEED_KEY).agg(*alias_columns(aggregations))

    stage_counts = [
        aggregate_by_feed(raw, landed=F.count("*")),
        aggregate_by_feed(quarantined, set_aside=F.count("*")),
        aggregate_by_feed(
            SOURCE_EVENTS.read(lake),
            kept=F.count("*"),
            incomplete=F.count_if(~is_valid_observation()),
        ),
        aggregate_by_feed(
            METRIC_OBSERVATIONS.read(lake), unrouted=F.count_if(mart_name().isNull())
        ),
    ]
    for model, mart in DAILY_MARTS.items():
        stage_counts.append(
            aggregate_by_feed(model.read(lake), aggregated=F.sum(mart.count_column))
        )
    return aggregate_by_feed(
        union_all(stage_counts),
        raw_rows=total("landed"),
        superseded_rows=total("landed") - total("set_aside") - total("kept"),
        quarantined_rows=total("set_aside"),
        silver_rows=total("kept"),
        incomplete_rows=total("incomplete"),
        unrouted_rows=total("unrouted"),
        mart_rows=total("aggregated"),
    )


def count_distinct_records(raw: DataFrame) -> int:
    """Count distinct hashes exactly, with null as one value. Only possible duplicates are shuffled."""
    hashes = raw.select("record_hash")
    possible_duplicates, unique_hashes = build_duplicate_filter(
        hashes, ["record_hash"]
    ).split(hashes)
    return unique_hashes.union(possible_duplicates.distinct()).count()


def reconcile(
    lake: Lakehouse, raw: DataFrame, quarantined: DataFrame | None = None
) -> DataFrame:
    """Publish and return the reconciliation counts, raising `ReconciliationError` on a mismatch.

    Silver and the `quarantined` records must together contain each Raw hash once, and each feed's
    Silver rows must all be incomplete, unrouted or counted in a mart.
    """
    counts = compute_reconciliation_counts(
        lake, raw, raw.limit(0) if quarantined is None else quarantined
    )
    report, expected_count = run_in_parallel(
        lake.spark,
        [
            lambda: lake.publish(METADATA, "layer_reconciliation", counts),
            lambda: count_distinct_records(raw),
        ],
    )
    is_mismatch = F.expr(
        "silver_rows != incomplete_rows + unrouted_rows + mart_rows or superseded_rows < 0"
    )
    actual_count, sample_mismatch = report.agg(
        total(F.expr("silver_rows + quarantined_rows")),
        F.min(F.when(is_mismatch, F.struct("*"))),
    ).first()
    if sample_mismatch:
        raise ReconciliationError(
            f"The layers don't add up: {sample_mismatch.asDict()}"
        )
    if actual_count != expected_count:
        raise ReconciliationError(
            f"Raw has {expected_count} records, but Silver and the quarantine {actual_count}"
        )
    return report


@job
def layer_reconciliation(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Build Silver and Gold, and reconcile each feed's row counts against Raw."""
    report = reconcile(
        build_gold_lakehouse(spark, data_dir, lake), load_raw(spark, data_dir)
    )
    return report.drop("quarantined_rows")
