"""Validation of observations against each metric's allowed range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import FEED_KEY
from tarnhouse.functions.numeric import is_finite
from tarnhouse.jobs import job
from tarnhouse.lakehouse import QUARANTINE, Lakehouse
from tarnhouse.models.silver import observations_from_raw
from tarnhouse.sources.inputs import load, load_raw
from tarnhouse.storage.shared import materialize

VERDICTS = ("valid", "not_finite", "too_low", "too_high")


def with_range_verdict(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `has_rule` and `verdict`. Bounds are inclusive; a missing bound or rule sets no limit."""
    value = F.col("metric_value")
    verdict = (
        F.when(~is_finite(value), "not_finite")
        .when(value < F.col("min_value"), "too_low")
        .when(value > F.col("max_value"), "too_high")
        .otherwise("valid")
    )
    bounds = rules.select(
        "metric_name", "min_value", "max_value", F.lit(True).alias("is_rule")
    )
    return observations.join(bounds, "metric_name", "left").select(
        *observations.columns,
        F.col("is_rule").isNotNull().alias("has_rule"),
        verdict.alias("verdict"),
    )


def validate_ranges(
    lake: Lakehouse, observations: DataFrame, rules: DataFrame
) -> DataFrame:
    """Quarantine invalid observations and return the verdict counts per feed and metric."""
    verdict = F.col("verdict")
    validated = materialize(
        with_range_verdict(observations.drop("observation_id"), rules)
    )
    lake.table(QUARANTINE, "implausible_observations").replace(
        validated.filter(verdict != "valid")
    )
    return validated.groupBy(*FEED_KEY, "metric_name", "has_rule").agg(
        F.count("*").alias("observations_count"),
        *(F.count_if(verdict == name).alias(f"{name}_count") for name in VERDICTS),
    )


@job
def metric_range_validation(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Quarantine and count observations outside their metric's allowed range."""
    observations = observations_from_raw(load_raw(spark, data_dir))
    rules = load(spark, data_dir, "metric_rules")
    return validate_ranges(lake or Lakehouse.scratch(spark), observations, rules)
