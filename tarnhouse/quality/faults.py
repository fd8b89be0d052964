"""Per-series anomaly detection for faulty readings that pass fixed range checks.

A series is one source's metric at one location, and its peers are the other series of that metric.
Each series has its own median and spread. Tail widths are estimated across the peer group, which
allows for skewed metrics such as rainfall and keeps a frequently faulty sensor from masking its
own errors. Every series is evaluated: shorter ones rely more on their peers and get wider
thresholds. All statistics use mergeable sketches, so no series is collected in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.contract import MACRO_INDICATORS, TEMPERATURE
from tarnhouse.functions.columns import named_struct
from tarnhouse.functions.numeric import is_finite, safe_divide
from tarnhouse.functions.temporal import cast_to_date
from tarnhouse.jobs import job
from tarnhouse.lakehouse import QUARANTINE, Lakehouse, publish
from tarnhouse.models.silver import observations_from_raw
from tarnhouse.operators.joins import join_null_safe
from tarnhouse.sources.inputs import load_raw
from tarnhouse.storage.shared import materialize, work_scope

PEER_GROUP_KEY = ("dataset", "metric_name")
SERIES_KEY = ("source", *PEER_GROUP_KEY, "location_name")

# Thresholds in tail widths: the typical distance from the median to the 5th or 95th percentile.
OUTLIER_TAILS = 4.0
NORMAL_TAILS = 1.5
# Fallback tail width for metrics with constant series: a fraction of the median, and a minimum.
FLAT_TAIL_SHARE, FLAT_TAIL = 0.05, 0.25
# Sentinel values that instruments commonly send for a missing reading.
MISSING_VALUE_CODES = (-9999.0, -999.9, -999.0, 999.0, 999.9, 9999.0)
# Drift detection compares a centred rolling median with a baseline from the series' first days.
DRIFT_DAYS, BASELINE_DAYS = 7, 14
# A shift is drift if it differs from the peers' same-day shift by more than this many peer IQRs and
# this many of the series' mean absolute daily changes. The threshold doubles if there are no peers.
DRIFT_RANGES, DRIFT_STEPS = 4.0, 6.0

# Distributions are summarised at every 5th percentile.
_QUANTILE_STEPS = 20
# Peer statistics weight each series by its reading count, capped at this value.
_FULL_WEIGHT = 20


def series_profiles(readings: DataFrame) -> DataFrame:
    """Estimate the `median`, `lower_tail` and `upper_tail` of each series."""
    count = F.col("count")
    sample_median = _quantile(0.5)
    # With the min and max excluded, small samples underestimate tail width by about this factor.
    small_sample_factor = 1 + 10 / count
    spread_stats = {
        "spread": _quantile(0.75) - _quantile(0.25),
        "lower": (sample_median - _quantile(0.05)) * small_sample_factor,
        "upper": (_quantile(0.95) - sample_median) * small_sample_factor,
    }
    finite_readings = readings.filter(is_finite(F.col("metric_value")))
    series_stats = materialize(
        _summarise_quantiles(finite_readings, SERIES_KEY, "metric_value").withColumns(
            spread_stats
        )
    )
    weight_array = F.array_repeat(
        F.lit(1), F.least(count, F.lit(_FULL_WEIGHT)).cast("int")
    )
    # The median of one or two readings may itself be faulty, so prefer longer series.
    median_candidates = F.when(count > 2, sample_median), sample_median
    median_quantiles = F.coalesce(
        *(F.percentile_approx(c, [0.05, 0.5, 0.95]) for c in median_candidates)
    )
    peer_stats = (
        series_stats.withColumn("vote", F.explode(weight_array))
        .groupBy(*PEER_GROUP_KEY)
        .agg(
            *(_median(name).alias(f"peer_{name}") for name in spread_stats),
            median_quantiles.alias("levels"),
        )
    )
    peer_levels = F.col("levels")
    median = _centre(peer_levels[1])
    scale = F.greatest(safe_divide(F.col("spread"), F.col("peer_spread")), F.lit(1.0))
    fallback_tail = (
        F.greatest(FLAT_TAIL_SHARE * F.abs(median), F.lit(FLAT_TAIL))
        * small_sample_factor
    )
    # Uncertainty in the estimated median, which is larger for short series.
    uncertainty = (peer_levels[2] - peer_levels[0]) / 2 / count**2
    # A series concentrated at a bound (e.g. rainfall at 0) has no tail there, so use the other one.
    lower, upper = (scale * F.nullifzero(name) for name in ("peer_lower", "peer_upper"))
    return join_null_safe(series_stats, peer_stats, PEER_GROUP_KEY).select(
        *SERIES_KEY,
        median.alias("median"),
        (
            F.coalesce(lower, upper, F.greatest("lower", fallback_tail)) + uncertainty
        ).alias("lower_tail"),
        (
            F.coalesce(upper, lower, F.greatest("upper", fallback_tail)) + uncertainty
        ).alias("upper_tail"),
    )


def detect_drift_days(scored_readings: DataFrame) -> DataFrame:
    """Return each sensor's drifting days, where `drift` is its baseline shift minus its peers'."""
    series_window = Window.partitionBy(*SERIES_KEY)
    ordered_window = series_window.orderBy(F.unix_date("day"))
    rolling_window = ordered_window.rangeBetween(-(DRIFT_DAYS // 2), DRIFT_DAYS // 2)
    level = F.col("level")
    is_baseline = F.col("day_no") <= BASELINE_DAYS
    # Exclude economic series, which trend naturally and don't come from sensors.
    sensor_readings = scored_readings.filter(
        (F.col("dataset") != MACRO_INDICATORS) & (F.col("tails") <= OUTLIER_TAILS)
    )
    shifts = materialize(
        sensor_readings.groupBy(*SERIES_KEY, "day")
        .agg(_median("metric_value").alias("level"))
        .withColumns(
            {
                "day_no": F.row_number().over(ordered_window),
                "step": F.abs(level - F.lag(level).over(ordered_window)),
                "recent": _median(level).over(rolling_window),
                "recent_days": F.count("*").over(rolling_window),
            }
        )
        .withColumns(
            {
                "shift": F.col("recent")
                - _median(F.when(is_baseline, level)).over(series_window),
                "usual_step": F.avg("step").over(series_window),
            }
        )
        .select(*SERIES_KEY, "day", "shift", "usual_step", "recent_days")
    )
    drift = F.col("shift") - _centre(F.lit(0.0))
    # Widen the threshold when there are few peers to estimate seasonality or few days in the window.
    uncertainty_factor = (1 + 1 / F.col("count") ** 2) * F.sqrt(
        F.greatest(4 / F.col("recent_days"), F.lit(1))
    )
    threshold = uncertainty_factor * F.greatest(
        DRIFT_RANGES * (_quantile(0.75) - _quantile(0.25)),
        DRIFT_STEPS * F.col("usual_step"),
    )
    return (
        join_null_safe(
            shifts,
            _summarise_quantiles(shifts, [*PEER_GROUP_KEY, "day"], "shift"),
            [*PEER_GROUP_KEY, "day"],
        )
        .filter(F.col("shift") != 0)
        .filter(F.abs(drift) > threshold)
        .select(*SERIES_KEY, "day", drift.alias("drift"))
    )


def faulty_readings(observations: DataFrame) -> DataFrame:
    """Return anomalous observations with their `fault` type and, if known, a `corrected_value`.

    The fault types are `missing_value` (NaN, infinity or an outlier matching a sentinel value),
    `unit_error` (an outlier explained by a wrong unit or misplaced decimal point), `spike` (any
    other outlier) and `drift`. `tails` is the distance from `usual_value` in tail widths.
    """
    value = F.col("metric_value")
    readings = materialize(
        observations.select("record_hash", *SERIES_KEY, "observed_at", value)
    )
    profiles = materialize(series_profiles(readings))
    scored_readings = join_null_safe(
        readings, profiles, SERIES_KEY, "left"
    ).withColumns({"day": cast_to_date("observed_at"), "tails": _outlier_score(value)})
    is_outlier = F.col("tails") > OUTLIER_TAILS
    converted = _correct_unit_mismatch(value)
    is_missing = ~is_finite(value) | (is_outlier & value.isin(*MISSING_VALUE_CODES))
    finding = (
        F.when(is_missing, _fault_record("missing_value"))
        .when(
            is_outlier & converted.isNotNull(), _fault_record("unit_error", converted)
        )
        .when(is_outlier, _fault_record("spike"))
        .when(
            F.col("drift").isNotNull(), _fault_record("drift", value - F.col("drift"))
        )
    )
    return (
        join_null_safe(
            scored_readings,
            materialize(detect_drift_days(scored_readings)),
            [*SERIES_KEY, "day"],
            "left",
        )
        .filter(~is_finite(value) | is_outlier | F.col("drift").isNotNull())
        .withColumn("finding", finding)
        .select(
            *readings.columns,
            "finding.*",
            F.col("median").alias("usual_value"),
            "tails",
        )
    )


def _summarise_quantiles(
    df: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's `count` and `q`, an array of evenly spaced quantiles from min to max."""
    probabilities = [step / _QUANTILE_STEPS for step in range(_QUANTILE_STEPS + 1)]
    return df.groupBy(*group_keys).agg(
        F.count("*").alias("count"),
        F.percentile_approx(value_column, probabilities).alias("q"),
    )


def _quantile(probability: float) -> Column:
    """Look up a quantile in `q`, clamping the index to exclude the min and max where possible."""
    min_index = F.least(
        F.floor(_QUANTILE_STEPS / F.col("count")) + 1, F.lit(_QUANTILE_STEPS // 2)
    )
    index = F.least(
        F.greatest(F.lit(round(probability * _QUANTILE_STEPS)), min_index),
        _QUANTILE_STEPS - min_index,
    )
    return F.col("q")[index.cast("int")]


def _centre(prior: Column) -> Column:
    """Return the median of `q`. With two values, clamp `prior` between them; with one, use `prior`."""
    q, median_index = F.col("q"), _QUANTILE_STEPS // 2
    low = q[median_index]
    high = q[F.when(F.col("count") == 2, _QUANTILE_STEPS).otherwise(median_index)]
    return F.when(F.col("count") > 1, F.least(F.greatest(prior, low), high)).otherwise(
        prior
    )


def _correct_unit_mismatch(value: Column) -> Column:
    """Return the first unit conversion or decimal shift within the normal range, or null if none."""
    temperature = F.when(F.col("metric_name") == TEMPERATURE, value)
    from_fahrenheit = (temperature - 32) * 5 / 9
    from_kelvin = temperature - 273.15
    rescaled = [value / 10.0**exponent for exponent in (1, -1, 2, -2, 3, -3)]
    candidates = (from_fahrenheit, from_kelvin, *rescaled)
    return F.coalesce(
        *(
            F.when(_outlier_score(candidate) <= NORMAL_TAILS, candidate)
            for candidate in candidates
        )
    )


def _outlier_score(value: Column) -> Column:
    deviation = value - F.col("median")
    return F.greatest(deviation / F.col("upper_tail"), -deviation / F.col("lower_tail"))


def _fault_record(fault: str, corrected: Column | None = None) -> Column:
    return named_struct(
        fault=F.lit(fault), corrected_value=F.lit(corrected).cast("double")
    )


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5)


@job
def faulty_reading_detection(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the spikes, unit errors and sensor drift that fixed range checks miss."""
    with work_scope(spark):
        faults = faulty_readings(observations_from_raw(load_raw(spark, data_dir)))
        return publish(faults, QUARANTINE, "faulty_readings", lake)
