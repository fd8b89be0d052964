"""Test sketches against exact counts, and models against held-out data or injected faults."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnhouse.analytics import climate, next_day
from tarnhouse.analytics.expected_sql import TEMPERATURES
from tarnhouse.analytics.weather import load_temperatures
from tarnhouse.models.expected_sql import OBSERVATIONS
from tarnhouse.models.silver import observations_from_raw
from tarnhouse.monitoring import sketches
from tarnhouse.quality.faults import faulty_reading_detection, faulty_readings
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.records import DAY, NOON, event, make_df, make_record_on_day, raw


def test_distinct_estimates_are_close_for_every_period(spark, data_dir):
    exact_sql = """
        select source, dataset, grain, period_start, count(*), count(distinct record_hash),
               count(distinct location_name)
        from (select *, unnest(['day', 'month', 'all']) as grain,
                     unnest([ingestion_date, date_trunc('month', ingestion_date)::date, null])
                         as period_start
              from raw_source_events)
        group by all"""
    exact = {row[:5]: row[5:] for row in run_sql(exact_sql, data_dir)[1]}
    estimated = {
        row[:5]: row[5:]
        for row in collect_rows(sketches.approx_distinct_records(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(estimated[key] == pytest.approx(exact[key], rel=0.05) for key in exact)


def test_sketches_have_bounded_size_and_ignore_duplicates(spark, lake):
    large_df = raw(event("")).withColumn(
        "record_hash", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    )
    estimates = []
    for df in (large_df, large_df.union(large_df).repartition(5)):
        sketches.store_daily_sketches(lake, df)
        estimates += collect_rows(
            sketches.distinct_estimates(lake).select("approx_records").distinct()
        )
    assert estimates[0] == estimates[1] == pytest.approx((200_000,), rel=0.03)
    assert (
        len(lake.table("metadata", sketches.SKETCH_TABLE).read().first().records)
        < 132_000
    )


def test_estimates_are_zero_for_null_hashes_and_locations(lake):
    sketches.store_daily_sketches(lake, raw(event(None)))
    estimates = sketches.distinct_estimates(lake).select(
        "approx_records", "approx_locations"
    )
    assert_same_rows(estimates, [(0, 0)] * 3)


def test_daily_sketches_can_be_added_incrementally(lake):
    next_date = DAY + timedelta(1)
    sketches.store_daily_sketches(lake, raw(event("a"), event("b")))
    sketches.store_daily_sketches(
        lake,
        raw(*(event(record_hash, ingestion_date=next_date) for record_hash in "bc")),
        [next_date],
    )
    overall_df = sketches.distinct_estimates(lake).filter("grain = 'all'")
    assert_same_rows(overall_df.select("rows_count", "approx_records"), [(4, 3)])


def test_quantile_estimates_are_within_rank_error_bound(spark, data_dir):
    values_sql = f"""select dataset, metric_name, list(metric_value order by metric_value)
                     from ({OBSERVATIONS}) where isfinite(metric_value) group by all"""
    groups = {row[:2]: row[2] for row in run_sql(values_sql, data_dir)[1]}
    for dataset, metric, count, min_value, *estimates, max_value in collect_rows(
        sketches.approx_metric_quantiles(spark, data_dir)
    ):
        values = groups.pop((dataset, metric))
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates, strict=True):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )
    assert not groups


def test_heavy_hitters_exclude_long_tail_keys(spark):
    key = F.expr(
        """case when id % 3 = 0 then null when id % 600 = 1 then '' when id % 999 = 2 then 'just in'
                when id % 2001 = 4 then 'just out' else cast(id as string) end"""
    )
    df = spark.range(300_000, numPartitions=5).select(key.alias("key"))
    exact = Counter(value for (value,) in collect_rows(df))
    heavy_hitters = sketches.find_heavy_hitters(df, ["key"]).collect()
    assert {row.key_value for row in heavy_hitters} == {None, "", "just in"}
    assert all(
        abs(row.approx_rows - exact[row.key_value]) <= 75 and row.total_rows == 300_000
        for row in heavy_hitters
    )
    assert sketches.find_heavy_hitters(df.filter("key = 'absent'"), ["key"]).isEmpty()


def test_raw_heavy_key_frequencies_are_within_tolerance(spark, data_dir):
    frequencies_sql = """
        select column_name, key_value, count(*) / (select count(*) from raw_source_events)
        from (select unnest(['location_name', 'record_hash']) as column_name,
                     unnest([location_name, record_hash]) as key_value from raw_source_events)
        group by all"""
    exact = {row[:2]: row[2] for row in run_sql(frequencies_sql, data_dir)[1]}
    estimated = {
        row[:2]: row[2] / row[3]
        for row in collect_rows(sketches.approx_heavy_keys(spark, data_dir))
    }
    assert {key for key, freq in exact.items() if freq >= 0.001} <= estimated.keys()
    assert all(
        exact[key] >= 0.0005 and abs(freq - exact[key]) <= 0.0005
        for key, freq in estimated.items()
    )


class TestNextDayForecast:
    def test_predicts_every_holdout_day_with_previous_day_data(self, spark, data_dir):
        expected_sql = f"""
            with days as (
                select location_name, metric_date, avg(celsius) as mean
                from ({TEMPERATURES}) group by all)
            select d.location_name, d.metric_date, d.mean as actual_celsius,
                   p.mean as previous_celsius
            from days d join days p
              on p.location_name = d.location_name and p.metric_date = d.metric_date - 1
            where d.metric_date >= date '2025-04-17'"""
        predictions = next_day.temperature_next_day_forecast(spark, data_dir)
        assert_matches_sql(
            predictions, expected_sql, data_dir, free=["predicted_celsius"]
        )
        assert np.isfinite(collect_rows(predictions.select("predicted_celsius"))).all()

    def test_outperforms_persistence_baseline(self, spark, large_sample_dir, lake):
        next_day.temperature_next_day_forecast(spark, large_sample_dir, lake)
        scores = lake.table("metadata", next_day.SCORES_TABLE).read().first()
        assert scores.days_count >= 1000
        assert scores.model_rmse <= 0.97 * scores.previous_day_rmse

    def test_fits_small_training_set(self, lake):
        schema = ", ".join(f"{name} double" for name in next_day.FEATURES)
        examples = [
            (x, 0.0, 0.0, 0.0, 20.0, 20 + x / 2) for x in np.linspace(-9, 9, 10)
        ]
        next_day.train(
            lake,
            make_df(
                f"{schema}, previous_celsius double, actual_celsius double", *examples
            ),
        )
        weights = dict(
            collect_rows(lake.table("metadata", next_day.MODEL_TABLE).read())
        )
        assert weights["pull_2"] == pytest.approx(0.5, abs=0.03)

    def test_predictions_do_not_leak_same_day_or_future_data(
        self, spark, sample_dir, lake
    ):
        readings = load_temperatures(spark, sample_dir)
        cutoff_date = date(2025, 4, 20)
        heat_wave_df = readings.withColumn(
            "celsius",
            F.expr(f"celsius + if(date(observed_at) >= '{cutoff_date}', 9, 0)"),
        )
        baseline_df, perturbed_df = (
            next_day.backtest(lake, df, date(2025, 4, 17))
            .filter(F.col("metric_date") <= cutoff_date)
            .drop("actual_celsius")
            for df in (readings, heat_wave_df.repartition(3))
        )
        assert_same_rows(perturbed_df, baseline_df)


def test_climate_clusters_improve_on_equal_size_bins_and_assign_new_cities(
    spark, sample_dir, lake
):
    clusters = climate.city_climate_clusters(spark, sample_dir, lake)
    expected_sql = f"""
        select location_name, avg(celsius) as avg_celsius, stddev_pop(celsius) as stddev_celsius
        from ({TEMPERATURES}) group by all having count(*) >= 20"""
    assert_matches_sql(clusters, expected_sql, sample_dir, free=["cluster_no"])

    def compute_inertia(groups) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    cluster_rows = np.array(sorted(collect_rows(clusters.drop("location_name"))))
    points = cluster_rows[:, :2]
    labels = cluster_rows[:, 2]
    assert compute_inertia(
        points[labels == label] for label in set(labels)
    ) <= compute_inertia(np.array_split(points, 4))
    new_cities_df = make_df(
        "avg_celsius double, stddev_celsius double", (-40.0, 3.0), (50.0, 3.0)
    )
    assert [
        row.cluster_no
        for row in climate.assign_climate_clusters(
            lake.reopened(), new_cities_df
        ).collect()
    ] == [1, 4]


class TestFaultyReadings:
    @pytest.fixture(scope="class")
    @classmethod
    def outcome(cls):
        """Return injected and detected faults for 40 stations with a two-month warming trend."""
        rng = random.Random(8)
        rows, injected = [], {}
        for station in range(40):
            baseline = rng.uniform(12, 25)
            for step in range(240):
                record_hash = f"{station}/{step}"
                observed_at = NOON + timedelta(hours=6 * step)
                true_value = baseline + step / 30 + rng.gauss(0, 1.5)
                value = true_value
                if station == 0 and 100 <= step < 130:
                    value, injected[record_hash] = true_value * 9 / 5 + 32, (
                        "unit_error",
                        true_value,
                    )
                elif station == 1 and step % 50 == 7:
                    value, injected[record_hash] = true_value * 100, (
                        "unit_error",
                        true_value,
                    )
                elif station == 2 and step % 50 == 7:
                    value, injected[record_hash] = true_value - 55, ("spike", None)
                elif station == 3 and step >= 120:
                    value, injected[record_hash] = true_value + (step - 120) / 12, (
                        "drift",
                        true_value,
                    )
                common_fields = {
                    "location_name": str(station),
                    "observed_at": observed_at,
                }
                rain = rng.choice([0.0, 0.0, rng.expovariate(1)])
                rows.append(event(record_hash, metric_value=value, **common_fields))
                rows.append(
                    event(
                        f"rain {record_hash}",
                        metric_name="precipitation_mm",
                        metric_value=rain,
                        **common_fields,
                    )
                )
        return injected, {
            row.record_hash: row
            for row in faulty_readings(observations_from_raw(raw(*rows))).collect()
        }

    def test_spikes_and_unit_errors_are_classified_and_corrected(self, outcome):
        injected, detected = outcome
        for record_hash, (fault, true_value) in injected.items():
            if fault != "drift":
                assert (
                    detected[record_hash].fault,
                    detected[record_hash].corrected_value,
                ) == (
                    fault,
                    pytest.approx(true_value),
                )

    def test_flags_sensor_drift_but_not_seasonal_trend(self, outcome):
        injected, detected = outcome
        drift_hashes = {key for key, row in detected.items() if row.fault == "drift"}
        assert {f"3/{step}" for step in range(200, 240)} <= drift_hashes
        assert len(drift_hashes - injected.keys()) <= 0.1 * len(drift_hashes)
        errors = [
            detected[key].corrected_value - injected[key][1]
            for key in drift_hashes & injected.keys()
        ]
        assert abs(np.mean(errors)) < 1

    def test_false_positive_rate_is_low(self, outcome):
        injected, detected = outcome
        assert len(detected.keys() - injected.keys()) <= 0.001 * 40 * 240 * 2

    def test_detects_faults_in_short_constant_and_single_sensor_series(self):
        rng = random.Random(3)

        def simulate_sensor(drift_per_day):
            return [
                20 + max(day - 20, 0) * drift_per_day + rng.gauss(0, 0.3)
                for day in range(60)
            ]

        series = {
            ("short", "a"): [20.0, 21.0, -999.0, 19.0, 22.0],
            ("short", "b"): [20.0, 21.0, 55.0, 19.0, 22.0],
            ("short", "c"): [20.5, -999.0],
            ("short", "d"): [21.5],
            ("flat", "a"): [10.5] * 98 + [-999.0, 1e6],
            ("trio", "a"): simulate_sensor(0),
            ("trio", "b"): simulate_sensor(0),
            ("trio", "c"): simulate_sensor(0.2),
            ("alone", "a"): simulate_sensor(0.3),
        }
        rows = [
            make_record_on_day(
                day,
                f"{metric} {location} {day}",
                metric_name=metric,
                location_name=location,
                metric_value=v,
            )
            for (metric, location), values in series.items()
            for day, v in enumerate(values)
        ]
        detected = dict(
            collect_rows(
                faulty_readings(observations_from_raw(raw(*rows))).select(
                    "record_hash", "fault"
                )
            )
        )
        drift_hashes = {key for key, fault in detected.items() if fault == "drift"}
        assert {key.rpartition(" ")[0] for key in drift_hashes} == {"trio c", "alone a"}
        assert {key: detected[key] for key in detected.keys() - drift_hashes} == {
            **dict.fromkeys(["short a 2", "short c 1", "flat a 98"], "missing_value"),
            **dict.fromkeys(["short b 2", "flat a 99"], "spike"),
        }

    def test_flags_sample_sentinel_values_but_not_clean_weather_feed(
        self, spark, sample_dir
    ):
        detected = faulty_reading_detection(spark, sample_dir).collect()
        assert {row.fault for row in detected if row.metric_value == -999} == {
            "missing_value"
        }
        assert not any(row.source == "wx_synoptic" for row in detected)
