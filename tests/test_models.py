"""Test the individual transformation rules of the Silver and Gold models."""

import hashlib
import math
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.models import gold
from tarnhouse.models.silver import (
    SILVER_MODELS,
    dataset_freshness,
    observations_from_raw,
)
from tarnhouse.models.staging import (
    get_latest_measurements,
    get_latest_records,
    register_staging_views,
)
from tarnhouse.monitoring.catalog import describe_catalog
from tarnhouse.plans.rebuild import rebuild_gold, rebuild_selected, rebuild_silver
from tarnhouse.quality.checks import check_layers
from tarnhouse.quality.reconciliation import ReconciliationError, reconcile
from tarnhouse.sources.landing import publish_probe
from tests.compare import assert_same_rows, collect_rows
from tests.records import DAY, NOON, event, raw

EARLY = NOON - timedelta(hours=1)
LATE = NOON + timedelta(hours=1)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "winner, loser",
    [
        (event("h", loaded_at=LATE, observed_at=EARLY), event("h")),
        (event("h", observed_at=LATE), event("h", source="zzz")),
        (event("h", loaded_at=EARLY), event("h", loaded_at=None)),
        (event("h", loaded_at=LATE, metric_value=None), event("h")),
        (event("h"), event("h", dataset="air_quality")),
        (event("h", metric_value=math.nan), event("h", metric_value=math.inf)),
        (event("h", location_name="😀"), event("h", location_name="￮")),
        (event("h", raw_payload="b"), event("h", raw_payload="a")),
        (event(None, loaded_at=LATE), event(None)),
    ],
)
def test_deduplication_keeps_highest_precedence_record(winner, loser):
    assert_same_rows(get_latest_records(raw(loser, winner, loser)), [winner])


EVENT_STRATEGY = st.builds(
    event,
    st.sampled_from([None, "a", "A"]),
    loaded_at=st.sampled_from([None, NOON, LATE]),
    metric_value=st.sampled_from([None, 1.0, math.nan]),
    raw_payload=st.sampled_from([None, "x", "y"]),
)


@settings(max_examples=5)
@given(st.lists(EVENT_STRATEGY, min_size=12, max_size=30))
def test_latest_records_are_independent_of_input_order_and_duplicates(spark, events):
    latest_df = get_latest_records(raw(*events))
    assert_same_rows(
        get_latest_records(
            raw(*reversed(events), *collect_rows(latest_df)).repartition(3)
        ),
        latest_df,
    )
    assert_same_rows(
        get_latest_measurements(raw(*events)), latest_df.drop("raw_payload")
    )


def test_incomplete_correction_removes_observation_but_counts_as_record():
    df = raw(event("h"), event("h", loaded_at=LATE, metric_value=None))
    assert observations_from_raw(df).isEmpty()
    assert dataset_freshness(get_latest_records(df)).first().records_count == 1


def test_null_and_empty_locations_are_separate_rows_with_same_surrogate_key():
    mart = gold.environment_city_daily(
        observations_from_raw(
            raw(event("a", location_name=None), event("b", location_name=""))
        )
    )
    shared_id = md5("station||weather_sample||||2025-03-09")
    assert_same_rows(
        mart.select("location_name", "environment_city_daily_id"),
        [(None, shared_id), ("", shared_id)],
    )


def test_daily_aggregate_groups_by_observed_date_and_propagates_nan():
    end_of_day = datetime(2025, 3, 9, 23, 59, 59, 999_999)
    df = raw(
        event("a"),
        event("b", location_name="a", observed_at=end_of_day, metric_value=math.nan),
    )
    daily_df = gold.environment_city_daily.aggregate(observations_from_raw(df))
    assert_same_rows(
        daily_df,
        [("station", "weather_sample", "a", DAY, 2, math.nan, 20.0, math.nan, NOON)],
    )


def test_feed_health_uses_deduplicated_records():
    next_date = date(2025, 3, 10)
    df = raw(
        event("h"),
        *(
            event(h, ingestion_date=next_date, loaded_at=LATE)
            for h in ("h", None, None)
        ),
    )
    health_df = gold.feed_health_daily(dataset_freshness(get_latest_records(df)))
    assert_same_rows(
        health_df.select(
            "first_ingestion_date", "records_count", "duplicate_records_count"
        ),
        [(next_date, 2, 1)],
    )


def test_smoke_probe_reaches_all_layers_and_passes_checks(lake):
    publish_probe(lake.raw)
    assert set(rebuild_selected(lake, "silver").values()) == {3}
    assert list(rebuild_selected(lake, "marts").values()) == [1, 1, 1, 3]
    report = check_layers(lake)
    assert report.passed and len(report.results) == 68

    probe_time = datetime(2025, 5, 2, 6)
    assert_same_rows(
        gold.MACRO.read(lake).drop("source", "dataset"),
        [
            (
                "Probeton",
                probe_time.date(),
                "probe_index",
                1,
                101.5,
                probe_time,
                md5("smoke_probe||macro_indicator_sample||probe_index||2025-05-02"),
            )
        ],
    )


def test_unique_check_counts_values_and_not_null_check_counts_rows(lake):
    duplicates = [
        event(record_hash, location_name="same") for record_hash in ("a", "b", None)
    ]
    rebuild_silver(
        lake,
        register_staging_views(
            raw(*duplicates, event("c", raw_payload=None), event("d", raw_payload=None))
        ),
    )
    assert_same_rows(
        (result[1:] for result in check_layers(lake, "silver").failed),
        [
            ("silver_source_events", "record_hash", "not_null", 1),
            ("silver_source_events", "raw_payload", "not_null", 2),
            ("silver_metric_observations", "record_hash", "not_null", 1),
            ("silver_metric_observations", "observation_id", "unique", 1),
        ],
    )


def test_catalog_reports_table_metadata_and_excludes_views(spark, lake):
    rebuild_silver(
        lake, register_staging_views(raw(event("a", location_name=None), event("b")))
    )
    rebuild_gold(lake)
    spark.sql(f"CREATE VIEW {lake.namespace('silver')}.a_view AS SELECT 1 AS n")
    expected = []
    for model in (*SILVER_MODELS, *gold.GOLD_MODELS):
        df = model.read(lake)
        rows = collect_rows(df)
        expected += [
            (
                model.layer,
                model.name,
                index + 1,
                column_name,
                data_type,
                len(rows),
                sum(row[index] is None for row in rows),
            )
            for index, (column_name, data_type) in enumerate(df.dtypes)
        ]
    catalog_df = describe_catalog(lake)
    assert_same_rows(catalog_df.drop("location"), expected)
    assert all(
        path.startswith(lake.root.path)
        for (path,) in collect_rows(catalog_df.select("location"))
    )


def test_reconciliation_detects_stale_layers(lake):
    initial_df = raw(event("a"))
    updated_df = raw(event("a"), event("b"))
    rebuild_silver(lake, register_staging_views(initial_df))
    rebuild_gold(lake)
    with pytest.raises(ReconciliationError, match="Raw has 2 records"):
        reconcile(lake, updated_df)
    rebuild_silver(lake, register_staging_views(updated_df))
    with pytest.raises(ReconciliationError, match="don't add up"):
        reconcile(lake, updated_df)
