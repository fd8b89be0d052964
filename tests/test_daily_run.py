from datetime import timedelta

import pytest

from tarnhouse.models.gold import ENVIRONMENT, gold_environment_city_daily
from tarnhouse.models.selection import UnknownModelError
from tarnhouse.models.silver import SOURCE_EVENTS
from tarnhouse.plans.daily_run import run_daily
from tarnhouse.plans.per_source import run_per_source
from tarnhouse.plans.rebuild import rebuild_selected
from tarnhouse.quality.diagnosis import diagnose_latest_run
from tarnhouse.storage.tables import TableNotPublishedError
from tests.compare import assert_same_rows
from tests.records import DAY, NOON, event, with_task_failure, raw


def get_step_statuses(report) -> list[str]:
    return [step.status for step in report.steps]


def read_gold_locations(lake):
    return ENVIRONMENT.read(lake).select("location_name")


def test_error_fails_step_and_is_reported(lake):
    report = run_daily(lake, "monday", with_task_failure(raw(event("a"))))
    assert get_step_statuses(report) == ["failed", *["upstream_failed"] * 4]
    assert "disk full" in report.problems[0]


def test_invalid_records_are_quarantined_once_with_reason(lake):
    raw_df = raw(
        event("a"),
        event("b", location_name="a"),
        event("c", loaded_at=None, raw_payload=None),
    )
    for _ in range(2):
        assert run_daily(lake, "monday", raw_df, quarantine=True).succeeded
    assert_same_rows(SOURCE_EVENTS.read(lake), [event("b", location_name="a")])
    assert_same_rows(
        lake.table("quarantine", "source_events").read(),
        [
            (*event("a"), "same observation as b"),
            (
                *event("c", loaded_at=None, raw_payload=None),
                "missing loaded_at, raw_payload",
            ),
        ],
    )
    mart_df = gold_environment_city_daily(
        lake.spark, "a folder that is never read", lake
    )
    assert_same_rows(mart_df.select("observations_count"), [(1,)])


def test_failed_gold_check_records_diagnostics_and_step_durations(lake):
    assert diagnose_latest_run(lake).isEmpty()
    overrides = {"observed_at": NOON + timedelta(hours=1), "location_name": ""}
    run_daily(
        lake,
        "monday",
        raw(event("a", location_name=None), event("b", **overrides), event("c")),
    )
    failed_check = (
        "test_gold",
        ENVIRONMENT.name,
        "environment_city_daily_id",
        "unique",
    )
    assert_same_rows(
        diagnose_latest_run(lake.reopened()),
        [(*failed_check, "station", "weather_sample", 2, 3, DAY, DAY)],
    )
    assert lake.table("quarantine", "offending_rows").current().row_count == 2
    steps_df = lake.table("metadata", "run_steps").read().filter("seconds > 0")
    assert_same_rows(steps_df.select("status"), [("success",)] * 4 + [("failed",)])


def test_invalid_model_selection_writes_nothing(lake):
    lake.raw.append(raw(event("a")))
    with pytest.raises(UnknownModelError):
        rebuild_selected(lake, "silver", "gold_nothing")
    with pytest.raises(TableNotPublishedError):
        rebuild_selected(lake, SOURCE_EVENTS.name, ENVIRONMENT.name)
    assert not SOURCE_EVENTS.is_published(lake)


def test_failed_source_keeps_previous_gold_rows_without_blocking_other_sources(lake):
    run_per_source(
        lake, "monday", raw(event("a", source="sound"), event("a", source="broken"))
    )
    tuesday_df = raw(
        event("b", source="sound"), event("b", source="broken", raw_payload=None)
    )
    outcomes_df = run_per_source(lake, "tuesday", tuesday_df)
    assert_same_rows(
        outcomes_df.select("source", "outcome"),
        [("sound", "success"), ("broken", "silver_failed")],
    )
    assert_same_rows(
        ENVIRONMENT.read(lake).select("source", "location_name"),
        [("sound", "a"), ("sound", "b"), ("broken", "a")],
    )
