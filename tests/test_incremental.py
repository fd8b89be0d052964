import pytest
from tarnhouse.models.silver import SOURCE_EVENTS
from tarnhouse.plans.reprocess import reprocess_day
from tarnhouse.plans.table_changes import (
    change_schema,
    changed_records,
    promote_quality_fields,
)
from tarnhouse.storage.tables import RowCountError
from tests.compare import assert_same_rows
from tests.records import DAY, event, make_record_on_day, raw, list_raw_files


def test_reprocessing_is_atomic_idempotent_and_scoped_to_one_day(
    lake, stop_before_commit
):
    unparsed_fields = {
        "raw_payload": '{"temperature_celsius": "3.5"}',
        "metric_value": None,
    }
    rows = [
        event("a", **unparsed_fields),
        make_record_on_day(1, "b", **unparsed_fields),
    ]
    lake.raw.append(raw(*rows))
    other_day_files = {path for path in list_raw_files(lake) if str(DAY) not in path}
    with stop_before_commit():
        reprocess_day(lake, DAY)
    assert_same_rows(lake.raw.read(), rows)

    assert_same_rows(
        reprocess_day(lake, DAY), [("station", "weather_sample", 1, 1, 0, 1)]
    )
    files_after_repair = list_raw_files(lake)
    assert other_day_files < files_after_repair
    assert_same_rows(
        reprocess_day(lake, DAY), [("station", "weather_sample", 1, 0, 1, 1)]
    )
    assert list_raw_files(lake) == files_after_repair


def test_schema_change_is_idempotent_and_must_preserve_row_count(lake):
    row = event("a", raw_payload='{"quality": {"flag": "ok", "samples": 3}}')
    SOURCE_EVENTS.rebuild(lake, raw(row))
    table = SOURCE_EVENTS.table(lake)
    with pytest.raises(RowCountError):
        change_schema(table, lambda df: df.limit(0))
    assert_same_rows(table.read(), [row])
    for _ in range(2):
        change_schema(table, promote_quality_fields)
        assert_same_rows(table.read(), [(*row, "ok", 3)])


def test_deleted_record_is_reported_as_removed():
    assert_same_rows(
        changed_records(raw(event(None)), raw()).select("change_type"), [("removed",)]
    )
