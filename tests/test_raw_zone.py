import hashlib
from datetime import date, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tarnhouse.models.staging import read_feed
from tarnhouse.sources.compaction import compact_raw
from tarnhouse.storage.raw_zone import NoRawFilesError, partition_glob
from tarnhouse.storage.tables import RowCountError
from tests.compare import assert_same_rows
from tests.records import DAY, NOON, event, with_task_failure, raw

NEXT_DAY = date(2025, 3, 10)


def get_raw_root(lake) -> Path:
    return Path(lake.raw.path.removeprefix("file:"))


def list_data_files(lake) -> set[Path]:
    return set(get_raw_root(lake).glob("source=*/*/*/*.parquet"))


def write_external_file(lake, name: str, **columns) -> Path:
    """Simulate an external producer writing a Parquet file to the default test partition."""
    partition_dir = (
        get_raw_root(lake)
        / f"source=station/dataset=weather_sample/ingestion_date={DAY}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), partition_dir / f"{name}.parquet")
    return partition_dir / f"{name}.parquet"


class TestPublishing:
    def test_rows_round_trip_with_partition_columns_stored_only_in_paths(self, lake):
        rows = [
            event("a", source=source)
            for source in ("0042", "0042", "", "a/b %2F[*]", "2025-01-01")
        ]
        assert lake.raw.publish(raw(*rows), "batch") == 5
        assert_same_rows(lake.raw.read(), rows)
        assert (
            get_raw_root(lake)
            / f"source=0042/dataset=weather_sample/ingestion_date={DAY}"
        ).is_dir()
        assert all(
            "source" not in pq.read_schema(path).names for path in list_data_files(lake)
        )

    def test_rejects_null_partition_value(self, lake):
        with pytest.raises(Exception, match="dataset is null"):
            lake.raw.publish(raw(event("a", dataset=None)), "batch")

    def test_republish_replaces_only_the_same_batch_across_partitions(self, lake):
        lake.raw.publish(raw(event("kept")), "evening")
        other_batch_files = list_data_files(lake)
        lake.raw.publish(
            raw(event("old"), event("old", ingestion_date=NEXT_DAY)), "morning"
        )
        lake.raw.publish(raw(event("new")), "morning")
        assert_same_rows(lake.raw.read(), [event("kept"), event("new")])
        assert (
            other_batch_files < list_data_files(lake)
            and len(list_data_files(lake)) == 2
        )

    def test_files_from_previous_run_are_retired_but_not_deleted(self, lake):
        lake.raw.publish(raw(event("old")), "batch")
        (old_file,) = list_data_files(lake)
        raw_zone = lake.reopened().raw
        raw_zone.publish(raw(event("new")), "batch")
        assert_same_rows(raw_zone.read(), [event("new")])
        assert old_file.exists() and list(raw_zone.retired_files()) == [
            f"file:{old_file}"
        ]

    def test_failed_write_preserves_existing_data(self, lake):
        lake.raw.publish(raw(event("old")), "batch")
        with pytest.raises(Exception, match="disk full"):
            lake.raw.publish(with_task_failure(raw(event("new"))), "batch")
        assert_same_rows(lake.raw.read(), [event("old")])

    def test_crash_before_commit_does_not_duplicate_rows(
        self, lake, stop_before_commit
    ):
        lake.raw.publish(raw(event("old")), "batch")
        with stop_before_commit():
            lake.raw.publish(raw(event("new")), "batch")
        raw_zone = lake.reopened().raw
        assert_same_rows(raw_zone.read(), [event("old")])
        raw_zone.publish(raw(event("new")), "batch")
        assert_same_rows(raw_zone.read(), [event("new")])


class TestReading:
    def test_raises_when_no_files_match(self, lake):
        with pytest.raises(NoRawFilesError):
            lake.raw.read()
        lake.raw.append(raw(event("a")))
        for source in ("Station", "stat*"):
            with pytest.raises(NoRawFilesError):
                lake.raw.read(partition_glob(source))

    def test_glob_can_match_file_names(self, lake):
        lake.raw.append(raw(event("a"), event("b", ingestion_date=NEXT_DAY)))
        assert_same_rows(lake.raw.read("*/*/*-09/*.parquet"), [event("a")])

    def test_prunes_partitions_before_deduplication(self, lake):
        older_event = event("a", source="wanted", loaded_at=None)
        lake.raw.append(raw(older_event, event("a")))
        # Deliberately corrupt a file in another partition so the read fails if it is opened.
        write_external_file(lake, "corrupt", n=[1]).write_bytes(b"not parquet")
        assert_same_rows(read_feed(lake.raw, "wanted", "weather_sample"), [older_event])

    def test_casts_compatible_column_types_within_a_partition(self, lake):
        lake.raw.append(raw(event("own")))
        write_external_file(
            lake,
            "text",
            metric_value=["20"],
            loaded_at=["2025-03-09T12:00:00Z"],
            record_hash=["text"],
        )
        write_external_file(
            lake,
            "whole",
            extra=[[1]],
            Metric_Value=[20],
            loaded_at=[NOON.replace(tzinfo=timezone.utc)],
            record_hash=[7],
        )
        write_external_file(
            lake,
            "exact",
            metric_value=[Decimal("20.00")],
            loaded_at=pa.array([NOON], pa.timestamp("ms")),
            record_hash=pa.nulls(1),
        )
        write_external_file(
            lake,
            "nanos",
            metric_value=pa.array([20], pa.uint8()),
            loaded_at=pa.array([NOON], pa.timestamp("ns")),
            record_hash=pa.array(["nanos"]).dictionary_encode(),
        )
        assert_same_rows(
            lake.raw.read().select(
                "record_hash", "metric_value", "loaded_at", "source"
            ),
            [
                (record_hash, 20.0, NOON, "station")
                for record_hash in ("own", "text", "7", None, "nanos")
            ],
        )

    def test_parquet_footer_is_cached_until_file_changes(self, lake, monkeypatch):
        write_external_file(lake, "load", metric_value=["20"])
        lake.raw.read()
        with monkeypatch.context() as patch:
            patch.delattr("tarnhouse.storage.raw_zone.learn_drift")
            assert_same_rows(
                lake.reopened().raw.read().select("metric_value"), [(20.0,)]
            )
        write_external_file(lake, "load", metric_value=[21])
        assert_same_rows(lake.raw.read().select("metric_value"), [(21.0,)])

    def test_int96_timestamps_are_read_as_utc(self, lake):
        path = write_external_file(lake, "legacy", loaded_at=[NOON])
        pq.write_table(
            pa.table({"loaded_at": [NOON]}), path, use_deprecated_int96_timestamps=True
        )
        assert_same_rows(lake.raw.read().select("loaded_at"), [(NOON,)])

    def test_raises_when_stored_value_cannot_be_cast(self, lake):
        write_external_file(lake, "wordy", metric_value=["warm"])
        with pytest.raises(Exception, match="metric_value must be double"):
            lake.raw.read().collect()


class TestCompaction:
    @pytest.fixture
    def rows(self, lake):
        batches = {
            "first": [
                event("a"),
                event("a"),
                event("alone", ingestion_date=NEXT_DAY),
                event("b", source="a b+%"),
            ],
            "second": [event(None, metric_value=None), event("c", source="a b+%")],
        }
        for batch_name, events in batches.items():
            lake.raw.publish(raw(*events), batch_name)
        return batches

    def test_skips_single_file_partitions_and_is_idempotent(self, lake, rows):
        next_day_files = {
            path for path in list_data_files(lake) if str(NEXT_DAY) in str(path)
        }
        report_df = compact_raw(lake)
        assert_same_rows(
            report_df.select("files_before", "files_after"), [(2, 1), (2, 1), (1, 1)]
        )
        assert_same_rows(lake.raw.read(), rows["first"] + rows["second"])
        compacted_files = list_data_files(lake)
        assert next_day_files < compacted_files and len(compacted_files) == 3
        compact_raw(lake)
        assert list_data_files(lake) == compacted_files

    def test_compacted_batch_can_be_republished(self, lake, rows):
        external_file = write_external_file(
            lake, "foreign", record_hash=["foreign"], metric_value=[1]
        )
        compact_raw(lake)
        assert lake.raw.publish(raw(event("new")), "first") == 1
        assert_same_rows(lake.raw.read_batch("second"), rows["second"])
        lake.raw.publish(raw(), "second")
        assert_same_rows(
            lake.raw.read().select("record_hash"), [("foreign",), ("new",)]
        )
        assert external_file.exists()

    def test_crash_before_commit_does_not_lose_or_duplicate_rows(
        self, lake, rows, stop_before_commit
    ):
        with stop_before_commit():
            compact_raw(lake)
        assert_same_rows(lake.reopened().raw.read(), rows["first"] + rows["second"])

    def test_rewrite_with_row_count_mismatch_is_not_committed(self, lake, rows):
        listing = lake.raw.list()
        with pytest.raises(RowCountError):
            lake.raw.rewrite(listing, lake.raw.scan(listing).distinct())
        assert_same_rows(lake.raw.read(), rows["first"] + rows["second"])

    def test_splits_large_partition_into_files_near_target_size(self, lake):
        for file_index in range(12):
            hashes = [
                hashlib.sha256(f"{file_index} {n}".encode()).hexdigest()
                for n in range(300)
            ]
            file_size = (
                write_external_file(lake, f"load-{file_index}", record_hash=hashes)
                .stat()
                .st_size
            )
        report_df = compact_raw(lake, target_bytes=int(3.9 * file_size))
        assert_same_rows(report_df.select("files_before", "files_after"), [(12, 3)])
        assert lake.raw.read().distinct().count() == lake.raw.read().count() == 3600
