"""Tests for shuffle and write volume when tables are too large to broadcast."""

import json
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import RAW_COLUMNS, RAW_TYPES
from tarnhouse.models.gold import ENVIRONMENT
from tarnhouse.models.silver import (
    DATASET_FRESHNESS,
    METRIC_OBSERVATIONS,
    SOURCE_EVENTS,
)
from tarnhouse.models.staging import register_staging_views
from tarnhouse.operators.screens import build_duplicate_filter
from tarnhouse.plans.rebuild import rebuild_gold, rebuild_silver
from tarnhouse.quality.checks import check_models
from tarnhouse.quality.payloads import replay_audit
from tarnhouse.quality.reconciliation import reconcile
from tarnhouse.session import scoped_setting
from tests.compare import assert_same_rows
from tests.records import make_df, make_record_on_day

ROWS = 20_000
HASH_BYTES = 32


def records(start_id: int = 0, num_rows: int = ROWS, day: int = 0):
    """Generate valid records, 200 per location and day, with synthetic hashes and payloads."""
    ids_df = SparkSession.active().range(start_id, start_id + num_rows, 1, 2)
    template = dict(zip(RAW_COLUMNS, make_record_on_day(day, "")))
    columns = {
        name: F.lit(str(value)).cast(RAW_TYPES[name])
        for name, value in template.items()
    }
    columns["observed_at"] += F.expr("id % 200 * interval 1 second")
    columns["location_name"] = F.expr("string(id div 200)")
    columns["record_hash"] = F.expr("md5(string(id))")
    columns["raw_payload"] = F.expr("sha2(string(id), 512)")
    return ids_df.withColumns(columns).drop("id")


@pytest.fixture
def metered(spark, tmp_path_factory):
    """Provide a context manager that disables auto-broadcast joins and captures task metrics.

    `shuffled_bytes` and `written_rows` are read from Spark's event log when the block exits.
    """

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        metrics = Counter()
        jvm, sc = spark._jvm, spark._jsc.sc()
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            with scoped_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
                yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in (log_dir / "log").read_text().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["written_rows"] += task_metrics["Output Metrics"][
                    "Records Written"
                ]
        assert metrics

    return capture_metrics


@pytest.mark.parametrize("most_words", [1, 64, 2**21])
def test_duplicate_filter_flags_all_duplicates_and_preserves_rows(
    monkeypatch, most_words
):
    monkeypatch.setattr("tarnhouse.operators.screens._MAX_WORDS", most_words)
    duplicates = [(None, None), ("", None), (None, 0), *(("a", n) for n in range(300))]
    df = make_df(
        "name string, n int", *duplicates, *duplicates, *(("b", n) for n in range(300))
    )
    candidates_df, unique_df = build_duplicate_filter(df, ["name", "n"]).split(df)
    assert_same_rows(candidates_df.filter("not name <=> 'b'"), duplicates * 2)
    assert_same_rows(candidates_df.union(unique_df), df)


def test_merge_on_read_does_not_shuffle_unchanged_rows(spark, lake, metered):
    table = SOURCE_EVENTS.table(lake)
    key_cols = ["record_hash"]
    table.replace(records())
    table.upsert(records(ROWS - 100, 3000, day=1), key_cols, records(0, 50))
    table.upsert(records(ROWS - 50, 100, day=2), key_cols, records(ROWS + 2800, 500))
    with metered() as metrics:
        daily_counts = (
            SOURCE_EVENTS.read(lake.reopened())
            .groupBy("ingestion_date")
            .count()
            .collect()
        )
    assert [count for _, count in sorted(daily_counts)] == [ROWS - 150, 2800, 100]
    assert metrics["shuffled_bytes"] < ROWS * HASH_BYTES / 2
    assert_same_rows(table.read(), spark.table(table.name.qualified))


def test_bulk_inserts_are_written_once_and_bulk_updates_trigger_compaction(
    lake, metered
):
    table = SOURCE_EVENTS.table(lake)
    table.replace(records())
    with metered() as metrics:
        assert table.upsert(records(ROWS), ["record_hash"]).row_count == 2 * ROWS
    assert metrics["written_rows"] == ROWS
    assert metrics["shuffled_bytes"] < ROWS * HASH_BYTES
    compacted = table.upsert(records(day=1), ["record_hash"])
    assert (compacted.row_count, compacted.pending) == (2 * ROWS, {})


def test_affected_groups_are_recomputed_without_shuffling_their_rows(lake, metered):
    events_table = SOURCE_EVENTS.table(lake)
    aggregate_models = (DATASET_FRESHNESS, ENVIRONMENT)
    events_table.replace(records())
    for model in (METRIC_OBSERVATIONS, *aggregate_models):
        model.rebuild(lake)
    events_table.upsert(records(0, 210, day=1), ["record_hash"], records(0, 210))
    events_table.upsert(records(0, 5, day=2), ["record_hash"], records(0, 5, day=1))
    METRIC_OBSERVATIONS.catch_up(lake)
    events_table.upsert(records(ROWS, 3000), ["record_hash"])
    METRIC_OBSERVATIONS.catch_up(lake)
    with metered() as metrics:
        for model in aggregate_models:
            model.catch_up(lake)
    assert metrics["shuffled_bytes"] < ROWS * HASH_BYTES / 4
    for model in (METRIC_OBSERVATIONS, *aggregate_models):
        assert_same_rows(model.read(lake), model.transform(model.upstream.read(lake)))


def test_staging_shuffles_only_redelivered_records(lake, metered):
    with metered() as metrics:
        SOURCE_EVENTS.rebuild(
            lake, register_staging_views(records().union(records(0, 500, day=1)))
        )
    assert metrics["shuffled_bytes"] < ROWS * HASH_BYTES
    expected_df = records(0, 500, day=1).union(records(500, ROWS - 500))
    assert_same_rows(SOURCE_EVENTS.read(lake), expected_df)


def test_reconciliation_counts_records_without_shuffling_every_hash(lake, metered):
    null_hash_df = records(ROWS, 2).withColumn(
        "record_hash", F.lit(None).cast("string")
    )
    raw_df = records().union(records(0, 500)).union(null_hash_df)
    rebuild_silver(lake, register_staging_views(raw_df))
    rebuild_gold(lake)
    with metered() as metrics:
        reconciliation_df = reconcile(lake, raw_df)
    assert_same_rows(
        reconciliation_df.select("silver_rows", "superseded_rows"), [(ROWS + 1, 501)]
    )
    assert metrics["shuffled_bytes"] < ROWS * HASH_BYTES / 2


def test_observations_refresh_incrementally_after_upsert(lake, monkeypatch):
    events_table = SOURCE_EVENTS.table(lake)
    rebuild_silver(lake, records(0, 10))
    null_value_df = records(0, 1).withColumn("metric_value", F.lit(None).cast("double"))
    replaced_df = records(0, 1).union(records(8, 2))
    events_table.upsert(
        null_value_df.union(records(8, 5, day=1)), ["record_hash"], replaced_df
    )
    monkeypatch.setattr(
        events_table, "read_version", lambda *_: pytest.fail("All events were read")
    )
    METRIC_OBSERVATIONS.catch_up(lake)
    expected_df = METRIC_OBSERVATIONS.transform(
        records(1, 7).union(records(8, 5, day=1))
    )
    assert_same_rows(METRIC_OBSERVATIONS.read(lake), expected_df)


def test_filtering_on_audit_verdict_extracts_each_value_once():
    flagged_df = (
        replay_audit(records()).filter("verdict != 'consistent'").select("source")
    )
    plan = flagged_df._jdf.queryExecution().optimizedPlan().toString()
    assert not [
        line
        for line in plan.splitlines()
        if "Filter" in line and "regexp_extract" in line
    ]
    # One type check for the timestamp, one for a number, and two to match and cast numeric strings.
    assert plan.count("schemaOfVariant") == 4


def test_published_tables_use_zstd_unless_session_sets_codec(spark, lake):
    def get_codecs(df) -> set[str]:
        return {path.split(".")[-2] for path in df.inputFiles()}

    lake.raw.append(records_df := records(0, 10))
    assert get_codecs(lake.raw.read()) == {"snappy"}
    assert get_codecs(lake.publish("silver", "events", records_df)) == {"zstd"}
    with scoped_setting(spark, "spark.sql.parquet.compression.codec", "snappy"):
        assert get_codecs(lake.publish("silver", "events", records_df)) == {"snappy"}


def test_uniqueness_check_shuffles_full_values_only_for_candidate_duplicates(
    lake, metered
):
    SOURCE_EVENTS.rebuild(lake, records().union(records(0, 7)).union(records(0, 3)))
    with metered() as metrics:
        failed_checks = check_models(lake, [SOURCE_EVENTS]).failed
    assert [(result.check_name, result.failures) for result in failed_checks] == [
        ("unique", 7)
    ]
    assert metrics["shuffled_bytes"] < ROWS * HASH_BYTES / 2
