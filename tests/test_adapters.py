import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnhouse.models.gold import GOLD_MODELS
from tarnhouse.plans.expected_sql import QUARANTINED_RUN_TABLES
from tarnhouse.plans.full_day import adapters_to_gold_run
from tarnhouse.quality.payloads import replay_audit
from tarnhouse.session import scoped_setting
from tarnhouse.sources import csv_uploads, expected_sql
from tarnhouse.sources.indicator_service import (
    indicator_adapter_ingest,
    ingest_indicators,
)
from tarnhouse.sources.inputs import INPUT_SCHEMAS, load
from tarnhouse.sources.json_uploads import json_adapter_ingest
from tarnhouse.sources.quake_bulletins import ingest_bulletins, quake_adapter_ingest
from tarnhouse.sources.text_files import read_lines
from tarnhouse.sources.weather_service import weather_adapter_ingest
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.records import make_df

ADAPTER_DEFINED_COLUMNS = ("record_hash", "raw_payload")
VALID_LINE = "s,d,2025-03-09,2025-03-09T12:00:00Z,h,{},,,,"


def assert_hash_matches_identity(df, key_fn) -> None:
    pairs = {(row.record_hash, key_fn(row)) for row in df.collect()}
    assert None not in dict(pairs)
    assert len(pairs) == len(dict(pairs)) == len({key for _, key in pairs})


def count(sql: str, data_dir: str) -> int:
    return run_sql(f"select count(*) from ({sql})", data_dir)[1][0][0]


def read_table_rows(lake, layer: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_rows(lake.table(layer, table_name).read().select(*columns))


def test_json_uploads(spark, data_dir, lake):
    records_df = json_adapter_ingest(spark, data_dir, lake)
    assert_matches_sql(
        records_df, expected_sql.JSON_RECORDS, data_dir, free=["record_hash"]
    )
    assert_hash_matches_identity(
        records_df, lambda row: (row.source, row.dataset, row.raw_payload)
    )
    counts = read_table_rows(
        lake, "metadata", "json_uploads_counts", "accepted_count", "rejected_count"
    )
    accepted_count, rejected_count = map(sum, zip(*counts))
    assert accepted_count == records_df.count()
    assert rejected_count == len(
        read_table_rows(lake, "quarantine", "json_uploads", "line_no")
    )
    assert accepted_count + rejected_count == count(
        "from json_lines where line_text <> ''", data_dir
    )


def test_weather_service(spark, data_dir, lake):
    records_df = weather_adapter_ingest(spark, data_dir, lake)
    assert_matches_sql(
        records_df, expected_sql.WEATHER_RECORDS, data_dir, ADAPTER_DEFINED_COLUMNS
    )
    assert_hash_matches_identity(
        records_df, lambda row: (row.location_name, row.observed_at, row.metric_name)
    )
    assert_same_rows(
        replay_audit(records_df).select("verdict").distinct(), [("consistent",)]
    )
    counts = dict(
        read_table_rows(
            lake, "metadata", "weather_service_counts", "outcome", "rows_count"
        )
    )
    failed_calls_sql = "select distinct * from weather_responses where http_status is distinct from 200"
    assert counts.pop("ingested") == records_df.count()
    assert counts["failed_call"] == count(failed_calls_sql, data_dir)
    assert sum(counts.values()) == len(
        read_table_rows(lake, "quarantine", "weather_service", "body")
    )


def test_indicator_service(spark, data_dir, lake):
    records_df = indicator_adapter_ingest(spark, data_dir, lake)
    assert_matches_sql(
        records_df, expected_sql.INDICATOR_RECORDS, data_dir, ADAPTER_DEFINED_COLUMNS
    )
    assert_hash_matches_identity(
        records_df, lambda row: (row.metric_name, row.observed_at)
    )
    for row in records_df.collect():
        element = json.loads(row.raw_payload)["element"]
        assert element["date"] == f"{row.observed_at:%d/%m/%Y}"
        assert float(element["value"].replace(",", ".")) == row.metric_value
    reasons = set(read_table_rows(lake, "quarantine", "indicator_service", "reason"))
    assert reasons == {
        ("failed_call",),
        ("unreadable_body",),
        ("bad_date",),
        ("bad_value",),
    }


def test_quake_bulletins(spark, data_dir, lake):
    records_df = quake_adapter_ingest(spark, data_dir, lake)
    assert_matches_sql(
        records_df, expected_sql.QUAKE_RECORDS, data_dir, ADAPTER_DEFINED_COLUMNS
    )
    assert_hash_matches_identity(
        records_df,
        lambda row: (json.loads(row.raw_payload)["event_code"], row.metric_name),
    )
    counts = read_table_rows(
        lake, "metadata", "quake_bulletins_counts", "landed_count", "skipped_count"
    )
    landed_count, skipped_count = map(sum, zip(*counts))
    assert 2 * landed_count == records_df.count()
    assert landed_count + skipped_count == count("from quake_reports", data_dir)


@pytest.mark.parametrize(
    "ingest, table, time, sql",
    [
        (ingest_bulletins, "quake_reports", "loaded_at", expected_sql.QUAKE_RECORDS),
        (
            ingest_indicators,
            "indicator_responses",
            "fetched_at",
            expected_sql.INDICATOR_RECORDS,
        ),
    ],
    ids=["bulletins", "indicators"],
)
def test_incremental_load_matches_full_load_after_replay_and_redelivery(
    spark, sample_dir, lake, ingest, table, time, sql
):
    input_df = load(spark, sample_dir, table)
    march_df = input_df.filter(F.month(time) <= 3)
    later_df = input_df.filter(F.month(time) > 3)
    for batch_id, batch_df in [
        ("march", march_df),
        ("later", later_df),
        ("march", march_df),
        ("resent", input_df),
    ]:
        ingest(lake.reopened(), batch_df, batch_id)
    assert_matches_sql(lake.raw.read(), sql, sample_dir, ADAPTER_DEFINED_COLUMNS)


def test_all_adapters_run_end_to_end_to_gold(spark, odd_dir, lake, tmp_path):
    reconciliation_df = adapters_to_gold_run(spark, odd_dir, lake)
    raw_counts = dict(collect_rows(reconciliation_df.groupBy("source").sum("raw_rows")))
    assert raw_counts["drop"] == count(expected_sql.JSON_RECORDS, odd_dir)
    assert raw_counts["weather_service"] == count(expected_sql.WEATHER_RECORDS, odd_dir)
    assert raw_counts["indicator_service"] == count(
        expected_sql.INDICATOR_RECORDS, odd_dir
    )
    assert raw_counts["north"] + raw_counts["south"] == count(
        expected_sql.QUAKE_RECORDS, odd_dir
    )

    lake.raw.read().write.parquet(str(tmp_path / "raw_source_events.parquet"))
    expected = {
        name: row_count
        for name, row_count, _ in run_sql(QUARANTINED_RUN_TABLES, str(tmp_path))[1]
    }
    totals_df = reconciliation_df.groupBy().sum("quarantined_rows", "silver_rows")
    assert_same_rows(
        totals_df, [(expected["quarantine"], expected["silver_source_events"])]
    )
    assert all(
        model.read(lake).count() == expected[model.name] > 0 for model in GOLD_MODELS
    )


def make_lines_df(**files: list[str]):
    rows = [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(["header", *lines], start=1)
    ]
    return make_df("file_id string, line_no bigint, line_text string", *rows)


def test_reingesting_batch_is_idempotent_and_preserves_other_batches(lake):
    for batch_id in ("monday", "tuesday", "monday"):
        csv_uploads.ingest_csv(
            lake.reopened(), make_lines_df(upload=[VALID_LINE, "cut,off"]), batch_id
        )
    assert lake.raw.read().count() == 2
    assert_same_rows(
        lake.table("quarantine", "csv_uploads").read(),
        [
            ("upload", 3, "cut,off", "malformed", batch_id)
            for batch_id in ("monday", "tuesday")
        ],
    )


def test_rejected_seed_file_is_reported_with_first_invalid_line(lake):
    bad_date_line = VALID_LINE.replace("03-09,", "02-30,")
    seed_df = csv_uploads.load_seed(
        lake, make_lines_df(good=[VALID_LINE, ""], bad=[VALID_LINE, bad_date_line, "x"])
    )
    assert seed_df.count() == 1
    assert_same_rows(
        lake.table("quarantine", "refused_seed_files").read(),
        [("bad", 2, 3, "bad_type", bad_date_line)],
    )


def test_quote_inside_unquoted_field_is_literal():
    validated_df = csv_uploads.validate_lines(
        make_lines_df(upload=[VALID_LINE + 'The "Old" Town'])
    )
    assert_same_rows(
        validated_df.filter("verdict = 'accepted'").select("location_name"),
        [('The "Old" Town',)],
    )


FIELDS = st.text(alphabet='",\\ \t#aé\0', max_size=5)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@settings(max_examples=6)
@given(st.lists(st.tuples(FIELDS, FIELDS, FIELDS), min_size=60, max_size=60))
def test_csv_round_trip_preserves_text(spark, quoting, text_rows):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        [a, *[""] * 4, b, *[""] * 3, c] for a, b, c in text_rows
    )
    rows = [
        (1, line_no, line)
        for line_no, line in enumerate(buffer.getvalue().splitlines(), start=2)
    ]
    validated_df = csv_uploads.validate_lines(
        make_df(INPUT_SCHEMAS["csv_lines"], *rows)
    )
    assert_same_rows(
        validated_df.select("source", "raw_payload", "location_name", "verdict"),
        [(*(text or None for text in row), "missing_required") for row in text_rows],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name, line_count in {"long": 400, "short": 3}.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {n + 1}\r\n" if n % 7 else "\n" for n in range(line_count))
        )
    with scoped_setting(spark, "spark.sql.files.maxPartitionBytes", 500):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len({(row.file_id, row.line_no) for row in lines}) == 403
    assert all(
        row.line_text in ("", f"{row.file_id.rpartition('/')[2]} {row.line_no}")
        for row in lines
    )
