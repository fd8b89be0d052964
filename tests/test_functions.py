import hashlib
import json
import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnhouse.contract import RAW_TYPES, conform
from tarnhouse.functions import json_values, temporal
from tarnhouse.functions.keys import compute_record_hash, surrogate_key
from tarnhouse.functions.numeric import is_finite, parse_number, parse_plain_decimal
from tarnhouse.functions.text import standard_name
from tarnhouse.session import scoped_setting
from tests.compare import collect_rows
from tests.records import make_df


def evaluate(function, inputs, data_type="string") -> list:
    df = make_df(f"input {data_type}", *((value,) for value in inputs))
    return [value for (value,) in collect_rows(df.select(function(F.col("input"))))]


def assert_maps(function, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(function, cases, data_type))) == cases


def test_surrogate_key_trims_trailing_zeros_from_fractional_seconds():
    formatted_times = {0: "02:30:00", 120_000: "02:30:00.12", 1: "02:30:00.000001"}
    cases = {
        datetime(2025, 3, 9, 2, 30, 0, micros): hashlib.md5(
            f"é||2025-03-09 {text}".encode()
        ).hexdigest()
        for micros, text in formatted_times.items()
    }
    assert_maps(lambda ts: surrogate_key(F.lit("é"), ts), cases, "timestamp_ntz")


def test_record_hash_avoids_delimiter_and_null_collisions():
    key_parts = [
        ("a||b", "c"),
        ("a", "b||c"),
        ('a","b', "c"),
        ("a", None),
        ("a", ""),
        ("a", "null"),
    ]
    assert (
        make_df("a string, b string", *key_parts)
        .select(compute_record_hash("a", "b"))
        .distinct()
        .count()
        == 6
    )


def test_zoned_timestamps_are_converted_to_utc():
    assert_maps(
        temporal.parse_zoned_time,
        {
            "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
            "2025-03-09T02:30:00.5+05:45": datetime(2025, 3, 8, 20, 45, 0, 500_000),
            "2025-03-09T02:30:00-00:30": datetime(2025, 3, 9, 3),
            "2025-03-09T02:30:00": None,
            "2025-02-29T02:30:00Z": None,
            "2025-03-09T02:30:00+24:00": None,
            "2025-03-09T02:30:00Z\n": None,
            "9999-12-31T23:30:00-01:00": None,
            None: None,
        },
    )


def test_dates_must_be_valid_and_zero_padded():
    assert_maps(
        temporal.parse_date,
        {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2025-3-9": None},
    )
    assert_maps(
        temporal.parse_day_first_date,
        {"02/01/2025": date(2025, 1, 2), "2/1/2025": None, "01/13/2025": None},
    )


def test_time_buckets_are_uniform_across_unix_epoch():
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        datetime(1970, 1, 1): 0,
        datetime(1970, 1, 1, 1): 1,
    }
    assert_maps(
        lambda ts: temporal.time_bucket(ts, temporal.HOUR), cases, "timestamp_ntz"
    )


def test_numbers_are_parsed_strictly():
    invalid = dict.fromkeys(["", "NaN", "Infinity", " 1", "1d", "1e", "."])
    assert_maps(
        parse_number, {"-1.5E2": -150.0, "+.5": 0.5, "3.": 3.0, "1,5": None} | invalid
    )
    assert_maps(
        parse_plain_decimal,
        {"-1,5": -1.5, "1.50": 1.5, "+1": None, "1e2": None} | invalid,
    )


def test_is_finite_rejects_nan_and_infinity():
    assert evaluate(
        is_finite, [0.0, math.nan, math.inf, -math.inf, None], "double"
    ) == [
        True,
        False,
        False,
        False,
        None,
    ]


def parse_and_apply(accessor, json_strings) -> list:
    parsed_df = json_values.with_parsed_json(
        make_df("text string", *zip(json_strings)), "value", "text"
    )
    return [
        value for (value,) in collect_rows(parsed_df.select(accessor(F.col("value"))))
    ]


def test_json_parsing_preserves_value_types():
    json_strings = ["5", "5.0", '"5"', "true", "null", "[5]", "{}"]

    def extract(accessor):
        return parse_and_apply(accessor, json_strings)

    assert extract(json_values.json_type) == [
        "number",
        "number",
        "string",
        "boolean",
        "null",
        "array",
        "object",
    ]
    assert extract(json_values.as_integer) == [5, *[None] * 6]
    assert extract(json_values.as_number) == [5.0, 5.0, *[None] * 5]
    assert extract(json_values.as_string) == [None, None, "5", *[None] * 4]
    assert extract(json_values.as_number_or_numeric_text) == [
        5.0,
        5.0,
        5.0,
        *[None] * 4,
    ]


JSON_FRAGMENTS = st.sampled_from(
    ['{"a":1}', '{"a":', '"a"', "[", "]", "}", ",", " ", "1", "0", ".", "x", "'"]
)


@settings(max_examples=10)
@given(
    st.lists(
        st.lists(JSON_FRAGMENTS, max_size=5).map("".join), min_size=50, max_size=50
    )
)
def test_json_validation_matches_python_parser(spark, json_strings):
    def is_valid(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    assert parse_and_apply(F.isnotnull, json_strings) == list(
        map(is_valid, json_strings)
    )


def test_standard_name_normalizes_case_accents_and_whitespace_but_not_punctuation():
    assert_maps(
        standard_name,
        {
            " SÃO\t\n Tomé ": "sao tome",
            "İzmir": "izmir",
            "Val d'Or,": "val d'or,",
            "\t": "",
            None: None,
        },
    )


def test_conform_matches_columns_by_name():
    loaded_at = datetime(2025, 3, 9, 5, 45, tzinfo=timezone.utc)
    df = conform(
        make_df(
            "extra int, Metric_Value string, loaded_at timestamp", (1, "2.5", loaded_at)
        )
    )
    assert df.dtypes == list(RAW_TYPES.items())
    assert collect_rows(df.select("metric_value", "loaded_at", "source")) == [
        (2.5, loaded_at.replace(tzinfo=None), None)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_fails_on_type_mismatch(spark, ansi):
    with scoped_setting(spark, "spark.sql.ansi.enabled", ansi):
        with pytest.raises(Exception, match="metric_value must be double, got n/a"):
            conform(make_df("metric_value string", ("n/a",))).collect()


@pytest.mark.parametrize(
    "column, text",
    [
        ("ingestion_date", "2025-03-01 junk"),
        ("loaded_at", "2025"),
        ("metric_value", "1d"),
    ],
)
def test_conform_rejects_malformed_strings_that_cast_accepts(column, text):
    with pytest.raises(Exception, match=f"{column} must be"):
        conform(make_df(f"{column} string", (text,))).collect()
