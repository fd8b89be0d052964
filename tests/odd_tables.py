"""Small synthetic input tables covering ties, nulls, boundary values and malformed text."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TIME, DATE = pa.timestamp("us"), pa.date32()
# Start of the one-hour DST gap in the test session's time zone.
BASE_TIMESTAMP = datetime(2025, 3, 9, 2)

LOCATIONS = [
    None,
    "",
    "Alto",
    "Alto",
    "Alto",
    " alto\t",
    "Bélo",
    "Bélo",
    "a||b",
    "😀",
    "￮",
]
PAYLOADS = [
    None,
    "",
    "{}",
    "null",
    "[1]",
    '"{}"',
    '{"value": 1',
    '{"value": 1} tail',
    '{"value": 1}, 2',
    '{"value": 1}]',
    "{'value': 1}",
    '{"value": 1, "value": "2.5", "magnitude": true, "quality": {"flag": 1, "flag": "ok"}}',
    ' {"value": "1e1", "magnitude": " 4", "temperature_celsius": "NaN"} ',
    '{"Value": 3, "a.b": [], "\\u00e9": null, "quality": {"Flag": "x", "samples": 3.0}}',
    '{"quality": {"flag": "", "samples": -3}, "observed_at": 17, "a.b": 5}',
    '{"quality": [{"flag": "ok"}], "value": {"value": 1}}',
    *(json.dumps({"note": "long " * 100 + suffix}) for suffix in "ab"),
    *(
        json.dumps(
            {
                "value": 20,
                "magnitude": "20.0",
                "temperature_celsius": 2e1,
                "observed_at": ts,
            }
        )
        for ts in (
            "2025-03-09T02:00:00Z",
            "2025-03-08T22:30:00.000000-03:30",
            "2025-03-09T01:30:00-00:30",
            "2025-03-09T02:00:00.1234567Z",
            "2025-02-30T02:00:00Z",
            "2025-03-09T02:00:00",
        )
    ),
]


def raw_source_events(rng: random.Random) -> tuple[dict, list]:
    feeds = [
        (
            "wx_grid",
            "weather_sample",
            ["temperature_celsius"] * 5 + ["wind_speed_kmh", "a.b", None],
        ),
        (
            "0042",
            "weather_sample",
            ["temperature_celsius"] * 3 + ["precipitation_mm", ""],
        ),
        (
            "a/b=c %20+*{é}",
            "earthquake_sample",
            ["magnitude", "magnitude", "Magnitude", "depth_km"],
        ),
        ("", "macro_indicator_sample", ["rate", "index", None]),
        ("wx_grid", "air_quality", ["temperature_celsius", "humidity_percent"]),
    ]
    dates = [date(2025, 3, day) for day in (19, 20, 21, 26)]
    dates += [date(2025, 4, day) for day in (10, 11, 16, 17, 23, 24)]
    values = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -999.0,
        -90.0,
        60.0,
        60.5,
        10.0,
        -2.0,
        *[20.0, 4.5, 7.25] * 6,
    ]
    offsets = [timedelta(hours=hours) for hours in (0, 0, 0, 1, 5, 17, 24, 30, 48, 168)]
    offsets += [
        timedelta(microseconds=micros) for micros in (1, 120_000, 86_400_000_001)
    ]
    rows = []
    for _ in range(900):
        source, dataset, metrics = rng.choice(feeds)
        observed_at = BASE_TIMESTAMP + rng.choice(
            [rng.choice(offsets), timedelta(days=rng.randrange(50))]
        )
        rows.append(
            (
                source,
                dataset,
                rng.choice(dates),
                rng.choice([None, *(BASE_TIMESTAMP + offset for offset in offsets)]),
                rng.choice(
                    [None, "", "H1 ", *(f"h{rng.randrange(500)}" for _ in range(30))]
                ),
                rng.choice(PAYLOADS),
                rng.choice(
                    [
                        None,
                        datetime(1969, 12, 31, 23, 59, 59, 500_000),
                        *[observed_at] * 20,
                    ]
                ),
                rng.choice(metrics),
                rng.choice(values),
                rng.choice(LOCATIONS),
            )
        )
    # Add duplicates that tie on both timestamps and differ in at most one other column.
    for col_idx, choices in ((2, dates), (5, PAYLOADS), (8, values), (9, LOCATIONS)):
        rows += [
            (*row[:col_idx], rng.choice(choices), *row[col_idx + 1 :])
            for row in rng.sample(rows, 40)
        ]
    rows += rng.sample(rows, 60)
    valid_fields = (
        dates[0],
        BASE_TIMESTAMP,
        "{}",
        BASE_TIMESTAMP,
        "temperature_celsius",
        1.5,
        "Alto",
    )
    rows.append(
        ("tidy", "weather_sample", *valid_fields[:2], "own hash", *valid_fields[2:])
    )
    rows.append(
        (
            "outranked",
            "weather_sample",
            valid_fields[0],
            None,
            "own hash",
            *valid_fields[2:],
        )
    )
    columns = dict(
        source=TEXT, dataset=TEXT, ingestion_date=DATE, loaded_at=TIME, record_hash=TEXT
    )
    columns |= dict(
        raw_payload=TEXT, observed_at=TIME, metric_name=TEXT, metric_value=DOUBLE
    )
    return columns | dict(location_name=TEXT), rows


def csv_lines(rng: random.Random) -> tuple[dict, list]:
    ts = "2025-03-09T02:30:00Z"
    valid_fields = [
        "s",
        "d",
        "2025-03-09",
        ts,
        "h",
        '"{""a"":""b,\\""}"',
        ts,
        "m",
        "1.5",
        "Alto",
    ]
    variants = {
        0: ["", '""', " s ", '"0042"', "#s"],
        2: ["", "2025-02-30", "2025-3-9", '"2025-03-10"', "2025-03-09 "],
        3: [
            "",
            "2025-03-09T02:30:00.123456Z",
            "2025-03-09T02:30:00.1234567Z",
            ts[:-1],
            "2025-03-09T24:00:00Z",
        ],
        5: [
            "",
            '""""',
            '"""a"""',
            '"a',
            '"a"b',
            "a\\",
            '"a\\"',
            '" "',
            '"' + 'x""' * 20_000 + '"',
        ],
        8: ["", "+1.", "-.5", "1E-3", "NaN", "1d", " 1", '"12,5"', "12,5", "0x1"],
        9: ["", " ", '"Old, Town"', '"open', "null"],
    }
    lines = [
        ",".join([*valid_fields[:i], text, *valid_fields[i + 1 :]])
        for i in variants
        for text in variants[i]
    ]
    header = "source,dataset,ingestion_date,loaded_at,record_hash,raw_payload,observed_at,a,b,c"
    lines += ["", " ", header, "," * 9, ",".join(valid_fields[:9])]
    files = [
        [header, ",".join(valid_fields), line, ",".join(valid_fields)] for line in lines
    ]
    files += [[header], ['"broken header', ""], [header, *lines]]
    rows = [
        (n, line_no, text)
        for n, file in enumerate(files)
        for line_no, text in enumerate(file, start=1)
    ]
    return dict(file_id=LONG, line_no=LONG, line_text=TEXT), rows


def json_lines(rng: random.Random) -> tuple[dict, list]:
    valid_fields = dict(
        observed_at='"2025-03-09T02:30:00Z"',
        metric_name='"m"',
        metric_value="1",
        location_name='"A"',
    )
    times = [
        "02:30:00.5+05:45",
        "02:30:00-00:30",
        "02:30:00",
        "02:30Z",
        "02:30:60Z",
        "02:30:00+0300",
        "02:30:00Z\\n",
    ]
    variants = dict(
        observed_at=[
            "1741487400123",
            "-1",
            "1.5",
            "1e12",
            '"1741487400123"',
            "null",
            "9" * 18,
            "9" * 30,
        ]
        + [f'"2025-03-09T{time}"' for time in times],
        metric_name=['""', '" \\u00e9\\ud83d\\ude00 "', "5", "null", '["m"]'],
        metric_value=[
            '"-1.5e2"',
            "0.1",
            "1e-3",
            '"1e999"',
            '"NaN"',
            '" 1"',
            '"1,5"',
            "true",
            "null",
            "[1]",
        ],
        location_name=["null", "7", '{"a": 1}', '""'],
    )

    def format_line(fields: dict) -> str:
        return (
            "{" + ", ".join(f'"{key}": {value}' for key, value in fields.items()) + "}"
        )

    lines = [
        format_line(valid_fields | {key: value})
        for key in variants
        for value in variants[key]
    ]
    lines += [
        format_line({key.upper(): value for key, value in valid_fields.items()}),
        format_line(valid_fields)[:-1],
        f"[{format_line(valid_fields)}]",
    ]
    lines += [
        "",
        " ",
        format_line(valid_fields),
        format_line(valid_fields),
        format_line(valid_fields) * 2,
        '{"metric_value": "x", ' + format_line(valid_fields)[1:],
    ]
    rows = [
        (1, line_no, "drop", rng.choice("ab"), BASE_TIMESTAMP, text)
        for line_no, text in enumerate(lines, start=1)
    ]
    return (
        dict(
            file_id=LONG,
            line_no=LONG,
            source=TEXT,
            dataset=TEXT,
            received_at=TIME,
            line_text=TEXT,
        ),
        rows,
    )


def weather_responses(rng: random.Random) -> tuple[dict, list]:
    hours = [
        (BASE_TIMESTAMP + timedelta(hours=hour)).isoformat(timespec="minutes")
        for hour in range(-3, 5)
    ]
    timestamps = [
        *hours * 3,
        None,
        5,
        "2025-02-30T01:00",
        "2025-03-09T01:00:00",
        "2025-03-09 01:00",
    ]

    def generate_measurements() -> list:
        return [
            rng.choice([None, "3", True, 7, *[rng.randrange(400) / 10] * 8])
            for _ in range(rng.randrange(5, 12))
        ]

    bodies = [None, "", "<html>", '{"error": true}', "[]", '{"utc_offset_seconds": 0}']
    bodies += [
        '{"utc_offset_seconds": 0, "hourly": {"time": "2025-03-09T01:00", "temperature": 5}}'
    ]
    for _ in range(70):
        hourly = {
            "time": rng.choices(timestamps, k=9),
            "temperature": generate_measurements(),
            "wind_speed": generate_measurements(),
        }
        body = {
            "utc_offset_seconds": rng.choice(
                [0, 0, 0, 3600, 3600, -1800, 0.0, "0", None]
            ),
            "temperature_unit": rng.choice(
                ["celsius", "fahrenheit", "Fahrenheit", None]
            ),
            "hourly": hourly
            | rng.choice(
                [{}, {"precipitation": generate_measurements()}, {"precipitation": 1}]
            ),
        }
        bodies.append(json.dumps(body)[: rng.choice([-1, *[None] * 9])])
    rows = [
        (
            n,
            rng.choice(["Alto", "alto", ""]),
            _random_fetch_time(rng),
            rng.choice([None, 500, *[200] * 12]),
            body,
        )
        for n, body in enumerate(bodies)
    ]
    unchanged_body = json.dumps(
        {
            "utc_offset_seconds": 0,
            "hourly": {"time": hours[3:5], "temperature": [0.1, 0.1]},
        }
    )
    rows += [
        (100 + n, "Steady", BASE_TIMESTAMP + timedelta(hours=n), 200, unchanged_body)
        for n in (-2, -1, 2)
    ]
    columns = dict(
        response_id=LONG,
        location_name=TEXT,
        fetched_at=TIME,
        http_status=INT,
        body=TEXT,
    )
    return columns, rows + rng.sample(rows, 10)


def indicator_responses(rng: random.Random) -> tuple[dict, list]:
    valid_dates = [
        "31/01/2024",
        "01/02/2024",
        "29/02/2024",
        "01/04/2024",
        "15/12/2024",
        "02/01/2025",
        "28/02/2025",
    ]
    dates = [*valid_dates * 3, "29/02/2025", "1/2/2024", "2024-02-01", None, 7]
    values = [
        *["1.50", "1,5", "-2", "0", "3.25"] * 3,
        "",
        None,
        "n.d.",
        1.5,
        "1e3",
        "+1",
        "1.",
        "1,000.5",
    ]
    bodies = [
        None,
        "[]",
        "{}",
        '[null, 1, "x", []]',
        '[{"date": "01/02/2024", "value": "9"}',
    ]
    bodies += [
        json.dumps(
            [{"date": rng.choice(dates), "value": rng.choice(values)} for _ in range(8)]
        )
        for _ in range(50)
    ]
    rows = [
        (
            n,
            rng.choice([-1, 2, 3]),
            _random_fetch_time(rng),
            rng.choice([None, 404, *[200] * 12]),
            body,
        )
        for n, body in enumerate(bodies)
    ]
    columns = dict(
        response_id=LONG, series_id=LONG, fetched_at=TIME, http_status=INT, body=TEXT
    )
    return columns, rows + rng.sample(rows, 10)


def _random_fetch_time(rng: random.Random) -> datetime:
    return BASE_TIMESTAMP + timedelta(
        hours=rng.randrange(-3, 5), microseconds=rng.choice([0, 0, 1, 999])
    )


def _random_coordinates(rng: random.Random) -> tuple:
    """Return (lat, lon) near the antimeridian, North Pole or origin, or an invalid pair."""
    return rng.choice(
        [
            *[
                (
                    10 + rng.uniform(-0.5, 0.5),
                    rng.choice([-1, 1]) * rng.uniform(179.5, 180),
                )
            ]
            * 3,
            *[(rng.uniform(89.5, 90), rng.uniform(-180, 180))] * 3,
            *[(rng.uniform(-0.5, 0.5), rng.uniform(-0.5, 0.5))] * 3,
            rng.choice([(90.0, 180.0), (0.0, 0.0)]),
            rng.choice([(999.0, 0.0), (None, 1.0), (NAN, 0.0), (0.0, 180.5)]),
        ]
    )


def quake_reports(rng: random.Random) -> tuple[dict, list]:
    codes = ["", "Q1", "q1 ", *(f"q{n}" for n in range(200))]
    reports = {}
    for _ in range(600):
        code = rng.choice(codes)
        updated_at, loaded_at = (
            BASE_TIMESTAMP + timedelta(seconds=25 * rng.randrange(6)) for _ in range(2)
        )
        linked_code = rng.choice(
            [None, code, rng.choice(codes), f"unknown{rng.randrange(20)}"]
        )
        reports[code, updated_at, loaded_at] = (
            code,
            rng.choice(["north", "south"]),
            BASE_TIMESTAMP
            + timedelta(
                hours=12 * rng.randrange(16), microseconds=rng.choice([0, 0, 1])
            ),
            updated_at,
            loaded_at,
            rng.choice(
                [
                    None,
                    "automatic",
                    "automatic",
                    "reviewed",
                    "reviewed",
                    "deleted",
                    "Deleted",
                ]
            ),
            rng.choice([None, NAN, INF, 5.0, 4.9, 6.5, 0.0, -1.0]),
            *_random_coordinates(rng),
            rng.choice([None, -3.0, 10.0]),
            rng.choice(LOCATIONS),
            rng.choice(
                [None, [], [linked_code], [linked_code, linked_code, rng.choice(codes)]]
            ),
        )
    rows = list(reports.values())
    columns = dict(
        event_code=TEXT, network=TEXT, event_time=TIME, updated_at=TIME, loaded_at=TIME
    )
    columns |= dict(
        status=TEXT,
        magnitude=DOUBLE,
        latitude=DOUBLE,
        longitude=DOUBLE,
        depth_km=DOUBLE,
    )
    return columns | dict(
        location_name=TEXT, linked_codes=pa.list_(TEXT)
    ), rows + rng.sample(rows, 50)


def places(rng: random.Random) -> tuple[dict, list]:
    # A parent chain of 20 districts that ends in a cycle, and a region that is its own parent.
    rows = [
        (n, n + 1 if n < 20 else 17, f"District {n}", "district", 0.0, 0.0)
        for n in range(1, 21)
    ]
    rows.append((21, 21, "ALTO", "region", None, None))
    parent_ids = {"Alto": 1, "Bélo": 30, "Bélo": 999, "": 21, "a||b": None, "😀": 18}
    cities = [*parent_ids.items(), ("Alto", 21), *((f"Town {n}", 5) for n in range(30))]
    rows += [
        (n, parent_id, name, "city", *_random_coordinates(rng))
        for n, (name, parent_id) in enumerate(cities, start=30)
    ]
    rows.append((99, None, "Remote", "city", -45.0, 90.0))
    return (
        dict(
            place_id=LONG,
            parent_id=LONG,
            place_name=TEXT,
            kind=TEXT,
            latitude=DOUBLE,
            longitude=DOUBLE,
        ),
        rows,
    )


def task_attempts(rng: random.Random) -> tuple[dict, list]:
    timestamps = [
        None,
        *(
            BASE_TIMESTAMP + timedelta(seconds=seconds)
            for seconds in (-3600, 0, 0.25, 90, 7200)
        ),
    ]
    rows = [
        (
            n,
            rng.randrange(4),
            rng.choice(["a", "a", "A"]),
            date(2025, 3, rng.randrange(1, 30)),
            rng.choice(["land_raw", "land_raw", "Land_raw", "test_gold"]),
            rng.choice([1, 1, 2, 5]),
            rng.choice(
                [
                    *["success"] * 9,
                    "failed",
                    "failed",
                    "running",
                    "upstream_failed",
                    "Failed",
                ]
            ),
            rng.choice(timestamps),
            rng.choice(timestamps),
            rng.choice([None, 0, 10]),
            rng.choice([None, 0, 3]),
            None,
        )
        for n in range(300)
    ]
    columns = dict(
        attempt_id=LONG, workflow_id=LONG, source=TEXT, run_date=DATE, task_name=TEXT
    )
    columns |= dict(try_number=LONG, state=TEXT, started_at=TIME, ended_at=TIME)
    return columns | dict(rows_ingested=LONG, rows_rejected=LONG, error_text=TEXT), rows


def table_snapshots(rng: random.Random) -> tuple[dict, list]:
    summary_fields = [
        "added_records",
        "deleted_records",
        "total_records",
        "total_files",
        "total_bytes",
    ]

    def make_snapshot(
        snapshot_id: int, parent_id: int | None, table: str, seconds: float
    ) -> tuple:
        summary = rng.choice(
            [
                None,
                *[{name: rng.choice([None, 0, 7, 50]) for name in summary_fields}] * 3,
            ]
        )
        return (
            snapshot_id,
            parent_id,
            table,
            BASE_TIMESTAMP + timedelta(seconds=seconds),
            "append",
            summary,
        )

    rows = [make_snapshot(n, n - 1, "deep", 20 * (n // 2)) for n in range(1, 71)]
    rows += [make_snapshot(100 + n, 100 + (n - 1) % 16, "ring", n) for n in range(16)]
    rows += [
        make_snapshot(200, 200, "own parent", 0),
        make_snapshot(201, 70, "foreign parent", 7 * 86_400 + 400),
    ]
    rows += [
        make_snapshot(
            n,
            rng.choice([None, *range(300, 340)]),
            rng.choice("tT"),
            86_400 * rng.randrange(-2, 2),
        )
        for n in range(300, 340)
    ]
    summary_type = pa.struct(dict.fromkeys(summary_fields, LONG))
    columns = dict(
        snapshot_id=LONG,
        parent_id=LONG,
        table_name=TEXT,
        committed_at=TIME,
        operation=TEXT,
    )
    return columns | dict(summary=summary_type), rows


def feed_registry(rng: random.Random) -> tuple[dict, list]:
    rows = [
        (1, "wx_grid", "weather_sample", 1),
        (2, "0042", "weather_sample", None),
        (3, "tidy", "weather_sample", 1294),
        (4, "outranked", "weather_sample", 5),
    ]
    return dict(feed_id=LONG, source=TEXT, dataset=TEXT, max_age_hours=INT), rows


def metric_rules(rng: random.Random) -> tuple[dict, list]:
    rows = [
        ("temperature_celsius", "°C", -90.0, 60.0),
        ("magnitude", None, None, 10.0),
        ("rate", None, None, None),
        ("unused", None, 0.0, 1.0),
    ]
    return dict(metric_name=TEXT, unit=TEXT, min_value=DOUBLE, max_value=DOUBLE), rows


TABLE_BUILDERS = (
    raw_source_events,
    csv_lines,
    json_lines,
    weather_responses,
    indicator_responses,
    quake_reports,
    places,
    task_attempts,
    table_snapshots,
    feed_registry,
    metric_rules,
)


def write_all_tables(output_dir: Path, seed: int = 7, empty: bool = False) -> None:
    for builder in TABLE_BUILDERS:
        columns, rows = builder(random.Random(seed))
        records = (
            [] if empty else [dict(zip(columns, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{builder.__name__}.parquet",
        )
