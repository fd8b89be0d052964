"""Adapter for stored weather service responses: parallel hourly arrays in a city's local time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import TEMPERATURE, WEATHER
from tarnhouse.functions.columns import evaluate_once, named_struct
from tarnhouse.functions.json_values import as_integer, as_number, with_parsed_json
from tarnhouse.functions.keys import compute_record_hash
from tarnhouse.functions.temporal import (
    SECOND,
    format_iso_timestamp,
    micros_interval,
    parse_local_minute,
)
from tarnhouse.jobs import job
from tarnhouse.lakehouse import Lakehouse
from tarnhouse.sources.adapter import (
    WHOLE_INPUT,
    write_batch,
    deduplicate_responses,
    read_landed_records,
    materialize_parsed,
    to_raw_records,
    response_reject_reason,
)
from tarnhouse.sources.inputs import load
from tarnhouse.storage.shared import work_scope

ADAPTER = "weather_service"
RESPONSE_COLUMNS = ("response_id", "location_name", "fetched_at")
# Maps each hourly array in a response to its metric name.
METRICS = {
    "temperature": TEMPERATURE,
    "wind_speed": "wind_speed_kmh",
    "precipitation": "precipitation_mm",
}
# Keep numeric fields as VARIANT, since a cast would also coerce `"3"` and `true` to numbers.
_BODY_SCHEMA = """struct<
    utc_offset_seconds: variant, temperature_unit: string,
    hourly: struct<time: array<string>, temperature: array<variant>, wind_speed: array<variant>,
                   precipitation: array<variant>>>"""


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add the parsed `document` and the rejection `reason`, if any."""
    utc_offset = as_integer(F.col("document.utc_offset_seconds")).try_cast("int")
    numeric_arrays = {
        name: F.transform(f"document.hourly.{name}", as_number) for name in METRICS
    }
    typed_document = named_struct(
        temperature_unit=F.col("document.temperature_unit"),
        hourly=named_struct(time=F.col("document.hourly.time"), **numeric_arrays),
    )
    return (
        with_parsed_json(
            deduplicate_responses(responses), "document", "body", _BODY_SCHEMA
        )
        .withColumns({"utc_offset_seconds": utc_offset, "document": typed_document})
        .withColumn(
            "reason", response_reject_reason(F.col("utc_offset_seconds").isNotNull())
        )
    )


def materialize_bodies(responses: DataFrame) -> DataFrame:
    """Materialize the `parse_bodies` result for reuse. Only invalid responses keep their `body`."""
    invalid_body = F.when(F.col("reason").isNotNull(), F.col("body"))
    return materialize_parsed(parse_bodies(responses).withColumn("body", invalid_body))


def hourly_entries(
    bodies: DataFrame, arrays: tuple[str, ...] = tuple(METRICS)
) -> DataFrame:
    """Explode valid responses into hourly rows, in UTC and Celsius, with their array `position`.

    Entries with an invalid time are dropped. Missing or non-numeric measures are null. The source
    values are kept in `time`, `temperature_unit` and the columns named in `arrays`.
    """
    hourly_arrays = [
        F.coalesce(f"document.hourly.{name}", F.array()).alias(name)
        for name in ("time", *arrays)
    ]
    unit_col = "document.temperature_unit"
    entries = (
        bodies.filter(F.col("reason").isNull())
        .select(
            *RESPONSE_COLUMNS,
            "utc_offset_seconds",
            unit_col,
            F.arrays_zip(*hourly_arrays).alias("entries"),
        )
        .select("*", F.posexplode_outer("entries").alias("position", "entry"))
        .withColumns({name: F.col("entry")[name] for name in ("time", *arrays)})
        .drop("entries", "entry")
    )
    measures = {METRICS[name]: F.col(name) for name in arrays}
    if TEMPERATURE in measures:
        raw_temp = measures[TEMPERATURE]
        is_fahrenheit = F.col("temperature_unit") == "fahrenheit"
        measures[TEMPERATURE] = F.when(
            is_fahrenheit, (raw_temp - 32) * 5 / 9
        ).otherwise(raw_temp)
    utc_time = parse_local_minute(F.col("time")) - micros_interval(SECOND) * F.col(
        "utc_offset_seconds"
    )
    return (
        entries.withColumn("observed_at", evaluate_once(utc_time))
        .filter(F.col("observed_at").isNotNull())
        .withColumns(
            {**measures, "is_forecast": F.col("observed_at") > F.col("fetched_at")}
        )
    )


def to_measurement_records(entries: DataFrame) -> DataFrame:
    """Build one Raw record per past hour and metric. Duplicates across responses share a hash."""
    measures = [
        named_struct(
            metric_name=F.lit(metric),
            metric_value=F.col(metric),
            sent=F.col(array_name),
        )
        for array_name, metric in METRICS.items()
    ]
    metric = F.col("metric_name")
    # Null fields are omitted from the JSON, so each payload contains only its own metric.
    payload = named_struct(
        city=F.col("location_name"),
        observed_at=format_iso_timestamp(F.col("observed_at")),
        **{
            name: F.when(metric == name, F.col("metric_value"))
            for name in METRICS.values()
        },
        entry=F.struct(
            "response_id",
            "time",
            "utc_offset_seconds",
            "temperature_unit",
            F.col("sent").alias("value"),
        ),
    )
    return to_raw_records(
        entries.filter(~F.col("is_forecast"))
        .select("*", F.inline(F.array(*measures)))
        .filter(F.col("metric_value").isNotNull()),
        source=F.lit(ADAPTER),
        dataset=F.lit(WEATHER),
        loaded_at=F.col("fetched_at"),
        record_hash=compute_record_hash(
            F.lit(ADAPTER), "location_name", "observed_at", metric
        ),
        raw_payload=F.to_json(payload, {"ignoreNullFields": "true"}),
    )


def ingest_weather(lake: Lakehouse, responses: DataFrame, batch: str) -> DataFrame:
    """Ingest hourly observations, quarantine invalid responses, and count both."""
    with work_scope(lake.spark):
        bodies = materialize_bodies(responses)
        rejected = bodies.filter(F.col("reason").isNotNull()).select(
            *responses.columns, "reason"
        )
        return write_batch(
            lake,
            ADAPTER,
            batch,
            to_measurement_records(hourly_entries(bodies)),
            rejected,
        )


@job
def weather_adapter_ingest(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest weather service responses as Raw records, and return them."""
    lake = lake or Lakehouse.scratch(spark)
    ingest_weather(lake, load(spark, data_dir, "weather_responses"), WHOLE_INPUT)
    return read_landed_records(lake, ADAPTER, WHOLE_INPUT)
