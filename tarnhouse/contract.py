"""The Raw data contract: the ten-column schema shared by every feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.temporal import from_epoch_micros

# Column names and types of a Raw record, in table order.
RAW_TYPES = {
    "source": "string",
    "dataset": "string",
    "ingestion_date": "date",
    "loaded_at": "timestamp_ntz",
    "record_hash": "string",
    "raw_payload": "string",
    "observed_at": "timestamp_ntz",
    "metric_name": "string",
    "metric_value": "double",
    "location_name": "string",
}
RAW_COLUMNS = tuple(RAW_TYPES)
RAW_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RAW_TYPES.items())

FEED_KEY = ("source", "dataset")
PARTITION_COLUMNS = (*FEED_KEY, "ingestion_date")
REQUIRED_COLUMNS = tuple(name for name in RAW_COLUMNS if name != "location_name")
# The observation columns, as opposed to ingestion metadata.
CONTENT_COLUMNS = ("observed_at", "metric_name", "metric_value", "location_name")

# Dataset and metric names that route observations to the marts.
WEATHER = "weather_sample"
EARTHQUAKES = "earthquake_sample"
MACRO_INDICATORS = "macro_indicator_sample"
TEMPERATURE = "temperature_celsius"
MAGNITUDE = "magnitude"

# Patterns a string must match to be cast to each type. Spark's casts alone are far more lenient.
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
)
_TYPE_PATTERNS = {
    "date": _TIMESTAMP_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
    "double": r"(?i:nan|[+-]?(?:inf|infinity|(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?))",
}


def conform(rows: DataFrame, *extra: Column | str) -> DataFrame:
    """Select and cast columns to match the Raw schema, followed by any `extra` columns.

    Columns are matched by name. Missing columns are filled with null and unexpected ones are
    dropped. A value that can't be cast fails the job, whether or not ANSI mode is enabled.
    """
    input_types = {name.lower(): dtype for name, dtype in rows.dtypes}
    typed_columns = [
        (
            name
            if input_types.get(name) == dtype
            else _strict_cast(name, input_types.get(name), dtype).alias(name)
        )
        for name, dtype in RAW_TYPES.items()
    ]
    return rows.select(*typed_columns, *extra)


def _strict_cast(name: str, source_type: str | None, target_type: str) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    value = F.col(name)
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return from_epoch_micros(F.unix_micros(value))
    error_message = F.concat(
        F.lit(f"Raw contract: {name} must be {target_type}, got "), value.cast("string")
    )
    cast_value = value.try_cast(target_type)
    if source_type == "string":
        cast_value = F.when(
            value.rlike(rf"\A\s*{_TYPE_PATTERNS[target_type]}\s*\z"), cast_value
        )
    return F.when(
        value.isNotNull(), F.coalesce(cast_value, F.raise_error(error_message))
    )
