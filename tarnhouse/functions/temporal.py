"""Arithmetic and strict parsing for TIMESTAMP_NTZ values that represent UTC.

`date_trunc`, `timestampdiff` and `unix_micros` first convert these values to the session time
zone, where daylight saving time can affect the result. These helpers don't depend on that zone.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.numeric import integer_divide

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_MINUTE_PATTERN = _DATE_PATTERN + r"T\d{2}:\d{2}"
_SECOND_PATTERN = _MINUTE_PATTERN + r":\d{2}(?:\.\d{1,6})?"
_ZONED_PATTERN = rf"\A({_SECOND_PATTERN})(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))\z"
# Epoch milliseconds for the start of year 1 and the end of year 9999, inclusive.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp(value: date | datetime | str) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def micros_interval(micros: Column | int) -> Column:
    """Convert a number of microseconds to an interval."""
    return F.expr("interval '0.000001' second") * micros


def micros_between(start: Column, end: Column) -> Column:
    return integer_divide(end - start, micros_interval(1))


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / SECOND


def epoch_micros(ts: Column) -> Column:
    return micros_between(timestamp("1970-01-01"), ts)


def from_epoch_micros(micros: Column) -> Column:
    return timestamp("1970-01-01") + micros_interval(micros)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        millis.between(*_EPOCH_MILLIS_RANGE), from_epoch_micros(millis * 1000)
    )


def time_bucket(ts: Column, width: int) -> Column:
    """Return a timestamp's bucket index from the Unix epoch, with `width` in microseconds."""
    micros = epoch_micros(ts)
    return integer_divide(micros - F.pmod(micros, F.lit(width)), F.lit(width))


def cast_to_date(ts: Column | str) -> Column:
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date")


def format_iso_timestamp(ts: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DDThh:mm:ss[.f]Z` without losing precision."""
    return F.concat(F.translate(ts.cast("string"), " ", "T"), F.lit("Z"))


def parse_date(text: Column) -> Column:
    """Parse a `YYYY-MM-DD` date, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a `DD/MM/YYYY` date, returning null if invalid."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(
        text.rlike(r"\A\d{2}/\d{2}/(?!0000)\d{4}\z"), iso_date.try_cast("date")
    )


def parse_local_minute(text: Column) -> Column:
    """Parse a `YYYY-MM-DDThh:mm` timestamp, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_MINUTE_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def parse_utc_time(text: Column) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss[.f]Z` (up to six fractional digits), returning null if invalid."""
    return F.when(
        text.rlike(rf"\A{_SECOND_PATTERN}Z\z"), text.try_cast("timestamp_ntz")
    )


def parse_zoned_time(text: Column) -> Column:
    """Parse like `parse_utc_time`, but also accept a signed `hh:mm` offset and convert to UTC."""
    local_ts = F.regexp_extract(text, _ZONED_PATTERN, 1).try_cast("timestamp_ntz")
    offset = F.right(text, F.lit(6)).try_cast("interval hour to minute")
    utc_ts = F.when(text.endswith("Z"), local_ts).otherwise(local_ts - offset)
    is_boundary_year = text.startswith("0001") | text.startswith("9999")
    return F.when(~is_boundary_year | F.year(utc_ts).between(1, 9999), utc_ts)
