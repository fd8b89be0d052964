"""Incremental sessionization that supports out-of-order events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import all_of
from tarnhouse.functions.temporal import micros_between, time_bucket


def event_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Aggregate events into spans with `first_<time_col>`, `last_<time_col>` and `rows_count`.

    Events in the same time bucket of `gap` microseconds always share a session, so each key
    produces at most one span per bucket, regardless of its event count.
    """
    return (
        events.groupBy(*keys, time_bucket(F.col(time_col), gap).alias("_slot"))
        .agg(
            F.min(time_col).alias(f"first_{time_col}"),
            F.max(time_col).alias(f"last_{time_col}"),
            F.count("*").alias("rows_count"),
        )
        .drop("_slot")
    )


def find_mergeable_spans(
    spans: DataFrame, new_spans: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Return the spans that `merge_spans` would merge with any of `new_spans`."""
    start = f"first_{time_col}"
    end = f"last_{time_col}"
    renamed = new_spans.select(
        *(F.col(name).alias(f"new_{name}") for name in [*keys, start, end])
    )
    conditions = [
        *(F.col(key).eqNullSafe(F.col(f"new_{key}")) for key in keys),
        micros_between(F.col(end), F.col(f"new_{start}")) <= gap,
        micros_between(F.col(f"new_{end}"), F.col(start)) <= gap,
    ]
    return spans.join(renamed, all_of(conditions), "semi")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` microseconds apart."""
    start = f"first_{time_col}"
    end = f"last_{time_col}"
    key_window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_gap", micros_between(previous_max_end, F.col(start)) > gap
        )
        .withColumn("_session", F.count_if("_after_gap").over(key_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            F.sum("rows_count").alias("rows_count"),
        )
        .drop("_session")
    )
