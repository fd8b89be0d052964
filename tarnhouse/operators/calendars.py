"""Gap filling for sparse daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill_days(
    df: DataFrame, keys: Sequence[str], date_col: str, end_date: Column
) -> DataFrame:
    """Forward-fill missing dates for each key, extending its last row through `end_date`.

    Expects at most one row per key and date. Adds `days_carried`, which is 0 for original rows.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    exploded_dates = F.posexplode(F.sequence(date_col, "_until")).alias(
        "days_carried", date_col
    )
    other_cols = [name for name in df.columns if name != date_col]
    periods = df.withColumn("_until", next_date - 1).withColumn(
        "_until", F.coalesce("_until", end_date)
    )
    return periods.select(*other_cols, exploded_dates)


def zero_if_forward_filled(count_col: str) -> Column:
    """Return the value of `count_col` for original rows and 0 for forward-filled rows."""
    return F.when(F.col("days_carried") == 0, F.col(count_col)).otherwise(0)
