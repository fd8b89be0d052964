"""Deduplication to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import alias_columns


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the latest row per key by `order_by`, breaking ties on the remaining columns.

    Null sorts lowest, NaN is the greatest number, and null keys form one group. `aggs` are
    aggregates over all of a key's rows; each replaces any input column of the same name.

    Partial aggregation combines rows before the shuffle, so even a heavily skewed key shuffles
    only one row per task. The result does not depend on partitioning.
    """
    row_cols = [name for name in df.columns if name not in aggs]
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *row_cols]) if name not in keys
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols)).alias("_row"), *alias_columns(aggs)
    )
    return latest.select("*", "_row.*").select(*row_cols, *aggs)
