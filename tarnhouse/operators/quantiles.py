"""Exact percentiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import named_struct
from tarnhouse.functions.numeric import integer_divide
from tarnhouse.operators.joins import join_null_safe
from tarnhouse.storage.shared import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_bits: int = 23,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column `value_col` for each key.

    Spark's `percentile` holds a group's distinct values in one task's memory. Here a histogram
    locates the bucket containing each target rank, and a second scan sorts only that bucket's
    distinct values. The default width suits microseconds: about eight seconds per bucket.
    Nulls are ignored, and keys without values are omitted.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, F.shiftright(value_col, bucket_bits).alias("bucket")
    )
    key_window = Window.partitionBy(*keys)
    specs = F.array(
        *(
            named_struct(label=F.lit(n), percent=F.lit(p))
            for n, p in percentiles.items()
        )
    )
    rank = F.greatest(
        integer_divide(F.col("total") * F.col("percent") + 99, F.lit(100)), F.lit(1)
    )
    target_buckets = materialize(
        values.groupBy(*keys, "bucket")
        .count()
        .withColumn(
            "below", F.sum("count").over(key_window.orderBy("bucket")) - F.col("count")
        )
        .withColumn("total", F.sum("count").over(key_window))
        .select("*", F.inline(specs))
        .withColumn("rank_in_bucket", rank - F.col("below"))
        .filter(F.col("rank_in_bucket").between(1, F.col("count")))
        .select(*keys, "bucket", "label", "rank_in_bucket")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "label").orderBy(value_col)
    )
    return (
        join_null_safe(values, target_buckets, [*keys, "bucket"])
        .groupBy(*keys, "label", "rank_in_bucket", value_col)
        .count()
        .withColumn("reached", cumulative_count)
        .filter(F.col("reached") >= F.col("rank_in_bucket"))
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("label") == name, F.col(value_col))).alias(name)
                for name in percentiles
            )
        )
    )
