"""Salted join between a heavily skewed DataFrame and a lookup table with one row per key.

Keys are hashed into a fixed number of buckets, which are counted map-side before any shuffle.
Buckets with more rows than the per-task average are salted, and their lookup rows are replicated
for each salt value. Uses only DataFrame functions and doesn't require adaptive query execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.steps import hint_shuffle_hash, store

_NUM_BUCKETS = 1 << 16


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt: Column | str,
    how: str = "inner",
    may_broadcast: bool = False,
) -> DataFrame:
    """Compute an inner or left `df.join(lookup, join_key, how)`, splitting hot keys by `salt`.

    `salt` should vary among rows with the same key and be deterministic across task retries. The
    join key column of `df` is read twice. With `may_broadcast`, the lookup table is materialized
    first, so Spark knows its size and can broadcast it if it is small, avoiding a shuffle of `df`.
    """
    bucket = F.pmod(F.xxhash64(join_key), F.lit(_NUM_BUCKETS))
    salt_factor = _compute_salt_factor(df, bucket)
    salted = df.withColumn("_lane", F.pmod(F.xxhash64(salt), salt_factor))
    replicated = lookup.withColumn(
        "_lane", F.explode_outer(F.sequence(F.lit(0), salt_factor - 1))
    )
    replicated = store(replicated) if may_broadcast else hint_shuffle_hash(replicated)
    return salted.join(replicated, [join_key, "_lane"], how).drop("_lane")


def _compute_salt_factor(df: DataFrame, bucket: Column) -> Column:
    """Return an expression for the number of salt values per bucket.

    Only buckets above the per-task average are collected to the driver, and there are always fewer
    of those than shuffle partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    histogram = store(df.groupBy(bucket.alias("bucket")).count())
    rows_per_task = (
        histogram.agg(F.sum("count")).first()[0] or 0
    ) // num_partitions + 1
    # Size each salted split at no more than half a task's rows, since it adds to that task's normal load.
    # Rounding up to powers of two limits the expression to a few `isin` checks.
    salt_exponent = F.ceil(F.log2(2 * F.col("count") / rows_per_task))
    hot_buckets = (
        histogram.filter(F.col("count") > rows_per_task)
        .groupBy(salt_exponent)
        .agg(F.collect_set("bucket"))
    )
    salt_factor = F.lit(1).cast("long")
    for exponent, buckets in hot_buckets.collect():
        salt_factor = F.when(bucket.isin(buckets), 1 << exponent).otherwise(salt_factor)
    return salt_factor
