"""Deterministic k-means whose result does not depend on partitioning.

MLlib initializes its centres by sampling within partitions, so its results vary with the size of
the Spark cluster. Here Lloyd's algorithm starts from equal-sized groups based on a total ordering
of the points, and can only improve on that initial assignment.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.storage.shared import materialize

Centres = list[tuple[float, ...]]

# Round centres to this many decimals to mask differences from floating-point summation order.
_DECIMALS = 9


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    order_by: Sequence[str],
    k: int,
    tolerance: float = 0.002,
) -> Centres:
    """Fit at most `k` centres, sorted in ascending order by the mean of their assigned points.

    Converges when the fraction of points closer to another cluster's mean than to their own is at
    most `tolerance`. Each iteration is one scan that returns `k` rows.
    """
    points = materialize(
        points.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            *features,
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("id"),
        )
    )
    centres, _ = _compute_cluster_means(
        points, features, _assign_equal_size_groups(points, k), F.lit(0)
    )
    previous: Centres = []
    while centres:
        means, reassigned_ratio = _compute_cluster_means(
            points,
            features,
            nearest_centre(features, centres),
            nearest_centre(features, previous),
        )
        if previous and len(previous) == len(centres) and reassigned_ratio <= tolerance:
            return [centre for _, centre in sorted(zip(centres, previous))]
        previous, centres = centres, means
    return []


def nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    """Return the 1-based index of each row's nearest centre, breaking ties by lowest index."""
    if not centres:
        return F.lit(None).cast("int")
    distances = F.array(
        *(
            sum((F.col(name) - coord) ** 2 for name, coord in zip(features, centre))
            for centre in centres
        )
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _compute_cluster_means(
    points: DataFrame,
    features: Sequence[str],
    cluster: Column,
    previous_cluster: Column,
) -> tuple[Centres, float]:
    """Return the means of non-empty clusters and the fraction of points that changed cluster."""
    stats = sorted(
        points.withColumn("cluster", cluster)
        .groupBy("cluster")
        .agg(
            F.struct(*(F.round(F.avg(name), _DECIMALS) for name in features)).alias(
                "mean"
            ),
            F.count_if(F.col("cluster") != previous_cluster).alias("moved"),
            F.count("*").alias("size"),
        )
        .collect()
    )
    reassigned_ratio = sum(row.moved for row in stats) / max(
        1, sum(row.size for row in stats)
    )
    return [tuple(row.mean) for row in stats], reassigned_ratio


def _assign_equal_size_groups(points: DataFrame, k: int) -> Column:
    """Assign points to `k` near-equal groups, larger ones first. IDs must follow the sort order."""
    partitions = sorted(points.groupBy("part").agg(F.min("id"), F.count("*")).collect())
    group_size, remainder = divmod(sum(count for *_, count in partitions), k)
    boundary_ranks = list(
        accumulate(group_size + (group < remainder) for group in range(k - 1))
    )
    group, offset = F.lit(0), 0
    for _, first_id, count in partitions:
        for rank in boundary_ranks:
            if offset <= rank < offset + count:
                group += (F.col("id") >= first_id + rank - offset).cast("int")
        offset += count
    return group
