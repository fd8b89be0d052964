"""Ancestor traversal of parent-child graphs to arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.joins import union_all
from tarnhouse.storage.shared import materialize, materialize_measured

# With N pointer jumps per iteration, the depth covered grows by a factor of N + 1 each time.
_HOPS_PER_ITERATION = 3


def find_ancestors(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `start` and its ancestors as `node`, with the minimum distance in `steps`.

    `start_nodes` has a `start` column; `edges` has `node` and `parent`, with at most one row per
    node. Traversal stops at a node with no parent or on reaching an already visited node.

    Uses pointer jumping: alongside the paths, each iteration tracks every node's ancestor one
    stride away. Path depth and stride both grow fourfold per iteration, so a million-node chain
    takes ten iterations and never has to fit in a single partition.
    """
    paths = start_nodes.select(
        "start", F.col("start").alias("node"), F.lit(0).cast("long").alias("steps")
    )
    jump_pointers = edges.filter(F.col("parent").isNotNull()).select(
        F.col("node").alias("start"),
        F.col("parent").alias("node"),
        F.lit(None).alias("steps"),
    )
    # Paths and jump pointers share a table so each iteration is one job. Pointers have null steps.
    state = materialize(paths.union(jump_pointers))
    stride, max_depth = 1, 0
    while max_depth == stride - 1:
        state, max_depth = materialize_measured(
            _extend_paths(state, stride), F.max("steps")
        )
        stride *= _HOPS_PER_ITERATION + 1
    return state.filter(F.col("steps").isNotNull())


def _extend_paths(state: DataFrame, stride: int) -> DataFrame:
    jump_pointers = state.filter(F.col("steps").isNull()).select("start", "node")
    # The inner join drops completed paths from the next hop, so they cannot skew a join key.
    hops = [state]
    for _ in range(_HOPS_PER_ITERATION):
        hops.append(
            hops[-1]
            .join(jump_pointers.toDF("node", "reached"), "node")
            .selectExpr("start", "reached as node", f"steps + {stride} as steps")
        )
    shorter_paths = (df.filter(F.col("steps").isNotNull()) for df in hops[:-1])
    return (
        union_all([*shorter_paths, hops[-1]])
        .groupBy("start", "node", F.col("steps").isNull())
        .agg(F.min("steps").alias("steps"))
        .select("start", "node", "steps")
    )
