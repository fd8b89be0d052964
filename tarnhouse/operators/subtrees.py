"""Metric rollups over a hierarchy of any depth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.components import connected_components
from tarnhouse.operators.joins import join_null_safe
from tarnhouse.operators.rollup import Measure
from tarnhouse.session import run_in_parallel
from tarnhouse.storage.shared import materialize, materialize_measured


def subtree_totals(
    metrics: DataFrame,
    edges: DataFrame,
    group_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate metrics over each `node` and its descendants per `group_by`, counting each once.

    `edges` has `node` and `parent` columns, with at most one row per node. `measures` must be
    sums, minima or maxima.

    Pairing each node with its ancestors would be quadratic in a deep hierarchy. Instead, this uses
    pointer jumping: totals covering n levels propagate n levels up, doubling n in every pass.
    """

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node", *group_by).agg(
            *(measure(name).alias(name) for name, measure in measures.items())
        )

    edges = pointers = edges.filter(F.col("parent").isNotNull()).select(
        "node", "parent"
    )
    base_totals = totals = materialize(aggregate_by_node(metrics))
    # Ancestor pointers are dropped once they jump past a root. Those leading into a cycle remain,
    # and their set of targets shrinks until it contains only the nodes on cycles.
    previous_pointer_count = target_count = None
    while True:
        next_totals = aggregate_by_node(
            totals.unionByName(_remap_nodes(totals, "node", pointers))
        )
        next_pointers = _remap_nodes(pointers, "parent", pointers)
        writes = [
            partial(materialize, next_totals),
            partial(materialize_measured, next_pointers),
        ]
        totals, (pointers, pointer_count) = run_in_parallel(
            metrics.sparkSession, writes
        )
        if pointer_count == 0:
            return totals
        if pointer_count == previous_pointer_count:
            previous_target_count = target_count
            target_count = pointers.select("parent").distinct().count()
            if target_count == previous_target_count:
                break
        previous_pointer_count = pointer_count

    # Metrics propagated around a cycle were counted repeatedly, so recompute those totals. Every
    # node on a cycle is an ancestor of all nodes that lead into it.
    cycles = connected_components(
        edges.join(pointers.select(F.col("parent").alias("node")), "node", "semi")
    )
    cycle_totals = aggregate_by_node(
        _remap_nodes(_remap_nodes(base_totals, "node", pointers), "node", cycles)
    )
    cycle_node_totals = _remap_nodes(
        cycle_totals, "node", cycles.select("component", "node")
    )
    return totals.join(cycles, "node", "anti").unionByName(cycle_node_totals)


def _remap_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace the values of `node_col` using a two-column mapping, dropping unmatched rows."""
    matched = join_null_safe(df, mapping.toDF(node_col, "_target"), [node_col])
    return matched.withColumn(node_col, F.col("_target")).drop("_target")
