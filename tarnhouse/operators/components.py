"""Connected components by repeated local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions"
(2018): nodes get random ranks and merge into the lowest-ranked locally reachable node. Each pass
shrinks every component, including long paths, by a constant factor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.joins import join_null_safe
from tarnhouse.storage.shared import materialize, materialize_measured


def connected_components(
    edges: DataFrame, chunk_edges: int = 1_000_000, edge_count: float = math.inf
) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, identified by a member node.

    Edges are undirected and their endpoints must not be null. A task holds about `chunk_edges`
    edges at a time, so neither a high-degree node nor a giant component has to fit in memory.
    Contraction ends once the edges are known to fit in one chunk; pass `edge_count` if available.
    """
    edges = edges.toDF("a", "b")
    mappings = []
    remaining_edges = edge_count
    while remaining_edges or not mappings:
        if remaining_edges < chunk_edges:
            mappings.append(
                materialize(
                    _label_chunks(edges.coalesce(1), len(mappings), chunk_edges)
                )
            )
            break
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) as (a, b)").hint(
            "rebalance", "a"
        )
        chunk_labels = materialize(
            _label_chunks(symmetric_edges, len(mappings), chunk_edges)
        )
        mapping = chunk_labels.groupBy("node").agg(F.min("label").alias("component"))
        mappings.append(mapping)
        # If a node has different labels in different chunks, those labels are connected.
        conflicts = join_null_safe(chunk_labels, mapping, ["node"]).filter(
            "label != component"
        )
        edges, remaining_edges = materialize_measured(
            conflicts.select(
                F.col("label").alias("a"), F.col("component").alias("b")
            ).distinct()
        )

    result = mappings.pop()
    for mapping in reversed(mappings):
        result = join_null_safe(
            mapping, result.toDF("component", "final"), ["component"], "left"
        )
        result = result.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return result


def _label_chunks(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Label each node with the lowest-ranked node reachable within its chunk of edges."""

    def find_roots(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        roots = np.arange(node_count)
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != (ancestors := roots[roots])).any():
                roots = ancestors
        return roots

    def label_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[name] for name in ("a", "b") for batch in batches]
        )
        endpoint_ranks = np.concatenate(
            [batch[name] for name in ("a_rank", "b_rank") for batch in batches]
        )
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        node_ranks = np.empty(len(encoded.dictionary), np.int64)
        node_ranks[codes] = endpoint_ranks
        rank_order = np.argsort(node_ranks)
        nodes = encoded.dictionary.take(rank_order)
        roots = find_roots(len(nodes), *np.split(np.argsort(rank_order)[codes], 2))
        return pa.record_batch([nodes, nodes.take(roots)], ["node", "label"])

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += batch.num_rows
            if row_count >= chunk_edges:
                yield label_chunk(chunk)
                chunk, row_count = [], 0
        if row_count:
            yield label_chunk(chunk)

    dtype = edges.schema["a"].dataType.simpleString()
    ranks = {f"{name}_rank": F.xxhash64(F.lit(seed), name) for name in ("a", "b")}
    return edges.withColumns(ranks).mapInArrow(
        label_partition, f"node {dtype}, label {dtype}"
    )
