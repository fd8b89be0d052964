"""Distributed union-find over items that can only match if they share a blocking key.

Candidate pairs are never materialized. Each item is first compared within its cell, a bounded
partition of the items with the same `home`, which finds most links. After that, a key is
unresolved only if it still spans multiple components. Items outside the key's largest component
then probe its other cells: first a small batch, which is enough to merge a very large group of
near-duplicates, then all cells if the key is still unresolved. The result is exactly the
connected components of all similar pairs that share a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.llm.arrays import run_start_mask, rebatch_by_group
from tarnhouse.llm.steps import hint_shuffle_hash, store
from tarnhouse.operators.components import connected_components
from tarnhouse.operators.joins import join_null_safe

_CELLS_PER_BATCH = 8


class Block(NamedTuple):
    """Items processed in one task, where each of the `probes` is compared with the `targets`."""

    payloads: list
    labels: np.ndarray
    targets: np.ndarray
    probes: np.ndarray

    def unite(self, a: int, b: int) -> None:
        self.labels[self.labels == self.labels[b]] = self.labels[a]


class Matcher(NamedTuple):
    """`unpack` converts a payload column to a list; `link` merges similar items in a block."""

    unpack: Callable[[pa.Array], list]
    link: Callable[[Block], None]


def link_components(
    items: DataFrame, matcher: Matcher, keys_stay_home: bool = False
) -> DataFrame:
    """Return each `item` with its `component`, labelled by the id of one of its members.

    `items` is read several times, so it should be materialized. Its columns are `item`, a unique
    id; `payload`; `load`, the fraction of a block's capacity the item uses; `home`, a numeric
    partition key that similar items are likely to share; `keys`, an array of blocking keys; and
    `n_indexed`. Two items are a candidate pair if they share a key that is among the first
    `n_indexed` keys of at least one of them. Set `keys_stay_home` if no key occurs under two `home`
    values, so that groups that fit in one cell can skip the later passes.
    """
    partitioned = _with_partition_count(
        items.select("item", "home", "load", "payload"), "home"
    ).withColumns(
        {"component": F.col("item"), "target": F.lit(True), "probe": F.lit(True)}
    )
    labelled = store(
        _compare_blocks(
            partitioned.withColumn("block", F.xxhash64("home", _partition_id("home"))),
            matcher,
        ).selectExpr(
            "item",
            "load",
            "parts > 1 as is_split",
            "block as cell",
            "united as component",
        )
    )
    cross_cell_candidates = labelled.filter("is_split") if keys_stay_home else labelled
    postings = items.join(
        hint_shuffle_hash(cross_cell_candidates.drop("load")), "item"
    ).select(*labelled.columns, "n_indexed", F.posexplode("keys").alias("at", "key"))
    postings = postings.selectExpr(
        *labelled.columns, "key", "at < n_indexed as indexed"
    )
    for is_final_pass in (False, True):
        unresolved = store(_find_unresolved_postings(postings))
        if unresolved.isEmpty():
            break
        cell_batches = store(_batch_cells(unresolved))
        blocks = _build_comparison_blocks(
            unresolved,
            cell_batches if is_final_pass else cell_batches.filter("tour = 0"),
        )
        compared = _compare_blocks(
            blocks.join(items.select("item", "payload"), "item"), matcher
        )
        labelled = _relabel_components(labelled, compared.select("component", "united"))
        hot_keys = cell_batches.filter("tour = 1").select("key")
        if hot_keys.isEmpty():
            break
        postings = unresolved.join(hot_keys, "key").select("item", "key", "indexed")
        postings = postings.join(labelled, "item")
    return labelled.select("item", "component")


def roots_of(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`, ignoring self-loops."""
    edges = store(edges.toDF("a", "b").filter("a != b").distinct())
    return connected_components(edges, edge_count=edges.count())


def _with_partition_count(df: DataFrame, group_col: str) -> DataFrame:
    """Add `parts`, the number of partitions needed for the total load of each row's group."""
    partition_count = F.ceil(F.sum(F.col("load").cast("decimal(8,7)"))).cast("long")
    return join_null_safe(
        df,
        hint_shuffle_hash(df.groupBy(group_col).agg(partition_count.alias("parts"))),
        [group_col],
    )


def _partition_id(group_col: str) -> Column:
    return F.pmod(F.xxhash64(group_col, "item"), F.col("parts"))


def _find_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of indexed keys that span multiple components.

    `strays` flags items outside the key's largest component.
    """
    largest_components = (
        postings.groupBy("key", "component")
        .agg(F.count("*").alias("size"), F.max("indexed").alias("indexed"))
        .groupBy("key")
        .agg(
            F.max(F.struct("size", "component"))["component"].alias("largest"),
            ((F.count("*") > 1) & F.max("indexed")).alias("is_open"),
        )
        .filter("is_open")
    )
    joined = join_null_safe(postings, largest_components, ["key"])
    return joined.selectExpr(*postings.columns, "component != largest as strays")


def _batch_cells(unresolved: DataFrame) -> DataFrame:
    """Group each key's `cells` into batches numbered by `tour`.

    Cells containing members of the key's largest component come first.
    """
    cell_window = Window.partitionBy("key").orderBy(
        "only_strays", F.desc("any_indexed"), "host"
    )
    return (
        unresolved.groupBy("key", F.col("cell").alias("host"))
        .agg(
            F.when(F.min("component") == F.max("component"), F.min("component")).alias(
                "sole"
            ),
            F.max("indexed").alias("any_indexed"),
            F.min("strays").alias("only_strays"),
        )
        .withColumn(
            "tour", F.floor((F.row_number().over(cell_window) - 1) / _CELLS_PER_BATCH)
        )
        .groupBy("key", "tour")
        .agg(
            F.collect_list(
                F.struct("host", "sole", "any_indexed", "only_strays")
            ).alias("cells")
        )
    )


def _build_comparison_blocks(
    unresolved: DataFrame, cell_batches: DataFrame
) -> DataFrame:
    """Build blocks that pair a target cell with probes from outside a key's largest component.

    A cell with many probes is replicated across several blocks.
    """

    def should_probe(cell: Column) -> Column:
        # Cells outside the largest component would probe each other; one direction is enough.
        is_probe_direction = F.when(cell["only_strays"], cell["host"] < F.col("cell"))
        return (
            is_probe_direction.otherwise(cell["host"] != F.col("cell"))
            & ~cell["sole"].eqNullSafe(F.col("component"))
            & (F.col("indexed") | cell["any_indexed"])
        )

    target_cells = F.collect_set(F.filter("cells", should_probe)["host"])
    probes = (
        unresolved.filter("strays")
        .join(cell_batches, "key")
        .groupBy("item", "component", "load", "tour")
        .agg(F.array_distinct(F.flatten(target_cells)).alias("hosts"))
        .select("item", "component", "load", F.explode("hosts").alias("host"))
        .distinct()
    )
    probes = store(_with_partition_count(probes, "host"))
    targets = (
        unresolved.selectExpr("item", "component", "cell as host")
        .distinct()
        .join(probes.select("host", "parts").distinct(), "host")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    columns = ["item", "component", "xxhash64(host, part) as block"]
    return targets.selectExpr(*columns, "true as target", "false as probe").union(
        probes.withColumn("part", _partition_id("host")).selectExpr(
            *columns, "false", "true"
        )
    )


def _compare_blocks(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Run the matcher on each block, replacing `payload` with the merged component, `united`."""

    def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "block"):
            payloads = matcher.unpack(batch["payload"])
            components = batch["component"].dictionary_encode()
            labels = components.indices.to_numpy().copy()
            role_masks = [
                batch[role].to_numpy(zero_copy_only=False)
                for role in ("target", "probe")
            ]
            block_starts = np.flatnonzero(
                run_start_mask(batch["block"].to_numpy())
            ).tolist()
            for start, stop in pairwise([*block_starts, len(batch)]):
                if stop - start > 1:
                    targets, probes = (
                        mask[start:stop].nonzero()[0] for mask in role_masks
                    )
                    matcher.link(
                        Block(payloads[start:stop], labels[start:stop], targets, probes)
                    )
            merged_components = components.dictionary.take(labels)
            yield batch.drop_columns("payload").append_column(
                "united", merged_components
            )

    output_template = members.drop("payload").withColumn("united", F.col("component"))
    partitioned = members.repartition("block").sortWithinPartitions("block")
    return partitioned.mapInArrow(link_blocks, output_template.schema.toNullable())


def _relabel_components(labelled: DataFrame, edges: DataFrame) -> DataFrame:
    with_roots = labelled.join(
        hint_shuffle_hash(roots_of(edges).toDF("component", "root")),
        "component",
        "left",
    )
    return store(
        with_roots.withColumn("component", F.coalesce("root", "component")).drop("root")
    )
