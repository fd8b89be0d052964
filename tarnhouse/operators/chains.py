"""Spatiotemporal single-linkage clustering without enumerating all pairs of neighbours.

Implements grid-based DBSCAN (Gan and Tao, "DBSCAN Revisited", 2015). Cells are small enough that
all points in a cell are neighbours, so each cell becomes one graph node regardless of its point
count. Two nearby cells are connected if they have *any* pair of neighbours. Their bounding boxes
or one likely pair of points usually decide this. Otherwise sparse cells are compared point by
point, and dense cells are subdivided and checked again.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.boxes import (
    AXES,
    bounding_box,
    cell_id,
    distance,
    axis_gap,
    grid_indices,
    min_distance,
    explode_nearby_cells,
)
from tarnhouse.operators.components import connected_components
from tarnhouse.operators.joins import join_null_safe, union_all
from tarnhouse.storage.shared import materialize, materialize_measured

_POINT = ("t", *AXES)
_SPLIT_FACTOR = 4
# Cells are joined in blocks of this many cells per side, which bounds the pairs per block.
_BLOCK = 8


@dataclass(frozen=True)
class Neighbourhood:
    """Points are neighbours if at most `radius` apart in space and `duration` apart in `t`."""

    radius: float
    duration: int

    @property
    def cell_side(self) -> float:
        return 0.999 * self.radius / math.sqrt(len(AXES))

    def cell(self, depth: int) -> Column:
        subdivisions = _SPLIT_FACTOR**depth
        time_slot = F.floor(F.col("t") / (self.duration / subdivisions))
        return cell_id(time_slot, *grid_indices(self.cell_side / subdivisions))

    def holds(self, a: Column, b: Column) -> Column:
        return (F.abs(a["t"] - b["t"]) <= self.duration) & (
            distance(a, b) <= self.radius
        )

    def may_hold(self, a: Column, b: Column) -> Column:
        return (axis_gap(a, b, "t") <= self.duration) & (
            min_distance(a, b) <= self.radius
        )


def with_connected_clusters(
    points: DataFrame, neighbourhood: Neighbourhood, sparse_size: int = 128
) -> DataFrame:
    """Add a `cluster` ID shared by points that are transitively connected through neighbours.

    `points` must have non-null `x`, `y`, `z` and integer time `t` columns.
    """
    points = materialize(points.withColumn("node", neighbourhood.cell(0)))
    components = connected_components(
        _find_cell_edges(points, neighbourhood, sparse_size)
    )
    clustered = join_null_safe(points, components, ["node"], "left")
    cluster_id = F.coalesce("component", "node")
    return clustered.withColumn("cluster", cluster_id).drop("node", "component")


def _find_cell_edges(
    points: DataFrame, neighbourhood: Neighbourhood, sparse_size: int
) -> DataFrame:
    edge_cols = ["node_a", "node_b"]
    a, b = F.col("a"), F.col("b")
    # Cell a is never in a later time slot than b, so a's last point and b's first are a likely pair.
    status = (
        F.when(neighbourhood.holds(a["last"], b["first"]), "linked")
        .when(F.greatest(a["size"], b["size"]) <= sparse_size, "sparse")
        .otherwise("crowded")
    )
    members = points.select(
        *_POINT, F.col("node").alias("cell"), F.col("node").alias("parent")
    )
    pairs = _adjacent_cells(_cell_bounding_boxes(members), neighbourhood)
    edge_dfs, depth = [], 0
    while True:
        pairs, dense_pair_count = materialize_measured(
            pairs.filter(neighbourhood.may_hold(a, b)).select(
                *edge_cols, "cell_a", "cell_b", status.alias("status")
            ),
            F.count_if(F.col("status") == "crowded"),
        )
        linked = pairs.filter("status = 'linked'").select(*edge_cols)
        edge_dfs += [
            linked,
            _filter_pairs_with_neighbours(
                pairs.filter("status = 'sparse'"), members, neighbourhood
            ).select(*edge_cols),
        ]
        if not dense_pair_count:
            return union_all(edge_dfs)

        depth += 1
        unresolved = pairs.filter("status = 'crowded'").join(linked, edge_cols, "anti")
        subcell_cols = {"parent": F.col("cell"), "cell": neighbourhood.cell(depth)}
        members = materialize(
            _filter_members_by_pairs(unresolved, members).withColumns(subcell_cols)
        )
        pairs = unresolved.select(
            *edge_cols,
            F.col("cell_a").alias("parent_a"),
            F.col("cell_b").alias("parent_b"),
        )
        for side in "ab":
            subcells = _cell_bounding_boxes(members).toDF(
                f"parent_{side}", f"cell_{side}", side
            )
            pairs = join_null_safe(pairs, subcells, [f"parent_{side}"])


def _cell_bounding_boxes(members: DataFrame) -> DataFrame:
    point = F.struct(*_POINT)
    box = bounding_box(_POINT, first=F.min(point), last=F.max(point))
    return members.groupBy("parent", "cell").agg(box.alias("box"))


def _adjacent_cells(boxes: DataFrame, neighbourhood: Neighbourhood) -> DataFrame:
    """Return the unique pairs of nearby cells in the same or consecutive time slots."""
    block_side = _BLOCK * neighbourhood.cell_side
    slot = F.floor(F.col("box.lo.t") / float(neighbourhood.duration))
    block_id = cell_id(*(F.floor(F.col("box.lo")[axis] / block_side) for axis in AXES))
    cells_b = boxes.select(block_id, slot, "cell", "box").toDF(
        "reached", "slot", "cell_b", "b"
    )
    cells_a = (
        explode_nearby_cells(boxes, F.col("box"), neighbourhood.radius, block_side)
        .select("reached", F.posexplode(F.array(slot, slot + 1)), "cell", "box")
        .toDF("reached", "slots_ahead", "slot", "cell_a", "a")
    )
    return (
        cells_a.join(cells_b, ["reached", "slot"])
        .filter("slots_ahead > 0 or cell_a < cell_b")
        .withColumns({"node_a": F.col("cell_a"), "node_b": F.col("cell_b")})
    )


def _filter_members_by_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    cells = pairs.select(F.explode(F.array("cell_a", "cell_b")).alias("cell"))
    return members.join(cells, "cell", "semi")


def _filter_pairs_with_neighbours(
    pairs: DataFrame, members: DataFrame, neighbourhood: Neighbourhood
) -> DataFrame:
    """Return sparse cell pairs with neighbouring points, short-circuiting on the first match."""
    cell_points = (
        _filter_members_by_pairs(pairs, members)
        .groupBy("cell")
        .agg(F.collect_list(F.struct(*_POINT)))
    )
    return (
        pairs.join(cell_points.toDF("cell_a", "points_a"), "cell_a")
        .join(cell_points.toDF("cell_b", "points_b"), "cell_b")
        .filter(
            F.exists(
                "points_a",
                lambda a: F.exists("points_b", lambda b: neighbourhood.holds(a, b)),
            )
        )
    )
