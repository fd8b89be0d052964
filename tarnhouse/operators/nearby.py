"""Aggregation of points within a radius of each site, without enumerating all site-point pairs.

Sites are joined to grid cells, and a cell fully within the radius contributes its aggregates. A
cell is refined only if it crosses the radius boundary or may contain the site's nearest point.
Sparse cells are refined by computing point distances, and dense cells by subdividing them for
another pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.operators.boxes import (
    AXES,
    bounding_box,
    cell_id,
    distance,
    max_distance,
    grid_indices,
    min_distance,
    point_box,
    explode_nearby_cells,
)
from tarnhouse.operators.joins import join_null_safe, union_all
from tarnhouse.storage.shared import materialize, materialize_measured

_SPLIT_FACTOR = 4


def summarize_nearby(
    sites: DataFrame,
    key: str,
    points: DataFrame,
    radius: float,
    maxima: Sequence[str] = (),
    *,
    sparse_size: int = 512,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute `points_count`, `nearest` and the maximum of each `maxima` column per site.

    Only points within `radius` are included, and sites without any are omitted. Sites and points
    must have `x`, `y` and `z` columns. Counts and maxima are exact; `nearest` overestimates the
    distance by at most `tolerance`.
    """
    cell_side = 2 * radius
    points = materialize(
        points.select(*AXES, *maxima, cell_id(*grid_indices(cell_side)).alias("cell"))
    )
    points = points.withColumn("reached", F.col("cell"))
    probes = sites.select(key, point_box().alias("site"), F.lit(False).alias("counted"))
    probes = explode_nearby_cells(probes, F.col("site"), radius, cell_side)

    partial_results = []
    while True:
        site_cells, split_count = materialize_measured(
            _join_sites_to_cells(
                probes, key, points, radius, maxima, sparse_size, tolerance
            ),
            F.count_if("needs_split"),
        )
        partial_results += [
            _compute_point_distances(site_cells, key, points, radius, maxima),
            _summarize_contained_cells(site_cells, key, maxima),
        ]
        if not split_count:
            break
        probes = site_cells.filter("needs_split").select(
            key,
            "site",
            F.col("is_inside").alias("counted"),
            F.col("cell").alias("reached"),
        )
        cell_side /= _SPLIT_FACTOR
        subcell_cols = {
            "reached": F.col("cell"),
            "cell": cell_id(*grid_indices(cell_side)),
        }
        split_cells = probes.select("reached").distinct()
        points = materialize(
            join_null_safe(
                points.withColumns(subcell_cols), split_cells, ["reached"], "semi"
            )
        )

    return (
        union_all(partial_results)
        .groupBy(key)
        .agg(
            F.sum("points").alias("points_count"),
            F.min("distance").alias("nearest"),
            *(F.max(name).alias(name) for name in maxima),
        )
    )


def _join_sites_to_cells(
    probes: DataFrame,
    key: str,
    points: DataFrame,
    radius: float,
    maxima: Sequence[str],
    sparse_size: int,
    tolerance: float,
) -> DataFrame:
    """Join each site to the cells within its radius and flag how to process each pair."""
    max_aggs = {name: F.max(name) for name in maxima}
    cells = points.groupBy("reached", "cell").agg(bounding_box(**max_aggs).alias("box"))
    site, box, min_dist, max_dist = map(F.col, ("site", "box", "closest", "furthest"))
    is_sparse = box["size"] <= sparse_size
    is_inside = max_dist <= radius
    may_contain_nearest = min_dist <= F.min(max_dist).over(Window.partitionBy(key))
    needs_refinement = ~is_inside | (
        may_contain_nearest & (max_dist - min_dist > tolerance)
    )
    bounds = {"closest": min_distance(site, box), "furthest": max_distance(site, box)}
    flags = {
        "is_inside": is_inside,
        "needs_measuring": needs_refinement & is_sparse,
        "needs_split": needs_refinement & ~is_sparse,
    }
    site_cells = join_null_safe(probes, cells, ["reached"]).withColumns(bounds)
    return site_cells.filter(min_dist <= radius).withColumns(flags)


def _compute_point_distances(
    site_cells: DataFrame,
    key: str,
    points: DataFrame,
    radius: float,
    maxima: Sequence[str],
) -> DataFrame:
    return (
        site_cells.filter("needs_measuring")
        .join(points, "cell")
        .withColumn("distance", distance(F.col("site.lo"), F.struct(*AXES)))
        .filter(F.col("distance") <= radius)
        .select(
            key, (~F.col("is_inside")).cast("long").alias("points"), "distance", *maxima
        )
    )


def _summarize_contained_cells(
    site_cells: DataFrame, key: str, maxima: Sequence[str]
) -> DataFrame:
    return site_cells.filter("is_inside").select(
        key,
        F.when(F.col("counted"), 0).otherwise(F.col("box.size")).alias("points"),
        F.col("furthest").alias("distance"),
        *(F.col("box")[name].alias(name) for name in maxima),
    )
