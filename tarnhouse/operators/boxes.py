"""Spatial grid indexing and bounding-box distance bounds for 3D points.

A point has the fields `x`, `y` and `z`. A box has the corners `lo` and `hi` and a point count,
`size`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import named_struct

AXES = ("x", "y", "z")


def grid_indices(cell_size: float) -> list[Column]:
    return [F.floor(F.col(axis) / cell_size) for axis in AXES]


def cell_id(*parts: Column | str) -> Column:
    return F.concat_ws(" ", *parts)


def bounding_box(axes: Sequence[str] = AXES, **extra_aggs: Column) -> Column:
    """Aggregate a group's points into a bounding box, with `extra_aggs` as additional fields."""
    lo = named_struct(**{axis: F.min(axis) for axis in axes})
    hi = named_struct(**{axis: F.max(axis) for axis in axes})
    return named_struct(lo=lo, hi=hi, size=F.count("*"), **extra_aggs)


def point_box() -> Column:
    return named_struct(lo=F.struct(*AXES), hi=F.struct(*AXES))


def explode_nearby_cells(
    df: DataFrame, box: Column, radius: float, cell_size: float
) -> DataFrame:
    """Explode to one row per cell (`reached`) that could contain a point within `radius` of `box`."""
    index_cols = [f"_{axis}_index" for axis in AXES]
    for axis, index in zip(AXES, index_cols):
        bounds = (box["lo"][axis] - radius, box["hi"][axis] + radius)
        df = df.withColumn(
            index, F.explode(F.sequence(*(F.floor(b / cell_size) for b in bounds)))
        )
    return df.withColumn("reached", cell_id(*index_cols)).drop(*index_cols)


def distance(a: Column, b: Column) -> Column:
    return _euclidean_norm([a[axis] - b[axis] for axis in AXES])


def axis_gap(a: Column, b: Column, axis: str) -> Column:
    return F.greatest(
        a["lo"][axis] - b["hi"][axis], b["lo"][axis] - a["hi"][axis], F.lit(0)
    )


def min_distance(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance between a point in box `a` and a point in box `b`."""
    return _euclidean_norm([axis_gap(a, b, axis) for axis in AXES])


def max_distance(a: Column, b: Column) -> Column:
    """Return an upper bound on the distance between a point in box `a` and a point in box `b`."""
    return _euclidean_norm(
        [
            F.greatest(a["hi"][axis] - b["lo"][axis], b["hi"][axis] - a["lo"][axis])
            for axis in AXES
        ]
    )


def _euclidean_norm(vector: Sequence[Column]) -> Column:
    x, y, z = (F.pow(component, 2) for component in vector)
    return F.sqrt(x + y + z)
