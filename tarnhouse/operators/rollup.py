"""Daily aggregates of observations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.temporal import cast_to_date

Measure = Callable[[str], Column]


def daily_rollup(
    observations: DataFrame,
    grain: Sequence[str],
    date_col: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute `measures` of `metric_value` and the latest load time, grouped by `grain`.

    `date_col` names the column in `grain` that holds the date derived from `observed_at`.
    """
    return (
        observations.withColumn(date_col, cast_to_date("observed_at"))
        .groupBy(*grain)
        .agg(
            *(
                measure("metric_value").alias(name)
                for name, measure in measures.items()
            ),
            F.max("loaded_at").alias("latest_loaded_at"),
        )
    )
