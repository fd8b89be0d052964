"""Window operations over each key's timeline that avoid sorting a skewed key in one task.

A window partitioned by the key alone would send a skewed key's entire history to one task. Here a
skewed key is range-partitioned on its full sort order, including tie-breakers, using bounds
sampled from its rows. Each segment is processed separately and aggregated to one summary row.
Only the summaries are combined, to give each segment the state of those before and after it.
Any other key is a single segment and costs no more than a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarnhouse.functions.columns import named_struct
from tarnhouse.functions.keys import hash_bucket
from tarnhouse.functions.temporal import epoch_micros

_BUCKETS = 65_536
_RANGES_PER_TASK = 8
_MAX_RANGES = 8192


def detect_skewed_keys(df: DataFrame, *keys: str, limit: int = 10_000) -> Column | None:
    """Return a predicate matching skewed keys, or None if there are none.

    Rows are counted per hash bucket rather than per key to bound the number of counts. A bucket
    is skewed if it exceeds both `limit` rows and twice the mean bucket size. All keys in such a
    bucket are treated as skewed.
    """
    bucket = hash_bucket(_BUCKETS, *keys)
    is_large = F.col("count") > limit
    counts = df.groupBy(bucket.alias("bucket")).count()
    sizes = dict(
        counts.groupBy(F.when(is_large, F.col("bucket"))).sum("count").collect()
    )
    mean_size = sum(sizes.values()) / _BUCKETS
    skewed_buckets = [
        index
        for index, count in sizes.items()
        if index is not None and count > 2 * mean_size
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


@dataclass(frozen=True, eq=False)
class Timelines:
    """Skew-aware window operations, partitioned by `keys` and sorted by `order`.

    `order` is a timestamp column followed by any integer tie-breakers, and must be unique within
    a key. Neither `keys` nor `order` columns may contain nulls.

    `is_crowded` flags skewed keys and must depend on the keys alone. It affects only how the work
    is partitioned, never the result.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_crowded: Column | None

    def with_recency_rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's 1-based rank within its key, newest first."""
        df = self._segmented(df)
        sizes = self._summaries(df, F.count("*").alias("rows"))
        offsets = sizes.select(
            *self._segment, F.sum("rows").over(self._later).alias("_offset")
        )
        recency_window = Window.partitionBy(*self._segment).orderBy(
            *map(F.desc, self.order)
        )
        return (
            df.withColumn(output_col, F.row_number().over(recency_window))
            .join(offsets, self._segment, "left")
            .withColumn(output_col, F.col(output_col) + F.zeroifnull("_offset"))
            .drop("_range", "_offset")
        )

    def with_earlier_max(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the maximum `value_col` over the key's preceding rows, or null for its first row."""
        df = self._segmented(df)
        maxima = self._summaries(df, F.max(value_col).alias("max"))
        prefix_max = maxima.select(
            *self._segment, F.max("max").over(self._earlier).alias("_carried")
        )
        return (
            df.withColumn(output_col, F.max(value_col).over(_preceding(self._within)))
            .join(prefix_max, self._segment, "left")
            .withColumn(output_col, F.greatest(output_col, "_carried"))
            .drop("_range", "_carried")
        )

    def collapse_runs(self, df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Keep the first row of each run of consecutive rows with equal `value_cols` (null-safe).

        Adds `run_no` (1-based within each key), `run_length` (the run's row count) and
        `next_run_at` (the start time of the next run, or null for the last run).
        """
        local_runs = self._runs_within_segments(df, value_cols)
        return (
            local_runs.join(self._surroundings(local_runs), self._segment, "left")
            .fillna(0, ["_continues", "_runs_before", "_rows_before"])
            .filter("_piece > _continues")
            .selectExpr(
                *df.columns,
                "_runs_before + _piece - _continues as run_no",
                """coalesce(_rows_before + _next.position, _later_run.position, _key_rows + 1,
                            _segment_rows + 1) - (_rows_before + _start.position) as run_length""",
                "coalesce(_next.at, _later_run.at) as next_run_at",
            )
        )

    def _runs_within_segments(
        self, df: DataFrame, value_cols: Sequence[str]
    ) -> DataFrame:
        """Return the first row of each run, treating each segment independently."""
        window, value = self._within, F.col("_value")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        helper_cols = {
            "_start": named_struct(
                position=F.row_number().over(window), at=F.col(self.order[0])
            ),
            "_segment_rows": F.count("*").over(full_window),
            "_repeats": value.eqNullSafe(F.lag(value).over(window)),
        }
        return (
            self._segmented(df)
            .withColumn("_value", F.struct(*value_cols))
            .withColumns(helper_cols)
            .filter("not _repeats")
            .withColumns(
                {
                    "_piece": F.row_number().over(window),
                    "_next": F.lead("_start").over(window),
                }
            )
        )

    def _surroundings(self, local_runs: DataFrame) -> DataFrame:
        """Return the offsets, continuation flag and next run for each segment of a skewed key."""
        key_window = Window.partitionBy(*self.keys).orderBy("_range")
        continues_run = F.col("first._value").eqNullSafe(
            F.lag("last_value").over(key_window)
        )
        segments = self._summaries(
            local_runs,
            F.min_by(F.struct("_value", "_start", "_next"), "_piece").alias("first"),
            F.max_by("_value", "_piece").alias("last_value"),
            F.count("*").alias("pieces"),
            F.max("_segment_rows").alias("rows"),
        ).withColumns(
            {
                "_continues": continues_run.cast("int"),
                "_rows_before": F.coalesce(F.sum("rows").over(self._earlier), F.lit(0)),
            }
        )
        run_start = F.expr("if(_continues = 0, first._start, first._next)")
        first_run = run_start.withField(
            "position", run_start["position"] + F.col("_rows_before")
        )
        return segments.select(
            *self._segment,
            "_continues",
            "_rows_before",
            F.sum("rows").over(Window.partitionBy(*self.keys)).alias("_key_rows"),
            F.sum(F.expr("pieces - _continues"))
            .over(self._earlier)
            .alias("_runs_before"),
            F.min(first_run).over(self._later).alias("_later_run"),
        )

    def _segmented(self, df: DataFrame) -> DataFrame:
        """Add `_range`: for skewed keys, the number of sampled bounds at or before the row."""
        if self.is_crowded is None:
            return df.withColumn("_range", F.lit(0))
        sort_key = F.array(epoch_micros(F.col(self.order[0])), *self.order[1:])
        task_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample = df.filter(self.is_crowded).orderBy(F.xxhash64(*self.keys, *self.order))
        sample = (
            sample.limit(min(_RANGES_PER_TASK * task_count, _MAX_RANGES))
            .select(sort_key)
            .collect()
        )
        literals = (
            f"array({', '.join(f'{part}L' for part in bound)})"
            for (bound,) in sorted(sample)
        )
        bounds = F.expr(f"cast(array({', '.join(literals)}) as array<array<bigint>>)")

        def advance_binary_search(index: Column, step: Column) -> Column:
            return index + F.when(
                F.get(bounds, index + step - 1) <= sort_key, step
            ).otherwise(0)

        step_sizes = F.lit(
            [_MAX_RANGES >> shift for shift in range(_MAX_RANGES.bit_length())]
        )
        range_index = F.reduce(step_sizes, F.lit(0), advance_binary_search)
        return df.withColumn(
            "_range", F.when(self.is_crowded, range_index).otherwise(0)
        )

    def _summaries(self, df: DataFrame, *aggs: Column) -> DataFrame:
        """Aggregate each segment of the skewed keys.

        Without skewed keys the result is statically empty, so the optimizer removes joins to it.
        """
        return df.filter(self._crowded).groupBy(*self._segment).agg(*aggs)

    @property
    def _crowded(self) -> Column:
        return F.lit(False) if self.is_crowded is None else self.is_crowded

    @property
    def _segment(self) -> list[str]:
        return [*self.keys, "_range"]

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._segment).orderBy(*self.order)

    @property
    def _earlier(self) -> WindowSpec:
        return _preceding(Window.partitionBy(*self.keys).orderBy("_range"))

    @property
    def _later(self) -> WindowSpec:
        return _preceding(Window.partitionBy(*self.keys).orderBy(F.desc("_range")))


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
