"""Materialize pipeline step results to shared storage and clean up their temporary files."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.session import scoped_setting
from tarnhouse.storage.shared import materialize, work_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to storage that survives executor loss, then clean up the shuffle files.

    Arrow batches sent to Python are kept small because each has several copies in off-heap memory.
    """
    spark = rows.sparkSession
    with scoped_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), scoped_setting(
        spark, _ARROW_BATCH_BYTES_CONF, "7m"
    ):
        return materialize(rows)


def materialize_result(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of `build_result` and delete any intermediate results it stored."""
    outer_context = copy_context()
    with work_scope(spark):
        return outer_context.run(store, build_result())


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Mark `rows` as the build side of a shuffle hash join, so the wide side needs no sorting.

    Use for a narrow side with one row per key that grows with the corpus and must not be broadcast.
    """
    return rows.hint("shuffle_hash")
