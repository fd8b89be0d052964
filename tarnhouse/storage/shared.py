"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarnhouse.storage.files import Folder, escape_glob, unique_name

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Names of the directories created by `materialize` within the innermost `work_scope`.
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnhouse-"))
    return sc.getCheckpointDir()


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit. DataFrames that depend on it become invalid."""
    temp_dirs: list[str] = []
    token = _scoped_paths.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for name in temp_dirs:
            Folder(spark, get_checkpoint_dir(spark)).discard_own(name)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, optionally in another session.

    This truncates lineage, avoids recomputation across branches, and gives the optimizer accurate
    size statistics, so that it broadcasts the result only if it is small.
    """
    spark = spark or rows.sparkSession
    name = f"rows-{unique_name()}"
    path = f"{get_checkpoint_dir(spark)}/{name}"
    if (temp_dirs := _scoped_paths.get()) is not None:
        temp_dirs.append(name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_measured(
    rows: DataFrame, measure: Column | None = None, spark: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate (row count by default) in the same pass."""
    observation = Observation()
    measure = F.count("*") if measure is None else measure
    materialized_df = materialize(
        rows.observe(observation, measure.alias("measure")), spark
    )
    return materialized_df, observation.get["measure"]
