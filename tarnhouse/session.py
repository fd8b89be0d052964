"""SparkSession setup and utilities."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Threads share the session config, so a scoped setting is unset only when its last scope exits.
_open_scopes: list[tuple[int, str]] = []
_scopes_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a UTC session with adaptive execution, which jobs rely on to split skewed partitions."""
    builder = SparkSession.builder.appName("tarnhouse")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Capturing each expression's Python call site dominates plan construction time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def scoped_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly."""
    scope = (id(spark), key)
    with _scopes_lock:
        is_managed = scope in _open_scopes or spark.conf.get(key, None) is None
        if is_managed:
            spark.conf.set(key, str(value))
            _open_scopes.append(scope)
    try:
        yield
    finally:
        if is_managed:
            with _scopes_lock:
                _open_scopes.remove(scope)
                if scope not in _open_scopes:
                    spark.conf.unset(key)


@contextmanager
def overridden_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_in_parallel(spark: SparkSession, actions: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
