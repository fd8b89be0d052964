"""Helpers for comparing corpus job output with DuckDB reference queries."""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows


def assert_has_sql_rows(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.sql(f"create table documents as from '{data_dir}/documents.parquet'")
        expected = connection.sql(sql)
        assert_same_rows(df.select(*expected.columns), expected.fetchall())


def assert_no_python_or_cartesian(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow", "Cartesian"))
