"""Run the not-null and uniqueness checks declared by models, and find their violations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import any_null
from tarnhouse.lakehouse import Lakehouse
from tarnhouse.models.model import Model
from tarnhouse.models.selection import ALL_MODELS
from tarnhouse.operators.joins import union_all
from tarnhouse.operators.screens import build_duplicate_filter
from tarnhouse.session import run_in_parallel, create_local_dataframe

# Metadata table that stores the check results of every run.
RESULTS_TABLE = "quality_results"
LAYERS = tuple(dict.fromkeys(model.layer for model in ALL_MODELS))


class CheckResult(NamedTuple):
    layer: str
    model: str
    column_name: str
    check_name: str
    failures: int

    def __str__(self) -> str:
        return f"{self.check_name} on {self.model}.{self.column_name}: {self.failures} failures"


@dataclass(frozen=True)
class CheckReport:
    """Data quality report with one result per declared check."""

    results: tuple[CheckResult, ...]

    @property
    def failed(self) -> list[CheckResult]:
        return [result for result in self.results if result.failures]

    @property
    def passed(self) -> bool:
        return not self.failed

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = """layer string, model string, column_name string, check_name string,
                    failures bigint, passed boolean"""
        rows = [(*result, not result.failures) for result in self.results]
        return create_local_dataframe(spark, rows, schema)


def find_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in `columns`, with that column's name in `column_name`."""
    null_names = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in columns))
    )
    return df.filter(any_null(columns)).withColumn("column_name", F.explode(null_names))


def find_duplicate_values(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return a column's duplicate non-null values, with their counts in `occurrences`."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*within, F.col(column).alias("repeated_value"))
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def failure_counts(
    rows: DataFrame, model: Model, within: Sequence[str] = ()
) -> DataFrame:
    """Count the `failures` (null rows or duplicated values) for each of a model's checks.

    With `within`, checks run per group of those columns; groups without failures may be omitted.
    All not-null checks share one scan, whose filter lets Parquet skip row groups without nulls.
    Uniqueness checks prefilter on duplicate short hashes before comparing full values.
    """

    def count_failures(
        df: DataFrame, check_name: str, agg_exprs: dict[str, str]
    ) -> DataFrame:
        map_args = ", ".join(
            f"'{name}', {agg_expr}" for name, agg_expr in agg_exprs.items()
        )
        counts_df = df.groupBy(*within).agg(F.expr(f"map({map_args}) as by_column"))
        return counts_df.selectExpr(
            *within,
            f"'{model.layer}' as layer",
            f"'{model.name}' as model",
            f"'{check_name}' as check_name",
            "explode(by_column) as (column_name, failures)",
        )

    count_dfs = []
    for name in model.unique:
        candidates_df = build_duplicate_filter(rows, [*within, name]).caught(rows)
        count_dfs.append(
            count_failures(
                find_duplicate_values(candidates_df, name, within),
                "unique",
                {name: "count(*)"},
            )
        )
    if model.not_null:
        null_counts = {name: f"count_if(`{name}` is null)" for name in model.not_null}
        count_dfs.append(
            count_failures(
                rows.filter(any_null(model.not_null)), "not_null", null_counts
            )
        )
    return union_all(count_dfs)


def check_models(lake: Lakehouse, models: Iterable[Model]) -> CheckReport:
    """Run all checks on the published models in parallel, continuing past failed checks."""
    checks = [partial(failure_counts, model.read(lake), model) for model in models]
    counts_df = union_all(run_in_parallel(lake.spark, checks))
    return CheckReport(
        tuple(CheckResult(**row.asDict()) for row in counts_df.collect())
    )


def check_layers(lake: Lakehouse, *layers: str) -> CheckReport:
    """Run the checks for the given layers, defaulting to all layers."""
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(
            f"No checks are declared for {sorted(unknown)}; choose from {LAYERS}"
        )
    return check_models(
        lake, [model for model in ALL_MODELS if model.layer in (layers or LAYERS)]
    )
