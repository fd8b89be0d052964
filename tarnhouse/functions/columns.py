"""Helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*alias_columns(fields))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def any_null(column_names: Iterable[str]) -> Column:
    return F.expr(" or ".join(f"`{name}` is null" for name in column_names))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression, such as a parse, so it is evaluated once per row.

    Predicate pushdown inlines a projected expression everywhere the filter references it.
    A generator acts as an optimization barrier and prevents this.
    """
    return F.explode(F.array(expr))
