"""Model definition: a named view or table with its upstream dependency, transform and checks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import any_of
from tarnhouse.functions.temporal import cast_to_date, timestamp
from tarnhouse.lakehouse import RAW_SOURCES, STAGING, Lakehouse
from tarnhouse.operators.screens import build_key_filter
from tarnhouse.storage.shared import materialize, work_scope
from tarnhouse.storage.tables import Table, TableVersion

_MAX_DAY_RANGES = 32


@dataclass(frozen=True)
class Model:
    layer: str
    name: str
    # None for the model that reads the Raw zone.
    upstream: Model | None
    transform: Callable[[DataFrame], DataFrame]
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    # Each file is sorted by these columns to enable data skipping when filtering on them.
    sorted_by: tuple[str, ...] = ()
    # The primary key columns and the date column that serves as the model's time dimension.
    key: tuple[str, ...] = ("record_hash",)
    day: str = "ingestion_date"

    @property
    def ancestors(self) -> tuple[Model, ...]:
        return (self.upstream, *self.upstream.ancestors) if self.upstream else ()

    @property
    def is_view(self) -> bool:
        return self.layer in (RAW_SOURCES, STAGING)

    def table(self, lake: Lakehouse) -> Table:
        return lake.table(self.layer, self.name)

    def read(self, lake: Lakehouse) -> DataFrame:
        return lake.spark.table(self.name) if self.is_view else self.table(lake).read()

    def is_published(self, lake: Lakehouse) -> bool:
        return self.table(lake).current() is not None

    def rebuild(
        self, lake: Lakehouse, upstream_df: DataFrame | None = None, **properties
    ) -> TableVersion:
        """Fully refresh the table from `upstream_df`, defaulting to the published upstream model."""
        if upstream_df is None:
            if (
                version := not self.upstream.is_view
                and self.upstream.table(lake).current()
            ):
                properties["reflects"] = version.sequence_no
            upstream_df = self.upstream.read(lake)
        df = self.transform(upstream_df)
        df = df.sortWithinPartitions(*self.sorted_by) if self.sorted_by else df
        return self.table(lake).replace(df, properties=properties)

    def catch_up(self, lake: Lakehouse) -> None:
        """Incrementally refresh the table, recomputing only the keys that changed upstream.

        Each key is recomputed in full because min and max are not invertible, and is deleted when
        it has no rows left. Falls back to a full refresh if change data is unavailable.
        """
        table = self.table(lake)
        upstream_table = self.upstream.table(lake)
        last_applied = (
            current_version := table.current()
        ) and current_version.properties.get("reflects")
        pending = upstream_table.versions(after=last_applied) if last_applied else []
        if not last_applied or not upstream_table.has_changes_of(pending):
            self.rebuild(lake)
        elif pending:
            with work_scope(lake.spark):
                upserts, deletes = self._changes(upstream_table, pending)
                table.upsert(
                    upserts, self.key, deletes, {"reflects": pending[-1].sequence_no}
                )

    def _changes(
        self, upstream_table: Table, pending: list[TableVersion]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows to upsert and delete in order to apply the pending upstream versions."""
        if [version.key for version in pending] == [list(self.key)]:
            # A single upsert on the same key already contains all current rows for its keys.
            added_df, removed_df = upstream_table.read_upsert(pending[0])
            return self.transform(added_df), self.transform(removed_df)
        changed_df = self.transform(upstream_table.read_changes(pending))
        # Downstream aggregates need a record's old values; aggregated rows only need their key.
        changed_df = materialize(
            changed_df
            if self.key == self.upstream.key
            else changed_df.select(*self.key)
        )
        df = upstream_table.read_version(pending[-1])
        if self.day in self.key:
            days = [day for (day,) in changed_df.select(self.day).distinct().collect()]
            df = df.filter(_observed_at_range_filter(days)).withColumn(
                self.day, cast_to_date("observed_at")
            )
            df = df.filter(F.col(self.day).isin(days))
        # False positives are safe: all rows of such a key match, so its result is unchanged.
        return (
            self.transform(build_key_filter(changed_df, self.key).caught(df)),
            changed_df,
        )


def _observed_at_range_filter(days: list[date]) -> Column:
    """Cover `days` with a bounded number of `observed_at` ranges, for Parquet row group pruning."""
    if not days:
        return F.lit(False)
    days = sorted(days)
    gaps = sorted(
        sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[: _MAX_DAY_RANGES - 1]
    )
    first_days = [days[0], *(end for _, end in gaps)]
    last_days = [*(start for start, _ in gaps), days[-1]]
    return any_of(
        F.col("observed_at").between(
            timestamp(first_day), timestamp(f"{last_day} 23:59:59.999999")
        )
        for first_day, last_day in zip(first_days, last_days)
    )
