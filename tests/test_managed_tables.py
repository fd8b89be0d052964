"""Test catalog-managed tables with fake writers, since the Iceberg runtime isn't installed."""

import pytest
from pyspark.sql import functions as F

from tarnhouse import Lakehouse
from tarnhouse.models.silver import SOURCE_EVENTS
from tarnhouse.plans.daily_run import run_daily
from tarnhouse.storage.shared import materialize
from tarnhouse.storage.tables import RowCountError
from tests.compare import assert_same_rows
from tests.records import event, raw


class FakeCatalogWriter:
    """Emulate a transactional format's `DataFrameWriterV2` writes on ordinary managed tables."""

    def __init__(self, df, table_name):
        self.rows, self.name = df, table_name

    def using(self, table_format):
        assert table_format == "iceberg"
        return self

    def partitionedBy(self, column):
        return self

    def createOrReplace(self):
        materialize(self.rows).write.saveAsTable(self.name, mode="overwrite")

    def overwrite(self, condition):
        retained_df = self.rows.sparkSession.table(self.name).filter(
            ~F.ifnull(condition, F.lit(False))
        )
        self.rows = retained_df.unionByName(self.rows)
        self.createOrReplace()


class FakeMergeWriter:
    """Emulate `MERGE INTO` by removing all matches and inserting source rows that aren't deletes."""

    def __init__(self, source, table_name, condition):
        self.source = source
        self.name = table_name
        self.condition = condition

    def whenMatched(self, condition=None):
        return self

    def delete(self):
        return self

    def update(self, values):
        return self

    def whenNotMatched(self, condition):
        self.entering = self.source.filter(condition)
        return self

    def insert(self, values):
        self.entering = self.entering.select(*values.values())
        return self

    def merge(self):
        unmatched_df = self.source.sparkSession.table(self.name).join(
            self.source, self.condition, "anti"
        )
        FakeCatalogWriter(
            unmatched_df.unionByName(self.entering), self.name
        ).createOrReplace()


@pytest.fixture
def managed(spark, lake, monkeypatch) -> Lakehouse:
    monkeypatch.setattr(
        type(raw()), "writeTo", lambda df, name: FakeCatalogWriter(df, name)
    )
    monkeypatch.setattr(type(raw()), "mergeInto", lambda *args: FakeMergeWriter(*args))
    return Lakehouse(spark, lake.root.path, table_format="iceberg", prefix=lake.prefix)


def test_daily_run_delegates_file_management_to_catalog(managed, tmp_path):
    assert run_daily(managed, "monday", raw(event("a"))).succeeded
    with pytest.raises(RowCountError):
        SOURCE_EVENTS.table(managed).replace(raw(), expected_rows=1)
    assert_same_rows(SOURCE_EVENTS.read(managed), [event("a")])
    assert not list(tmp_path.glob("lake/warehouse/**/*.parquet"))
