import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tarnhouse import Lakehouse
from tarnhouse.storage.files import Folder
from tarnhouse.storage.journal import ConcurrentWriteError, Journal
from tarnhouse.storage.shared import materialize, get_checkpoint_dir, work_scope
from tarnhouse.storage.tables import RowCountError, TableNotPublishedError
from tests.compare import assert_same_rows
from tests.records import event, with_task_failure, make_df, raw


@pytest.fixture
def table(lake):
    return lake.table("silver", "things")


def things(*rows):
    return make_df("part string, n int", *rows)


def test_replace_overwrites_rows_and_schema_under_the_same_table_name(spark, table):
    for df in (
        things(("a", 1)),
        things(("b", 2), ("c", 3)),
        make_df("other double", (1.5,)),
    ):
        table.replace(df)
        published_df = spark.table(table.name.qualified)
        assert published_df.dtypes == df.dtypes
        assert_same_rows(published_df, df)
    assert [version.row_count for version in table.versions()] == [1, 2, 1]


def test_time_travel_reads_earlier_versions(table):
    first_version = table.replace(things(("a", 1)))
    table.replace(things(("b", 2)))
    assert_same_rows(table.read_version(first_version), [("a", 1)])
    assert_same_rows(
        table.read_as_of(datetime.fromisoformat(first_version.written_at)), [("a", 1)]
    )
    with pytest.raises(TableNotPublishedError):
        table.read_as_of(datetime(2000, 1, 1))


def test_failed_publish_leaves_table_and_history_unchanged(table):
    table.replace(things(("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(with_task_failure(things(("b", 2))))
    with pytest.raises(RowCountError):
        table.replace(things(("b", 2)), expected_rows=2)
    assert_same_rows(table.read(), [("a", 1)])
    assert len(table.versions()) == 1


def test_task_retries_do_not_duplicate_rows(spark, lake, table):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            yield batch

    flaky_df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert (
        table.replace(flaky_df).row_count == table.read().distinct().count() == 100_000
    )
    raw_df = flaky_df.selectExpr(
        "'s' as source",
        "'d' as dataset",
        "date '2025-03-09' as ingestion_date",
        "id as record_hash",
    )
    assert (
        lake.raw.append(raw_df)
        == lake.raw.read().count()
        == table.read().count()
        == 100_000
    )


def test_attach_restores_catalog_tables_from_storage(spark, lake, table):
    table.replace(things(("a", 1)))
    spark.sql(f"DROP NAMESPACE {lake.namespace('silver')} CASCADE")
    lake.reopened().attach()
    assert_same_rows(spark.table(table.name.qualified), [("a", 1)])


def test_replaces_only_specified_partitions(table):
    special_chars = "a/b='${c}' %20\\*"
    first_version = table.replace_partitions(
        things(("", 1), ("0042", 2), (special_chars, 3), ("gone", 4)),
        "part",
        None,
        base=None,
    )
    second_version = table.replace_partitions(
        things((special_chars, 5)), "part", [special_chars, "gone"], base=first_version
    )
    assert_same_rows(table.read(), [("", 1), ("0042", 2), (special_chars, 5)])
    assert_same_rows(
        table.read_version(second_version, ["", special_chars]),
        [("", 1), (special_chars, 5)],
    )
    assert second_version.row_count == 3
    assert len(first_version.folders.keys() & second_version.folders.keys()) == 2
    assert len(table.expirable_folders(keep_versions=1)) == 2
    assert table.expirable_folders(keep_versions=2) == []


def test_upserts_are_merged_on_read_until_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("tarnhouse.storage.tables._MAX_PENDING_FOLDERS", 2)
    expected = {str(n): n for n in range(17)} | {None: 0}
    table.replace(things(*expected.items()))
    for i in range(5):
        key = [None, "0"][i % 2]
        table.upsert(things((key, -i)), ["part"], make_df("part string", (str(i),)))
        expected = {k: n for k, n in expected.items() if k != str(i)} | {key: -i}
        assert_same_rows(spark.table(table.name.qualified), expected.items())
        assert table.current().row_count == len(expected)
    assert [len(version.pending) for version in table.versions()] == [0, 1, 2, 1, 2, 0]


def test_rejects_rows_outside_specified_partitions(table):
    base_version = table.put(make_df("n int", (1,)), "part", "a")
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(
            make_df("n int, part string", (2, "a")), "part", ["b"], base=base_version
        )


def test_rejects_write_based_on_stale_version(table):
    base_version = table.replace_partitions(things(("a", 1)), "part", None, base=None)
    table.replace_partitions(things(("b", 2)), "part", ["b"], base=base_version)
    with pytest.raises(ConcurrentWriteError):
        table.replace_partitions(things(("c", 3)), "part", ["c"], base=base_version)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_replace_does_not_drop_table_created_outside_lakehouse(spark, lake, table):
    spark.sql(f"CREATE NAMESPACE {lake.namespace('silver')}")
    things(("theirs", 1)).write.saveAsTable(table.name.qualified)
    with pytest.raises(ValueError, match="didn't make"):
        table.replace(things(("ours", 2)))
    assert_same_rows(spark.table(table.name.qualified), [("theirs", 1)])


def test_supports_orc_format(spark, tmp_path):
    lake = Lakehouse(
        spark, str(tmp_path / "with space"), table_format="orc", prefix="orc_"
    )
    assert_same_rows(lake.publish("silver", "events", raw(event("a"))), [event("a")])
    assert list(tmp_path.rglob("*.orc"))


@pytest.mark.parametrize("catalog", [None, "", "unknown"])
def test_lakehouse_requires_configured_catalog(spark, tmp_path, catalog):
    with pytest.raises(ValueError, match="catalog"):
        Lakehouse(spark, str(tmp_path), catalog=catalog)


def test_supports_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./lake", tmp_path.as_uri()
    )
    lake = Lakehouse(spark, "viewfs://remote/lake", prefix="remote_")
    lake.raw.publish(raw(event("a")), "batch")
    lake.raw.publish(raw(event("b")), "batch")
    assert_same_rows(
        lake.publish("silver", "events", lake.reopened().raw.read()), [event("b")]
    )

    journal = Journal(Folder(spark, "viewfs://remote/lake/notes"))
    journal.append({"by": "first"}, after=0)
    with pytest.raises(ConcurrentWriteError):
        journal.append({"by": "second"}, after=0)
    assert [
        json.loads(path.read_text())["by"]
        for path in (tmp_path / "notes").glob("[!.]*")
    ] == ["first"]


def test_materialized_files_stay_in_checkpoint_dir_until_scope_exits(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_data_dir(materialize(things(("a", 1))))
    with work_scope(spark):
        scoped_dir = get_data_dir(materialize(things(("b", 2))))
    assert (
        unscoped_dir.parent
        == scoped_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_can_republish_table_with_name_matching_redaction_pattern(spark, lake):
    for row_count in (1, 2):
        table = lake.reopened().table("metadata", "hourly_tokens")
        table.replace(spark.range(row_count))
    assert spark.table(table.name.qualified).count() == 2
