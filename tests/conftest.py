import os
import uuid
from contextlib import ExitStack, contextmanager

import pytest
from hypothesis import Phase, settings
from pyspark.sql import SparkSession

from tarnhouse import Lakehouse, build_session
from tarnhouse.session import scoped_setting
from tarnhouse.storage.raw_zone import RawZone
from tests import odd_tables

# Every example is a Spark job, so shrinking a failure would take minutes.
settings.register_profile(
    "spark", deadline=None, database=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        # Retry failed tasks once to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"), prefix=f"test_{uuid.uuid4().hex}_")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(folder)
    return str(folder)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_small_tasks(spark):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
    }
    with ExitStack() as stack:
        for key, value in conf_overrides.items():
            stack.enter_context(scoped_setting(spark, key, value))
        yield


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects a failure between writing and committing Raw files."""

    def fail_commit(*args, **kwargs):
        raise ConnectionError("power cut")

    @contextmanager
    def inject_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(RawZone, "_commit", fail_commit)
            yield

    return inject_commit_failure
