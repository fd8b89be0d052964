"""Test the physical plan properties required to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tarnhouse.jobs import all_jobs
from tarnhouse.models.gold import environment_city_daily
from tarnhouse.models.silver import observations_from_raw, silver_metric_observations
from tarnhouse.models.staging import register_staging_views
from tarnhouse.operators.joins import join_null_safe
from tarnhouse.session import scoped_setting
from tarnhouse.sources.inputs import load_raw
from tests.records import event, raw, list_raw_files

REPORTS = """
    approx_heavy_keys approx_metric_quantiles feed_volume_alerts macro_monthly_change
    macro_point_in_time not_null_failures payload_replay_audit raw_column_profile
    raw_duplicate_volume run_failure_incidents snapshot_expiry_plan strongest_quakes_daily
    temperature_hourly_gap_fill temperature_rolling_baseline weather_source_agreement
""".split()


def get_executed_plan(df) -> str:
    with scoped_setting(df.sparkSession, "spark.sql.maxMetadataStringLength", 10_000):
        return df._jdf.queryExecution().executedPlan().toString()


def test_staging_uses_single_shuffle_with_partial_aggregation(spark, sample_dir):
    plan = get_executed_plan(register_staging_views(load_raw(spark, sample_dir)))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan


def test_observations_prune_payload_column(spark, sample_dir):
    assert "raw_payload" not in get_executed_plan(
        observations_from_raw(load_raw(spark, sample_dir))
    )


def test_mart_pushes_down_predicates_to_silver_scan(spark, sample_dir):
    plan = get_executed_plan(
        environment_city_daily(silver_metric_observations(spark, sample_dir))
    )
    assert "EqualTo(dataset,weather_sample)" in plan
    assert "EqualTo(metric_name,temperature_celsius)" in plan
    assert plan.count("Exchange") == 1 and "record_hash" not in plan


def test_payload_is_parsed_once(spark, sample_dir):
    assert (
        get_executed_plan(all_jobs()["payload_replay_audit"](spark, sample_dir)).count(
            "parseJson"
        )
        == 1
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_cross_join_python_udf_or_global_window(
    spark, sample_dir, name
):
    plan = get_executed_plan(all_jobs()[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_join_to_group_totals_splits_skewed_partition(spark, many_small_tasks):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 > 0, null, id)")
    )
    joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"]).agg(
        F.sum(F.col("id") * F.col("count"))
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_skewed_raw_partition_is_written_by_multiple_tasks(
    spark, lake, many_small_tasks
):
    template = raw(event("a")).first().asDict()
    df = spark.range(20_000, numPartitions=8).withColumns(
        {name: F.lit(value) for name, value in template.items()}
    )
    lake.raw.append(df.withColumn("record_hash", F.md5(F.col("id").cast("string"))))
    assert len(list_raw_files(lake)) >= 4


@pytest.mark.parametrize(
    "name",
    ["silver_weather_hourly", "silver_macro_indicators", "weather_adapter_ingest"],
)
def test_json_body_is_parsed_once_across_all_job_writes(
    spark, odd_dir, monkeypatch, name
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write

    def capture_write_plan(df):
        plans.append(get_executed_plan(df))
        return original_write.fget(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write_plan))
    all_jobs()[name](spark, odd_dir)
    assert len(plans) > 2 and "".join(plans).count("parseJson") == 1
