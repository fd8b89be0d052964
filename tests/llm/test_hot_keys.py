import pytest
from pyspark.sql import functions as F

from tarnhouse.llm.exact_dedup import find_exact_duplicates
from tarnhouse.llm.hot_keys import join_salted
from tarnhouse.llm.html_extraction import extract_articles
from tarnhouse.session import overridden_setting, scoped_setting
from tests.compare import assert_same_rows

TASKS = 16


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE and automatic broadcast joins so Spark does not mitigate skew itself."""
    with (
        overridden_setting(spark, "spark.sql.adaptive.enabled", "false"),
        overridden_setting(spark, "spark.sql.shuffle.partitions", TASKS),
        scoped_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


def largest_task_share(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
    return max(size for _, size in partition_sizes) / sum(
        size for _, size in partition_sizes
    )


@pytest.mark.parametrize("how, may_broadcast", [("inner", True), ("left", False)])
def test_salted_join_matches_regular_join_and_spreads_hot_and_null_keys(
    spark, plain_shuffles, how, may_broadcast
):
    key_expr = "case id % 3 when 0 then 7 when 1 then null else id end as key"
    skewed_df = spark.range(3000).selectExpr("id", key_expr)
    lookup_df = spark.range(2500).selectExpr("id as key", "-id as value")
    joined_df = join_salted(skewed_df, lookup_df, "key", "id", how, may_broadcast)
    assert_same_rows(
        joined_df,
        [tuple(row) for row in skewed_df.join(lookup_df, "key", how).collect()],
    )
    assert largest_task_share(joined_df) < 0.25


def test_exact_dedup_avoids_skew_when_half_of_rows_are_duplicates(
    spark, plain_shuffles
):
    documents_df = spark.range(2000).selectExpr(
        "id as doc_id", "string(id % 2 * id) as text"
    )
    assert largest_task_share(find_exact_duplicates(documents_df)) < 0.25


def test_article_extraction_avoids_skew_when_half_of_pages_share_a_host(
    spark, plain_shuffles
):
    pages_df = spark.range(1000).selectExpr(
        "id as page_id",
        "concat('//h', id % 2 * id, '.example/') as url",
        "'<p>Text' as html",
    )
    assert largest_task_share(extract_articles(pages_df)) < 0.25
