"""Matching of feed location names to the gazetteer, and rollups over its place hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.analytics.weather import load_temperatures
from tarnhouse.functions.temporal import cast_to_date
from tarnhouse.functions.text import standard_name
from tarnhouse.jobs import job
from tarnhouse.lakehouse import SILVER, Lakehouse, publish
from tarnhouse.operators.joins import join_null_safe
from tarnhouse.operators.subtrees import subtree_totals
from tarnhouse.sources.inputs import load, load_raw


def build_location_mapping(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Map each location name to its normalized form and the matching place with the lowest id."""
    location_names = (
        raw.filter(F.col("location_name").isNotNull())
        .groupBy("location_name")
        .agg(F.count("*").alias("rows_count"))
        .select(
            "location_name",
            standard_name(F.col("location_name")).alias("standard_name"),
            "rows_count",
        )
    )
    place_lookup = (
        places.withColumn("standard_name", standard_name(F.col("place_name")))
        .groupBy(F.nullif("standard_name", F.lit("")).alias("standard_name"))
        .agg(
            F.count("*").alias("matches_count"),
            F.min("place_id").alias("place_id"),
            F.min_by("place_name", "place_id").alias("place_name"),
        )
    )
    mapping = join_null_safe(location_names, place_lookup, ["standard_name"], "left")
    return mapping.fillna({"matches_count": 0})


def aggregate_temperatures_by_place(
    readings: DataFrame, places: DataFrame
) -> DataFrame:
    """Aggregate monthly temperatures for each city and all its ancestors in the place hierarchy.

    Readings are pre-aggregated to one row per city and month before the rollup. If several cities
    share a name, their readings are assigned to the lowest `place_id`.
    """
    cities = (
        places.filter(F.col("kind") == "city")
        .groupBy(F.col("place_name").alias("location_name"))
        .agg(F.min("place_id").alias("node"))
    )
    month = F.trunc(cast_to_date("observed_at"), "month").alias("month_start")
    monthly_stats = (
        readings.groupBy("location_name", month)
        .agg(
            F.lit(1).alias("cities_count"),
            F.count("*").alias("observations_count"),
            F.sum("celsius").alias("sum_celsius"),
            F.min("celsius").alias("min_celsius"),
            F.max("celsius").alias("max_celsius"),
        )
        .join(cities, "location_name")
    )
    edges = places.select(
        F.col("place_id").alias("node"), F.col("parent_id").alias("parent")
    )
    sum_aggs = dict.fromkeys(
        ["cities_count", "observations_count", "sum_celsius"], F.sum
    )
    min_max_aggs = {"min_celsius": F.min, "max_celsius": F.max}
    totals = subtree_totals(
        monthly_stats, edges, ["month_start"], sum_aggs | min_max_aggs
    )
    return totals.join(places, F.col("node") == F.col("place_id")).select(
        "place_id",
        "month_start",
        "place_name",
        "kind",
        "cities_count",
        "observations_count",
        (F.col("sum_celsius") / F.col("observations_count")).alias("avg_celsius"),
        *min_max_aggs,
    )


@job
def location_name_standardization(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the mapping from location names to places, ignoring case, accents and whitespace."""
    mapping = build_location_mapping(
        load_raw(spark, data_dir), load(spark, data_dir, "places")
    )
    return publish(mapping, SILVER, "location_names", lake)


@job
def place_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly city temperatures to districts, provinces and regions."""
    return aggregate_temperatures_by_place(
        load_temperatures(spark, data_dir), load(spark, data_dir, "places")
    )
