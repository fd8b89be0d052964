"""K-means clustering of cities by the mean and standard deviation of their temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.analytics.weather import load_temperatures
from tarnhouse.jobs import job
from tarnhouse.lakehouse import METADATA, Lakehouse
from tarnhouse.operators.kmeans import fit_centres, nearest_centre
from tarnhouse.session import create_local_dataframe
from tarnhouse.storage.shared import materialize

CENTRES_TABLE = "climate_cluster_centres"
FEATURES = ("avg_celsius", "stddev_celsius")


def compute_city_climate_features(
    readings: DataFrame, min_readings: int = 20
) -> DataFrame:
    return (
        readings.groupBy("location_name")
        .agg(
            F.avg("celsius").alias("avg_celsius"),
            F.stddev_pop("celsius").alias("stddev_celsius"),
            F.count("*").alias("readings"),
        )
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
    )


def train_climate_clusters(
    lake: Lakehouse, city_features: DataFrame, k: int = 4
) -> None:
    """Fit at most `k` clusters and save their centroids, numbered starting with the coldest."""
    # Round away floating-point summation noise so that ties are broken by city name.
    keyed_features = city_features.withColumn("level", F.round("avg_celsius", 9))
    centroids = fit_centres(keyed_features, FEATURES, ["level", "location_name"], k)
    rows = [
        (cluster_no, *centroid)
        for cluster_no, centroid in enumerate(centroids, start=1)
    ]
    schema = "cluster_no int, avg_celsius double, stddev_celsius double"
    lake.table(METADATA, CENTRES_TABLE).replace(
        create_local_dataframe(lake.spark, rows, schema).coalesce(1)
    )


def assign_climate_clusters(lake: Lakehouse, city_features: DataFrame) -> DataFrame:
    """Add the nearest saved centroid's `cluster_no`, including for cities unseen in training."""
    centroids = sorted(lake.table(METADATA, CENTRES_TABLE).read().collect())
    return city_features.withColumn(
        "cluster_no", nearest_centre(FEATURES, [row[1:] for row in centroids])
    )


@job
def city_climate_clusters(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Group cities into four climate clusters and save the centroids for assigning new cities."""
    lake = lake or Lakehouse.scratch(spark)
    city_features = materialize(
        compute_city_climate_features(load_temperatures(spark, data_dir))
    )
    train_climate_clusters(lake, city_features)
    return assign_climate_clusters(lake, city_features)
