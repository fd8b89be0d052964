"""Earthquake analytics: daily rankings, city exposure, entity resolution and sequence detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import alias_columns, named_struct
from tarnhouse.functions.geo import chord_km, great_circle_km, is_located, position
from tarnhouse.functions.numeric import is_finite
from tarnhouse.functions.temporal import HOUR, cast_to_date, epoch_micros
from tarnhouse.jobs import job
from tarnhouse.models.gold import earthquake_summary_daily
from tarnhouse.models.silver import observations_from_raw
from tarnhouse.models.typed import get_active_events
from tarnhouse.operators.chains import Neighbourhood, with_connected_clusters
from tarnhouse.operators.components import connected_components
from tarnhouse.operators.joins import join_null_safe
from tarnhouse.operators.nearby import summarize_nearby
from tarnhouse.sources.inputs import load, load_raw
from tarnhouse.storage.shared import materialize

PLAUSIBLE_MAGNITUDES = (-2, 10)


def get_strongest_per_day(observations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the strongest quakes per source and day. Each task shuffles only its local `top_n`."""
    quakes = observations.filter(
        earthquake_summary_daily.takes()
        & F.col("metric_value").between(*PLAUSIBLE_MAGNITUDES)
    ).withColumns(
        {"event_date": cast_to_date("observed_at"), "magnitude": F.col("metric_value")}
    )
    rank_window = Window.partitionBy("source", "event_date").orderBy(
        F.desc("magnitude"), "observed_at", "record_hash"
    )
    return (
        quakes.withColumn("day_rank", F.row_number().over(rank_window))
        .filter(F.col("day_rank") <= top_n)
        .select(
            "source",
            "event_date",
            "day_rank",
            "record_hash",
            "observed_at",
            "location_name",
            "magnitude",
        )
    )


def get_located_events(reports: DataFrame) -> DataFrame:
    """Return active events with valid coordinates, setting non-finite `magnitude` to null."""
    events = get_active_events(
        reports, "event_time", "magnitude", "latitude", "longitude"
    )
    magnitude = F.when(is_finite(F.col("magnitude")), F.col("magnitude")).alias(
        "magnitude"
    )
    return events.filter(is_located()).select(
        "event_code", "event_time", magnitude, *alias_columns(position())
    )


def compute_city_exposure(
    reports: DataFrame, places: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Summarize the events within a great-circle radius of each city with valid coordinates."""
    cities = places.filter((F.col("kind") == "city") & is_located())
    nearby_stats = summarize_nearby(
        cities.withColumns(position()),
        "place_id",
        get_located_events(reports),
        chord_km(radius_km),
        ["magnitude", "event_time"],
    )
    return cities.join(nearby_stats, "place_id", "left").select(
        "place_id",
        "place_name",
        F.zeroifnull("points_count").alias("events_count"),
        F.col("magnitude").alias("max_magnitude"),
        great_circle_km(F.col("nearest")).alias("nearest_km"),
        F.col("event_time").alias("latest_event_time"),
    )


def group_linked_events(reports: DataFrame) -> DataFrame:
    """Group linked events into connected components and flag one preferred event per group.

    Links are transitive, even through codes with no active event. Reviewed events are preferred,
    with ties broken by the latest update, then the smallest event code.
    """
    events = materialize(get_active_events(reports, "linked_codes"))
    edges = events.select("event_code", F.explode("linked_codes").alias("linked"))
    components = connected_components(edges.filter("linked != event_code"))
    members = events.join(
        components.toDF("event_code", "component"), "event_code", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "event_code"))
    priority_key = named_struct(
        unreviewed=~F.equal_null("status", F.lit("reviewed")),
        age=-epoch_micros(F.col("updated_at")),
        code=F.col("event_code"),
    )
    groups = members.groupBy("component").agg(
        F.min("event_code").alias("group_code"),
        F.count("*").alias("group_size"),
        F.min(priority_key).alias("preferred"),
    )
    is_preferred = (F.col("event_code") == F.col("preferred.code")).alias(
        "is_preferred"
    )
    return join_null_safe(members, groups, ["component"]).select(
        "event_code", "group_code", "group_size", is_preferred
    )


def detect_sequences(
    reports: DataFrame, radius_km: float = 30, max_gap_hours: int = 24
) -> DataFrame:
    """Cluster events transitively in space and time. Each cluster's strongest is its main shock."""
    events = get_located_events(reports).withColumn(
        "t", epoch_micros(F.col("event_time"))
    )
    clustered = with_connected_clusters(
        events, Neighbourhood(chord_km(radius_km), max_gap_hours * HOUR)
    )
    magnitude_sort_key = F.coalesce(-F.col("magnitude"), F.lit(float("inf")))
    main_shocks = clustered.groupBy("cluster").agg(
        F.min(F.struct(magnitude_sort_key, "event_time", "event_code")).alias("main"),
        F.count("*").alias("sequence_size"),
    )
    role = (
        F.when(F.col("event_code") == F.col("main.event_code"), "main")
        .when(F.col("event_time") < F.col("main.event_time"), "foreshock")
        .otherwise("aftershock")
    )
    return join_null_safe(clustered, main_shocks, ["cluster"]).select(
        "event_code",
        F.col("main.event_code").alias("main_event_code"),
        "sequence_size",
        role.alias("shock_role"),
    )


@job
def strongest_quakes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest earthquakes per source and day."""
    return get_strongest_per_day(observations_from_raw(load_raw(spark, data_dir)))


@job
def quake_city_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count earthquakes within 50 km of each city and report the strongest, nearest and latest."""
    return compute_city_exposure(
        load(spark, data_dir, "quake_reports"), load(spark, data_dir, "places")
    )


@job
def quake_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes different networks assigned to one earthquake to avoid double counting."""
    return group_linked_events(load(spark, data_dir, "quake_reports"))


@job
def quake_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster earthquakes into sequences of foreshocks, a main shock and aftershocks."""
    return detect_sequences(load(spark, data_dir, "quake_reports"))
