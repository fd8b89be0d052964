"""Adapter for stored economic indicator responses: overlapping arrays of date and value strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import MACRO_INDICATORS
from tarnhouse.functions.columns import named_struct
from tarnhouse.functions.json_values import JSON_ARRAY, as_string, with_parsed_json
from tarnhouse.functions.keys import compute_record_hash
from tarnhouse.functions.numeric import parse_plain_decimal
from tarnhouse.functions.temporal import format_iso_timestamp, parse_day_first_date
from tarnhouse.jobs import job
from tarnhouse.lakehouse import Lakehouse
from tarnhouse.operators.joins import union_all
from tarnhouse.operators.latest import latest_by_key
from tarnhouse.operators.timelines import Timelines, detect_skewed_keys
from tarnhouse.sources.adapter import (
    WHOLE_INPUT,
    write_batch,
    deduplicate_responses,
    read_adapter_state,
    read_landed_records,
    materialize_parsed,
    to_raw_records,
    response_reject_reason,
)
from tarnhouse.sources.inputs import load
from tarnhouse.storage.shared import materialize, work_scope

ADAPTER = "indicator_service"
POINT_KEY = ("series_id", "metric_date")
RESPONSE_ORDER = ("fetched_at", "response_id")


def validate_elements(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per array element, plus one row per invalid response.

    `reason` is null for a valid point: an element with a valid day-first date and a decimal string.
    """
    items, item = F.col("items"), F.col("item")
    parsed_point = named_struct(
        metric_date=parse_day_first_date(F.try_variant_get(item, "$.date", "string")),
        metric_value=parse_plain_decimal(
            as_string(F.try_variant_get(item, "$.value", "variant"))
        ),
    )
    element_reject_reason = F.when(F.col("metric_date").isNull(), "bad_date").when(
        F.col("metric_value").isNull(), "bad_value"
    )
    is_valid = F.col("reason").isNull()
    return (
        with_parsed_json(deduplicate_responses(responses), "items", "body", JSON_ARRAY)
        .withColumn("reason", response_reject_reason(items.isNotNull()))
        .select(
            "series_id",
            *RESPONSE_ORDER,
            "reason",
            F.when(~is_valid, F.col("body")).alias("unusable_body"),
            F.when(is_valid, items).alias("items"),
        )
        .select("*", F.posexplode_outer(items).alias("position", "item"))
        .filter(~is_valid | F.col("position").isNotNull())
        .select("*", F.inline(F.array(parsed_point)))
        .select(
            *POINT_KEY,
            *RESPONSE_ORDER,
            "position",
            "metric_value",
            F.coalesce(F.to_json(item), "unusable_body").alias("original"),
            F.coalesce("reason", element_reject_reason).alias("reason"),
        )
    )


def deduplicate_points(elements: DataFrame) -> DataFrame:
    """Return the last valid point for each date within each response."""
    points = elements.filter(F.col("reason").isNull()).drop("reason")
    return latest_by_key(points, [*POINT_KEY, *RESPONSE_ORDER], ["position"]).drop(
        "position"
    )


def point_timelines(responses: DataFrame) -> Timelines:
    """Build timelines keyed by series and date, ordered by fetch time and response ID."""
    return Timelines(
        POINT_KEY, RESPONSE_ORDER, detect_skewed_keys(responses, "series_id")
    )


def new_revisions(
    points: DataFrame, ingested: DataFrame, timelines: Timelines
) -> DataFrame:
    """Return the points that add or change a date's value, using `ingested` as prior history."""
    new_points = points.join(ingested, [*POINT_KEY, *RESPONSE_ORDER], "anti")
    previous_points = ingested.join(points.select(*POINT_KEY), list(POINT_KEY), "semi")
    history = union_all([new_points.withColumn("is_new", F.lit(True)), previous_points])
    return (
        timelines.collapse_runs(history, ["metric_value"])
        .filter("is_new")
        .select(points.columns)
    )


def revision_records(revisions: DataFrame) -> DataFrame:
    indicator = F.concat(F.lit("series_"), F.col("series_id").cast("string"))
    observed_at = F.col("metric_date").cast("timestamp_ntz")
    payload = named_struct(
        indicator=indicator,
        value=F.col("metric_value"),
        observed_at=format_iso_timestamp(observed_at),
        response_id=F.col("response_id"),
        element=F.try_parse_json("original"),
    )
    return to_raw_records(
        revisions,
        source=F.lit(ADAPTER),
        dataset=F.lit(MACRO_INDICATORS),
        loaded_at=F.col("fetched_at"),
        record_hash=compute_record_hash(F.lit(ADAPTER), *POINT_KEY),
        raw_payload=F.to_json(payload),
        observed_at=observed_at,
        metric_name=indicator,
        location_name=F.lit(None).cast("string"),
    )


def ingest_indicators(lake: Lakehouse, responses: DataFrame, batch: str) -> DataFrame:
    """Ingest new and revised points, quarantine invalid responses and elements, and count both.

    Ingested points are tracked in the adapter state, so responses may come in batches of any size.
    """
    with work_scope(lake.spark):
        elements = materialize_parsed(validate_elements(responses))
        points = deduplicate_points(elements)
        previous_state = read_adapter_state(
            lake, ADAPTER, batch, like=points.drop("original")
        )
        revisions = materialize(
            new_revisions(points, previous_state, point_timelines(responses))
        )
        records = revision_records(revisions)
        batch_state = revisions.drop("original")
        rejected = elements.filter(F.col("reason").isNotNull()).drop(
            "metric_date", "metric_value"
        )
        return write_batch(
            lake, ADAPTER, batch, records, rejected, remembered=batch_state
        )


@job
def indicator_adapter_ingest(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest only the new and revised points from overlapping series responses, and return them."""
    lake = lake or Lakehouse.scratch(spark)
    ingest_indicators(lake, load(spark, data_dir, "indicator_responses"), WHOLE_INPUT)
    return read_landed_records(lake, ADAPTER, WHOLE_INPUT)
