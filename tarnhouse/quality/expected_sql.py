"""DuckDB SQL that computes the expected check and audit results from the input tables."""

from collections.abc import Iterable

from tarnhouse.functions.expected_sql import (
    json_field,
    json_number_or_text,
    parse_json,
    json_string,
    utc_time,
)
from tarnhouse.models.expected_sql import (
    CURRENT_RECORDS,
    OBSERVATIONS,
    newest,
    with_models,
)

_REQUIRED = """source dataset ingestion_date loaded_at record_hash raw_payload observed_at
               metric_name metric_value"""
# Maps each table to its unique column and its not-null columns. These are declared independently
# of the models so that a mistake in either definition is caught.
SILVER_CHECKS = {
    "silver_source_events": ("record_hash", _REQUIRED),
    "silver_metric_observations": (
        "observation_id",
        "observation_id source dataset observed_at metric_name metric_value record_hash",
    ),
    "silver_dataset_freshness": (
        None,
        "source dataset latest_observed_at latest_loaded_at records_count unique_records_count",
    ),
}
GOLD_CHECKS = {
    f"gold_{mart}": (f"{mart}_id", f"{mart}_id source dataset {extra_columns}")
    for mart, extra_columns in {
        "environment_city_daily": "metric_date observations_count",
        "earthquake_summary_daily": "event_date events_count",
        "macro_indicators_daily": "metric_date metric_name",
        "feed_health_daily": "health_date records_count",
    }.items()
}
BACKFILL_EVENTS = [
    newest(f"raw_source_events where ingestion_date <= date '{day}'")
    for day in ("2025-03-20", "2025-04-10", "infinity")
]


def union_all(statements: Iterable[str]) -> str:
    return "\nunion all\n".join(f"({statement})" for statement in statements)


def check_results(checks: dict[str, tuple[str | None, str]]) -> str:
    queries = []
    for table, (unique_key, required_columns) in checks.items():
        for column in required_columns.split():
            queries.append(
                f"select '{table}', '{column}', 'not_null', count(*) - count({column}) from {table}"
            )
        if unique_key:
            queries.append(
                f"select '{table}', '{unique_key}', 'unique', count(*) from ({_repeats(table, unique_key)})"
            )
    return f"""select *, failures = 0 as passed
               from ({union_all(queries)}) checks(model, column_name, check_name, failures)"""


def _repeats(table: str, column: str) -> str:
    return f"""
    select '{table}' as model, '{column}' as column_name, {column} as repeated_value,
           count(*) as occurrences
    from {table} where {column} is not null group by all having count(*) > 1
    """


def with_parsed_payload(records_sql: str) -> str:
    """Return SQL that adds the parsed payload as `object` and extracts its `payload_value`."""
    return f"""
    select *, {parse_json("raw_payload", "OBJECT")} as object,
           if(dataset = 'macro_indicator_sample', 'value', metric_name) as value_key,
           {json_field("object", "value_key")} as entry,
           {json_number_or_text("entry")} as payload_value
    from ({records_sql})
    """


SILVER_CHECK_RESULTS = with_models(check_results(SILVER_CHECKS))
GOLD_CHECK_RESULTS = with_models(check_results(GOLD_CHECKS))

_LAYER_CHECKS = {
    "raw_sources": {"generic_raw_contract": ("record_hash", _REQUIRED)},
    "staging": {"stg_raw_source_events": ("record_hash", _REQUIRED)},
    "silver": SILVER_CHECKS,
    "marts": GOLD_CHECKS,
}
ALL_CHECK_RESULTS = with_models(
    """with generic_raw_contract as (from silver_source_events),
            stg_raw_source_events as (from silver_source_events)"""
    + union_all(
        f"select '{layer}' as layer, * from ({check_results(checks)})"
        for layer, checks in _LAYER_CHECKS.items()
    )
)

_CHECKED_RUNS = union_all(
    f"select {run_no} as run_no, * from ({with_models(check_results(SILVER_CHECKS), events)})"
    for run_no, events in enumerate(BACKFILL_EVENTS, start=1)
)
CHECK_RESULTS_TREND = f"""
select *, failures - lag(failures) over (
    partition by model, column_name, check_name order by run_no) as failures_change
from ({_CHECKED_RUNS})
"""

MISSING_VALUES = with_models(
    union_all(
        f"""select record_hash, '{column}' as column_name, source, dataset, ingestion_date
            from silver_source_events where {column} is null"""
        for column in _REQUIRED.split()
    )
)

DUPLICATE_IDS = with_models(
    union_all(
        _repeats(table, unique_key)
        for table, (unique_key, _) in (SILVER_CHECKS | GOLD_CHECKS).items()
        if unique_key
    )
)

DUPLICATE_VOLUME = """
select source, dataset, count(*) as records_count,
       count(distinct record_hash) as unique_records_count,
       count(*) - count(distinct record_hash) as duplicate_records_count,
       count(*) - count(record_hash) as null_hash_count,
       count(*) - count(distinct r) as exact_repeat_count, max(deliveries) as max_deliveries
from (select *, count(record_hash) over (partition by source, dataset, record_hash) as deliveries
      from raw_source_events) r
group by source, dataset
"""


def _profile(column: str, is_string: bool) -> str:
    empty_count = "count(*) filter (v = '')"
    max_length = "max(length(v))"
    return f"""
    select source, dataset, '{column}' as column_name, count(*) as rows_count,
           count(*) - count(v) as null_count, count(distinct v) as distinct_count,
           max(sharing) as top_value_count, {empty_count if is_string else "null::bigint"} as empty_count,
           {max_length if is_string else "null::bigint"} as max_length
    from (select source, dataset, {column} as v,
                 count({column}) over (partition by source, dataset, {column}) as sharing
          from raw_source_events)
    group by source, dataset
    """


COLUMN_PROFILE = union_all(
    [
        _profile(name, True)
        for name in ("record_hash", "raw_payload", "metric_name", "location_name")
    ]
    + [_profile(name, False) for name in ("loaded_at", "observed_at", "metric_value")]
)

REPLAY_AUDIT = f"""
select record_hash, source, dataset, payload_value, {utc_time("time_text")} as payload_observed_at,
       case when object is null then 'unreadable'
            when payload_value is null or payload_observed_at is null then 'incomplete'
            when metric_value is distinct from payload_value then 'value_differs'
            when observed_at is distinct from payload_observed_at then 'time_differs'
            else 'consistent' end as verdict
from (select *, {json_string(json_field("object", "'observed_at'"))} as time_text
      from ({with_parsed_payload(CURRENT_RECORDS)}))
"""

PAYLOAD_FIELDS = f"""
with payloads as (
    select *, row_number() over () as payload_no,
           count(*) over (partition by source, dataset) as feed_payloads
    from (select *, {parse_json("raw_payload", "OBJECT")} as object from raw_source_events)
    where object is not null
), entries as (
    select *, unnest(json_keys(object)) as field_name, unnest(json_type(object, '$.*')) as kind,
           generate_subscripts(json_keys(object), 1) as place
    from payloads
), last_entries as (
    from entries qualify place = max(place) over (partition by payload_no, field_name)
)
select source, dataset, field_name,
       case when kind = 'VARCHAR' then 'string'
            when kind in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
            else lower(kind) end as json_type,
       count(*) as rows_count, min(ingestion_date) as first_ingestion_date,
       max(ingestion_date) as latest_ingestion_date, count(*) / max(feed_payloads) as row_share
from last_entries group by all
"""

RANGE_VERDICT_COUNTS = f"""
select source, dataset, metric_name, has_rule, count(*) as observations_count,
       count(*) filter (verdict is null) as valid_count,
       count(*) filter (verdict = 'not_finite') as not_finite_count,
       count(*) filter (verdict = 'too_low') as too_low_count,
       count(*) filter (verdict = 'too_high') as too_high_count
from (
    select o.*, r.metric_name is not null as has_rule,
           case when not isfinite(metric_value) then 'not_finite'
                when metric_value < min_value then 'too_low'
                when metric_value > max_value then 'too_high' end as verdict
    from ({OBSERVATIONS}) o left join metric_rules r on o.metric_name = r.metric_name)
group by all
"""

RECONCILIATION_COUNTS = f"""
select source, dataset, raw_rows, raw_rows - count(fate) as superseded_rows,
       count(fate) as silver_rows, count(*) filter (fate = 'incomplete') as incomplete_rows,
       count(*) filter (fate = 'unrouted') as unrouted_rows,
       count(*) filter (fate = 'mart') as mart_rows
from (select source, dataset, count(*) as raw_rows from raw_source_events group by all)
left join (
    select source, dataset,
           case when metric_name is null or metric_value is null or observed_at is null
                    then 'incomplete'
                when dataset = 'macro_indicator_sample'
                  or (dataset = 'weather_sample' and metric_name = 'temperature_celsius')
                  or (dataset = 'earthquake_sample' and metric_name = 'magnitude') then 'mart'
                else 'unrouted' end as fate
    from ({CURRENT_RECORDS})) using (source, dataset)
group by source, dataset, raw_rows
"""

_DATE_COLUMNS = {
    "silver_dataset_freshness": "latest_ingestion_date",
    "gold_environment_city_daily": "metric_date",
    "gold_earthquake_summary_daily": "event_date",
    "gold_macro_indicators_daily": "metric_date",
    "gold_feed_health_daily": "health_date",
}


def _offending_feeds(step: str, checks: dict[str, tuple[str | None, str]]) -> str:
    check_specs = []
    for table, (unique_key, required_columns) in checks.items():
        check_specs += [
            (table, name, "not_null", f"{name} is null")
            for name in required_columns.split()
        ]
        if unique_key:
            check_specs += [
                (
                    table,
                    unique_key,
                    "unique",
                    f"count({unique_key}) over (partition by {unique_key}) > 1",
                )
            ]
    return union_all(
        f"""select '{step}' as step_name, '{table}' as model, '{column}' as column_name,
                   '{check}' as check_name, source, dataset, count(day) as offending_rows,
                   count(*) as feed_rows, min(day) as first_day, max(day) as last_day
            from (select *, if({failure_condition}, {_DATE_COLUMNS.get(table, "ingestion_date")}, null) as day
                  from {table})
            group by source, dataset having count(day) > 0"""
        for table, column, check, failure_condition in check_specs
    )


OFFENDING_FEEDS = with_models(f"""
with in_silver as ({_offending_feeds("test_silver", SILVER_CHECKS)})
from in_silver
union all
from ({_offending_feeds("test_gold", GOLD_CHECKS)}) where not exists (from in_silver)
""")
