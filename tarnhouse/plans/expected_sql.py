"""Expected results of the rebuild, run, merge and repair jobs, as DuckDB SQL over the inputs."""

from collections.abc import Iterable

from tarnhouse.functions.expected_sql import (
    json_field,
    json_integer,
    parse_json,
    json_string,
)
from tarnhouse.models.expected_sql import (
    CURRENT_RECORDS,
    OBSERVATIONS,
    newest,
    with_models,
)
from tarnhouse.quality.expected_sql import (
    BACKFILL_EVENTS,
    GOLD_CHECKS,
    SILVER_CHECKS,
    check_results,
    with_parsed_payload,
    union_all,
)


def row_counts(tables: Iterable[str]) -> str:
    return union_all(
        f"select '{name}' as table_name, count(*) as row_count from {name}"
        for name in tables
    )


SILVER_SUMMARY = with_models(
    union_all(f"""select '{table}' as table_name, count(*) as row_count,
                   count(distinct (source, dataset)) as datasets_count,
                   max(columns('loaded_at')) as latest_loaded_at
            from {table}""" for table in SILVER_CHECKS)
)

GOLD_SUMMARY = with_models(
    union_all(f"""select '{table}' as table_name, count(*) as row_count,
                   count(distinct {id_column}) as distinct_ids,
                   coalesce(sum(columns('^(observations|events|records)_count')), 0)::bigint
                       as records_covered,
                   max(latest_loaded_at) as latest_loaded_at
            from {table}""" for table, (id_column, _) in GOLD_CHECKS.items())
)

_LAYER_TOTALS = f"""
select (select sum(row_count)::bigint from ({row_counts(SILVER_CHECKS)})) as silver_rows,
       (select count(*) from ({check_results(SILVER_CHECKS)}) where not passed) as silver_failed,
       (select sum(row_count)::bigint from ({row_counts(GOLD_CHECKS)})) as gold_rows,
       (select count(*) from ({check_results(GOLD_CHECKS)}) where not passed) as gold_failed
"""

RUN_STEPS = f"""
with steps as (
    select unnest([1, 2, 3, 4, 5]) as step_no,
           unnest(['land_raw', 'build_silver', 'test_silver', 'build_gold', 'test_gold'])
               as step_name,
           unnest([(select count(*) from raw_source_events), silver_rows, null, gold_rows, null])
               as written,
           unnest([null, null, silver_failed, null, gold_failed]) as failed, silver_failed
    from ({with_models(_LAYER_TOTALS)})
)
select step_no, step_name,
       case when step_no > 3 and silver_failed > 0 then 'upstream_failed'
            when failed > 0 then 'failed' else 'success' end as status,
       if(status = 'upstream_failed', null, written) as rows_written,
       if(status = 'upstream_failed', null, failed) as failed_checks
from steps
"""

RESUMED_RUN_STEPS = f"""
select *, least(step_no, 2) as attempt,
       case when status = 'upstream_failed' then 0 when step_no = 2 then 2 else 1 end
           as starts_count
from ({RUN_STEPS})
"""


def _per_source(checks: dict[str, tuple[str | None, str]]) -> str:
    queries = []
    for table, (unique_key, required_columns) in checks.items():
        conditions = [
            f"count({column}) < count(*)" for column in required_columns.split()
        ]
        conditions += (
            [f"count(distinct {unique_key}) < count({unique_key})"]
            if unique_key
            else []
        )
        failed_checks = " + ".join(f"({condition})::int" for condition in conditions)
        queries.append(
            f"select source, count(*) as n, {failed_checks} as failed from {table} group by source"
        )
    return f"""select source, sum(n)::bigint as n, sum(failed)::bigint as failed
               from ({union_all(queries)}) group by source"""


SOURCE_OUTCOMES = with_models(
    f"""
    select source, raw_rows, silver.n as silver_rows, silver.failed as silver_failed_checks,
           if(silver.failed = 0, ifnull(gold.n, 0), null) as gold_rows,
           if(silver.failed = 0, ifnull(gold.failed, 0), null) as gold_failed_checks,
           case when silver.failed > 0 then 'silver_failed'
                when gold.failed > 0 then 'gold_failed' else 'success' end as outcome
    from (select source, count(*) as raw_rows from raw_source_events group by source)
    join ({_per_source(SILVER_CHECKS)}) silver using (source)
    left join ({_per_source(GOLD_CHECKS)}) gold using (source)
    """,
    newest(per="source, record_hash"),
)


def valid_records(records: str = CURRENT_RECORDS) -> str:
    return f"""
    from ({records}) where columns(* exclude (location_name)) is not null
    qualify 1 = row_number() over (
        partition by concat_ws('||', source, dataset, metric_name, observed_at,
                               ifnull(location_name, ''))
        order by loaded_at desc, record_hash desc)
    """


QUARANTINED_RUN_TABLES = with_models(
    f"""
    select table_name, row_count, count(*) filter (not passed) as failed_checks
    from ({row_counts(SILVER_CHECKS | GOLD_CHECKS)})
    join ({check_results(SILVER_CHECKS | GOLD_CHECKS)}) on model = table_name
    group by all
    union all
    select 'quarantine', count(*) - (select count(*) from silver_source_events), null
    from ({CURRENT_RECORDS})
    """,
    valid_records(),
)

MERGED_EVENTS = f"""
select c.*, 1 + (first_day >= date '2025-04-17')::int + (first_day > date '2025-04-23')::int
                as first_batch
from ({CURRENT_RECORDS}) c
join (select record_hash, min(ingestion_date) as first_day from raw_source_events group by all) f
  on c.record_hash is not distinct from f.record_hash
"""

_REPAIRED = f"""(
    select * replace (if(ingestion_date = date '2025-03-26', coalesce(payload_value, metric_value),
                         metric_value) as metric_value),
           r.metric_value as old_value
    from ({with_parsed_payload("from raw_source_events")}) r
)"""
_OBSERVATIONS_AFTER_REPAIR = with_models(
    "from silver_metric_observations", newest(_REPAIRED)
)
REPAIR_REPORT = f"""
select source, dataset, count(*) filter (ingestion_date = date '2025-03-26') as reprocessed_rows,
       count(*) filter (metric_value is distinct from old_value) as changed_rows,
       ifnull(max(old.n), 0) as observations_before, ifnull(max(new.n), 0) as observations_after
from {_REPAIRED}
left join (select source, dataset, count(*) as n from ({OBSERVATIONS}) group by all) old
    using (source, dataset)
left join (select source, dataset, count(*) as n from ({_OBSERVATIONS_AFTER_REPAIR}) group by all)
    new using (source, dataset)
group by source, dataset
"""

_QUALITY = json_field(parse_json("raw_payload", "OBJECT"), "'quality'")
EVENTS_WITH_QUALITY = f"""
select *, {json_string(json_field(_QUALITY, "'flag'"))} as quality_flag,
       {json_integer(json_field(_QUALITY, "'samples'"))} as quality_samples
from ({CURRENT_RECORDS})
"""

CHANGED_RECORDS = f"""
select n.record_hash,
       case when o.source is null then 'inserted'
            when (o.observed_at, o.metric_name, o.metric_value, o.location_name) is distinct from
                 (n.observed_at, n.metric_name, n.metric_value, n.location_name) then 'corrected'
            else 'redelivered' end as change_type,
       o.loaded_at as old_loaded_at, n.loaded_at as new_loaded_at,
       o.observed_at as old_observed_at, n.observed_at as new_observed_at,
       o.metric_value as old_metric_value, n.metric_value as new_metric_value
from (({CURRENT_RECORDS}) except ({BACKFILL_EVENTS[1]})) n
left join ({BACKFILL_EVENTS[1]}) o on o.record_hash is not distinct from n.record_hash
"""

# The column whose finite values are summed in each table.
_SUM_COLUMNS = {
    "silver_source_events": "metric_value",
    "silver_metric_observations": "metric_value",
    "silver_dataset_freshness": "records_count",
    "gold_environment_city_daily": "avg_temperature_celsius",
    "gold_earthquake_summary_daily": "avg_magnitude",
    "gold_macro_indicators_daily": "avg_metric_value",
    "gold_feed_health_daily": "records_count",
    "quarantine": "metric_value",
}


def _totals_until(batch_no: int, cutoff_date: str) -> str:
    records = newest(f"raw_source_events where ingestion_date <= date '{cutoff_date}'")
    totals = union_all(
        f"""select {batch_no} as batch_no, '{table}' as table_name, source, dataset,
                   count(*) as row_count, max(columns('loaded_at')) as latest_loaded_at,
                   sum(if(isfinite({column}::double), {column}::double, 0)) as value_total
            from {table} group by source, dataset"""
        for table, column in _SUM_COLUMNS.items()
    )
    quarantine_cte = (
        f"with quarantine as (({records}) except all (from silver_source_events))"
    )
    return with_models(quarantine_cte + totals, valid_records(records))


MERGED_TABLE_TOTALS = union_all(
    _totals_until(*batch)
    for batch in enumerate(("2025-04-16", "2025-04-23", "infinity"), start=1)
)

# Per table: the runs that select it, and the first run in which it reflects all events.
_SELECTED_IN = {
    "silver_source_events": ((2, 4), 2),
    "silver_metric_observations": ((3,), 3),
    "silver_dataset_freshness": ((4,), 4),
    "gold_environment_city_daily": ((1, 3), 3),
    "gold_earthquake_summary_daily": ((3,), 3),
    "gold_macro_indicators_daily": ((3,), 3),
    "gold_feed_health_daily": ((4,), 4),
}
TABLES_AFTER_SELECTED_REBUILDS = union_all(
    with_models(
        union_all(
            f"""select run_no, '{table}' as table_name, run_no in {list(runs)} as rebuilt, sizes.*
                from range(1, 5) runs(run_no), (
                    select count(*) as row_count, max(columns('loaded_at')) as latest_loaded_at
                    from {table}) sizes
                where run_no {comparison} {first_fresh_run}"""
            for table, (runs, first_fresh_run) in _SELECTED_IN.items()
        ),
        events,
    )
    for comparison, events in {"<": BACKFILL_EVENTS[1], ">=": CURRENT_RECORDS}.items()
)


def _run_metrics(
    run_no: int, check_date: str, events: str, previous_events: str
) -> str:
    """Build a run's metrics query. If Silver checks fail, Gold is neither rebuilt nor tested."""
    passed = f"(select bool_and(passed) from ({check_results(SILVER_CHECKS)}))"
    checks_sql = "select 'check_failures', model, column_name || ':' || check_name, failures from"
    counts_sql = "select 'table_rows', table_name, '', row_count from"
    age_hours = (
        f"(epoch_us(timestamp '{check_date}') - epoch_us(latest_loaded_at)) / 3.6e9"
    )
    metrics = [
        f"{checks_sql} ({check_results(SILVER_CHECKS)})",
        f"{checks_sql} ({check_results(GOLD_CHECKS)}) where {passed}",
        f"{counts_sql} ({row_counts(SILVER_CHECKS)})",
        f"{counts_sql} ({row_counts(GOLD_CHECKS)}) where {passed}",
        f"{counts_sql} ({with_models(row_counts(GOLD_CHECKS), previous_events)}) where not {passed}",
        "select 'feed_records', source, dataset, records_count from silver_dataset_freshness",
        f"select 'feed_age_hours', source, dataset, {age_hours} from silver_dataset_freshness",
    ]
    return with_models(
        f"""select {run_no} as run_no, *
            from ({union_all(metrics)}) metrics(metric_name, subject, detail, metric_value)""",
        events,
    )


_FIRST_RUN_EVENTS = valid_records(BACKFILL_EVENTS[0])
RUN_METRICS = union_all(
    [
        _run_metrics(1, "2025-03-21", _FIRST_RUN_EVENTS, _FIRST_RUN_EVENTS),
        _run_metrics(2, "2025-04-11", BACKFILL_EVENTS[1], _FIRST_RUN_EVENTS),
        _run_metrics(3, "2025-05-02", valid_records(), _FIRST_RUN_EVENTS),
    ]
)
