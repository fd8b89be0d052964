"""DuckDB reference queries for the streaming monitors' output once all input is processed."""

FEED_HOURS = """
select source, dataset, date_trunc('hour', loaded_at) as load_hour, count(*) as rows_count,
       count(*) filter (loaded_at is null or record_hash is null or raw_payload is null
                        or observed_at is null or metric_name is null or metric_value is null)
           as incomplete_count,
       count(*) filter (loaded_at > observed_at + interval 48 hour) as late_count,
       max(observed_at) as latest_observed_at
from raw_source_events group by all
"""

REPORTING_SESSIONS = """
with times as (
    select source, location_name, observed_at, count(*) as n from raw_source_events
    where dataset = 'weather_sample' and observed_at is not null and location_name is not null
    group by all
), gaps as (
    select *, observed_at - interval 24 hour > lag(observed_at) over (
        partition by source, location_name order by observed_at) as after_gap
    from times
)
select source, location_name, min(observed_at) as first_observed_at,
       max(observed_at) as last_observed_at, sum(n)::bigint as rows_count
from (select *, count(*) filter (after_gap) over (
          partition by source, location_name order by observed_at) as session_no from gaps)
group by source, location_name, session_no
"""

QUAKE_ALERTS = """
select event_code, min(updated_at) filter (is_strong) over event as raised_at,
       max(magnitude) filter (is_strong) over event as peak_magnitude, updated_at,
       magnitude as latest_magnitude,
       case when status = 'deleted' then 'cancelled' when is_strong then 'active'
            else 'downgraded' end as alert_state
from (select *, isfinite(magnitude) and magnitude >= 5 and status is distinct from 'deleted'
                    as is_strong
      from quake_reports)
window event as (partition by event_code)
qualify raised_at is not null
    and 1 = row_number() over (partition by event_code order by updated_at desc, loaded_at desc)
"""
