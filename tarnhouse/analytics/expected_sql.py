"""Brute-force DuckDB queries that compute the expected analytics results from the input tables."""

from tarnhouse.models.expected_sql import LIVE_EVENTS, MACRO_INDICATORS, OBSERVATIONS
from tarnhouse.sources.expected_sql import WEATHER_ENTRIES

TEMPERATURES = f"""
select source, location_name, observed_at, observed_at::date as metric_date, metric_value as celsius
from ({OBSERVATIONS})
where dataset = 'weather_sample' and metric_name = 'temperature_celsius'
  and location_name is not null and metric_value between -90 and 60
"""

CITY_DAILY_METRICS = f"""
select source, location_name, observed_at::date as metric_date, count(*) as observations_count,
       avg(metric_value) filter (metric_name = 'temperature_celsius') as avg_temperature_celsius,
       max(metric_value) filter (metric_name = 'wind_speed_kmh') as max_wind_speed_kmh,
       sum(metric_value) filter (metric_name = 'precipitation_mm') as total_precipitation_mm,
       avg(metric_value) filter (metric_name = 'humidity_percent') as avg_humidity_percent
from ({OBSERVATIONS})
where dataset = 'weather_sample' and isfinite(metric_value) and metric_name in (
    'temperature_celsius', 'wind_speed_kmh', 'precipitation_mm', 'humidity_percent')
group by all
"""

ROLLING_BASELINE = f"""
with days as (
    select location_name, metric_date, avg(celsius) as mean from ({TEMPERATURES}) group by all
)
select d.location_name, d.metric_date, d.mean as avg_celsius, count(b.mean) as baseline_days,
       if(baseline_days >= 5, avg(b.mean), null) as baseline_celsius,
       if(baseline_days >= 5, stddev_samp(b.mean), null) as baseline_stddev,
       d.mean - baseline_celsius as anomaly_celsius
from days d left join days b
  on b.location_name = d.location_name and d.metric_date - b.metric_date between 1 and 14
group by d.location_name, d.metric_date, d.mean
"""

HOURLY_SERIES = f"""
with measured as (
    select source, location_name, date_trunc('hour', observed_at) as hour_start,
           avg(celsius) as temperature_celsius, count(*) as readings_count
    from ({TEMPERATURES}) group by all
), gaps as (
    select *, datediff('hour', hour_start, lead(hour_start) over series) as hours,
           lead(temperature_celsius) over series as next_celsius
    from measured window series as (partition by source, location_name order by hour_start)
)
from measured
union all
select source, location_name, hour_start + to_hours(step),
       (temperature_celsius * (hours - step) + next_celsius * step) / hours, 0
from (select *, unnest(range(1, hours)) as step from gaps where hours <= 12)
"""

SOURCE_AGREEMENT = f"""
with days as (
    select source, location_name, metric_date, avg(celsius) as mean
    from ({TEMPERATURES}) group by all
)
select location_name, a.source as source_a, b.source as source_b, count(*) as shared_days,
       avg(a.mean - b.mean) as mean_difference, avg(abs(a.mean - b.mean)) as mean_abs_difference,
       max(abs(a.mean - b.mean)) as max_abs_difference
from days a join days b using (location_name, metric_date)
where a.source < b.source group by all
"""

_FORECAST_PAIRS = f"""
with entries as (from ({WEATHER_ENTRIES}) where temperature_celsius is not null)
select location_name, temperature_celsius as forecast, actual,
       ceil((epoch_us(observed_at) - epoch_us(fetched_at)) / 3.6e9)::bigint as lead_hours
from entries join (
    select location_name, observed_at,
           last(temperature_celsius order by fetched_at, response_id, place) as actual
    from entries where observed_at <= fetched_at group by all) using (location_name, observed_at)
where observed_at > fetched_at
"""

ERROR_BY_LEAD = f"""
select lead_hours, count(*) as forecasts_count, avg(forecast - actual) as bias_celsius,
       avg(abs(forecast - actual)) as mae_celsius,
       sqrt(avg((forecast - actual) ** 2)) as rmse_celsius
from ({_FORECAST_PAIRS}) group by all
"""

LINEAR_CORRECTIONS = f"""
with pairs as ({_FORECAST_PAIRS}), lines as (
    select location_name, regr_intercept(actual, forecast) as intercept,
           regr_slope(actual, forecast) as slope
    from pairs group by all having count(distinct forecast) > 1
)
select location_name, count(*) as pairs_count, intercept, slope,
       sqrt(avg((forecast - actual) ** 2)) as rmse_before,
       sqrt(avg((intercept + slope * forecast - actual) ** 2)) as rmse_after
from pairs left join lines using (location_name) group by location_name, intercept, slope
"""


def _normalize_name_sql(column: str) -> str:
    return rf"trim(regexp_replace(lower(strip_accents({column})), '[ \t\r\n]+', ' ', 'g'), ' ')"


LOCATION_MAPPING = f"""
select location_name, standard_name, rows_count, count(place_id) as matches_count,
       min(place_id) as place_id, arg_min(place_name, place_id) as place_name
from (select location_name, {_normalize_name_sql("location_name")} as standard_name, count(*) as rows_count
      from raw_source_events where location_name is not null group by all)
left join places on standard_name = {_normalize_name_sql("place_name")} and standard_name <> ''
group by all
"""

TEMPERATURES_BY_PLACE = f"""
with recursive above as (
    select place_name as location_name, min(place_id) as place_id
    from places where kind = 'city' group by all
    union
    select location_name, parent_id from above join places using (place_id)
)
select place_id, date_trunc('month', observed_at)::date as month_start, place_name, kind,
       count(distinct location_name) as cities_count, count(*) as observations_count,
       avg(celsius) as avg_celsius, min(celsius) as min_celsius, max(celsius) as max_celsius
from ({TEMPERATURES}) join above using (location_name) join places using (place_id) group by all
"""

STRONGEST_PER_DAY = f"""
select source, observed_at::date as event_date,
       (row_number() over (partition by source, event_date
                           order by metric_value desc, observed_at, record_hash nulls first))::int
           as day_rank,
       record_hash, observed_at, location_name, metric_value as magnitude
from ({OBSERVATIONS})
where dataset = 'earthquake_sample' and metric_name = 'magnitude' and metric_value between -2 and 10
qualify day_rank <= 10
"""

_LOCATED_EVENTS = f"""
select * replace (if(isfinite(magnitude), magnitude, null) as magnitude)
from ({LIVE_EVENTS}) where is_located
"""
_HAVERSINE_KM = """2 * 6371 * asin(least(1, sqrt(
    sin(radians(a.latitude - b.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * sin(radians(a.longitude - b.longitude) / 2) ** 2)))"""

CITY_EXPOSURE = f"""
with cities as materialized (
    from places where kind = 'city' and abs(latitude) <= 90 and abs(longitude) <= 180
), events as materialized ({_LOCATED_EVENTS})
select place_id, place_name, count(event_code) as events_count, max(magnitude) as max_magnitude,
       min({_HAVERSINE_KM}) filter (event_code is not null) as nearest_km,
       max(event_time) as latest_event_time
from cities a left join events b on {_HAVERSINE_KM} <= 50
group by place_id, place_name
"""

LINKED_EVENT_GROUPS = f"""
with recursive events as ({LIVE_EVENTS}),
links as (select event_code as a, unnest(linked_codes) as b from events),
reach as (
    select event_code, event_code as code from events
    union
    select event_code, b from reach join (from links union select b, a from links) on a = code
)
select r.event_code, min(code) as group_code, count(*) as group_size,
       r.event_code = first(code order by status is distinct from 'reviewed', updated_at desc, code)
           as is_preferred
from reach r join events e on e.event_code = code group by r.event_code
"""

SEQUENCES = f"""
with recursive events as materialized ({_LOCATED_EVENTS}),
neighbours as materialized (
    select a.event_code as here, b.event_code as there
    from events a join events b
      on b.event_time between a.event_time - interval 24 hour and a.event_time + interval 24 hour
    where {_HAVERSINE_KM} <= 30
), reach as (
    select event_code, event_time, event_code as code from events
    union
    select event_code, event_time, there from reach join neighbours on here = code
)
select r.event_code,
       first(code order by magnitude desc nulls last, e.event_time, code) as main_event_code,
       count(*) as sequence_size,
       case when main_event_code = r.event_code then 'main'
            when r.event_time < first(e.event_time order by magnitude desc nulls last, e.event_time)
                then 'foreshock' else 'aftershock' end as shock_role
from reach r join events e on e.event_code = code group by r.event_code, r.event_time
"""

POINT_IN_TIME_DAILY = """
with used as (
    select *, (source, location_name, metric_name) as series from raw_source_events
    where dataset = 'macro_indicator_sample' and isfinite(metric_value)
      and loaded_at is not null and observed_at is not null and metric_name is not null
), calendar as (
    select series as of_series,
           unnest(generate_series(min(loaded_at)::date, (select max(loaded_at)::date from used),
                                  interval 1 day))::date as as_of_date
    from used group by series
)
select source, location_name, metric_name, as_of_date, metric_value, observed_at, loaded_at,
       (as_of_date - observed_at::date)::int as age_days
from calendar join used on of_series is not distinct from series and loaded_at::date <= as_of_date
qualify 1 = row_number() over (
    partition by series, as_of_date order by observed_at desc, loaded_at desc, metric_value desc)
"""

MONTHLY_CHANGES = f"""
with months as (
    select series_id, date_trunc('month', metric_date)::date as month_start,
           count(*) as points_count, avg(metric_value) as avg_value,
           arg_max(metric_value, metric_date) as closing_value
    from ({MACRO_INDICATORS}) group by all
)
select n.*, (n.closing_value - m.closing_value) / nullif(abs(m.closing_value), 0) as month_change,
       (n.closing_value - y.closing_value) / nullif(abs(y.closing_value), 0) as year_change
from months n
left join months m on m.series_id = n.series_id and m.month_start + interval 1 month = n.month_start
left join months y on y.series_id = n.series_id and y.month_start + interval 1 year = n.month_start
"""
