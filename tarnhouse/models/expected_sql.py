"""DuckDB reference queries that compute each model's expected output from the input tables."""

from tarnhouse.sources.expected_sql import INDICATOR_POINTS, WEATHER_ENTRIES


def newest(relation: str = "raw_source_events", per: str = "record_hash") -> str:
    return f"""
    select * from {relation}
    qualify 1 = row_number() over (
        partition by {per}
        order by loaded_at desc, observed_at desc, source desc, dataset desc, ingestion_date desc,
                 metric_name desc, metric_value desc, location_name desc, raw_payload desc)
    """


def with_models(query: str, events_sql: str = newest()) -> str:
    """Wrap a query with CTEs for all seven tables, built from the given source events."""
    return f"""
    with silver_source_events as ({events_sql}),
    silver_metric_observations as (
        select source, dataset, observed_at, ingestion_date, metric_name, metric_value,
               location_name, loaded_at, record_hash,
               md5(format('{{}}||{{}}||{{}}||{{}}||{{}}', source, dataset, metric_name,
                          observed_at::varchar, ifnull(location_name, ''))) as observation_id
        from silver_source_events
        where columns(['metric_name', 'metric_value', 'observed_at']) is not null
    ), silver_dataset_freshness as (
        select source, dataset, max(observed_at) latest_observed_at,
               max(loaded_at) latest_loaded_at, min(ingestion_date) first_ingestion_date,
               max(ingestion_date) latest_ingestion_date, count() records_count,
               count(distinct record_hash) unique_records_count
        from silver_source_events group by all
    ), daily as (
        select source, dataset, metric_name, location_name, observed_at::date as day,
               count() as n, avg(metric_value) as mean, min(metric_value) as low,
               max(metric_value) as high, max(loaded_at) as latest_loaded_at,
               md5(format('{{}}||{{}}||{{}}||{{}}', source, dataset, ifnull(location_name, ''),
                          observed_at::date::varchar)) as place_day_id
        from silver_metric_observations group by all
    ), gold_environment_city_daily as (
        select source, dataset, location_name, day metric_date, n observations_count,
               mean avg_temperature_celsius, low min_temperature_celsius,
               high max_temperature_celsius, latest_loaded_at,
               place_day_id environment_city_daily_id
        from daily where (dataset, metric_name) = ('weather_sample', 'temperature_celsius')
    ), gold_earthquake_summary_daily as (
        select source, dataset, location_name, day event_date, n events_count, mean avg_magnitude,
               high max_magnitude, latest_loaded_at, place_day_id earthquake_summary_daily_id
        from daily where (dataset, metric_name) = ('earthquake_sample', 'magnitude')
    ), gold_macro_indicators_daily as (
        select source, dataset, location_name, day metric_date, metric_name, n observations_count,
               mean avg_metric_value, latest_loaded_at,
               md5(format('{{}}||{{}}||{{}}||{{}}', source, dataset, metric_name, day::varchar))
                   as macro_indicators_daily_id
        from daily where dataset = 'macro_indicator_sample'
    ), gold_feed_health_daily as (
        select source, dataset, latest_ingestion_date health_date, first_ingestion_date,
               columns('latest_.*_at'), columns('records_count'),
               records_count - unique_records_count duplicate_records_count,
               md5(format('{{}}||{{}}||{{}}', source, dataset, health_date::varchar))
                   as feed_health_daily_id
        from silver_dataset_freshness
    )
    select * from ({query})
    """


CURRENT_RECORDS = newest()
SCOPED_RECORDS = newest(
    "raw_source_events where source = 'wx_grid' and dataset = 'weather_sample'"
)
OBSERVATIONS = with_models("from silver_metric_observations")
DATASET_FRESHNESS = with_models("from silver_dataset_freshness")
ENVIRONMENT_CITY_DAILY = with_models("from gold_environment_city_daily")
EARTHQUAKE_SUMMARY_DAILY = with_models("from gold_earthquake_summary_daily")
MACRO_INDICATORS_DAILY = with_models("from gold_macro_indicators_daily")
FEED_HEALTH_DAILY = with_models("from gold_feed_health_daily")

ALL_METRICS_DAILY = with_models("""
select source, dataset, metric_name, location_name, day as metric_date, n as observations_count,
       mean as avg_metric_value, low as min_metric_value, high as max_metric_value, latest_loaded_at
from daily
""")

WEATHER_HOURLY = f"""
select location_name, observed_at, temperature_celsius, wind_speed_kmh, precipitation_mm,
       observed_at > fetched_at as is_forecast, response_id, fetched_at
from ({WEATHER_ENTRIES})
qualify 1 = row_number() over (
    partition by location_name, observed_at order by fetched_at desc, response_id desc, place desc)
"""

LIVE_EVENTS = """
select *, count(distinct updated_at) over (partition by event_code) as revisions_count,
       min(loaded_at) over (partition by event_code) as first_loaded_at,
       abs(latitude) <= 90 and abs(longitude) <= 180 as is_located
from quake_reports
qualify 1 = row_number() over (partition by event_code order by updated_at desc, loaded_at desc)
    and status is distinct from 'deleted'
"""

EARTHQUAKE_EVENTS = f"""
select event_code, network, event_time, updated_at, status, magnitude,
       if(is_located, latitude, null) as latitude, if(is_located, longitude, null) as longitude,
       depth_km, location_name, revisions_count, first_loaded_at
from ({LIVE_EVENTS})
"""

MACRO_INDICATORS = f"""
select series_id, metric_date,
       last(metric_value order by fetched_at, response_id) as metric_value,
       first(metric_value order by fetched_at, response_id) as first_metric_value,
       count(*) filter (metric_value <> previous_value) as revisions_count,
       min(fetched_at) as first_fetched_at, max(fetched_at) as latest_fetched_at
from ({INDICATOR_POINTS}) group by all
"""

_DATED_RECORDS = (
    "raw_source_events where record_hash is not null and loaded_at is not null"
)
RECORD_VERSIONS = f"""
with loads as (
    select *, (observed_at, metric_name, metric_value, location_name) as content,
           content is distinct from lag(content) over (partition by record_hash order by loaded_at)
               as is_change
    from ({newest(_DATED_RECORDS, per="record_hash, loaded_at")})
), numbered as (
    select *, count(*) filter (is_change) over (partition by record_hash order by loaded_at)
                  as version_no
    from loads
)
select record_hash, version_no, observed_at, metric_name, metric_value, location_name,
       min(loaded_at) as valid_from,
       lead(min(loaded_at)) over (partition by record_hash order by version_no) as valid_to,
       count(*) as loads_count
from numbered
group by record_hash, version_no, observed_at, metric_name, metric_value, location_name
"""

RECORD_LINEAGE = with_models("""
select o.record_hash, mart_name, mart_id, o.location_name, ingestion_date, deliveries_count,
       first_ingestion_date
from silver_metric_observations o
join (
    select 'gold_environment_city_daily' as mart_name, environment_city_daily_id as mart_id,
           (source, dataset, location_name, metric_date, 'temperature_celsius') as fed_by
    from gold_environment_city_daily
    union all
    select 'gold_earthquake_summary_daily', earthquake_summary_daily_id,
           (source, dataset, location_name, event_date, 'magnitude')
    from gold_earthquake_summary_daily
    union all
    select 'gold_macro_indicators_daily', macro_indicators_daily_id,
           (source, dataset, location_name, metric_date, metric_name)
    from gold_macro_indicators_daily
) on fed_by is not distinct from (source, dataset, location_name, observed_at::date, metric_name)
join (
    select record_hash, count(*) as deliveries_count, min(ingestion_date) as first_ingestion_date
    from raw_source_events group by all
) d on d.record_hash is not distinct from o.record_hash
""")
