"""Expected results of the landing jobs and adapters, as DuckDB SQL over the input tables."""

from tarnhouse.functions.expected_sql import (
    json_field,
    json_integer,
    json_number,
    json_number_or_text,
    parse_json,
    json_string,
    number,
    utc_time,
)

FOLDER_SUMMARY = """
select source, dataset, ingestion_date, count(*) as rows_count,
       count(distinct record_hash) as hashes_count,
       coalesce(sum(strlen(raw_payload)), 0)::bigint as payload_bytes,
       max(loaded_at) as latest_loaded_at
from raw_source_events group by all
"""

PROBED_FEEDS = """
select source, dataset, count(*) as rows_count, max(loaded_at) as latest_loaded_at,
       max(metric_value) as max_metric_value
from (
    select source, dataset, loaded_at, metric_value from raw_source_events
    union all
    select 'smoke_probe', dataset, timestamp '2025-05-02 06:00:00', reading
    from (values ('weather_sample', 17.25), ('earthquake_sample', 3.5),
                 ('macro_indicator_sample', 101.5)) probe(dataset, reading))
group by all
"""

_VALIDATED_CSV = f"""
with pieces as (
    select *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) as pieces
    from csv_lines where line_no <> 1 and line_text <> ''
), fields as (
    select *, [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') for p in pieces] as f
    from pieces
)
select file_id, f[1] as source, f[2] as dataset,
       if(f[3] similar to '[0-9]{{4}}(-[0-9][0-9]){{2}}', try_cast(f[3] as date), null)
           as ingestion_date,
       {utc_time("f[4]", "Z")} as loaded_at, f[5] as record_hash, f[6] as raw_payload,
       {utc_time("f[7]", "Z")} as observed_at, f[8] as metric_name,
       {number("f[9]")} as metric_value, f[10] as location_name,
       case when len(pieces) <> 10 or array_to_string(pieces, ',') <> line_text then 'malformed'
            when (f[3] is null, f[4] is null, f[7] is null, f[9] is null) <> (
                ingestion_date is null, loaded_at is null, observed_at is null,
                metric_value is null) then 'bad_type'
            when list_count(f[1:6]) < 6 then 'missing_required'
            else 'accepted' end as verdict
from fields
"""

SEED_ROWS = f"""
select * exclude (file_id, verdict) from ({_VALIDATED_CSV})
qualify not bool_or(verdict in ('malformed', 'bad_type')) over (partition by file_id)
"""

CSV_VERDICT_COUNTS = f"""
select file_id, count(verdict) as records_count,
       count(*) filter (verdict = 'accepted') as accepted_count,
       count(*) filter (verdict = 'malformed') as malformed_count,
       count(*) filter (verdict = 'bad_type') as bad_type_count,
       count(*) filter (verdict = 'missing_required') as missing_required_count
from (select distinct file_id from csv_lines) left join ({_VALIDATED_CSV}) using (file_id)
group by all
"""

# The adapter queries omit hashes and payloads whose exact text is an implementation detail.
JSON_RECORDS = f"""
with objects as (
    select *, {parse_json("line_text", "OBJECT")} as o,
           {json_field("o", "'observed_at'")} as sent_time,
           {json_field("o", "'metric_name'")} as sent_name,
           {json_field("o", "'metric_value'")} as sent_value,
           {json_field("o", "'location_name'")} as sent_location,
           {json_string("sent_time")} as time_text, {json_integer("sent_time")} as millis
    from json_lines
)
select * from (
    select source, dataset, received_at::date as ingestion_date, received_at as loaded_at,
           line_text as raw_payload,
           coalesce({utc_time("time_text")},
                    epoch_ms(if(millis between -62135596800000 and 253402300799999, millis, null)))
               as observed_at,
           {json_string("sent_name")} as metric_name,
           {json_number_or_text("sent_value")} as metric_value,
           {json_string("sent_location")} as location_name
    from objects)
where observed_at is not null and metric_name is not null and isfinite(metric_value)
"""

WEATHER_ENTRIES = f"""
with answers as (
    select distinct response_id, location_name, fetched_at, {parse_json("body", "OBJECT")} as o
    from weather_responses where http_status = 200
), hours as (
    select response_id, location_name, fetched_at,
           {json_integer("o -> 'utc_offset_seconds'")} as utc_offset,
           o ->> 'temperature_unit' as unit,
           generate_subscripts(o -> '$.hourly.time[*]', 1) as place,
           unnest(o ->> '$.hourly.time[*]') as local_time,
           unnest(o -> '$.hourly.temperature[*]') as temperature,
           unnest(o -> '$.hourly.wind_speed[*]') as wind,
           unnest(o -> '$.hourly.precipitation[*]') as rain
    from answers
)
select response_id, location_name, fetched_at, place,
       try_strptime(local_time, '%Y-%m-%dT%H:%M') - to_seconds(utc_offset) as observed_at,
       if(unit = 'fahrenheit', ({json_number("temperature")} - 32) * 5 / 9,
          {json_number("temperature")}) as temperature_celsius,
       {json_number("wind")} as wind_speed_kmh, {json_number("rain")} as precipitation_mm
from hours
where observed_at is not null
  and local_time similar to '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}'
"""

WEATHER_RECORDS = f"""
select 'weather_service' as source, 'weather_sample' as dataset, fetched_at::date as ingestion_date,
       fetched_at as loaded_at, observed_at, metric_name, metric_value, location_name
from (unpivot ({WEATHER_ENTRIES}) on temperature_celsius, wind_speed_kmh, precipitation_mm
      into name metric_name value metric_value)
where observed_at <= fetched_at
"""

INDICATOR_POINTS = f"""
with answers as (
    select distinct response_id, series_id, fetched_at,
           {parse_json("body", "ARRAY")} -> '$[*]' as items
    from indicator_responses where http_status = 200
), elements as (
    select *, item ->> 'date' as day_text, {json_string("item -> 'value'")} as value_text
    from (select * exclude (items), unnest(items) as item, generate_subscripts(items, 1) as place
          from answers)
), points as (
    select response_id, series_id, fetched_at,
           try_strptime(day_text, '%d/%m/%Y')::date as metric_date,
           try_cast(replace(value_text, ',', '.') as double) as metric_value
    from elements
    where day_text similar to '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}' and metric_date is not null
      and value_text similar to '-?[0-9]+([.,][0-9]+)?'
    qualify place = max(place) over (partition by response_id, metric_date)
)
select *, lag(metric_value) over (
    partition by series_id, metric_date order by fetched_at, response_id) as previous_value
from points
"""

INDICATOR_RECORDS = f"""
select 'indicator_service' as source, 'macro_indicator_sample' as dataset,
       fetched_at::date as ingestion_date, fetched_at as loaded_at,
       metric_date::timestamp as observed_at, 'series_' || series_id as metric_name, metric_value,
       null::varchar as location_name
from ({INDICATOR_POINTS}) where previous_value is distinct from metric_value
"""

QUAKE_RECORDS = """
with reports as (select distinct * from quake_reports)
select network as source, 'earthquake_sample' as dataset, loaded_at::date as ingestion_date,
       loaded_at, event_time as observed_at, unnest(['magnitude', 'depth_km']) as metric_name,
       unnest(if(status = 'deleted', [null, null], [magnitude, depth_km])) as metric_value,
       location_name
from reports r
where not exists (
    select 1 from reports o
    where o.event_code = r.event_code and o.loaded_at <= r.loaded_at
      and o.updated_at >= r.updated_at
      and (o.loaded_at, o.updated_at) <> (r.loaded_at, r.updated_at))
"""
