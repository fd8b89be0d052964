"""Expected results of the monitoring reports, as DuckDB SQL over the input tables."""

from tarnhouse.models.expected_sql import (
    CURRENT_RECORDS,
    DATASET_FRESHNESS,
    with_models,
)
from tarnhouse.plans.expected_sql import row_counts, valid_records
from tarnhouse.quality.expected_sql import (
    BACKFILL_EVENTS,
    RANGE_VERDICT_COUNTS,
    REPLAY_AUDIT,
    SILVER_CHECKS,
    union_all,
)

FRESHNESS_ALERTS = f"""
select source, dataset, latest_loaded_at,
       (epoch_us(timestamp '2025-05-02') - epoch_us(latest_loaded_at)) / 3.6e9 as age_hours,
       max_age_hours,
       case when feed_id is null then 'unregistered' when latest_loaded_at is null then 'silent'
            when age_hours > max_age_hours then 'stale' else 'fresh' end as status
from ({DATASET_FRESHNESS}) full join feed_registry using (source, dataset)
"""

HEALTH_HISTORY = """
select source, dataset, health_date, count(*) filter (ingestion_date = health_date) as landed_rows,
       count(distinct record_hash)
           - count(distinct record_hash) filter (ingestion_date < health_date) as new_records_count,
       count(*) as records_count, count(distinct record_hash) as unique_records_count,
       count(*) - count(distinct record_hash) as duplicate_records_count,
       max(observed_at) as latest_observed_at, max(loaded_at) as latest_loaded_at
from (select distinct source, dataset, ingestion_date as health_date from raw_source_events)
join raw_source_events using (source, dataset)
where ingestion_date <= health_date
group by source, dataset, health_date
"""

VOLUME_ALERTS = """
with calendar as (
    select source, dataset,
           unnest(generate_series(min(ingestion_date),
                                  (select max(ingestion_date) from raw_source_events),
                                  interval 1 day))::date as ingestion_date
    from raw_source_events group by source, dataset
), days as (
    select source, dataset, ingestion_date, count(r.source) as rows_count
    from calendar left join raw_source_events r using (source, dataset, ingestion_date)
    group by all
)
select *, if(count(*) over week = 7, median(rows_count) over week, null)::bigint as baseline_rows,
       case when rows_count = 0 then 'missing'
            when baseline_rows is null or baseline_rows = 0 then 'no_baseline'
            when rows_count < baseline_rows / 2 then 'low'
            when rows_count > baseline_rows * 2 then 'high' else 'normal' end as status
from days
window week as (partition by source, dataset order by ingestion_date
                rows between 7 preceding and 1 preceding)
"""


def _percentile(column: str, percent: int) -> str:
    return f"list({column} order by {column} nulls last)[(count({column}) * {percent} + 99) // 100]"


LAG_PROFILE = f"""
select source, dataset, count(*) - count(lag) as unknown_count,
       count(*) filter (lag < 0) as negative_count,
       count(*) filter (lag >= 0 and lag <= 86400) as within_day_count,
       count(*) filter (lag > 86400 and lag <= 604800) as within_week_count,
       count(*) filter (lag > 604800) as later_count,
       {_percentile("lag", 50)} as p50_lag_seconds, {_percentile("lag", 99)} as p99_lag_seconds,
       max(lag) as max_lag_seconds
from (select *, (epoch_us(loaded_at) - epoch_us(observed_at)) / 1e6 as lag from raw_source_events)
group by source, dataset
"""

_SECONDS = "if(ended_at >= started_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6, null)"

RUNS = f"""
select *, {_SECONDS} as duration_seconds from (
    select workflow_id, run_date,
           case when bool_or(is_final and state = 'failed') then 'failed'
                when bool_or(is_final and state <> 'success') then 'unfinished'
                else 'success' end as status,
           min(task_name) filter (is_final and state = 'failed') as failed_task,
           count(distinct task_name) as tasks_count,
           count(*) - count(distinct task_name) as retries_count,
           min(started_at) as started_at, max(ended_at) as ended_at
    from (select *, 1 = rank() over (partition by workflow_id, run_date, task_name
                                     order by try_number desc) as is_final
          from task_attempts)
    group by workflow_id, run_date)
"""

TASK_DURATIONS = f"""
select task_name, run_date, count(*) as attempts_count,
       count(*) filter (state = 'failed') as failed_count,
       count(*) filter (try_number > 1) as retry_count, count(took) as timed_count,
       avg(took) as avg_seconds, {_percentile("took", 50)} as p50_seconds,
       {_percentile("took", 95)} as p95_seconds, max(took) as max_seconds
from (select *, {_SECONDS} as took from task_attempts)
group by task_name, run_date
"""

LANDING_METRICS = """
with landings as (
    from task_attempts where task_name = 'land_raw'
    qualify 1 = row_number() over (
        partition by workflow_id, run_date order by try_number desc, attempt_id desc)
), days as (
    select source, run_date, count(*) as landings_count,
           count(*) filter (state = 'success') as succeeded_count,
           count(*) filter (state = 'failed') as failed_count,
           count(*) filter (state = 'success' and rows_ingested is null) as unreported_count,
           ifnull(sum(rows_ingested) filter (state = 'success'), 0)::bigint as rows_ingested,
           ifnull(sum(rows_rejected) filter (state = 'success'), 0)::bigint as rows_rejected
    from landings group by source, run_date
)
select *, rows_rejected / nullif(rows_ingested + rows_rejected, 0) as reject_rate,
       run_date = max(run_date) over (partition by source) as is_latest
from days
"""

INCIDENTS = f"""
with runs as ({RUNS}), streaks as (
    select workflow_id, min(run_date) as first_failed_date, max(run_date) as last_failed_date,
           count(*) as failed_runs
    from (select *, count(*) filter (status = 'success')
                        over (partition by workflow_id order by run_date) as successes
          from runs)
    where status = 'failed' group by workflow_id, successes
)
select *, (recovered_date - first_failed_date)::int as days_to_recover from (
    select *, (select min(run_date) from runs r
               where r.workflow_id = s.workflow_id and status = 'success'
                 and run_date > last_failed_date) as recovered_date
    from streaks s)
"""

ERROR_BUDGETS = f"""
with finished as (
    select source, run_date, status = 'failed' as is_failed
    from ({RUNS})
    join (select workflow_id, run_date, min(source) as source from task_attempts group by all)
        using (workflow_id, run_date)
    where status <> 'unfinished'
)
select source, d.run_date, count(*) as runs_count, count(*) filter (is_failed) as failed_count,
       10 * failed_count / runs_count as budget_used,
       case when 10 * failed_count > runs_count then 'breached'
            when sum(if(is_failed, 9, -1)) filter (d.run_date - f.run_date < 7) > 0 then 'burning'
            else 'healthy' end as status
from (select distinct source, run_date from finished) d join finished f using (source)
where d.run_date - f.run_date between 0 and 27
group by source, d.run_date
"""

_RANKED_SNAPSHOTS = """
select *, row_number() over (
    partition by table_name order by committed_at desc, snapshot_id desc) as recency_rank,
    count(*) over (partition by table_name) as snapshots_count
from table_snapshots
"""

ANCESTRY = f"""
with recursive lineage as (
    select snapshot_id, parent_id, table_name, snapshots_count, 0::bigint as steps
    from ({_RANKED_SNAPSHOTS}) where recency_rank = 1
    union all
    select s.snapshot_id, s.parent_id, s.table_name, snapshots_count, steps + 1
    from lineage l join table_snapshots s
      on s.snapshot_id = l.parent_id and s.table_name = l.table_name
    where steps < snapshots_count
)
select s.snapshot_id, s.table_name, s.parent_id, committed_at,
       count(steps) > 0 as is_current_ancestor, min(steps) as steps_back
from table_snapshots s left join lineage using (snapshot_id) group by all
"""

EXPIRY_PLAN = f"""
select snapshot_id, table_name, committed_at, recency_rank,
       case when is_recent then 'keep_recent'
            when recency_rank = min(recency_rank) over (partition by table_name, is_recent)
                then 'keep_boundary'
            when recency_rank <= 3 then 'keep_minimum' else 'expire' end as decision
from (select *, committed_at > max(committed_at) over () - interval 7 day as is_recent
      from ({_RANKED_SNAPSHOTS}))
"""

STORAGE_METRICS = f"""
select table_name, snapshots_count,
       snapshots_count - count(parent_id) over whole as creations_count,
       snapshot_id as current_snapshot_id, committed_at as latest_committed_at,
       summary.total_records, summary.total_files, summary.total_bytes,
       summary.total_bytes / nullif(summary.total_files, 0) as avg_file_bytes,
       (sum(ifnull(summary.added_records, 0)) over whole)::bigint as added_records,
       (sum(ifnull(summary.deleted_records, 0)) over whole)::bigint as deleted_records
from ({_RANKED_SNAPSHOTS})
window whole as (partition by table_name)
qualify recency_rank = 1
"""

STORAGE_GROWTH = """
with log as (
    select *, regexp_extract(table_name, '(?s)(.*)[.]', 1) as namespace from table_snapshots
), calendar as (
    select namespace,
           unnest(generate_series(min(committed_at)::date,
                                  (select max(committed_at)::date from log),
                                  interval 1 day))::date as storage_date
    from log group by namespace
), tables as (
    select namespace, storage_date, table_name,
           count(*) filter (committed_at::date = storage_date) as commits,
           last(summary order by committed_at, snapshot_id)
               filter (summary.total_files + summary.total_bytes is not null) as size
    from calendar join log using (namespace) where committed_at::date <= storage_date group by all
), days as (
    select namespace, storage_date, count(*) as tables_count, sum(commits)::bigint as commits_count,
           ifnull(sum(size.total_files), 0)::bigint as total_files,
           ifnull(sum(size.total_bytes), 0)::bigint as total_bytes
    from tables group by all
)
select *, total_bytes - lag(total_bytes, 1, 0) over (partition by namespace order by storage_date)
              as bytes_change
from days
"""

_PUBLISHES = union_all(
    f"select *, {seq_no} as sequence_no from ({with_models(row_counts(SILVER_CHECKS), events)})"
    for seq_no, events in enumerate(BACKFILL_EVENTS, start=1)
)
PUBLISH_HISTORY = f"""
select table_name, sequence_no, row_count,
       lag(row_count, 1, 0) over (partition by table_name order by sequence_no) as replaced_rows,
       sequence_no = 3 as is_current
from ({_PUBLISHES})
"""


def _rewrite_for_silver(statement: str) -> str:
    return statement.replace("raw_source_events", "published")


PUBLISHED_FEEDS = f"""
with published as ({valid_records()}),
figures as (
    select source, dataset, 1 as current_rows from ({CURRENT_RECORDS})
    union all by name select source, dataset, 1 as kept from published
    union all by name
    select source, dataset, observations_count - valid_count as implausible
    from ({_rewrite_for_silver(RANGE_VERDICT_COUNTS)})
    union all by name
    select source, dataset, 1 as inconsistent
    from ({_rewrite_for_silver(REPLAY_AUDIT)}) where verdict <> 'consistent'
    union all by name
    select source, dataset, latest_loaded_at, status from ({_rewrite_for_silver(FRESHNESS_ALERTS)}))
select source, dataset, count(kept) as silver_rows,
       count(current_rows) - count(kept) as quarantined_rows,
       coalesce(sum(implausible), 0)::bigint as implausible_rows,
       count(inconsistent) as inconsistent_rows, max(latest_loaded_at) as latest_loaded_at,
       coalesce(max(status), 'unregistered') as freshness_status
from figures group by source, dataset
"""
