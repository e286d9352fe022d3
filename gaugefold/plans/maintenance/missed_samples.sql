WITH runs AS (
    SELECT run_id, started_at, date_trunc('hour', started_at) - to_hours(lag_periods) AS cutoff
    FROM refresh_runs
    WHERE time_period = '1h' AND finished_at IS NOT NULL
),
judged AS (
    SELECT instance_id, day,
           EXISTS (FROM runs WHERE started_at >= written_at AND cutoff < time) AS seen,
           NOT EXISTS (FROM runs WHERE started_at >= written_at) AS pending
    FROM samples
)
SELECT instance_id, day,
       count(*) FILTER (seen) AS seen_count,
       count(*) FILTER (pending) AS pending_count,
       count(*) FILTER (NOT seen AND NOT pending) AS missed_count
FROM judged
GROUP BY ALL
