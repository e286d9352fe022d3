WITH lags AS (
    SELECT project_id,
           date_trunc('hour', written_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS next_run,
           greatest(0, date_diff('hour', clock_hour, next_run)) AS lag_hours
    FROM samples JOIN owners USING (instance_id)
)
SELECT project_id, lag_hours, count(*) AS sample_count,
       sum(count(*)) OVER (PARTITION BY project_id ORDER BY lag_hours)
           / sum(count(*)) OVER (PARTITION BY project_id) AS covered_share
FROM lags
GROUP BY project_id, lag_hours
