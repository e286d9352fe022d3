WITH runs AS (
    SELECT run_id, started_at, date_trunc('hour', started_at) - to_hours(lag_periods) AS cutoff
    FROM refresh_runs
    WHERE time_period = '1h' AND finished_at IS NOT NULL
),
versions AS (
    SELECT project_id, instance_id, parameter_id, clock_hour AS time, '1h' AS time_period,
           max(value) AS max_value, -max(-value) AS min_value,
           sum(value) / 60 AS avg_value, sum(value) AS sum_value, run_id, started_at
    FROM samples s
    JOIN owners USING (instance_id)
    JOIN runs ON written_at <= started_at AND s.time > cutoff
    GROUP BY ALL
)
SELECT * EXCLUDE (started_at)
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY instance_id, parameter_id, time ORDER BY started_at DESC, run_id DESC
) = 1
