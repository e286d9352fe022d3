WITH winners AS (
    SELECT *, date_trunc('hour', time) AS clock_hour
    FROM raw_writes
    WHERE time_period = '1m' AND parameter_id IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instance_id, parameter_id, time ORDER BY written_at DESC, write_id DESC
    ) = 1
)
SELECT project_id, instance_id, parameter_id, clock_hour AS time, '1h' AS time_period,
       max(value) AS max_value, -max(-value) AS min_value,
       sum(value) / 60 AS avg_value, sum(value) AS sum_value
FROM winners s JOIN owners USING (instance_id)
WHERE value IS NOT NULL
GROUP BY ALL
